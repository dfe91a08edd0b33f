"""Crowd calendars: daily averages placed on month and year grids with scores.

Inputs here are daily series (one row per park and date), so every frame is
bounded by the number of calendar days, not by the number of samples. Grid
spines are generated with ``sequence`` + ``explode`` and joined to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.functions.time import monday_week_of_month, monday_week_of_year
from waitwise.sources.archive import scan_archive

# Portuguese month names, January first.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]
# Portuguese weekday labels, Monday first.
WEEKDAY_LABELS = ["Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom"]
# Crowd scale ticks of the dashboard (minutes) and their labels.
CROWD_TICKS = [(20, "Vazio"), (30, "Tranquilo"), (40, "Médio"), (50, "Movimentado"), (60, "Lotado")]
# Days whose average is below this are highlighted (drawn with light text).
LOW_HIGHLIGHT = 17


def daily_average_archive(archive: DataFrame) -> DataFrame:
    """Mean positive wait per archive date, rounded half to even, as an integer."""
    rows = scan_archive(archive).where(F.col("local_date").isNotNull() & (F.col("wait_time") > 0))
    daily = rows.groupBy(F.col("local_date").alias("data_local")).agg(
        F.bround(F.avg("wait_time"), 0).cast("int").alias("wait_time")
    )
    d = F.col("data_local")
    return daily.select("data_local", F.year(d).alias("year"), F.month(d).alias("month"),
                        F.dayofmonth(d).alias("day"), "wait_time")


def wait_percentiles(daily: DataFrame) -> DataFrame:
    """p5, p90 and p95 of the daily waits, linearly interpolated (exact ``percentile``).

    One value per calendar day enters the aggregate, so its buffer is
    bounded by the number of days in the archive.
    """
    p = F.percentile(F.col("wait_time"), F.array(F.lit(0.05), F.lit(0.90), F.lit(0.95)))
    return daily.agg(p.alias("__p")).select(
        F.col("__p")[0].alias("p5"), F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p95")
    )


def crowd_score(daily: DataFrame, percentiles: DataFrame | None = None) -> DataFrame:
    """Scale each day's wait between p5 and p95 (0 to 1) and flag extreme and highlighted days.

    The percentiles are a one-row aggregate read as scalar subqueries, so no
    join is needed. The score is null when p95 equals p5.
    """
    pct = wait_percentiles(daily) if percentiles is None else percentiles
    p5, p90, p95 = (pct.select(c).scalar() for c in ("p5", "p90", "p95"))
    w = F.col("wait_time")
    clamped = F.least(F.greatest(w.cast("double"), p5), p95)
    return daily.select(
        "data_local",
        "wait_time",
        F.try_divide(clamped - p5, F.nullif(p95 - p5, F.lit(0.0))).alias("score"),
        (w > p95).alias("extreme"),
        ((w > p90) | (w < LOW_HIGHLIGHT)).alias("highlighted"),
    )


def crowd_level(daily: DataFrame, lo: int = 20, hi: int = 60) -> DataFrame:
    """Place each daily wait on a fixed scale (0 to 1) and name the nearest 20-60 tick.

    A wait exactly halfway between ticks takes the higher tick.
    """
    w = F.col("wait_time").cast("double")
    level = (F.least(F.greatest(w, F.lit(float(lo))), F.lit(float(hi))) - lo) / float(hi - lo)
    first, last = CROWD_TICKS[0][0], CROWD_TICKS[-1][0]
    step = CROWD_TICKS[1][0] - CROWD_TICKS[0][0]
    tick_clamped = F.least(F.greatest(w, F.lit(float(first))), F.lit(float(last)))
    idx = F.floor((tick_clamped - first) / step + 0.5).cast("int") + 1
    labels = F.array(*[F.lit(name) for _, name in CROWD_TICKS])
    return daily.select(
        "park_id", "data_local", "wait_time",
        level.alias("level"),
        F.when(F.col("wait_time").isNotNull(), F.element_at(labels, idx)).alias("label"),
    )


def month_grid(daily: DataFrame) -> DataFrame:
    """Each park-month with data as 6 weeks x 7 weekdays (Monday = 0) of day and wait."""
    d = F.col("data_local")
    cells = daily.select(
        "park_id",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        monday_week_of_month(d).alias("week_of_month"),
        F.weekday(d).alias("weekday"),
        F.dayofmonth(d).alias("day"),
        "wait_time",
    )
    months = cells.select("park_id", "year", "month").distinct()
    spine = months.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("week_of_month")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    keys = ["park_id", "year", "month", "week_of_month", "weekday"]
    return spine.join(cells, keys, "left").select(*keys, "day", "wait_time")


def _day_month_text(d):
    return F.format_string("%d/%d", F.dayofmonth(d), F.month(d))


def year_grid(daily: DataFrame) -> DataFrame:
    """Each archive year as %W weeks x weekdays, only weeks holding data, with 'd/m' texts."""
    d = F.col("data_local")
    cells = daily.select(
        F.year(d).alias("year"),
        monday_week_of_year(d).alias("week"),
        F.weekday(d).alias("weekday"),
        "data_local",
        "wait_time",
        _day_month_text(d).alias("text"),
    )
    weeks = cells.select("year", "week").distinct()
    spine = weeks.select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    keys = ["year", "week", "weekday"]
    return spine.join(cells, keys, "left").select(*keys, "data_local", "wait_time", "text")


def week_month(daily: DataFrame) -> DataFrame:
    """The month most of each %W week's dated days fall in; a tie takes the smaller month."""
    d = F.col("data_local")
    days = daily.select(F.year(d).alias("year"), monday_week_of_year(d).alias("week"), F.month(d).alias("month"))
    counts = days.groupBy("year", "week", "month").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("year", "week").agg(
        F.max_by("month", F.struct(F.col("n"), -F.col("month"))).alias("month")
    )


def month_anchor(weeks: DataFrame) -> DataFrame:
    """Per (year, month): the last week it dominates, where the calendar prints its name."""
    names = F.array(*[F.lit(m.upper()) for m in MONTH_NAMES])
    anchors = weeks.groupBy("year", "month").agg(F.max("week").alias("week"))
    return anchors.select("year", "month", "week", F.element_at(names, F.col("month")).alias("name"))


def crowd_calendar_year(archive: DataFrame) -> DataFrame:
    """The archive's year calendar: grid cells with scores, flags and month labels.

    Percentiles are taken over all years together.
    """
    daily = daily_average_archive(archive)
    grid = year_grid(daily)
    scores = crowd_score(daily).select("data_local", "score", "extreme", "highlighted")
    anchors = month_anchor(week_month(daily)).select(
        "year", "week", F.lit(0).alias("weekday"), F.col("name").alias("month_label")
    )
    out = grid.join(scores, "data_local", "left").join(anchors, ["year", "week", "weekday"], "left")
    return out.select("year", "week", "weekday", "data_local", "wait_time", "text",
                      "score", "extreme", "highlighted", "month_label")


def calendar_labels(daily: DataFrame) -> DataFrame:
    """Portuguese month and weekday names and the cell texts printed by the calendars."""
    d = F.col("data_local")
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekdays = F.array(*[F.lit(w) for w in WEEKDAY_LABELS])
    return daily.select(
        "park_id",
        "data_local",
        F.element_at(months, F.month(d)).alias("month_name"),
        F.element_at(weekdays, F.weekday(d) + 1).alias("weekday_label"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day_text"),
        F.concat(F.col("wait_time").cast("string"), F.lit("m")).alias("wait_text"),
        _day_month_text(d).alias("year_text"),
    )
