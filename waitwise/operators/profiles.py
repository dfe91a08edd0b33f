"""Dashboard aggregates over the fact table, for all parks in one job.

Every aggregate groups by ``park_id`` first and uses built-in partial
aggregation, so each task combines its own rows before the shuffle and a
park holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.names import replace_exact
from waitwise.functions.time import iso_week_adjusted, monday_week_of_month, monday_week_of_year
from waitwise.operators.observations import mask_closed, with_local_time

DASHBOARD_ALIASES = "dashboard"


def list_parks(obs: DataFrame) -> DataFrame:
    """Distinct (park_id, park_name) pairs with their rank by name, then id.

    The distinct pairs are few (one per park and spelling); the ranking
    window runs over them only.
    """
    pairs = obs.select("park_id", "park_name").distinct()
    rank = F.row_number().over(Window.orderBy("park_name", "park_id"))
    return pairs.withColumn("rank", rank.cast("int"))


def _dashboard_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    return replace_exact(df, "ride_name", "name", aliases, [DASHBOARD_ALIASES])


def hourly_profile(obs: DataFrame, venues: DataFrame, aliases: DataFrame,
                   lo: int = 8, hi: int = 22) -> DataFrame:
    """Unrounded mean positive wait per (park_id, dashboard name, local hour lo..hi)."""
    local = with_local_time(obs.select("park_id", "ride_name", "wait_time", "timestamp_utc"), venues)
    kept = local.where((F.col("wait_time") > 0) & F.col("hour").between(lo, hi))
    named = _dashboard_names(kept, aliases)
    return named.groupBy("park_id", "name", F.col("hour").cast("int").alias("hour")).agg(
        F.avg("wait_time").alias("wait_time")
    )


def list_rides(profile: DataFrame) -> DataFrame:
    """Sorted distinct (park_id, name) of an hourly profile: the ride picker of the dashboard."""
    return profile.select("park_id", "name").distinct().orderBy("park_id", "name")


def peak_hours(profile: DataFrame, k: int = 3) -> DataFrame:
    """Each ride's k busiest hours (ties by the earlier hour); rides with fewer hours get none.

    The window partitions the profile (at most 24 rows per ride), never fact rows.
    """
    by_ride = Window.partitionBy("park_id", "name")
    ranked = profile.withColumn(
        "rank", F.row_number().over(by_ride.orderBy(F.col("wait_time").desc(), F.col("hour").asc()))
    ).withColumn("__hours", F.count(F.lit(1)).over(by_ride))
    return ranked.where((F.col("__hours") >= k) & (F.col("rank") <= k)).select(
        "park_id", "name", F.col("rank").cast("int").alias("rank"), "hour", "wait_time"
    )


def with_calendar_parts(daily: DataFrame, date_col: str = "data_local") -> DataFrame:
    d = F.col(date_col)
    return (
        daily.withColumn("year", F.year(d))
        .withColumn("month", F.month(d))
        .withColumn("day", F.dayofmonth(d))
        .withColumn("day_of_week", F.date_format(d, "EEEE"))
        .withColumn("week_of_year", iso_week_adjusted(d))
    )


def daily_average(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Mean positive wait per park and local date, rounded half away from zero, with calendar parts."""
    local = with_local_time(obs.select("park_id", "wait_time", "timestamp_utc"), venues)
    daily = (
        local.where(F.col("wait_time") > 0)
        .groupBy("park_id", F.col("local_date").alias("data_local"))
        .agg(F.round(F.avg("wait_time"), 0).cast("int").alias("wait_time"))
    )
    return with_calendar_parts(daily).select(
        "park_id", "data_local", "year", "month", "day", "day_of_week", "week_of_year", "wait_time"
    )


def day_heatmap(obs: DataFrame, venues: DataFrame, aliases: DataFrame, bucket: int = 60,
                lo: int = 8, hi: int = 22) -> DataFrame:
    """Rounded mean wait per park, local date, dashboard name, hour and minute bucket.

    Zeros, negatives and outliers count; hours lo..hi; bucket is 15, 30 or 60.
    """
    if bucket not in (15, 30, 60):
        raise ValueError("bucket must be 15, 30 or 60 minutes")
    local = with_local_time(obs.select("park_id", "ride_name", "wait_time", "timestamp_utc"), venues)
    kept = local.where(F.col("hour").between(lo, hi))
    named = _dashboard_names(kept, aliases).withColumn(
        "minute_bucket", (F.floor(F.col("minute") / bucket) * bucket).cast("int")
    )
    return heatmap_cells(named.withColumnRenamed("local_date", "data_local"), F.avg("wait_time"))


def heatmap_cells(rows: DataFrame, mean: F.Column) -> DataFrame:
    """One heatmap cell per park, date, name, hour and minute bucket of ``rows``, holding the rounded ``mean``."""
    cells = rows.groupBy("park_id", "data_local", "name", F.col("hour").cast("int").alias("hour"), "minute_bucket").agg(
        F.round(mean, 0).cast("int").alias("wait_time"))
    return cells.select(
        "park_id", "data_local", "name", "hour", "minute_bucket",
        F.format_string("%02d:%02d", F.col("hour"), F.col("minute_bucket")).alias("label"),
        "wait_time",
    )


def heatmap_matrix(heatmap: DataFrame, bucket: int = 60, start_hour: int = 8, hours: int = 15) -> DataFrame:
    """One row per (park, date, ride) with a fixed array of time cells from ``start_hour``.

    Cell i is the slot starting at start_hour + i * bucket minutes; slots
    with no row, a null or a wait of 0 or less are null (a stoppage or gap).
    A group holds at most ``hours * 60 / bucket`` cells, so collecting them
    per group is bounded.
    """
    n = hours * 60 // bucket
    slot = ((F.col("hour") - start_hour) * (60 // bucket) + F.col("minute_bucket") / bucket).cast("int")
    positive = mask_closed(F.col("wait_time"))
    grouped = heatmap.groupBy("park_id", "data_local", "name").agg(
        F.map_from_entries(F.collect_list(F.struct(slot.alias("k"), positive.alias("v")))).alias("__cells")
    )
    cells = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.element_at(F.col("__cells"), i))
    return grouped.select("park_id", "data_local", "name", cells.cast("array<int>").alias("cells"))


def heatmap_by_time(heatmap: DataFrame) -> DataFrame:
    """One row per (park, date, time slot) with the waits of all rides of that park and date, ordered by name.

    Missing cells and waits of 0 or less are null. Rows without a ride name
    keep their slot but are not listed. A group holds one park's rides of a day.
    """
    day = ["park_id", "data_local"]
    names = heatmap.groupBy(*day).agg(F.sort_array(F.collect_set("name")).alias("rides"))
    cell = F.when(F.col("name").isNotNull(), F.struct("name", mask_closed(F.col("wait_time")).alias("wait")))
    slots = heatmap.groupBy(*day, "label").agg(F.map_from_entries(F.collect_list(cell)).alias("__cells"))
    same_day = slots["park_id"].eqNullSafe(names["park_id"]) & (slots["data_local"] == names["data_local"])
    return slots.join(names, same_day).select(
        slots["park_id"], slots["data_local"], "label", "rides",
        F.transform("rides", lambda name: F.element_at(F.col("__cells"), name)).alias("waits"),
    )


def day_curve(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Unrounded mean wait over all rides per park, local date and local ``HH:MM``; all hours."""
    local = with_local_time(obs.select("park_id", "wait_time", "timestamp_utc"), venues)
    return local.groupBy(
        "park_id",
        F.col("local_date").alias("data_local"),
        F.date_format("local_ts", "HH:mm").alias("hhmm"),
    ).agg(F.avg("wait_time").alias("wait_time"))


def available_years(daily: DataFrame) -> DataFrame:
    """Per park, local years with a daily average; ``is_latest`` marks the default choice."""
    years = daily.select("park_id", F.col("year").cast("int").alias("year")).distinct()
    latest = F.max("year").over(Window.partitionBy("park_id"))
    return years.withColumn("is_latest", F.col("year") == latest)


def daily_coverage(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Samples and distinct rides per park and local date over each park's full span.

    Dates in the span without samples get zeros and ``missing``. Counts are
    aggregated first; the date spine (parks x days) is small.
    """
    local = with_local_time(obs.select("park_id", "ride_id", "timestamp_utc"), venues)
    per_ride = local.groupBy("park_id", "local_date", "ride_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_ride.groupBy("park_id", F.col("local_date").alias("data_local")).agg(
        F.sum("n").cast("bigint").alias("samples"),
        F.count("ride_id").cast("bigint").alias("rides"),
    )
    spans = per_day.groupBy("park_id").agg(F.min("data_local").alias("lo"), F.max("data_local").alias("hi"))
    spine = spans.select("park_id", F.explode(F.sequence("lo", "hi")).alias("data_local"))
    out = spine.join(per_day, ["park_id", "data_local"], "left")
    return out.select(
        "park_id",
        "data_local",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.col("samples").isNull().alias("missing"),
    )


def wait_quartiles_approx(obs: DataFrame, venues: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of positive waits per park, ride and local hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    map-side, so the cost stays linear however large a group is. Each value
    is an actual wait whose rank is within ``1/accuracy`` of the exact rank.
    """
    local = with_local_time(obs.select("park_id", "ride_id", "wait_time", "timestamp_utc"), venues)
    q = F.percentile_approx("wait_time", [0.25, 0.5, 0.75], accuracy)
    agg = (
        local.where(F.col("wait_time") > 0)
        .groupBy("park_id", "ride_id", F.col("hour").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("samples"), q.alias("__q"))
    )
    return agg.select(
        "park_id", "ride_id", "hour", "samples",
        F.col("__q")[0].cast("int").alias("q1"),
        F.col("__q")[1].cast("int").alias("q2"),
        F.col("__q")[2].cast("int").alias("q3"),
    )


def local_time_parts(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Every row's zone, local wall time, date, year, hour and minute."""
    local = with_local_time(obs.select("park_id", "ride_id", "timestamp_utc"), venues)
    return local.select(
        "park_id", "ride_id", "timestamp_utc", "zone", "local_ts", "local_date",
        F.col("year").cast("int"), F.col("hour").cast("int"), F.col("minute").cast("int"),
    )


def grid_weeks(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Per (park, local date) with data: adjusted ISO week, %W week of year, week of month."""
    local = with_local_time(obs.select("park_id", "timestamp_utc"), venues)
    dates = local.select("park_id", "local_date").distinct()
    d = F.col("local_date")
    return dates.select(
        "park_id", "local_date",
        iso_week_adjusted(d).alias("iso_week"),
        monday_week_of_year(d).alias("year_week"),
        monday_week_of_month(d).alias("month_week"),
    )
