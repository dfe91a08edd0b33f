"""Queue forecast: expected wait per ride, future date and local hour.

A multiplicative seasonal model of history. For every (park, ride, local
hour) the base level is the mean of its hourly cells (mean positive wait of
one ride in one local hour of one day). Each park also gets a weekday factor
and a month-of-year factor: the mean of cell / base over all of the park's
cells on that weekday, or in that calendar month over all years. Pooling
every ride and hour of a park keeps the factors stable where one ride's
cells are few. The forecast is base x weekday factor x month factor for the
``horizon_days`` dates after each park's last local date; at the home park
only days open in the operating calendar, and only hours inside opening
hours, are forecast.

Everything is grouped aggregation over (park, ride, date, hour) cells, so the
work is linear in the history and partial aggregation absorbs hot rides; the
factor tables have at most 7 and 12 rows per park.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise import HOME_PARK_ID
from waitwise.dims import small
from waitwise.operators.observations import with_local_time
from waitwise.sources.calendar import load_operating_calendar

HOUR_MICROS = 3_600_000_000
LONGEST_WAIT = 300  # minutes; larger values are sensor codes
SILENT_DAYS = 60


def hourly_cells(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Mean plausible wait (1 to 300 minutes) per (park, ride, local date, local hour)."""
    local = with_local_time(obs.select("park_id", "ride_id", "wait_time", "timestamp_utc"), venues)
    return (
        local.where(F.col("wait_time").between(1, LONGEST_WAIT))
        .groupBy("park_id", "ride_id", "local_date", F.col("hour").cast("int").alias("hour"))
        .agg(F.avg("wait_time").alias("cell_wait"))
    )


def seasonal_factors(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ride-hour base levels, park weekday factors, park month factors) of hourly cells."""
    base = cells.groupBy("park_id", "ride_id", "hour").agg(
        F.avg("cell_wait").alias("base"), F.count(F.lit(1)).alias("basis_days")
    )
    ratio = cells.join(base, ["park_id", "ride_id", "hour"]).withColumn("r", F.col("cell_wait") / F.col("base"))
    weekday = ratio.groupBy("park_id", F.weekday("local_date").alias("weekday")).agg(F.avg("r").alias("wfac"))
    month = ratio.groupBy("park_id", F.month("local_date").alias("month")).agg(F.avg("r").alias("mfac"))
    return base, weekday, month


def forecast_from_cells(cells: DataFrame, operating_days: DataFrame, horizon_days: int = 7,
                        park_id: int = HOME_PARK_ID) -> DataFrame:
    """Forecast the ``horizon_days`` after each park's last date of hourly ``cells``.

    A factor with no history counts as 1. Rides without a wait in their
    park's last ``SILENT_DAYS`` days count as closed for good and get no forecast.
    """
    base, weekday, month = seasonal_factors(cells)
    last = cells.groupBy("park_id").agg(F.max("local_date").alias("last_date"))
    recent = cells.join(last, "park_id").where(F.col("local_date") > F.date_sub("last_date", SILENT_DAYS))
    base = base.join(recent.select("park_id", "ride_id").distinct(), ["park_id", "ride_id"], "left_semi")
    dates = last.select(
        "park_id",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("forecast_date"),
    ).withColumn("weekday", F.weekday("forecast_date")).withColumn("month", F.month("forecast_date"))
    grid = (
        base.join(dates, "park_id")
        .join(weekday, ["park_id", "weekday"], "left")
        .join(month, ["park_id", "month"], "left")
    )
    cal = small(load_operating_calendar(operating_days.where(F.col("park_id") == park_id)).select(
        F.col("date").alias("__date"), "valid", "opening_us", "closing_us"
    ))
    with_cal = grid.join(cal, grid["forecast_date"] == cal["__date"], "left")
    hour_start = F.col("hour").cast("long") * HOUR_MICROS
    open_hour = F.col("valid") & (hour_start + HOUR_MICROS > F.col("opening_us")) & (hour_start <= F.col("closing_us"))
    kept = with_cal.where((F.col("park_id") != park_id) | F.coalesce(open_hour, F.lit(False)))
    expected = F.col("base") * F.coalesce("wfac", F.lit(1.0)) * F.coalesce("mfac", F.lit(1.0))
    return kept.select(
        "park_id",
        "ride_id",
        "forecast_date",
        F.col("weekday").cast("int").alias("weekday"),
        "hour",
        F.round(expected, 1).alias("expected_wait"),
        F.col("basis_days").cast("bigint").alias("basis_days"),
        F.when(F.col("mfac").isNotNull(), F.lit("ride_hour x weekday x month"))
        .otherwise(F.lit("ride_hour x weekday")).alias("basis"),
    )


def queue_forecast(obs: DataFrame, venues: DataFrame, operating_days: DataFrame,
                   horizon_days: int = 7, park_id: int = HOME_PARK_ID) -> DataFrame:
    """Forecast rows: park_id, ride_id, forecast_date, weekday, hour, expected_wait, basis_days, basis.

    The hourly cells feed three aggregations, so they are checkpointed once
    (to the session's checkpoint folder) instead of being recomputed from the
    fact table for each.
    """
    cells = hourly_cells(obs, venues).checkpoint(eager=True)
    return forecast_from_cells(cells, operating_days, horizon_days, park_id)


def forecast_backtest(obs: DataFrame, venues: DataFrame, operating_days: DataFrame,
                      holdout_days: int = 28, park_id: int = HOME_PARK_ID) -> DataFrame:
    """Held-out accuracy of the forecast, per park.

    Each park's last ``holdout_days`` of hourly cells are held out; the
    forecast is fitted on the earlier cells and compared with the held-out
    ones. ``baseline_mae`` is the error of the plain mean of the ride and
    hour, so ``mae < baseline_mae`` means the weekday and month factors help.
    Both errors are over the cells that have a forecast; ``unforecast`` counts
    the others. Columns: park_id, cells, unforecast, mae, baseline_mae, bias.
    """
    cells = hourly_cells(obs, venues).checkpoint(eager=True)
    last = cells.groupBy("park_id").agg(F.max("local_date").alias("__last"))
    marked = cells.join(last, "park_id").withColumn(
        "__held", F.col("local_date") > F.date_sub("__last", holdout_days)
    ).drop("__last")
    train = marked.where(~F.col("__held")).drop("__held")
    test = marked.where(F.col("__held")).drop("__held")
    fc = forecast_from_cells(train, operating_days, 2 * holdout_days, park_id).select(
        "park_id", "ride_id", F.col("forecast_date").alias("local_date"), "hour", "expected_wait"
    )
    plain = train.groupBy("park_id", "ride_id", "hour").agg(F.avg("cell_wait").alias("plain_wait"))
    scored = test.join(fc, ["park_id", "ride_id", "local_date", "hour"], "left").join(
        plain, ["park_id", "ride_id", "hour"], "left"
    )
    err = F.col("expected_wait") - F.col("cell_wait")
    return scored.groupBy("park_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.count_if(F.col("expected_wait").isNull()).cast("bigint").alias("unforecast"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(err.isNotNull(), F.abs(F.col("plain_wait") - F.col("cell_wait")))).alias("baseline_mae"),
        F.avg(err).alias("bias"),
    )
