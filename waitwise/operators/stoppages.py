"""Stoppages: when a ride was closed or showed no wait although its park was open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.dims import small, with_zone
from waitwise.functions.time import MICROS_PER_DAY, ts_to_second
from waitwise.operators.localtime import with_local_parts
from waitwise.sources.calendar import load_operating_calendar


def in_opening_hours(obs: DataFrame, venues: DataFrame, operating_days: DataFrame, lo: int = 8, hi: int = 22) -> DataFrame:
    """Rows sampled while their park was open, with ``local_date``.

    Parks with a calendar follow its opening and closing times; others count
    as open in the local hours ``lo`` to ``hi``.
    """
    local = with_local_parts(with_zone(obs, venues), venues, parts=("local_micros", "local_date", "hour"))
    known = small(operating_days.select(F.col("park_id").alias("__known")).distinct())
    calendar = small(load_operating_calendar(operating_days).where("valid").select(
        F.col("park_id").alias("__park"), F.col("date").alias("__date"), "opening_us", "closing_us"))
    rows = local.join(known, F.col("park_id") == F.col("__known"), "left").join(
        calendar, (F.col("park_id") == F.col("__park")) & (F.col("local_date") == F.col("__date")), "left")
    time_of_day = F.pmod(F.col("local_micros"), F.lit(MICROS_PER_DAY))
    is_open = F.when(F.col("__known").isNull(), F.col("hour").between(lo, hi)).otherwise(
        time_of_day.between(F.col("opening_us"), F.col("closing_us")))
    return rows.where(is_open).select(*obs.columns, "local_date")


def ride_stoppages(obs: DataFrame, venues: DataFrame, operating_days: DataFrame) -> DataFrame:
    """Unbroken runs of stopped samples per ride and local date.

    A sample is stopped when the ride is flagged closed or shows no positive
    wait; rows of one second are one sample, stopped if all of them are.
    ``resumed_utc`` is the next running sample of that date, null if none
    follows. The windows hold one ride's samples of one day.
    """
    rows = in_opening_hours(obs.select("park_id", "ride_id", "wait_time", "is_open", "timestamp_utc"), venues, operating_days)
    running = F.coalesce(F.col("is_open"), F.lit(True)) & F.coalesce(F.col("wait_time") > 0, F.lit(False))
    samples = rows.groupBy("park_id", "ride_id", F.col("local_date").alias("data_local"), ts_to_second("timestamp_utc").alias("second")).agg(
        F.max(running).alias("running"))
    day = Window.partitionBy("park_id", "ride_id", "data_local").orderBy("second")
    marked = samples.withColumn("run", F.sum(F.col("running").cast("int")).over(day)).withColumn("next", F.lead("second").over(day))
    return marked.where(~F.col("running")).groupBy("park_id", "ride_id", "data_local", "run").agg(
        F.min("second").alias("started_utc"),
        F.max("second").alias("last_stopped_utc"),
        F.max_by("next", "second").alias("resumed_utc"),
        F.count(F.lit(1)).alias("samples"),
    ).drop("run")
