"""Stored sums and counts that serve the dashboard's averages.

Sums and counts add up, averages don't. A rollup of the history therefore never changes when
new samples come: those get rollups of their own, by day, and the two are added when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.functions.names import replace_exact
from waitwise.operators.observations import with_local_time
from waitwise.operators.profiles import DASHBOARD_ALIASES, heatmap_cells, with_calendar_parts

DAY = ["park_id", "data_local"]
CELL = [*DAY, "hour", "minute_bucket", "name"]
MINUTE = [*DAY, "hour", "minute"]
SUMS = ["samples", "waits", "wait_sum", "positive_waits", "positive_sum"]


def _sums() -> list[Column]:
    wait, positive = F.col("wait_time"), F.when(F.col("wait_time") > 0, F.col("wait_time"))
    found = [F.count(F.lit(1)), F.count(wait), F.sum(wait), F.count(positive), F.sum(positive)]
    return [F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for value, name in zip(found, SUMS)]


def _dealt(rows: DataFrame, keys: list[str]):
    """Groups of rows dealt out by their keys first: a cell has few rows, so partial sums would fill memory and save little."""
    return rows.repartition(*keys).groupBy(*keys)


def ride_cells(obs: DataFrame, venues: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sums and counts per park, local date, hour, quarter of an hour and dashboard name."""
    local = with_local_time(obs.select("park_id", "ride_name", "wait_time", "timestamp_utc"), venues, ("local_date", "hour", "minute"))
    named = replace_exact(local, "ride_name", "name", aliases, [DASHBOARD_ALIASES])
    bucket = (F.floor(F.col("minute") / 15) * 15).cast("int")
    cells = named.select("park_id", F.col("local_date").alias("data_local"), "hour", bucket.alias("minute_bucket"), "name", "wait_time")
    return _dealt(cells, CELL).agg(*_sums())


def park_minutes(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Sums and counts over all rides per park, local date and local minute."""
    local = with_local_time(obs.select("park_id", "wait_time", "timestamp_utc"), venues, ("local_date", "hour", "minute"))
    return local.groupBy("park_id", F.col("local_date").alias("data_local"), "hour", "minute").agg(*_sums())


def added(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Rollup rows of several parts added up."""
    return _dealt(parts, keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMS])


def _mean(total: str, count: str) -> Column:
    return F.sum(total) / F.sum(count)


def rollup_profile(cells: DataFrame, lo: int = 8, hi: int = 22) -> DataFrame:
    """The hourly profile, from cells alone."""
    kept = cells.where((F.col("positive_waits") > 0) & F.col("hour").between(lo, hi))
    return kept.groupBy("park_id", "name", "hour").agg(_mean("positive_sum", "positive_waits").alias("wait_time"))


def rollup_daily_average(cells: DataFrame) -> DataFrame:
    """The daily averages with their calendar parts, from cells alone."""
    daily = cells.where("positive_waits > 0").groupBy(*DAY).agg(F.round(_mean("positive_sum", "positive_waits")).cast("int").alias("wait_time"))
    return with_calendar_parts(daily).select(*DAY, "year", "month", "day", "day_of_week", "week_of_year", "wait_time")


def rollup_heatmap(cells: DataFrame, bucket: int = 60, lo: int = 8, hi: int = 22) -> DataFrame:
    """The day heatmap, from cells alone."""
    wide = cells.where(F.col("hour").between(lo, hi)).withColumn("minute_bucket", (F.floor(F.col("minute_bucket") / bucket) * bucket).cast("int"))
    return heatmap_cells(wide, F.when(F.sum("waits") > 0, _mean("wait_sum", "waits")))


def rollup_day_curve(minutes: DataFrame) -> DataFrame:
    """The day curve, from park minutes alone."""
    wait = F.when(F.col("waits") > 0, F.col("wait_sum") / F.col("waits"))
    return minutes.select(*DAY, F.format_string("%02d:%02d", "hour", "minute").alias("hhmm"), wait.alias("wait_time"))
