"""Dimension helpers: broadcasting small tables only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise import HOME_PARK_ID

# Largest dimension broadcast on a hint. Bigger tables are joined normally
# and adaptive execution chooses the strategy from run-time sizes.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (an upper bound for scans, filters and projections)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its estimated size is at most ``limit`` bytes, else return it unhinted.

    The estimate comes from file sizes in the optimized plan, so the check
    runs no job; dimensions read from files get the hint only when their
    files are small.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def park_zones(venues: DataFrame) -> DataFrame:
    """(park_id, zone, park_name) from the venue list."""
    return venues.select("park_id", F.col("timezone").alias("zone"), F.col("park_name").alias("venue_name"))


def with_zone(df: DataFrame, venues: DataFrame, column: str = "zone") -> DataFrame:
    """Add each row's park zone from ``venues``; parks absent there get UTC.

    The row's own ``timezone`` column is not consulted.
    """
    z = small(venues.select(F.col("park_id").alias("__venue_pid"), F.col("timezone").alias("__venue_zone")))
    out = df.join(z, df["park_id"] == z["__venue_pid"], "left")
    return out.withColumn(column, F.coalesce(F.col("__venue_zone"), F.lit("UTC"))).drop("__venue_pid", "__venue_zone")


def allow_list_ids(attractions: DataFrame, list_name: str) -> DataFrame:
    """ride_id of every attraction whose allow_lists holds ``list_name``."""
    return (
        attractions.where(F.array_contains("allow_lists", list_name))
        .select("ride_id")
        .distinct()
    )


def keep_allowed(df: DataFrame, attractions: DataFrame, list_name: str, id_col: str = "ride_id") -> DataFrame:
    """Semi-join ``df`` to the rides of an allow-list."""
    ids = small(allow_list_ids(attractions, list_name).withColumnRenamed("ride_id", "__rid"))
    return df.join(ids, df[id_col] == ids["__rid"], "left_semi")


def home_calendar(operating_days: DataFrame, park_id: int = HOME_PARK_ID) -> DataFrame:
    """Operating days of one park, for joins on local date."""
    return operating_days.where(F.col("park_id") == park_id)
