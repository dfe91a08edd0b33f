"""Per-minute deduplication of overlapping loads.

Written as aggregations, not windows: ``min`` of a struct whose leading
fields are the ordering keys picks the first row of each group. Few samples
share a minute, so rows are dealt out by ride and minute before they are
aggregated: a partial aggregate would hold all rows of an input split in
memory to remove next to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS


def minute_of(ts: str = "timestamp_utc"):
    return F.date_trunc("minute", F.col(ts))


MINUTE_KEYS = ["park_id", "ride_id", "__minute"]


def dedup_minute(obs: DataFrame) -> DataFrame:
    """Keep the first sample per (park_id, ride_id, UTC minute); the row keeps its seconds.

    First = earliest timestamp_utc, then smaller wait_time (nulls last), then
    ride_name; the remaining columns break any further tie, so the result does
    not depend on input order or partitioning, and running it twice changes
    nothing.
    """
    rest = [c for c in FACT_COLUMNS if c not in ("park_id", "ride_id", "timestamp_utc", "wait_time", "ride_name")]
    pick = F.min(
        F.struct(
            F.col("timestamp_utc"),
            F.col("wait_time").isNull().alias("__wnull"),
            F.col("wait_time"),
            F.col("ride_name"),
            *[F.col(c) for c in rest],
        )
    ).alias("__row")
    grouped = obs.withColumn("__minute", minute_of()).repartition(*MINUTE_KEYS).groupBy(*MINUTE_KEYS).agg(pick)
    return grouped.select(
        *[F.col("park_id") if c == "park_id" else F.col("ride_id") if c == "ride_id" else F.col(f"__row.{c}") for c in FACT_COLUMNS]
    )


def duplicate_report(obs: DataFrame) -> DataFrame:
    """Per park: rows before, rows after per-minute dedup, and rows removed.

    Two aggregation steps: count per (park, ride, minute), then per park. The number of
    partitions is given, so that small ones aren't merged: keys take some twenty times
    the memory that they take in a shuffle.
    """
    keys = obs.select("park_id", "ride_id", minute_of().alias("__minute"))
    dealt = keys.repartition(int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *MINUTE_KEYS)
    per_minute = dealt.groupBy(*MINUTE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    out = per_minute.groupBy("park_id").agg(
        F.sum("n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    )
    return out.withColumn("removed", F.col("rows_before") - F.col("rows_after"))
