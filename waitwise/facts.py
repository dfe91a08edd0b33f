"""The fact table on disk: folders by park and UTC month, and rows that know where they came from.

Sources overlap, so one sample can arrive several times, in any order and in different
loads. Batches therefore store their rows with their ``origin``, and the row that
counts for a (park, ride, second) is chosen when the table is read. What a
reader gets depends on the rows alone, not on how they were split into
batches, and no batch has to look at what earlier ones wrote. :func:`compact`
writes the chosen rows to a table of their own, which reads faster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS
from waitwise.functions.time import ts_to_second

MONTH = "utc_month"
POLLS, ARCHIVE, LIVE = 1, 2, 3
FACT_SCHEMA = ("park_id BIGINT, park_name STRING, land STRING, ride_id BIGINT, ride_name STRING, "
               "wait_time INT, is_open BOOLEAN, timestamp_utc TIMESTAMP, timezone STRING")
ORIGIN_TYPE = "STRUCT<source: INT, file: STRING, at: TIMESTAMP, place: BIGINT>"
STORED_SCHEMA = f"{FACT_SCHEMA}, origin {ORIGIN_TYPE}, {MONTH} INT"


def origin(source: int, file: Column | None = None, at: Column | None = None, place: Column | None = None) -> Column:
    """Where a row came from. Origins order the rows of one second: by source, then file, instant and place."""
    empty = F.lit(None)
    fields = [F.lit(source), empty if file is None else file, empty if at is None else at, empty if place is None else place]
    return F.struct(*fields).cast(ORIGIN_TYPE).alias("origin")


def utc_month(ts: Column) -> Column:
    """The UTC month of an instant as a number, such as 202604; 0 for null."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def first_per_second(rows: DataFrame) -> DataFrame:
    """Of the rows with the same (park, ride, UTC second), the one with the first origin.

    Equal origins go by instant, wait, name and flag, nulls last. Rows are dealt out
    by key before they are aggregated, since a partial aggregate would sort all
    rows of an input split in memory.
    """
    ties = [c for name in ("timestamp_utc", "wait_time", "ride_name", "is_open") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    row = F.min(F.struct("origin", *ties, "park_name", "land", "timezone")).alias("first")
    keys = ["park_id", "ride_id", "second"]
    found = rows.withColumn("second", ts_to_second("timestamp_utc")).repartition(*keys).groupBy(*keys).agg(row)
    return found.select(*[c if c in ("park_id", "ride_id") else f"first.{c}" for c in FACT_COLUMNS], "first.origin")


def _by_park_and_month(rows: DataFrame):
    """A writer into one folder per park and month; large folders are shared out among tasks."""
    return rows.withColumn(MONTH, utc_month(F.col("timestamp_utc"))).hint("rebalance", "park_id", MONTH).write.partitionBy("park_id", MONTH)


def append(rows: DataFrame, table: str) -> None:
    """Append fact rows to ``table``; no rows, no files."""
    _by_park_and_month(rows.select(*FACT_COLUMNS)).mode("append").parquet(table)


def read(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table written by :func:`append`, with their ``utc_month`` for pruning."""
    return spark.read.schema(f"{FACT_SCHEMA}, {MONTH} INT").parquet(table)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store a batch's rows with their origins; a batch written again replaces itself."""
    _by_park_and_month(rows.select(*FACT_COLUMNS, "origin")).mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{table}/batch_id={batch_id}")


def stored_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows that batches have stored in ``table``, with their batch."""
    return spark.read.schema(f"{STORED_SCHEMA}, batch_id BIGINT").parquet(table)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """One row per (park, ride, UTC second) of all batches in ``table``."""
    return first_per_second(stored_batches(spark, table)).select(*FACT_COLUMNS)


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write what :func:`read_batches` gives for ``table`` into ``target``, as its first batch.

    ``table`` stays as it is, so readers can change over when the new table is complete.
    """
    rows = stored_batches(spark, table)
    write_batch(first_per_second(rows), target, rows.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0])
