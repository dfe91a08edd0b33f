"""A dashboard rollup that takes in live snapshots as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from waitwise import facts
from waitwise.dims import small
from waitwise.operators.observations import with_local_time
from waitwise.operators.rollup import CELL, DAY, MINUTE, added, park_minutes, ride_cells
from waitwise.streaming.live import path_exists, run_live_ingest


def _write_both(rows: DataFrame, venues: DataFrame, aliases: DataFrame, folder: str, part: str) -> None:
    ride_cells(rows, venues, aliases).write.mode("overwrite").parquet(f"{folder}/cells/{part}")
    park_minutes(rows, venues).write.mode("overwrite").parquet(f"{folder}/minutes/{part}")


def renew_days(spark: SparkSession, table: str, batch_id: int, venues: DataFrame, aliases: DataFrame, folder: str) -> None:
    """Roll up again the park days that a batch of ``table`` touches, from all its rows so far."""
    batches = facts.stored_batches(spark, table).where(F.col("batch_id") <= batch_id)
    mine = batches.where(F.col("batch_id") == batch_id)
    days = with_local_time(mine.select("park_id", "timestamp_utc", facts.MONTH), venues, ("local_date",))
    months = small(days.select("park_id", facts.MONTH).distinct().where(F.col(facts.MONTH) > 0))
    # A local day can reach into the next or the last UTC month; all rows of its park near it are in one of these.
    near = batches.join(_with_neighbours(months), ["park_id", facts.MONTH], "left_semi")
    touched = small(days.select("park_id", "local_date").distinct())
    rows = with_local_time(facts.first_per_second(near), venues, ("local_date",)).join(touched, ["park_id", "local_date"], "left_semi").persist()
    try:
        _write_both(rows.drop("local_date", "zone"), venues, aliases, folder, f"batch_id={batch_id}")
    finally:
        rows.unpersist()


def _with_neighbours(months: DataFrame) -> DataFrame:
    first = F.make_date(F.floor(F.col(facts.MONTH) / 100).cast("int"), F.col(facts.MONTH) % 100, F.lit(1))
    around = F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: F.add_months(first, k))).alias("month")
    pairs = months.select("park_id", around).select("park_id", (F.year("month") * 100 + F.month("month")).alias(facts.MONTH))
    return F.broadcast(pairs.distinct().where(F.col(facts.MONTH) > 0))


def run_rollup(spark: SparkSession, source: str, history: DataFrame, venues: DataFrame, aliases: DataFrame, work: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the payload files of ``source`` into the rollup under ``work`` and return its ride cells.

    The history is rolled up once, when ``work`` is new. Each batch then renews only the park
    days that it touches, and reads only what landed since. A restart goes on where the
    last batch ended.
    """
    base, landed = f"{work}/history", f"{work}/landed"
    if not path_exists(spark, f"{base}/minutes/all/_SUCCESS"):
        _write_both(history, venues, aliases, base, "all")
    run_live_ingest(spark, source, venues, history, work, max_files_per_trigger,
                    after=lambda batch_id: renew_days(spark, f"{work}/facts", batch_id, venues, aliases, landed))
    return read_rollup(spark, work, "cells")


def read_rollup(spark: SparkSession, work: str, part: str) -> DataFrame:
    """The current ``cells`` or ``minutes`` of a rollup: those of the history and, by day, the last ones of the landed snapshots."""
    keys = {"cells": CELL, "minutes": MINUTE}[part]
    history = spark.read.parquet(f"{work}/history/{part}/all")
    if not path_exists(spark, f"{work}/landed/{part}"):
        return history
    landed = spark.read.schema(StructType([*history.schema.fields, StructField("batch_id", LongType())])).parquet(f"{work}/landed/{part}")
    last = small(landed.groupBy(*DAY).agg(F.max("batch_id").alias("batch_id")))
    return added(history.unionByName(landed.join(last, [*DAY, "batch_id"]).drop("batch_id")), keys)
