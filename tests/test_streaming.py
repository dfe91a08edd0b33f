"""Streams resume from their checkpoint and end equal to the batch result."""

from __future__ import annotations

import shutil

import pytest

from pyspark.sql import functions as F

from waitwise import jobs
from waitwise.operators.live import live_open_counts
from waitwise.operators.observations import new_rows_only
from waitwise.sources.tables import read_table
from waitwise.streaming.live import payload_fact_rows, run_live_ingest, run_live_status
from waitwise.streaming.polls import poll_fact_rows, run_poll_ingest


def _land(df, folder, parts, key):
    """Write ``df`` into ``parts`` staging folders, split on hash buckets of ``key``."""
    bucket = F.pmod(F.hash(key), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_live_ingest_survives_a_restart(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    payloads = read_table(spark, root, "live_payloads")
    staging = str(tmp_path / "staging")
    _land(payloads, staging, 3, F.col("received_at"))
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    venues, stored = read_table(spark, root, "venues"), read_table(spark, root, "wait_history")
    for i in range(3):
        for f in (tmp_path / "staging" / f"part-{i}").glob("*.parquet"):
            shutil.copy(f, landing / f"p{i}-{f.name}")
        result = run_live_ingest(spark, str(landing), venues, stored, work)
    batch = new_rows_only(payload_fact_rows(payloads, venues), stored)
    assert _rows(result) == _rows(batch)
    again = run_live_ingest(spark, str(landing), venues, stored, work)
    assert again.count() == result.count()


def test_live_status_equals_the_batch_view(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    payloads = read_table(spark, root, "live_payloads")
    attractions = read_table(spark, root, "attractions")
    staging = tmp_path / "staging"
    _land(payloads, str(staging), 2, F.col("received_at"))
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    for i in (1, 0):
        for f in (staging / f"part-{i}").glob("*.parquet"):
            shutil.copy(f, landing / f"p{i}-{f.name}")
        result = run_live_status(spark, str(landing), attractions, work)
    assert _rows(result) == _rows(live_open_counts(payloads, attractions))


def test_poll_stream_equals_batch(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    lines = read_table(spark, root, "poll_lines")
    venues, stored = read_table(spark, root, "venues"), read_table(spark, root, "wait_history")
    staging = tmp_path / "staging"
    _land(lines, str(staging), 2, F.col("source_file"))
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    for i in range(2):
        for f in (staging / f"part-{i}").glob("*.parquet"):
            shutil.copy(f, landing / f"p{i}-{f.name}")
        result = run_poll_ingest(spark, str(landing), venues, stored, work)
    batch = new_rows_only(poll_fact_rows(lines, venues), stored)
    assert _rows(result) == _rows(batch)
    keys = result.groupBy("park_id", "ride_id", F.date_trunc("second", "timestamp_utc")).count()
    assert keys.where("count > 1").count() == 0


@pytest.mark.parametrize("name", ["ingest_live_stream", "live_status_stream", "ingest_poll_stream"])
def test_streams_read_a_folder_of_part_files_like_one_file(spark, data_root, tmp_path, name):
    root = f"{data_root}/sf0.001"
    for table in ("live_payloads", "poll_lines", "venues", "attractions", "wait_history"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(2).write.parquet(f"{tmp_path}/{table}.parquet")
    expected = getattr(jobs, name)(spark, root).count()
    assert getattr(jobs, name)(spark, str(tmp_path)).count() == expected > 0
