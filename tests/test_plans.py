"""Physical-plan checks: pushdown, broadcast dimensions, no Python in hot paths, no windows over fact rows."""

from __future__ import annotations

import re

import pytest

from waitwise import facts, jobs
from waitwise.operators import dedup, observations, rollup
from waitwise.plans import loading
from waitwise.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["hourly_profile", "daily_average", "day_heatmap", "day_curve", "dedup_minute",
                                  "keep_opening_hours", "local_time_parts", "duplicate_report"])
def test_fact_queries_stay_in_the_jvm(spark, root, name):
    p = plan(getattr(jobs, name)(spark, root))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    assert "SortMergeJoin" not in p


def test_hourly_profile_pushes_filters_and_broadcasts_dimensions(spark, root):
    p = plan(jobs.hourly_profile(spark, root))
    assert "PushedFilters: [IsNotNull(wait_time), GreaterThan(wait_time,0)" in p
    assert p.count("BroadcastHashJoin") >= 3
    assert "ReadSchema: struct<park_id:bigint,ride_name:string,wait_time:int,timestamp_utc:timestamp>" in p


def test_slice_day_prunes_by_park_and_utc_range(spark, root):
    p = plan(jobs.slice_day(spark, root))
    scans = [line for line in p.split("\n") if "wait_history.parquet" in line]
    assert scans and all("EqualTo(park_id,319)" in s and "GreaterThanOrEqual(timestamp" in s for s in scans)


def test_deduplication_aggregates_instead_of_windowing(spark, root):
    p = plan(jobs.dedup_minute(spark, root))
    assert "Window" not in p
    assert "partial_min" in p


@pytest.mark.parametrize("rows", [
    lambda obs, venues, aliases: dedup.dedup_minute(obs),
    lambda obs, venues, aliases: dedup.duplicate_report(obs),
    lambda obs, venues, aliases: facts.first_per_second(obs.withColumn("origin", facts.origin(facts.ARCHIVE))),
    lambda obs, venues, aliases: rollup.ride_cells(obs, venues, aliases),
    lambda obs, venues, aliases: observations.stored_keys(obs),
], ids=["dedup_minute", "duplicate_report", "first_per_second", "ride_cells", "stored_keys"])
def test_input_splits_are_not_aggregated_by_nearly_unique_keys(spark, root, rows):
    p = plan(rows(*(read_table(spark, root, name) for name in ("wait_history", "venues", "name_aliases"))))
    below = re.findall(r" Exchange hashpartitioning\((?:park_id|__pid).*\n(.*)", p)
    assert "Aggregate" not in "".join(below[-1:])


def test_poll_headers_are_broadcast(spark, root):
    p = plan(jobs.parse_poll_files(spark, root))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_loads_read_stored_rows_of_the_batch_days_only(spark, root):
    archive, attractions, stored = (read_table(spark, root, name) for name in ("archive_rows", "attractions", "wait_history"))
    p = plan(loading.load_archive_incremental_rows(archive, attractions, stored))
    assert "LeftSemi" in p and "LeftAnti" in p
