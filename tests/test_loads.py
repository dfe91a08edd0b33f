"""Loads into the fact table and the file sinks."""

from __future__ import annotations

import glob
import gzip
import json

import pytest
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS, facts, jobs
from waitwise.plans import cleaning, loading
from waitwise.sinks import write_archive_months
from waitwise.sources.tables import read_table


def _seed(spark, root, path):
    facts.append(read_table(spark, root, "wait_history"), path)


def test_archive_load_is_idempotent(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    table = str(tmp_path / "facts")
    _seed(spark, root, table)
    before = spark.read.parquet(table).count()
    expected = jobs.load_archive_incremental(spark, root).count()
    first = loading.run_append(jobs.load_archive_incremental(spark, root, table=None), table)
    assert first == expected > 0
    assert spark.read.parquet(table).count() == before + first
    again = loading.load_archive_incremental_rows(read_table(spark, root, "archive_rows"), read_table(spark, root, "attractions"),
                                                  spark.read.parquet(table))
    assert again.count() == 0


def test_other_parks_load_is_idempotent(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    table = str(tmp_path / "facts")
    _seed(spark, root, table)
    rows = loading.load_other_parks_rows(read_table(spark, root, "poll_lines"), read_table(spark, root, "venues"),
                                         spark.read.parquet(table))
    n = loading.run_append(rows, table)
    assert n == jobs.load_other_parks(spark, root).count()
    rerun = loading.load_other_parks_rows(read_table(spark, root, "poll_lines"), read_table(spark, root, "venues"),
                                          spark.read.parquet(table))
    assert rerun.count() == 0


def test_empty_backfill_appends_nothing(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    table = str(tmp_path / "facts")
    rows = jobs.backfill_home_gap(spark, root, start="1990-01-01", end="1990-01-02")
    assert loading.run_append(rows, table) == 0
    assert not glob.glob(f"{table}/*")


def test_backfill_rows_follow_the_rules(spark, data_root):
    rows = jobs.backfill_home_gap(spark, f"{data_root}/sf0.01")
    local_hours = rows.select(F.hour(F.convert_timezone(F.current_timezone(), F.lit("America/Sao_Paulo"), "timestamp_utc")).alias("h"))
    assert local_hours.where("h < 10 OR h > 18").count() == 0
    assert rows.where("wait_time > 300").count() == 0
    assert rows.where("wait_time = 0 AND is_open").count() == 0
    assert rows.where("land IS NULL OR park_id <> 319").count() == 0


def test_jsonl_round_trip(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    out = str(tmp_path / "jsonl")
    back = jobs.export_observations_jsonl(spark, root, out=out)
    src = read_table(spark, root, "wait_history").withColumn("timestamp_utc", F.date_trunc("second", "timestamp_utc"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.select(*FACT_COLUMNS).collect()), key=repr)
    first_file = sorted(glob.glob(f"{out}/*.json.gz"))[0]
    record = json.loads(gzip.open(first_file, "rt", encoding="utf-8").readline())
    assert set(record) == set(FACT_COLUMNS)
    assert len(record["timestamp_utc"]) == 19


def test_archive_months_are_replaced_whole(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    out = str(tmp_path / "archive")
    full = jobs.clean_home_polls(spark, root)
    write_archive_months(full, out)
    months = full.select("year", "month").distinct().orderBy("year", "month").collect()
    assert len(months) >= 2
    y, m = months[0].year, months[0].month
    one = full.where((F.col("year") == y) & (F.col("month") == m)).limit(1)
    write_archive_months(one, out)
    back = spark.read.parquet(out)
    assert back.where((F.col("year") == y) & (F.col("month") == m)).count() == 1
    assert back.count() == full.count() - full.where((F.col("year") == y) & (F.col("month") == m)).count() + 1


def test_yearly_consolidation_ranks_every_row(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    out = str(tmp_path / "yearly")
    rows = jobs.consolidate_yearly_archive(spark, root, out=out)
    per_year = rows.groupBy("year").agg(F.count("*").alias("n"), F.min("sort_rank").alias("lo"),
                                        F.max("sort_rank").alias("hi"), F.countDistinct("sort_rank").alias("d")).collect()
    assert per_year and all(r.lo == 1 and r.hi == r.n == r.d for r in per_year)
    assert {r.year for r in per_year} <= {2023, 2024, 2025, 2026}
    ordered = rows.orderBy("year", "sort_rank").select("year", "data_local").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a.year == b.year and a.data_local and b.data_local:
            assert a.data_local <= b.data_local
    assert glob.glob(f"{out}/year=*/*.csv")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_report_accounts_for_every_row(spark, data_root, tmp_path, folder):
    root = f"{data_root}/{folder}"
    t = lambda n: read_table(spark, root, n)
    out = jobs.unify_home_history(spark, root, work=str(tmp_path / "work"))
    report = {r.source: r for r in jobs.home_history_report(spark, root).collect()}
    assert {tuple(r) for r in report.values()} == {tuple(r) for r in spark.read.parquet(f"{tmp_path}/work/report").collect()}
    assert set(report) == {"polls", "export 1", "export 2", "export 3"}
    assert all(r.rows_in == r.undated + r.duplicates + r.closed + r.bad_wait + r.kept for r in report.values())
    union = cleaning.unified_sources(t("poll_lines"), t("export_named"), t("export_api"), t("export_split"), t("attractions"), t("name_aliases"))
    assert sum(r.rows_in for r in report.values()) == union.count()
    assert sum(r.undated for r in report.values()) == union.where("local_ts IS NULL").count()
    assert sum(r.kept for r in report.values()) == out.count() == spark.read.parquet(f"{tmp_path}/work/archive").count()
    assert out.groupBy("id", "data_local", "hora_local").count().where("count > 1").count() == 0


def test_yearly_rank_order_equals_a_python_sort(spark, data_root):
    root = f"{data_root}/odd"
    rows = jobs.consolidate_yearly_archive(spark, root).collect()
    paths = {r.source_file for r in read_table(spark, root, "archive_rows").collect()}
    assert paths
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r)
    for year, items in by_year.items():
        ranked = [(r.data_local, r.hora_local, r.id) for r in sorted(items, key=lambda r: r.sort_rank)]
        dates = [d for d, _, _ in ranked]
        with_dates = [d for d in dates if d is not None]
        assert with_dates == sorted(with_dates)
        assert all(d is None for d in dates[len(with_dates):])
