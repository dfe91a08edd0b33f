"""The fact table by park and month, loads into it, streams in any split, and what is rebuilt from backups."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.helpers import facts as fact_rows
from waitwise import FACT_COLUMNS, facts, jobs
from waitwise.functions.names import name_key_text
from waitwise.functions.time import ts_to_second
from waitwise.operators import rollup
from waitwise.operators.observations import new_rows_only
from waitwise.plans import loading
from waitwise.sources.tables import read_table
from waitwise.streaming.live import payload_fact_rows, run_live_ingest
from waitwise.streaming.polls import poll_fact_rows, run_poll_ingest
from waitwise.streaming.rollup import read_rollup, run_rollup


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def land_in_parts(df, folder, parts, seed=0):
    """Write ``df`` row by row into files that arrive one after the other, in no order."""
    part = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts))
    for k in range(parts):
        df.where(part == k).coalesce(1).write.mode("append").parquet(f"{folder}")
        yield k


def test_a_load_reads_only_the_months_that_it_touches(spark, tmp_path):
    months = [f"2024-{m:02d}-15T13:00:00Z" for m in range(1, 13)]
    table = str(tmp_path / "facts")
    facts.append(fact_rows(spark, [dict(ts=ts, ride_id=k) for ts in months for k in range(3)]), table)
    batch = fact_rows(spark, [dict(ts=months[4], ride_id=1), dict(ts=months[4], ride_id=7)])
    new = new_rows_only(batch, facts.read(spark, table))
    assert [r.ride_id for r in new.collect()] == [7]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan and facts.MONTH in plan.split("dynamicpruning")[0]
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert any("dynamicpruning" in line for line in scans)


@pytest.mark.parametrize("seed", [1, 2])
def test_live_stream_in_any_split_equals_one_batch(spark, data_root, tmp_path, seed):
    root = f"{data_root}/sf0.001"
    payloads, venues, stored = (read_table(spark, root, t) for t in ("live_payloads", "venues", "wait_history"))
    twice = payloads.union(payloads.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 1 HOUR")).where("park_id % 2 = 0"))
    for _ in land_in_parts(twice, f"{tmp_path}/landing", 3, seed):
        found = run_live_ingest(spark, f"{tmp_path}/landing", venues, stored, f"{tmp_path}/work")
    assert rows_of(found) == rows_of(new_rows_only(payload_fact_rows(twice, venues), stored))
    facts.compact(spark, f"{tmp_path}/work/facts", f"{tmp_path}/compact")
    assert rows_of(facts.read_batches(spark, f"{tmp_path}/compact")) == rows_of(found)


def test_poll_stream_takes_lines_before_their_header(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    lines, venues, stored = (read_table(spark, root, t) for t in ("poll_lines", "venues", "wait_history"))
    for _ in land_in_parts(lines, f"{tmp_path}/landing", 3):
        found = run_poll_ingest(spark, f"{tmp_path}/landing", venues, stored, f"{tmp_path}/work")
    assert rows_of(found) == rows_of(new_rows_only(poll_fact_rows(lines, venues), stored))


def test_rollup_serves_the_dashboard(spark, data_root, tmp_path):
    root, work = f"{data_root}/sf0.001", f"{tmp_path}/work"
    payloads, venues, history, aliases = (read_table(spark, root, t) for t in ("live_payloads", "venues", "wait_history", "name_aliases"))
    for _ in land_in_parts(payloads, f"{tmp_path}/landing", 3):
        cells = run_rollup(spark, f"{tmp_path}/landing", history, venues, aliases, work)
    assert rows_of(cells) == rows_of(jobs.dashboard_rollup(spark, root))
    united = history.select(FACT_COLUMNS).union(new_rows_only(payload_fact_rows(payloads, venues), history))
    united.write.parquet(f"{tmp_path}/united/wait_history.parquet")
    for table, df in (("venues", venues), ("name_aliases", aliases)):
        df.write.parquet(f"{tmp_path}/united/{table}.parquet")
    assert rows_of(cells) == rows_of(rollup.ride_cells(united, venues, aliases))

    def close(a, b):
        keys = [c for c in a.columns if c != "wait_time"]
        left, right = ({tuple(r[k] for k in keys): r.wait_time for r in df.collect()} for df in (a, b))
        assert left.keys() == right.keys() and all(left[k] == pytest.approx(right[k]) if left[k] is not None else right[k] is None for k in left)

    new_root = f"{tmp_path}/united"
    close(rollup.rollup_profile(cells), jobs.hourly_profile(spark, new_root))
    close(rollup.rollup_daily_average(cells), jobs.daily_average(spark, new_root))
    for bucket in (15, 30, 60):
        close(rollup.rollup_heatmap(cells, bucket), jobs.day_heatmap(spark, new_root, bucket))
    close(rollup.rollup_day_curve(read_rollup(spark, work, "minutes")), jobs.day_curve(spark, new_root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restored_table_takes_the_first_source(spark, data_root, tmp_path, folder):
    root, table = f"{data_root}/{folder}", f"{tmp_path}/restored"
    found = jobs.restore_fact_table(spark, root, table=table)
    assert rows_of(facts.read(spark, table).select(FACT_COLUMNS)) == rows_of(found)
    backups = jobs._backups(spark, root)
    want = {}

    def last(value):
        return value is None, value

    candidates = loading.backup_rows(*backups)
    for r in candidates.collect():
        key = (r.park_id, r.ride_id, r.timestamp_utc.replace(microsecond=0))
        o = r.origin
        order = (o.source, o.file or "", last(o["at"]), o.place or 0, r.timestamp_utc, last(r.wait_time), last(r.ride_name), last(r.is_open))
        if key not in want or order < want[key][0]:
            want[key] = order, tuple(r[c] for c in FACT_COLUMNS)
    assert {key: row for key, (_, row) in want.items()} == {(r.park_id, r.ride_id, r.timestamp_utc.replace(microsecond=0)): tuple(r) for r in found.collect()}
    again = loading.restored_facts(backups[0].union(backups[0]).distinct(), backups[1].union(backups[1]), backups[2].union(backups[2]), *backups[3:])
    assert rows_of(again) == rows_of(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_load_report_adds_up(spark, data_root, tmp_path, folder):
    root = f"{data_root}/{folder}"
    report = jobs.bulk_load_report(spark, root).collect()
    loaded = jobs.load_other_parks(spark, root, report=f"{tmp_path}/files")
    assert len(report) == read_table(spark, root, "poll_lines").select("source_file").distinct().count()
    assert sum(r.appended for r in report) == loaded.count()
    assert all(r.parsed == r.stored + r.appended and (r.outcome == "loaded" or r.parsed == 0) for r in report)
    assert Counter(r.outcome for r in report) == Counter(r.outcome for r in spark.read.parquet(f"{tmp_path}/files").collect())
    inside = {r.source_file for r in jobs.select_backfill_windows(spark, root).collect()}
    assert {r.source_file for r in report if r.outcome in ("loaded", "unusable")} == inside


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backup_audit_equals_plain_sets(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    zones = {v.park_id: ZoneInfo(v.timezone) for v in read_table(spark, root, "venues").collect()}
    sides = []
    for df in (read_table(spark, root, "wait_history"), loading.backup_rows(*jobs._backups(spark, root))):
        waits = defaultdict(set)
        for r in df.select("park_id", "ride_id", "timestamp_utc", "wait_time").collect():
            waits[r.park_id, r.ride_id, r.timestamp_utc.replace(second=0, microsecond=0)].add(r.wait_time)
        sides.append(waits)
    stored, backed = sides
    want = defaultdict(lambda: [0] * 4)
    for key in stored.keys() | backed.keys():
        day = key[2].astimezone(zones.get(key[0], ZoneInfo("UTC"))).date()
        kind = 0 if key not in backed else 1 if key not in stored else 2 if stored[key] & backed[key] else 3
        want[key[0], day][kind] += 1
    assert {(r.park_id, r.data_local): list(r)[2:] for r in jobs.audit_backups(spark, root).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_trend_equals_a_plain_version(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    zones = {v.park_id: ZoneInfo(v.timezone) for v in read_table(spark, root, "venues").collect()}
    waits = defaultdict(list)
    for r in read_table(spark, root, "wait_history").where("wait_time BETWEEN 1 AND 300").collect():
        waits[r.park_id, r.ride_id, r.timestamp_utc.astimezone(zones.get(r.park_id, ZoneInfo("UTC"))).hour].append(r.wait_time)
    found = jobs.live_trend(spark, root).collect()
    counts = {r.park_id: r.open_rides + r.closed_rides for r in jobs.live_open_counts(spark, root).collect()}
    assert Counter(r.park_id for r in found) == counts
    payloads = {r.park_id: r for r in read_table(spark, root, "live_payloads").orderBy("collected_at", "received_at").collect()}
    for r in found:
        snapshot = payloads[r.park_id]
        rides = [ride for land in json.loads(snapshot.payload).get("lands") or [] for ride in land.get("rides") or []]
        ride = [*rides, *(json.loads(snapshot.payload).get("rides") or [])][r.position]
        assert (ride["id"], ride["wait_time"]) == (r.ride_id, r.wait_time)
        hour = snapshot.collected_at.astimezone(zones.get(r.park_id, ZoneInfo("UTC"))).hour
        past = waits.get((r.park_id, r.ride_id, hour))
        assert r.hour == hour and r.usual_wait == (pytest.approx(sum(past) / len(past)) if past else None)
        counts_now = ride["is_open"] and r.wait_time is not None and 1 <= r.wait_time <= 300 and past
        assert r.change == (pytest.approx(r.wait_time - r.usual_wait) if counts_now else None)
        assert r.trend == ((None if r.change == 0 else "Alta" if r.change > 0 else "Baixa") if counts_now else None)


def test_ride_roster_follows_names(spark, data_root):
    root = f"{data_root}/odd"
    found = {(r.park_id, r.ride_id): r for r in jobs.ride_roster(spark, root).collect()}
    listed = {(r.park_id, r.ride_id) for r in read_table(spark, root, "attractions").collect()}
    assert {key for key, r in found.items() if r.listed} == listed
    seen = defaultdict(list)
    rows = [r for df in (read_table(spark, root, "wait_history"), loading.backup_rows(*jobs._backups(spark, root))) for r in df.collect()]
    for r in rows:
        if r.ride_id:
            seen[r.park_id, r.ride_id].append((r.timestamp_utc, name_key_text(r.ride_name)))
    for key, sightings in seen.items():
        if key[0] == 319:
            continue  # one more source names rides of the home park
        keys = {name for _, name in sightings if name}
        latest = max((at for at, name in sightings if name), default=None)
        current = min((name for at, name in sightings if name and at == latest), default=None)
        r = found[key]
        assert (r.first_seen, r.last_seen, r.current_key, r.former_keys) == (
            min(at for at, _ in sightings), max(at for at, _ in sightings), current, sorted(keys - {current}))
    assert len(found) == len(set(found)) >= len(seen.keys() | listed)


def test_cleaning_the_clean_table_changes_nothing(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    clean = jobs.clean_fact_table(spark, root)
    clean.write.parquet(f"{tmp_path}/wait_history.parquet")
    for table in ("venues", "attractions", "operating_days"):
        read_table(spark, root, table).write.parquet(f"{tmp_path}/{table}.parquet")
    assert rows_of(jobs.clean_fact_table(spark, str(tmp_path))) == rows_of(clean)
    assert clean.groupBy("park_id", "ride_id", ts_to_second("timestamp_utc")).count().where("count > 1").count() == 0
