"""Queries without reference SQL, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from waitwise import jobs
from waitwise.sources.tables import read_table

DATASETS = ["sf0.001", "odd"]


def _num(text):
    try:
        v = float(text.strip())
    except (ValueError, AttributeError):
        return None
    return int(v) if math.isfinite(v) else None


def _poll_files(spark, root):
    files = defaultdict(dict)
    for r in read_table(spark, root, "poll_lines").collect():
        files[r.source_file][r.line_no] = r.line
    return files


def _split(line, delim):
    return next(csv.reader([line], delimiter=delim, quotechar='"'))


@pytest.mark.parametrize("ds", DATASETS)
def test_parse_poll_files_matches_python_csv(spark, data_root, ds):
    root = f"{data_root}/{ds}"
    want = {}
    for path, lines in _poll_files(spark, root).items():
        header = lines[0]
        delim = ";" if ";" in header else ","
        names = [h.strip() for h in _split(header, delim)]
        if "id" not in names:
            continue
        for no, line in lines.items():
            if no == 0 or not line.strip():
                continue
            fields = _split(line, delim)
            if len(fields) > len(names):
                continue
            value = {n: (fields[i] if i < len(fields) and fields[i] != "" else None) for i, n in enumerate(names)}
            flag = (value.get("is_open") or "").strip().lower()
            want[(path, no)] = (_num(value.get("id")), value.get("name"),
                                {"true": True, "false": False}.get(flag), _num(value.get("wait_time")),
                                value.get("land"))
    got = {(r.source_file, r.line_no): (r.id, r.name, r.is_open, r.wait_time, r.land)
           for r in jobs.parse_poll_files(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("ds", DATASETS)
def test_ingest_report_matches_python_counts(spark, data_root, ds):
    root = f"{data_root}/{ds}"
    want = {}
    for path, lines in _poll_files(spark, root).items():
        header = lines[0]
        delim = ";" if ";" in header else ","
        width = len(_split(header, delim))
        data = [l for n, l in lines.items() if n > 0 and l.strip()]
        rejected = sum(len(_split(l, delim)) > width for l in data)
        skipped = "id" not in [h.strip() for h in _split(header, delim)] or not data
        want[path] = (delim, len(data), 0 if skipped else len(data) - rejected, rejected, skipped)
    got = {r.source_file: (r.delimiter, r.data_lines, r.parsed, r.rejected, r.skipped)
           for r in jobs.ingest_report(spark, root).collect()}
    assert got == want


def _payload_rides(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    rides = []
    for land in doc.get("lands") or []:
        rides += [(land.get("name"), r) for r in land.get("rides") or []]
    rides += [(None, r) for r in doc.get("rides") or []]
    return rides


@pytest.mark.parametrize("ds", DATASETS)
def test_live_views_match_python(spark, data_root, ds):
    root = f"{data_root}/{ds}"
    payloads = read_table(spark, root, "live_payloads").collect()
    live_ids = {r.ride_id for r in read_table(spark, root, "attractions").collect() if "live" in r.allow_lists}
    flat = sum(len(_payload_rides(p.payload) or []) for p in payloads)
    assert jobs.flatten_snapshots(spark, root).count() == flat
    latest = {}
    for p in payloads:
        key = (p.collected_at, p.received_at)
        if p.park_id not in latest or key > latest[p.park_id][0]:
            latest[p.park_id] = (key, p)
    counts, queues = {}, {}
    for park, (_, p) in latest.items():
        rides = [r for _, r in (_payload_rides(p.payload) or []) if park != 319 or r.get("id") in live_ids]
        if not rides:
            continue
        running = [r for r in rides if r.get("is_open") is True and (r.get("wait_time") or 0) > 0]
        counts[park] = (len(running), len(rides) - len(running))
        flagged = [r for r in rides if r.get("is_open") is True]
        flagged.sort(key=lambda r: (r.get("wait_time") is None, -(r.get("wait_time") or 0), r.get("id")))
        queues[park] = [(r.get("id"), r.get("wait_time")) for r in flagged[:4]]
    got = {r.park_id: (r.open_rides, r.closed_rides) for r in jobs.live_open_counts(spark, root).collect()}
    assert got == counts
    got_q = defaultdict(list)
    for r in jobs.longest_queues(spark, root).orderBy("park_id", "rank").collect():
        got_q[r.park_id].append((r.ride_id, r.wait_time))
    assert {k: v for k, v in got_q.items()} == {k: v for k, v in queues.items() if v}
    board = jobs.status_board(spark, root).collect()
    assert len(board) == sum(sum(c) for c in counts.values())


@pytest.mark.parametrize("ds", DATASETS)
def test_title_names_match_python_title(spark, data_root, ds):
    got = {r.name: r.title for r in jobs.title_names(spark, f"{data_root}/{ds}").collect()}
    assert got and all(t == n.title() for n, t in got.items())


def test_quartiles_are_actual_waits_near_the_exact_rank(spark, data_root):
    root = f"{data_root}/sf0.01"
    zones = {v.park_id: v.timezone for v in read_table(spark, root, "venues").collect()}
    groups = defaultdict(list)
    for r in read_table(spark, root, "wait_history").where("wait_time > 0").collect():
        hour = r.timestamp_utc.astimezone(ZoneInfo(zones.get(r.park_id, "UTC"))).hour
        groups[(r.park_id, r.ride_id, hour)].append(r.wait_time)
    rows = jobs.wait_quartiles_approx(spark, root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r.park_id, r.ride_id, r.hour)])
        assert r.samples == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, got in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack


def test_heatmap_matrix_matches_the_heatmap_cells(spark, data_root):
    root = f"{data_root}/sf0.001"
    cells = defaultdict(dict)
    for r in jobs.day_heatmap(spark, root).collect():
        cells[(r.park_id, r.data_local, r.name)][r.hour - 8] = r.wait_time if (r.wait_time or 0) > 0 else None
    got = {(r.park_id, r.data_local, r.name): r.cells for r in jobs.heatmap_matrix(spark, root).collect()}
    assert set(got) == set(cells)
    for key, row in got.items():
        assert row == [cells[key].get(i) for i in range(15)]
    assert isinstance(next(iter(got))[1], dt.date)
