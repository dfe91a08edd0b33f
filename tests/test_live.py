"""Live payload flattening and the current-snapshot status views."""

from __future__ import annotations

import json

from tests.helpers import attractions
from waitwise.operators import live
from waitwise.sources.live import flatten_payloads

DDL = "park_id BIGINT, c STRING, r STRING, payload STRING"


def _payloads(spark, rows):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, DDL)
    return df.select("park_id", F.col("c").try_cast("timestamp").alias("collected_at"),
                     F.col("r").try_cast("timestamp").alias("received_at"), "payload")


def ride(i, name, is_open, wait):
    return {"id": i, "name": name, "is_open": is_open, "wait_time": wait, "last_updated": "2026-03-01T10:00:00Z"}


def test_flatten_orders_land_rides_then_top_level(spark):
    p1 = json.dumps({"lands": [{"id": 1, "name": "L1", "rides": [ride(1, "a", True, 5)]}, {"id": 2, "name": "L2"}],
                     "rides": [ride(2, "b", False, None)]})
    p2 = json.dumps({"rides": [ride(3, "c", True, 0)]})
    p3 = p1[:40]
    df = _payloads(spark, [(12, "2026-03-01T10:00:00Z", "2026-03-01T10:00:05Z", p) for p in (p1, p2, p3)])
    got = sorted((r.ride_id, r.position, r.land_name, r.wait_time) for r in flatten_payloads(df).collect())
    assert got == [(1, 0, "L1", 5), (2, 1, None, None), (3, 0, None, 0)]


def test_current_snapshot_counts_queues_and_board(spark):
    old = json.dumps({"rides": [ride(30400, "rocket rapids", True, 90)]})
    new = json.dumps({"rides": [ride(30400, "rocket rapids", True, 30), ride(30401, "sky cups", True, 0),
                                ride(30402, "tea-cup's 2d", False, 45), ride(30403, "x", True, None)]})
    home = json.dumps({"rides": [ride(21306, "torre", True, 20), ride(99999, "parade", True, 50)]})
    df = _payloads(spark, [
        (12, "2026-03-01T10:00:00Z", "2026-03-01T10:00:01Z", old),
        (12, "2026-03-01T11:00:00Z", "2026-03-01T11:00:01Z", new),
        (12, "2026-03-01T09:00:00Z", "2026-03-02T09:00:00Z", old),
        (319, "2026-03-01T11:00:00Z", "2026-03-01T11:00:01Z", home),
    ])
    counts = {r.park_id: (r.open_rides, r.closed_rides) for r in live.live_open_counts(df, attractions(spark)).collect()}
    assert counts == {12: (1, 3), 319: (1, 0)}
    queues = [(r.rank, r.ride_id, r.wait_time) for r in live.longest_queues(df, attractions(spark)).where("park_id = 12").orderBy("rank").collect()]
    assert queues == [(1, 30400, 30), (2, 30401, 0), (3, 30403, None)]
    board = [(r.rank, r.name, r.status) for r in live.status_board(df, attractions(spark)).where("park_id = 12").orderBy("rank").collect()]
    assert board == [(1, "Rocket Rapids", "🟢 30 min"), (2, "Tea-Cup'S 2D", "🔴 Fechado"),
                     (3, "Sky Cups", "🔴 Fechado"), (4, "X", "🔴 Fechado")]
