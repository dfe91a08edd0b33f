"""Queue forecast: equal to a brute-force pandas version, and better than a plain mean on held-out days."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from zoneinfo import ZoneInfo

from tests.helpers import calendar, facts, venues
from waitwise import jobs
from waitwise.operators.forecast import queue_forecast


def _brute_force(rows: list[dict], zone: str, horizon: int) -> dict:
    df = pd.DataFrame(rows)
    df = df[df.wait_time > 0].copy()
    local = pd.to_datetime(df.ts, utc=True).dt.tz_convert(ZoneInfo(zone))
    df["date"], df["hour"] = local.dt.date, local.dt.hour
    cells = df.groupby(["ride_id", "date", "hour"], as_index=False).wait_time.mean()
    base = cells.groupby(["ride_id", "hour"]).wait_time.agg(["mean", "count"]).reset_index()
    cells = cells.merge(base, on=["ride_id", "hour"])
    cells["r"] = cells.wait_time / cells["mean"]
    cells["weekday"] = [d.weekday() for d in cells.date]
    cells["month"] = [d.month for d in cells.date]
    wfac = cells.groupby("weekday").r.mean().to_dict()
    mfac = cells.groupby("month").r.mean().to_dict()
    last = max(cells.date)
    out = {}
    for _, b in base.iterrows():
        for k in range(1, horizon + 1):
            d = last + dt.timedelta(days=k)
            out[(int(b.ride_id), d, int(b.hour))] = round(b["mean"] * wfac.get(d.weekday(), 1.0) * mfac.get(d.month, 1.0), 1)
    return out


def test_forecast_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 2, 20, 14, 0, tzinfo=dt.timezone.utc)
    for day in range(30):
        for ride in (30400, 30401):
            for h in (0, 3, 5):
                ts = start + dt.timedelta(days=day, hours=h, minutes=rng.randint(0, 50))
                wait = rng.choice([0, 5, 10, 15, 30, 45, 60]) + (20 if ts.weekday() == 5 else 0)
                rows.append(dict(park_id=12, ride_id=ride, wait_time=wait, ts=ts.strftime("%Y-%m-%dT%H:%M:%SZ")))
    obs = facts(spark, rows)
    got = queue_forecast(obs, venues(spark), calendar(spark, []), horizon_days=5).collect()
    mine = {(r.ride_id, r.forecast_date, r.hour): r.expected_wait for r in got}
    want = _brute_force(rows, "America/New_York", 5)
    assert set(mine) == set(want)
    assert all(abs(mine[k] - want[k]) <= 0.051 for k in want)


def test_home_park_forecast_keeps_open_hours_only(spark):
    rows = [dict(ts=f"2024-03-{d:02d}T{h}:30:00Z", wait_time=20) for d in range(1, 8) for h in (12, 14, 22)]
    cal = calendar(spark, [("2024-03-08", True, "10:00:00", "18:00:00"), ("2024-03-09", False, None, None)])
    out = queue_forecast(facts(spark, rows), venues(spark), cal, horizon_days=3).collect()
    assert {(str(r.forecast_date), r.hour) for r in out} == {("2024-03-08", 11)}


def test_sensor_codes_and_silent_rides_are_left_out(spark):
    rows = [dict(park_id=12, ride_id=1, ts=f"2024-03-{d:02d}T15:00:00Z", wait_time=w) for d in range(1, 29) for w in (20, 999)]
    rows.append(dict(park_id=12, ride_id=2, ts="2023-12-01T15:00:00Z", wait_time=20))
    out = queue_forecast(facts(spark, rows), venues(spark), calendar(spark, []), horizon_days=1).collect()
    assert {r.ride_id for r in out} == {1} and max(r.expected_wait for r in out) <= 20


def test_forecast_beats_a_plain_mean_on_held_out_days(spark, data_root):
    scores = jobs.forecast_backtest(spark, f"{data_root}/sf0.01").collect()
    known = {r.park_id: r.cells - r.unforecast for r in scores if r.cells > r.unforecast}
    cells = sum(known.values())
    mae = sum(r.mae * known[r.park_id] for r in scores if r.park_id in known) / cells
    baseline = sum(r.baseline_mae * known[r.park_id] for r in scores if r.park_id in known) / cells
    assert cells > 500 and mae < baseline, (cells, mae, baseline)
