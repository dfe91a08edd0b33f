"""Daily averages, percentiles, scores, levels and calendar grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import aliases, facts, venues
from waitwise.operators import calendars, profiles


def _daily(spark, pairs):
    df = spark.createDataFrame([(d, w) for d, w in pairs], "d STRING, wait_time INT")
    return df.select(F.to_date("d").alias("data_local"), "wait_time")


def test_means_exclude_zeros_and_round_differently(spark):
    obs = facts(spark, [dict(wait_time=w, ts=f"2024-03-01T13:0{i}:00Z") for i, w in enumerate((0, 10, 20))])
    profile = profiles.hourly_profile(obs, venues(spark), aliases(spark)).first()
    assert (profile.name, profile.hour, profile.wait_time) == ("Queda Livre", 10, 15.0)
    heat = profiles.day_heatmap(obs, venues(spark), aliases(spark)).first()
    assert (heat.label, heat.wait_time) == ("10:00", 10)
    two = facts(spark, [dict(wait_time=10, ts="2024-03-01T13:00:00Z"), dict(wait_time=15, ts="2024-03-01T14:00:00Z")])
    assert profiles.daily_average(two, venues(spark)).first().wait_time == 13
    archive = spark.createDataFrame([("a/2024/03.csv", "1", "x", True, w, "2024-03-01", "10:00:00") for w in (10, 15)],
                                    "source_file STRING, id STRING, name STRING, is_open BOOLEAN, wait_time INT, data_local STRING, hora_local STRING")
    assert calendars.daily_average_archive(archive).first().wait_time == 12


def test_percentiles_and_scores(spark):
    daily = _daily(spark, [("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-03", 2), ("2024-01-04", 2), ("2024-01-05", 10)])
    p = calendars.wait_percentiles(daily).first()
    assert (round(p.p5, 6), round(p.p90, 6), round(p.p95, 6)) == (1.0, 6.8, 8.4)
    scores = {r.data_local.day: r for r in calendars.crowd_score(daily).collect()}
    assert scores[5].extreme and scores[5].score == 1.0 and scores[1].score == 0.0 and scores[1].highlighted
    flat = calendars.crowd_score(_daily(spark, [("2024-01-01", 30), ("2024-01-02", 30)])).collect()
    assert all(r.score is None and not r.extreme for r in flat)


def test_crowd_levels_take_the_higher_tick_halfway(spark):
    daily = spark.createDataFrame([(319, "2024-01-01", w) for w in (5, 25, 34, 35, 70)], "park_id BIGINT, d STRING, wait_time INT")
    daily = daily.select("park_id", F.to_date("d").alias("data_local"), "wait_time")
    got = {r.wait_time: (r.level, r.label) for r in calendars.crowd_level(daily).collect()}
    assert got == {5: (0.0, "Vazio"), 25: (0.125, "Tranquilo"), 34: (0.35, "Tranquilo"), 35: (0.375, "Médio"), 70: (1.0, "Lotado")}


def test_week_month_and_anchor(spark):
    full = [(str(dt.date(2024, 1, 29) + dt.timedelta(days=i)), 20) for i in range(7)]
    part = [("2024-01-31", 20), ("2024-02-01", 20)]
    assert calendars.week_month(_daily(spark, full)).first().month == 2
    assert calendars.week_month(_daily(spark, part)).first().month == 1
    anchors = calendars.month_anchor(calendars.week_month(_daily(spark, full + [("2024-02-12", 10)]))).collect()
    assert [(r.month, r.week, r.name) for r in anchors] == [(2, 7, "FEVEREIRO")]


def test_grids(spark):
    daily = spark.createDataFrame([(319, "2024-12-30", 40), (319, "2024-12-01", 10)], "park_id BIGINT, d STRING, wait_time INT")
    daily = daily.select("park_id", F.to_date("d").alias("data_local"), "wait_time")
    grid = calendars.month_grid(daily).collect()
    assert len(grid) == 42
    filled = sorted((r.week_of_month, r.weekday, r.day) for r in grid if r.day)
    assert filled == [(0, 6, 1), (5, 0, 30)]
    year = calendars.year_grid(_daily(spark, [("2024-12-30", 40)])).collect()
    assert len(year) == 7 and {r.week for r in year} == {53}
    assert [r.text for r in year if r.text] == ["30/12"]


def test_peak_hours_need_three_hours(spark):
    rows = [dict(ride_name="A", wait_time=w, ts=f"2024-03-01T{h}:00:00Z") for h, w in (("13", 10), ("14", 30), ("15", 30), ("16", 5))]
    rows += [dict(ride_name="B", ride_id=2, wait_time=10, ts=f"2024-03-01T{h}:00:00Z") for h in ("13", "14")]
    peaks = profiles.peak_hours(profiles.hourly_profile(facts(spark, rows), venues(spark), aliases(spark))).collect()
    assert [(r.name, r.rank, r.hour) for r in sorted(peaks, key=lambda r: r.rank)] == [("A", 1, 11), ("A", 2, 12), ("A", 3, 10)]


def test_heatmap_matrix_marks_stoppages(spark):
    obs = facts(spark, [dict(wait_time=10, ts="2024-03-01T11:00:00Z"), dict(wait_time=0, ts="2024-03-01T12:00:00Z"),
                        dict(wait_time=30, ts="2024-03-02T01:30:00Z")])
    heat = profiles.day_heatmap(obs, venues(spark), aliases(spark))
    rows = {str(r.data_local): r.cells for r in profiles.heatmap_matrix(heat).collect()}
    assert rows["2024-03-01"][:2] == [10, None] and len(rows["2024-03-01"]) == 15
    assert rows["2024-03-01"][14] == 30
    quarter = profiles.heatmap_matrix(profiles.day_heatmap(obs, venues(spark), aliases(spark), 15), 15).first()
    assert len(quarter.cells) == 60


def test_list_rides_is_sorted_and_distinct(spark):
    rows = [dict(ride_name=n, ride_id=i, ts=f"2024-03-01T1{h}:00:00Z") for i, n in enumerate(("B", "A", "B")) for h in (3, 4)]
    rides = profiles.list_rides(profiles.hourly_profile(facts(spark, rows), venues(spark), aliases(spark))).collect()
    assert [r.name for r in rides] == ["A", "B"]
