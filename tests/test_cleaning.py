"""Row filters, calendar joins, deduplication and the cleaning pipelines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import aliases, attractions, calendar, facts, poll_lines
from waitwise.operators import observations
from waitwise.operators.dedup import dedup_minute, duplicate_report
from waitwise.plans.cleaning import clean_home_polls, dedup_first_per_minute
from waitwise.sources.calendar import load_operating_calendar, repeated_dates


def test_drop_outliers_bounds(spark):
    obs = facts(spark, [dict(wait_time=w) for w in (-1, 0, 300, 301, None)])
    assert sorted(r.wait_time for r in observations.drop_outliers(obs).collect()) == [0, 300]
    assert sorted(r.wait_time for r in observations.drop_outliers(obs, None, 300).collect()) == [-1, 0, 300]


@pytest.mark.parametrize("rule,expected", [
    ("zero_closes", [True, False, True, None]),
    ("zero_closes_positive_opens", [True, False, True, None]),
    ("non_negative", [True, True, False, False]),
    ("always", [True, True, True, True]),
    ("flag_and_positive", [True, False, False, False]),
])
def test_open_rules(spark, rule, expected):
    obs = facts(spark, [dict(wait_time=10, is_open=True), dict(wait_time=0, is_open=True),
                        dict(wait_time=None, is_open=True, ts="2024-03-01T13:01:00Z"),
                        dict(wait_time=-1, is_open=None, ts="2024-03-01T13:02:00Z")])
    got = observations.derive_open_flag(obs, rule).orderBy("timestamp_utc", "wait_time").collect()
    order = {10: 0, 0: 1, None: 2, -1: 3}
    flags = [None] * 4
    for r in got:
        flags[order[r.wait_time]] = r.is_open
    assert flags == expected


def test_opening_hours_are_inclusive_and_calendar_must_be_unique(spark):
    cal = calendar(spark, [("2024-03-01", True, "10:00:00", "18:00:00"), ("2024-03-02", False, None, None),
                           ("2024-03-04", True, "10:00:00", "18:00:00"), ("2024-03-04", True, "09:00:00", "18:00:00"),
                           ("2024-03-05", True, "22:00:00", "00:30:00")])
    local = ["2024-03-01T12:59:59Z", "2024-03-01T13:00:00Z", "2024-03-01T21:00:00Z", "2024-03-01T21:00:01Z",
             "2024-03-02T14:00:00Z", "2024-03-03T14:00:00Z", "2024-03-04T14:00:00Z", "2024-03-06T02:00:00Z"]
    obs = facts(spark, [dict(ts=t) for t in local])
    hours = sorted(r.timestamp_utc.strftime("%d %H:%M:%S") for r in observations.keep_opening_hours(obs, cal).collect())
    assert len(hours) == 2
    days = observations.keep_open_days(obs, cal).count()
    assert days == 5
    typed = {str(r.date): r for r in load_operating_calendar(cal).collect()}
    assert "2024-03-04" not in typed and typed["2024-03-05"].overnight and not typed["2024-03-02"].valid
    assert [(str(r.date), r.rows) for r in repeated_dates(cal).collect()] == [("2024-03-04", 2)]


def test_dedup_keeps_the_earliest_row_of_each_minute(spark):
    obs = facts(spark, [dict(ts="2024-03-01T15:35:50Z", wait_time=20), dict(ts="2024-03-01T15:35:12Z", wait_time=990),
                        dict(ts="2024-03-01T15:36:00Z", wait_time=25), dict(ts="2024-03-01T15:36:00Z", wait_time=25),
                        dict(ts="2024-03-01T15:36:00Z", wait_time=None)])
    kept = dedup_minute(obs).orderBy("timestamp_utc").collect()
    assert [(r.timestamp_utc.second, r.wait_time) for r in kept] == [(12, 990), (0, 25)]
    again = dedup_minute(dedup_minute(obs.repartition(3)))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in kept)
    rep = duplicate_report(obs).first()
    assert (rep.rows_before, rep.rows_after, rep.removed) == (5, 2, 3)


def test_unified_dedup_runs_before_the_range_filter(spark):
    rows = spark.createDataFrame(
        [(21306, "A", True, 990, "2025-03-01", "15:35:12", 1, "f", 1), (21306, "A", True, 20, "2025-03-01", "15:35:50", 1, "f", 2),
         (21306, "A", True, 25, "2025-03-01", "15:36:00", 1, "f", 3)],
        "id BIGINT, name STRING, is_open BOOLEAN, wait_time INT, d STRING, hora_local STRING, source_rank INT, source_file STRING, line_no INT",
    ).withColumn("data_local", F.to_date("d")).withColumn(
        "local_ts", F.concat_ws(" ", "d", "hora_local").try_cast("timestamp_ntz")
    )
    first = dedup_first_per_minute(rows).orderBy("local_ts").collect()
    assert [r.wait_time for r in first] == [990, 25]
    valid = [r for r in first if 0 <= r.wait_time <= 300]
    assert [r.hora_local for r in valid] == ["15:36:00"]


def test_clean_home_polls_end_to_end(spark):
    files = {"c/data/2024-03/mundo_carambola_2024-03-01.csv": [
        "id,name,is_open,wait_time,last_updated_api,collected_at",
        "21306.0,Torre Gigante,True,15,2024-03-01T13:00:00.000Z,2024-03-01 13:01:00",
        "21306,Torre Gigante,True,0,2024-03-01T13:05:00.000Z,2024-03-01 13:06:00",
        "21306,Torre Gigante,True,301,2024-03-01T13:10:00.000Z,2024-03-01 13:11:00",
        "21306,Torre Gigante,True,20,2024-03-01T12:00:00.000Z,2024-03-01 12:01:00",
        "21324,Minhocão Baby,True,20,2024-03-01T13:00:00.000Z,2024-03-01 13:01:00",
        "21306,Torre Gigante,True,20,bad,2024-03-01 13:01:00",
    ]}
    cal = calendar(spark, [("2024-03-01", True, "10:00:00", "18:00:00")])
    out = clean_home_polls(poll_lines(spark, files), attractions(spark), cal).orderBy("hora_local").collect()
    assert [(r.id, r.is_open, r.wait_time, str(r.data_local), r.hora_local, r.year, r.month) for r in out] == [
        (21306, True, 15, "2024-03-01", "10:00:00", 2024, 3), (21306, False, 0, "2024-03-01", "10:05:00", 2024, 3),
    ]
    assert aliases(spark).count() > 0


def test_small_row_helpers(spark):
    from tests.helpers import venues

    obs = facts(spark, [dict(wait_time=w) for w in (0, 5, None, -1)])
    assert [r.wait_time for r in observations.positive_waits(obs).collect()] == [5]
    assert observations.drop_incomplete(obs, ["wait_time"]).count() == 3
    masked = obs.select(observations.mask_closed(F.col("wait_time")).alias("w")).collect()
    assert sorted(r.w for r in masked if r.w is not None) == [5] and sum(r.w is None for r in masked) == 3
    v = venues(spark)
    assert [r.park_id for r in observations.find_park(v.unionByName(v), "Lunaria").collect()] == [30]
    assert observations.find_park(v, "Nowhere").count() == 0
