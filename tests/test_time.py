"""Local time, fixed offsets, time parsing and calendar weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import facts, venues
from waitwise.functions.time import (
    iso_week_adjusted,
    monday_week_of_month,
    monday_week_of_year,
    parse_date_any,
    parse_utc_instant,
    time_of_day_micros,
)
from waitwise.operators import observations, profiles
from waitwise.sources.archive import archive_to_utc
from waitwise.functions.cast import number_to_long, whole_number


def test_local_time_follows_each_zone_and_daylight_saving(spark):
    obs = facts(spark, [
        dict(park_id=319, ts="2024-01-01T02:00:00Z"),
        dict(park_id=12, ts="2024-11-03T05:30:00Z"),
        dict(park_id=12, ts="2024-11-03T06:30:00Z"),
        dict(park_id=7777, ts="2024-06-01T10:15:00Z", timezone=None),
    ])
    rows = profiles.local_time_parts(obs, venues(spark)).orderBy("park_id", "timestamp_utc").collect()
    by = [(r.park_id, r.zone, r.local_ts, r.local_date, r.hour, r.minute) for r in rows]
    assert by[0][:2] == (12, "America/New_York") and by[0][2] == dt.datetime(2024, 11, 3, 1, 30)
    assert by[1][2] == dt.datetime(2024, 11, 3, 1, 30)
    assert by[2] == (319, "America/Sao_Paulo", dt.datetime(2023, 12, 31, 23, 0), dt.date(2023, 12, 31), 23, 0)
    assert by[3][:2] == (7777, "UTC") and by[3][4:] == (10, 15)


def test_zone_rules_and_fixed_offset_disagree_in_old_daylight_saving(spark):
    obs = facts(spark, [dict(ts="2018-01-01T12:00:00Z")])
    zone = profiles.local_time_parts(obs, venues(spark)).first()
    assert zone.hour == 10
    from waitwise.functions.time import shifted_wall

    fixed = obs.select(shifted_wall(F.col("timestamp_utc"), -3).alias("w")).first().w
    assert fixed.hour == 9


def test_keep_local_hours_bounds_are_inclusive_whole_hours(spark):
    obs = facts(spark, [dict(ts=f"2024-03-01T{h}Z") for h in ("10:59:00", "11:00:00", "01:59:00", "02:00:00")])
    kept = observations.keep_local_hours(obs, venues(spark), 8, 22)
    assert sorted(r.local_ts.strftime("%H:%M") for r in kept.collect()) == ["08:00", "22:59"]
    backfill = facts(spark, [dict(ts=f"2024-03-01T{h}Z") for h in ("12:59:00", "13:00:00", "21:59:00", "22:00:00")])
    kept = observations.keep_local_hours(backfill, venues(spark), 10, 18)
    assert sorted(r.local_ts.strftime("%H:%M") for r in kept.collect()) == ["10:00", "18:59"]


def test_archive_times_with_or_without_seconds_give_the_same_instant(spark):
    rows = [("a/2024/03.csv", "21306.0", "x", True, 10, "2024-03-01", t) for t in ("13:25", "13:25:00", "junk", None)]
    rows.append(("a/2024/03.csv", None, "x", True, 10, "01/03/2024", "13:25:00.500000"))
    df = spark.createDataFrame(rows, "source_file STRING, id STRING, name STRING, is_open BOOLEAN, wait_time INT, data_local STRING, hora_local STRING")
    out = [r.timestamp_utc for r in archive_to_utc(df).collect()]
    utc = dt.timezone.utc
    assert [t.astimezone(utc).replace(tzinfo=None) if t else None for t in out] == [
        dt.datetime(2024, 3, 1, 16, 25), dt.datetime(2024, 3, 1, 16, 25), None, None,
        dt.datetime(2024, 3, 1, 16, 25, 0, 500000),
    ]
    assert [r.ride_id for r in archive_to_utc(df).collect()] == [21306, 21306, 21306, 21306, 0]


def test_date_and_time_parsers(spark):
    df = spark.createDataFrame([("2024-12-30", "10:00"), ("30/12/2024", "23:59:59"), ("2024-12-30 00:00:00", "24:00:00"),
                                ("2024-12-30 12:00:00", "--"), ("31/02/2024", None)], "d STRING, t STRING")
    got = df.select(parse_date_any("d").alias("d"), time_of_day_micros("t").alias("t")).collect()
    day = dt.date(2024, 12, 30)
    assert [r.d for r in got] == [day, day, day, None, None]
    assert [r.t for r in got] == [36_000_000_000, 86_399_000_000, None, None, None]


def test_strict_times_and_ids_reject_odd_text(spark):
    df = spark.createDataFrame([("10:00:00", "21306.0"), (" 10:00:00", "21306d"), ("10:00", "x")], "t STRING, id STRING")
    got = df.select(time_of_day_micros("t", strict=True), number_to_long(F.col("id"))).collect()
    assert [tuple(r) for r in got] == [(36_000_000_000, 21306), (None, None), (None, None)]


def test_calendar_weeks(spark):
    df = spark.createDataFrame([("2023-01-01",), ("2024-12-30",), ("2025-03-31",)], "d STRING").select(F.to_date("d").alias("d"))
    got = df.select(iso_week_adjusted("d"), monday_week_of_year("d"), monday_week_of_month("d")).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0), (1, 53, 5), (14, 13, 5)]


def test_numbers_and_stamps_are_read_strictly(spark):
    texts = ["21306.0", "12d", "5.7", "0x1p3", " 7 ", "-1", "", "12:30:00", "2026-04-01 12:30:00", "2026-04-01T12:30:00+03:00", "not available"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select(number_to_long(F.col("t")).alias("id"), whole_number(F.col("t")).alias("wait"), F.unix_timestamp(parse_utc_instant("t")).alias("at")).collect()
    assert [r.id for r in got] == [21306, None, 5, None, 7, -1, *[None] * 5]
    assert [r.wait for r in got] == [21306, None, None, None, 7, -1, *[None] * 5]
    noon = int(dt.datetime(2026, 4, 1, 12, 30, tzinfo=dt.timezone.utc).timestamp())
    assert [r.at for r in got] == [*[None] * 8, noon, noon - 3 * 3600, None]
