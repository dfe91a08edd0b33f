"""Defects of the operating calendar, and a calendar mended from the samples.

Samples are counted by park and local date first. All later joins work on
dates, of which a park has a few thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.dims import small
from waitwise.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, time_of_day_micros
from waitwise.operators.observations import with_local_time

MISSING, REPEATED, NO_FLAG, NO_TIMES, OVERNIGHT = "missing", "repeated", "no flag", "no times", "overnight"


def sampled_days(obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Per park and local date: the samples, and the first and last time of day with a wait from 1 to 300."""
    local = with_local_time(obs.select("park_id", "wait_time", "timestamp_utc"), venues, ("local_micros", "local_date"))
    running = F.when(F.col("wait_time").between(1, 300), F.pmod("local_micros", F.lit(MICROS_PER_DAY)))
    return local.groupBy("park_id", F.col("local_date").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"), F.min(running).alias("first_us"), F.max(running).alias("last_us"))


def _defect() -> Column:
    """The first defect of a date of the calendar, null for a sound one."""
    return (
        F.when(F.col("calendar_rows") == 0, MISSING).when(F.col("calendar_rows") > 1, REPEATED).when(F.col("park_open").isNull(), NO_FLAG)
        .when(F.col("park_open") & (F.col("opening_us").isNull() | F.col("closing_us").isNull()), NO_TIMES)
        .when(F.col("park_open") & (F.col("closing_us") < F.col("opening_us")), OVERNIGHT)
    )


def _dates(operating_days: DataFrame, sampled: DataFrame, spans: DataFrame) -> DataFrame:
    """Every date of ``spans`` (park_id, first, last), its calendar row if there is one, its samples and its defect."""
    times = [time_of_day_micros(F.col(f"park_{t}_time"), strict=True).alias(f"{t}_us") for t in ("opening", "closing")]
    row = F.first(F.struct("park_open", "park_opening_time", "park_closing_time", *times)).alias("row")
    given = operating_days.groupBy("park_id", "date").agg(F.count(F.lit(1)).alias("calendar_rows"), row).select("park_id", "date", "calendar_rows", "row.*")
    spine = spans.select("park_id", F.explode(F.sequence("first", "last")).alias("date"))
    found = spine.join(given, ["park_id", "date"], "left").join(sampled, ["park_id", "date"], "left")
    return found.fillna(0, ["calendar_rows", "samples"]).withColumn("defect", _defect())


def calendar_defects(operating_days: DataFrame, obs: DataFrame, venues: DataFrame) -> DataFrame:
    """Missing, repeated and incomplete dates of each park's calendar, with the samples that each one costs cleaned data.

    Looks at all dates from the first to the last in the calendar and at every
    other one with samples of the park.
    """
    spans = operating_days.groupBy("park_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    sampled = sampled_days(obs.join(small(spans.select("park_id")), "park_id", "left_semi"), venues)
    outside = sampled.join(small(spans), "park_id").where(~F.col("date").between(F.col("first"), F.col("last")))
    spans = spans.union(outside.select("park_id", "date", "date"))
    return _dates(operating_days, sampled, spans).where(F.col("defect").isNotNull()).select(
        "park_id", "date", "defect", F.col("calendar_rows").cast("bigint").alias("calendar_rows"), "samples")


def completed_calendar(operating_days: DataFrame, obs: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per park and date: the calendar's own where it is sound, else what the samples tell.

    A day with waits from 1 to 300 was open from the first to the last of them, one with
    other samples only was closed, and one without samples stays unknown.
    """
    sampled = sampled_days(obs, venues)
    days = operating_days.select("park_id", "date").union(sampled.select("park_id", "date"))
    spans = days.groupBy("park_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    sound, seen = F.col("defect").isNull(), F.col("samples") > 0

    def clock(micros: str) -> Column:
        seconds = F.floor(F.col(micros) / MICROS_PER_SECOND)
        return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)

    def time(given: str, micros: str) -> Column:
        return F.when(sound, F.col(given)).when(F.col(micros).isNotNull(), clock(micros)).alias(given)

    return _dates(operating_days, sampled, spans).select(
        "park_id", "date", F.when(sound, F.col("park_open")).when(seen, F.col("first_us").isNotNull()).alias("park_open"),
        time("park_opening_time", "first_us"), time("park_closing_time", "last_us"),
        F.when(sound, "calendar").when(seen, "samples").otherwise("unknown").alias("source"),
    )
