"""The operating calendar: open flag and opening hours per park and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.functions.time import time_of_day_micros


def load_operating_calendar(operating_days: DataFrame) -> DataFrame:
    """Typed calendar with one row per (park_id, date) given exactly once.

    opening_us / closing_us are microseconds since midnight from strict
    ``HH:MM:SS``. ``valid``: open with both times. ``overnight``: closing
    before opening, which matches no sample under the inclusive rule. Dates
    given more than once are left out (see :func:`repeated_dates`).
    """
    typed = operating_days.select(
        "park_id",
        "date",
        "park_open",
        time_of_day_micros(F.col("park_opening_time"), strict=True).alias("opening_us"),
        time_of_day_micros(F.col("park_closing_time"), strict=True).alias("closing_us"),
    )
    once = typed.groupBy("park_id", "date").agg(
        F.count(F.lit(1)).alias("__n"),
        F.first("park_open").alias("park_open"),
        F.first("opening_us").alias("opening_us"),
        F.first("closing_us").alias("closing_us"),
    ).where(F.col("__n") == 1)
    return once.select(
        "park_id",
        "date",
        "park_open",
        "opening_us",
        "closing_us",
        (F.coalesce(F.col("park_open"), F.lit(False)) & F.col("opening_us").isNotNull() & F.col("closing_us").isNotNull()).alias("valid"),
        (F.col("closing_us") < F.col("opening_us")).alias("overnight"),
    )


def repeated_dates(operating_days: DataFrame) -> DataFrame:
    """(park_id, date, rows) for every date given more than once."""
    return (
        operating_days.groupBy("park_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
