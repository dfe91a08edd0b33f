"""The cleaned home-park archive: monthly files ``.../<slug>/YYYY/MM.csv``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise import FIXED_OFFSET_HOURS
from waitwise.functions.cast import number_to_long
from waitwise.functions.time import instant_from_local, parse_date_any, time_of_day_micros


def year_of_path(path: Column) -> Column:
    """Parent folder of the file (``2019`` in ``.../2019/07.csv``)."""
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)


def month_of_path(path: Column) -> Column:
    """File stem (``07`` in ``.../2019/07.csv``)."""
    return F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)


def scan_archive(archive: DataFrame) -> DataFrame:
    """Archive rows with folder year, file month, ride id and parsed local date and time."""
    return archive.select(
        "source_file",
        year_of_path(F.col("source_file")).alias("year_file"),
        month_of_path(F.col("source_file")).alias("month_file"),
        number_to_long(F.col("id")).alias("ride_id"),
        "name",
        "is_open",
        "wait_time",
        parse_date_any(F.col("data_local")).alias("local_date"),
        time_of_day_micros(F.col("hora_local")).alias("local_time_us"),
    )


def coerce_ids(archive: DataFrame) -> DataFrame:
    """Add ``ride_id``: the id text read as a number and truncated; null or junk gives 0."""
    return archive.select(
        "source_file",
        "id",
        F.coalesce(number_to_long(F.col("id")), F.lit(0).cast("bigint")).alias("ride_id"),
        "name",
        "wait_time",
        "data_local",
        "hora_local",
    )


def local_instant(offset_hours: int = -FIXED_OFFSET_HOURS) -> Column:
    """The UTC instant of ``data_local`` and ``hora_local`` with a constant offset; null if either is no date or time."""
    return instant_from_local(parse_date_any(F.col("data_local")), time_of_day_micros(F.col("hora_local")), offset_hours)


def archive_to_utc(archive: DataFrame, offset_hours: int = -FIXED_OFFSET_HOURS) -> DataFrame:
    """Local date and time text -> UTC instant with a constant offset (3 h by default).

    Times with or without seconds (and with fractions) are accepted;
    unparseable text gives a null instant and the row stays.
    """
    return archive.select(
        "source_file",
        F.coalesce(number_to_long(F.col("id")), F.lit(0).cast("bigint")).alias("ride_id"),
        "name",
        "is_open",
        "wait_time",
        local_instant(offset_hours).alias("timestamp_utc"),
    )
