"""Raw collector poll files, landed as one row per physical line.

Each collector CSV has its own header (line 0), its own delimiter (``;`` or
``,``) and its own column order, so Spark's CSV reader, which applies one
header by position to every file, would silently swap columns. Instead the
header of each file is split once, joined to that file's lines on
``source_file``, and every value is looked up by header name. Everything runs
as built-in expressions. The header table has one row per file (collectors
write one file per park and day), so after a row-count check it is
broadcast and the lines themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.functions.cast import number_to_long, whole_number
from waitwise import HOME_PARK_ID, HOME_PARK_NAME, HOME_ZONE
from waitwise.dims import small
from waitwise.functions.time import parse_utc_instant

POLL_COLUMNS = ["id", "name", "is_open", "wait_time", "last_updated_api", "collected_at", "land"]

# Splits on the delimiter only when an even number of quotes follows it.
_QUOTED_SPLIT = {
    ",": r',(?=(?:[^"]*"[^"]*")*[^"]*$)',
    ";": r';(?=(?:[^"]*"[^"]*")*[^"]*$)',
}

# Inclusive date windows of the multi-park load, by park slug.
BACKFILL_WINDOWS = {
    "cinema_world_hollywood": ("2026-03-24", "2026-05-11"),
    "cinema_world_orlando": ("2026-03-01", "2026-05-11"),
    "lunaria_studios_paris": ("2026-03-01", "2026-05-11"),
}
DEFAULT_WINDOW = ("2026-04-01", "2026-04-30")


def delimiter_of(header: Column) -> Column:
    """``;`` when the header line holds a semicolon, else ``,``."""
    return F.when(F.instr(header, ";") > 0, F.lit(";")).otherwise(F.lit(","))


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV line on its delimiter outside double quotes and unquote the fields.

    Lines without quotes take the single-character split, which needs no
    regular expression per row.
    """
    plain = F.when(delimiter == ";", F.split(line, ";", -1)).otherwise(F.split(line, ",", -1))
    quoted = F.when(delimiter == ";", F.split(line, _QUOTED_SPLIT[";"], -1)).otherwise(
        F.split(line, _QUOTED_SPLIT[","], -1)
    )
    unquote = F.transform(
        quoted,
        lambda f: F.when(
            f.rlike(r'^\s*".*"\s*$'),
            F.replace(F.regexp_extract(f, r'^\s*"(.*)"\s*$', 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') == 0, plain).otherwise(unquote)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, delimiter and trimmed header names."""
    return with_header_fields(lines.where(F.col("line_no") == 0).select("source_file", F.col("line").alias("header")))


def with_header_fields(rows: DataFrame) -> DataFrame:
    """Add the delimiter and the trimmed names of each row's ``header``."""
    delim = delimiter_of(F.col("header"))
    names = F.transform(
        split_fields(F.col("header"), delim),
        lambda f: F.trim(F.regexp_replace(f, "﻿", "")),
    )
    return rows.withColumn("delimiter", delim).withColumn("header_fields", names)


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines split into fields, beside their file's header.

    Lines that bring their header's fields need no join for them. Adds ``fields``,
    ``header_fields``, ``delimiter`` and ``too_long`` (more fields than the
    header). Blank lines and the header itself are left out.
    """
    data = _data_lines(lines)
    joined = data if "header_fields" in lines.columns else data.join(file_headers(lines), "source_file")
    fields = split_fields(F.col("line"), F.col("delimiter"))
    return joined.withColumn("fields", fields).withColumn(
        "too_long", F.size("fields") > F.size("header_fields")
    )


def field(name: str) -> Column:
    """The text under the header ``name``, perhaps empty; null if the line or the header lacks it."""
    return F.get("fields", F.array_position("header_fields", F.lit(name)).cast("int") - 1)


def filled(name: str) -> Column:
    """As :func:`field`, but null if empty."""
    return F.nullif(field(name), F.lit(""))


def usable() -> Column:
    """Whether a split line belongs to a file with an id column and has no more fields than the header."""
    return F.array_contains("header_fields", "id") & ~F.col("too_long")


def parse_bool(text: Column) -> Column:
    """``True``/``False`` in any case; anything else is null."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_poll_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every usable poll file, matched by header name.

    Files whose header has no ``id`` give no rows; lines with more fields than
    the header drop; shorter lines are padded with nulls. Columns:
    source_file, line_no, id, name, is_open, wait_time, last_updated_api,
    collected_at, land.
    """
    return parse_split_lines(split_lines(lines))


def parse_split_lines(split: DataFrame) -> DataFrame:
    """Typed rows from the output of :func:`split_lines` (see :func:`parse_poll_lines`)."""
    # Filters on these columns move down and repeat their expressions, so each refers to its text once.
    return split.where(usable()).select(
        "source_file",
        "line_no",
        number_to_long(field("id")).alias("id"),
        filled("name").alias("name"),
        parse_bool(field("is_open")).alias("is_open"),
        whole_number(field("wait_time")).alias("wait_time"),
        parse_utc_instant(field("last_updated_api")).alias("last_updated_api"),
        parse_utc_instant(field("collected_at")).alias("collected_at"),
        filled("land").alias("land"),
    )


def ingest_report(lines: DataFrame) -> DataFrame:
    """Per file: header, delimiter, data lines, parsed rows, rejected lines, skipped flag."""
    headers = file_headers(lines)
    split = split_lines(lines)
    stats = split.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("too_long")).alias("rejected"),
    )
    out = headers.join(stats, "source_file", "left").select(
        "source_file",
        "header",
        "delimiter",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.array_contains("header_fields", "id").alias("has_id"),
    )
    skipped = ~F.col("has_id") | (F.col("data_lines") == 0)
    return out.select(
        "source_file",
        "header",
        "delimiter",
        "data_lines",
        F.when(skipped, F.lit(0)).otherwise(F.col("data_lines") - F.col("rejected")).cast("bigint").alias("parsed"),
        "rejected",
        skipped.alias("skipped"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used: those of files without an id column and over-long lines."""
    return rejected_split_lines(split_lines(lines))


def rejected_split_lines(split: DataFrame) -> DataFrame:
    """Rejected lines from the output of :func:`split_lines`, with the reason."""
    reason = F.when(~F.array_contains("header_fields", "id"), F.lit("no id column")).when(
        F.col("too_long"), F.lit("more fields than the header")
    )
    return split.select("source_file", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def file_date(path: Column) -> Column:
    """The ``YYYY-MM-DD`` between the last underscore and ``.csv``; null if invalid."""
    text = F.regexp_extract(path, r"_([^_/]*)\.csv$", 1)
    return F.try_to_date(F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text), "yyyy-MM-dd")


def select_file_dates(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct files whose name ends in a date inside [start, end]."""
    files = lines.select("source_file").distinct().withColumn("file_date", file_date(F.col("source_file")))
    return files.where(F.col("file_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def tag_parks(files: DataFrame, venues: DataFrame, home_marker: str | None = "carambola") -> DataFrame:
    """Give each file the park whose slug first occurs in its lower-cased base name.

    Among slugs contained in the name the lowest ``priority`` wins, so a
    longer slug listed first beats a shorter one it contains. Files matching
    no slug drop; files whose name contains ``home_marker`` are left out.
    """
    name = F.lower(base_name(F.col("source_file")))
    f = files.select("source_file").distinct().withColumn("__name", name)
    if home_marker:
        f = f.where(~F.col("__name").contains(home_marker))
    v = small(venues.select("slug", "park_id", "park_name", "timezone", "priority"))
    cand = f.join(v, F.instr(F.col("__name"), F.col("slug")) > 0)
    best = cand.groupBy("source_file").agg(
        F.min_by(F.struct("park_id", "park_name", "timezone", "slug"), F.col("priority")).alias("p")
    )
    return best.select("source_file", "p.park_id", "p.park_name", "p.timezone", "p.slug")


def in_backfill_window(
    slug: Column,
    day: Column,
    windows: dict[str, tuple[str, str]] | None = None,
    default: tuple[str, str] = DEFAULT_WINDOW,
) -> Column:
    """Whether ``day`` lies in the inclusive window of ``slug`` (default window otherwise)."""
    windows = BACKFILL_WINDOWS if windows is None else windows
    lo = F.lit(default[0]).cast("date")
    hi = F.lit(default[1]).cast("date")
    for s, (a, b) in windows.items():
        lo = F.when(slug == s, F.lit(a).cast("date")).otherwise(lo)
        hi = F.when(slug == s, F.lit(b).cast("date")).otherwise(hi)
    return day.between(lo, hi)


def select_backfill_windows(
    lines: DataFrame,
    venues: DataFrame,
    windows: dict[str, tuple[str, str]] | None = None,
    default: tuple[str, str] = DEFAULT_WINDOW,
) -> DataFrame:
    """Tagged files whose date lies in their park's window: source_file, park_id, file_date."""
    tagged = tag_parks(lines, venues).withColumn("file_date", file_date(F.col("source_file")))
    kept = tagged.where(in_backfill_window(F.col("slug"), F.col("file_date"), windows, default))
    return kept.select("source_file", "park_id", "file_date")


def conform(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed poll rows with park columns -> the nine fact columns, without cleaning.

    ride_id = id, ride_name = name, timestamp_utc = collected_at, land as
    given or ``N/A``. ``extra`` names further columns to keep.
    """
    return rows.select(
        F.col("park_id").cast("bigint").alias("park_id"),
        F.col("park_name"),
        F.coalesce(F.col("land"), F.lit("N/A")).alias("land"),
        F.col("id").alias("ride_id"),
        F.col("name").alias("ride_name"),
        F.col("wait_time"),
        F.col("is_open"),
        F.col("collected_at").alias("timestamp_utc"),
        F.col("timezone"),
        *extra,
    )


def tag_with_home(files: DataFrame, venues: DataFrame, home_marker: str = "carambola") -> DataFrame:
    """Like :func:`tag_parks`, but files naming the home park get the home park."""
    others = tag_parks(files, venues, home_marker)
    home = (
        files.select("source_file")
        .distinct()
        .where(F.lower(base_name(F.col("source_file"))).contains(home_marker))
        .select(
            "source_file",
            F.lit(HOME_PARK_ID).cast("bigint").alias("park_id"),
            F.lit(HOME_PARK_NAME).alias("park_name"),
            F.lit(HOME_ZONE).alias("timezone"),
            F.lit("mundo_carambola").alias("slug"),
        )
    )
    return others.unionByName(home)


def files_matching(lines: DataFrame, markers: Iterable[str]) -> DataFrame:
    """Lines of files whose lower-cased path contains any of ``markers``."""
    path = F.lower(F.col("source_file"))
    cond = F.lit(False)
    for m in markers:
        cond = cond | path.contains(m)
    return lines.where(cond)
