"""Home-park cleaning pipelines: raw polls (and recovered exports) -> archive.

Each pipeline is one lazy plan; the only shuffles are the header join of the
poll parser, the per-minute deduplication and the partitioned write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise import ARCHIVE_COLUMNS, FIXED_OFFSET_HOURS
from waitwise.dims import keep_allowed, small
from waitwise.functions.names import alias_table, map_distinct, name_key
from waitwise.functions.time import hhmmss, shifted_wall, time_of_day_micros, wall_from_date_and_micros, wall_micros_of_day
from waitwise.operators.observations import open_flag, with_calendar
from waitwise.sources.exports import (
    UPPER_KEYS,
    adapt_api_export,
    adapt_named_export,
    adapt_split_time_export,
)
from waitwise.sources.polls import files_matching, parse_poll_lines

HOME_FILE_MARKERS = ("mundo_carambola", "mundocarambola")
CLEAN_LIST = "clean"


UNDATED, CLOSED, BAD_WAIT, KEPT = "undated", "closed", "bad_wait", "kept"


def with_fate(rows: DataFrame, operating_days: DataFrame) -> DataFrame:
    """Add ``fate``: the first reason to remove a row with ``local_ts`` and ``data_local``, or ``kept``."""
    joined = with_calendar(rows, operating_days, "data_local", how="left")
    tod = wall_micros_of_day(F.col("local_ts"))
    open_then = (F.col("park_open") == F.lit(True)) & tod.between(F.col("opening_us"), F.col("closing_us"))
    fate = (
        F.when(F.col("local_ts").isNull(), UNDATED)
        .when(~F.coalesce(open_then, F.lit(False)), CLOSED)
        .when(~F.coalesce(F.col("wait_time").between(0, 300), F.lit(False)), BAD_WAIT)
        .otherwise(KEPT)
    )
    return joined.withColumn("fate", fate)


def _calendar_and_range(rows: DataFrame, operating_days: DataFrame, open_rule: str) -> DataFrame:
    """Calendar day, opening-hours and wait-range filters, then the open rule."""
    return with_fate(rows, operating_days).where(F.col("fate") == KEPT).withColumn("is_open", open_flag(open_rule))


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.select(*ARCHIVE_COLUMNS, F.year("data_local").alias("year"), F.month("data_local").alias("month"))


def home_poll_rows(lines: DataFrame, attractions: DataFrame, offset_hours: int = FIXED_OFFSET_HOURS,
                   markers: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed poll rows of allow-listed rides with local time from the API stamp.

    Adds local_ts, data_local and hora_local; rows whose stamp does not
    parse drop. With ``markers`` only files whose path holds one are read.
    """
    src = files_matching(lines, markers) if markers else lines
    parsed = keep_allowed(parse_poll_lines(src), attractions, CLEAN_LIST, id_col="id")
    local = parsed.withColumn("local_ts", shifted_wall(F.col("last_updated_api"), offset_hours))
    return local.where(F.col("local_ts").isNotNull()).withColumn(
        "data_local", F.to_date("local_ts")
    ).withColumn("hora_local", hhmmss(F.col("local_ts")))


def clean_home_polls(lines: DataFrame, attractions: DataFrame, operating_days: DataFrame) -> DataFrame:
    """Raw poll files -> cleaned archive rows (no dedup, no renaming).

    Allow-listed rides, local time = API stamp - 3 h, open calendar days only,
    inside opening hours (inclusive), zero waits close the ride, waits kept in
    0..300. Columns: id, name, is_open, wait_time, data_local, hora_local,
    year, month.
    """
    rows = home_poll_rows(lines, attractions)
    return _with_year_month(_calendar_and_range(rows, operating_days, "zero_closes"))


def _archive_source(df: DataFrame, rank: int) -> DataFrame:
    """An adapted export with local_ts and ordering columns for the union."""
    micros = time_of_day_micros(F.col("hora_local"))
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        "name",
        F.col("is_open").cast("boolean").alias("is_open"),
        "wait_time",
        "data_local",
        "hora_local",
        wall_from_date_and_micros(F.col("data_local"), micros).alias("local_ts"),
        F.lit(rank).alias("source_rank"),
        F.col("source_file"),
        F.lit(None).cast("int").alias("line_no"),
    )


def unified_sources(lines: DataFrame, export_named: DataFrame, export_api: DataFrame, export_split: DataFrame,
                    attractions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Polls and the three exports in priority order (source_rank 1..4), canonical names."""
    polls = home_poll_rows(lines, attractions, markers=HOME_FILE_MARKERS).select(
        "id", "name", "is_open", "wait_time", "data_local", "hora_local", "local_ts",
        F.lit(1).alias("source_rank"), "source_file", "line_no",
    )
    named = _archive_source(adapt_named_export(export_named, aliases, attractions, extra=["source_file"]), 2)
    api = _archive_source(
        adapt_api_export(export_api, aliases, extra=["source_file"]).withColumn("is_open", F.lit(None)), 3
    )
    split = _archive_source(adapt_split_time_export(export_split, aliases, attractions, extra=["source_file"]), 4)
    union = polls.unionByName(named).unionByName(api).unionByName(split)
    keys = small(alias_table(aliases, [UPPER_KEYS]).withColumnRenamed("alias", "__key").withColumnRenamed("canonical", "__canonical"))
    keyed = map_distinct(union, "name", "__key", name_key)
    named_rows = keyed.join(keys, "__key", "left")
    return named_rows.withColumn("name", F.coalesce("__canonical", "name")).drop("__key", "__canonical")


SOURCES = ("polls", "export 1", "export 2", "export 3")  # by source_rank, from 1 on


def dedup_first_per_minute(rows: DataFrame) -> DataFrame:
    """Keep the first row per (id, local minute) by source rank, file, line or time, wait.

    An aggregate of ``min(struct(order..., row...))``: map-side partial
    aggregation, so repeated samples never gather into one task. Adds the
    ``source_rank`` of the row kept and, by source, the number of ``rows`` there were.
    """
    order = [
        F.col("source_rank"),
        F.col("source_file").isNull(), F.col("source_file"),
        F.col("line_no").isNull(), F.col("line_no"),
        F.col("local_ts").isNull(), F.col("local_ts"),
        F.col("wait_time").isNull(), F.col("wait_time"),
    ]
    payload = [F.col(c) for c in ("name", "is_open", "data_local", "hora_local")]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + payload
    counts = [F.count_if(F.col("source_rank") == k) for k in range(1, len(SOURCES) + 1)]
    grouped = rows.groupBy("id", F.date_trunc("minute", F.col("local_ts")).alias("__minute")).agg(
        F.min(F.struct(*fields)).alias("__r"), F.array(*counts).alias("rows")
    )
    return grouped.select(
        "id", "__r.name", "__r.is_open", F.col("__r.__o8").alias("wait_time"), "__r.data_local",
        "__r.hora_local", F.col("__r.__o6").alias("local_ts"), F.col("__r.__o0").alias("source_rank"), "rows",
    )


def history_minutes(lines: DataFrame, export_named: DataFrame, export_api: DataFrame, export_split: DataFrame,
                    attractions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Polls and the three recovered exports, one row per (id, local minute), before any row is judged."""
    return dedup_first_per_minute(unified_sources(lines, export_named, export_api, export_split, attractions, aliases))


def kept_history(minutes: DataFrame, operating_days: DataFrame) -> DataFrame:
    """The rows of :func:`history_minutes` that pass the calendar and the wait range.

    Deduplication comes before the wait-range filter, so an invalid first
    sample of a minute still removes a later valid one.
    """
    return _with_year_month(_calendar_and_range(minutes, operating_days, "zero_closes_positive_opens"))


def history_report(minutes: DataFrame, operating_days: DataFrame) -> DataFrame:
    """Per source: the rows it brings, and how many each cleaning step removes.

    Each row counts once, for the first step that removes it: no valid local
    time, another row of its minute kept, the calendar, the wait range.
    """
    fated = with_fate(minutes, operating_days)
    undated = F.col("fate") == UNDATED
    per_source = fated.select("fate", "source_rank", F.posexplode("rows").alias("k", "n"), undated.alias("undated"))
    first = (F.col("source_rank") == F.col("k") + 1) & ~F.col("undated")

    def total(value: Column, name: str) -> Column:
        return F.sum(value).cast("bigint").alias(name)

    counts = per_source.groupBy("k").agg(
        total(F.col("n"), "rows_in"),
        total(F.when(F.col("undated"), F.col("n")).otherwise(0), UNDATED),
        total(F.when(F.col("undated"), 0).otherwise(F.col("n") - first.cast("int")), "duplicates"),
        *[total((first & (F.col("fate") == fate)).cast("int"), fate) for fate in (CLOSED, BAD_WAIT, KEPT)],
    )
    columns = ["rows_in", UNDATED, "duplicates", CLOSED, BAD_WAIT, KEPT]
    sources = F.posexplode(F.array(*[F.lit(name) for name in SOURCES])).alias("k", "source")
    named = minutes.sparkSession.range(1).select(sources).join(counts, "k", "left")
    return named.select("source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])


def unify_home_history(lines: DataFrame, export_named: DataFrame, export_api: DataFrame, export_split: DataFrame,
                       attractions: DataFrame, aliases: DataFrame, operating_days: DataFrame) -> DataFrame:
    """Polls + three recovered exports -> one deduplicated, calendar-filtered archive."""
    return kept_history(history_minutes(lines, export_named, export_api, export_split, attractions, aliases), operating_days)
