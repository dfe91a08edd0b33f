"""Loads into the fact table: backfill, incremental archive load, multi-park load.

Each ``*_rows`` function returns the rows a load would append;
:func:`append_rows` appends them. Idempotence comes from the anti-join on
(park, ride, UTC second) against the rows already stored, so a rerun with the
same input appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS, FIXED_OFFSET_HOURS, HOME_PARK_ID, HOME_PARK_NAME, HOME_ZONE, facts
from waitwise.dims import keep_allowed, small
from waitwise.functions.time import ts_to_second
from waitwise.operators.localtime import with_local_parts
from waitwise.operators.observations import attach_land, new_rows_only, open_flag
from waitwise.sources.archive import archive_to_utc
from waitwise.sources.polls import (
    DEFAULT_WINDOW,
    base_name,
    conform,
    file_date,
    in_backfill_window,
    ingest_report,
    parse_poll_lines,
    tag_parks,
)
from waitwise.streaming.live import payload_rows
from waitwise.streaming.polls import poll_rows

HOME_FILE_PATTERN = r"^mundo_carambola_(\d{4}-\d{2}-\d{2})\.csv$"


def fix_names(names: DataFrame, aliases: DataFrame, source: str = "ride_name", target: str = "fixed",
              rule_set: str = "contains_fix") -> DataFrame:
    """Replace a name wholly by the canonical of the first fix key its upper case contains.

    The rule table is tiny and broadcast; the contains test runs once per
    distinct name and the result is joined back.
    """
    rules = small(
        aliases.where(F.col("rule_set") == rule_set).select(
            F.col("alias").alias("__key"), F.col("canonical").alias("__fix"), F.col("priority").alias("__prio")
        )
    )
    distinct = names.select(F.col(source).alias("__name")).distinct()
    hits = distinct.join(rules, F.instr(F.upper(F.col("__name")), F.col("__key")) > 0, "inner")
    best = hits.groupBy("__name").agg(F.min_by("__fix", F.struct("__prio", "__key")).alias("__best"))
    out = names.join(best, names[source].eqNullSafe(best["__name"]), "left")
    return out.withColumn(target, F.coalesce("__best", F.col(source))).drop("__name", "__best")


def backfill_home_gap_rows(lines: DataFrame, attractions: DataFrame, aliases: DataFrame,
                           start: str = "2026-04-09", end: str = "2026-05-11",
                           lo_hour: int = 10, hi_hour: int = 18) -> DataFrame:
    """Home-park poll files of [start, end] -> fact rows, without deduplication.

    ``live``-list rides sampled (collected_at) at local hours lo..hi in the
    home zone; zero waits close the ride; missing waits and those above 300 drop; land from
    the attractions, ``Outros`` otherwise; names fixed by contained keys.
    """
    name = base_name(F.col("source_file"))
    day = F.try_to_date(F.regexp_extract(name, HOME_FILE_PATTERN, 1), "yyyy-MM-dd")
    files = lines.where(name.rlike(HOME_FILE_PATTERN) & day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    parsed = keep_allowed(parse_poll_lines(files), attractions, "live", id_col="id").withColumn("__zone", F.lit(HOME_ZONE))
    local = with_local_parts(parsed, HOME_ZONE, ts_col="collected_at", zone_col="__zone", parts=("hour",), prefix="__")
    kept = local.where(F.col("__hour").between(lo_hour, hi_hour)).withColumn("is_open", open_flag("zero_closes"))
    kept = kept.where(F.col("wait_time") <= 300)
    rows = kept.select(
        F.lit(HOME_PARK_ID).cast("bigint").alias("park_id"),
        F.lit(HOME_PARK_NAME).alias("park_name"),
        F.col("id").alias("ride_id"),
        F.col("name").alias("ride_name"),
        "wait_time",
        "is_open",
        ts_to_second(F.col("collected_at")).alias("timestamp_utc"),
        F.lit(HOME_ZONE).alias("timezone"),
    )
    landed = attach_land(rows.withColumn("land", F.lit(None).cast("string")), attractions)
    named = fix_names(landed, aliases, "ride_name", "__fixed")
    return named.withColumn("land", F.col("land_resolved")).withColumn("ride_name", F.col("__fixed")).select(*FACT_COLUMNS)


def archive_fact_rows(archive: DataFrame, attractions: DataFrame, offset_hours: int = -FIXED_OFFSET_HOURS) -> DataFrame:
    """Archive rows -> home-park fact rows with their origin (UTC = local + 3 h; unparseable rows drop)."""
    utc = archive_to_utc(archive, offset_hours).where(F.col("timestamp_utc").isNotNull())
    rows = utc.select(
        F.lit(HOME_PARK_ID).cast("bigint").alias("park_id"),
        F.lit(HOME_PARK_NAME).alias("park_name"),
        F.lit(None).cast("string").alias("land"),
        "ride_id",
        F.col("name").alias("ride_name"),
        "wait_time",
        "is_open",
        "timestamp_utc",
        F.lit(HOME_ZONE).alias("timezone"),
        facts.origin(facts.ARCHIVE, file=F.col("source_file"), at=F.col("timestamp_utc")),
    )
    landed = attach_land(rows, attractions)
    return landed.withColumn("land", F.col("land_resolved")).select(*FACT_COLUMNS, "origin")


def load_archive_incremental_rows(archive: DataFrame, attractions: DataFrame, stored: DataFrame) -> DataFrame:
    """Archive rows whose (ride, UTC second) is not yet stored for the home park."""
    rows = archive_fact_rows(archive, attractions).drop("origin")
    return new_rows_only(rows, stored, park_col=None, park_id=HOME_PARK_ID)


HOME, NO_PARK, NO_DATE, OUTSIDE, UNUSABLE, LOADED = "home", "no park", "no date", "outside window", "unusable", "loaded"


def file_outcomes(lines: DataFrame, venues: DataFrame, windows: dict[str, tuple[str, str]] | None = None,
                  default: tuple[str, str] = DEFAULT_WINDOW, use_windows: bool = True) -> DataFrame:
    """What the multi-park load does with each poll file: source_file, park_id, file_date, outcome, parsed.

    The first rule that applies decides; only ``loaded`` files give rows. ``parsed`` counts the rows of a loaded file.
    """
    tagged = tag_parks(lines, venues, home_marker=None).select("source_file", "park_id", "slug")
    files = ingest_report(lines).join(small(tagged), "source_file", "left").withColumn("file_date", file_date(F.col("source_file")))
    home = F.lower(base_name(F.col("source_file"))).contains("carambola")
    inside = in_backfill_window(F.col("slug"), F.col("file_date"), windows, default) if use_windows else F.lit(True)
    outcome = (
        F.when(home, HOME).when(F.col("park_id").isNull(), NO_PARK).when(F.col("file_date").isNull() & F.lit(use_windows), NO_DATE)
        .when(~inside, OUTSIDE).when(F.col("skipped"), UNUSABLE).otherwise(LOADED)
    )
    return files.select(
        "source_file", F.when(~home, F.col("park_id")).alias("park_id"), "file_date", outcome.alias("outcome"),
        F.when(outcome == LOADED, F.col("parsed")).otherwise(F.lit(0)).cast("bigint").alias("parsed"),
    )


def other_parks_rows(lines: DataFrame, venues: DataFrame, windows: dict[str, tuple[str, str]] | None = None,
                     default: tuple[str, str] = DEFAULT_WINDOW, use_windows: bool = True) -> DataFrame:
    """Fact rows of the non-home poll files inside their park's date window, with their ``source_file``.

    Files are tagged by slug (lowest priority first). Nothing is cleaned and repeats stay.
    """
    tagged = tag_parks(lines, venues).withColumn("file_date", file_date(F.col("source_file")))
    if use_windows:
        tagged = tagged.where(in_backfill_window(F.col("slug"), F.col("file_date"), windows, default))
    files = small(tagged.select("source_file", "park_id", "park_name", "timezone"))
    selected = lines.join(files.select("source_file"), "source_file", "left_semi")
    return conform(parse_poll_lines(selected).join(files, "source_file"), extra=("source_file",))


def load_other_parks_rows(lines: DataFrame, venues: DataFrame, stored: DataFrame,
                          windows: dict[str, tuple[str, str]] | None = None,
                          default: tuple[str, str] = DEFAULT_WINDOW,
                          use_windows: bool = True) -> DataFrame:
    """Poll files of non-home parks -> fact rows not yet stored, without cleaning. Repeats within the input all load."""
    return new_rows_only(other_parks_rows(lines, venues, windows, default, use_windows).drop("source_file"), stored)


def bulk_load_report(lines: DataFrame, venues: DataFrame, stored: DataFrame) -> DataFrame:
    """For every poll file: whether the multi-park load takes it, why not, and how many of its rows are new."""
    new = new_rows_only(other_parks_rows(lines, venues), stored).groupBy("source_file").agg(F.count(F.lit(1)).alias("appended"))
    found = file_outcomes(lines, venues).join(new, "source_file", "left").withColumn("appended", F.coalesce("appended", F.lit(0)).cast("bigint"))
    return found.select("source_file", "park_id", "file_date", "outcome", "parsed", (F.col("parsed") - F.col("appended")).alias("stored"), "appended")


def backup_rows(lines: DataFrame, archive: DataFrame, payloads: DataFrame, venues: DataFrame, attractions: DataFrame) -> DataFrame:
    """All fact rows that poll files, the home archive and live snapshots hold, with their origins."""
    rows = poll_rows(lines, venues).unionByName(archive_fact_rows(archive, attractions)).unionByName(payload_rows(payloads, venues))
    return rows.where(F.col("ride_id").isNotNull() & F.col("timestamp_utc").isNotNull())


def restored_facts(lines: DataFrame, archive: DataFrame, payloads: DataFrame, venues: DataFrame, attractions: DataFrame) -> DataFrame:
    """The fact table rebuilt from its backups: each (park, ride, second) once, polls before archive before snapshots."""
    return facts.first_per_second(backup_rows(lines, archive, payloads, venues, attractions)).select(*FACT_COLUMNS)


def append_rows(rows: DataFrame, table: str) -> DataFrame:
    """Append rows to the fact table and return them as they were written; no rows, no files.

    They are checkpointed first, so they stay the same although the table that they were compared with
    has them now, and a lost executor reads them back instead of the sources.
    """
    frozen = rows.checkpoint(eager=True)
    if not frozen.isEmpty():
        facts.append(frozen, table)
    return frozen


def run_append(rows: DataFrame, table: str) -> int:
    """Append rows to the fact table and return how many were written."""
    return append_rows(rows, table).count()


def consolidate_yearly_rows(archive: DataFrame, first_year: int = 2023, last_year: int = 2026) -> DataFrame:
    """Archive rows of the chosen years with normalised dates and a per-year ``sort_rank``.

    sort_rank orders a year by data_local (nulls last), source_file,
    hora_local, id. It is computed as (rows in earlier (date, file) groups of
    the year) + position within the (date, file) group. The offsets come from
    a small count table (one row per date and file), and the ranking window
    partitions by (year, date, file), so no task holds more than one file's
    rows of one day.
    """
    from pyspark.sql import Window

    from waitwise.functions.time import parse_date_any
    from waitwise.sources.archive import year_of_path

    rows = archive.select(
        year_of_path(F.col("source_file")).try_cast("int").alias("year"),
        "source_file", "id", "name", "is_open", "wait_time",
        parse_date_any(F.col("data_local")).alias("data_local"),
        "hora_local",
    ).where(F.col("year").between(first_year, last_year))
    groups = rows.groupBy("year", "data_local", "source_file").agg(F.count(F.lit(1)).alias("__n"))
    before = groups.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy("year").orderBy(F.col("data_local").asc_nulls_last(), "source_file")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(F.col("year").alias("__y"), F.col("data_local").alias("__d"), F.col("source_file").alias("__f"), "__before")
    joined = rows.join(
        small(before),
        rows["year"].eqNullSafe(before["__y"]) & rows["data_local"].eqNullSafe(before["__d"])
        & (rows["source_file"] == before["__f"]),
    )
    within = F.row_number().over(
        Window.partitionBy("year", "data_local", "source_file").orderBy("hora_local", "id", "name", "wait_time", "is_open")
    )
    ranked = joined.withColumn("sort_rank", (F.col("__before") + within).cast("bigint"))
    return ranked.select("year", "sort_rank", "id", "name", "is_open", "wait_time", "data_local", "hora_local")


def export_jsonl_roundtrip(spark: SparkSession, obs: DataFrame, path: str) -> DataFrame:
    """Write fact rows as JSON lines under ``path`` and return the records read back."""
    from waitwise.sinks import read_jsonl, write_jsonl

    write_jsonl(obs.select(*FACT_COLUMNS), path)
    schema = ("park_id BIGINT, park_name STRING, land STRING, ride_id BIGINT, ride_name STRING, "
              "wait_time INT, is_open BOOLEAN, timestamp_utc TIMESTAMP, timezone STRING")
    return read_jsonl(spark, path, schema).select(*FACT_COLUMNS)

