"""Job entry points: each reads the named tables under ``root`` and returns a DataFrame.

``root`` is a folder holding ``<table>.parquet`` for the tables used:
wait_history (fact table), poll_lines, live_payloads, archive_rows,
export_named, export_api, export_split, operating_days, venues, attractions
and name_aliases. Jobs that also write take their output folder; without one
they write to a fresh folder under the session's checkpoint folder. Loads append to
the fact table ``table``, which :func:`waitwise.facts.append` may have begun.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise import HOME_PARK_ID, facts
from waitwise.functions import names as name_fn
from waitwise.functions.time import hhmmss, shifted_wall
from waitwise.operators import calendar_repair, calendars, dedup, live, observations, profiles, stoppages, upkeep
from waitwise.operators.forecast import queue_forecast as _queue_forecast
from waitwise.plans import cleaning, loading
from waitwise.session import ensure_checkpoint_dir
from waitwise.sinks import write_archive_months, write_by_year, write_yearly_csv
from waitwise.sources import archive as archive_src
from waitwise.sources import exports, files, polls
from waitwise.sources import live as live_src
from waitwise.sources.calendar import load_operating_calendar as _load_calendar
from waitwise.sources.calendar import repeated_dates
from waitwise.sources.tables import read_table, stream_path
from waitwise.streaming.live import payload_rows
from waitwise.streaming.polls import poll_rows
from waitwise.streaming.rollup import run_rollup


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/waitwise-runs/{name}-{uuid.uuid4().hex[:12]}"


def _saved(df: DataFrame) -> DataFrame:
    """The rows as computed now, so that writing, reporting and returning them computes them once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# --- dashboard aggregates -------------------------------------------------

def list_parks(spark, root):
    return profiles.list_parks(_t(spark, root, "wait_history"))


def hourly_profile(spark, root):
    return profiles.hourly_profile(_t(spark, root, "wait_history"), _t(spark, root, "venues"),
                                   _t(spark, root, "name_aliases"))


def peak_hours(spark, root, k: int = 3):
    return profiles.peak_hours(hourly_profile(spark, root), k)


def daily_average(spark, root):
    return profiles.daily_average(_t(spark, root, "wait_history"), _t(spark, root, "venues"))


def day_heatmap(spark, root, bucket: int = 60, park_id: int | None = None, day: str | None = None):
    """The heatmap of all parks and dates, or of one park, one local date or both."""
    obs = observations.near_day(_t(spark, root, "wait_history"), park_id, day)
    found = profiles.day_heatmap(obs, _t(spark, root, "venues"), _t(spark, root, "name_aliases"), bucket)
    return found if day is None else found.where(F.col("data_local") == F.lit(day).cast("date"))


def heatmap_by_time(spark, root, bucket: int = 60, park_id: int | None = None, day: str | None = None):
    return profiles.heatmap_by_time(day_heatmap(spark, root, bucket, park_id, day))


def ride_stoppages(spark, root):
    return stoppages.ride_stoppages(_t(spark, root, "wait_history"), _t(spark, root, "venues"), _t(spark, root, "operating_days"))


def heatmap_matrix(spark, root, bucket: int = 60):
    return profiles.heatmap_matrix(day_heatmap(spark, root, bucket), bucket)


def day_curve(spark, root):
    return profiles.day_curve(_t(spark, root, "wait_history"), _t(spark, root, "venues"))


def available_years(spark, root):
    return profiles.available_years(daily_average(spark, root))


def daily_coverage(spark, root):
    return profiles.daily_coverage(_t(spark, root, "wait_history"), _t(spark, root, "venues"))


def wait_quartiles_approx(spark, root):
    return profiles.wait_quartiles_approx(_t(spark, root, "wait_history"), _t(spark, root, "venues"))


def local_time_parts(spark, root):
    return profiles.local_time_parts(_t(spark, root, "wait_history"), _t(spark, root, "venues"))


def grid_weeks(spark, root):
    return profiles.grid_weeks(_t(spark, root, "wait_history"), _t(spark, root, "venues"))


def crowd_level(spark, root, lo: int = 20, hi: int = 60):
    return calendars.crowd_level(daily_average(spark, root), lo, hi)


def month_grid(spark, root):
    return calendars.month_grid(daily_average(spark, root))


def calendar_labels(spark, root):
    return calendars.calendar_labels(daily_average(spark, root))


def queue_forecast(spark, root, horizon_days: int = 7):
    return _queue_forecast(_t(spark, root, "wait_history"), _t(spark, root, "venues"),
                           _t(spark, root, "operating_days"), horizon_days=horizon_days)


def forecast_backtest(spark, root, holdout_days: int = 28):
    from waitwise.operators.forecast import forecast_backtest as _backtest

    return _backtest(_t(spark, root, "wait_history"), _t(spark, root, "venues"),
                     _t(spark, root, "operating_days"), holdout_days=holdout_days)


# --- archive calendars ----------------------------------------------------

def daily_average_archive(spark, root):
    return calendars.daily_average_archive(_t(spark, root, "archive_rows"))


def wait_percentiles(spark, root):
    return calendars.wait_percentiles(daily_average_archive(spark, root))


def crowd_score(spark, root):
    return calendars.crowd_score(daily_average_archive(spark, root))


def year_grid(spark, root):
    return calendars.year_grid(daily_average_archive(spark, root))


def week_month(spark, root):
    return calendars.week_month(daily_average_archive(spark, root))


def month_anchor(spark, root):
    return calendars.month_anchor(week_month(spark, root))


def crowd_calendar_year(spark, root, out: str | None = None):
    """The crowd calendar of every year, also written as one table per year."""
    result = _saved(calendars.crowd_calendar_year(_t(spark, root, "archive_rows")))
    write_by_year(result, out or run_folder(spark, "crowd-calendar"))
    return result


# --- row operators ----------------------------------------------------------

def _report_repeated_dates(spark, root, report: str | None):
    repeated_dates(_t(spark, root, "operating_days")).write.parquet(report or run_folder(spark, "repeated-dates"))


def keep_rides(spark, root, list_name: str = "clean"):
    return observations.keep_rides(_t(spark, root, "wait_history"), _t(spark, root, "attractions"), list_name)


def drop_outliers(spark, root, lo: int | None = 0, hi: int | None = 300):
    return observations.drop_outliers(_t(spark, root, "wait_history"), lo, hi)


def derive_open_flag(spark, root, rule: str = "zero_closes"):
    return observations.derive_open_flag(_t(spark, root, "wait_history"), rule)


def keep_local_hours(spark, root, lo: int = 8, hi: int = 22):
    return observations.keep_local_hours(_t(spark, root, "wait_history"), _t(spark, root, "venues"), lo, hi)


def keep_open_days(spark, root, report: str | None = None):
    """Rows of open days; calendar dates given more than once are written to ``report``."""
    _report_repeated_dates(spark, root, report)
    return observations.keep_open_days(_t(spark, root, "wait_history"), _t(spark, root, "operating_days"))


def keep_opening_hours(spark, root):
    return observations.keep_opening_hours(_t(spark, root, "wait_history"), _t(spark, root, "operating_days"))


def slice_day(spark, root, park_id: int = HOME_PARK_ID, day: str = "2025-03-15"):
    return observations.slice_day(_t(spark, root, "wait_history"), _t(spark, root, "venues"), park_id, day)


def attach_timezone(spark, root):
    obs = _t(spark, root, "wait_history").select("park_id", "ride_id", "timestamp_utc", "timezone")
    return observations.attach_timezone(obs, _t(spark, root, "venues"))


def attach_land(spark, root):
    obs = _t(spark, root, "wait_history").select("park_id", "ride_id", "timestamp_utc", "wait_time", "land")
    return observations.attach_land(obs, _t(spark, root, "attractions")).select(
        "ride_id", "timestamp_utc", "wait_time", "land", "land_resolved"
    )


def dedup_minute(spark, root):
    return dedup.dedup_minute(_t(spark, root, "wait_history"))


def duplicate_report(spark, root):
    return dedup.duplicate_report(_t(spark, root, "wait_history"))


def coerce_ids(spark, root):
    return archive_src.coerce_ids(_t(spark, root, "archive_rows"))


def archive_to_utc(spark, root):
    return archive_src.archive_to_utc(_t(spark, root, "archive_rows"))


def scan_archive(spark, root):
    return archive_src.scan_archive(_t(spark, root, "archive_rows"))


def new_rows_only(spark, root):
    incoming = archive_src.archive_to_utc(_t(spark, root, "archive_rows")).where(F.col("timestamp_utc").isNotNull())
    return observations.new_rows_only(incoming, _t(spark, root, "wait_history"), park_col=None, park_id=HOME_PARK_ID)


# --- names -----------------------------------------------------------------

def _stored_names(spark, root):
    return _t(spark, root, "wait_history").select("ride_name").distinct()


def name_key(spark, root):
    return _stored_names(spark, root).select("ride_name", name_fn.name_key(F.col("ride_name")).alias("name_key"))


def unaccent_names(spark, root):
    return _stored_names(spark, root).select("ride_name", name_fn.unaccent(F.col("ride_name")).alias("unaccented"))


def apply_aliases(spark, root, rule_set: str = "dashboard"):
    from waitwise.functions.names import replace_exact

    obs = _t(spark, root, "wait_history").select("park_id", "ride_id", "timestamp_utc", "ride_name")
    return replace_exact(obs, "ride_name", "name", _t(spark, root, "name_aliases"), [rule_set])


def canonical_names(spark, root):
    from waitwise.functions.names import alias_table

    names = name_fn.map_distinct(_stored_names(spark, root), "ride_name", "__key", name_fn.name_key)
    keys = alias_table(_t(spark, root, "name_aliases"), [exports.UPPER_KEYS]).withColumnRenamed("alias", "__key")
    out = names.join(keys, "__key", "left")
    return out.select("ride_name", F.coalesce("canonical", "ride_name").alias("canonical"))


def fix_names(spark, root):
    return loading.fix_names(_stored_names(spark, root), _t(spark, root, "name_aliases")).select("ride_name", "fixed")


def title_names(spark, root):
    return live.title_names(_t(spark, root, "live_payloads"))


def resolve_ride_ids(spark, root):
    return exports.resolve_ride_ids(_t(spark, root, "export_split"), _t(spark, root, "name_aliases"),
                                    _t(spark, root, "attractions"))


def unresolved_names(spark, root):
    return exports.unresolved_names(_t(spark, root, "export_split"), _t(spark, root, "name_aliases"),
                                    _t(spark, root, "attractions"))


def learn_ride_ids(spark, root):
    return exports.learn_ride_ids(_t(spark, root, "export_api"))


# --- sources and adapters ----------------------------------------------------

def parse_poll_files(spark, root):
    return polls.parse_poll_lines(_t(spark, root, "poll_lines"))


def ingest_report(spark, root):
    return polls.ingest_report(_t(spark, root, "poll_lines"))


def select_file_dates(spark, root, start: str = "2026-04-01", end: str = "2026-04-30"):
    return polls.select_file_dates(_t(spark, root, "poll_lines"), start, end)


def tag_park_from_file(spark, root):
    return polls.tag_parks(_t(spark, root, "poll_lines"), _t(spark, root, "venues")).select(
        "source_file", "park_id", "park_name", "timezone"
    )


def select_backfill_windows(spark, root):
    return polls.select_backfill_windows(_t(spark, root, "poll_lines"), _t(spark, root, "venues"))


def fixed_offset_local(spark, root, hours: int = -3):
    rows = polls.parse_poll_lines(_t(spark, root, "poll_lines")).where(F.col("last_updated_api").isNotNull())
    wall = shifted_wall(F.col("last_updated_api"), hours)
    return rows.select("source_file", "line_no", "id", "last_updated_api",
                       F.to_date(wall).alias("data_local"), hhmmss(wall).alias("hora_local"))


def load_operating_calendar(spark, root, report: str | None = None):
    """The dates given once; those given more than once are written to ``report``."""
    _report_repeated_dates(spark, root, report)
    return _load_calendar(_t(spark, root, "operating_days"))


def flatten_snapshots(spark, root):
    return live_src.flatten_payloads(_t(spark, root, "live_payloads"),
                                     keep=["park_id", "collected_at", "received_at"])


def adapt_named_export(spark, root):
    return exports.adapt_named_export(_t(spark, root, "export_named"), _t(spark, root, "name_aliases"),
                                      _t(spark, root, "attractions"))


def adapt_api_export(spark, root):
    return exports.adapt_api_export(_t(spark, root, "export_api"), _t(spark, root, "name_aliases"))


def adapt_split_time_export(spark, root):
    return exports.adapt_split_time_export(_t(spark, root, "export_split"), _t(spark, root, "name_aliases"),
                                           _t(spark, root, "attractions"))


# --- live ---------------------------------------------------------------------

def live_open_counts(spark, root):
    return live.live_open_counts(_t(spark, root, "live_payloads"), _t(spark, root, "attractions"))


def longest_queues(spark, root, k: int = 4):
    return live.longest_queues(_t(spark, root, "live_payloads"), _t(spark, root, "attractions"), k)


def live_trend(spark, root):
    return live.live_trend(_t(spark, root, "live_payloads"), _t(spark, root, "wait_history"), _t(spark, root, "venues"), _t(spark, root, "attractions"))


def late_payloads(spark, root, least_seconds: int = 3600):
    return live.late_payloads(_t(spark, root, "live_payloads"), least_seconds)


def status_board(spark, root):
    return live.status_board(_t(spark, root, "live_payloads"), _t(spark, root, "attractions"))


# --- pipelines ------------------------------------------------------------------

def clean_home_polls(spark, root, work: str | None = None):
    """The cleaned home-park archive.

    Writes it by month to ``<work>/archive``, the lines read and rejected per file to
    ``<work>/files`` and calendar dates given more than once to ``<work>/repeated_dates``.
    """
    work = work or run_folder(spark, "clean-home-polls")
    lines, days = _t(spark, root, "poll_lines"), _t(spark, root, "operating_days")
    result = _saved(cleaning.clean_home_polls(lines, _t(spark, root, "attractions"), days))
    write_archive_months(result, f"{work}/archive")
    polls.ingest_report(lines).write.mode("overwrite").parquet(f"{work}/files")
    repeated_dates(days).write.mode("overwrite").parquet(f"{work}/repeated_dates")
    return result


def _history_minutes(spark, root):
    return cleaning.history_minutes(
        _t(spark, root, "poll_lines"), _t(spark, root, "export_named"), _t(spark, root, "export_api"),
        _t(spark, root, "export_split"), _t(spark, root, "attractions"), _t(spark, root, "name_aliases"))


def unify_home_history(spark, root, work: str | None = None):
    """The unified home-park archive, written by month to ``<work>/archive``; what became of all rows goes to ``<work>/report``."""
    work = work or run_folder(spark, "home-history")
    minutes, days = _saved(_history_minutes(spark, root)), _t(spark, root, "operating_days")
    result = cleaning.kept_history(minutes, days)
    write_archive_months(result, f"{work}/archive")
    cleaning.history_report(minutes, days).write.mode("overwrite").parquet(f"{work}/report")
    return result


def home_history_report(spark, root):
    return cleaning.history_report(_history_minutes(spark, root), _t(spark, root, "operating_days"))


def _stored(spark, root, table: str | None):
    return _t(spark, root, "wait_history") if table is None else facts.read(spark, table)


def _load(spark, rows, table: str | None, name: str):
    ensure_checkpoint_dir(spark)
    return loading.append_rows(rows, table or f"{run_folder(spark, name)}/facts")


def backfill_home_gap(spark, root, start: str = "2026-04-09", end: str = "2026-05-11", table: str | None = None):
    """The home park's rows of a date range, appended to ``table``."""
    rows = loading.backfill_home_gap_rows(_t(spark, root, "poll_lines"), _t(spark, root, "attractions"),
                                          _t(spark, root, "name_aliases"), start, end)
    return _load(spark, rows, table, "backfill")


def load_archive_incremental(spark, root, table: str | None = None):
    """Archive rows that ``table`` (or else wait_history) lacks, appended to it; a second run appends nothing."""
    rows = loading.load_archive_incremental_rows(_t(spark, root, "archive_rows"), _t(spark, root, "attractions"), _stored(spark, root, table))
    return _load(spark, rows, table, "archive-load")


def load_other_parks(spark, root, table: str | None = None, report: str | None = None):
    """Rows of other parks' poll files that ``table`` (or else wait_history) lacks, appended to it.

    Which files were loaded or skipped, and why, is written to ``report``.
    """
    lines, venues = _t(spark, root, "poll_lines"), _t(spark, root, "venues")
    loading.file_outcomes(lines, venues).write.parquet(report or f"{run_folder(spark, 'other-parks')}/files")
    return _load(spark, loading.load_other_parks_rows(lines, venues, _stored(spark, root, table)), table, "other-parks")


def bulk_load_report(spark, root):
    return loading.bulk_load_report(_t(spark, root, "poll_lines"), _t(spark, root, "venues"), _t(spark, root, "wait_history"))


def _backups(spark, root):
    return [_t(spark, root, name) for name in ("poll_lines", "archive_rows", "live_payloads", "venues", "attractions")]


def restore_fact_table(spark, root, table: str | None = None):
    """The fact table rebuilt from poll files, archive and snapshots, written to the new table ``table``."""
    return _load(spark, loading.restored_facts(*_backups(spark, root)), table, "restored")


def audit_backups(spark, root):
    return upkeep.backup_audit(_t(spark, root, "wait_history"), loading.backup_rows(*_backups(spark, root)), _t(spark, root, "venues"))


def clean_fact_table(spark, root, table: str | None = None):
    """The whole fact table cleaned, written to the new table ``table``."""
    rows = upkeep.clean_facts(_t(spark, root, "wait_history"), _t(spark, root, "venues"), _t(spark, root, "attractions"), _t(spark, root, "operating_days"))
    return _load(spark, rows, table, "cleaned")


def ride_roster(spark, root):
    """Every ride in the history, the backups and the attractions, with its names over time."""
    archive = archive_src.archive_to_utc(_t(spark, root, "archive_rows")).select("ride_id", F.col("name").alias("ride_name"), "timestamp_utc")
    export = exports.api_sightings(_t(spark, root, "export_api"))
    home = archive.union(export).withColumn("park_id", F.lit(HOME_PARK_ID))
    venues = _t(spark, root, "venues")
    seen = [_t(spark, root, "wait_history"), payload_rows(_t(spark, root, "live_payloads"), venues), poll_rows(_t(spark, root, "poll_lines"), venues), home]
    sightings = [rows.select("park_id", "ride_id", F.col("ride_name").alias("name"), F.col("timestamp_utc").alias("seen_at")) for rows in seen]
    return upkeep.ride_roster(reduce(DataFrame.union, sightings), _t(spark, root, "attractions"))


def calendar_defects(spark, root):
    return calendar_repair.calendar_defects(_t(spark, root, "operating_days"), _t(spark, root, "wait_history"), _t(spark, root, "venues"))


def complete_operating_calendar(spark, root, out: str | None = None):
    """The calendar mended and extended to every park, written to ``out``."""
    result = _saved(calendar_repair.completed_calendar(_t(spark, root, "operating_days"), _t(spark, root, "wait_history"), _t(spark, root, "venues")))
    result.write.parquet(out or run_folder(spark, "completed-calendar"))
    return result


def import_backup(spark, folder: str, work: str | None = None):
    """Samples of all poll and archive files below ``folder``, written to ``<work>/samples``; rows per file and files skipped go to ``<work>/files``."""
    work = work or run_folder(spark, "backup")
    files.read_backup(spark, folder).write.parquet(f"{work}/samples")
    files.backup_report(spark, folder).write.parquet(f"{work}/files")
    return spark.read.parquet(f"{work}/samples")


def consolidate_yearly_archive(spark, root, out: str | None = None):
    """The monthly archive in one order per year, also written as one CSV folder per year."""
    rows = _saved(loading.consolidate_yearly_rows(_t(spark, root, "archive_rows")))
    write_yearly_csv(rows, out or run_folder(spark, "yearly-archive"))
    return rows


def export_observations_jsonl(spark, root, out: str | None = None):
    path = out or run_folder(spark, "observations-jsonl")
    return loading.export_jsonl_roundtrip(spark, _t(spark, root, "wait_history"), path)


# --- streams ----------------------------------------------------------------------

def ingest_live_stream(spark, root, work: str | None = None):
    from waitwise.streaming.live import run_live_ingest

    work = work or run_folder(spark, "live-ingest")
    return run_live_ingest(spark, stream_path(root, "live_payloads"), _t(spark, root, "venues"), _t(spark, root, "wait_history"), work)


def live_status_stream(spark, root, work: str | None = None):
    from waitwise.streaming.live import run_live_status

    work = work or run_folder(spark, "live-status")
    return run_live_status(spark, stream_path(root, "live_payloads"), _t(spark, root, "attractions"), work)


def ingest_poll_stream(spark, root, work: str | None = None):
    from waitwise.streaming.polls import run_poll_ingest

    work = work or run_folder(spark, "poll-ingest")
    return run_poll_ingest(spark, stream_path(root, "poll_lines"), _t(spark, root, "venues"), _t(spark, root, "wait_history"), work)


def dashboard_rollup(spark, root, work: str | None = None):
    """Sums and counts behind the dashboard's averages, over the history and all landed snapshots."""
    work = work or run_folder(spark, "rollup")
    return run_rollup(spark, stream_path(root, "live_payloads"), _t(spark, root, "wait_history"), _t(spark, root, "venues"), _t(spark, root, "name_aliases"), work)
