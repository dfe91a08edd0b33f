"""Adapters mapping the three recovered exports onto the archive schema.

Archive schema: id, name, is_open, wait_time, data_local (DATE), hora_local
(``HH:MM:SS`` text). Name work runs once per distinct name and is joined
back (see :func:`waitwise.functions.names.map_distinct`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.functions.cast import try_cast
from waitwise import FIXED_OFFSET_HOURS, HOME_PARK_ID
from waitwise.dims import small
from waitwise.functions.names import alias_table, map_distinct, name_key, replace_exact, unaccent
from waitwise.functions.time import (
    hhmmss,
    parse_iso_date,
    parse_utc_instant,
    shifted_wall,
    time_of_day_micros,
    wall_from_date_and_micros,
)
from waitwise.sources.archive import local_instant

EXPORT_KEYS = "export_keys"
UPPER_KEYS = "upper_keys"
RAW_KEYS = "raw_keys"


def parse_named_time(text):
    """``YYYY-MM-DD HH:MM:SS`` or ``DD/MM/YYYY HH:MM`` local wall time; else null."""
    t = F.trim(text)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), t)
    dmy = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), t)
    return F.coalesce(
        try_cast(iso, "timestamp_ntz"),
        try_cast(F.try_to_timestamp(dmy, F.lit("dd/MM/yyyy HH:mm")), "timestamp_ntz"),
    )


def adapt_named_export(export: DataFrame, aliases: DataFrame, attractions: DataFrame,
                       extra: list[str] | None = None) -> DataFrame:
    """Export 1 (``ride, date_time, wait_time``) -> archive rows.

    Only the rides named in the ``export_keys`` rule set are kept, matched by
    normalised name; the id is the home-park ride with that canonical name.
    Times are already local; every row is open.
    """
    keys = small(alias_table(aliases, [EXPORT_KEYS]).withColumnRenamed("alias", "__key"))
    ids = small(
        attractions.where(F.col("park_id") == HOME_PARK_ID).select(
            F.col("ride_id").alias("__id"), F.col("ride_name").alias("__rname")
        )
    )
    named = map_distinct(export, "ride", "__key", name_key)
    matched = named.join(keys, "__key").join(ids, F.col("canonical") == F.col("__rname"), "left")
    wall = parse_named_time(F.col("date_time"))
    return matched.where(wall.isNotNull()).select(
        F.col("__id").alias("id"),
        F.col("canonical").alias("name"),
        F.lit(True).alias("is_open"),
        "wait_time",
        F.to_date(wall).alias("data_local"),
        hhmmss(wall).alias("hora_local"),
        *(extra or []),
    )


def adapt_api_export(export: DataFrame, aliases: DataFrame, offset_hours: int = FIXED_OFFSET_HOURS,
                     extra: list[str] | None = None) -> DataFrame:
    """Export 2 -> archive rows without is_open.

    Names equal to an ``upper_keys`` alias take its canonical. Rows with an
    API stamp get local time = stamp + ``offset_hours``; other rows keep their
    local date and time. No row is dropped.
    """
    renamed = replace_exact(export, "name", "__name", aliases, [UPPER_KEYS])
    stamp = parse_utc_instant(F.col("last_updated_api"))
    wall = shifted_wall(stamp, offset_hours)
    has_stamp = F.col("last_updated_api").isNotNull()
    return renamed.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("__name").alias("name"),
        "wait_time",
        F.when(has_stamp, F.to_date(wall)).otherwise(parse_iso_date(F.col("data_local"))).alias("data_local"),
        F.when(has_stamp, hhmmss(wall)).otherwise(F.col("hora_local")).alias("hora_local"),
        *(extra or []),
    )


def resolve_names(names: DataFrame, aliases: DataFrame, attractions: DataFrame, column: str = "ride_name") -> DataFrame:
    """Add ``name`` (after upper_keys and raw_keys aliases) and ``id`` to a frame of names.

    id is the ``clean``-list ride whose name equals ``name`` exactly, else the
    one whose accent-free name equals the accent-free ``name``; matching is
    case-sensitive. Should two rides collide on a key the larger id wins.
    """
    renamed = replace_exact(names, column, "name", aliases, [UPPER_KEYS, RAW_KEYS])
    rides = attractions.where(F.array_contains("allow_lists", "clean")).select("ride_id", "ride_name")
    exact = small(
        rides.groupBy("ride_name").agg(F.max("ride_id").alias("__exact"))
        .withColumnRenamed("ride_name", "__ename")
    )
    loose = small(
        rides.withColumn("__lname", unaccent(F.col("ride_name")))
        .groupBy("__lname").agg(F.max("ride_id").alias("__loose"))
    )
    with_key = map_distinct(renamed, "name", "__lkey", unaccent)
    out = with_key.join(exact, F.col("name") == F.col("__ename"), "left").join(
        loose, F.col("__lkey") == F.col("__lname"), "left"
    )
    return out.withColumn("id", F.coalesce("__exact", "__loose")).drop(
        "__ename", "__exact", "__lname", "__loose", "__lkey"
    )


def resolve_ride_ids(export: DataFrame, aliases: DataFrame, attractions: DataFrame) -> DataFrame:
    """One row per distinct export-3 ride_name: ride_name, name after aliases, resolved id."""
    names = export.select("ride_name").distinct()
    return resolve_names(names, aliases, attractions).select("ride_name", "name", "id")


def unresolved_names(export: DataFrame, aliases: DataFrame, attractions: DataFrame) -> DataFrame:
    """Export-3 names (after aliases) that resolve to no id, with their row counts.

    Rows are counted per distinct raw name first, so the resolution joins see
    one row per name however many rows carry it.
    """
    counts = export.groupBy("ride_name").agg(F.count(F.lit(1)).alias("__rows"))
    resolved = resolve_names(counts, aliases, attractions)
    return (
        resolved.where(F.col("id").isNull())
        .groupBy("name")
        .agg(F.sum("__rows").cast("bigint").alias("rows"))
    )


def adapt_split_time_export(export: DataFrame, aliases: DataFrame, attractions: DataFrame,
                            extra: list[str] | None = None) -> DataFrame:
    """Export 3 (``ride_name, date, time, wait_time``) -> archive rows.

    Names go through aliases and id resolution; unresolved and null names
    drop. hora_local keeps only strict ``HH:MM:SS`` times (else null, the row
    stays). A ride is open when its wait is non-negative.
    """
    lookup = resolve_ride_ids(export, aliases, attractions).withColumnRenamed("ride_name", "__raw")
    joined = export.join(lookup, export["ride_name"].eqNullSafe(lookup["__raw"]), "inner")
    strict = time_of_day_micros(F.col("time"), strict=True)
    return joined.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"),
        "name",
        F.coalesce(F.col("wait_time") >= 0, F.lit(False)).alias("is_open"),
        "wait_time",
        parse_iso_date(F.col("date")).alias("data_local"),
        F.when(strict.isNotNull(), F.col("time")).alias("hora_local"),
        *(extra or []),
    )


def learn_ride_ids(export: DataFrame, offset_hours: int = FIXED_OFFSET_HOURS) -> DataFrame:
    """Name -> id learned from export 2's distinct (name, id) pairs.

    A pair's first appearance is its earliest sample time (API stamp +
    ``offset_hours`` where given, else local date and time; unparseable
    times count as earliest). Per name the pair that first appears latest
    wins, ties by the larger id. Two small aggregations, no window.
    """
    stamp = shifted_wall(parse_utc_instant(F.col("last_updated_api")), offset_hours)
    local = wall_from_date_and_micros(parse_iso_date(F.col("data_local")), time_of_day_micros(F.col("hora_local")))
    when = F.when(F.col("last_updated_api").isNotNull(), stamp).otherwise(local)
    earliest = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    pairs = (
        export.where(F.col("id").isNotNull())
        .groupBy("name", "id")
        .agg(F.min(F.coalesce(when, earliest)).alias("first_seen"))
    )
    return pairs.groupBy("name").agg(
        F.max_by("id", F.struct("first_seen", "id")).cast("bigint").alias("id")
    )


def api_sightings(export: DataFrame) -> DataFrame:
    """(ride_id, ride_name, timestamp_utc) of export 2: its API stamp or, where there is none, its local date and time."""
    stamp = F.when(F.col("last_updated_api").isNotNull(), parse_utc_instant("last_updated_api")).otherwise(local_instant())
    return export.select(F.col("id").alias("ride_id"), F.col("name").alias("ride_name"), stamp.alias("timestamp_utc"))
