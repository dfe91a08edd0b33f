"""Upkeep of the fact table: cleaning it whole, comparing it with its backups, and listing its rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS, HOME_PARK_ID
from waitwise.dims import allow_list_ids, small
from waitwise.functions.names import map_distinct, name_key
from waitwise.functions.time import MICROS_PER_DAY
from waitwise.operators.dedup import dedup_minute, minute_of
from waitwise.operators.observations import with_local_time
from waitwise.sources.calendar import load_operating_calendar


def clean_facts(obs: DataFrame, venues: DataFrame, attractions: DataFrame, operating_days: DataFrame) -> DataFrame:
    """The fact table of all parks without repeats, outliers and samples outside known opening hours.

    Parks with a calendar keep samples within its opening hours, others all. The home
    park keeps its ``clean`` rides. Names and lands come from the attractions and venues.
    Cleaning the result again changes nothing.
    """
    waits = F.col("wait_time").between(0, 300)
    clean_ids = small(allow_list_ids(attractions, "clean").select("ride_id", F.lit(True).alias("listed")))
    calendar = load_operating_calendar(operating_days).where("park_open").select("park_id", F.col("date").alias("local_date"), "opening_us", "closing_us")
    with_calendar = operating_days.select("park_id", F.lit(True).alias("has_calendar")).distinct()
    local = with_local_time(dedup_minute(obs).where(waits), venues, ("local_micros", "local_date"))
    known = (
        local.join(clean_ids, "ride_id", "left").where((F.col("park_id") != HOME_PARK_ID) | F.col("listed"))
        .join(small(with_calendar), "park_id", "left").join(small(calendar), ["park_id", "local_date"], "left")
        .where(F.col("has_calendar").isNull() | F.pmod("local_micros", F.lit(MICROS_PER_DAY)).between(F.col("opening_us"), F.col("closing_us")))
    )
    rides = small(attractions.select("ride_id", "park_id", F.col("ride_name").alias("own_name"), F.col("land").alias("own_land")))
    parks = small(venues.select("park_id", F.col("park_name").alias("venue_name")))
    no_land = F.when(F.col("park_id") == HOME_PARK_ID, "Outros").otherwise("N/A")
    columns = {
        "park_name": F.coalesce("venue_name", "park_name"), "land": F.coalesce("own_land", no_land), "ride_name": F.coalesce("own_name", F.trim("ride_name")),
        "is_open": F.col("wait_time") > 0, "timezone": F.col("zone"),
    }
    named = known.join(rides, ["ride_id", "park_id"], "left").join(parks, "park_id", "left")
    return named.select([columns.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])


def backup_audit(obs: DataFrame, backup: DataFrame, venues: DataFrame) -> DataFrame:
    """Per park and local date: samples that only the fact table or only its backups hold, and whether shared ones agree.

    A sample is a (park, ride, minute). Rows collapse by wait before the two sides meet,
    so repeats cost nothing and no sample's rows are collected.
    """
    keys = ["park_id", "ride_id", minute_of().alias("timestamp_utc"), "wait_time"]
    sides = obs.select(*keys, F.lit(True).alias("stored")).union(backup.select(*keys, F.lit(False)))
    keys[2] = "timestamp_utc"
    waits = sides.groupBy(*keys).agg(F.bool_or("stored").alias("stored"), (~F.bool_and("stored")).alias("backed"))
    samples = waits.groupBy(*keys[:3]).agg(
        F.bool_or("stored").alias("stored"), F.bool_or("backed").alias("backed"), F.bool_or(F.col("stored") & F.col("backed")).alias("same"))
    local = with_local_time(samples, venues, ("local_date",))
    return local.groupBy("park_id", F.col("local_date").alias("data_local")).agg(
        F.count_if(~F.col("backed")).alias("stored_only"), F.count_if(~F.col("stored")).alias("backup_only"), F.count_if("same").alias("agreeing"),
        F.count_if(F.col("stored") & F.col("backed") & ~F.col("same")).alias("conflicting"))


def ride_roster(sightings: DataFrame, attractions: DataFrame) -> DataFrame:
    """Every ride of ``sightings`` (park_id, ride_id, name, seen_at) or of the attractions, with its name keys over time.

    Sightings without park, ride (null or 0) or time drop. The current key is the one seen last;
    null and blank names give none. Rows collapse to one per ride and name first.
    """
    known = sightings.where("park_id IS NOT NULL AND ride_id <> 0 AND seen_at IS NOT NULL")
    names = known.groupBy("park_id", "ride_id", "name").agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    keyed = map_distinct(names, "name", "key", name_key).withColumn("key", F.nullif("key", F.lit("")))
    keys = keyed.groupBy("park_id", "ride_id", "key").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest_first = F.when(F.col("key").isNotNull(), F.struct((-F.unix_micros("last")).alias("age"), "key"))
    rides = keys.groupBy("park_id", "ride_id").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.min(latest_first)["key"].alias("current_key"), F.collect_set("key").alias("keys"))
    listed = attractions.select("park_id", "ride_id", F.lit(True).alias("listed"))
    former = F.sort_array(F.filter(F.coalesce("keys", F.array().cast("array<string>")), lambda key: key != F.col("current_key")))
    return rides.join(listed, ["park_id", "ride_id"], "full").select(
        "park_id", "ride_id", F.coalesce("listed", F.lit(False)).alias("listed"), "first_seen", "last_seen", "current_key", former.alias("former_keys"))
