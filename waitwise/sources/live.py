"""Landed live snapshots: one JSON payload per park and poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RIDE = "struct<id:bigint,name:string,is_open:boolean,wait_time:int,last_updated:string>"
PAYLOAD_SCHEMA = f"lands array<struct<id:bigint,name:string,rides:array<{_RIDE}>>>, rides array<{_RIDE}>"


def payload_is_valid(df: DataFrame, column: str = "payload"):
    """True when the payload is a complete JSON object (truncated JSON is not)."""
    return F.json_object_keys(F.col(column)).isNotNull()


def flatten_payloads(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ride: rides of each land in list order, then top-level rides.

    Missing lists count as empty; a payload that does not parse yields no
    rows. Adds ``position`` (0-based index in that order), ``land_name``
    (null for top-level rides), ``ride_id``, ``name``, ``is_open``,
    ``wait_time``. ``keep`` lists the payload-row columns to carry along.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != "payload"]
    parsed = df.where(payload_is_valid(df)).withColumn("__p", F.from_json("payload", PAYLOAD_SCHEMA))
    land_rides = F.flatten(
        F.transform(
            F.coalesce(F.col("__p.lands"), F.array()),
            lambda land: F.transform(
                F.coalesce(land["rides"], F.array()),
                lambda r: F.struct(land["name"].alias("land_name"), r.alias("ride")),
            ),
        )
    )
    top_rides = F.transform(
        F.coalesce(F.col("__p.rides"), F.array()),
        lambda r: F.struct(F.lit(None).cast("string").alias("land_name"), r.alias("ride")),
    )
    rides = F.concat(land_rides, top_rides)
    exploded = parsed.select(*keep, F.posexplode(rides).alias("position", "__r"))
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("__r.land_name").alias("land_name"),
        F.col("__r.ride.id").alias("ride_id"),
        F.col("__r.ride.name").alias("name"),
        F.col("__r.ride.is_open").alias("is_open"),
        F.col("__r.ride.wait_time").alias("wait_time"),
    )


def current_snapshots(payloads: DataFrame) -> DataFrame:
    """Each park's payload with the latest collected_at, ties by latest received_at.

    An aggregate with ``max_by``: partial aggregation keeps one payload per
    park and partition before the shuffle, so one busy park is no hot spot.
    """
    order = F.struct("collected_at", "received_at")
    latest = payloads.groupBy("park_id").agg(
        F.max_by(F.struct("collected_at", "received_at", "payload"), order).alias("s")
    )
    return latest.select("park_id", "s.collected_at", "s.received_at", "s.payload")
