"""Live status from each park's most recent snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise import HOME_PARK_ID
from waitwise.dims import allow_list_ids, small, with_zone
from waitwise.functions.names import title_case
from waitwise.operators.localtime import with_local_parts
from waitwise.sources.live import current_snapshots, flatten_payloads

LIVE_LIST = "live"
CLOSED_TEXT = "🔴 Fechado"
OPEN_TEXT = "🟢 %d min"


def counted_rides(rides: DataFrame, attractions: DataFrame, list_name: str = LIVE_LIST,
                  park_id: int = HOME_PARK_ID) -> DataFrame:
    """Flattened rides that count: every ride elsewhere, allow-listed rides at the home park."""
    ids = small(allow_list_ids(attractions, list_name).withColumnRenamed("ride_id", "__rid")
                .withColumn("__listed", F.lit(True)))
    marked = rides.join(ids, rides["ride_id"] == ids["__rid"], "left")
    keep = (F.col("park_id") != park_id) | F.col("__listed").isNotNull()
    return marked.where(keep).drop("__rid", "__listed")


def current_rides(payloads: DataFrame, attractions: DataFrame) -> DataFrame:
    """Counted rides of each park's current snapshot."""
    snap = current_snapshots(payloads)
    rides = flatten_payloads(snap, keep=["park_id", "collected_at"])
    return counted_rides(rides, attractions)


def is_running() -> F.Column:
    """Flagged open with a positive wait."""
    return F.coalesce(F.col("is_open") & (F.col("wait_time") > 0), F.lit(False))


def open_counts(rides: DataFrame) -> DataFrame:
    """Open and closed ride counts per park; open = flagged open with a positive wait."""
    return rides.groupBy("park_id").agg(
        F.max("collected_at").alias("collected_at"),
        F.count_if(is_running()).cast("bigint").alias("open_rides"),
        F.count_if(~is_running()).cast("bigint").alias("closed_rides"),
    )


def live_open_counts(payloads: DataFrame, attractions: DataFrame) -> DataFrame:
    return open_counts(current_rides(payloads, attractions))


def longest_queues(payloads: DataFrame, attractions: DataFrame, k: int = 4) -> DataFrame:
    """The k longest waits among rides flagged open (a wait of 0 can enter), per park."""
    rides = current_rides(payloads, attractions).where(F.col("is_open") == F.lit(True))
    order = Window.partitionBy("park_id").orderBy(
        F.col("wait_time").desc_nulls_last(), F.col("ride_id").asc(), F.col("position").asc()
    )
    ranked = rides.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "park_id", F.col("rank").cast("int"), "ride_id", title_case(F.col("name")).alias("name"), "wait_time"
    )


RISING, FALLING = "Alta", "Baixa"


def live_trend(payloads: DataFrame, history: DataFrame, venues: DataFrame, attractions: DataFrame) -> DataFrame:
    """Every counted ride of the current snapshots, its usual wait at that local hour, and whether its queue is longer.

    The usual wait is the mean of stored waits from 1 to 300. Of the history only the
    rides now listed are read on past the scan. A trend needs an open ride with such a wait.
    """
    queueing = F.col("wait_time").between(1, 300)
    rides = with_local_parts(with_zone(current_rides(payloads, attractions), venues), venues, ts_col="collected_at", parts=("hour",))
    listed = small(rides.select("park_id", "ride_id").distinct())
    past = history.select("park_id", "ride_id", "wait_time", "timestamp_utc").where(queueing).join(listed, ["park_id", "ride_id"], "left_semi")
    usual = with_local_parts(with_zone(past, venues), venues, parts=("hour",)).groupBy("park_id", "ride_id", "hour").agg(F.avg("wait_time").alias("usual_wait"))
    change = F.when(F.col("is_open") & queueing, F.col("wait_time") - F.col("usual_wait"))
    return rides.join(usual, ["park_id", "ride_id", "hour"], "left").select(
        "park_id", "position", "ride_id", title_case(F.col("name")).alias("name"), "hour", "wait_time", "usual_wait", change.alias("change"),
        F.when(change > 0, RISING).when(change < 0, FALLING).alias("trend"),
    )


def status_text() -> F.Column:
    w = F.col("wait_time")
    closed = ~F.coalesce(F.col("is_open"), F.lit(False)) | w.isNull() | (w == 0)
    return F.when(closed, F.lit(CLOSED_TEXT)).otherwise(F.format_string(OPEN_TEXT, w))


def status_board(payloads: DataFrame, attractions: DataFrame) -> DataFrame:
    """Every counted ride of the current snapshot with its status, open rides first."""
    rides = current_rides(payloads, attractions)
    order = Window.partitionBy("park_id").orderBy(
        (~is_running()).asc(), F.col("wait_time").desc_nulls_last(), F.col("ride_id").asc(), F.col("position").asc()
    )
    return rides.select(
        "park_id",
        F.row_number().over(order).cast("int").alias("rank"),
        "ride_id",
        title_case(F.col("name")).alias("name"),
        status_text().alias("status"),
    )


def late_payloads(payloads: DataFrame, least_seconds: int = 3600) -> DataFrame:
    """Payloads first received ``least_seconds`` or more after collection, with their delay.

    A payload landed again counts once, when it first came. Copies are told by
    a digest, so the texts themselves are not shuffled.
    """
    first = payloads.groupBy("park_id", "collected_at", F.sha2("payload", 256)).agg(F.min("received_at").alias("received_at"))
    delay = F.unix_micros("received_at") - F.unix_micros("collected_at")
    return first.where(delay >= least_seconds * 1_000_000).select(
        "park_id", "collected_at", "received_at", F.floor(delay / 1_000_000).alias("delay_seconds")
    )


def title_names(payloads: DataFrame) -> DataFrame:
    """Distinct non-null ride names of all payloads with their board title case."""
    names = flatten_payloads(payloads, keep=[]).select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", title_case(F.col("name")).alias("title"))
