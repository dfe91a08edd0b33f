"""Streams over landed live payloads.

``run_live_ingest`` turns every new payload into fact rows (once per park,
ride and second). ``run_live_status`` keeps the most recent snapshot per park
as streaming state (one row per park) and publishes open/closed counts.

Both use a checkpoint folder, so a restart resumes where the last committed
micro-batch ended. Each micro-batch writes into its own ``batch_id=N``
folder with overwrite, so a batch replayed after a failure replaces its own
output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS, facts
from waitwise.dims import small
from waitwise.operators.live import counted_rides, open_counts
from waitwise.operators.observations import new_rows_only
from waitwise.sources.live import current_snapshots, flatten_payloads, payload_is_valid

PAYLOAD_ROW_SCHEMA = "park_id BIGINT, collected_at TIMESTAMP, received_at TIMESTAMP, payload STRING"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def payload_rows(payloads: DataFrame, venues: DataFrame) -> DataFrame:
    """Every ride of every payload as a fact row with its origin."""
    rides = flatten_payloads(payloads, keep=["park_id", "collected_at", "received_at"])
    v = small(venues.select(F.col("park_id").alias("__pid"), "park_name", "timezone"))
    return rides.join(v, rides["park_id"] == v["__pid"], "left").select(
        "park_id",
        "park_name",
        F.coalesce("land_name", F.lit("N/A")).alias("land"),
        "ride_id",
        F.col("name").alias("ride_name"),
        "wait_time",
        "is_open",
        F.col("collected_at").alias("timestamp_utc"),
        F.coalesce("timezone", F.lit("UTC")).alias("timezone"),
        facts.origin(facts.LIVE, at=F.col("received_at"), place=F.col("position")),
    )


def payload_fact_rows(payloads: DataFrame, venues: DataFrame) -> DataFrame:
    """Payload rows -> fact rows, the earliest-received payload winning each (park, ride, second)."""
    return facts.first_per_second(payload_rows(payloads, venues)).select(*FACT_COLUMNS)


def run_live_ingest(spark: SparkSession, source: str, venues: DataFrame, stored: DataFrame, work: str,
                    max_files_per_trigger: int | None = None, after: Callable[[int], None] | None = None) -> DataFrame:
    """Stream the Parquet payload files of folder ``source`` into the table ``<work>/facts``; return its rows.

    Rows whose (park, ride, second) is in ``stored`` are skipped; of the others the
    earliest received counts, whichever batch brought it. Per-batch counts of
    payloads and unparseable payloads go to ``<work>/metrics``. ``after`` is called with
    the number of each batch once its rows are stored, again if the batch is repeated.
    """
    table, metrics, checkpoint = f"{work}/facts", f"{work}/metrics", f"{work}/checkpoint"
    reader = spark.readStream.schema(PAYLOAD_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        frozen = batch.persist()
        try:
            frozen.agg(
                F.count(F.lit(1)).alias("payloads"),
                F.count_if(~payload_is_valid(frozen)).alias("unparseable"),
            ).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{metrics}/batch_id={batch_id}")
            store_new(facts.first_per_second(payload_rows(frozen, venues)), stored, table, batch_id)
            if after:
                after(batch_id)
        finally:
            frozen.unpersist()

    query = (
        reader.parquet(source).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landed(spark, table)


def store_new(rows: DataFrame, stored: DataFrame, table: str, batch_id: int) -> None:
    """Store the rows of a batch whose (park, ride, second) is not in ``stored``."""
    candidates = rows.persist()
    try:
        facts.write_batch(new_rows_only(candidates, stored), table, batch_id)
    finally:
        candidates.unpersist()


def landed(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a stream's table; none if no batch has run yet."""
    return facts.read_batches(spark, table) if path_exists(spark, table) else spark.createDataFrame([], facts.FACT_SCHEMA)


def unparseable_counts(spark: SparkSession, work: str) -> DataFrame:
    """Per-batch payload and unparseable counts of a live ingest run."""
    return spark.read.parquet(f"{work}/metrics")


COUNTS_SCHEMA = "park_id BIGINT, collected_at TIMESTAMP, open_rides BIGINT, closed_rides BIGINT"


def run_live_status(spark: SparkSession, source: str, attractions: DataFrame, work: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each park's latest snapshot as state and publish its open/closed counts.

    The stateful aggregate holds one row per park (``max_by`` on
    (collected_at, received_at)), so late payloads count only if newer, and
    no watermark is needed. Complete output mode hands every micro-batch all
    parks' current snapshots; the counts table is rewritten each batch.
    """
    status, checkpoint = f"{work}/status", f"{work}/checkpoint"
    reader = spark.readStream.schema(PAYLOAD_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = current_snapshots(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rides = flatten_payloads(batch, keep=["park_id", "collected_at"])
        counts = open_counts(counted_rides(rides, attractions))
        counts.write.mode("overwrite").parquet(status)

    query = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, status):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(status)
