"""Stream of poll files landing daily, appended to the fact table once.

The lines of a file may come in different batches, even before their header. Headers
are stored as they come; lines without one wait in a table of their own and are
parsed when it arrives. Unusable files and rejected lines are written to a
quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise import FACT_COLUMNS, facts
from waitwise.dims import small
from waitwise.sources.polls import (
    file_headers,
    parse_poll_lines,
    parse_split_lines,
    rejected_split_lines,
    split_lines,
    tag_with_home,
)
from waitwise.streaming.live import landed, store_new

LINE_SCHEMA = "source_file STRING, line_no INT, line STRING"


HEADER_SCHEMA = "source_file STRING, header STRING, delimiter STRING, header_fields ARRAY<STRING>"


def poll_rows(lines: DataFrame, venues: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Poll lines with an id and a collection time as fact rows with their origin.

    ``split`` may pass lines already split by their headers (``split_lines``).
    """
    files = tag_with_home(lines, venues).select("source_file", "park_id", "park_name", "timezone")
    typed = parse_poll_lines(lines) if split is None else parse_split_lines(split)
    parsed = typed.where(F.col("id").isNotNull() & F.col("collected_at").isNotNull())
    return parsed.join(files, "source_file").select(
        F.col("park_id").cast("bigint").alias("park_id"),
        "park_name",
        F.coalesce("land", F.lit("N/A")).alias("land"),
        F.col("id").alias("ride_id"),
        F.col("name").alias("ride_name"),
        "wait_time",
        "is_open",
        F.col("collected_at").alias("timestamp_utc"),
        "timezone",
        facts.origin(facts.POLLS, file=F.col("source_file"), place=F.col("line_no")),
    )


def poll_fact_rows(lines: DataFrame, venues: DataFrame) -> DataFrame:
    """Poll lines -> fact rows, one per (park, ride, second), smallest (file, line) winning."""
    return facts.first_per_second(poll_rows(lines, venues)).select(*FACT_COLUMNS)


def with_known_headers(lines: DataFrame, work: str, batch_id: int) -> DataFrame:
    """The lines that can be parsed now: those of this batch, and those that waited for a header of this batch.

    Stores the batch's headers and its lines that have none yet, so that a later batch, or
    this one run again, finds the same.
    """
    spark = lines.sparkSession
    headers, waiting = f"{work}/headers", f"{work}/waiting"

    def earlier(folder: str, schema: str) -> DataFrame:
        rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(folder)
        return rows.where(F.col("batch_id") < batch_id).drop("batch_id")

    new = file_headers(lines)
    new.write.mode("overwrite").parquet(f"{headers}/batch_id={batch_id}")
    known = small(new.union(earlier(headers, HEADER_SCHEMA)).dropDuplicates(["source_file"]))
    data = lines.where("line_no > 0")
    data.join(known, "source_file", "left_anti").write.mode("overwrite").parquet(f"{waiting}/batch_id={batch_id}")
    return data.union(earlier(waiting, LINE_SCHEMA).join(small(new), "source_file", "left_semi")).join(known, "source_file")


def run_poll_ingest(spark: SparkSession, source: str, venues: DataFrame, stored: DataFrame, work: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream poll lines from ``source`` into the table ``<work>/facts``; return its rows.

    Rows whose (park, ride, second) is in ``stored`` are skipped; of the others the
    smallest (source_file, line_no) counts, whichever batch brought it.
    """
    table, quarantine, checkpoint = f"{work}/facts", f"{work}/quarantine", f"{work}/checkpoint"
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        frozen = batch.persist()
        split = None
        try:
            split = split_lines(with_known_headers(frozen, work, batch_id)).persist()
            rejected_split_lines(split).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            store_new(facts.first_per_second(poll_rows(split, venues, split)), stored, table, batch_id)
        finally:
            if split is not None:
                split.unpersist()
            frozen.unpersist()

    query = (
        reader.parquet(source).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landed(spark, table)
