"""Writers: partitioned archives, JSON lines and yearly files.

Writes raise on failure; nothing is swallowed. Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSONL_ROWS = 1_000_000


def write_archive_months(archive: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write archive rows partitioned by year and month, replacing only the months present.

    Uses dynamic partition overwrite, so months absent from ``archive`` stay
    untouched and a rerun of one month rewrites just that month.
    """
    writer = (
        archive.repartition("year", "month")
        .sortWithinPartitions("data_local", "hora_local")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
    )
    if fmt == "csv":
        writer.option("header", True).csv(root)
    else:
        writer.parquet(root)


def write_jsonl(rows: DataFrame, path: str) -> None:
    """Newline-delimited JSON: nulls written as null, instants as UTC ``yyyy-MM-dd HH:mm:ss``.

    Records repeat their keys and names, so the files are compressed with gzip. Such a file is
    read by one task, so none holds more than ``JSONL_ROWS`` records.
    """
    (
        rows.write.mode("overwrite")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", JSONL_ROWS)
        .option("ignoreNullFields", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
        .json(path)
    )


def write_yearly_csv(rows: DataFrame, root: str) -> None:
    """One UTF-8 CSV folder per year, rows ordered by ``sort_rank`` inside each year.

    Rows are range-partitioned on (year, sort_rank), so a large year spreads
    over several tasks and files while each file stays in order.
    """
    (
        rows.repartitionByRange("year", "sort_rank")
        .sortWithinPartitions("year", "sort_rank")
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .partitionBy("year")
        .csv(root)
    )


def write_by_year(rows: DataFrame, root: str) -> None:
    """One Parquet table folder per year."""
    rows.write.mode("overwrite").partitionBy("year").parquet(root)


def count_rows(df: DataFrame) -> int:
    return df.select(F.lit(1)).count()
