"""Reading collector folders from disk: daily poll files and monthly archive files.

A file is read whole, so its header is at hand for each of its lines and the physical
line numbers are known without a shuffle. Collectors write one file per park
and day, or per month, which fits a task's memory many times over. Files that
no filter on ``_metadata.file_name`` lets through are not opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.functions.cast import number_to_long, whole_number
from waitwise.sources.archive import local_instant
from waitwise.sources.polls import field, filled, ingest_report, parse_bool, parse_poll_lines, split_lines, usable, with_header_fields

ARCHIVE_NAME = r"^\d{2}\.csv$"


def below(folder: str, path: Column) -> Column:
    """The part of a file's path after ``folder``, whose own path is given without its scheme and host."""
    plain = F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^[^:/]+:(//[^/]*)?", "")
    return F.substr(plain, F.lit(len(folder.rstrip("/")) + 2))


def _path_only(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()


def read_lines(spark: SparkSession, folder: str, name_pattern: str | None = None, exclude: str | None = None) -> DataFrame:
    """Every line of the text files in ``folder`` and below: source_file, line_no, line, and the fields of the file's header.

    source_file is the path below the folder; line_no counts physical lines from
    0, the header. Patterns are regular expressions on file names. Spark leaves out files without any content.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    name = F.col("_metadata.file_name")
    if name_pattern:
        files = files.where(name.rlike(name_pattern))
    if exclude:
        files = files.where(~name.rlike(exclude))
    source = below(_path_only(spark, folder), F.col("_metadata.file_path")).alias("source_file")
    whole = with_header_fields(files.select(source, F.split("value", "\r\n|\n|\r").alias("lines")).withColumn("header", F.col("lines")[0]))
    return whole.select("*", F.posexplode("lines").alias("line_no", "line")).drop("lines")


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of all poll files below ``folder``, as :func:`parse_poll_lines` gives them."""
    return parse_poll_lines(read_lines(spark, folder, exclude=ARCHIVE_NAME))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly archive files below ``folder`` as text columns, matched by header name, one row per data line."""
    return archive_lines(read_lines(spark, folder, ARCHIVE_NAME))


def archive_lines(lines: DataFrame) -> DataFrame:
    return split_lines(lines).where(usable()).select(
        "source_file", filled("id").alias("id"), filled("name").alias("name"), parse_bool(field("is_open")).alias("is_open"),
        whole_number(field("wait_time")).alias("wait_time"), filled("data_local").alias("data_local"), filled("hora_local").alias("hora_local"))


def read_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of a backup folder: its poll files, and its archive files (``07.csv``) in the same columns.

    An archive's local date and time become the UTC instant ``last_updated_api``; what archives lack is null.
    """
    nothing = F.lit(None)
    archive = read_archive(spark, folder).select(
        "source_file", nothing.cast("int").alias("line_no"), number_to_long(F.col("id")).alias("id"), "name", "is_open", "wait_time",
        local_instant().alias("last_updated_api"), nothing.cast("timestamp").alias("collected_at"), nothing.cast("string").alias("land"))
    return read_polls(spark, folder).unionByName(archive)


def backup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of a backup folder: its data lines, the rows read, the lines rejected and whether it was skipped."""
    return ingest_report(read_lines(spark, folder))
