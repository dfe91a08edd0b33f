"""Session settings the library is tuned for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 200) -> SparkSession.Builder:
    """Apply the settings every waitwise job expects.

    * Session time zone UTC: fact timestamps are UTC instants and local time is
      always derived from each park's IANA zone, never from the session.
    * Adaptive execution with partition coalescing and skew-join splitting, so
      a park or ride holding a large share of rows does not pin one task.
    """
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "waitwise") -> SparkSession:
    """A local session for development and tests, with a checkpoint folder."""
    spark = configure(
        SparkSession.builder.master(f"local[{cores}]").appName(app), shuffle_partitions
    ).config("spark.driver.memory", os.environ.get("WAITWISE_DRIVER_MEMORY", "8g")).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for a local session that names none.

    On a cluster ``spark.checkpoint.dir`` must name shared storage: a folder on
    one machine would be out of the other executors' reach.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waitwise-ckpt-"))
    return checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.getCheckpointDir()
    return jdir.get() if jdir.isPresent() else None
