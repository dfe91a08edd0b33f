"""Prepare a training corpus: drop toxic documents, repeated lines and near copies, mask secrets, pack sequences.

Each stage takes the documents that the one before kept and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.llm import jobs
from waitwise.llm.lines import remove_repeated_lines
from waitwise.llm.secrets import mask_secrets
from waitwise.llm.similar import similar_documents
from waitwise.llm.toxicity import fit, score
from waitwise.session import ensure_checkpoint_dir
from waitwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the toxicity threshold."""
    model = fit(docs, jobs.learnt_labels(spark.read.parquet(table_path(sf_dir, "labels"))))
    return docs.where(score(model)(F.col("text")) < jobs.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line blocks that stand in an earlier one; a document that was nothing else goes."""
    left = remove_repeated_lines(docs).where("removed_lines = 0 or text <> ''")
    return _same_columns(left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id, once. Rows without an id stay."""
    dropped = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by the name of their kind."""
    masked = docs.withColumn("text", mask_secrets("text"))
    return _same_columns(masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return jobs.packed(docs)


def _same_columns(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select([F.col(name).cast(kind).alias(name) for name, kind in docs.dtypes])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; the stages' outputs lie in the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
