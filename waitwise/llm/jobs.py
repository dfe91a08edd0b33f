"""Corpus jobs: each reads whole tables under ``root`` and returns one row per document, vector or piece.

Texts come from ``documents`` (doc_id, text, lang, source, n_chars), vectors
from ``embeddings`` and training labels from ``labels``. Where a job returns a
digest, it is that of the operator's full output.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.llm import bins, exact, lines, packing, passages, pieces, pii, secrets, similar, toxicity, vectors
from waitwise.llm.words import word_tokenizer
from waitwise.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal text; the older half of the ids is the history that the newer half is looked up in."""
    rows = exact.digest_rows(_read(spark, root, "documents"))
    middle = rows.agg(F.expr("min(doc_id) div 2 + max(doc_id) div 2")).first()[0]  # their sum could overflow
    old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    found = exact.exact_duplicates(rows.where(old), rows.where(~old))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys, long hex strings and checksummed tokens in every document."""
    found = _read(spark, root, "documents").select("doc_id", secrets.find_secrets("text").alias("spans"))
    return _spans(found, secrets.BASE_KINDS)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers, logins and bank accounts in every document."""
    found = _read(spark, root, "documents").select("doc_id", pii.find_personal("text").alias("spans"))
    return _spans(found, pii.BASE_KINDS)


def _spans(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    counts = [secrets.span_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("spans"), base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out from learning."""
    return scored(_read(spark, root, "documents"), _read(spark, root, "labels"))


def held_out() -> Column:
    """Whether a doc_id belongs to the quarter that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learnt_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out())


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of ``docs``, by a model fitted on those that have labels."""
    model = toxicity.fit(docs, learnt_labels(labels))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(model)("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return vectors.near_duplicates(_read(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar.similar_documents(_read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document holds."""
    found = passages.remove_repeats(_read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without blocks of lines that stand elsewhere before."""
    found = lines.remove_repeated_lines(_read(spark, root, "documents"))
    n_lines = F.coalesce(F.size(lines.text_lines(F.col("text"))), F.lit(0)).cast("long")
    return found.select("doc_id", n_lines.alias("n_lines"), "removed_lines", F.sha2("text", 256).alias("text_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, packed into training sequences of 2048."""
    return packed(_read(spark, root, "documents"), tokenizer_dir)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``docs`` in their sequences, with a CRC-32 of each piece's ids.

    Ids are made, packed and summed up in one Python step, so they never leave it.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packing.packed_batches(pieces.id_batches(batches, word_tokenizer(path, 1).encode)):
            sums = [zlib.crc32(ids.values.to_numpy()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sums, pa.int64())], [*columns, "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "ids_crc32"]))


def whole_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in as few sequences of 4096 as possible; only longer documents are cut."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bins.piece_batches(pieces.id_batches(batches, word_tokenizer(path, 1).encode), keep_ids=False)

    placed = bins.place(_read(spark, root, "documents").select("doc_id", "text").mapInArrow(run, bins.PIECES))
    return placed.withColumn("piece", F.col("piece").cast("int"))


def subword_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded into subword pieces and decoded again, in one Python step."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces.decoded_batches(pieces.id_batches(batches, pieces.encoder(model).encode), model):
            ids = [row.values.to_numpy() for row in batch.column("ids")]
            texts = batch.column("decoded").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _read(spark, root, "documents").select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
