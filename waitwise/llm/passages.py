"""Removal of passages that repeat across documents, located by phrase automata.

A passage is a run of ``WINDOW`` words. Each one holds a phrase that its words
alone select, so equal passages share a phrase. Phrases found in more than one
document are compiled into Aho-Corasick automata, one for each slice of
documents and holding only that slice's phrases; streaming the slice through it
locates every occurrence. Only passages around those are then compared over the
whole corpus. Whole copies of a document are settled before that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.graph import saved
from waitwise.llm.hashing import split_words, window_hashes, word_hashes
from waitwise.llm.touched import split_touched

WINDOW = 50
PHRASE = 25
SLICE_BYTES = 2_000_000
NO_ID = 2**63 - 1
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
KEYS = ["own", "text_hash"]
KEY = "own long, text_hash long"


def _sliding(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each run of ``size`` values."""
    span = 1
    while 2 * span <= size:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: span - size], values[size - span :]) if size > span else values


def selected_phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of phrases such that every passage holds one that its own words select."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    phrases, size = window_hashes(hashes, PHRASE), WINDOW - PHRASE + 1
    lowest = np.pad(_sliding(np.minimum, phrases, size), size - 1)
    starts = np.flatnonzero(_sliding(np.maximum, lowest, size) == phrases).astype(np.int32)
    return starts, phrases[starts]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, same, at, phrases = [], [], [], []
        for text in batch.column("text").to_pylist():
            words = split_words(text)
            starts, found = selected_phrases(word_hashes(words))
            n.append(len(words))
            same.append(xxhash.xxh128_digest(b" ".join(words)))
            at.append(starts)
            phrases.append(found.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("own"), batch.column("text_hash"), pa.array(n, pa.int32()), pa.array(same, pa.binary()),
             pa.array(at, pa.list_(pa.int32())), pa.array(phrases, pa.list_(pa.int64()))], ["own", "text_hash", "n", "same", "at", "phrases"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            size += len(row[2])
            if size >= SLICE_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every passage that holds a recurring phrase; rows are (own, text_hash, text, at)."""
    for rows in _slices(batches):
        words = [split_words(row[2]) for row in rows]
        automaton = ahocorasick.Automaton()
        for found, row in zip(words, rows):
            for start in row[3]:
                phrase = b" ".join(found[start : start + PHRASE]).decode("latin-1")  # one character for each byte
                automaton.add_word(f" {phrase} ", len(phrase) + 2)
        automaton.make_automaton()
        out: list[tuple] = []
        for found, row in zip(words, rows):
            begins = np.cumsum([0, *(len(word) + 1 for word in found)])
            hits = [last + 1 - size for last, size in automaton.iter(f" {b' '.join(found).decode('latin-1')} ")]
            phrase_at = np.searchsorted(begins, hits)
            near = np.zeros(len(found) + 1, np.int64)
            np.add.at(near, np.maximum(phrase_at + PHRASE - WINDOW, 0), 1)
            np.add.at(near, phrase_at + 1, -1)
            starts = np.flatnonzero(np.cumsum(near)[: len(found) - WINDOW + 1])
            hashes = word_hashes(found)
            out.append((row[0], row[1], starts, *(window_hashes(hashes, WINDOW, f)[starts].view(np.int64) for f in FACTORS)))
        own, text_hash, starts, one, two = zip(*out)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(text_hash, pa.int64()), pa.array(starts, pa.list_(pa.int32())),
                                          pa.array(one, pa.list_(pa.int64())), pa.array(two, pa.list_(pa.int64()))], ["own", "text_hash", "starts", "one", "two"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, removed, kept = [], [], []
        for text, starts, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "copy"))):
            words = split_words(text)
            left = [] if copy else words
            if starts and not copy:
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, np.array(starts) + WINDOW, -1)
                left = [word for word, covered in zip(words, np.cumsum(cover)) if not covered]
            n.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``docs`` (doc_id, text).

    A word goes if it lies in a passage whose words also stand, as a passage, in
    a document with a smaller doc_id; all passages are judged on the input.
    Kept words are joined by single spaces. Null and blank texts have no words;
    a null doc_id counts as larger than any other, and rows that repeat a doc_id
    don't count against each other.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("own"), F.xxhash64("text").alias("text_hash"))
    sketches = saved(docs.select("own", "text_hash", "text").mapInArrow(
        _sketches, f"{KEY}, n int, same binary, at array<int>, phrases array<long>")).where(F.col("n") >= WINDOW)
    firsts = sketches.groupBy("same").agg(F.min("own").alias("first"), F.max("own").alias("last"))
    copies = sketches.select("own", "text_hash", "same").join(firsts.where("first < last"), "same").where("own > first").select("own", "text_hash").distinct()

    once = sketches.join(firsts.select("same", F.col("first").alias("own")), ["same", "own"])
    phrases = once.select("own", "text_hash", F.explode(F.arrays_zip("at", "phrases")).alias("p")).select("own", "text_hash", "p.at", "p.phrases")
    recurring = phrases.groupBy("phrases").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("phrases")
    places = saved(phrases.join(recurring, "phrases").groupBy(KEYS).agg(F.collect_set("at").alias("at")))
    passages = saved(split_touched(docs.select("own", "text_hash", "text"), places, KEYS)[0].join(places, KEYS).mapInArrow(
        _passages, f"{KEY}, starts array<int>, one array<long>, two array<long>"))

    each = passages.select("own", "text_hash", F.explode(F.arrays_zip("starts", "one", "two")).alias("p")).select(
        "own", "text_hash", "p.starts", "p.one", "p.two")
    earliest = each.groupBy("one", "two").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("one", "two", "low")
    repeats = each.join(earliest, ["one", "two"]).where("own > low").groupBy("own", "text_hash").agg(F.collect_set("starts").alias("starts"))
    gone = saved(repeats.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True))
    touched, whole = split_touched(docs, gone, KEYS)
    return touched.join(gone, KEYS, "left").unionByName(whole, allowMissingColumns=True).select(
        "doc_id", "text", "starts", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept_text string")
