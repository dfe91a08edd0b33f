"""Similarity join of documents on word shingles, by token unions of groups of similar documents.

Min-hash keys put similar documents into common parts of the corpus. In each
part they form small groups; a group stores the union of its members' shingles.
A document's overlap with that union bounds its overlap with any member, so only
groups that could hold a partner are opened and compared exactly. In parts that are
too large, documents are first compared with a few of their part, which links
most of a group of near copies at once. Those left are split again and again by
further min-hashes, each time in another way, which finds most of their
links. The rest is searched exactly: two similar
documents share one of their rarest shingles, so all documents with a common rare
shingle are compared unless they are in one group already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.graph import components, local_components, saved
from waitwise.llm.hashing import mixed, split_words, window_hashes, word_hashes

WORDS = 5
LEAST = 80  # percent
BANDS, ROWS = 64, 6  # two documents at the least similarity share no key once in 10^8 times
ROUNDS, DEPTH = 24, 16
PART = 1024
POOL = 2048
RARITY_SAMPLE, RARITY_TOKENS = 4_096, 200_000
GROUP = 16
MODELS, SALTS = 8, 64

_rng = np.random.default_rng(11)
SEEDS = _rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
FACTORS = _rng.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words, A-Z in lower case; of all words if there are fewer."""
    words = split_words(text.encode().lower().decode() if text else None)
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(WORDS, len(words))) + np.uint64(len(words) if len(words) < WORDS else 0))


def min_hashes(tokens: np.ndarray) -> np.ndarray:
    short, low = (tokens >> np.uint64(32)).astype(np.uint32), np.full(len(SEEDS), 2**32 - 1, np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(low, ((short[k : k + 2048] ^ SEEDS) * FACTORS).min(axis=1), out=low)
    return low


def _keys(low: np.ndarray) -> np.ndarray:
    """One key for each row and each number of leading columns."""
    key, out = np.arange(1, len(low) + 1, dtype=np.uint64), []
    for column in low.T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
        out.append(key)
    return np.stack(out, axis=1).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in batch.column("text").to_pylist():
            tokens = shingles(text)
            sizes.append(len(tokens))
            sets.append(xxhash.xxh128_digest(tokens.tobytes()))
            bands.append(_keys(min_hashes(tokens).reshape(BANDS, ROWS))[:, -1] if len(tokens) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                                          pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text) for text in batch.column("text").to_pylist()]
        ways = [_keys(min_hashes(s).reshape(ROUNDS, DEPTH)).ravel() if large else None for s, large in zip(sets, batch.column("large").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                          pa.array(ways, pa.list_(pa.int64()))], ["doc_id", "part", "tokens", "ways"])


def links_within(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose Jaccard similarity is at least ``LEAST`` percent."""
    order = sorted(range(len(sets)), key=lambda k: int(sets[k][0]))  # the smallest hash is alike for similar sets
    sizes = np.array([len(sets[k]) for k in order])
    flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    at = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(0, len(order), GROUP)
    unions = [np.unique(flat[at[g] : at[min(g + GROUP, len(order))]]) for g in first]
    union_at, union_flat = np.cumsum([0, *map(len, unions[:-1])]), np.concatenate(unions)
    asked, left, right = np.zeros(flat.max() + 1, np.int32), [], []
    for q in range(len(order) - 1):
        mine = flat[at[q] : at[q + 1]]
        asked[mine] = 1
        bound = np.add.reduceat(asked[union_flat], union_at)
        for g in first[(100 * bound >= LEAST * sizes[q]) & (first + GROUP > q + 1)]:
            a, b = max(g, q + 1), min(g + GROUP, len(order))
            both = np.add.reduceat(asked[flat[at[a] : at[b]]], at[a:b] - at[a])
            found = a + np.flatnonzero(100 * both >= LEAST * (sizes[q] + sizes[a:b] - both))
            left += [q] * len(found)
            right += found.tolist()
        asked[mine] = 0
    order = np.array(order)
    return order[np.array(left, int)], order[np.array(right, int)]


def _link_parts(rows: pd.DataFrame) -> pd.DataFrame:
    a, b = [], []
    for _, part in rows.groupby("part"):
        if len(part) > 1:
            ids = part["doc_id"].to_numpy()
            root = local_components(len(ids), *links_within([t.view(np.uint64) for t in part["tokens"]]))
            some = root != np.arange(len(ids))
            a.append(ids[some])
            b.append(ids[root[some]])
    return pd.DataFrame({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})


def _near_models(large: DataFrame) -> DataFrame:
    """(a, b): documents of large parts and a similar one among ``MODELS`` of their part, which are picked by hash.

    The models of a part are repeated for ``SALTS`` slices of its documents, so that a part that holds
    much of the corpus is shared out. A part has over ``PART`` documents, so the copies are fewer than those.
    """
    picked = [F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id"))["doc_id"] for k in range(MODELS)]
    chosen = large.groupBy("part").agg(F.array_distinct(F.array(*picked)).alias("ids")).select("part", F.explode("ids").alias("doc_id"))
    models = large.join(chosen, ["part", "doc_id"]).groupBy("part").agg(F.collect_list(F.struct("doc_id", "tokens")).alias("models"))
    slices = models.select("part", "models", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("slice"))

    def similar(model: F.Column) -> F.Column:
        both = F.size(F.array_intersect(model["tokens"], F.col("tokens")))
        return 100 * both >= LEAST * (F.size(model["tokens"]) + F.size("tokens") - both)

    met = large.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(slices, ["part", "slice"])
    return met.select(F.col("doc_id").alias("a"), F.get(F.filter("models", similar), F.lit(0))["doc_id"].alias("b")).where("b is not null")


def _split(large: DataFrame) -> DataFrame:
    """(doc_id, part) with parts of at most about ``PART`` documents, several for each document of ``large`` (doc_id, ways)."""
    rest = large.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(ROUNDS - 1))).alias("way"), "ways").select(
        "doc_id", F.slice("ways", F.col("way") * DEPTH + 1, DEPTH).alias("keys"))
    done = []
    for depth in range(1, DEPTH + 1):
        rest = rest.withColumn("part", F.element_at("keys", depth))
        rest = saved(rest.join(rest.groupBy("part").agg(F.count("*").alias("n")), "part"))
        done.append(rest.where(F.col("n").between(2, PART)).select("doc_id", "part"))
        rest = rest.where(F.col("n") > PART).select("doc_id", "keys", "n", "part")
        if rest.isEmpty():
            break
        if depth < DEPTH:
            rest = rest.select("doc_id", "keys")
    else:  # alike in every min-hash of a way: most of them link, however they are dealt
        salt = F.pmod(F.xxhash64("doc_id", "part"), F.ceil(F.col("n") / PART))
        done.append(rest.select("doc_id", F.xxhash64("part", salt).alias("part")))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _rare_tokens(large: DataFrame) -> DataFrame:
    """(doc_id, part, token): of each document so many of its rarest shingles that a similar one shares at least one.

    That holds for any order that all documents follow, so an estimate of rarity will do.
    """
    sample = large.select("doc_id", "tokens").orderBy(F.xxhash64("doc_id")).limit(RARITY_SAMPLE)
    common = sample.select(F.explode("tokens").alias("token")).groupBy("token").count().where("count > 1").orderBy(F.desc("count"), "token").limit(RARITY_TOKENS)
    found = common.toArrow().sort_by("token")  # as columns: single rows would take the driver some fifty times the memory
    known, counts = (found[c].to_numpy() if len(found) else np.zeros(1, np.int64) for c in ("token", "count"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tokens in batch.column("tokens"):
                tokens = tokens.values.to_numpy()
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                order = np.lexsort((tokens, np.where(known[at] == tokens, counts[at], 0)))
                out.append(tokens[order[: len(tokens) - (LEAST * len(tokens) + 99) // 100 + 1]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "part", "rare"])

    return large.select("doc_id", "part", "tokens").mapInArrow(run, "doc_id long, part long, rare array<long>").select(
        "doc_id", "part", F.explode("rare").alias("token"))


def _unmet(large: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, part) with parts in which all similar documents of ``large`` meet that ``groups`` (node, component) leaves apart."""
    rare = saved(_rare_tokens(large).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "part", "token", F.coalesce("component", "doc_id").alias("component")))
    shared = rare.groupBy("part", "token").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two")).where("low < high")
    # Shingles that the same documents share lead to the same comparison.
    shared = shared.groupBy("part", "n", "one", "two").agg(F.min("token").alias("token")).select("part", "token", "n")
    met = saved(rare.join(shared, ["part", "token"]).select("doc_id", "part", "token", "n"))
    few = met.where(F.col("n") <= PART).select("doc_id", F.xxhash64("part", "token").alias("part"))

    # Shingles that stay common: their documents meet in pairs of blocks, once for all such shingles of a part.
    pool = met.where(F.col("n") > PART).select("doc_id", "part").distinct()
    blocks = pool.groupBy("part").agg(F.ceil(F.count("*") / POOL).cast("int").alias("blocks"))
    pool = pool.join(blocks, "part").withColumn("b", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    pool = pool.select("doc_id", "part", "b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("o"))
    return few.union(pool.select("doc_id", F.xxhash64("part", F.least("b", "o"), F.greatest("b", "o")).alias("part")))


def _links(met: DataFrame, tasks: int) -> DataFrame:
    """Links (a, b) within the parts of ``met`` (doc_id, part, tokens)."""
    return met.withColumn("bucket", F.pmod(F.xxhash64("part"), F.lit(tasks))).groupBy("bucket").applyInPandas(_link_parts, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents link when their shingle sets have a Jaccard similarity of 0.8
    or more; component_id is the smallest doc_id reached over links. Null and
    blank texts have no shingles and link with nothing. A null doc_id has a
    null component; rows that repeat a doc_id share one.
    """
    spark = docs.sparkSession
    rows = saved(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id long, n_shingles long, same binary, bands array<long>"))
    full = rows.where("doc_id is not null and n_shingles > 0")
    same = full.groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    copies = full.join(same.withColumnRenamed("doc_id", "first"), "same").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    keys = full.join(same, ["same", "doc_id"]).select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key", "low")
    parts = components(keys.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("component", "part")
    sizes = parts.groupBy("part").agg((F.count("*") > PART).alias("large"))
    wanted = parts.join(sizes, "part").select(F.col("node").alias("doc_id"), "part", "large")
    sets = saved(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        _token_sets, "doc_id long, part long, tokens array<long>, ways array<long>"))

    small = sets.where("ways is null").select("doc_id", "part", "tokens")
    large = sets.where("ways is not null")
    tokens = sets.select("doc_id", "tokens")
    near = saved(_near_models(large.select("doc_id", "part", "tokens")))
    apart = large.join(near.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    met = _split(apart.select("doc_id", "ways")).join(tokens, "doc_id").select("doc_id", "part", "tokens")
    tasks = lambda n: max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // (4 * PART)) * 4
    found = _links(small.union(met), tasks(rows.count())).union(near.where("a <> b"))
    if not large.isEmpty():
        found = saved(found)
        unmet = saved(_unmet(large, components(found)))
        found = found.union(_links(unmet.join(tokens, "doc_id").select("doc_id", "part", "tokens"), tasks(unmet.count())))
    groups = components(found.union(copies)).withColumnRenamed("node", "doc_id")
    return rows.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
