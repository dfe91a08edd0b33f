"""Exact duplicates, looked up in a minimal perfect hash of the digests seen before.

History is kept as one row per shard: a minimal perfect hash gives each
distinct digest a slot, and the slot holds the full digest with the row that
stays and the number of copies. A new digest is a repeat only if its slot holds
the same 32 bytes; all others form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.graph import saved
from waitwise.llm.hashing import mixed

SHARD_DIGESTS = 200_000
NO_ID = 2**63 - 1
LOADED = 2**62  # added to the row numbers of a load, which may repeat those of the history
INDEX_SCHEMA = "shard int, sizes array<int>, bits binary, digests binary, winners binary"
GROUP_SCHEMA = "digest binary, first_id long, first_row long, copies long"


def digest_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, row, digest) of every row: SHA-256 of its text, each run of white space as one space.

    A null text counts as empty. ``row`` tells repeated rows apart; the rows are
    saved, so it stays the same when a task runs again.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return saved(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(text, 256)).alias("digest")))


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: the row with the smallest doc_id (null last) and the number of copies."""
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "row"))
    groups = rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
    return groups.select("digest", F.col("first.id").alias("first_id"), F.col("first.row").alias("first_row"), "copies")


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(2 * level + 1)
    return (mixed(keys[:, 0] * seed + keys[:, 1]) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits: at each level a key that is alone at its position settles there."""
    sizes, bits = [], []
    while len(keys):
        size = 2 * len(keys) + 1
        at = _positions(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return sizes, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key; a key outside the hashed set gets any slot or -1."""
    rank, out, left, base = np.cumsum(bits) - 1, np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = base + _positions(keys[left], level, size)
        here = bits[at]
        out[left[here]] = rank[at[here]]
        left, base = left[~here], base + size
    return out


def _keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 4)


def _index_shard(groups: pd.DataFrame) -> pd.DataFrame:
    keys = _keys(b"".join(groups["digest"]))
    sizes, bits = perfect_hash(keys)
    order = np.argsort(slots(keys, sizes, bits))
    winners = groups[["first_id", "first_row", "copies"]].to_numpy(np.int64)[order]
    return pd.DataFrame({"shard": [groups["shard"].iloc[0]], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()],
                         "digests": [keys[order].tobytes()], "winners": [winners.tobytes()]})


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The perfect-hash index of distinct digests, one row per shard; write it to look up later loads."""
    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA)


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def _merge_shard(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    digests = _keys(index["digests"].iloc[0] if len(index) else b"")
    old = np.frombuffer(index["winners"].iloc[0] if len(index) else b"", np.int64).reshape(-1, 3).copy()
    keys = _keys(b"".join(new["digest"]))
    fresh = new[["first_id", "first_row", "copies"]].to_numpy(np.int64).reshape(-1, 3)
    if len(index) and len(new):
        sizes = index["sizes"].iloc[0]
        bits = np.unpackbits(np.frombuffer(index["bits"].iloc[0], np.uint8), count=int(sum(sizes))).astype(bool)
        at = slots(keys, sizes, bits)
        known = (at >= 0) & (digests[at] == keys).all(axis=1)
        at, repeats = at[known], fresh[known]
        earlier = (repeats[:, 0] < old[at, 0]) | ((repeats[:, 0] == old[at, 0]) & (repeats[:, 1] < old[at, 1]))
        old[at, 2] += repeats[:, 2]
        old[at[earlier], :2] = repeats[earlier, :2]
        keys, fresh = keys[~known], fresh[~known]
    every, raw = np.concatenate([old, fresh]), digests.tobytes() + keys.tobytes()
    return pd.DataFrame({"digest": [raw[i : i + 32] for i in range(0, len(raw), 32)], "first_id": every[:, 0],
                         "first_row": every[:, 1], "copies": every[:, 2]})


def merge_groups(index: DataFrame, new: DataFrame, shards: int) -> DataFrame:
    """All groups after a load: repeats join the group in their slot, other digests stay apart."""
    return index.groupBy("shard").cogroup(new.withColumn("shard", _shard(shards)).groupBy("shard")).applyInPandas(_merge_shard, GROUP_SCHEMA)


def exact_duplicates(history: DataFrame, load: DataFrame) -> DataFrame:
    """Group the rows of ``history`` and of a later ``load`` by equal text.

    Both hold rows of ``digest_rows``. Returns every row with keep_id (the
    doc_id of the row that stays), group_size, kept and digest. The smallest
    doc_id stays, null ids last; of repeated rows with that id just one has
    ``kept``. Empty tables give no rows.
    """
    spark = history.sparkSession
    load = load.withColumn("row", F.col("row") + LOADED)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (history.count() + load.count()) // SHARD_DIGESTS + 1)
    groups = merge_groups(saved(build_index(digest_groups(history), shards)), digest_groups(load), shards)
    found = history.unionByName(load).join(groups, "digest")
    return found.select("doc_id", F.expr(f"nullif(first_id, {NO_ID})").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("row") == F.col("first_row")).alias("kept"), "digest")
