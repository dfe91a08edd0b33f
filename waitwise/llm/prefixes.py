"""A prefix trie over conversations: what their openings share, and what sharing them would save.

Each prefix of a conversation has a 128-bit digest of its turns. A count-min
sketch of all digests tells which prefixes may be shared. It never counts too
little, so a count of one proves that no other conversation begins so: the rest
of the conversation is a chain, described where it stands. Only prefixes that may be
shared, and the first one after each of them, are shuffled and grouped exactly.

Every group belongs to its member with the smallest id. A conversation thus owns the
nodes from some depth on, its top, and sums over subtrees become plain sums
over members, without walking the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitwise.llm.graph import saved

WORD = r"[^\x20\x09-\x0D]+"
SKETCH_WIDTHS = 2**16, 2**28
BIG_SHARE = 10_000
IDS_A_PART = 1024
KEY = ["depth", "key_a", "key_b"]
PARENT_KEY = ["parent_a", "parent_b"]


def prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from the root (depth 0) on.

    A conversation's rows pass through one sorted window without their texts,
    which Spark spills, so a very long conversation needs no more memory.
    ``rest`` counts the words from the prefix's last turn to the end.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = turns.select("conv_id", "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")).alias("digest"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ids = turns.select("conv_id") if conv_ids is None else conv_ids.select("conv_id").union(turns.select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("digest"), F.lit(0).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = own.unionByName(roots).withColumn("depth", F.row_number().over(order) - 1)
    step_a, step_b = (F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "digest")).otherwise(F.lit(0)) for seed in (1, 2))
    rows = rows.withColumn("step_a", step_a).withColumn("step_b", step_b)
    rows = rows.select("conv_id", "depth", "words", "step_a", "step_b", F.bit_xor("step_a").over(so_far).alias("key_a"),
                       F.bit_xor("step_b").over(so_far).alias("key_b"), F.sum("words").over(so_far).alias("read"),
                       F.sum("words").over(whole).alias("all_words"), (F.count(F.lit(1)).over(whole) - 1).alias("turns"))
    return rows.select("conv_id", "depth", "turns", "key_a", "key_b", F.col("key_a").bitwiseXOR(F.col("step_a")).alias("parent_a"),
                       F.col("key_b").bitwiseXOR(F.col("step_b")).alias("parent_b"), (F.col("all_words") - F.col("read") + F.col("words")).alias("rest"))


def repeated_slots(rows: DataFrame, width: int) -> np.ndarray:
    """The sketch's two rows of ``width`` counters, as bits that say whether a counter exceeds one: at most 64 MB."""
    slots = rows.select(F.explode(F.array(F.pmod("key_a", F.lit(width)), F.pmod("key_b", F.lit(width)) + width)).alias("slot"))
    several = slots.groupBy("slot").count().where("count > 1")
    pages = several.groupBy(F.floor(F.col("slot") / 32768).alias("page")).agg(
        F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    found = np.zeros((2 * width // 32768, 4096), np.uint8)
    for page, bits in pages.toLocalIterator():
        found[page] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def may_repeat(rows: DataFrame, width: int) -> Callable[[str, str], Column]:
    """A test for digests whose estimated count, the least of their counters, exceeds one."""
    bits = rows.sparkSession.sparkContext.broadcast(repeated_slots(rows, width))

    @F.pandas_udf("boolean")
    def above_one(key_a: pd.Series, key_b: pd.Series) -> pd.Series:
        slots = key_a.to_numpy() % width, key_b.to_numpy() % width + width
        seen = [bits.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 for slot in slots]
        return pd.Series((seen[0] & seen[1]).astype(bool))

    return above_one


def _parent_owner(tops: DataFrame, groups: DataFrame, n_rows: int) -> DataFrame:
    """``tops`` with the owner of the node above each.

    Many conversations can leave one prefix. Groups that hold more than one in
    ``BIG_SHARE`` of all rows are fewer than that, so they are broadcast, and
    no key of the other join has more rows than such a share.
    """
    above = groups.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                          F.col("conv_id").alias("above"), "members")
    on = ["depth", *PARENT_KEY]
    big = F.broadcast(above.where(F.col("members") * BIG_SHARE > n_rows))
    columns = ["conv_id", "depth", "rest", "leaf", "above"]
    return tops.join(big, on).select(columns).union(tops.join(big, on, "left_anti").join(above, on, "left").select(columns))


def _joined_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each prefix, in ascending order.

    Ids are joined in parts first; the parts of one prefix are then hashed in
    order as a stream, so no list of all copies is ever held.
    """
    parts = ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_A_PART).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if here == key:
                    digest.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = here, hashlib.sha256(ids.encode())
            yield table(done)
        yield table([(*key, digest.hexdigest())] if key else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 4, kinds)], [*KEY, "ends_sha256"])

    ordered = parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
    return ordered.mapInArrow(run, "depth int, key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row per node.

    A node is a distinct sequence of first turns (role and text, null counting
    as empty), ordered by turn with nulls first; the root stands for none. ``conv_ids``
    may name further conversations, which have no turns. Turns with equal numbers
    are ordered by a digest, repeated rows count as often as they occur, and an
    empty table has no nodes. Members are the conversations that begin with the
    node. Columns: conv_id (smallest member), depth, parent_conv_id (that of the
    parent; null for the root), n_convs (members), n_children, n_leaves (childless
    nodes in the subtree), saved_tokens (over the subtree, words in each node's
    last turn times its members but one) and ends_sha256 (of the comma-joined ids
    of members without further turns).
    """
    rows = saved(prefixes(turns, conv_ids))
    n_rows = rows.count()
    width = min(max(SKETCH_WIDTHS[0], 1 << (8 * n_rows).bit_length()), SKETCH_WIDTHS[1])
    shared = may_repeat(rows, width)
    rows = rows.withColumn("shared", shared("key_a", "key_b") | (shared(*PARENT_KEY) & (F.col("depth") > 0)))

    ended = F.col("depth") == F.col("turns")
    alone = rows.where(~F.col("shared")).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"), F.lit(1).alias("n_convs"), (~ended).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.sha2(F.when(ended, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    maybe = saved(rows.where("shared").drop("shared"))
    groups = saved(maybe.groupBy(KEY).agg(F.min(F.struct("conv_id", "rest", *PARENT_KEY)).alias("first"), F.count(F.lit(1)).alias("members"), F.max("turns").alias("deepest"))
                   .select(*KEY, "first.*", "members", "deepest"))
    owns_leaf = (F.col("members") == 1) | (F.col("deepest") == F.col("depth"))
    tops = groups.groupBy("conv_id").agg(F.min(F.struct("depth", "rest", *PARENT_KEY)).alias("top"), F.max(owns_leaf.cast("long")).alias("leaf")).select("conv_id", "top.*", "leaf")
    tops = _parent_owner(tops, groups, n_rows).select("conv_id", F.col("depth").alias("top"), F.col("rest").alias("top_rest"), "leaf", "above")

    own_words = F.when(F.col("top") <= F.col("depth"), F.col("rest")).otherwise(F.coalesce("top_rest", F.lit(0)))
    owns_child = F.coalesce((F.col("top") <= F.col("depth") + 1) & ~ended, F.lit(False))
    parent = F.when(F.col("top") == F.col("depth"), F.col("above")).otherwise(F.col("conv_id"))
    nodes = maybe.join(tops, "conv_id", "left").groupBy(KEY).agg(
        F.min(F.struct("conv_id", parent.alias("parent_conv_id"))).alias("first"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(owns_child.cast("long")).alias("n_children"), F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.col("rest") - own_words).alias("saved_tokens"))
    nodes = nodes.join(_joined_digests(maybe.where(ended).select("conv_id", *KEY)), KEY, "left").select(
        "first.conv_id", "depth", "first.parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    found = nodes.union(alone)
    return found.select([F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in found.columns])
