"""Removal of line blocks that repeat across a corpus, with Spark's own functions only.

A hash rolling over the hashes of neighbouring lines decides where a block ends,
so inserted or deleted lines shift only the blocks around them. These settle most
of a long repeated run. Every pair of neighbouring lines outside them is looked
up as well; pairs overlap, so together they reach both ends of a run, however
short it is. What has a hash seen before is compared byte by byte, and all but
the first copy goes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.llm.graph import saved
from waitwise.llm.touched import split_touched

KEYS = ["own", "text_hash"]
NO_ID = 2**63 - 1
LENGTHS = 2**31


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` names it in a lambda."""
    return F.transform(F.array(value), use)[0]


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hashes(text: Column) -> Column:
    """Number and hash of each line that has text; lines of white space only belong to what stands around them."""
    lines = F.transform(text_lines(text), lambda line, k: F.when(line.rlike(r"\S"), F.struct((k + 1).alias("at"), F.xxhash64(line).alias("hash"))))
    return F.filter(lines, lambda line: line.isNotNull())


def line_blocks(hashes: Column) -> Column:
    """The blocks of a text's lines in order, each as its place: first line times 2^31, plus number of lines."""
    last = F.size(hashes)
    even = lambda i: F.pmod(F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1)), F.lit(2)) == 0
    # An even hash after an odd one: every fourth line on average, and never two lines in a row.
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i > 0) & ((i == last) | ((i > 1) & even(i) & ~even(i - 1))))

    def places(ends: Column) -> Column:
        before = lambda k: F.coalesce(F.get(ends, k - 1), F.lit(0))
        return F.transform(ends, lambda end, k: (before(k) + 1).cast("long") * LENGTHS + end - before(k))

    return _bind(ends, places)


def _first(place: Column) -> Column:
    return F.floor(place / LENGTHS).cast("int")


def _last(place: Column) -> Column:
    return (_first(place) + place % LENGTHS - 1).cast("int")


def line_pairs(hashes: Column, gone: Column) -> Column:
    """Places of all pairs of neighbouring lines but those inside the blocks ``gone``."""
    left = F.array_except(line_blocks(hashes), gone)
    firsts = F.concat(F.flatten(F.transform(left, lambda p: F.sequence(_first(p), _last(p)))), F.transform(gone, _last))
    return F.transform(F.filter(firsts, lambda i: i < F.size(hashes)), lambda i: i.cast("long") * LENGTHS + 2)


def _later_copies(texts: DataFrame, lines: DataFrame, places: Column) -> DataFrame:
    """(own, text_hash, gone): the ``places`` of each text whose lines also stand in an earlier place, apart from it."""
    hashed = F.transform(places, lambda p: F.struct(p.alias("place"), F.xxhash64(F.slice("hashes", _first(p), (p % LENGTHS).cast("int"))).alias("hash")))
    blocks = lines.select(*KEYS, F.explode(hashed).alias("b")).select(*KEYS, "b.place", "b.hash").where(F.col("place") % LENGTHS > 1)
    seen = blocks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = saved(blocks.join(seen, "hash").groupBy(KEYS).agg(F.collect_set("place").alias("places")))

    def cut(lines: Column, at: Column) -> Column:
        def block(p: Column) -> Column:
            first, last = F.get(at, _first(p) - 1), F.get(at, _last(p) - 1)
            return F.struct(p.alias("place"), F.array_join(F.slice(lines, first, last - first + 1), "\n").alias("block"))

        return F.transform("places", block)

    blocks = _bind(text_lines(F.col("text")), lambda lines: _bind(line_hashes(F.col("text"))["at"], lambda at: cut(lines, at)))
    copies = split_touched(texts, found, KEYS)[0].join(found, KEYS).select(*KEYS, F.explode(blocks).alias("b")).select(*KEYS, "b.place", "b.block")
    first = copies.groupBy("block").agg(F.min(F.struct(*KEYS, "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    elsewhere = F.struct(*KEYS) > F.struct("first.own", "first.text_hash")
    below = (F.struct(*KEYS) == F.struct("first.own", "first.text_hash")) & (_first(F.col("place")) > _last(F.col("first.place")))
    return saved(copies.join(first, "block").where(elsewhere | below).groupBy(KEYS).agg(F.collect_set("place").alias("gone")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated runs of lines, and with ``removed_lines``.

    A line goes if it lies in a run of two lines or more that also stands in an
    earlier place, apart from it: in a smaller doc_id (null last), or further up
    in the same text. Texts that share a doc_id are ordered by a hash. All runs
    are judged on the input. A run starts and ends with a line that has text;
    white space between its lines is part of it. Null and empty texts stay. Rows
    that repeat both doc_id and text are treated alike. A column already named
    removed_lines is replaced.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("doc_id", F.lit(NO_ID)).alias("own"), F.xxhash64("text").alias("text_hash"))
    texts = rows.where("doc.text is not null").select(*KEYS, F.col("doc.text").alias("text"))
    lines = saved(texts.select(*KEYS, line_hashes(F.col("text"))["hash"].alias("hashes")))

    blocks = _later_copies(texts, lines, line_blocks(F.col("hashes")))
    none = F.array().cast("array<bigint>")
    rest = lines.join(blocks, KEYS, "left").withColumn("gone", F.coalesce("gone", none))
    pairs = _later_copies(texts, rest, line_pairs(F.col("hashes"), F.col("gone")))
    gone = saved(blocks.union(pairs).groupBy(KEYS).agg(F.flatten(F.collect_list("gone")).alias("gone")))

    def kept(lines: Column, at: Column) -> Column:
        out = F.flatten(F.transform("gone", lambda p: F.sequence(F.get(at, _first(p) - 1), F.get(at, _last(p) - 1))))
        return F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), out), lambda i: F.get(lines, i - 1))

    touched, whole = split_touched(rows, gone, KEYS)
    left = _bind(text_lines(F.col("doc.text")), lambda lines: _bind(line_hashes(F.col("doc.text"))["at"], lambda at: kept(lines, at)))
    touched = touched.join(gone, KEYS, "left").withColumn("left", F.when(F.col("gone").isNotNull(), left)).drop("gone")
    text = F.when(F.col("left").isNull(), F.col("doc.text")).otherwise(F.array_join("left", "\n"))
    removed = F.size(text_lines(F.col("doc.text"))) - F.size("left")
    return touched.unionByName(whole, allowMissingColumns=True).select(
        *(text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_lines"),
        F.when(F.col("left").isNull(), 0).otherwise(removed).cast("long").alias("removed_lines"))
