"""Keep texts that a set of keys does not touch out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 2**22


def split_touched(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a key in ``keys``, and those that surely have none.

    Keys are folded into a fixed number of slots, so the broadcast set is never
    larger than ``SLOTS`` integers. More keys than that only mean that more rows
    count as touched; a join with the keys themselves has to follow.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(SLOTS)).cast("int").alias("slot")
    slots = F.broadcast(keys.select(slot).distinct())
    rows = rows.select("*", slot)
    return rows.join(slots, "slot", "left_semi").drop("slot"), rows.join(slots, "slot", "left_anti").drop("slot")
