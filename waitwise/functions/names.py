"""Ride-name normalisation.

Spark has no Unicode normalisation function, so the two normalising keys use
Python's ``unicodedata`` inside Arrow-batched pandas UDFs. They are meant to
run over *distinct* names (a few thousand values however large the fact
table); :func:`map_distinct` computes a per-name value once and joins it back,
leaving the join strategy to adaptive execution, which broadcasts the small
side at run time.

Title casing and alias replacement are plain JVM expressions and joins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from waitwise.dims import small


def name_key_text(text: str | None) -> str:
    """NFKD, drop combining marks, upper-case, strip; None gives ''."""
    if text is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.upper().strip()


def unaccent_text(text: str | None) -> str | None:
    """NFD, drop non-spacing marks (category Mn); case and None are kept."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


def _cached(fn: Callable[[str | None], str | None]) -> Callable[[pd.Series], pd.Series]:
    def apply(values: pd.Series) -> pd.Series:
        cache: dict = {}
        out = []
        for v in values:
            key = None if v is None or (isinstance(v, float) and pd.isna(v)) else v
            if key not in cache:
                cache[key] = fn(key)
            out.append(cache[key])
        return pd.Series(out, dtype=object)

    return apply


# Ship this module's helpers to the Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

name_key_udf = F.pandas_udf(_cached(name_key_text), StringType())
unaccent_udf = F.pandas_udf(_cached(unaccent_text), StringType())


def name_key(col: Column) -> Column:
    """Matching key of a name: accents and compatibility forms removed, upper case, trimmed."""
    return name_key_udf(col)


def unaccent(col: Column) -> Column:
    """The name with accents (non-spacing marks) removed, case kept."""
    return unaccent_udf(col)


def map_distinct(
    df: DataFrame, source: str, target: str, fn: Callable[[Column], Column]
) -> DataFrame:
    """Add ``target = fn(source)`` computing ``fn`` once per distinct value.

    The distinct values are deduplicated map-side before the shuffle, so the
    cost of ``fn`` grows with the number of names, not rows. The lookup is
    broadcast after a row-count check, so the rows are not shuffled by name
    (a name can carry a large share of them). A null source keeps its own
    entry and is joined with a null-safe equality.
    """
    lookup = df.select(F.col(source).alias("__value")).distinct().select(
        "__value", fn(F.col("__value")).alias(target)
    )
    joined = df.join(lookup, df[source].eqNullSafe(lookup["__value"]), "left")
    return joined.drop("__value")


_UNCASED_BOUNDARY = r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])"


def title_case(col: Column) -> Column:
    """Title case as the status board shows it: a capital after any uncased character.

    The name is split just after every uncased character (digits, blanks,
    apostrophes, hyphens), each piece is capitalised, and the pieces are joined
    back. Plain ``initcap`` only breaks on blanks.
    """
    pieces = F.split(col, _UNCASED_BOUNDARY)
    return F.when(col.isNotNull(), F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))


def alias_table(aliases: DataFrame, rule_sets: list[str]) -> DataFrame:
    """(alias, canonical) of the given rule sets; the first listed set wins an alias."""
    order = F.array_position(F.array(*[F.lit(r) for r in rule_sets]), F.col("rule_set"))
    return (
        aliases.where(F.col("rule_set").isin(rule_sets))
        .groupBy("alias")
        .agg(F.min_by("canonical", F.struct(order, F.col("priority"))).alias("canonical"))
    )


def replace_exact(df: DataFrame, source: str, target: str, aliases: DataFrame, rule_sets: list[str]) -> DataFrame:
    """``target`` = canonical of the alias equal to ``source`` (whole value, case-sensitive), else ``source``."""
    table = small(alias_table(aliases, rule_sets).withColumnRenamed("alias", "__alias").withColumnRenamed("canonical", "__canonical"))
    out = df.join(table, df[source] == table["__alias"], "left")
    return out.withColumn(target, F.coalesce(F.col("__canonical"), F.col(source))).drop("__alias", "__canonical")
