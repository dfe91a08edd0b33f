"""Near-duplicate vectors by cosine, compared within the cells of a spherical k-means.

Equal vectors are grouped first. A vector is at home in the cell of its nearest
centre and also visits each cell of a smaller number whose border is near enough
that a partner can lie beyond it, so no pair is missed and each one meets in one
cell only. There, vectors meet in blocks of bounded size, so a crowded cell is
shared out over many tasks. Where most vectors are near most borders, there are
fewer cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.graph import components, local_components, saved

SAMPLE = 20_000
CELL = 4_096
MOST_CELLS = 4_096
MOST_VISITED = 1 / 8  # of all cells, by a vector on average
BLOCK = 4_096


def spherical_means(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``k`` cells over unit vectors."""
    centres = sample[np.random.default_rng(7).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        cell = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def unit(embeddings: Iterable[np.ndarray]) -> np.ndarray:
    x = np.array(list(embeddings), float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable_groups(vectors: DataFrame) -> DataFrame:
    """(embedding, vec_id, copies): each distinct vector that has a direction once, with its smallest id."""
    good = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        F.col("embedding"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    groups = vectors.where(good).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    return groups.where(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")) > 0)


def visited(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and for all cells whether it is there, at home or as a visitor."""
    reach = math.sqrt(2 - 2 * least)  # no partner is further away
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    near = units @ centres.T
    home = near.argmax(axis=1)
    there = near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-9
    there &= np.arange(len(centres)) < home[:, None]
    there[np.arange(len(near)), home] = True
    return home, there


def cells(sample: np.ndarray, k: int, least: float) -> np.ndarray:
    """Centres of at most ``k`` cells, so few that a vector visits a small part of them."""
    while k > 1:
        centres = spherical_means(sample, k)
        if visited(sample[:2048], centres, least)[1].mean() <= MOST_VISITED:
            return centres
        k //= 4
    return sample[:1]


def _assign(groups: DataFrame, centres: dict[int, np.ndarray], least: float) -> DataFrame:
    """Each vector once in its home cell and once in every cell that it visits; lengths without centres have one cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1024):
                part = batch.iloc[k : k + 1024]
                for size, same in part.groupby(part["embedding"].map(len)):
                    if size in centres:
                        home, there = visited(unit(same["embedding"]), centres[size], least)
                    else:
                        home, there = np.zeros(len(same), int), np.ones((len(same), 1), bool)
                    row, cell = np.nonzero(there)
                    yield same.iloc[row].reset_index(drop=True).assign(size=size, cell=cell, home=cell == home[row])

    kind = dict(groups.dtypes)["embedding"]
    return groups.select("vec_id", "copies", "embedding").mapInPandas(run, f"vec_id long, copies long, embedding {kind}, size int, cell int, home boolean")


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """(vec_id, links, root) of the vectors in two blocks of a cell, or in one that is compared with itself."""
    left, right = block[block["b"] == block["h"]], block[block["b"] == block["g"]]
    if left.empty or right.empty:
        return pd.DataFrame({"vec_id": [], "links": [], "root": []})
    least, alone = block["least"].iloc[0], block["h"].iloc[0] == block["g"].iloc[0]
    a, b = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    x, y, of_a, of_b = unit(left["embedding"]), unit(right["embedding"]), left["copies"].to_numpy(), right["copies"].to_numpy()
    ids, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    sums, edges = np.zeros(len(ids)), [(np.zeros(0, int), np.zeros(0, int))]
    for k in range(0, len(a), 512):
        i, j = np.nonzero((x[k : k + 512] @ y.T >= least) & (a[k : k + 512, None] != b))
        i += k
        sums += np.bincount(where[i], of_b[j], len(ids))
        if not alone:
            sums += np.bincount(where[len(a) + j], of_a[i], len(ids))
        root = local_components(len(ids), where[i], where[len(a) + j])
        some = np.flatnonzero(root != np.arange(len(ids)))
        edges.append((some, root[some]))
    root = ids[local_components(len(ids), *map(np.concatenate, zip(*edges)))]
    some = (root != ids) | (sums > 0)
    return pd.DataFrame({"vec_id": ids[some], "links": sums[some].astype(np.int64), "root": root[some]})


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Two vectors link when their cosine in double precision is ``least`` or
    more; none below is linked, and none of different lengths. Null or zero
    vectors and those with null or non-finite components link with nothing, and
    a null vec_id has a null component. Rows that repeat a vec_id
    count as links of each other if their vectors do, and share a component.
    """
    groups = saved(usable_groups(vectors))
    centres = {}  # vectors of different lengths have no cosine, so each length has cells of its own
    for size, n in groups.groupBy(F.size("embedding")).count().collect():
        if n // CELL > 1:
            sample = groups.where(F.size("embedding") == size).select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
            centres[size] = cells(unit(r.embedding for r in sample), min(MOST_CELLS, n // CELL, len(sample)), least)

    members = saved(_assign(groups, centres, least))
    blocks = lambda rows: F.ceil(F.count(F.when(rows, 1)) / BLOCK).cast("int")
    counts = members.groupBy("size", "cell").agg(blocks(F.col("home")).alias("homes"), blocks(~F.col("home")).alias("guests"))
    members = members.join(F.broadcast(counts), ["size", "cell"]).where("homes > 0")  # one row for each of at most MOST_CELLS cells a length
    place = F.xxhash64("vec_id")
    members = members.withColumn("b", F.when(F.col("home"), F.pmod(place, "homes")).otherwise(
        F.col("homes") + F.pmod(place, F.greatest("guests", F.lit(1)))).cast("int"))
    # Home blocks meet each other and all guests; guests have met each other at home.
    others = F.sequence(F.lit(0), F.col("homes") + F.when(F.col("home"), F.col("guests")).otherwise(0) - 1)
    met = members.select("size", "cell", "b", "vec_id", "copies", "embedding", F.lit(least).alias("least"), F.explode(others).alias("o")).select(
        "size", "cell", F.least("b", "o").alias("h"), F.greatest("b", "o").alias("g"), "b", "vec_id", "copies", "embedding", "least")
    found = saved(met.groupBy("size", "cell", "h", "g").applyInPandas(_compare, "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    known = groups.join(links, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    out = vectors.select("vec_id", "embedding").join(known, "embedding", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
