"""A toxicity classifier whose score does not depend on which group a text mentions.

Features are the words of a text and their first letters, so inflected forms
count as well. A logistic model over the most telling ones is fitted with a
counterfactual penalty: where a labelled text names a group of people, the name
is swapped for another and the change of the score is held small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOXIC_ROWS, CLEAN_ROWS = 4_000, 8_000
FEATURES = 1_000
CACHED_TOKENS = 200_000
LEAST_TELLING = 24.0  # chi-squared; among a million words about one passes by chance
LETTERS = re.compile(r"[^\W\d_]+")

# Names of groups of people that can stand in for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "elderly", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
SWAPS = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}


def word_features(token: str) -> list[str]:
    """Beginnings of four to eight letters of the words in a lower-case token; other lengths also count whole."""
    out = []
    for word in LETTERS.findall(token):
        out += [] if 4 <= len(word) <= 8 else [word]
        out += [word[:n] + "-" for n in range(4, 9) if n <= len(word)]
    return out


def tokens(text: str | None) -> set[str]:
    return set(text.lower().split()) if text else set()


def swapped(words: set[str]) -> set[str] | None:
    """The words with each group of people exchanged for the next one; None if there is none."""
    if all(SWAPS.keys().isdisjoint(LETTERS.findall(token)) for token in words):
        return None
    return {LETTERS.sub(lambda word: SWAPS.get(word[0], word[0]), token) for token in words}


class Features(dict):
    """Numbers of the chosen features in a token; remembers a bounded number of tokens."""

    def __init__(self, chosen: list[str]) -> None:
        self.number = {feature: k for k, feature in enumerate(chosen)}

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) > CACHED_TOKENS:
            self.clear()
        self[token] = out = tuple({self.number[f] for f in word_features(token) if f in self.number})
        return out

    def active(self, words: set[str]) -> list[int]:
        return list(set().union(*map(self.__getitem__, words)))


@lru_cache(maxsize=1)
def features_of(chosen: tuple[str, ...]) -> Features:
    """The tokens of the latest model only, since a worker outlives many."""
    return Features(list(chosen))


def training_rows(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> DataFrame:
    """(text, toxic, weight) of a bounded, repeatable sample of the labelled documents.

    At most ``toxic_rows`` and ``clean_rows`` labels are drawn by a hash of
    their ids; ``weight`` restores the shares of all labels.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = []
    for toxic, most in ((1, toxic_rows), (0, clean_rows)):
        one = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        drawn.append(one.withColumn("weight", F.lit(max(1.0, counts.get(toxic, 0) / most))))
    return docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic", "weight")


def choose_features(rows: DataFrame, most: int = FEATURES) -> list[str]:
    """The features whose presence tells most about the label, by the chi-squared statistic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                seen[int(toxic)].update({f for token in tokens(text) for f in word_features(token)})
        every = list(seen[0] | seen[1])
        for k in range(0, len(every), 100_000):
            some = every[k : k + 100_000]
            yield pa.RecordBatch.from_pydict({"feature": some, "clean": [seen[0][f] for f in some], "toxic": [seen[1][f] for f in some]})

    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    found = rows.select("text", "toxic").mapInArrow(count, "feature string, clean long, toxic long")
    found = found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    gap = F.col("toxic") * n0 - F.col("clean") * n1
    n = F.col("clean") + F.col("toxic")
    tells = gap * gap * (n0 + n1) / (n * (n0 + n1 - n + 1) * max(1, n0 * n1))
    return [r.feature for r in found.where(tells >= LEAST_TELLING).orderBy(tells.desc(), "feature").limit(most).select("feature").collect()]


def fit_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray, changes: np.ndarray, fairness: float, ridge: float = 1e-5,
                steps: int = 400) -> np.ndarray:
    """Logistic weights, bias last, by accelerated gradient descent.

    ``changes`` holds the change of the features in each swapped text;
    ``fairness`` weighs the squared change of the score that it brings.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    changes = np.hstack([changes, np.zeros((len(changes), 1), x.dtype)])
    share = weight / weight.sum()
    direction, steepest = np.ones(x.shape[1], x.dtype), 1.0
    for _ in range(30):  # the largest curvature bounds the step
        direction = direction / np.linalg.norm(direction)
        direction = x.T @ (share * (x @ direction)) / 4 + ridge * direction + (
            fairness * changes.T @ (changes @ direction) / len(changes) if len(changes) else 0)
        steepest = float(np.linalg.norm(direction))
    rate = 0.9 / steepest
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (share * (p - y)) + ridge * ahead
        if len(changes):
            slope += fairness * changes.T @ (changes @ ahead) / len(changes)
        after = ahead - rate * slope
        ahead, w = after + step / (step + 3) * (after - w), after
    return w


def fit(docs: DataFrame, labels: DataFrame, fairness: float = 1.0) -> dict[str, float]:
    """Weight of each chosen feature, and the bias under the empty name.

    ``labels`` holds (doc_id, toxic 0 or 1); rows without either are left out,
    and an id labelled twice counts as toxic if one label says so. With labels of
    one kind alone every text scores as that kind. Without any label nothing is
    known to be toxic, and every text scores 0.
    """
    rows = training_rows(docs, labels).persist()
    chosen = choose_features(rows)

    def active(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = features_of(tuple(chosen))
        for batch in batches:
            words = [tokens(t) for t in batch["text"]]
            swaps = [swapped(w) for w in words]
            yield pd.DataFrame({"toxic": batch["toxic"], "weight": batch["weight"], "there": [known.active(w) for w in words],
                                "swapped": [None if w is None else known.active(w) for w in swaps]})

    found = rows.mapInPandas(active, "toxic int, weight double, there array<int>, swapped array<int>").collect()
    rows.unpersist()
    y = np.array([r.toxic for r in found], np.float32)
    if not len(y) or y.min() == y.max():
        return {"": 30.0 if len(y) and y[0] else -30.0}

    def matrix(lists: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(lists), len(chosen)), np.float32)
        for k, numbers in enumerate(lists):
            out[k, numbers] = 1
        return out

    pairs = [r for r in found if r.swapped is not None]
    weights = fit_weights(matrix([r.there for r in found]), y, np.array([r.weight for r in found], np.float32),
                          matrix([r.swapped for r in pairs]) - matrix([r.there for r in pairs]), fairness)
    return dict(zip([*chosen, ""], map(float, weights)))


def score(model: dict[str, float]):
    """A function from a text column to its toxicity between 0 and 1; a null text scores as an empty one."""
    chosen, bias = tuple(f for f in model if f), model[""]
    weights = np.array([model[f] for f in chosen])

    @F.pandas_udf(T.DoubleType())
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = features_of(chosen)
        for batch in texts:
            sums = np.array([weights[known.active(tokens(t))].sum() for t in batch], float) if len(chosen) else np.zeros(len(batch))
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

    return scores
