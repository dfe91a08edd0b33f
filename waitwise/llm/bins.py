"""Packing whole documents into as few fixed-length sequences as possible.

Only the lengths matter for a plan, and there are at most as many lengths as a
sequence has places, however large the corpus. So the lengths are counted, a
plan is made for the counts, and each piece looks its place up by its length
and its number among the pieces of that length.

The plan first fixes sets that provably beat every other set with the same
longest piece (the reduction of Martello and Toth), which leaves a smaller
instance, and then puts each remaining piece, longest first, where it fits best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.llm.graph import saved

SIZE = 4096


class Plan:
    """Where the pieces of each length go, for the given counts of lengths.

    ``runs`` holds (length, first, sequence, offset, each): pieces of that length from
    number ``first`` on fill consecutive sequences from ``sequence`` on, ``each``
    of them side by side from ``offset`` on. A run touches a sequence only
    if that halves its room at least, so runs are few whatever the counts.
    """

    def __init__(self, counts: dict[int, int], size: int = SIZE) -> None:
        self.size, self.left = size, dict(counts)
        self.taken: Counter[int] = Counter()
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.fix_dominant_sets()
        self.fixed = self.sequences
        self.best_fit()

    def _put(self, length: int, copies: int, sequence: int, offset: int, each: int = 1) -> None:
        self.runs.append((length, self.taken[length], sequence, offset, each))
        self.taken[length] += copies
        self.left[length] -= copies
        if not self.left[length]:
            del self.left[length]

    def dominant(self, length: int, lengths: list[int]) -> tuple[int, ...]:
        """A set with ``length`` that no other choice beside it can beat, if one is known; ``lengths`` ascend."""
        room = self.size - length
        rest = Counter({n: self.left[n] for n in lengths[:4]})
        rest[length] -= length in rest

        def partner(limit: int, but: tuple[int, ...]) -> int:
            """The longest piece of at most ``limit`` besides those in ``but``; 0 if there is none."""
            k = bisect_right(lengths, limit)
            while k and self.left[lengths[k - 1]] <= but.count(lengths[k - 1]):
                k -= 1
            return lengths[k - 1] if k else 0

        first = partner(room, (length,))
        if not first:
            return (length,)
        shortest = [n for n in sorted(rest) for _ in range(min(3, rest[n]))]
        if first == room or sum(shortest[:2]) > room or len(shortest) < 2:
            return length, first
        if len(shortest) > 2 and sum(shortest[:3]) <= room:
            return ()
        # Two more fit at most. A pair is beaten by one piece as long as both, or by two pieces that are each as long.
        second = partner(room - first, (length, first))
        pairs = [(n, other) for n in lengths if n <= room and self.left[n] > (n == length) and (other := partner(room - n, (length, n)))]
        if all(n + other <= first for n, other in pairs):
            return length, first
        if second and all(n + other <= first or min(n, other) <= second for n, other in pairs):
            return length, first, second
        return ()

    def fix_dominant_sets(self) -> None:
        """Fix dominant sets from the longest piece down, again and again until there are none."""
        found = True
        while found:
            found = False
            for length in sorted(self.left, reverse=True):
                while length in self.left and (chosen := self.dominant(length, sorted(self.left))):
                    need = Counter(chosen)
                    copies = min(self.left[n] // k for n, k in need.items())
                    offset = 0
                    for n in chosen:
                        self._put(n, copies, self.sequences, offset)
                        offset += n
                    self.sequences += copies
                    found = True

    def best_fit(self) -> None:
        """Put each remaining piece, longest first, into the sequence with the least room that is enough."""
        rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: runs of (first sequence, how many)
        for length in sorted(self.left, reverse=True):
            while count := self.left.get(length, 0):
                room = min((r for r in rooms if r >= length), default=self.size)
                each = min(room // length, count)
                sequence, n = rooms[room].pop() if rooms.get(room) else (self.sequences, count // each)
                used = min(n, count // each)
                if sequence == self.sequences:
                    self.sequences += used
                elif used < n:
                    rooms[room].append((sequence + used, n - used))
                if not rooms.get(room):
                    rooms.pop(room, None)
                self._put(length, used * each, sequence, self.size - room, each)
                if room > each * length:
                    rooms[room - each * length].append((sequence, used))

    def table(self) -> np.ndarray:
        """The runs by length and first number, one column each."""
        return np.array(sorted(self.runs), np.int64).reshape(-1, 5).T


def positions(runs: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences and offsets of the pieces with these lengths and numbers."""
    k = np.searchsorted(runs[0] << 48 | runs[1], lengths << 48 | numbers, "right") - 1
    _, first, sequence, offset, each = runs[:, k]
    return sequence + (numbers - first) // each, offset + (numbers - first) % each * lengths


def piece_batches(batches: Iterator[pa.RecordBatch], size: int = SIZE, keep_ids: bool = True) -> Iterator[pa.RecordBatch]:
    """Pieces of batches of (doc_id, ids), each with its number among the task's pieces of its length."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows, ids = [], []
        for doc_id, cell in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            whole = cell.values.to_numpy() if cell.is_valid else ()
            for piece, start in enumerate(range(0, len(whole), size)):
                ids.append(part := whole[start : start + size])
                rows.append((doc_id, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                seen[len(part)] += 1
        columns = [pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 7]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "seen"]
        yield pa.RecordBatch.from_arrays([*columns, *([pa.array(ids, pa.list_(pa.int32()))] if keep_ids else [])], [*names, *(["ids"] if keep_ids else [])])


PIECES = "doc_id long, piece long, start long, length long, ids_crc32 long, task long, seen long"


def place(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with the sequence and the offset that each one gets.

    A piece's number among all of its length is its number in its task after
    the pieces of earlier tasks, so equal lengths never meet in one task.
    """
    pieces = saved(pieces)
    in_task = saved(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = {r.length: r.n for r in in_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    runs = pieces.sparkSession.sparkContext.broadcast(Plan(counts, size).table())

    @F.pandas_udf("sequence_id long, offset long")
    def position(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["sequence_id", "offset"], positions(runs.value, length.to_numpy(), number.to_numpy()))))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(in_task.select("task", "length", before.alias("before")), ["task", "length"])
    placed = numbered.withColumn("at", position("length", F.col("before") + F.col("seen")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "seen")], "at.*")


def pack_whole(rows: DataFrame, size: int = SIZE) -> DataFrame:
    """Pieces of the token lists in ``rows`` (doc_id, ids), placed in few sequences of at most ``size`` ids.

    Lists of up to ``size`` ids stay whole; longer ones are cut into pieces of ``size`` ids
    and what is left. ``piece`` counts them from 0, ``start`` is the number of ids before the
    piece and ``offset`` its place in the sequence, without gaps. Repeated rows and null
    doc_ids are packed like others; empty or null lists have no piece.
    """
    return place(rows.select("doc_id", "ids").mapInArrow(lambda batches: piece_batches(batches, size), f"{PIECES}, ids array<int>"), size)
