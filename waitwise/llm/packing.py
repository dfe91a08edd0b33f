"""Packing tokenised documents into fixed-length training sequences by minimum bin slack.

Whole sequences are cut off long documents; what remains of each is packed in
windows. For each sequence a subset-sum over the window's lengths, kept as the
bits of one integer, finds the fullest choice, and stepping back through it
gives the number of pieces of each length. Choices that leave a gap are cut to
fit instead, so only the last tokens of a task stand in shorter sequences, whose
lengths are powers of two and need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from waitwise.llm.pieces import id_batches
from waitwise.llm.words import word_tokenizer

WINDOW = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def tokenise(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """(doc_id, ids) of every row, ``end_id`` last; a null or empty text has that id alone."""
    path = os.fspath(tokenizer_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: id_batches(batches, word_tokenizer(path, end_id).encode), "doc_id long, ids array<int>")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most as often as counted, whose sum comes closest to ``room`` without passing it."""
    mask, reached, steps = (1 << room + 1) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= reached << length * copies & mask
            left, copies = left - copies, copies * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen += [length] * copies
    return chosen


class _Packer:
    """Packs one task's documents; pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, size: int, first_id: int) -> None:
        self.size, self.next_id = size, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.n_waiting = 0
        self.rows: list[tuple] = []

    def sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.sequence([(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self.waiting[len(ids) - whole].append((doc_id, whole, ids[whole:], len(ids)))
            self.n_waiting += 1
        if self.n_waiting >= WINDOW:
            self.pack(last=False)

    def pack(self, last: bool) -> None:
        loose: list[tuple] = []
        counts = {length: len(pieces) for length, pieces in self.waiting.items()}
        while counts:
            longest = max(counts)
            chosen = [longest]
            counts[longest] -= 1
            chosen += fullest(counts, self.size - longest)
            for length in chosen[1:]:
                counts[length] -= 1
            pieces = [self.waiting[length].pop() for length in chosen]
            counts = {length: n for length, n in counts.items() if n}
            if sum(chosen) == self.size:
                self.sequence(pieces)
            else:
                loose += pieces
        self.waiting.clear()
        self.n_waiting = 0
        self._cut_to_fit(loose, last)

    def _cut_to_fit(self, loose: list[tuple], last: bool) -> None:
        left = sum(len(piece[2]) for piece in loose)
        loose.reverse()
        while loose and (last or left >= self.size):
            room = min(self.size, 1 << left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, doc_tokens = loose.pop()
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    loose.append((doc_id, start + room, ids[room:], doc_tokens))
                room -= len(pieces[-1][2])
            self.sequence(pieces)
        for piece in loose:
            self.waiting[len(piece[2])].append(piece)
        self.n_waiting = len(loose)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        ends = np.cumsum([0, *map(len, columns[6])])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*columns[6], np.zeros(0, np.int32)])))
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), ids],
                                          ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def packed_batches(batches: Iterator[pa.RecordBatch], size: int = 2048) -> Iterator[pa.RecordBatch]:
    """Pieces of one task's batches of (doc_id, ids); see ``pack``."""
    packer = _Packer(size, TaskContext.get().partitionId() << 40)
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            if ids.is_valid:
                packer.add(doc_id, ids.values.to_numpy())
        yield packer.take()
    packer.pack(last=True)
    yield packer.take()


def pack(rows: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces of the token lists in ``rows`` (doc_id, ids), placed in sequences of at most ``size`` ids (a power of two).

    A piece holds the ids from ``start`` on, and stands at ``offset`` in its
    sequence. Every row's ids are in exactly one piece each, repeated rows and
    null doc_ids included; empty or null lists have none.
    """
    return rows.select("doc_id", "ids").mapInArrow(lambda batches: packed_batches(batches, size), PIECE_SCHEMA)
