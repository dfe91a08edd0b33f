"""Exact merge-type subword encoding by backtracking over longest matches.

Text is cut before each word mark that follows another character, since no
piece spans such a place. In each cut, an Aho-Corasick pass lists the pieces
that start at every position. The encoder takes the longest, keeps it if
merging its text together with the piece before gives back the same two
pieces, and otherwise tries shorter ones or steps back. A bit field remembers
positions from which no encoding can go on, so the work stays linear.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"
CUTS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
CACHED_CUTS = 200_000
CACHED_PAIRS = 500_000
BATCH = 1_000


class PieceEncoder(dict):
    """Encoder for one model file, and a bounded store of the ids of cuts that it has seen."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.vocab_size())
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): np.int32(i).tobytes() for i in ids if self.model.is_byte(i)}
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.codes = {self.model.id_to_piece(i): np.int32(i).tobytes() for i in plain}
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        self.letters = frozenset(piece for piece in self.codes if len(piece) == 1)
        # Whether no piece joins letters with other characters, so that a word's closing marks can be cut off.
        self.apart = all(len({c.isalpha() for c in piece.lstrip(MARK)}) < 2 for piece in self.codes)
        self.matches = ahocorasick.Automaton()
        for piece in self.codes:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.begin, self.end = (np.int32(i).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))

    def merged(self, text: str) -> list[str]:
        """Pieces by plain merging: again and again join the best-scored neighbours, the left pair of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[p], k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.scores]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        if (known := self.fits.get((left, right))) is None:
            if len(self.fits) > CACHED_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == [left, right]
        return known

    def _segment(self, text: str) -> list[str]:
        longest = [piece for _, piece in self.matches.iter_long(text)]
        if all(map(self.compatible, longest, longest[1:])):
            return longest
        starts: list[list[str]] = [[] for _ in range(len(text) + 1)]
        for last, piece in self.matches.iter(text):
            starts[last + 1 - len(piece)].append(piece)
        open_at = (1 << len(text) + 1) - 1
        out: list[str] = []
        at = 0
        while at < len(text):
            while starts[at]:  # shortest first, so the longest is at the end; a piece tried here needs no second try
                piece = starts[at].pop()
                if open_at >> at + len(piece) & 1 and (not out or self.compatible(out[-1], piece)):
                    out.append(piece)
                    at += len(piece)
                    break
            else:
                open_at &= ~(1 << at)
                at -= len(out.pop())
        return out

    def _cut(self, text: str) -> bytes:
        if self.letters.issuperset(text):
            return b"".join([self.codes[piece] for piece in self._segment(text)])
        out, known = [], ""
        for letter in text:  # no piece holds a letter that isn't one itself: its bytes stand alone
            if letter in self.letters:
                known += letter
            else:
                out += [self.codes[piece] for piece in self._segment(known)] + [self.bytes[b] for b in letter.encode()]
                known = ""
        return b"".join(out + [self.codes[piece] for piece in self._segment(known)])

    def __missing__(self, cut: str) -> bytes:
        if len(self) > CACHED_CUTS:
            self.clear()
        word = len(cut)
        while self.apart and word and not cut[word - 1].isalpha():
            word -= 1
        if cut[:word].strip(MARK) and word < len(cut):
            ids = self[cut[:word]] + self[cut[word:]]
        else:
            ids = self._cut(cut)
        self[cut] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as 32-bit integers, with begin and end ids; only those two for a null or empty text."""
        if not text:
            return self.begin + self.end
        marked = MARK + text.replace(" ", MARK)
        if MARK + MARK in marked or marked[-1] == MARK:
            cuts = CUTS.findall(marked)
        else:
            cuts = [MARK + word for word in marked[1:].split(MARK)]
        return self.begin + b"".join(map(self.__getitem__, cuts)) + self.end


@cache
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Lists of ids from their bytes, without a Python object for each id."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def id_batches(batches: Iterator[pa.RecordBatch], encode: Callable[[str | None], bytes]) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) of batches of (doc_id, text), some rows at a time, to hold few ids at once."""
    for batch in batches:
        for k in range(0, batch.num_rows, BATCH):
            part = batch.slice(k, BATCH)
            ids = id_lists([encode(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])


def decoded_batches(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of (doc_id, ids) with the decoded text added."""
    decode = encoder(model_file).model.decode
    for batch in batches:
        texts = [decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) of every row, the same ids that the model's own library gives, between begin and end ids."""
    path = os.fspath(model_file)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: id_batches(batches, encoder(path).encode), "doc_id long, ids array<int>")


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` of (doc_id, ids) with the decoded text added; null ids decode to an empty text."""
    path = os.fspath(model_file)
    return rows.select("doc_id", "ids").mapInArrow(lambda batches: decoded_batches(batches, path), "doc_id long, ids array<int>, decoded string")
