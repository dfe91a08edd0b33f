"""Packing whole documents: plans against optimal ones, and pieces by exact accounting."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from waitwise.llm import bins, jobs


def fewest(lengths, size):
    """The fewest bins for a few lengths, by trying all ways."""
    best = len(lengths)

    def go(left, rooms):
        nonlocal best
        if len(rooms) < best and not left:
            best = len(rooms)
        if len(rooms) < best and left:
            for k in {room: k for k, room in enumerate(rooms) if room >= left[0]}.values():
                go(left[1:], [*rooms[:k], rooms[k] - left[0], *rooms[k + 1 :]])
            go(left[1:], [*rooms, size - left[0]])

    go(sorted(lengths, reverse=True), [])
    return best


def placed(plan, counts):
    """Lengths by sequence, after checking that they stand side by side."""
    sequences = {}
    for length, n in counts.items():
        for sequence, offset in zip(*bins.positions(plan.table(), np.full(n, length), np.arange(n))):
            sequences.setdefault(int(sequence), []).append((int(offset), length))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces)][:-1]
        assert sum(n for _, n in pieces) <= plan.size
    return sequences


def test_fixed_sets_lose_no_sequence():
    rng = random.Random(8)
    for _ in range(600):
        size, least = rng.choice([10, 20, 30]), rng.choice([1, 3, 5])
        lengths = [rng.randint(least, size) for _ in range(rng.randint(1, 8))]
        counts = Counter(lengths)
        plan = bins.Plan(counts, size)
        sequences = placed(plan, counts)
        assert len(sequences) == plan.sequences
        rest = [n for k, pieces in sequences.items() if k >= plan.fixed for _, n in pieces]
        assert plan.fixed + fewest(rest, size) == fewest(lengths, size)


def test_plan_for_a_huge_corpus_is_small():
    rng = random.Random(8)
    counts = {n: rng.randint(1, 10**9) for n in range(1, 4097)}
    plan = bins.Plan(counts)
    assert plan.sequences < 1.005 * sum(n * k for n, k in counts.items()) / 4096
    assert len(plan.runs) < 100_000


def test_every_list_is_packed_once(spark):
    rng = random.Random(5)
    docs = [(k if k % 50 else None, [rng.randrange(1000) for _ in range(rng.choice([0, 1, 5, 40, 63, 64, 65, 300]))]) for k in range(400)]
    docs += [(7, [3] * 64), (7, [3] * 64), (8, None)]
    found = bins.pack_whole(spark.createDataFrame(docs, "doc_id long, ids array<int>").repartition(5), size=64).collect()
    pieces = Counter((d, k // 64, k, tuple(ids[k : k + 64])) for d, ids in docs for k in range(0, len(ids or []), 64))
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in found) == pieces
    sequences = {}
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for rows in sequences.values():
        rows.sort()
        assert [offset for offset, _ in rows] == [0, *itertools.accumulate(n for _, n in rows)][:-1]
        assert sum(n for _, n in rows) <= 64
    assert len(sequences) == sum(r.length > 32 for r in found)  # no two of these fit together
    assert bins.pack_whole(spark.createDataFrame([], "doc_id long, ids array<int>")).count() == 0


def test_whole_documents_of_a_table(spark, tmp_path):
    texts = ["One two, THREE.", "", None, "word " * 9000, "été 12 <|endoftext|>"]
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, piece string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    want = set()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        want |= {(k, start // 4096, start, len(ids[start : start + 4096]), zlib.crc32(ids[start : start + 4096])) for start in range(0, len(ids), 4096)}
    found = jobs.whole_sequences(spark, str(tmp_path))
    assert {tuple(r)[:5] for r in found.collect()} == want
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
