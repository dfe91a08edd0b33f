"""Subword round trips against the public libraries, and packing by exact accounting."""

import itertools
import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from waitwise.llm import packing, pieces, words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
MODEL = f"{TOKENIZERS}/piece_bpe_32k.model"
WORDS = f"{TOKENIZERS}/word_bpe_49k.json"


def made_up_texts(n):
    rng = random.Random(9)
    parts = ["the", "ing", " ", " ", "  ", "\n", "\t", "Zé", "▁", "中文", "🙂", "ﬁ", "\x01", "%%", "01", ".,", "an", "er", "tion"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(n)] + ["a" * 5000, " " * 100]


def test_ids_equal_the_library():
    texts = made_up_texts(5000)
    own = pieces.PieceEncoder(MODEL)
    expected = own.model.encode(texts, add_bos=True, add_eos=True)
    assert [np.frombuffer(own.encode(t), np.int32).tolist() for t in texts] == expected


def test_encode_and_decode_tables(spark):
    texts = [*made_up_texts(50), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pieces.decode_pieces(pieces.encode_pieces(rows, MODEL), MODEL).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for k, text in enumerate(texts):
        assert found[k].ids == model.encode(text or "", add_bos=True, add_eos=True)
        assert found[k].decoded == model.decode(found[k].ids)


def test_words_equal_the_tokenizer():
    own, whole = words.WordTokenizer(WORDS, 1), Tokenizer.from_file(WORDS)
    odd = ["Don't STOP'S it's 'Tis", "<|endoftext|> <|x", "ÀÉß×÷ªµ¿ ß's", "a\x7fb \x1c1", "e\u0301 É3é", "ΣΑΣ İI ŉ", "x<|startoftext|>y", "12.5%"]
    latin = random.Random(3)
    odd += ["".join(latin.choice("aeßÜé'sdlt.,-(3 <|") for _ in range(40)) for _ in range(3000)]
    for text in made_up_texts(1000) + odd:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_fullest_choice_equals_trying_all():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        chosen = packing.fullest({n: lengths.count(n) for n in lengths}, room)
        assert all(chosen.count(n) <= lengths.count(n) for n in chosen)
        assert sum(chosen) == max(s for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if (s := sum(c)) <= room)


def test_every_id_is_packed_once_without_padding(spark):
    rng = random.Random(5)
    docs = [(k if k % 50 else None, [rng.randrange(1000) for _ in range(rng.choice([0, 1, 5, 40, 63, 64, 65, 300]))]) for k in range(400)]
    docs += [(7, [3] * 64), (7, [3] * 64), (8, None)]
    found = packing.pack(spark.createDataFrame(docs, "doc_id long, ids array<int>"), size=64).collect()
    sequences = {}
    for r in found:
        assert r.length == len(r.ids)
        sequences.setdefault(r.sequence_id, []).append(r)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [0, *itertools.accumulate(r.length for r in rows)][:-1]
        assert (n := sum(r.length for r in rows)) <= 64 and n & (n - 1) == 0
    assert sum(r.length for r in found) == sum(len(ids or []) for _, ids in docs)
    for doc_id, ids in docs[1:50]:
        parts = sorted((r.start, r.ids) for r in found if r.doc_id == doc_id and r.doc_tokens == len(ids))
        assert doc_id in (7, 8) or sum((p for _, p in parts), []) == ids


def test_packing_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, ids array<int>")).count() == 0
