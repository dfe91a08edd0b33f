"""The digest columns of the corpus jobs against plain versions on a small table. Credentials and addresses are made up."""

import hashlib
import os
import re
import struct
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from waitwise.llm import jobs

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PASSAGE = " ".join(f"word{k}" for k in range(60))
TEXTS = {
    1: f"é token = abcdef12 {PASSAGE}", 2: f"me@x.org\tand 10.0.0.7 {PASSAGE} end", 3: None, 4: "", 5: "  Größe\n12.5% ", 6: "long " * 5000,
    7: "0123456789abcdef01234567 password:hunter22",
}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def unsigned(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").coalesce(1).write.parquet(f"{folder}/documents.parquet")
    return folder


def column(rows, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in rows.collect()}


def test_exact_duplicates(spark, root):
    normal = {k: re.sub("[ \t\n]+", " ", t or "") for k, t in TEXTS.items()}
    assert column(jobs.exact_duplicates(spark, root), "text_sha256") == {k: (sha(t),) for k, t in normal.items()}


def test_spans(spark, root):
    secret = {1: "assign:2:18", 7: "hex:0:24,assign:25:42"}
    assert column(jobs.secret_scan(spark, root), "spans", "base_sha256") == {k: (secret.get(k, ""), sha(secret.get(k, ""))) for k in TEXTS}
    personal = {2: "email:0:8,ip:13:21"}
    found = column(jobs.personal_data(spark, root), "spans", "base_sha256")
    assert {k: v for k, v in found.items() if k in (2, 3, 4)} == {k: (personal.get(k, ""), sha(personal.get(k, ""))) for k in (2, 3, 4)}


def test_repeated_passages(spark, root):
    kept = {k: " ".join((t or "").split()) for k, t in TEXTS.items()} | {2: "me@x.org and 10.0.0.7 end"}
    assert column(jobs.repeated_passages(spark, root), "n_removed", "kept_sha256") == {k: (60 * (k == 2), sha(t)) for k, t in kept.items()}


def test_packed_ids(spark, root):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in TEXTS.items()}
    for r in jobs.packed_sequences(spark, root).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(unsigned(ids[r.doc_id][r.start : r.start + r.length]))


def test_subword_round_trip(spark, root):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    ids = {k: model.encode(t or "", add_bos=True, add_eos=True) for k, t in TEXTS.items()}
    assert column(jobs.subword_round_trip(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == {
        k: (len(i), sha(unsigned(i)), sha(model.decode(i))) for k, i in ids.items()}
