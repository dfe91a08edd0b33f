"""Exact copies, similar documents and near vectors against plain versions on small rows."""

import hashlib
import re

import numpy as np
import pytest

from waitwise.llm import jobs, vectors
from waitwise.llm.exact import digest_rows, exact_duplicates, perfect_hash, slots
from waitwise.llm.graph import components
from waitwise.llm.similar import _rare_tokens, links_within, shingles, similar_documents
from waitwise.llm.vectors import near_duplicates

DOCS = "doc_id long, text string, keep_id string"


def lowest(ids, linked):
    """Smallest id reached by each row, by repeated passes over all pairs."""
    low = list(ids)
    for _ in ids:
        for a in range(len(ids)):
            for b in range(len(ids)):
                if linked(a, b) and low[b] > low[a]:
                    low[b] = low[a]
    return low


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    assert sorted(slots(keys, *perfect_hash(keys))) == list(range(5000))


def test_exact_copies_of_history_and_load(spark):
    old = [(5, "a  b", "x"), (7, "c", None), (7, "c", None), (None, None, "x")]
    new = [(2, "a\tb", "x"), (9, "", "x"), (8, "d", "x"), (None, "e", "x"), (3, "a b ", "x")]
    found = exact_duplicates(digest_rows(spark.createDataFrame(old, DOCS)), digest_rows(spark.createDataFrame(new, DOCS))).collect()
    groups = {}
    for doc_id, text, _ in old + new:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    expected = [(i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in found)
    assert sum(r.kept for r in found) == len(groups)


def test_exact_copies_of_a_table_with_large_ids(spark, tmp_path):
    rows = [(2**63 - 2, "a"), (2**62 + 1, "a"), (-(2**63), "b"), (2**63 - 5, "b"), (0, "c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.keep_id, r.text_sha256) for r in jobs.exact_duplicates(spark, str(tmp_path)).collect()}
    first = {"a": 2**62 + 1, "b": -(2**63), "c": 0}
    assert found == {k: (first[t], hashlib.sha256(t.encode()).hexdigest()) for k, t in rows}


def test_exact_copies_of_empty_tables(spark):
    none = digest_rows(spark.createDataFrame([], DOCS))
    assert exact_duplicates(none, none).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(12)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 if k <= 12 else 100 for k in [*range(13), *range(100, 140)]}


def texts(seed):
    """Made-up texts: families with a few words changed, short texts and blanks."""
    rng = np.random.default_rng(seed)
    rows = []
    for family in range(12):
        base = [f"w{family}x{k}" for k in range(int(rng.integers(20, 120)))]
        for _ in range(int(rng.integers(1, 9))):
            words = list(base)
            for k in rng.integers(0, len(words), int(rng.integers(0, 4))):
                words[k] = f"n{rng.integers(10**9)}"
            rows.append(" ".join(words))
    return rows + ["a b", "A  b", "a", "", None, " \n", "a b c d e", "a b c d f"]


@pytest.mark.parametrize("seed", [1])
def test_similar_documents_equal_all_pairs(spark, seed):
    rows = [(k * 7 % 1000, t) for k, t in enumerate(texts(seed))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    def runs(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(t) for _, t in rows]
    low = lowest([i for i, _ in rows], lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert found == {i: (len(s), c) for (i, _), s, c in zip(rows, sets, low)}


@pytest.mark.parametrize("pair, own", [(3, 25), (18, 25)])
def test_pages_of_one_template_find_their_only_partner(spark, pair, own):
    template = [f"t{k}" for k in range(204)]  # pages of different pairs are 0.78 or 0.70 alike, partners 0.80 or more
    rows = [(k, " ".join(template + [f"p{k // 2}x{j}" for j in range(pair)] + [f"o{k}x{j}" for j in range(own)])) for k in range(2600)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k // 2 * 2 for k, _ in rows}


def test_a_large_group_of_near_copies_and_a_partner_of_one_member(spark):
    base = [f"b{k}" for k in range(400)]
    rows = [(k, " ".join([f"s{k}", *base[:200], f"m{k}", *base[200:]])) for k in range(5000)]
    # Like document 17 alone: it shares that one's own words, and lacks so many others that no further copy is near enough.
    rows.append((9000, " ".join(["s17", *base[:200], "m17", *base[200:325]])))
    rows.append((9001, " ".join([*base[:250], *(f"x{k}" for k in range(100))])))
    found = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict.fromkeys(range(5000), 0) | {9000: 0, 9001: 9001}


def test_links_within_equal_all_pairs_for_more_than_one_group():
    sets = [s for s in map(shingles, texts(3)) if len(s)]
    found = {frozenset(p) for p in zip(*(x.tolist() for x in links_within(sets)))}
    expected = {frozenset((a, b)) for a in range(len(sets)) for b in range(a)
                if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 80 * (len(sets[a]) + len(sets[b]) - n)}
    assert found == expected


def test_similar_documents_without_ids_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in similar_documents(rows).collect()) == [("4", "4"), ("4", "4"), ("None", "None")]
    assert similar_documents(rows.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    rows = [(k, (base[k % 30] + rng.normal(size=16) * 0.12).tolist()) for k in range(300)] + [(900, base[0].tolist()), (901, base[0].tolist())]
    odd = [(910, None), (911, [0.0] * 16), (912, [1.0, None] * 8), (913, [float("nan")] * 16), (914, [float("inf")] * 16), (915, []), (None, base[1].tolist())]
    found = near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    low = lowest([i for i, _ in rows], lambda a, b: linked[a, b])
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id is not None and r.vec_id < 910} == {
        i: (int(n), c) for (i, _), n, c in zip(rows, linked.sum(axis=1), low)}
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in found if r.vec_id is None or r.vec_id >= 910)


def test_near_vectors_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 50)
    monkeypatch.setattr(vectors, "BLOCK", 64)
    rng = np.random.default_rng(6)
    spread = np.arange(1, 65) ** -1.5  # most of the spread lies along few directions, as in learnt embeddings
    x = rng.normal(size=(1500, 64)) * spread
    x = np.concatenate([x, x + rng.normal(size=x.shape) * spread * 0.3])
    units = vectors.unit(x)
    assert len(vectors.cells(units, 60, 0.95)) > 10
    found = near_duplicates(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    linked = units @ units.T >= 0.95
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((linked.sum(axis=1) - 1).tolist()))


def test_near_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [0.0, 1.0, 0.0]), (7, [2.0]), (8, [2.0])]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7)}


def test_near_vectors_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("sets,rarest", [([[1, 2, 3], [2, 3, 4], [3, 4, 5]], [1, 2, 5]), ([[1], [2]], [1, 2])], ids=["shared", "none shared"])
def test_common_shingles_reach_the_driver_as_columns(spark, monkeypatch, sets, rarest):
    large = spark.createDataFrame([(k, 1, tokens) for k, tokens in enumerate(sets)], "doc_id long, part long, tokens array<long>")
    with monkeypatch.context() as patched:
        patched.setattr(type(large), "collect", lambda self: pytest.fail("rows were collected one by one"))
        rare = _rare_tokens(large)
    assert sorted((r.doc_id, r.token) for r in rare.collect()) == list(enumerate(rarest))
