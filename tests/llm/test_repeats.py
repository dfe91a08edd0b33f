"""Repeated passages and line blocks on small made-up documents."""

import random

from waitwise.llm.lines import remove_repeated_lines
from waitwise.llm.passages import WINDOW, remove_repeats

SCHEMA = "doc_id long, text string, own string"


def test_passages_equal_a_plain_search(spark):
    rng = random.Random(8)
    shared = [[f"s{k}w{j}" for j in range(n)] for k, n in enumerate((49, 50, 51, 120))]
    rows = []
    for k in range(60):
        words = [f"d{k}w{j}" for j in range(rng.randint(0, 80))]
        for part in rng.sample(shared, rng.randint(0, 3)):
            at, cut = rng.randint(0, len(words)), rng.randint(0, 20)
            words[at:at] = part[cut:]
        rows.append((k * 11 % 61, "\n ".join(words), "x"))
    rows += [(70, None, "x"), (71, " ", "x"), (None, rows[0][1], "x"), (80, rows[1][1], "x"), (80, rows[1][1], "x"), (81, "same " * 90, "x"), (82, "same " * 70, "x")]
    first = {}
    split = [(10**9 if i is None else i, (t or "").split()) for i, t, _ in rows]
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            key = tuple(words[k : k + WINDOW])
            first[key] = min(i, first.get(key, i))
    expected = []
    for i, words in split:
        gone = {j for k in range(len(words) - WINDOW + 1) if first[tuple(words[k : k + WINDOW])] < i for j in range(k, k + WINDOW)}
        expected.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((10**9 if r.doc_id is None else r.doc_id, *r[1:]) for r in found) == sorted(expected)
    assert any(n for _, _, n, _ in expected)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none).count() == 0 and remove_repeated_lines(none).count() == 0


def test_line_blocks_resist_shifts_and_the_first_copy_stays(spark):
    block = [f"line {k} of a block that many documents share" for k in range(40)]
    rows = [(k, "\n".join([f"own {k} {j}" for j in range(k)] + block + [f"end {k}"]), "x") for k in range(1, 8)]
    rows += [(20, None, "x"), (21, "", "x"), (22, "\n\n\n\n\n\n", "x"), (23, "\n\n\n\n\n\n", "x"), (24, block[0], "x")]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    texts = {i: t for i, t, _ in rows}
    assert found[1].text == texts[1] and found[1].removed_lines == 0
    for k in range(2, 8):
        left = found[k].text.split("\n")
        assert found[k].removed_lines >= 20 and len(left) + found[k].removed_lines == len(texts[k].split("\n"))
        assert [line for line in texts[k].split("\n") if not line.startswith("line")] == [line for line in left if not line.startswith("line")]
    assert all(found[k].text == texts[k] for k in range(20, 25))
    assert found[1].own == "x"


def test_short_repeated_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    shared = [[f"run {k} line {j}" for j in range(n)] for k, n in enumerate((2, 2, 3, 4, 5, 6))]
    shared[3].insert(2, " ")
    rows = []
    for k in range(60):
        lines = [f"own {k} {j}" for j in range(rng.randint(0, 5))]
        for run in rng.sample(shared, rng.randint(0, 3)):
            at = rng.randint(0, len(lines))
            lines[at:at] = run
        rows.append((k * 11 % 61, "\n".join(lines), "x"))
    rows += [(70, "\n".join("aaa"), "x"), (71, "\n".join("bbbbb"), "x"), (72, "\n".join("cdcdc"), "x"), (None, rows[0][1], "x"), (None, rows[1][1], "x")]
    runs = {}
    split = sorted((10**9 if i is None else i, t.split("\n")) for i, t, _ in rows)
    for d, (_, lines) in enumerate(split):
        for a in range(len(lines)):
            for b in range(a + 2, len(lines) + 1):
                if lines[a].strip() and lines[b - 1].strip():
                    runs.setdefault(tuple(lines[a:b]), []).append((d, a, b))
    gone = {(d, j) for places in runs.values() for d, a, b in places if places[0][0] < d or places[0][2] <= a for j in range(a, b)}
    expected = [(i, "\n".join(line for j, line in enumerate(lines) if (d, j) not in gone), sum((d, j) in gone for j in range(len(lines))))
                for d, (i, lines) in enumerate(split)]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((10**9 if r.doc_id is None else r.doc_id, r.text, r.removed_lines) for r in found) == sorted(expected)
    assert len(gone) > 100
