"""The prefix trie and the repair of conversations against plain versions on small tables."""

import hashlib
import itertools
import random
import re

import pytest

from waitwise.llm import repair
from waitwise.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations):
    """Nodes of the trie by walking every prefix; conversations maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        gain = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), gain, sha(ends)))
    return rows


def as_table(spark, conversations):
    rows = [(c, t if t else None, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def test_trie_equals_walking_all_prefixes(spark):
    rng = random.Random(1)
    conversations = {c * 3: [(rng.choice("ua"), rng.choice(["one", "two words", "", " a b  c\n"])) for _ in range(rng.choice([1, 2, 3, 3, 5, 30]))] for c in range(300)}
    conversations |= {2000 + c: [("u", "hello there"), ("a", "hi")] for c in range(1500)}  # one conversation copied past a part of ids
    ids = [*conversations, 5000, 5001]
    found = prefix_trie(as_table(spark, conversations), spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(conversations | {5000: [], 5001: []})


def test_trie_with_crowded_sketch(spark, monkeypatch):
    monkeypatch.setattr("waitwise.llm.prefixes.SKETCH_WIDTHS", (2**15, 2**15))
    conversations = {c: [("u", f"start {c % 7}"), *[("a", f"{c} {k}") for k in range(60)]] for c in range(700)}
    found = prefix_trie(as_table(spark, conversations))
    assert found.count() == 1 + 7 + 700 * 60
    top = found.where("depth <= 1").orderBy("depth", "conv_id").collect()
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in top] == [
        (0, 700, 7, 700, 693 * 2), *[(k, 100, 100, 100, 99 * 2) for k in range(7)]]


def test_trie_of_few_and_no_turns(spark):
    nothing = as_table(spark, {1: []})
    assert prefix_trie(nothing).count() == 0
    odd = spark.createDataFrame([(1, None, None, None, ""), (1, 1, "", "", ""), (1, 1, "", "", "")], TURNS)
    assert set(map(tuple, prefix_trie(odd).collect())) == plain_trie({1: [("", "")] * 3})


def plain_repair(turns):
    """The cheapest edits by trying all; turns as for ``cheapest_edits``."""
    best = None
    places = len(turns) + 1
    one = [["I" * (k == j) for j in range(places)] for k in range(places)]
    several = list(itertools.product(["", "I", "II"], repeat=places)) if places < 5 else []
    for inserts in [[""] * places, *one, *several]:
        for edits in itertools.product("DKR", repeat=len(turns)):
            letters = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            cost, roles, at = 0, "", 0
            for letter in letters:
                if letter == "I":
                    cost, roles = cost + 5, roles + "?"
                    continue
                turn, at = turns[at], at + 1
                if letter == "D":
                    cost += 2
                elif turn == "-":
                    break
                else:
                    cost += 5 * turn.isupper() + (letter == "R")
                    roles += "?" if letter == "R" else turn.lower()
            else:
                if re.fullmatch(r"([s]?([u?][a?])+)?", roles) and (best is None or (cost, letters) < best):
                    best = cost, letters
    return best


@pytest.mark.parametrize("block", [1, 2, 1024])
def test_cheapest_edits_equal_trying_all(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    for turns in ["", "s", "u", "S", "su", "sua", "ssu", "uU", "-u", *("".join(rng.choice("sua-xSUAX") for _ in range(rng.randint(1, 6))) for _ in range(150))]:
        assert repair.cheapest_edits(turns) == plain_repair(turns), turns


def test_long_conversations_are_repaired_in_blocks():
    turns = "s" + "ua" * 3000 + "-xU"
    cost, edits = repair.cheapest_edits(turns)
    assert (cost, edits) == (6, "K" * 6001 + "DDD")


# The turns below are made up for the test.
FAULTY = {
    1: [(None, "system", "Be kind."), (1, "user", "Hi?"), (1, "user", "Hi?"), (4, "user", "I mean this."), (5, "assistant", " \n"), (6, "assistant", "Yes. ")],
    2: [(3, "assistant", "Cut off he"), (9, "tool", "7!"), (7, None, None)],
    3: [(2, "user", "Alone.")],
}


def test_repairing_nothing(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(nothing).count() == 0 == repair.repair(nothing).count()
