"""Finding faults in the turns of conversations, and the cheapest edits that mend their structure.

A sound conversation is an optional system turn, then a user's and an assistant's
turns by pairs, or nothing. Turns can be kept, given another role or deleted,
and empty ones inserted. All sequences of edits form an acyclic graph over (turn,
last role), and one integer weighs each path: its high digits hold the cost,
its low ones the letters of the edits, from a fixed first place on, with zeros
after the last. The smallest integer is thus the cheapest repair, and among equally cheap
ones that with the first letters in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.llm.graph import saved

NOT_BLANK = r"[^\x20\x09-\x0D]"
LETTERS = "-DIKR"  # by digit; 0 stands after the end
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)
BLOCK = 1024
WIDTH = 3 * (BLOCK + 3)
NEVER = 1 << WIDTH + 62
FAULTS = ("blank", "duplicate", "truncated")
ORDER = ["role", "head", "digest"]


def _edited(value: int, letter: int, cost: int) -> int:
    """``value`` with one more edit before its first one."""
    letters = value & (1 << WIDTH) - 1
    return value - letters + (cost << WIDTH) + (letter << WIDTH - 3) + (letters >> 3)


def _with_inserts(values: list[int]) -> list[int]:
    for _ in range(2):
        for state in (USER, ASSISTANT, SYSTEM, START):
            values[state] = min(values[state], _edited(values[NEXT[state]], INSERT, INSERT_COST))
    return values


def _ranked(values: list[int]) -> list[int]:
    """The same costs with one digit in place of the letters, so that long conversations need no long integers.

    Equally cheap repairs of what follows one state have equally many letters: an insert and a
    turn beside it can always be left out together, which is cheaper, unless no
    turn is kept at all. Their order is therefore all that earlier edits can depend on.
    """
    letters = [value & (1 << WIDTH) - 1 for value in values]
    ranks = {low: k for k, low in enumerate(sorted({0, *letters}))}
    return [value - low + (ranks[low] << WIDTH - 3) for value, low in zip(values, letters)]


def _before(turn: str, values: list[int]) -> list[int]:
    """The least integers before ``turn``, by the role that came last, from those after it."""
    found = [_edited(value, DELETE, DELETE_COST) for value in values]
    if turn != "-":
        more, role = TRUNCATED_COST * turn.isupper(), STATES.get(turn.lower())
        for state in range(4):
            found[state] = min(found[state], _edited(values[NEXT[state]], REROLE, REROLE_COST + more))
            if role == NEXT[state] or (role, state) == (SYSTEM, START):
                found[state] = min(found[state], _edited(values[role], KEEP, more))
    return found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, given one character for each turn.

    The character is ``-`` for a turn that has to go, else the first letter of its role, as a capital if
    the turn is truncated.
    """
    values = _with_inserts([0, NEVER, NEVER, 0])
    plans = [(len(turns) + 1, values)]  # after the last turn, only inserts are left
    for end in range(len(turns), 0, -BLOCK):
        values = _ranked(values)
        for turn in reversed(turns[max(0, end - BLOCK) : end]):
            values = _with_inserts(_before(turn, values))
        plans.append((end, values))
    letters, state, at = [], START, 0
    for end, plan in reversed(plans):
        digits, shift = plan[state], WIDTH - 3
        while at < end and (letter := digits >> shift & 7):
            letters.append(LETTERS[letter])
            if letter == KEEP:
                state = STATES[turns[at].lower()]
            elif letter != DELETE:
                state = NEXT[state]
            at += letter != INSERT
            shift -= 3
    return values[START] >> WIDTH, "".join(letters)


_short = lru_cache(100_000)(cheapest_edits)


def _features(turns: DataFrame) -> DataFrame:
    """Each turn without its text, but with its fault and the keys that order turns of equal number."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    last = F.regexp_extract(text, rf"({NOT_BLANK})[\x20\x09-\x0D]*$", 1)
    rows = turns.select("conv_id", "turn", role.alias("role"), *_order_keys(text), last.alias("last"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("last") == "", 1).when(seen > 1, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    return rows.select("conv_id", "turn", *ORDER, fault.alias("fault"))


def _order_keys(text: F.Column) -> list[F.Column]:
    return [F.left(text, F.lit(64)).alias("head"), F.md5(text.cast("binary")).alias("digest")]


def _gathered(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows side by side and in order; Spark sorts them on disk if need be."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), *ORDER)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"]
    here, codes = None, []

    def closed() -> tuple:
        turns = "".join(codes)
        cost, audit = _short(turns) if len(turns) < 32 else cheapest_edits(turns)
        gaps = high - low + 1 - distinct if distinct else 0
        return (here, gaps, *faults[1:], illegal, cost, audit)

    for batch in batches:
        done = []
        for conv_id, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault"))):
            if conv_id != here or not codes:
                if codes:
                    done.append(closed())
                here, codes, faults, illegal, before = conv_id, [], [0] * 4, 0, None
                low = high = None
                distinct = 0
            initial = role[:1]
            code = initial if initial in STATES else "x"
            codes.append("-" if fault in (1, 2) else code.upper() if fault else code)
            faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != high:
                low = turn if low is None else low
                high, distinct = turn, distinct + 1
        yield _table(done, names)
    yield _table([closed()] if codes else [], names)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"audit": pa.string(), "role": pa.string(), "text": pa.string(), "repaired_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, list(zip(*rows)) or [[]] * len(names))], names)


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    A turn is blank, else a duplicate of an earlier one with its role and text, else
    truncated (its last sign ends no sentence). ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has one letter per edit:
    Keep, Rerole, Delete or Insert. Turns without a number come first, those with equal
    numbers by role and text; null counts as an empty role or text.
    """
    columns = ", ".join(f"{c} long" for c in ["conv_id", "gaps", *FAULTS, "illegal", "cost"])
    return _gathered(_features(turns)).mapInArrow(_audit_batches, f"{columns}, audit string")


def _repaired_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from rows in which each conversation's audit comes before its turns."""
    here, edits, state, place = None, "", START, 0

    def inserted(done: list[tuple]) -> None:
        nonlocal state, place, at
        while at < len(edits) and edits[at] == "I":
            state = NEXT[state]
            done.append((here, place, ROLES[state], ""))
            place, at = place + 1, at + 1

    at = 0
    for batch in batches:
        done = []
        for conv_id, new_edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if new_edits is not None:
                inserted(done)
                here, edits, state, place, at = conv_id, new_edits, START, 0, 0
                continue
            inserted(done)
            if edits[at] != "D":
                state = STATES[role[:1]] if edits[at] == "K" else NEXT[state]
                done.append((here, place, role if edits[at] == "K" else ROLES[state], text))
                place += 1
            at += 1
        yield _table(done, ["conv_id", "turn", "role", "text"])
    done = []
    inserted(done)
    yield _table(done, ["conv_id", "turn", "role", "text"])


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text, *_order_keys(text), F.lit(None).cast("string").alias("audit"))
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in [("turn", "long"), *[(c, "string") for c in ("role", "text", "head", "digest")]]]
    both = rows.unionByName(audits.select("conv_id", *empty, "audit")).withColumn("is_turn", F.col("audit").isNull())
    return _gathered(both, "is_turn").select("conv_id", "audit", "role", "text")


def repair(turns: DataFrame, audits: DataFrame | None = None) -> DataFrame:
    """The repaired turns (conv_id, turn, role, text) of every conversation, numbered from 0; one deleted whole has none."""
    return _with_audits(turns, audit(turns) if audits is None else audits).mapInArrow(
        _repaired_batches, "conv_id long, turn long, role string, text string")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, whose rows stand side by side."""
    here, digest, names = None, None, ["conv_id", "repaired_sha256"]
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest and conv_id == here:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((here, digest.hexdigest()))
                here, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield _table(done, names)
    yield _table([(here, digest.hexdigest())] if digest else [], names)


def repair_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """:func:`audit` with a digest of each repaired conversation, which is written and hashed in one pass.

    ``conv_ids`` may name further conversations; those without turns have no faults, no cost and an empty audit.
    """
    audits = saved(audit(turns))
    digests = _with_audits(turns, audits).mapInArrow(lambda batches: _digest_batches(_repaired_batches(batches)), "conv_id long, repaired_sha256 string")
    ids = audits.select("conv_id") if conv_ids is None else conv_ids.select("conv_id").distinct()
    found = ids.join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *FAULTS, "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
