"""Secrets and personal data against the same patterns run over whole texts. All credentials here are made up."""

import random
import re
import zlib

import pytest

from waitwise.llm import pii, secrets


def patterns(text, found, order):
    spans = [(kind, *m.span()) for kind, pattern, valid in found for m in re.finditer(pattern, text) if valid(m)]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def random_texts(parts, n=4000):
    rng = random.Random(3)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_secrets_equal_whole_patterns():
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "AKIA", "AKIAIOSF", "ODNN7EXAMPLE", "0123456789ab", "cdef", "=", ":", " ", '"', "x/y+z", "İ", "é", "\n"]
    found = [
        ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    texts = random_texts(parts)
    spans = [secrets.secret_spans(t) for t in texts]
    assert spans == [patterns(t, found, secrets.KINDS) for t in texts]
    assert {s[0] for one in spans for s in one} == {"assign", "access", "hex"}


def test_checksummed_tokens_need_their_checksum():
    body, value, digits = "z" * 30, zlib.crc32(b"z" * 30), ""
    while len(digits) < 6:
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    assert secrets.secret_spans(f"x ghp_{body}{digits} y") == [("github", 2, 42)]
    assert secrets.secret_spans(f"x ghp_{body}000000 y") == []


def test_masking_keeps_the_rest():
    text = "é token = 0123456789abcdef0123456789 end"
    assert secrets.masked(text) == "é [assign] end"
    assert secrets.masked(None) is None and secrets.masked("") == ""


def test_personal_data_equals_whole_patterns():
    parts = [*"0123456789", ".", ".", "-", " ", "+", "@", "(", ")", "a", "b.c", "%", "4111 1111 1111 1111", "10.0.0.255", "+1 (555) 010-9999", "me@x.org", "é"]
    found = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
    ]

    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    texts = random_texts(parts, 12000)
    spans = [pii.personal_spans(t) for t in texts]
    assert spans == [patterns(t, found, pii.KINDS) for t in texts]
    assert {s[0] for one in spans for s in one} == set(pii.BASE_KINDS)


@pytest.mark.parametrize("text, kinds", [
    ("https://user:pass@host.example/x", {"login", "email"}), ("IBAN GB82 WEST 1234 5698 7654 32", {"iban"}), ("IBAN GB83 WEST 1234 5698 7654 32", set()),
    (None, set()), ("", set()), ("9" * 6000 + ".1.1.1", set())])
def test_added_kinds_and_odd_texts(text, kinds):
    assert {s[0] for s in pii.personal_spans(text)} == kinds


def test_span_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, "password=hunter2x me@x.org")], "spans long, text string")
    found = rows.select("spans", secrets.find_secrets("text").alias("s"), pii.find_personal("text").alias("p"))
    found = found.select("spans", secrets.span_list(found.s).alias("s"), secrets.span_count(found.p, "email").alias("n")).orderBy("spans").collect()
    assert [tuple(r) for r in found] == [(1, "", 0), (2, "assign:0:17", 1)]
