"""Secrets in texts: a keyword automaton finds where to look, anchored patterns and checksums decide."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

# Kind, keywords in lower case, pattern anchored at the keyword.
KEYED = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": (("akia",), r"AKIA[A-Z0-9]+"),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": (("npm_",), r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
HEX = re.compile(r"[0-9a-f]{24,}")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, (keywords, pattern) in KEYED.items():
        for word in keywords:
            words.add_word(word, (kind, len(word), re.compile(pattern)))
    words.make_automaton()
    return words


def has_checksum(body: str) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    value, digits = zlib.crc32(body[:-6].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == body[-6:]


def _accepts(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return has_checksum(match[1])


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then kind.

    Per kind, matches are leftmost and do not overlap; one that fails its
    length or checksum is dropped with the text it took. Runs of hex digits
    have no keyword and are found by their pattern. Null and empty texts hold none.
    """
    if not text:
        return []
    low = text.lower()
    if len(low) != len(text):  # a few letters lower-case to two
        low = text.translate(LOWER)
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = dict.fromkeys(KEYED, 0)
    for last, (kind, size, pattern) in _automaton().iter(low):
        start = last + 1 - size
        if start >= taken[kind] and (m := pattern.match(text, start)):
            taken[kind] = m.end()
            if _accepts(kind, m):
                spans.append((kind, *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str | None) -> str | None:
    """The text with each secret replaced by ``[kind]``; of overlapping secrets the first names the whole stretch."""
    spans = secret_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


@F.pandas_udf(SPANS)
def find_secrets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column of the secrets in a text column, as ``secret_spans`` gives them."""
    for batch in texts:
        yield batch.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)])


@F.pandas_udf(T.StringType())
def mask_secrets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column of texts with their secrets masked; null stays null."""
    for batch in texts:
        yield batch.map(masked)


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of each span, or of those of some kinds, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
