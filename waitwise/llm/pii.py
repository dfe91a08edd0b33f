"""Personal data in texts: an automaton finds cues, small parsers expand and validate around them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import functions as F

from waitwise.llm.secrets import SPANS

KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]+)(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
IBAN = re.compile(r"IBAN:?\x20?([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")


@cache
def _cues() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for cue in ("@", "+", "://", "IBAN", *"0123456789"):
        cues.add_word(cue, "0" if cue.isdigit() else cue)
    cues.make_automaton()
    return cues


def passes_luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _at_most_255(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each item in code points, by start and then kind.

    Emails grow to both sides of an at-sign; IP addresses, card and phone
    numbers grow to the right of a digit or plus sign; logins follow a URL
    scheme and account numbers the word IBAN. Per kind, matches are leftmost
    and do not overlap; one that fails its check is dropped with the text it
    took. Null and empty texts hold none.
    """
    spans = []
    taken = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        taken[kind] = end
        if valid:
            spans.append((kind, start, end))

    for at, cue in _cues().iter(text) if text else ():
        if cue == "0":
            if at >= taken["ip"]:
                m = ADDRESS.match(text, at)
                take("ip", at, m.end(), m[2] is not None and all(map(_at_most_255, m.groups())))
            if at >= taken["card"]:
                m = DIGITS.match(text, at)
                digits = m[0].replace(" ", "").replace("-", "") if m.end() - at >= 14 else ""
                take("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif cue == "@":
            start = at
            while start > taken["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif cue == "+":
            if at >= taken["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif cue == "://":
            if at - 2 >= taken["login"] and (m := LOGIN.match(text, at - 2)):
                take("login", at - 2, m.end(), True)
        elif at - 3 >= taken["iban"] and (m := IBAN.match(text, at - 3)):
            take("iban", m.start(1), m.end(), passes_mod97(m[1].replace(" ", "")))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS)
def find_personal(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column of the personal data in a text column, as ``personal_spans`` gives it."""
    for batch in texts:
        yield batch.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t)])
