"""Word-by-word tokenising with the ids that the tokenizers library gives.

Nearly all words consist of ASCII and Latin letters. Their case folding and
their split are plain, so only the merging of bytes is left, which one call
does for a whole word: the byte ``END`` marks the end of each part, as the
vocabulary's own entries for word ends do. Merged entries are numbered in the
order in which they merge, which makes their ids their ranks. All other words go
through the tokenizer as it is.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

CACHED_WORDS = 200_000
END = "\x7f"
WORD_END = "</w>"
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, then the rest."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def _merger(tokenizer_file: str) -> tiktoken.Encoding:
    letters = _byte_letters()
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    ranks = {}
    for entry, number in vocabulary.items():
        stem = entry.removesuffix(WORD_END)
        ranks[bytes(map(letters.__getitem__, stem)) + END.encode() * (stem != entry)] = number
    return tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer(dict):
    """A tokenizer that drops white space, applied word by word; remembers a bounded number of words."""

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = _merger(tokenizer_file).encode_ordinary
        self.end = array("i", [end_id]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = word.decode()
        if PLAIN.fullmatch(text) and "<|" not in text:  # special tokens begin so
            ids = self.merge(END.join(PARTS.findall(text.lower())) + END)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = out = array("i", ids).tobytes()
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids as 32-bit integers, the end id last; that one alone for a null or empty text."""
        return b"".join(map(self.__getitem__, text.encode().split() if text else ())) + self.end


@cache
def word_tokenizer(tokenizer_file: str, end_id: int) -> WordTokenizer:
    return WordTokenizer(os.fspath(tokenizer_file), end_id)
