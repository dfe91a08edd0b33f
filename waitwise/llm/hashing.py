"""Word and shingle hashes of one text, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words between runs of ASCII white space; none for null."""
    return text.encode().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int, factor: np.uint64 = ODD) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if there are fewer."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= factor
        out += hashes[j : j + n]
    return mixed(out)
