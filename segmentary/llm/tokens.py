"""Words of raw UTF-8 texts as 64-bit hashes, computed in numpy."""

from __future__ import annotations

import re

import numpy as np

BYTES_AT_ONCE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
# A random number for every byte, 0 for white space; the same for both cases of A-Z in the second table.
_EXACT = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT[[32, *range(9, 14)]] = 0
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _BASE
    return x ^ (x >> np.uint64(29))


def _hashes(text: bytes, codes: np.ndarray) -> np.ndarray:
    values = codes[np.frombuffer(text, np.uint8)]
    inside = values != 0
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    values = values[inside]
    place = np.arange(len(values)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    return mix(np.add.reduceat(values * powers[place], first))


def word_hashes(text: bytes | None, fold_case: bool = False) -> np.ndarray:
    """One hash for every word of ``text``; ``fold_case`` reads A-Z as a-z.

    Long texts are read in pieces that end at white space, so that memory stays bounded.
    """
    text, parts, start = text or b"", [], 0
    while start < len(text):
        gap = SPACE.search(text, start + BYTES_AT_ONCE)
        end = gap.start() if gap else len(text)
        parts.append(_hashes(text[start:end], _FOLDED if fold_case else _EXACT))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    found = np.zeros(n, np.uint64)
    for k in range(width):
        found = mix(found + words[k:k + n])
    found.sort()
    return found[np.r_[True, found[1:] != found[:-1]]]
