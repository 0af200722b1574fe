"""Word shingles of texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5


def _odd_numbers(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2 ** 63, count, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


# Random factors for a byte's value, its place in the word, and a word's place in the shingle.
_BYTE, _NEAR, _FAR, _WORD = (_odd_numbers(seed, n) for seed, n in ((1, 256), (2, 4096), (3, 4096), (4, 64)))
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values; each ``salt`` gives another one."""
    x = x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of the text, in order; A-Z count as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.flatnonzero(~_SPACE[data])
    if not len(inside):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    place = np.arange(len(inside)) - np.repeat(first, np.diff(first, append=len(inside)))
    values = _BYTE[data[inside]] * _NEAR[place & 4095]
    if place.max() > 4095:
        values *= _FAR[(place >> 12) & 4095]
    return mixed(np.add.reduceat(values, first))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; a shorter text is one run; no words, no runs."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, _WORD[size], np.uint64)
    for k in range(size):
        runs += words[k:len(words) - size + 1 + k] * _WORD[k]
    return np.unique(mixed(runs))
