"""Word shingles of texts as hashed sets, and their minhashes."""

from __future__ import annotations

import numpy as np
import xxhash

from lookupforge.llm.words import lower_spaced_words

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class _WordHashes(dict):
    """A worker's word hashes; starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASH = _WordHashes().__getitem__


def shingle_set(text: str | None, size: int = 2) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    words = lower_spaced_words(text or "")
    hashes = np.fromiter(map(_HASH, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    runs = hashes[:len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        runs = (runs ^ (runs >> _SHIFT)) * _MIX + hashes[i:len(words) - size + 1 + i]
    return np.unique((runs ^ (runs >> _SHIFT)) * _MIX)


def minhashes(shingles: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """``count`` minhashes of a set that isn't empty; memory stays bounded for long texts."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 1 << 63, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draw.integers(0, 1 << 63, size=count, dtype=np.uint64)
    least = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        mixed = (shingles[start:start + 4096, None] ^ offsets) * factors
        np.minimum(least, (mixed ^ (mixed >> _SHIFT)).min(axis=0), out=least)
    return least


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` % of their union; exact in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)
