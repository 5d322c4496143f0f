"""Word hashing and word shingles for code that runs in Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """64-bit word hashes; remembers those of the first ``size`` distinct words."""

    def __init__(self, size: int = 300_000):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.size:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in order; there must be that many words."""
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * _STEP + hashes[k : k + count]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(29)
    return out


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A shorter text has its whole sequence as its one shingle, no words give none.
    """
    return np.unique(shingles(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def ascii_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space."""
    return text.lower().split() if text else []
