"""64-bit hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of the sequences that consist of ``first`` and then ``second``."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` words, doubled up from windows of half the size."""
    if size == 1:
        return words
    if len(words) < size:
        return words[:0]
    half = window_hashes(words, size // 2)
    doubled = joined(half[: len(half) - size // 2], half[size // 2 :])
    return joined(doubled[:-1], words[size - 1 :]) if size % 2 else doubled
