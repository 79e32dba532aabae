"""Word shingles of a text as 64-bit hashes, and their MinHash signature."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CHUNK = 4096


def shingle_hashes(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n_words`` words; a shorter text is one run, an empty one none.

    Words are separated by ASCII white space and compared after lower-casing A-Z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(n_words, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
        runs += hashes[i:i + len(runs)]
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def universal_hashes(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and summands of ``count`` functions x -> a x + b modulo 2^32."""
    a, b = np.random.default_rng(seed).integers(0, 1 << 32, (2, count, 1), dtype=np.uint32)
    return a | np.uint32(1), b


def signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a non-empty set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(a), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(short), CHUNK):
        np.minimum(least, (a * short[i:i + CHUNK] + b).min(axis=1), out=least)
    return least
