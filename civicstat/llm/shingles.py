"""Hashed word shingles of whole texts, computed on arrays of bytes.

Words are what ASCII white space parts, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint8)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 20


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a block starts, and a 64-bit hash of it."""
    word = np.concatenate([[False], ~SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data) + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    back = np.full(len(data) + 1, INVERSE, dtype=np.uint64)
    back[0] = 1
    back = np.cumprod(back, dtype=np.uint64)
    return starts, _mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(texts: list) -> list[np.ndarray]:
    """A hash for each word of each text; null texts have none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    starts, found, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK)
        while end < len(data) and not SPACE[data[end - 1]]:  # a block ends after white space
            gaps = np.flatnonzero(SPACE[data[end : end + BLOCK]])
            end = end + int(gaps[0]) + 1 if len(gaps) else min(len(data), end + BLOCK)
        first, hashed = _block_words(data[at:end])
        starts.append(first + at)
        found.append(hashed)
        at = end
    limits = np.cumsum([len(p) + 1 for p in parts])
    cuts = np.searchsorted(np.concatenate(starts), limits)[:-1]
    return np.split(np.concatenate(found), cuts)


def shingle_sets(texts: list, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; fewer than ``size`` words make one shingle."""
    sets = []
    for words in word_hashes(texts):
        width = min(size, len(words))
        if not width:
            sets.append(np.zeros(0, dtype=np.uint64))
            continue
        h = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            h = _mix(h + words[k : k + len(h)])
        sets.append(np.unique(h))
    return sets
