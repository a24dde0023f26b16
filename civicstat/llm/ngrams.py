"""Hashed character n-grams of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 19


#: The first 65,536 code points, each itself if it is a letter, else a space.
LETTERS = np.array([i if chr(i).isalpha() else 32 for i in range(0x10000)], dtype=np.uint32)


def only_letters(codes: np.ndarray) -> np.ndarray:
    """The code points with a space for everything that is no letter."""
    found = LETTERS[np.minimum(codes, 0xFFFF)]
    beyond = codes > 0xFFFF
    if beyond.any():
        found[beyond] = [c if chr(c).isalpha() else 32 for c in codes[beyond].tolist()]
    return found


def blocks(texts: list[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased letters of the texts in blocks of bounded size.

    Yields the text number of each piece, where the piece starts, and the code
    points of the block.  Each piece is led by spaces, so no n-gram spans two
    texts; a text longer than a block goes on in the next piece.
    """
    lead = " " * (longest - 1)
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, max(1, len(text)), BLOCK):
            part = lead + text[at : at + BLOCK] if at == 0 else text[at - longest + 1 : at + BLOCK]
            owners.append(i)
            parts.append(part)
            held += len(part)
            if held >= BLOCK:
                yield _block(owners, parts)
                owners, parts, held = [], [], 0
    if parts:
        yield _block(owners, parts)


def _block(owners: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.array(owners), starts, only_letters(codes)


def hashes(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket below ``2**bits`` for the ``n`` code points from each position on."""
    h = np.full(len(codes), n * 0x9E3779B1 & 0xFFFFFFFF, dtype=np.uint32)
    padded = np.concatenate([codes, np.full(n, 32, dtype=np.uint32)])
    for k in range(n):
        h ^= padded[k : k + len(codes)]
        h *= np.uint32(0x01000193)
        h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    return h >> np.uint32(32 - bits)
