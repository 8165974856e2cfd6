"""Hashed character n-grams of a text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE = 1 << 20
_STEP = np.uint32(0x9E3779B1)
_MIX = np.uint32(0x85EBCA6B)


def ngram_buckets(text: str | None, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers below 2**bits of every n-gram of the lower-cased text, slice by slice.

    The text is framed by one space on each side, so a word at either end looks like
    any other.  Slices overlap, so no n-gram is lost or repeated and memory stays
    bounded for texts of any length.  A null text has no n-grams.
    """
    if text is None:
        return
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for n in sizes:
        for start in range(0, max(len(codes) - n + 1, 0), SLICE):
            part = codes[start:start + SLICE + n - 1]
            h = part[:len(part) - n + 1].copy()
            for k in range(1, n):
                h *= _STEP
                h += part[k:len(part) - n + 1 + k]
            h ^= h >> np.uint32(15)
            h *= _MIX
            yield h >> np.uint32(32 - bits)
