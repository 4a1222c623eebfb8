"""Polynomial hashes of byte strings, computed for whole buffers at once.

The hash of a string is the sum of (byte + 1) * BASE**position modulo 2**64.
With the sums over all prefixes of a buffer at hand, the hash of any span is a
subtraction and a multiplication. BASE is odd, so its powers can be inverted.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64."""
    out = np.full(size, base & MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def size_class(n: int) -> int:
    """The next power of two, so that few tables of powers are made."""
    return 1 << max(16, n.bit_length())


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of a buffer of bytes, the empty one first."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, size_class(len(data)))[:len(data)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``; equal strings hash alike wherever they stand."""
    inverse = powers(pow(BASE, -1, 1 << 64), size_class(len(prefixes)))
    return (prefixes[ends] - prefixes[starts]) * inverse[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
