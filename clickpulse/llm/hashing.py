"""Word and substring hashes of one text, computed with numpy in the tasks.

A text is a byte array. Prefix sums of a polynomial over 64-bit integers give
the hash of any substring in constant time; hashes depend on content only, so
they agree across tasks and machines.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random odd number per byte value, so that no two bytes are multiples of each other.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later texts."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 17), base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hashes of ``values[start:end]``, given the prefix sums of the values."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a maximal run of bytes other than ASCII white space."""
    word = np.zeros(len(raw) + 2, np.int8)
    word[1:-1] = ~IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(word))
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash per word, optionally with A-Z read as a-z."""
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return substring_hashes(prefix_sums((LOWER_BYTE_VALUES if lower else BYTE_VALUES)[raw]), starts, ends)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is one shingle, no words none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    size_here = min(size, len(words))
    starts = np.arange(len(words) - size_here + 1)
    return substring_hashes(prefix_sums(words), starts, starts + size_here) ^ np.uint64(size_here)
