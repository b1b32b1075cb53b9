"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
# With so much text at a time, all arrays fit into a processor's cache.
SLICE_BYTES = 1 << 17

# Blanks separate words and count nothing; ASCII letters count as lower case.
_VALUES = np.array([0 if b == 32 or 9 <= b <= 13 else b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, from its zeroth on, in 64 bits."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))[:n]


_POWERS, _INVERSE = _powers(_BASE, 2 * SLICE_BYTES), _powers(pow(_BASE, -1, 1 << 64), 2 * SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts in a row, and where each text's words start.

    A hash is the sum of the word's bytes times the powers of a base. The powers run on through
    all texts; dividing by that of a word's start makes equal words equal wherever they stand.
    """
    values = _VALUES[text]
    visible = values > 0
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    begins[starts[:-1][starts[:-1] < len(text)]] = visible[starts[:-1][starts[:-1] < len(text)]]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    powers, inverse = _POWERS, _INVERSE
    if len(text) > len(powers):
        powers, inverse = _powers(_BASE, len(text)), _powers(pow(_BASE, -1, 1 << 64), len(text))
    sums = np.add.reduceat(values * powers[:len(text)], at)
    return mix(sums * inverse[at] * np.uint64(_BASE)), np.searchsorted(at, starts)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the few hundred of a text much faster than np.unique."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def shingle_sets(text: np.ndarray, starts: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes. A text of fewer words is one shingle;
    one without words has none."""
    words, first = word_hashes(text, starts)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        joined += words[k:k + len(joined)] * _POWERS[k + 1]
    joined = mix(joined)
    out = []
    for lo, hi in zip(first.tolist(), first[1:].tolist()):
        if hi - lo >= size:
            out.append(_distinct(joined[lo:hi - size + 1]))
        else:
            out.append(mix((words[lo:hi] * _POWERS[1:hi - lo + 1]).sum(keepdims=True) + np.uint64(hi - lo))[:hi - lo])
    return out
