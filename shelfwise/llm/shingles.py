"""Hashed word shingles of a text, computed with whole-array arithmetic.

Words are runs of bytes other than space and the ASCII controls tab to carriage
return, compared without the case of A-Z.  A set holds one 64-bit hash for each
distinct run of five words; a text with fewer words has one for all of them.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
_SLICE = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit integers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


# One value per byte: 0 for white space, and the same for both cases of a letter.
_CODES = constants(256, 11)
_CODES[65:91] = _CODES[97:123]
_CODES[_SPACE] = 0
_STEPS = constants(WORDS, 23)
_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        full = np.full(size, _BASE, dtype=np.uint64)
        full[0] = 1
        _powers = np.multiply.accumulate(full)
        full[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(full)


def word_hashes(raw: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order; memory beside the text is bounded by a slice."""
    text = np.frombuffer(raw, dtype=np.uint8)
    gap = _SPACE[text]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    out, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _SLICE)))
        begin, end = starts[first], starts[last] if last < len(starts) else len(text)
        _grow(end - begin)
        at = starts[first:last] - begin
        sums = np.add.reduceat(_CODES[text[begin:end]] * _powers[:end - begin], at)
        out[first:last] = sums * _inverses[at]
        first = last
    return mixed(out)


def shingle_set(raw: bytes | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a UTF-8 text; empty without words."""
    words = word_hashes(raw) if raw else np.empty(0, dtype=np.uint64)
    width = min(WORDS, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + len(total)] * _STEPS[k]
    return np.unique(mixed(total))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets without repeats share."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))
