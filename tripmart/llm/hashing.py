"""64-bit hashes of words and word sequences, computed over whole texts with NumPy.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  A word's hash is a polynomial in its bytes modulo 2**64,
read off running sums, then mixed.
"""

from __future__ import annotations

import numpy as np

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD += np.uint64(1)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """At least ``n`` successive powers of ``base``, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 14, 2 * len(have) if have is not None else 0), base, dtype=np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have


def _slices(data: bytes):
    """``data`` in pieces of about a megabyte that end between words."""
    start = 0
    while len(data) - start > _SLICE:
        stop = next((i for i in range(start + _SLICE, len(data)) if not _IN_WORD[data[i]]), len(data))
        yield data[start:stop]
        start = stop
    yield data[start:]


def words_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of ``text``; empty arrays for null."""
    data = (text or "").encode("utf-8", "replace")
    found, offset = [], 0
    for part in _slices(data):
        raw = np.frombuffer(part, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = _IN_WORD[raw]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_FOLD[raw] * _power(_BASE, len(raw))[:len(raw)], out=sums[1:])
        h = (sums[end] - sums[start]) * _power(_BASE_INVERSE, len(raw) + 1)[start]
        found.append((mix(h), start + offset, end + offset))
        offset += len(part)
    return tuple(np.concatenate(x) for x in zip(*found))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` successive words, in order; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    if size > 8:
        sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * _power(_BASE, len(words))[:len(words)], out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * _power(_BASE_INVERSE, n)[:n])
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word runs.

    A text with fewer words has one, of its whole word sequence; a text
    without words has none.
    """
    words = words_of(text)[0]
    if not len(words):
        return words
    return np.unique(windows(words, min(size, len(words))) + np.uint64(min(size, len(words))))
