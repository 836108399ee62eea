"""Vectorised 64-bit hashes of words, lines and word windows in UTF-8 text.

A span's hash is a polynomial over a random value per byte.  With an odd base,
powers have inverses modulo 2**64, so one running sum over the text gives the
hash of every span without a loop in Python.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = np.asarray(x).astype(np.uint64) + BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257))
LOWERED_BYTE_VALUES = BYTE_VALUES.copy()
LOWERED_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); kept for the longest text seen."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def as_bytes(text) -> np.ndarray:
    """UTF-8 bytes of a string, bytes-like value or None."""
    if text is None:
        return np.empty(0, np.uint8)
    return np.frombuffer(text.encode("utf-8", "replace") if isinstance(text, str) else text, np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of words: runs without space, tab or line breaks."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[0::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash per span; equal for equal bytes wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes, in order."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * BASE + words[k:k + n]
    return mix(out)


def shingles(text, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words, A-Z read as
    a-z.  A text with fewer words counts as one run; without words, none."""
    data = as_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = span_hashes(data, starts, ends, LOWERED_BYTE_VALUES)
    return np.unique(window_hashes(words, min(width, len(words))))
