"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than ASCII white space (space, tab, line and
form feeds, carriage return). Texts are hashed together, never word by word in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the arrays below, however long one text is.
BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes between terms, which are runs of ASCII letters and digits and of all other characters beyond ASCII.
SIGNS = np.array([not (chr(b).isalnum() and b < 0x80 or b >= 0x80) for b in range(256)])
_VALUE = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, np.uint64)
_LOWER = _VALUE.copy()
_LOWER[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array without nulls, and where each text starts in them (one more entry: the end)."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def word_bounds(data: np.ndarray, at: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text. ``between`` marks the bytes outside words."""
    ink = ~between[data]
    opens, closes = ink.copy(), ink.copy()
    opens[1:] &= ~ink[:-1]
    closes[:-1] &= ~ink[1:]
    cuts = at[(at > 0) & (at < len(data))]
    opens[cuts] = ink[cuts]
    closes[cuts - 1] = ink[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of each span of bytes; spans are in order and don't overlap. ``lower`` reads A-Z as a-z."""
    values, out, i = _LOWER if lower else _VALUE, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        size = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_BASE, size), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[first:first + size]] * up[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * down[starts[i:j] - first]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text."""
    data, at = utf8(texts)
    starts, ends, words = word_bounds(data, at)
    return hash_spans(data, starts, ends, lower), words


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``hash_words`` for terms, which punctuation ends as well, with A-Z read as a-z."""
    data, at = utf8(texts)
    starts, ends, terms = word_bounds(data, at, SIGNS)
    return hash_spans(data, starts, ends), terms


def runs(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First entry of every run of ``n`` entries that lies within one text, and the number of runs before each text."""
    counts = np.maximum(np.diff(at) - n + 1, 0)
    before = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(before[-1]) + np.repeat(at[:-1] - before[:-1], counts), before


def ngrams(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` entries that lies within one text, and the number of runs before each text."""
    first, before = runs(at, n)
    out = np.full(len(first), n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[first + k]
    return mix(out), before


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[at[1:]] - total[at[:-1]]
