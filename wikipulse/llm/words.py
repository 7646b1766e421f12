"""Word boundaries and word hashes of whole Arrow text columns, computed in numpy.

Words are the runs between ASCII white space. A word's hash is a polynomial over its
bytes modulo 2**64, taken from one running sum over the text, so the cost is a few
vector operations per byte whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 256 << 10
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(7).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER = _BYTES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of consecutive texts. Word ``i`` is ``data[start[i]:end[i]]``; those of text
    ``d``, counted from ``first_text``, are ``offset[d]`` up to ``offset[d + 1]``."""

    first_text: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offset: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def ngram_hashes(word_hash: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` have none."""
    count = max(0, len(word_hash) - n + 1)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + word_hash[j:j + count]
    return mix(total)


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            row = np.full(n, factor, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and each text's offset in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of every text, some 256 KB of whole texts at a time.

    ``lower`` hashes A-Z as a-z; the bytes stay as they are."""
    if not len(texts):
        return
    data, offsets = _raw(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
        last = min(last, len(texts))
        yield _split(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower)
        first = last


def _split(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    power, inverse = _power_tables(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTES)[data] * power[:len(data)], out=running[1:])
    hashes = mix((running[end] - running[start]) * inverse[start])
    return Words(first, data, start, end, hashes, np.searchsorted(start, offsets))
