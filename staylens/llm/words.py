"""Hashes of the words of many texts at once.

The texts of an Arrow batch lie one after another in a single byte buffer. Word
boundaries and 64-bit word hashes are computed on that buffer with array operations, so
the cost per byte is a few nanoseconds and no Python object is made per word. A word is
a run of bytes outside a set of ASCII separators, which is the same as a run of characters
because UTF-8 never uses ASCII bytes inside other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken together until they reach this many bytes, which bounds the arrays below.
CHUNK_BYTES = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Every ASCII character but digits and lower-case letters, applied after lower-casing.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A) for b in range(256)])

# Lower-cases A to Z and leaves all other bytes alone.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, name: str, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= CHUNK_BYTES + 1:
            _powers[name] = table
    return table


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the number of the first text, the bytes of the run, and the offsets of its texts
    with the end of the last one. A null counts as an empty text. A text above the limit is
    a run of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool = True) -> Words:
    """Hash the words of a run of texts as ``chunks`` yields it."""
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = _power_table(_BASE, "powers", len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * _power_table(_INVERSE, "inverses", len(data) + 1)[begins]
    return Words(mix(hashes), np.searchsorted(begins, offsets))


def ngrams(words: Words, n: int) -> Words:
    """Hashes of ``n`` consecutive words; a text of fewer words, but not none, has one of them all."""
    counts = np.diff(words.first)
    short = (counts > 0) & (counts < n)
    total = len(words.hashes)
    grams = np.zeros(total, dtype=np.uint64)
    factors = _power_table(_BASE, "powers", n)
    for j in range(min(n, total)):
        grams[:total - j] += words.hashes[j:] * factors[j]
    keep = np.arange(total) < np.repeat(words.first[1:] - n + 1, counts)
    for i in np.flatnonzero(short):
        begin, end = words.first[i], words.first[i + 1]
        own = words.hashes[begin:end] * _power_table(_BASE, "powers", end - begin)[:end - begin]
        grams[begin] = own.sum(dtype=np.uint64)
        keep[begin] = True
    made = np.where(short, 1, np.maximum(counts - n + 1, 0))
    return Words(mix(grams[keep]), np.concatenate([[0], np.cumsum(made)]))
