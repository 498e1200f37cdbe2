"""Words of whole texts as numpy arrays, computed for many texts at once.

The bytes of an Arrow string column are hashed in place with a polynomial rolling hash, so a text is
never turned into Python strings. Separators are ASCII, which makes byte positions safe in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(allowed: range | list[int]) -> np.ndarray:
    """A lookup table that is true for the bytes which belong to a word."""
    table = np.zeros(256, dtype=bool)
    table[list(allowed)] = True
    return table


# Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_class([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D])
# Digits, a-z (texts are lower-cased first) and every byte of a non-ASCII character.
ALNUM = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


class Words(NamedTuple):
    """Words of a chunk of texts, in text order."""

    row: np.ndarray  # text within the chunk
    start: np.ndarray  # first byte within ``data``
    end: np.ndarray  # byte after the last
    hash: np.ndarray  # uint64
    data: np.ndarray  # bytes of all texts of the chunk, lower-cased if asked
    offsets: np.ndarray  # first byte of each text, and the end
    bounds: np.ndarray  # first word of each text, and the end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(_STEP))


# Two tables a size; those of a very long text go when the next size comes.
@lru_cache(2)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    factor = pow(_STEP, -1, 1 << 64) if inverse else _STEP
    table = np.full(1 << bits, factor, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of ``data[start:end]`` for many spans at once; equal bytes give equal hashes anywhere."""
    bits = max(21, int(len(data)).bit_length())
    terms = _byte_values(lower)[data] * _powers(bits, False)[: len(data)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(bits, True)[start] + (end - start).astype(np.uint64))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of at most ``chunk_bytes`` (one text may be longer).

    Gives the index of the first text, the bytes of the run, and the offsets of its texts. Null is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true ``inside`` values, cut where a text begins."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | begins[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of one chunk."""
    start, end = find_spans(data, offsets, inside[data])
    row = np.searchsorted(offsets, start, side="right") - 1
    bounds = np.searchsorted(start, offsets, side="left")
    return Words(row, start, end, span_hashes(data, start, end, lower), data, offsets, bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; one value per possible start."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + hashes[k : k + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles; a shorter text is one shingle."""
    if not len(hashes):
        return np.zeros(0, dtype=np.uint64)
    if len(hashes) < size:
        return window_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    found = np.sort(window_hashes(hashes, size))
    keep = np.ones(len(found), dtype=bool)
    keep[1:] = found[1:] != found[:-1]
    return found[keep]
