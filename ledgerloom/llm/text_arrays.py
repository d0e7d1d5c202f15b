"""Words and shingles of many texts at once, as flat numpy arrays.

A batch of texts is one run of UTF-8 bytes plus the offset of each text. Words, their 64-bit
hashes and their shingles are found for the whole run by array operations, so Python's cost
is per batch, not per word. Texts are taken in slices of half a megabyte, which bounds memory;
a text longer than that makes up a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]  # A-Z count as a-z
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_tables: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64."""
    if len(_tables.get(int(base), ())) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base)
        factors[0] = 1
        _tables[int(base)] = np.multiply.accumulate(factors)
    return _tables[int(base)][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting: many times faster here than ``np.unique``."""
    ordered = np.sort(values)
    first = np.ones(len(ordered), dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of about SLICE_BYTES of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 offsets of the texts; null is empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(filled.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


SpanHasher = Callable[[np.ndarray, np.ndarray], np.ndarray]


def span_hasher(data: np.ndarray) -> SpanHasher:
    """A function from start and stop positions to 64-bit hashes of the bytes between them."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, n), out=sums[1:])
    level = powers(_INVERSE, n + 1)  # takes out how far into the data a run starts
    return lambda starts, stops: mix((sums[stops] - sums[starts]) * level[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (A-Z lower-cased), and the n + 1 offsets of the texts' words.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
    carriage return, within one text.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hasher(data)(starts, stops), np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, start and stop of every line; a text has one line more than line feeds."""
    breaks = np.flatnonzero(data == ord("\n"))
    rows = np.searchsorted(offsets, breaks, side="right") - 1
    both = np.concatenate([rows, np.arange(len(offsets) - 1)])
    starts, stops = np.concatenate([breaks + 1, offsets[:-1]]), np.concatenate([breaks, offsets[1:]])
    order = np.lexsort((starts, both))
    return both[order], starts[order], stops[np.lexsort((stops, both))]


def character_shingles(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int, hashes: SpanHasher | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` characters within the spans, and the spans' offsets in them.

    A shorter span, unless empty, has a single shingle: itself. ``hashes`` is the data's ``span_hasher``, if at hand.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    low, high = np.searchsorted(at, starts), np.searchsorted(at, stops)
    sizes = high - low
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(counts, out=offsets[1:])
    first = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], counts)
    edges = np.append(at, len(data))
    ends = np.minimum(edges[np.minimum(first + width, len(at))], np.repeat(stops, counts))
    return (hashes or span_hasher(data))(edges[first], ends), offsets


def shingle_hashes(items: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` items within a text, and the texts' offsets in them.

    A text with fewer items, but at least one, has a single shingle of all its items.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(per_text, out=out[1:])
    rows = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(out[-1]) - out[rows] + offsets[rows]
    padded = np.concatenate([items, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        part = padded[at + k]
        if k:
            part = np.where(k < counts[rows], part, np.uint64(0))
        total = total * _BASE + part
    return mix(total), out
