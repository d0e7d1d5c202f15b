"""Find passages of benchmark items in training documents, also where a few characters differ.

By the q-gram lemma, a passage of w characters with at most e edits keeps at least
w + 1 - q * (e + 1) of its character q-grams, all within e diagonals of each other. So:

1. Every text position is looked up in the q-grams of the items. Only stretches with enough
   known q-grams go on.
2. There, shared q-grams are counted by item in overlapping bands of diagonals. Regions that
   reach the lemma's count are candidates.
3. An alignment within the band decides: for each number of edits it follows the longest
   stretch of the item that the text holds, until one is as long as a passage.

Items are held in memory in blocks of a bounded number of characters; the documents are read
once for each block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import frugal
from ledgerloom.llm.text_arrays import SPACES, mix, powers, text_slices, utf8
from ledgerloom.sources.tables import read_table

GRAM = 10
PASSAGE_CHARS = 80
SHORT_ITEM_CHARS = 30  # a shorter item must occur whole and without edits
EDITS = 5  # in a whole passage; fewer, in proportion, where an item is shorter
BLOCK_CHARS = 4_000_000

_BASE, _INVERSE = np.uint64(0xD1342543DE82EF95), np.uint64(pow(0xD1342543DE82EF95, -1, 2**64))
_FILTER_BITS = 22
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[SPACES] = ord(" ")
_FOLDED[ord("A") : ord("Z") + 1] += 32
_GAP = np.uint32(0xFFFFFFFF)  # between items; equal to no character


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One number per character of all texts, and the texts' offsets; A-Z and white space folded."""
    data, offsets = utf8(column)
    data = _FOLDED[data]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[at].astype(np.uint32)
    long = np.flatnonzero(codes >= 0xC0)
    stops = np.append(at, len(data))[long + 1]
    for k in (1, 2, 3):
        more = at[long] + k < stops
        codes[long[more]] |= data[at[long[more]] + k].astype(np.uint32) << np.uint32(8 * k)
    return codes, np.searchsorted(at, offsets)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the GRAM characters from each position on."""
    n = len(codes)
    if n < GRAM:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    return mix((sums[GRAM:] - sums[:-GRAM]) * powers(_INVERSE, n)[: n - GRAM + 1])


def budgets(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage length, edits and shared q-grams that items of these lengths ask for."""
    passage = np.minimum(lengths, PASSAGE_CHARS)
    edits = np.where(lengths < SHORT_ITEM_CHARS, 0, passage * EDITS // PASSAGE_CHARS)
    return passage, edits, passage + 1 - GRAM * (edits + 1)


@dataclass
class ItemIndex:
    """Where each q-gram occurs in a block of items."""

    item_ids: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        texts = [characters(pa.array([text], pa.string()))[0] for _, text in items]
        lengths = np.array([len(x) for x in texts])
        starts = np.cumsum(lengths + 1) - lengths - 1
        codes = np.concatenate([np.append(x, _GAP) for x in texts])
        places = np.concatenate([np.arange(a, a + n - GRAM + 1) for a, n in zip(starts, lengths, strict=True)])
        grams = gram_hashes(codes)[places]
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array([i for i, _ in items]), codes, starts, lengths, grams[order], places[order], present)


def _dense(known: np.ndarray, need: int, width: int) -> np.ndarray:
    """Positions that lie in some stretch of ``width`` with at least ``need`` known q-grams."""
    sums = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
    stops = np.minimum(np.arange(len(known)) + width, len(known))
    full = np.flatnonzero(sums[stops] - sums[:-1] >= need)
    marks = np.zeros(len(known) + 1, dtype=np.int32)
    np.add.at(marks, full, 1)
    np.subtract.at(marks, stops[full], 1)
    return np.flatnonzero((np.cumsum(marks[:-1]) > 0) & known)


def align(text: np.ndarray, item: np.ndarray, diagonal: int, width: int, passage: int, edits: int) -> tuple[int, int] | None:
    """Edits in the first stretch of ``passage`` item characters that the text holds, and its end in the text.

    Item position i may meet the text positions from ``i + diagonal`` on, ``width`` of them. None if
    every such stretch takes more than ``edits`` edits.
    """
    padded = np.concatenate([np.full(width, _GAP - 1), text, np.full(len(item) + width, _GAP - 1)])
    longest = np.zeros((edits + 1, width + 1), dtype=np.int64)  # by edits and diagonal
    for i in range(max(0, -diagonal - width), min(len(item), len(text) - diagonal)):
        at = i + diagonal
        row = np.where(padded[at + width : at + 2 * width] == item[i], longest[:, :-1] + 1, 0)
        np.maximum(row[1:], np.maximum(longest[:-1, :-1], longest[:-1, 1:]) + 1, out=row[1:])  # another character, or none
        for k in range(1, edits + 1):
            np.maximum(row[k, 1:], row[k - 1, :-1], out=row[k, 1:])  # a text character that the item lacks
        if row[-1].max() >= passage:
            k, top = np.argwhere(row >= passage)[0].tolist()
            return k, min(at + top + 1, len(text))
        longest[:, :-1] = row
    return None


def find_passages(column: pa.Array, index: ItemIndex) -> list[tuple[int, int, int, int]]:
    """Text number, item number, edits and end of each item passage in the texts."""
    codes, offsets = characters(column)
    grams = gram_hashes(codes)
    passages, edits, needs = budgets(index.lengths)
    near = _dense(index.present[grams >> np.uint64(64 - _FILTER_BITS)], int(needs.min()), PASSAGE_CHARS + EDITS)
    low, high = (np.searchsorted(index.grams, grams[near], side=side) for side in ("left", "right"))
    counts = high - low
    at = np.repeat(near, counts)
    place = index.places[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]
    rows = np.searchsorted(offsets, at, side="right") - 1
    inside = at + GRAM <= offsets[rows + 1]
    at, place, rows = at[inside], place[inside], rows[inside]
    items = np.searchsorted(index.starts, place, side="right") - 1
    diagonals = (at - offsets[rows]) - (place - index.starts[items])

    step = EDITS + 1
    bands = np.concatenate([diagonals // step, diagonals // step - 1])  # bands of 2 * step overlap by half
    hits = np.unique(np.stack([np.tile(rows, 2), np.tile(items, 2), bands, np.tile(at, 2)]), axis=1)
    need = needs[hits[1]]
    later = np.minimum(np.arange(hits.shape[1]) + need - 1, hits.shape[1] - 1)
    enough = (np.arange(hits.shape[1]) + need <= hits.shape[1]) & (hits[:3] == hits[:3, later]).all(axis=0)
    enough &= hits[3, later] - hits[3] <= PASSAGE_CHARS + EDITS - GRAM
    bands, counts = np.unique(hits[:3, enough], axis=1, return_counts=True)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for row, item, band in bands[:, np.argsort(-counts, kind="stable")].T.tolist():
        if (row, item) in found:
            continue
        text = codes[offsets[row] : offsets[row + 1]]
        own = index.codes[index.starts[item] : index.starts[item] + index.lengths[item]]
        if passage := align(text, own, band * step, 2 * step, int(passages[item]), int(edits[item])):
            found[row, item] = passage
    return [(row, item, *passage) for (row, item), passage in sorted(found.items())]


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items, each over about BLOCK_CHARS characters."""
    items = benchmark.select("item_id", "text").filter(F.length("text") >= GRAM).filter("item_id IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()
        if rows:
            yield ItemIndex.build(sorted(map(tuple, rows)))


PASSAGES = "doc_id long, item_id long, edits int, text_end long"


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, and a passage's edits and its end in the text, in characters.

    A document matches an item when it holds 80 characters of it, or the whole of a shorter item,
    with at most one edit in 16 characters. Items under 30 characters must occur without edits. Case
    A-Z and kinds of white space don't count. Null texts match nothing, nor do items under 10
    characters, which are single words that any text may hold. Repeated rows each give their matches.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], PASSAGES)
    for index in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    if passages := find_passages(part.column("text"), shared.value):
                        rows, items, scores, ends = (np.array(x) for x in zip(*passages, strict=True))
                        columns = [part.column("doc_id").take(pa.array(rows)), pa.array(shared.value.item_ids[items])]
                        columns += [pa.array(scores, pa.int32()), pa.array(ends, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "edits", "text_end"])

        found = found.union(documents.select("doc_id", "text").mapInArrow(frugal(scan), PASSAGES))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item, unchanged."""
    for index in item_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    keep = np.ones(len(part), dtype=bool)
                    keep[[row for row, *_ in find_passages(part.column("text"), shared.value)]] = False
                    yield part.filter(pa.array(keep))

        documents = documents.mapInArrow(frugal(clean), documents.schema)
    return documents


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item of which a document holds a passage."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
