"""Which token pairs of two tokenizers belong together, by how many documents link them.

Two tokenizers cut the same bytes differently. A token of one and a token of the other are linked where they
share bytes. How many documents of the corpus link a pair tells a regular correspondence from an accident, and
lets embeddings or logits be carried from one vocabulary to the other.

The corpus is indexed by pair. Documents are numbered in blocks of up to 65,536. For every pair and block, bitmaps
hold the number of links in each document: bit k of the number lies in plane k. A bitmap is stored as its bits
or as the places of its set bits, whichever is shorter. The planes OR-merged give the pair's documents, which
are counted over all blocks. The postings then return every document's scores, a block at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import saved
from ledgerloom.llm.text_arrays import text_slices
from ledgerloom.llm.token_alignment import aligner
from ledgerloom.sources.tables import read_table

BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 2_000_000
BROADCAST_PAIRS = 1_000_000  # about 20 MB
ROWS_AT_ONCE = 5000

_INDEX = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()),
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("planes", pa.list_(pa.binary())),
])
INDEX_SCHEMA = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a int, b int, planes array<binary>"
)
_COUNTS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64())])
_SCORES = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64())])


def pack_bits(places: np.ndarray) -> bytes:
    """A bitmap of ascending places below 65,536: two bytes per place, or all bits up to the last place."""
    if len(places) * 2 <= (int(places[-1]) >> 3) + 1:
        return b"p" + places.astype("<u2").tobytes()
    bits = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
    bits[places] = 1
    return b"b" + np.packbits(bits).tobytes()


def unpack_bits(bitmap: bytes) -> np.ndarray:
    if bitmap[:1] == b"p":
        return np.frombuffer(bitmap, "<u2", offset=1).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1)))


def pack_counts(places: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """Counts of at least 1 as planes; None where no count has the plane's bit."""
    found = [places[counts >> k & 1 == 1] for k in range(int(counts.max()).bit_length())]
    return [pack_bits(p) if len(p) else None for p in found]


def unpack_counts(planes: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Places and their counts; a place occurs once for each plane that holds it."""
    parts = [(unpack_bits(p), 1 << k) for k, p in enumerate(planes) if p is not None]
    return np.concatenate([p for p, _ in parts]), np.repeat([n for _, n in parts], [len(p) for p, _ in parts])


def documents_in(planes: list[bytes | None]) -> int:
    """How many places any of the planes holds."""
    merged = np.zeros(BLOCK_DOCUMENTS, dtype=bool)
    parts = [unpack_bits(p) for p in planes if p is not None]
    if len(parts) == 1:
        return len(parts[0])
    for places in parts:
        merged[places] = True
    return int(np.count_nonzero(merged))


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
    )


def _postings(block: int, pairs: np.ndarray, places: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((places, pairs))
    pairs, places, counts = pairs[order], places[order], counts[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    stops = np.append(starts[1:], len(pairs))
    for i in range(0, len(starts), ROWS_AT_ONCE):
        some = slice(i, i + ROWS_AT_ONCE)
        planes = [pack_counts(places[x:y], counts[x:y]) for x, y in zip(starts[some], stops[some], strict=True)]
        ids = pairs[starts[some]]
        yield _rows(_INDEX, block=np.full(len(ids), block), a=ids >> 32, b=ids & 0xFFFFFFFF, planes=planes)


def index_pairs(documents: DataFrame, byte_level_path: str, sentencepiece_path: str) -> DataFrame:
    """The written index: a row for every document, and a row for every pair and block.

    Takes ``doc_id`` and ``text`` and ignores other columns. Document rows have ``block``, ``place``, ``doc_id``, the
    numbers of tokens, groups and links, and ``groups``: the ids between bytes where tokens of both tokenizers end,
    as ``a1,a2|b1;a3|b2,b3``. Posting rows have ``a``, ``b``, ``block`` and ``planes``; their ``place`` is null.
    Null and empty texts, and texts that either tokenizer doesn't give back, have no tokens. Rows that repeat
    a doc_id are documents of their own; a null doc_id stays null.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts = aligner(byte_level_path, sentencepiece_path)
        block = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # pairs, places, counts
        place = postings = 0
        for batch in batches:
            for part in text_slices(batch):
                if place + len(part) > BLOCK_DOCUMENTS or postings > BLOCK_POSTINGS:
                    if held:
                        yield from _postings(block, *map(np.concatenate, zip(*held, strict=True)))
                    held, place, postings, block = [], 0, 0, block + 1
                found = align_texts(part.column("text").to_pylist())
                yield _rows(
                    _INDEX, block=np.full(len(part), block), place=np.arange(place, place + len(part)),
                    doc_id=part.column("doc_id"), n_a=found.n_a, n_b=found.n_b,
                    n_groups=found.n_groups, n_links=found.n_links, groups=found.groups,
                )
                distinct, number = np.unique(found.link_pair, return_inverse=True)
                linked, counts = np.unique(number * len(part) + found.link_text, return_counts=True)
                if len(linked):
                    places = (linked % len(part) + place).astype(np.int32)
                    held.append((distinct[linked // len(part)], places, counts.astype(np.int32)))
                place += len(part)
                postings += len(linked)
        if held:
            yield from _postings(block, *map(np.concatenate, zip(*held, strict=True)))

    rows = documents.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)
    return saved(rows, "pair-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair with the number of its ``documents``, and whether no other pair of its ``a`` has more.

    There are as many rows as pairs that occur: the vocabularies bound them, not the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = [documents_in(planes) for planes in batch.column("planes").to_pylist()]
            yield _rows(_COUNTS, a=batch.column("a"), b=batch.column("b"), documents=documents)

    postings = index.where("a IS NOT NULL").select("a", "b", "planes")
    counts = postings.mapInArrow(count, "a int, b int, documents long").groupBy("a", "b").agg(
        F.sum("documents").alias("documents")
    )
    counts = saved(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    best = counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    return saved(best, "pair-scores")


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """For the documents with links: links to the best partner of their ``a``, and the summed counts of all links."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        sums = np.zeros((BLOCK_DOCUMENTS, 3), dtype=np.int64)  # links, links to the best partner, counts

        def settle() -> Iterator[pa.RecordBatch]:
            places = np.flatnonzero(sums[:, 0])
            if len(places):
                best, total = sums[places, 1], sums[places, 2]
                yield _rows(_SCORES, block=np.full(len(places), current), place=places, n_best=best, count_sum=total)
            sums[:] = 0

        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != current:
                    yield from settle()
                    current = row["block"]
                places, links = unpack_counts(row["planes"])
                np.add.at(sums, places, np.outer(links, [1, row["best"], row["documents"]]))
        yield from settle()

    # A small table of pairs goes to the postings; beside a large one they are shuffled.
    pairs = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    postings = index.where("a IS NOT NULL").select("block", "a", "b", "planes").join(pairs, ["a", "b"])
    blocks = postings.select("block", "planes", "documents", "best").repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(score, "block long, place int, n_best long, count_sum long")


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how a byte-level and a sentencepiece vocabulary align, scored against the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables_dir, "documents")
    index = index_pairs(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = index.where("a IS NULL").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    scores = document_scores(index, pair_counts(index))
    return aligned.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
