"""Best-fit packing: whole documents in as few training sequences as possible.

Only a document longer than a sequence is cut, into pieces of a full sequence and one for the rest. Tasks first pack
their own documents by best fit in descending length, in groups of about ``GROUP_TOKENS`` tokens, and keep the
sequences that come out full. The pieces of all others are pooled. They are few where lengths vary, and all there are
where most documents take over half a sequence.

The pool is dealt into instances of about ``INSTANCE_PIECES`` pieces. Every instance is packed by a grouping genetic
algorithm (``bin_groups``) on several islands, each a population of its own in a row of its own. After each epoch the
fittest packing of an island migrates to the next one. An instance whose packing is proven best stops early. Only
lengths take part in this, never token ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.bin_groups import best_fit, evolve, least_sequences
from ledgerloom.llm.tables import saved
from ledgerloom.llm.token_ids import default_tokenizer, text_encoder
from ledgerloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
ID_BYTES = 4
GROUP_TOKENS = 2_000_000
FULL_WITHIN = 4  # a sequence with at most so many tokens of room counts as full
INSTANCE_PIECES = 1000
ISLANDS = 4
EPOCHS = 3
GENERATIONS = 12

_PIECES = pa.schema([
    ("key", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_SCHEMA = (
    "key long, doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
)
_ISLANDS = pa.schema([
    ("instance", pa.int64()), ("island", pa.int32()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
    ("population", pa.list_(pa.list_(pa.int32()))), ("spare", pa.int32()),
])
ISLANDS_SCHEMA = (
    "instance long, island int, keys array<long>, sizes array<int>, population array<array<int>>, spare int"
)


def offsets(sequences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each piece starts in its sequence, without gaps."""
    order = np.argsort(sequences, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.append(True, sequences[order][1:] != sequences[order][:-1])
    out = np.empty(len(sizes), dtype=np.int64)
    out[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return out


def _first_packing(documents: DataFrame, tokenizer: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """All pieces with their ids; those outside full sequences have no place yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, end_id)
        key = sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int, int | None, int, int, int, bytes]] = []

        def settle() -> pa.RecordBatch:
            nonlocal sequence
            sizes = np.array([x[4] for x in held])
            order = np.argsort(-sizes, kind="stable")
            sequences = np.empty(len(sizes), dtype=np.int64)
            sequences[order] = best_fit(sizes[order].tolist(), sequence_tokens)
            room = sequence_tokens - np.bincount(sequences, sizes)
            unplaced = room[sequences] > FULL_WITHIN
            columns = [pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), _PIECES, strict=False)]
            columns += [pa.array(sequences + sequence, mask=unplaced), pa.array(offsets(sequences, sizes), mask=unplaced)]
            sequence += len(room)
            held.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_PIECES)

        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encode(text.as_py())
                for piece, at in enumerate(range(0, len(ids), sequence_tokens * ID_BYTES)):
                    part = ids[at : at + sequence_tokens * ID_BYTES]
                    held.append((key, doc_id.as_py(), piece, at // ID_BYTES, len(part) // ID_BYTES, part))
                    key += 1
                    tokens += len(part) // ID_BYTES
                    if tokens >= GROUP_TOKENS:
                        yield settle()
                        tokens = 0
        if held:
            yield settle()

    return saved(documents.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA), "packing-pieces")


def _epoch(islands: DataFrame, sequence_tokens: int, epoch: int) -> DataFrame:
    """Evolve every island's population; ``spare`` is what its best packing takes beyond the proven least."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                population = [np.array(x, dtype=np.int32) for x in row["population"]]
                # Seeded by what it works on, so that a repeated task gives the same packing.
                rng = np.random.default_rng([epoch, row["island"], row["instance"]])
                population = evolve(sizes, sequence_tokens, population, GENERATIONS, rng)
                row["population"] = population
                row["spare"] = int(population[0].max()) + 1 - least_sequences(sizes, sequence_tokens)
                yield pa.RecordBatch.from_pylist([row], schema=_ISLANDS)

    return saved(islands.mapInArrow(step, ISLANDS_SCHEMA), "packing-islands")


def _migrated(islands: DataFrame) -> DataFrame:
    """Each island also gets the fittest packing of the one before it; the first gets the last one's."""
    ring = Window.partitionBy("instance").orderBy("island")
    elite = F.slice("population", 1, 1)
    guest = F.coalesce(F.lag(elite).over(ring), F.lead(elite, ISLANDS - 1).over(ring))
    return islands.withColumn("population", F.concat(guest, "population"))


def _places(islands: DataFrame) -> DataFrame:
    """The key, sequence and offset of every piece in the best packing of its instance."""
    schema = pa.schema([("key", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best = np.array(row["best"], dtype=np.int64)
                at = offsets(best, np.array(row["sizes"]))
                sequence = -1 - best - (row["instance"] << 32)  # below zero: apart from those of the first packing
                yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.int64()), pa.array(sequence), pa.array(at)], schema=schema)

    best = islands.groupBy("instance").agg(
        F.first("keys").alias("keys"), F.first("sizes").alias("sizes"),
        F.min_by(F.col("population")[0], F.struct("spare", "island")).alias("best"),
    )
    return best.mapInArrow(place, "key long, sequence_id long, offset long")


def pack_whole_documents(
    documents: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset`` of every piece.

    Takes ``doc_id`` and ``text`` and ignores other columns. ``ids`` are little-endian unsigned 32-bit integers; each
    document ends with ``end_id``. A null or empty text is a document of only that id. Rows that repeat a doc_id are
    documents of their own, and a null doc_id stays null. Sequences have any numbers. An empty table has no pieces.
    """
    pieces = _first_packing(documents, tokenizer, sequence_tokens, end_id)
    loose = pieces.where("sequence_id IS NULL").select("key", F.col("length").cast("int").alias("size"))
    instances = -(-loose.count() // INSTANCE_PIECES)
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    placed = pieces.where("sequence_id IS NOT NULL").select(columns)
    if not instances:
        return placed

    dealt = loose.groupBy(F.pmod(F.xxhash64("key"), F.lit(instances)).alias("instance")).agg(
        F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("pieces")
    )
    islands = dealt.select(
        "instance", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.key").alias("keys"), F.col("pieces.size").alias("sizes"),
        F.array().cast("array<array<int>>").alias("population"), F.lit(0).alias("spare"),
    ).repartition("instance", "island")
    islands = _epoch(islands, sequence_tokens, 0)
    for epoch in range(1, EPOCHS):
        solved = islands.groupBy("instance").agg(F.min("spare").alias("spare")).where("spare > 0").isEmpty()
        if solved:
            break
        islands = _epoch(_migrated(islands).repartition("instance", "island"), sequence_tokens, epoch)
    rest = pieces.where("sequence_id IS NULL").drop("sequence_id", "offset").join(_places(islands), "key")
    return placed.unionByName(rest.select(columns))


def run_best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_whole_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
