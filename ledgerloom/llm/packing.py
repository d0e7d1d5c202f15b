"""Cost-balanced packing of whole documents into training sequences of bounded length.

Attention makes a long document dearer than many short ones with as many tokens: a piece of n
tokens costs about ``n + n * n / QUADRATIC_SCALE``. Documents are placed in descending length,
each into the sequence with the lowest cost so far that still has room for it, so sequences
come out with like totals of cost as well as of tokens.

Documents over a sequence's length first fill whole sequences. What remains of each document is
packed within groups of about ``GROUP_TOKENS`` tokens, which a task forms from its own rows as
they stream by: nothing is shuffled, and memory depends on the group, not on the partition. A
group opens just the sequences its tokens fill. The last of them are shorter, with lengths that
are powers of two, which need no padding. A document that fits nowhere whole is cut over the
sequences with the most room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import frugal
from ledgerloom.llm.token_ids import END_ID, TextEncoder, default_tokenizer
from ledgerloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 2_000_000
QUADRATIC_SCALE = 4096
ID_BYTES = 4

PIECES = pa.schema([
    ("doc_id", pa.int64()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("ids", pa.binary()),
])


def capacities(tokens: int, sequence_tokens: int) -> list[int]:
    """Lengths of the sequences that hold exactly ``tokens``: full ones, then powers of two."""
    whole, rest = divmod(tokens, sequence_tokens)
    return [sequence_tokens] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def balance(lengths: list[int], sequence_tokens: int) -> list[tuple[int, int, int, int]]:
    """Place documents of these lengths; returns (document, start, length, sequence) per piece."""
    room = np.array(capacities(sum(lengths), sequence_tokens), dtype=np.int64)
    costs = np.zeros(len(room))
    pieces = []
    order = [(-n, i) for i, n in enumerate(lengths)]
    heapq.heapify(order)
    left = dict(enumerate(lengths))
    while order:
        n, document = -order[0][0], order[0][1]
        heapq.heappop(order)
        fits = room >= n
        if fits.any():
            sequence, take = int(np.argmin(np.where(fits, costs, np.inf))), n
        else:
            sequence = int(np.argmax(room))
            take = int(room[sequence])
        pieces.append((document, lengths[document] - left[document], take, sequence))
        room[sequence] -= take
        costs[sequence] += take + take * take / QUADRATIC_SCALE
        left[document] -= take
        if left[document]:
            heapq.heappush(order, (-left[document], document))
    return pieces


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of documents, each with its place in a sequence and its token ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty text is a document
    of only the end id. Rows that repeat a doc_id are packed as documents of their own. ``ids``
    holds the piece's ids as little-endian unsigned 32-bit integers. An empty table gives no
    pieces. A row with a null doc_id keeps its null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for the task, as remembered words would fill workers that wait for other steps.
        encode = TextEncoder(tokenizer, end_id)
        next_sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        ready: list[tuple] = []

        def settle() -> None:
            nonlocal next_sequence
            filled: dict[int, int] = {}
            for i, start, take, sequence in balance([len(x[3]) // ID_BYTES for x in waiting], sequence_tokens):
                doc_id, before, tokens, ids = waiting[i]
                at = filled.get(sequence, 0)
                filled[sequence] = at + take
                part = ids[start * ID_BYTES : (start + take) * ID_BYTES]
                ready.append((doc_id, before + start, take, tokens, next_sequence + sequence, at, part))
            next_sequence += len(filled)
            waiting.clear()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, f.type) for x, f in zip(zip(*ready, strict=True), PIECES, strict=True)]
            ready.clear()
            return pa.RecordBatch.from_arrays(columns, schema=PIECES)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encode(text.as_py())
                tokens = len(ids) // ID_BYTES
                whole = tokens // sequence_tokens * sequence_tokens
                for start in range(0, whole, sequence_tokens):
                    part = ids[start * ID_BYTES : (start + sequence_tokens) * ID_BYTES]
                    ready.append((doc_id.as_py(), start, sequence_tokens, tokens, next_sequence, 0, part))
                    next_sequence += 1
                if tokens > whole:
                    waiting.append((doc_id.as_py(), whole, tokens, ids[whole * ID_BYTES :]))
                    held += tokens - whole
                if held >= GROUP_TOKENS:
                    settle()
                    held = 0
                if len(ready) >= 2000:
                    yield flush()
        settle()
        if ready:
            yield flush()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(frugal(pack), schema)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
