"""Token sequences as length-delimited binary records with a separate offset index.

A shard file is a run of frames: the payload's length (8 bytes), the length's masked CRC-32
(4), the payload, and the payload's masked CRC-32 (4), all little-endian. The mask rotates the
checksum by 15 bits and adds a constant, so that a checksum stored inside a payload can't pass
for the frame's own. A payload is the document's id (8 bytes, signed), the bytes per token id
(1; 128 more for a document without an id) and the ids. Files are appended to in one pass and can be read from any frame on.

The index is a Parquet table beside the shards with each record's shard, offset, length,
document id and token count. A trainer shuffles index rows and seeks to the frames; nothing
else needs the index, so it can be rebuilt from the shards.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.token_ids import END_ID, default_tokenizer, text_encoder
from ledgerloom.session import hadoop_path, shared_dir
from ledgerloom.sources.tables import read_table

CRC_MASK = 0xA282EAD8
FRAME_HEAD = struct.Struct("<QI")
PAYLOAD_HEAD = struct.Struct("<qB")
NO_ID = 128
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}  # where Arrow has another name for the same storage
BLOCK_BYTES = 8 << 20
READ_TASKS_PER_CORE = 16
ROWS_AT_ONCE = 500

INDEX_SCHEMA = "shard int, file string, offset long, length long, doc_id long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + CRC_MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked_crc(size)) + payload + struct.pack("<I", masked_crc(payload))


def read_frame(source) -> bytes | None:
    """The next payload of an open file, or None at its end; damage raises an error."""
    head = source.read(FRAME_HEAD.size)
    if not head:
        return None
    if len(head) < FRAME_HEAD.size or masked_crc(head[:8]) != FRAME_HEAD.unpack(head)[1]:
        raise ValueError("a record's length is damaged")
    payload = source.read(FRAME_HEAD.unpack(head)[0])
    if source.read(4) != struct.pack("<I", masked_crc(payload)):
        raise ValueError("a record's payload is damaged")
    return payload


def payload(doc_id: int | None, ids: bytes) -> bytes:
    """Ids as 16-bit integers where all of them fit, which halves most files."""
    wide = np.frombuffer(ids, "<u4")
    narrow = not len(wide) or wide.max() < 1 << 16
    head = PAYLOAD_HEAD.pack(doc_id or 0, (2 if narrow else 4) | (NO_ID if doc_id is None else 0))
    return head + (wide.astype("<u2").tobytes() if narrow else ids)


def parse_payload(data: bytes) -> tuple[int | None, bytes]:
    doc_id, width = PAYLOAD_HEAD.unpack_from(data)
    ids = np.frombuffer(data, f"<u{width & ~NO_ID}", offset=PAYLOAD_HEAD.size).astype("<u4")
    return None if width & NO_ID else doc_id, ids.tobytes()


def arrow_address(spark: SparkSession, path: str) -> str:
    """The folder that Spark means by ``path``, as Arrow's file systems name it."""
    fs, folder = hadoop_path(spark, path)
    scheme, _, rest = fs.makeQualified(folder).toString().partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest.removeprefix('//')}"


def write_token_records(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write every document's token ids to ``path`` in ascending doc_id order.

    ``path`` is a new folder on storage that all executors share; it gets ``shards`` and
    ``index``. A task writes its shard under a name of its own attempt and renames it when
    whole, so a lost executor's half-written file is never read. Null texts give only the end
    id; null doc_ids come first; rows that repeat a doc_id each get a record.
    """
    address = arrow_address(documents.sparkSession, path)
    store, base = FileSystem.from_uri(address)
    store.create_dir(f"{base}/shards", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        fs, folder = FileSystem.from_uri(f"{address}/shards")
        name = f"{task.partitionId():06d}.records"
        temporary = f"{folder}/_{name}-{task.taskAttemptId()}"
        encode = text_encoder(tokenizer, end_id)
        index, offset = [], 0
        with fs.open_output_stream(temporary) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                    ids = encode(text.as_py())
                    framed = frame(payload(doc_id.as_py(), ids))
                    out.write(framed)
                    index.append((task.partitionId(), name, offset, len(framed), doc_id.as_py(), len(ids) // 4))
                    offset += len(framed)
                    if len(index) >= ROWS_AT_ONCE:
                        yield _batch(index, _INDEX)
        fs.move(temporary, f"{folder}/{name}")
        if index:
            yield _batch(index, _INDEX)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    rows = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, INDEX_SCHEMA)
    rows.write.parquet(f"{path}/index")


_INDEX = pa.schema([
    ("shard", pa.int32()), ("file", pa.string()), ("offset", pa.int64()),
    ("length", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
])
_RECORDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)]
    rows.clear()
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _blocks(index: DataFrame) -> DataFrame:
    """Stretches of about BLOCK_BYTES of each shard, with the tokens that lie before them."""
    block = F.floor(F.col("offset") / BLOCK_BYTES)
    blocks = index.groupBy("shard", "file", block.alias("block")).agg(
        F.min("offset").alias("offset"), F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    # One row per shard: a running sum over few rows.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("all"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before_shard"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("before_shard")
    return blocks.join(shards, "shard").select("file", "offset", "records", before.alias("start"))


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with the count of tokens before it and its ids, checked against its checksums.

    The index cuts shards into blocks, so that one large shard is read by many tasks.
    """
    blocks = _blocks(spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index"))
    address = arrow_address(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(f"{address}/shards")
        rows: list[tuple] = []
        for batch in batches:
            for block in batch.to_pylist():
                start = block["start"]
                with fs.open_input_file(f"{folder}/{block['file']}") as file:
                    file.seek(block["offset"])
                    for _ in range(block["records"]):
                        data = read_frame(file)
                        if data is None:
                            raise ValueError(f"{block['file']} ends before its index does")
                        doc_id, ids = parse_payload(data)
                        rows.append((doc_id, start, len(ids) // 4, ids))
                        start += len(ids) // 4
                        if len(rows) >= ROWS_AT_ONCE:
                            yield _batch(rows, _RECORDS)
        if rows:
            yield _batch(rows, _RECORDS)

    # A task reads many blocks where there are more of them than the cluster's cores soon get through.
    most = spark.sparkContext.defaultParallelism * READ_TASKS_PER_CORE
    spread = blocks.repartition(min(max(1, blocks.count()), most))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as records, read them back and give each one's place and checksum."""
    path = shared_dir(spark, "token-records")
    write_token_records(read_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return record_digests(read_token_records(spark, path))


def record_digests(records: DataFrame) -> DataFrame:
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
