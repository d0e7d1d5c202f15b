"""Documents that share most of their word five-grams, by an n-gram Jaccard self-join.

1. Texts with the same words fall into one class by a 128-bit digest, so copies cost one row.
2. Each class gets a MinHash signature. An LSH forest brings classes together that share a part
   of it, at the longest prefix that meets the target recall (see ``forest``).
3. Classes that share a prefix and whose signatures look similar enough form candidate groups.
4. Within a group, the exact Jaccard similarity of every two classes decides. A large group is
   compared block by block in separate tasks, which return link counts, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected
from ledgerloom.llm.forest import LABEL_VALUE, fixed_binary, look_alikes, match_depth
from ledgerloom.llm.group_links import compare_groups
from ledgerloom.llm.minhash import signatures
from ledgerloom.llm.tables import frugal, saved
from ledgerloom.llm.text_arrays import mix, shingle_hashes, text_slices, utf8, word_hashes
from ledgerloom.sources.tables import read_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
TREES = 12
LABEL_DEPTH = 8
TARGET_RECALL = 0.9995
BLOCK_CLASSES = 256
# An estimate from n minima of a similarity s has the deviation sqrt(s * (1 - s) / n).
CANDIDATE_SIMILARITY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / (TREES * LABEL_DEPTH)) ** 0.5


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(*utf8(batch.column("text"))), NGRAM_WORDS)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document with words: a digest of its shingles in two halves, and its signature."""
    names = ["doc_id", "key_a", "key_b", "signature"]
    for batch in batches:
        for part in text_slices(batch):
            shingles, offsets = _shingles(part)
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                continue
            keys = [np.add.reduceat(x, offsets[filled]).view(np.int64) for x in (shingles, mix(~shingles))]
            minima = signatures(shingles, offsets, TREES * LABEL_DEPTH)[filled] >> np.uint32(16)
            ids = part.column("doc_id").take(pa.array(filled))
            columns = [ids, *map(pa.array, keys), fixed_binary(minima.astype(LABEL_VALUE))]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            shingles, offsets = _shingles(part)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            columns = [part.column(k) for k in ("root", "id", "copies", "blocks")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets)], names=["root", "id", "copies", "blocks", "shingles"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``group_id`` and ``n_links`` of every row with a doc_id.

    ``group_id`` is the smallest doc_id among the documents connected by links, and ``n_links``
    counts the documents whose word five-grams have a Jaccard similarity of at least 0.8 with
    this one's; case A-Z doesn't count. A text under five words is one gram. A null, empty or
    blank text has no grams and stays alone. Rows with a null doc_id are left out. Rows that
    repeat a doc_id count as copies of each other when their texts agree.
    """
    known = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    schema = "doc_id long, key_a long, key_b long, signature binary"
    prints = saved(known.mapInArrow(frugal(_fingerprints), schema), "fingerprints")
    classes = saved(
        prints.groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("signature").alias("signature")
        ),
        "classes",
    )
    depth = match_depth(TREES, LABEL_DEPTH, SIMILARITY, TARGET_RECALL)
    alike = look_alikes(classes.select("id", "signature"), TREES, LABEL_DEPTH, depth, CANDIDATE_SIMILARITY)
    groups = saved(connected(alike), "groups")

    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    members = groups.join(blocks, "root").join(classes.select("id", "copies"), "id")
    texts = members.join(known.withColumnRenamed("doc_id", "id"), "id").select("root", "id", "copies", "blocks", "text")
    sets = texts.mapInArrow(frugal(_shingle_sets), "root long, id long, copies long, blocks int, shingles binary")
    compared = saved(compare_groups(sets.dropDuplicates(["id"]), SIMILARITY), "links")
    found = connected(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))

    by_class = classes.drop("signature").join(found.join(links, "id"), "id", "left").select(
        "key_a", "key_b", F.coalesce("root", "id").alias("group_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    grouped = prints.drop("signature").join(by_class, ["key_a", "key_b"]).select("doc_id", "group_id", "n_links")
    blank = known.filter(~F.coalesce("text", F.lit("")).rlike("[^ \\t-\\r]"))
    return grouped.union(blank.select("doc_id", "doc_id", F.lit(0).cast("long")))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id."""
    extra = near_duplicates(documents).filter("doc_id != group_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group and link count of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
