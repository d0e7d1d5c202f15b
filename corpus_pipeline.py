"""From raw documents to packed training sequences.

Each stage takes (spark, documents, tables folder) and works on all that the one before it kept.
Every stage's result is written before the next begins, so that a lost executor costs a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import drop_contaminated
from ledgerloom.llm.fuzzy_lines import clean_repeated_lines
from ledgerloom.llm.near_duplicates import keep_one_per_group
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import clean_documents
from ledgerloom.llm.tables import saved
from ledgerloom.llm.token_ids import default_tokenizer
from ledgerloom.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menus and notices, and documents that are mostly that."""
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat, or nearly repeat, an earlier line of the corpus."""
    return clean_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens into training sequences: each piece's place, ids and checksum."""
    return pack_documents(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_duplicate_documents", near_duplicate_documents),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
