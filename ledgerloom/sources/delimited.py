"""Delimited text readers: bank CSV, typed power CSV, and repository TSV.

Files are read by Spark's CSV source with every column as text, then typed
with ``try_cast`` behind strict patterns, so a bad value becomes null while its
row is kept. For free text ``multiLine`` is on so quoted fields may hold line breaks; it makes
each file one task, and parallelism comes from the number of files.

Spark takes the columns of all files in the order of the first one's header. Files are
therefore grouped by header line first, and each group is read by its own names.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.functions.text import DECIMAL_NUMBER, SIGNED_INTEGER
from ledgerloom.functions.topics import topics_from_text
from ledgerloom.schemas import (
    BANK_COLUMNS,
    BANK_DOUBLE_COLUMNS,
    BANK_INTEGER_COLUMNS,
    POWER_SCHEMA,
    REPO_COLUMNS,
    REPO_SCHEMA,
)
from ledgerloom.session import hadoop_path

# Names a leading row-index column may carry after a round trip through a data frame library.
INDEX_COLUMN_NAMES = {"", "_c0", "Unnamed: 0", "index"}


HEADER_BYTES = 16 << 10  # read at a time
FILES_AT_ONCE = 64


def map_files(read, files: list[str]) -> list:
    """``read(file)`` for each file, many at a time: opening a file is waiting, not work."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        return list(pool.map(read, files))


def _header_line(spark: SparkSession, file: str) -> bytes:
    fs, path = hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        text = b""
        while not text.count(b"\n") and (block := bytes(stream.readNBytes(HEADER_BYTES))):
            text = (text + block).removeprefix(b"\xef\xbb\xbf").lstrip(b"\r\n")
    finally:
        stream.close()
    return text.partition(b"\n")[0].rstrip(b"\r")


def files_by_header(spark: SparkSession, path) -> list[list[str]]:
    """The files under ``path`` in groups with the same header line; files without one are left out."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    groups = defaultdict(list)
    for file, header in zip(files, map_files(lambda f: _header_line(spark, f), files)):
        if header:
            groups[header].append(file)
    return list(groups.values())


def _text_reader(spark: SparkSession, sep: str = ","):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
    )


def typed_integer(col: Column) -> Column:
    """Optionally signed integer text to bigint, anything else null."""
    return F.when(col.rlike(SIGNED_INTEGER), col.try_cast("long"))


def typed_double(col: Column) -> Column:
    """Decimal-number text to double, anything else (``n/a``, ``NaN``) null."""
    return F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))


def type_bank_fields(raw: DataFrame, keep=()) -> DataFrame:
    """Raw text bank fields to the declared bank customer types.

    An empty field is null in every column, quoted or not; invalid numbers are null.
    """
    cols = [F.col(k) for k in keep]
    for c in BANK_COLUMNS:
        src = F.col(c) if c in raw.columns else F.lit(None).cast("string")
        if c in BANK_INTEGER_COLUMNS:
            cols.append(typed_integer(src).alias(c))
        elif c in BANK_DOUBLE_COLUMNS:
            cols.append(typed_double(src).alias(c))
        else:
            cols.append(F.when(src != "", src).alias(c))
    return raw.select(*cols)


def scan_csv(spark: SparkSession, path) -> DataFrame:
    """Bank CSV files with a header into the declared bank customer schema, columns taken by name."""
    parts = [type_bank_fields(_text_reader(spark).csv(files)) for files in files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts or [type_bank_fields(spark.createDataFrame([], "RowNumber string"))])


def load_typed_csv(spark: SparkSession, path) -> DataFrame:
    """Power readings CSV (header, table column order) into timestamp and decimal types.

    Columns are taken by position. Empty, unparseable or out-of-range values are null.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in POWER_SCHEMA.fields])
    # No field holds a line break, so large files can be split over tasks.
    reader = _text_reader(spark).option("multiLine", False).option("enforceSchema", True)
    raw = reader.schema(text_schema).csv(path)
    return raw.select(*[
        (typed_integer(F.col(f.name)) if isinstance(f.dataType, LongType)
         else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in POWER_SCHEMA.fields
    ])


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop a leading row-index column and every column whose name is all digits."""
    names = df.columns
    drop = {n for n in names if n.isdigit()}
    if names and names[0] in INDEX_COLUMN_NAMES:
        drop.add(names[0])
    return df.select(*[F.col(f"`{n}`") for n in names if n not in drop])


# Stand-in for "no value" that text never contains: an unquoted empty field becomes
# null, while a quoted empty field ("") keeps its written value, the empty string.
_UNQUOTED_EMPTY = "\u0000"


def read_tsv_text(spark: SparkSession, path) -> DataFrame:
    """Tab-separated text with a header, every column as text (empty field is null)."""
    return _text_reader(spark, sep="\t").option("nullValue", _UNQUOTED_EMPTY).csv(path)


def scan_tsv(spark: SparkSession, path) -> DataFrame:
    """Repository records from TSV with a leading index column; topics read from list text.

    Columns are taken by their header names, whose order may differ between files.
    """
    tables = [read_tsv_text(spark, files) for files in files_by_header(spark, path)]
    parts = [repo_records_from_text(drop_index_columns(t)) for t in tables]
    return reduce(DataFrame.unionByName, parts or [spark.createDataFrame([], REPO_SCHEMA)])


def repo_records_from_text(df: DataFrame) -> DataFrame:
    cols = []
    for c in REPO_COLUMNS:
        src = F.col(c) if c in df.columns else F.lit(None).cast("string")
        cols.append(topics_from_text(src).alias(c) if c == "topics" else src.cast("string").alias(c))
    return df.select(*cols)
