"""Read a folder of record files whose format differs per file, decided by content.

Each file is read as far as its first non-blank character (through Hadoop's file system
API, so any cluster storage works): ``[`` starts a JSON array, ``{`` JSON Lines,
anything else tab-separated text. Each group is then read by its own Spark
reader and the groups are unioned by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import REPO_COLUMNS, REPO_SCHEMA
from ledgerloom.sources.delimited import map_files, scan_tsv
from ledgerloom.sources.json_files import scan_json_array, scan_json_lines

PEEK_BYTES = 64 << 10  # read at a time


def _hadoop(spark: SparkSession, path: str):
    from ledgerloom.session import hadoop_path

    return hadoop_path(spark, path)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Files directly in ``folder``, skipping hidden and bookkeeping files."""
    fs, p = _hadoop(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def detect_format(spark: SparkSession, path: str) -> str:
    """``array``, ``lines`` or ``tsv`` from the first non-white-space character."""
    fs, p = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        first = b""
        while not first and (block := bytes(stream.readNBytes(PEEK_BYTES))):
            first = block.lstrip(b"\xef\xbb\xbf \t\r\n\x0b\x0c")[:1]
    finally:
        stream.close()
    if first == b"[":
        return "array"
    if first == b"{":
        return "lines"
    return "tsv"


def scan_any_format(spark: SparkSession, folder: str) -> DataFrame:
    """Repository records from a folder mixing JSON arrays, JSON Lines and TSV files."""
    groups: dict[str, list[str]] = {"array": [], "lines": [], "tsv": []}
    files = list_data_files(spark, folder)
    for file, form in zip(files, map_files(lambda f: detect_format(spark, f), files)):
        groups[form].append(file)
    parts = []
    if groups["array"]:
        parts.append(scan_json_array(spark, groups["array"], REPO_SCHEMA))
    if groups["lines"]:
        parts.append(scan_json_lines(spark, groups["lines"], REPO_SCHEMA))
    if groups["tsv"]:
        parts.append(scan_tsv(spark, groups["tsv"]))
    if not parts:
        return spark.createDataFrame([], REPO_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPO_COLUMNS)
