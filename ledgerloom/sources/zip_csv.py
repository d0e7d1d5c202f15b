"""Read a named CSV member out of ZIP archives held in a DataFrame column.

Archives arrive as rows (``archive_id``, ``member_name``, ``content`` bytes),
either from a table or from ``binaryFile`` listings of a folder. Each archive is
opened on an executor with ``mapInPandas``; the member is streamed through the
standard ``csv`` reader and emitted in bounded batches, so a large member never
has to fit in memory as parsed rows. Many archives give many parallel tasks.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ledgerloom.schemas import BANK_COLUMNS

RAW_SCHEMA = StructType(
    [StructField("archive_id", LongType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in BANK_COLUMNS]
)
STATUS_SCHEMA = StructType([
    StructField("archive_id", LongType()),
    StructField("archive_name", StringType()),
    StructField("member_name", StringType()),
    StructField("has_member", BooleanType()),
    StructField("members", ArrayType(StringType())),
])
BATCH_ROWS = 8192


def _member_rows(archive_id, member, content, columns):
    """Yield (archive_id, line_no, *fields) for every data line of the member."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        if member not in zf.namelist():
            return
        with zf.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
            csv.field_size_limit(2**31 - 1)
            # QUOTE_NOTNULL: an empty unquoted field reads as None, a quoted "" as "".
            reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
            header = next(reader, None)
            if header is None:
                return
            header = [h.lstrip("﻿") if h is not None else "" for h in header]
            index = {name: i for i, name in enumerate(header)}
            picks = [index.get(c) for c in columns]
            line_no = 0
            for fields in reader:
                if not fields:
                    continue
                line_no += 1
                yield (archive_id, line_no) + tuple(
                    fields[i] if i is not None and i < len(fields) else None for i in picks
                )


def _extractor(carried):
    def extract(batches):
        import pandas as pd

        names = [f.name for f in RAW_SCHEMA.fields] + carried
        for pdf in batches:
            out = []
            kept = zip(*[pdf[c] for c in carried]) if carried else [()] * len(pdf)
            for archive_id, member, content, extra in zip(pdf["archive_id"], pdf["member_name"], pdf["content"], kept):
                for row in _member_rows(int(archive_id), member, bytes(content), BANK_COLUMNS):
                    out.append(row + extra)
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=names)
                        out = []
            if out:
                yield pd.DataFrame(out, columns=names)

    return extract


def _status(batches):
    import pandas as pd

    for pdf in batches:
        rows = []
        for archive_id, name, member, content in zip(
            pdf["archive_id"], pdf["archive_name"], pdf["member_name"], pdf["content"]
        ):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                members = zf.namelist()
            rows.append((int(archive_id), name, member, member in members, members))
        yield pd.DataFrame(rows, columns=[f.name for f in STATUS_SCHEMA.fields])


def _ship():
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_zip_csv(archives: DataFrame, carry=()) -> DataFrame:
    """Every data line of each archive's named CSV member, as raw text fields.

    Output: archive_id, line_no (1-based among data lines) and the bank CSV
    columns as text. Archives without the member contribute no rows. ``carry`` names
    archive columns to repeat on every line, which saves a join.
    """
    _ship()
    schema = StructType(RAW_SCHEMA.fields + [archives.schema[c] for c in carry])
    return archives.select("archive_id", "member_name", "content", *carry).mapInPandas(_extractor(list(carry)), schema)


def archive_member_status(archives: DataFrame) -> DataFrame:
    """Per archive: whether the named member is present, and the members it holds."""
    _ship()
    return archives.select("archive_id", "archive_name", "member_name", "content").mapInPandas(
        _status, STATUS_SCHEMA
    )


def archives_missing_member(archives: DataFrame) -> DataFrame:
    """Archives whose named member is absent, with the members they do hold."""
    return archive_member_status(archives).where(~F.col("has_member")).drop("has_member")
