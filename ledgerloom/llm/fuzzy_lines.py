"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their sets of character shingles. MinHash bands with a high recall bring lines
together, those whose signatures look alike form candidate groups, and within a group the exact
Jaccard similarity of every two lines decides. Distributed union-find joins similar lines into
components, of which the first line in the corpus stays.

Only hashes of lines travel through the shuffles; the texts of lines are fetched for candidate
groups alone. A line that occurs very often is one item in all of this, since each task
passes it on once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import once
from ledgerloom.llm.components import connected
from ledgerloom.llm.forest import LABEL_VALUE, fixed_binary, look_alikes
from ledgerloom.llm.group_links import compare_groups
from ledgerloom.llm.minhash import signatures
from ledgerloom.llm.tables import frugal, saved
from ledgerloom.llm.text_arrays import character_shingles, distinct, line_spans, span_hasher, text_slices, utf8
from ledgerloom.sources.tables import read_table

SHINGLE_CHARS = 8
SIMILARITY = 0.8
BANDS = 8
BAND_VALUES = 3
BLOCK_LINES = 1024
# An estimate from n minima of a similarity s has the deviation sqrt(s * (1 - s) / n).
CANDIDATE_SIMILARITY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / (BANDS * BAND_VALUES)) ** 0.5
FUZZY_LINE_BYTES = 20
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
RECENT_LINES = 300_000
PLACE = ("doc_id", "text_key", "line")  # in the order that tells which of like lines stays


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and id of every line that holds a word, and the signatures of those that the task hasn't just passed on.

    Short lines have no signature: one changed letter makes another line of them.
    """
    recent: set[int] = set()
    for batch in batches:
        for part in text_slices(batch):
            data, offsets = utf8(part.column("text"))
            rows, starts, stops = line_spans(data, offsets)
            first = np.searchsorted(rows, np.arange(len(part)))
            numbers = np.arange(len(rows)) - first[rows]
            letters = np.append(0, np.cumsum(WORD_BYTES[data]))
            keep = letters[stops] > letters[starts]
            rows, numbers, starts, stops = rows[keep], numbers[keep], starts[keep], stops[keep]
            hashes = span_hasher(data)
            ids = hashes(starts, stops).view(np.int64)

            long = np.flatnonzero(stops - starts >= FUZZY_LINE_BYTES)
            lines, new = np.unique(ids[long], return_index=True)
            unseen = np.array([x not in recent for x in lines.tolist()], dtype=bool)
            new = long[new[unseen]]
            if len(recent) > RECENT_LINES:
                recent.clear()
            recent.update(lines[unseen].tolist())
            shingles, at = character_shingles(data, starts[new], stops[new], SHINGLE_CHARS, hashes)
            minima = signatures(shingles, at, BANDS * BAND_VALUES) >> np.uint32(16)
            which = np.full(len(ids), -1)
            which[new] = np.arange(len(new))
            found = fixed_binary(minima.astype(LABEL_VALUE)).take(pa.array(which, mask=which < 0))
            keys = [part.column(k).take(pa.array(rows)) for k in ("doc_id", "text_key")]
            columns = [*keys, pa.array(numbers.astype(np.int32)), pa.array(ids), found]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "line", "id", "signature"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            data, offsets = utf8(part.column("text"))
            shingles, at = character_shingles(data, offsets[:-1], offsets[1:], SHINGLE_CHARS)
            sets = [distinct(shingles[a:b]).tobytes() for a, b in zip(at, at[1:], strict=False)]
            yield part.drop_columns("text").append_column("shingles", pa.array(sets))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``lines``, the numbers (from 0) of its lines that repeat an earlier one.

    Earlier means a smaller doc_id, then a smaller ``text_key`` (the text's ``xxhash64``), then a smaller line number.
    Rows that repeat both doc_id and text are one document. Lines without a letter or digit never repeat; those of
    under 20 bytes repeat only when equal. Case A-Z doesn't count. Rows without a doc_id don't appear.
    """
    known = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").filter("doc_id IS NOT NULL")
    lines = saved(
        known.mapInArrow(frugal(_places), "doc_id long, text_key long, line int, id long, signature binary"), "line-places"
    )
    places = lines.drop("signature")
    # Ordering the bands reads them twice, so each line's signature is picked only once.
    prints = lines.filter("signature IS NOT NULL").select("id", "signature")
    items = saved(prints.dropDuplicates(["id"]), "line-signatures")
    alike = look_alikes(items, BANDS, BAND_VALUES, BAND_VALUES, CANDIDATE_SIMILARITY)
    groups = saved(connected(alike), "line-groups")

    # One place of each line in a group is enough to fetch its text.
    where = places.join(groups.select("id"), "id").groupBy("id").agg(F.min(F.struct(*PLACE)).alias("at"))
    by_document = where.groupBy("at.doc_id", "at.text_key").agg(F.collect_list(F.struct("at.line", "id")).alias("found"))
    line = lambda all_lines, x: F.struct(x["id"].alias("id"), F.get(all_lines, x["line"]).alias("text"))
    found = once(F.split("text", "\n"), lambda all_lines: F.transform("found", lambda x: line(all_lines, x)))
    fetched = known.join(by_document, ["doc_id", "text_key"]).select(F.inline(found))
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    members = groups.join(blocks, "root").withColumn("copies", F.lit(1).cast("long"))
    texts = fetched.dropDuplicates(["id"]).join(members, "id").select("root", "id", "copies", "blocks", "text")
    near = compare_groups(texts, SIMILARITY, _shingle_sets).select(F.col("id").alias("a"), F.col("root").alias("b"))

    component = F.coalesce("root", "id").alias("component")
    members = places.join(connected(near), "id", "left").select("doc_id", "text_key", "line", component)
    firsts = members.groupBy("component").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Written first, so that the places of a line found everywhere can be dealt to many tasks.
    again = members.join(saved(firsts, "first-lines"), "component").filter(F.struct(*PLACE) != F.col("first"))
    return again.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines, plus ``n_lines`` and ``n_repeated``.

    A document all of whose lines repeat keeps an empty text; a null text stays null and has no
    lines. Columns named ``n_lines`` or ``n_repeated`` are replaced. See ``repeated_lines`` for ties.
    """
    rows = documents.select(F.struct("*").alias("row"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    joined = rows.join(repeated_lines(documents), same, "left")
    text = F.col("row.text")
    rest = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
    kept = once(F.split(text, "\n"), lambda lines: F.transform(rest(lines), lambda i: F.get(lines, i)))
    changed = {"text": F.when(F.col("lines").isNull(), text).otherwise(F.array_join(kept, "\n"))}
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    counts = {
        "n_lines": F.coalesce(breaks + 1, F.lit(0)).cast("long"),
        "n_repeated": F.coalesce(F.size("lines"), F.lit(0)).cast("long"),
    }
    columns = [changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns if c not in counts]
    return joined.select(*columns, *(value.alias(c) for c, value in counts.items()))


def clean_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents in their own columns with repeated lines gone and ``n_chars`` brought up to date.

    Documents that have no text left once their repeated lines are gone are left out.
    """
    cleaned = drop_repeated_lines(documents.drop("n_chars")).filter("n_repeated = 0 OR text RLIKE '[^ \\\\t-\\\\r]'")
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(documents.columns)


def run_fuzzy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed and counted."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
