"""How the vocabulary of each source departs from the other sources of its language.

A mirror, a template or a machine translator shows in its word frequencies. For every language the
audit compares each source's term frequencies with those of every other source, and names the terms
that a source uses more often than its language does.

Terms are runs of letters A-Z and characters outside ASCII, with A-Z lower-cased. One
``bytes.translate`` call per text lowers the letters and blanks everything else, ``bytes.split`` gives
the terms, and a ``Counter`` per document gives both its distinct terms and their occurrences. Tasks add
these up per language and source before anything is shuffled.

All figures are exact. A frequency is a whole number of billionths, smoothed by ``SMOOTHING``
occurrences per term: ``1 + floor(10**9 * (count + 5) / (all + 5 * terms))``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import saved
from ledgerloom.sources.tables import read_table

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 10**9

PIECE_BYTES = 1 << 20
HELD_TERMS = 250_000
HELD_SHARES = 1 << 20

# Letters lower-cased, bytes of characters outside ASCII kept, all others blank.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

_COUNTS = pa.schema([
    ("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
    ("occurrences", pa.int64()), ("documents", pa.int64()),
])
_SUMS = pa.schema([("lang", pa.string()), ("i", pa.int32()), ("j", pa.int32()), ("value", pa.int64())])


def document_terms(text: bytes) -> Counter[bytes]:
    """Occurrences of each term of a text; a long text is split a piece at a time."""
    letters = text.translate(LETTERS)
    terms: Counter[bytes] = Counter()
    start = 0
    while start < len(letters):
        stop = letters.find(b" ", start + PIECE_BYTES)
        stop = len(letters) if stop < 0 else stop
        terms.update(letters[start:stop].split())
        start = stop
    return terms


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, and one empty row per source."""
    found: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            n = len(documents) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(pa.scalar(lang, pa.string()), n),
                    pa.repeat(pa.scalar(source, pa.string()), n),
                    pa.array([None, *documents], pa.binary()).cast(pa.string()),
                    pa.array([0, *(occurrences[term] for term in documents)], pa.int64()),
                    pa.array([0, *documents.values()], pa.int64()),
                ],
                schema=_COUNTS,
            )
        found.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, texts, strict=True):
            occurrences, documents = found.setdefault((lang, source), (Counter(), Counter()))
            terms = document_terms(text.as_py())
            before = len(documents)
            documents.update(terms.keys())
            for term, n in terms.items():
                occurrences[term] += n
            held += len(documents) - before
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of every term per ``lang`` and ``source``.

    Takes ``lang``, ``source`` and ``text``, ignores other columns, and reads nulls as empty strings.
    Every row counts as a document, also one that repeats another. Each language and source that occurs has
    one further row with a null term, so that sources without any term are known too.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    partial = documents.select(columns).mapInArrow(
        _count, "lang string, source string, term string, occurrences long, documents long"
    )
    return partial.groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed frequency in billionths; decimals keep it exact for any count."""
    upper = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", upper, (total + terms * SMOOTHING).cast("decimal(19,0)")) + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the absolute differences between all sources' frequencies, over a block of terms."""
    waiting: dict[str, list[np.ndarray]] = {}
    held = 0

    def sums(lang: str) -> Iterator[pa.RecordBatch]:
        shares = np.stack(waiting.pop(lang))
        n = shares.shape[1]
        for i in range(n):
            value = np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
            columns = [pa.repeat(pa.scalar(lang, pa.string()), n), np.full(n, i, np.int32), np.arange(n, dtype=np.int32), value]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_SUMS)

    for batch in batches:
        for lang, shares in zip(batch.column("lang").to_pylist(), batch.column("shares"), strict=True):
            row = shares.values.to_numpy()
            waiting.setdefault(lang, []).append(row)
            held += len(row)
            if held > HELD_SHARES:
                for each in list(waiting):
                    yield from sums(each)
                held = 0
    for each in list(waiting):
        yield from sums(each)


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Distances between sources, and the terms that set each source apart from its language.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for every other source of the
    language: the summed differences of all kept terms' frequencies. Part ``term`` has the ``top_terms`` terms
    that the source uses more often than its language, by difference. Ranks start at 1 with the greatest value;
    on a tie the item that sorts first comes first.

    A language keeps the terms found in at least ``least_documents`` of its documents. Without any, its pairs
    have the value 0. A source that is alone in its language has no pairs. An empty table gives no rows. See
    ``term_counts`` for nulls and repeated rows.
    """
    counts = saved(term_counts(documents), "term-counts")
    found = counts.where("term IS NOT NULL")
    # Most terms are rare and end here, before any row per term is gathered.
    common = found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    common = common.where(F.col("documents") >= least_documents).select("lang", "term")
    kept = saved(
        found.join(common, ["lang", "term"]).groupBy("lang", "term").agg(
            F.sum("occurrences").alias("in_lang"),
            F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("in_source"),
        ),
        "kept-terms",
    )

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    spread = kept.select("lang", "term", "in_lang", F.explode("in_source").alias("source", "occurrences"))
    totals = spread.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = saved(
        counts.where("term IS NULL").select("lang", "source")
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total"))),
        "sources",
    )

    by_lang = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", "total", "terms"))).alias("sources")
    )
    shares = F.transform(
        "sources", lambda g: _share(F.coalesce(F.col("in_source")[g.source], F.lit(0)), g.total, g.terms)
    )
    sums = kept.join(by_lang, "lang").select("lang", shares.alias("shares")).mapInArrow(
        _pair_sums, "lang string, i int, j int, value long"
    )
    names = by_lang.select("lang", F.col("sources.source").alias("names"))
    # All pairs of sources are part of the result, also where no term is kept.
    places = names.select("lang", "names", F.posexplode("names").alias("i", "source"))
    every = places.select("lang", "i", "source", F.posexplode("names").alias("j", "item")).where("i != j")
    pairs = every.join(sums.groupBy("lang", "i", "j").agg(F.sum("value").alias("value")), ["lang", "i", "j"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own = spread.where("occurrences > 0").join(groups, ["lang", "source"])
    excess = _share(F.col("occurrences"), F.col("total"), F.col("terms")) - _share(
        F.col("in_lang"), F.col("lang_total"), F.col("terms")
    )
    terms = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    # Each task keeps its own first terms before they are ranked together, so no task sorts a vocabulary.
    top = terms.where("value > 0").select("*", rank).where(F.col("rank") <= top_terms)
    return pairs.select("*", rank).unionByName(top)


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
