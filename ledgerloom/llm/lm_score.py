"""Log probability of whole documents under a recurrent language model learned from the corpus.

Word counts come from all training documents. The most frequent words get numbers of their own in
a gated recurrent network (see ``gru``); other words fall into classes by frequency, within which
their corpus counts say how likely they are. So every known word has a probability, whatever the
size of the vocabulary, and rare words are looked up by a join.

The network's weights are fitted on ``FIT_DOCUMENTS`` training documents, drawn evenly by a hash.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.gru import FREQUENT, TAILS, WINDOW, ClassGRU
from ledgerloom.llm.tables import saved
from ledgerloom.llm.text_arrays import text_slices, utf8, word_hashes
from ledgerloom.sources.tables import read_table

TABLE_WORDS = 200_000
START_DOCUMENTS = 3000  # about so many give the weights that all tasks start from
REFINE_TOKENS = 500_000
REFINE_LANES = 512
REFINE_RATE = 0.002
LEVELS = 8  # per doubling of a word's count
HELD_WORDS = 1_000_000
END = np.int64(-1)  # the token after a document's last word


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def tokens_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, END after each, and the texts' offsets in them."""
    words, offsets = word_hashes(*utf8(part.column("text")))
    offsets = offsets + np.arange(len(offsets))
    tokens = np.full(offsets[-1], END)
    inner = np.ones(len(tokens), dtype=bool)
    inner[offsets[1:] - 1] = False
    tokens[inner] = words.view(np.int64)
    return tokens, offsets


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []
    held = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
        waiting.clear()
        every, place = np.unique(np.concatenate([words, new]), return_inverse=True)
        return every, np.bincount(place, np.concatenate([counts, n]), len(every)).astype(np.int64)

    for batch in batches:
        for part in text_slices(batch):
            waiting.append(tokens_of(part)[0])
            held += len(waiting[-1])
            if held >= HELD_WORDS:
                (words, counts), held = merged(), 0
                if len(words) >= 2 * HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])
                    words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    words, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


class Vocabulary:
    """The words with most training tokens, their counts and their token numbers."""

    def __init__(self, rows: list, total: int, distinct: int) -> None:
        words = np.array([r[0] for r in rows], dtype=np.int64)
        counts = np.array([r[1] for r in rows], dtype=np.int64)
        # Classes of the less frequent words hold like shares of their tokens; the last is for all others.
        share = np.cumsum(counts[FREQUENT:]) / max(1, counts[FREQUENT:].sum())
        tails = FREQUENT + np.minimum((share * (TAILS - 1)).astype(np.int64), TAILS - 2)
        numbers = np.concatenate([np.arange(min(FREQUENT, len(words))), tails])
        mass = np.bincount(numbers, counts + 0.5, FREQUENT + TAILS)
        mass[-1] = total - counts.sum() + 0.5 * (distinct - len(words) + 1)
        self.mass, self.total, self.distinct = mass, total, distinct
        order = np.argsort(words)
        self.words, self.counts, self.numbers = words[order], counts[order], numbers[order]

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers and training counts; a count is -1 where the word isn't in the table."""
        if not len(self.words):
            return np.full(len(tokens), FREQUENT + TAILS - 1), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        found = self.words[at] == tokens
        return np.where(found, self.numbers[at], FREQUENT + TAILS - 1), np.where(found, self.counts[at], -1)


def _fit(vocabulary) -> callable:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, last = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for batch in batches:
            for part in text_slices(batch):
                hashes, offsets = tokens_of(part)
                tokens.append(vocabulary.value.look_up(hashes)[0])
                last.append(hashes == END)
        model = ClassGRU(vocabulary.value.mass).fit(np.concatenate(tokens), np.concatenate(last))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model.p)])], names=["weights"])

    return fit


def _refine(vocabulary, start) -> callable:
    """Go on learning from all of a task's documents; gives the weights times the tokens behind them."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ClassGRU(vocabulary.value.mass)
        model.p = pickle.loads(start.value)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        held = learned = 0

        def learn() -> None:
            tokens, last = (np.concatenate(x) for x in zip(*waiting, strict=True))
            lanes = min(REFINE_LANES, max(1, len(tokens) // WINDOW))
            model.fit(tokens, last, REFINE_RATE, lanes, fade=False)
            waiting.clear()

        for batch in batches:
            for part in text_slices(batch):
                hashes, _ = tokens_of(part)
                waiting.append((vocabulary.value.look_up(hashes)[0], hashes == END))
                held += len(hashes)
                learned += len(hashes)
                if held >= REFINE_TOKENS:
                    learn()
                    held = 0
        if waiting:
            learn()
        if learned:
            total = {k: v.astype(np.float64) * learned for k, v in model.p.items()}
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)]), pa.array([learned])], names=["weights", "tokens"])

    return refine


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, tokens = None, 0
    for batch in batches:
        for weights, n in zip(batch.column("weights"), batch.column("tokens").to_pylist(), strict=True):
            new = pickle.loads(weights.as_py())
            total = new if total is None else {k: v + new[k] for k, v in total.items()}
            tokens += n
    if tokens:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)]), pa.array([tokens])], names=["weights", "tokens"])


def learn_weights(training: DataFrame, vocabulary, documents: int) -> bytes:
    """The network's weights, learned from every text of ``training``, which holds so many documents.

    About START_DOCUMENTS of them, drawn by hash, give common first weights. Every task goes on from these over all its
    own texts, and the tasks' weights are averaged by tokens, first within tasks and then in one.
    """
    spark = training.sparkSession
    share = int(min(1.0, START_DOCUMENTS / max(1, documents)) * 2**30)
    drawn = training.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**30)) < share).select("text").repartition(1)
    first = drawn.mapInArrow(_fit(vocabulary), "weights binary").first()[0]
    schema = "weights binary, tokens long"
    parts = saved(training.select("text").mapInArrow(_refine(vocabulary, spark.sparkContext.broadcast(first)), schema), "weights")
    found = parts.mapInArrow(_added, schema).repartition(1).mapInArrow(_added, schema).first()
    if found is None:
        return first
    return pickle.dumps({k: (v / found.tokens).astype(np.float32) for k, v in pickle.loads(found.weights).items()})


def frequent_words(counts: DataFrame) -> list[tuple[int, int]]:
    """The words with the highest counts, at most about TABLE_WORDS, and always the end.

    A histogram of counts gives the least count to keep, so tasks send only words that are kept.
    """
    level = F.floor(F.log2("n") * LEVELS)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    kept, least = 0, None
    for row in sizes:
        kept += row.words
        if kept > TABLE_WORDS:
            break
        least = row.level
    chosen = counts.filter((level >= F.lit(least)) | (F.col("word") == int(END)))
    return sorted(((r.word, r.n) for r in chosen.collect()), key=lambda x: (-x[1], x[0]))


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, a word-frequency score and the model's score.

    Documents whose crc32 of the id, modulo 5, is 1 are held out from learning. Tokens are words,
    A-Z lower-cased, and an end; a null or empty text is only an end. Scores are log10 of the whole
    text's probability. Rows that repeat a doc_id with the same text get the same scores.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    training = texts.filter("NOT held_out")
    counts = saved(
        training.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = frequent_words(counts)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(words, total, distinct))
    ends = next((n for word, n in words if word == END), 0)  # one for each training document
    weights = spark.sparkContext.broadcast(learn_weights(training, vocabulary, ends))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        model = ClassGRU(known.mass)
        model.p = pickle.loads(weights.value)
        names = ["doc_id", "held_out", "digest", "n_tokens", "n_table", "table_log", "score_log"]
        for batch in batches:
            numbers, sizes, columns = [], [], []
            for part in text_slices(batch):
                tokens, offsets = tokens_of(part)
                number, count = known.look_up(tokens)
                log = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
                # Within a tail class, and in the class of all other words, counts share out the mass.
                within = np.where(number >= FREQUENT, log - np.log10(known.mass[number]), 0)
                add = lambda x, at=offsets[:-1]: np.add.reduceat(x, at)
                columns.append((add(tokens), np.diff(offsets), add((count >= 0).astype(np.int64)), add(log), add(within)))
                numbers.append(number.astype(np.int32))
                sizes.append(np.diff(offsets))
            if not columns:
                continue
            digest, n, found, log, within = (np.concatenate(x) for x in zip(*columns, strict=True))
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            within += model.score(np.concatenate(numbers), offsets) / np.log(10)
            values = [pa.array(x) for x in (digest, n, found, log, within)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *values], names=names)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words outside the table by document, and the end of each, which counts its rows."""
        for batch in batches:
            for part in text_slices(batch):
                tokens, offsets = tokens_of(part)
                digest = np.add.reduceat(tokens, offsets[:-1])
                at = np.flatnonzero((vocabulary.value.look_up(tokens)[1] < 0) | (tokens == END))
                rows = np.searchsorted(offsets, at, side="right") - 1
                columns = [part.column("doc_id").take(pa.array(rows)), pa.array(digest[rows]), pa.array(tokens[at])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "word"])

    schema = "doc_id long, held_out boolean, digest long, n_tokens long, n_table long, table_log double, score_log double"
    scored = texts.mapInArrow(score, schema)
    words = texts.select("doc_id", "text").mapInArrow(rare, "doc_id long, digest long, word long")
    is_end = F.col("word") == int(END)
    looked_up = words.join(counts.filter(~is_end), "word", "left")
    copies = F.sum(is_end.cast("long"))
    others = looked_up.groupBy("doc_id", "digest").agg(
        (F.sum((~is_end & F.col("n").isNotNull()).cast("long")) / copies).cast("long").alias("n_rare"),
        (F.sum(F.when(~is_end, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0)) / copies).alias("rare_log"),
    )
    all_mass = float(np.log10(total + 0.5 * (distinct + 1)))
    joined = scored.alias("s").join(
        others.alias("o"), F.col("s.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("s.digest") == F.col("o.digest"))
    )
    return joined.select(
        "s.doc_id", "held_out", "n_tokens", (F.col("n_table") + F.col("n_rare")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("table_log") + F.col("rare_log") - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("score_log") + F.col("rare_log")).alias("score"),
    )


def run_lm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document."""
    return score_documents(read_table(spark, tables_dir, "documents"))
