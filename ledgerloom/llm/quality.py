"""Line-first quality rules for text documents, in DataFrame expressions only.

Every line is judged on its own: is it crowded with symbols, or long without the end of a sentence
(punctuation), a menu (navigation), or a notice to the reader (boilerplate)? Failing lines go. A document is rejected
when it loses too much of its text that way, or fails the basic counts: too few words, or
mostly repeated three-word runs. Judging lines first means that one menu doesn't cost a good
article, and that a page which is all menus goes.

All counts of a document are computed within its row, so nothing is shuffled and no document
or source can become a hot group.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import once
from ledgerloom.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_KEPT_PERCENT = 50
MAX_SYMBOL_PERCENT = 5
MIN_CROWD = 3  # symbols; fewer are ordinary in short lines, such as "5%" or "AT&T"
MAX_CAPTION_WORDS = 8  # a longer line should hold the end of a sentence
NOTICE_CHARS = 300  # a notice has a stock phrase in every so many characters

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"

# A menu: three or more short items between separators, or a lone link caption.
MENU_ITEMS = r"^([^|»›·•]{0,40}+[|»›·•]){3}"
MENU_CAPTION = (
    r"(?i)^\W*(home|menu|search|log ?in|sign ?(in|up)|register|share|tweet|print|next|previous"
    r"|back to top|read more|skip to (main )?content|contact( us)?|about( us)?|site ?map)\W*$"
)
MARKED_LINE = r"^\s*([#*>]+\s+)+[^#*$%&|<>]*$"  # a heading, list item or quotation in plain-text markup
SENTENCE_END = r"[.!?:;…。！？：；।؟۔]"
GOES_ON = r"^\W*[\p{Ll}\d]"  # the next line of a wrapped sentence
# Phrases that address the reader of a site; a report about cookies or policies has others.
NOTICE = (
    r"(?i)all rights reserved|accept (all )?cookies|(we|site|website|page) uses? cookies"
    r"|(our|the|this|site's) (cookie|privacy) policy (for|to|applies|page)|(read|see|view|accept|and|to) our (cookie|privacy) policy"
    r"|^\W*(cookie policy|privacy policy|terms of (use|service))\b.{0,40}$|agree to (our|the|these) terms"
    r"|(please |must |to )enable javascript|subscribe to our newsletter|powered by wordpress"
)

NOTICE_WORDS = ("reserved", "cookie", "policy", "terms", "javascript", "newsletter", "wordpress")  # each phrase has one


def _symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def line_passes(line: Column, following: Column) -> Column:
    """True for a line of running text, a heading or a list item; ``following`` is the next line or null."""
    crowded = (_symbols(line) * 100 > F.length(line) * MAX_SYMBOL_PERCENT) & (_symbols(line) >= MIN_CROWD) & ~line.rlike(MARKED_LINE)
    many_words = line.rlike(rf"^\s*(\S+\s+){{{MAX_CAPTION_WORDS}}}\S")
    endless = ~line.rlike(SENTENCE_END) & many_words & ~F.coalesce(following.rlike(GOES_ON), F.lit(False))
    # Looking for plain words first is much cheaper than trying every phrase at every character.
    worded = once(F.lower(line), lambda low: reduce(or_, (F.contains(low, F.lit(x)) for x in NOTICE_WORDS)))
    notice = worded & line.rlike(NOTICE) & (F.regexp_count(line, F.lit(NOTICE)) * NOTICE_CHARS >= F.length(line))
    return ~(crowded | endless | line.rlike(MENU_ITEMS) | line.rlike(MENU_CAPTION) | notice)


def _windows(words: Column, bits: Column) -> Column:
    """The three-word windows in order of their hashes: hash bits above ``bits`` bits of position."""
    hashed = lambda w, i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits)
    starts = lambda w: F.sequence(F.lit(0), F.size(w) - 3)
    found = once(words, lambda w: F.transform(starts(w), lambda i: hashed(w, i).bitwiseOR(i.cast("long"))))
    return F.when(F.size(words) >= 3, F.sort_array(found)).otherwise(F.array().cast("array<bigint>"))


def _repeat_words(words: Column, runs: Column, bits: Column) -> Column:
    """Words in three-word windows that occur twice or more; equal windows are neighbours in ``runs``."""
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    window = lambda w, x: F.slice(w, x.bitwiseAND(mask).cast("int") + 1, 3)
    # Equal hashes are rare without equal words, but a text of millions of words leaves few hash bits.
    same = lambda w, x, other: (F.call_function("shiftrightunsigned", x.bitwiseXOR(other), bits) == 0) & (window(w, x) == window(w, other))
    either = lambda w, r: F.filter(r, lambda x, k: same(w, x, F.get(r, k - 1)) | same(w, x, F.get(r, k + 1)))
    repeated = once(F.struct(words.alias("w"), runs.alias("r")), lambda both: either(both["w"], both["r"]))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    more = lambda a, x: F.struct(
        (a["n"] + F.least(F.lit(3).cast("long"), x - a["last"])).alias("n"), x.alias("last")
    )
    positions = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
    return F.aggregate(positions, none, more, lambda a: a["n"])


def judge_lines(documents: DataFrame) -> DataFrame:
    """The documents with counts, the text left after the line rules, and the verdict ``kept``.

    Adds the columns named in COUNTS and ``clean_text``, replacing columns of these names. A null or
    empty text has zero counts and fails; repeated rows are judged alike. Words are split at
    white space; a duplicate line is a non-blank one equal to an earlier line of the text.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("text", F.lit(SPACE))
    carried = [c for c in documents.columns if c.lower() not in (*COUNTS, "clean_text")]
    split = documents.select(F.struct(*carried).alias("document"), text.alias("text")).withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN)),
        "_lines": F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""),
    })
    # Position bits: as many as the word count needs, which leaves the most for the hash.
    sized = split.withColumns({"_bits": F.length(F.bin(F.size("_words"))), "n_words": F.size("_words").cast("long")})
    runs = sized.withColumns({
        "_runs": _windows(F.col("_words"), F.col("_bits")),
        "_good": once(F.col("_lines"), lambda lines: F.filter(lines, lambda x, i: line_passes(x, F.get(lines, i + 1)))),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
    })
    counted = runs.withColumns({
        "n_symbols": _symbols(F.col("text")),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words"), F.col("_runs"), F.col("_bits")),
        "clean_text": F.array_join("_good", "\n"),
    })
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    enough = F.length("clean_text") * 100 >= F.length(F.array_join("_lines", "\n")) * MIN_KEPT_PERCENT
    failed = counted.withColumns({"base_failed": too_short | repetitive, "_enough": enough})
    judged = failed.withColumn("kept", ~F.col("base_failed") & F.col("_enough"))
    return judged.select("document.*", *COUNTS, "clean_text")


def clean_documents(documents: DataFrame) -> DataFrame:
    """The kept documents with their cleaned text, in the columns they came with."""
    judged = judge_lines(documents.select(F.struct(*documents.columns).alias("original"), "text"))
    # A generator, unlike a filter, isn't worked out a second time below the projection.
    kept = F.when(F.col("kept"), F.array("clean_text")).otherwise(F.array().cast("array<string>"))
    cleaned = judged.select("original", F.explode(kept).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return cleaned.select(*[new.get(c, F.col("original").getField(c)).alias(c) for c in documents.columns])


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_lines(documents).select("doc_id", *COUNTS)
