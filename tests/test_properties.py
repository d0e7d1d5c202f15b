"""Text rules against plain-Python versions of the same rules, on generated input."""

import ast

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.text import parse_compact_count
from ledgerloom.functions.topics import topics_from_text


def written(number, style):
    """A known star count as pages show it."""
    if style == "thousands" and number % 100 == 0:
        return f"{number // 1000}.{number // 100 % 10}k"
    return f" {number:,} " if style == "commas" else str(number)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9999), st.sampled_from(["plain", "commas", "thousands"])), min_size=1, max_size=40))
def test_written_counts_read_back(spark, cases):
    numbers = [n * 100 if style == "thousands" else n for n, style in cases]
    texts = [written(n, style) for n, (_, style) in zip(numbers, cases)]
    # Thousands are multiplied in double precision and truncated: 129.7k is 129699.
    numbers = [int(float(t[:-1]) * 1000) if t.endswith("k") else n for t, n in zip(texts, numbers)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(parse_compact_count(F.col("t")).alias("v")).collect()] == numbers


def test_texts_that_are_no_counts(spark):
    df = spark.createDataFrame([(t,) for t in ("", "k", "1.2", "many", "1.2m", None)], "t string")
    assert [r.v for r in df.select(parse_compact_count(F.col("t")).alias("v")).collect()] == [None] * 6


labels = st.one_of(st.none(), st.text(alphabet="abcn-_ '\"é\\\\\n", max_size=6))


def clean(values):
    return [str(v) for v in values if v is not None and v != ""]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(labels, max_size=5), min_size=1, max_size=20))
def test_list_text_round_trips(spark, lists):
    # Written the way a data frame library writes a list column as text.
    texts = [repr(v) for v in lists]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(topics_from_text(F.col("t")).alias("v")).collect()]
    assert got == [clean(ast.literal_eval(t)) for t in texts]
