"""Repository analyses against their reference SQL, plus hand-computed edge cases."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import parse_compact_count, stars_to_long
from ledgerloom.functions.topics import topics_from_text
from ledgerloom.plans import repos
from ledgerloom.schemas import REPO_SCHEMA
from tests.conftest import assert_same_as_sql

CASES = [
    (repos.top_10_most_starred, repos.TOP_10_MOST_STARRED_SQL, True),
    (repos.top_10_most_recent, repos.TOP_10_MOST_RECENT_SQL, True),
    (repos.distribution_by_language, repos.DISTRIBUTION_BY_LANGUAGE_SQL, True),
    (repos.top_10_topics, repos.TOP_10_TOPICS_SQL, True),
    (repos.avg_stars_by_language, repos.AVG_STARS_BY_LANGUAGE_SQL, True),
    (repos.top_10_trending, repos.TOP_10_TRENDING_SQL, True),
    (repos.top_10_prolific_owners, repos.TOP_10_PROLIFIC_OWNERS_SQL, True),
    (repos.summary_stats, repos.SUMMARY_STATS_SQL, True),
    (repos.new_per_day, repos.NEW_PER_DAY_SQL, True),
    (repos.listing_history, repos.LISTING_HISTORY_SQL, False),
    (repos.blank_missing_strings, repos.BLANK_MISSING_STRINGS_SQL, False),
    (repos.coerce_stars, repos.COERCE_STARS_SQL, False),
    (repos.normalize_topics, repos.NORMALIZE_TOPICS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = repos.load(spark, tables_dir)
    assert_same_as_sql(fn(df), tables_dir, ["repo_listings"], sql, ordered=ordered)


def _edge(spark):
    # Made-up repository records for the test.
    data = [
        ("a", "one", "a/one", "u1", "d", "Go", ["x", "y"], "1000", "2024-01-20T00:00:00Z", "2024-01-20T05:00:00+00:00"),
        ("a", "two", "a/two", "u2", "d", "Go", ["x"], "2000", "2024-01-19T23:59:59Z", "2024-01-20T05:00:00+00:00"),
        ("b", "three", "b/three", "u3", None, None, [], "4000", None, "2024-01-20T05:00:00+00:00"),
        ("c", "four", "c/four", "u4", "d", "Rust", ["x", ""], None, "2024-01-21T08:00:00Z", "2024-01-20T05:00:00+00:00"),
    ]
    return spark.createDataFrame(data, REPO_SCHEMA)


def names(df):
    return [r.full_name for r in df.collect()]


def test_hand_computed_edges(spark):
    df = _edge(spark)
    assert names(repos.top_10_most_starred(df)) == ["b/three", "a/two", "a/one"]
    assert names(repos.top_10_most_recent(df)) == ["c/four", "a/one", "a/two"]
    assert [tuple(r) for r in repos.top_10_topics(df).collect()] == [("x", 3), ("y", 1)]
    assert [tuple(r) for r in repos.avg_stars_by_language(df).collect()] == [("Go", 1500.0, 2)]
    trending = [(r.full_name, r.trending_score) for r in repos.top_10_trending(df).collect()]
    assert trending == [("a/one", 55.0), ("a/two", 50.0)]


def test_single_value_rules(spark):
    texts = ["1,234", "1.2K", "32.3k", "0", "", "k", "12.5", "1.2m", "Star 5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_compact_count(F.col("t")).alias("v")).collect()]
    assert got == [1234, 1200, 32299, 0, None, None, None, None, None, None]
    stars = ["12.7", "-3", " 15 ", "1e3", "1.2k", None, "n/a", "1d", ""]
    df = spark.createDataFrame([(t,) for t in stars], "t string")
    got = [r.v for r in df.select(stars_to_long(F.col("t")).alias("v")).collect()]
    assert got == [12, -3, 15, 1000, 0, 0, 0, 0, 0]


def test_topics_text_is_parsed_not_evaluated(spark):
    texts = ["['a', '', None]", "a,b", "[oops", None, '["x", \'y\']', "[]", "['it\\'s']",
             "[__import__('os')]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(topics_from_text(F.col("t")).alias("v")).collect()]
    assert got == [["a"], [], [], [], ["x", "y"], [], ["it's"], []]


def test_blank_keeps_lookalikes(spark):
    df = _edge(spark).withColumn("language", F.lit("Nonesuch"))
    assert {r.language for r in repos.blank_missing_strings(df).collect()} == {"Nonesuch"}
