"""Distinct labels between days, and label communities, against plain Python."""

from collections import Counter, defaultdict

import pytest

from ledgerloom.plans import bank, repos, topics
from tests.conftest import assert_same_as_sql

PAIRS = "topic_a string, topic_b string, repositories long"


def test_estimates_for_all_ranges(spark, sf_mid):
    listings = repos.load(spark, sf_mid)
    by_day = defaultdict(set)
    for r in listings.select("fetched_at", "topics").collect():
        by_day[r.fetched_at[:10]] |= {t for t in r.topics or [] if t}
    got = {(str(r.from_day), str(r.to_day)): r.distinct_topics_estimate for r in topics.run_topics_between(spark, sf_mid).collect()}
    assert set(got) == {(a, b) for a in by_day for b in by_day if a <= b}
    for (a, b), n in got.items():
        assert n == pytest.approx(len(set().union(*(s for d, s in by_day.items() if a <= d <= b))), rel=0.05)


def test_days_without_labels_and_without_a_date(spark):
    rows = [("2024-03-01T00:00:00+00:00", None), ("2024-03-02T00:00:00+00:00", ["a", "", None, "A"]), ("yesterday", ["b"]), ("2024", ["c"])]
    listings = spark.createDataFrame(rows, "fetched_at string, topics array<string>")
    got = topics.topics_between(topics.daily_topic_sketches(listings)).orderBy("from_day", "to_day").collect()
    assert [r.distinct_topics_estimate for r in got] == [0, 2, 2]


def by_hand(pairs):
    weights, degree = Counter(), Counter()
    for a, b, n in pairs:
        weights[a, b] += n
        weights[b, a] += n
        degree[a] += n
        degree[b] += n
    both_ways, name = sum(weights.values()), {t: t for t in degree}
    while True:
        choice = {}
        for a in degree:
            close = [(-(both_ways * w) / (degree[a] * degree[b]), b) for (x, b), w in weights.items() if x == a]
            if close and min(close)[0] < -1:
                choice[a] = min(close)[1]
        joined = {b: a for a, b in choice.items() if choice.get(b) == a and a < b}
        if not joined:
            return name
        new = lambda c: joined.get(c, c)
        name = {t: new(c) for t, c in name.items()}
        before, weights, old, degree = weights, Counter(), degree, Counter()
        for c, d in old.items():
            degree[new(c)] += d
        for (a, b), w in before.items():
            if new(a) != new(b):
                weights[new(a), new(b)] += w


def test_communities_equal_a_plain_version(spark, sf_small):
    # Two made-up groups of labels with a weak tie between them, then the labels of a whole table.
    planted = [(a, b, 5) for g in ("abcd", "wxyz") for i, a in enumerate(g) for b in g[i + 1 :]] + [("a", "w", 1)]
    table = [tuple(r)[:3] for r in repos.topic_pairs(repos.load(spark, sf_small)).collect()]
    for pairs in (planted, table):
        frame = spark.createDataFrame(pairs, PAIRS).repartition(3)
        got = {r.topic: (r.community, r.labels) for r in topics.topic_communities(frame).collect()}
        want = by_hand(pairs)
        sizes = Counter(want.values())
        assert got == {t: (c, sizes[c]) for t, c in want.items()}
    assert set(by_hand(planted).values()) == {"a", "w"}
    assert topics.topic_communities(spark.createDataFrame([], PAIRS)).count() == 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_tenure_survival(spark, request, which):
    folder = request.getfixturevalue(which)
    got = bank.tenure_survival(bank.load(spark, folder))
    assert_same_as_sql(got, folder, ["bank_customers"], bank.TENURE_SURVIVAL_SQL, ordered=False)
    assert got.where("survival < 0 OR survival > 1").count() == 0
