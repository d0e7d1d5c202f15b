"""Approximate and learned results against exact counts and held-out labels."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import bank, repos
from ledgerloom.plans.prediction import churn_prediction


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_topics_within_five_percent(spark, request, which):
    df = repos.load(spark, request.getfixturevalue(which))
    got = {r.day: r.distinct_topics_estimate for r in repos.distinct_topics_approx(df).collect()}
    exact = {}
    for r in df.select(F.to_date(F.substring("fetched_at", 1, 10)).alias("d"), "topics").collect():
        exact.setdefault(r.d, set()).update(t for t in (r.topics or []) if t)
    assert set(got) == set(exact)
    for day, labels in exact.items():
        n = len(labels)
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_churn_model_on_held_out_day(spark, request, which):
    df = bank.load(spark, request.getfixturevalue(which))
    latest = df.agg(F.max("snapshot_date")).first()[0]
    scored = churn_prediction(df)
    labels = (
        df.where((F.col("snapshot_date") == latest) & F.col("Exited").isNotNull())
        .groupBy("CustomerId").agg(F.max(F.struct("RowNumber", "Exited")).alias("x"))
        .select("CustomerId", F.col("x.Exited").alias("y"))
    )
    rows = scored.join(labels, "CustomerId").collect()
    assert scored.count() == df.where(F.col("snapshot_date") == latest).select("CustomerId").distinct().count()
    probs = [r.churn_probability for r in rows]
    ys = [r.y for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert _auc(ys, probs) >= 0.68
    assert abs(sum(probs) / len(probs) - sum(ys) / len(ys)) <= 0.05
