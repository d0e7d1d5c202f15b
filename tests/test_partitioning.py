"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import bank, power, repos


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _layouts(df):
    return [df.repartition(1), df.repartition(7), df.repartition(5, F.rand(seed=3))]


@pytest.mark.parametrize("key", list(bank.DAILY_ANALYSES))
def test_bank(spark, odd_dir, key):
    fn = bank.DAILY_ANALYSES[key]
    base = bank.load(spark, odd_dir)
    want = _rows(fn(base, "2024-03-03"))
    for df in _layouts(base):
        assert _rows(fn(df, "2024-03-03")) == want


@pytest.mark.parametrize("key", list(power.REPORT_ANALYSES))
def test_power(spark, odd_dir, key):
    base = power.load(spark, odd_dir)
    want = _rows(power.analysis(base, key))
    for df in _layouts(base):
        assert _rows(power.analysis(df, key)) == want


@pytest.mark.parametrize("key", list(repos.DAILY_ANALYSES))
def test_repos(spark, odd_dir, key):
    fn = repos.DAILY_ANALYSES[key]
    base = repos.load(spark, odd_dir)
    want = _rows(fn(base, "2024-03-04"))
    for df in _layouts(base):
        assert _rows(fn(df, "2024-03-04")) == want
