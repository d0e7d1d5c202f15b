"""Physical plans: pruned scans, pushed filters, and no Python evaluation in the analyses."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import bank, power, repos


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _has_python(plan: str) -> bool:
    return any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas"))


@pytest.mark.parametrize("key", list(bank.DAILY_ANALYSES))
def test_bank_scans_are_pruned_and_native(spark, sf_mid, key):
    df = bank.DAILY_ANALYSES[key](bank.load(spark, sf_mid), "2024-03-05")
    plan = _plan(df)
    assert not _has_python(plan)
    assert "EqualTo(snapshot_date,2024-03-05)" in plan.split("PushedFilters:", 1)[1]
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "Surname" not in read_schema and "RowNumber" not in read_schema


@pytest.mark.parametrize("key", list(power.REPORT_ANALYSES))
def test_power_analyses_are_native(spark, sf_mid, key):
    plan = _plan(power.analysis(power.load(spark, sf_mid), key))
    assert not _has_python(plan)
    assert "HashAggregate" in plan


@pytest.mark.parametrize("key", list(repos.DAILY_ANALYSES))
def test_repos_day_filter_pushed(spark, sf_mid, key):
    plan = _plan(repos.DAILY_ANALYSES[key](repos.load(spark, sf_mid), "2024-03-05"))
    assert not _has_python(plan)
    assert "StringStartsWith(fetched_at,2024-03-05)" in plan


def test_top_k_keeps_k_rows_per_task(spark, sf_mid):
    plan = _plan(repos.top_10_most_starred(repos.load(spark, sf_mid), "2024-03-05"))
    assert "TakeOrderedAndProject" in plan


def test_days_are_looked_up_without_a_join(spark, sf_small):
    customers = bank.load(spark, sf_small)
    listings = repos.load(spark, sf_small).withColumn("day", F.substring("fetched_at", 1, 10))
    for df in (bank.snapshot_changes(customers), bank.customer_history(customers), repos.top_10_trending(listings, by=("day",))):
        assert "Join" not in _plan(df)
