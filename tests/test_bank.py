"""Bank analyses against their reference SQL, on regular and on dirty tables."""

import datetime as dt

import pytest
from pyspark.sql import Row

from ledgerloom.plans import bank
from tests.conftest import assert_same_as_sql

CASES = [
    (bank.distribution_by_geography, bank.DISTRIBUTION_BY_GEOGRAPHY_SQL),
    (bank.distribution_by_gender, bank.DISTRIBUTION_BY_GENDER_SQL),
    (bank.active_vs_inactive, bank.ACTIVE_VS_INACTIVE_SQL),
    (bank.high_credit_score_customers, bank.HIGH_CREDIT_SCORE_CUSTOMERS_SQL),
    (bank.churn_analysis, bank.CHURN_ANALYSIS_SQL),
    (bank.avg_salary_by_geography, bank.AVG_SALARY_BY_GEOGRAPHY_SQL),
    (bank.avg_age_by_geography, bank.AVG_AGE_BY_GEOGRAPHY_SQL),
    (bank.customer_segmentation_by_products, bank.CUSTOMER_SEGMENTATION_BY_PRODUCTS_SQL),
    (bank.balance_distribution, bank.BALANCE_DISTRIBUTION_SQL),
    (bank.tenure_analysis, bank.TENURE_ANALYSIS_SQL),
    (bank.churn_by_geography, bank.CHURN_BY_GEOGRAPHY_SQL),
    (bank.summary_stats, bank.SUMMARY_STATS_SQL),
    (bank.churn_trend, bank.CHURN_TREND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    tables_dir = request.getfixturevalue(which)
    df = bank.load(spark, tables_dir)
    assert_same_as_sql(fn(df), tables_dir, ["bank_customers"], sql)


def _edge_rows(spark):
    # Made-up customers for the test, chosen so that means land on rounding ties.
    cols = ["RowNumber", "CustomerId", "CreditScore", "Geography", "Gender", "Age", "Tenure",
            "Balance", "NumOfProducts", "IsActiveMember", "EstimatedSalary", "Exited"]
    data = [
        (1, 1, 700, "North", "Female", 30, 0, 0.0, 1, 1, 1000.0, 1),
        (2, 2, 699, "North", "Male", 41, 10, 100.0, 2, 0, 2000.0, 0),
        (3, 3, 850, "North", "Female", None, 5, 50.0, 1, 1, None, None),
        (4, 4, None, "South", None, 50, 3, None, 3, 0, 4000.0, 1),
        (5, 5, 400, None, "Male", 20, None, 250.0, None, None, 3000.0, 0),
    ]
    rows = [Row(**dict(zip(cols, r)), snapshot_date=dt.date(2024, 1, 1)) for r in data]
    return spark.createDataFrame(rows)


def test_hand_computed_edges(spark):
    df = _edge_rows(spark)
    assert [tuple(r) for r in bank.high_credit_score_customers(df).collect()] == [(700, 2, 40.0)]
    assert [tuple(r) for r in bank.churn_analysis(df).collect()] == [(True, 2, 40.0), (False, 2, 40.0)]
    assert [tuple(r) for r in bank.avg_salary_by_geography(df).collect()] == [
        ("South", 4000.0, 1), ("North", 1500.0, 2)]
    assert [tuple(r) for r in bank.balance_distribution(df).collect()] == [(0.0, 250.0, 100.0, 4)]
    assert [tuple(r) for r in bank.tenure_analysis(df).collect()] == [(0, 10, 4.5, 4)]
    assert [tuple(r) for r in bank.churn_by_geography(df).collect()] == [
        ("North", 3, 1, 33.33), ("South", 1, 1, 100.0)]
    # 35.25 and 662.25 are exact ties and round away from zero.
    assert [tuple(r) for r in bank.summary_stats(df).collect()] == [(5, 2, 35.3, 2500.0, 662.3)]


def test_empty_snapshot(spark):
    df = _edge_rows(spark)
    day = dt.date(2030, 1, 1)
    assert bank.churn_analysis(df, day).collect() == []
    assert bank.distribution_by_geography(df, day).collect() == []
    assert [tuple(r) for r in bank.high_credit_score_customers(df, day).collect()] == [(700, 0, None)]
    assert [tuple(r) for r in bank.balance_distribution(df, day).collect()] == [(None, None, None, 0)]


def test_credit_score_bands_cover_all_scored_rows(spark, sf_mid):
    df = bank.load(spark, sf_mid)
    bands = bank.credit_score_bands(df).collect()
    day = bank.snapshot(df).where("CreditScore IS NOT NULL")
    assert sum(r.customers for r in bands) == day.count()
    assert [r.band for r in bands] == sorted([r.band for r in bands], key=[b for _, b in bank.CREDIT_SCORE_BANDS].index)
