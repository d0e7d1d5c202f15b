"""Data-quality queries against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import bank, power, repos
from tests.conftest import assert_same_as_sql

CASES = [
    (bank.geography_variants, bank.GEOGRAPHY_VARIANTS_SQL, "bank_customers", bank.load),
    (repos.owner_mismatch, repos.OWNER_MISMATCH_SQL, "repo_listings", repos.load),
    (power.site_reading_gaps, power.SITE_READING_GAPS_SQL, "power_readings", power.load),
    (power.zone_share_by_site, power.ZONE_SHARE_BY_SITE_SQL, "power_readings", power.load),
]


@pytest.mark.parametrize("fn,sql,table,load", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, table, load):
    tables_dir = request.getfixturevalue(which)
    assert_same_as_sql(fn(load(spark, tables_dir)), tables_dir, [table], sql, ordered=True)


def test_variants_pick_most_used_spelling(spark):
    import datetime as dt

    day = dt.date(2024, 3, 1)
    # Made-up spellings for the test.
    df = spark.createDataFrame(
        [(day, "Norland"), (day, "Norland"), (day, "norland "), (day, "Estavia"), (day, None)],
        "snapshot_date date, Geography string",
    )
    got = [(r.country, r.spelling, r.rows, r.canonical) for r in bank.geography_variants(df).collect()]
    assert got == [("estavia", "Estavia", 1, "Estavia"), ("norland", "Norland", 2, "Norland"),
                   ("norland", "norland ", 1, "Norland")]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_customer_history_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = bank.customer_history(bank.load(spark, tables_dir))
    assert_same_as_sql(got, tables_dir, ["bank_customers"], bank.CUSTOMER_HISTORY_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_snapshot_changes_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = bank.snapshot_changes(bank.load(spark, tables_dir))
    assert_same_as_sql(got, tables_dir, ["bank_customers"], bank.SNAPSHOT_CHANGES_SQL, ordered=False)


def test_customer_history_versions(spark):
    import datetime as dt

    d = [dt.date(2024, 3, i) for i in range(1, 5)]
    # Made-up customer lines for the test: a change, a missing day, a return.
    rows = [
        (1, 7, "A", 600, d[0]), (1, 7, "A", 600, d[1]), (1, 7, "A", 650, d[2]), (1, 7, "A", 650, d[3]),
        (1, 8, "B", 500, d[0]), (1, 8, "B", 500, d[2]),
        (1, 9, "C", 400, d[0]),
    ]
    df = spark.createDataFrame(rows, "RowNumber long, CustomerId long, Surname string, CreditScore long, snapshot_date date")
    for c in bank.COMPARED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = [(r.CustomerId, r.version, r.valid_from.day, r.valid_to.day, r.is_current)
           for r in bank.customer_history(df).collect()]
    assert got == [(7, 1, 1, 2, False), (7, 2, 3, 4, True), (8, 1, 1, 1, False), (8, 2, 3, 3, False), (9, 1, 1, 1, False)]
