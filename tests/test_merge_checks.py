"""Keyed merges, load rules and row numbering: batch-by-batch equals one pass."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import checks, merge
from ledgerloom.plans import bank, power
from ledgerloom.schemas import POWER_COLUMNS, POWER_SCHEMA


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customer_upsert_day_by_day(spark, odd_dir):
    rows = bank.load(spark, odd_dir)
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    state = merge.bank_state(rows.where(F.col("snapshot_date") == days[0]))
    for d in days[1:]:
        state = merge.merge_bank_states(state, rows.where(F.col("snapshot_date") == d))
    assert _same(merge.bank_current(state), merge.customer_upsert(rows))


def test_readings_upsert_batches_and_replay(spark, odd_dir):
    rows = power.load(spark, odd_dir)
    cut = "2023-01-01"
    first = rows.where(F.col("received_at") < cut)
    second = rows.where(~(F.col("received_at") < cut))
    state = merge.readings_state(first)
    state = merge.merge_readings(state, second)
    replayed = merge.merge_readings(state, second)
    one_pass = merge.readings_state(rows)
    assert _same(state, one_pass) and _same(replayed, one_pass)
    keys = one_pass.groupBy("site_id", "datetime").count().where("count > 1").count()
    assert keys == 0


def _reading(site, ts, z1, received, temp="1.000"):
    return (site, ts, Decimal(temp), Decimal("50.00"), Decimal("0.100"), None, None,
            Decimal(z1), Decimal("1.00000"), Decimal("1.00000"), received)


def test_load_rules_and_quarantine(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    r = dt.datetime(2024, 1, 1, 1, 0)
    data = [
        _reading(1, t0, "10", r),
        _reading(1, t0, "10", r),  # exact copy: collapses
        _reading(2, t0, "10", r),
        _reading(2, t0, "11", r),  # same key, different value: both rejected
        _reading(2, t0, "12", r),
        _reading(1, None, "10", r),
        _reading(3, t0 - dt.timedelta(hours=1), "5", r),
    ]
    df = spark.createDataFrame(data, POWER_SCHEMA)
    counts = {x.rule: x.violations for x in checks.check_load_constraints(df).collect()}
    assert counts == {"datetime_null": 1, "key_repeated": 5, "value_out_of_range": 0}
    accepted, rejected = checks.load_readings(df)
    got = [(x.id, x.site_id, x.datetime) for x in accepted.orderBy("id").collect()]
    assert got == [(1, 3, t0 - dt.timedelta(hours=1)), (2, 1, t0)]
    reasons = sorted(x.reason for x in rejected.collect())
    assert reasons == ["datetime_null", "key_conflict", "key_conflict", "key_conflict"]


def test_text_values_out_of_range(spark):
    df = spark.createDataFrame(
        [("1", "2024-01-01 00:00:00", "123456.7"), ("1", "2024-01-01 01:00:00", "12.5")],
        "site_id string, datetime string, temperature string",
    ).withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
    counts = {x.rule: x.violations for x in checks.check_load_constraints(df).collect()}
    assert counts["value_out_of_range"] == 1


def test_row_ids_gapless_in_time_order(spark, odd_dir):
    rows = power.load(spark, odd_dir).repartition(5)
    ids = checks.assign_row_ids(rows)
    pdf = ids.toPandas()
    assert list(pdf.sort_values("id").id) == list(range(1, len(pdf) + 1))
    ordered = pdf.sort_values("id")
    keys = list(zip(ordered.datetime, ordered.site_id))
    assert keys == sorted(keys)
    assert len(pdf) == rows.where("datetime IS NOT NULL").count()
    assert set(ids.columns) == {"id", *POWER_COLUMNS}


def test_customer_table_merged_day_by_day(spark, odd_dir, scratch_dir):
    from ledgerloom.plans import keyed_tables

    rows = bank.load(spark, odd_dir)
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    table = f"{scratch_dir}/customers"
    for d in days:
        keyed_tables.merge_customers_into(spark, table, rows.where(F.col("snapshot_date") == d))
    keyed_tables.merge_customers_into(spark, table, rows.where(F.col("snapshot_date") == days[-1]))
    assert _same(keyed_tables.read_customers(spark, table), merge.customer_upsert(rows))


def test_readings_table_merged_by_batch_with_replay(spark, odd_dir, scratch_dir):
    from ledgerloom.plans import keyed_tables

    rows = power.load(spark, odd_dir)
    table = f"{scratch_dir}/readings"
    cuts = ["2022-07-01", "2023-01-01", "2023-07-01"]
    bounds = [None] + cuts + [None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("received_at") >= lo)
        if hi:
            cond = cond & (F.col("received_at") < hi)
        batches.append(rows.where(cond))
    for b in batches + [batches[1]]:
        keyed_tables.merge_readings_into(spark, table, b)
    assert _same(keyed_tables.read_readings(spark, table), merge.readings_state(rows))
