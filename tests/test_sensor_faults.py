"""Weather sensor faults against exact quartiles of the four weeks before each day."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from ledgerloom.plans import power, sensor_faults
from ledgerloom.schemas import POWER_SCHEMA


def check(readings, got):
    """Every returned quartile is within one percent of ranks, and the faults are those of its limits."""
    rows = readings.toPandas()
    rows = rows[rows.datetime.notna()]
    rows["day"] = pd.to_datetime(rows.datetime).dt.normalize()
    expected = 0
    found = {(r.site_id, r.day, r.measure): r for r in got.collect()}
    for measure in sensor_faults.MEASURES:
        known = rows[rows[measure].notna()]
        for site, values in known.groupby("site_id"):
            for day, today in values.groupby("day"):
                before = values[(values.day < day) & (values.day >= day - pd.Timedelta(days=28))][measure].sort_values()
                if before.empty:
                    continue
                expected += 1
                r = found[site, day.date(), measure]
                for q, share in ((r.q1, 0.25), (r.q3, 0.75)):
                    low, high = (before < q).sum(), (before <= q).sum()
                    assert high > low and low - max(1, 0.01 * len(before)) <= share * len(before) <= high + max(1, 0.01 * len(before))
                margin = 3 * (r.q3 - r.q1)
                assert r.readings == len(today)
                assert r.faults == ((today[measure] < r.q1 - margin) | (today[measure] > r.q3 + margin)).sum()
    assert expected == len(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_exact_windows(spark, data_root, odd_dir, scratch_dir, folder):
    tables = f"{data_root}/{folder}"
    got = sensor_faults.run_sensor_faults(spark, tables, scratch_dir + "/store")
    check(power.load(spark, tables), got)
    faulty = spark.read.parquet(f"{scratch_dir}/store/faulty")
    assert faulty.count() == got.agg({"faults": "sum"}).first()[0]


def test_planted_fault(spark):
    def reading(day, temperature):
        time = dt.datetime(2024, 1, 1) + dt.timedelta(day)
        return (1, time, temperature if temperature is None else Decimal(temperature), *[None] * 7, time)

    # Made-up temperatures: a steady month, an error code, then a day too far from any other.
    rows = [reading(d, 10 + d % 3) for d in range(28)] + [reading(28, -9999), reading(28, 11), reading(90, 500)]
    readings = spark.createDataFrame(rows, POWER_SCHEMA)
    values = sensor_faults.judged(readings, sensor_faults.value_ranges(sensor_faults.daily_summaries(readings)))
    got = {r.day: (r.readings, r.faults) for r in sensor_faults.fault_counts(values).collect()}
    assert got[dt.date(2024, 1, 29)] == (2, 1) and dt.date(2024, 3, 31) not in got and len(got) == 28
