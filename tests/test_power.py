"""Power analyses against their reference SQL, plus hand-computed edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.plans import power
from ledgerloom.schemas import POWER_SCHEMA
from tests.conftest import assert_same_as_sql

FINISHED = [
    ("total_energy_per_zone", power.TOTAL_ENERGY_PER_ZONE_SQL),
    ("total_energy_all_zones", power.TOTAL_ENERGY_ALL_ZONES_SQL),
    ("average_consumption_per_zone", power.AVERAGE_CONSUMPTION_PER_ZONE_SQL),
    ("energy_distribution_percentage", power.ENERGY_DISTRIBUTION_PERCENTAGE_SQL),
    ("highest_temperature_all_time", power.HIGHEST_TEMPERATURE_ALL_TIME_SQL),
    ("lowest_temperature_all_time", power.LOWEST_TEMPERATURE_ALL_TIME_SQL),
    ("max_temperature_by_month", power.MAX_TEMPERATURE_BY_MONTH_SQL),
    ("min_temperature_by_month", power.MIN_TEMPERATURE_BY_MONTH_SQL),
    ("temperature_statistics", power.TEMPERATURE_STATISTICS_SQL),
    ("humidity_statistics", power.HUMIDITY_STATISTICS_SQL),
    ("wind_speed_statistics", power.WIND_SPEED_STATISTICS_SQL),
    ("average_consumption_by_hour", power.AVERAGE_CONSUMPTION_BY_HOUR_SQL),
    ("peak_consumption_hour", power.PEAK_CONSUMPTION_HOUR_SQL),
    ("average_consumption_by_month", power.AVERAGE_CONSUMPTION_BY_MONTH_SQL),
    ("summary", power.SUMMARY_SQL),
]

DIRECT = [
    (power.derive_time_parts, power.DERIVE_TIME_PARTS_SQL, False),
    (power.derive_total_consumption, power.DERIVE_TOTAL_CONSUMPTION_SQL, False),
    (power.site_daily_energy, power.SITE_DAILY_ENERGY_SQL, True),
    (power.late_arrivals, power.LATE_ARRIVALS_SQL, True),
    (power.site_peak_hour, power.SITE_PEAK_HOUR_SQL, True),
]


@pytest.mark.parametrize("key,sql", FINISHED, ids=[k for k, _ in FINISHED])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_analyses_match_sql(spark, request, which, key, sql):
    tables_dir = request.getfixturevalue(which)
    df = power.load(spark, tables_dir)
    assert_same_as_sql(power.analysis(df, key), tables_dir, ["power_readings"], sql)


@pytest.mark.parametrize("fn,sql,ordered", DIRECT, ids=[d[0].__name__ for d in DIRECT])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_per_row_and_site_match_sql(spark, request, which, fn, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = power.load(spark, tables_dir)
    assert_same_as_sql(fn(df), tables_dir, ["power_readings"], sql, ordered=ordered)


def _edge(spark, zero=False):
    def row(ts, t, h, w, z1, z2, z3):
        zs = [Decimal(0) if zero else (None if z is None else Decimal(z)) for z in (z1, z2, z3)]
        return (1, ts, None if t is None else Decimal(t), Decimal(h), Decimal(w), None, None, *zs, ts)

    data = [
        row(dt.datetime(2017, 1, 1, 0), "5", "70", "0.1", "10", "20", "30"),
        row(dt.datetime(2017, 1, 1, 1), "-2", "80", "0.2", "30", "20", "10"),
        row(dt.datetime(2017, 2, 1, 2), None, "90", "0.3", "40", None, "20"),
        row(dt.datetime(2018, 1, 1, 3), "9", "60", "0.4", "10", "10", "10"),
    ]
    return spark.createDataFrame(data, POWER_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hand_computed_edges(spark):
    df = _edge(spark)
    assert rows(power.analysis(df, "total_energy_per_zone")) == [(90.0, 50.0, 70.0)]
    assert rows(power.analysis(df, "total_energy_all_zones")) == [(150.0,)]
    assert rows(power.analysis(df, "energy_distribution_percentage")) == [(60.0, 33.33, 46.67)]
    assert rows(power.analysis(df, "max_temperature_by_month")) == [(1, 9.0), (2, None)]
    assert rows(power.analysis(df, "average_consumption_by_month")) == [(1, 50.0), (2, None)]
    assert rows(power.analysis(df, "peak_consumption_hour")) == [(0, 60.0)]
    assert rows(power.analysis(df, "summary")) == [(4, 2, "2017-01-01 00:00:00", "2018-01-01 03:00:00")]


def test_all_zero_zones_give_no_distribution(spark):
    df = _edge(spark, zero=True)
    assert power.analysis(df, "energy_distribution_percentage").collect() == []


def test_rollup_merges_like_one_pass(spark, sf_mid):
    df = power.load(spark, sf_mid)
    a = df.where("received_at < '2023-01-01'")
    b = df.where("NOT (received_at < '2023-01-01')")
    merged = power.merge_rollups(power.rollup(a), power.rollup(b))
    for key, fn in power.REPORT_ANALYSES.items():
        assert rows(fn(merged)) == rows(fn(power.rollup(df))), key


def test_quantiles_within_one_percent_of_rank(spark, sf_mid):
    df = power.load(spark, sf_mid)
    got = {r.site_id: r for r in power.total_quantiles_approx(df).collect()}
    pdf = df.toPandas()
    pdf["t"] = (pdf.power_consumption_zone1 + pdf.power_consumption_zone2 + pdf.power_consumption_zone3)
    for site, g in pdf.dropna(subset=["t"]).groupby("site_id"):
        vals = sorted(float(v) for v in g.t)
        n = len(vals)
        r = got[site]
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = vals[max(0, int(q * n - 0.01 * n) - 1)]
            hi = vals[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= v <= hi
        assert r.p50 <= r.p95
