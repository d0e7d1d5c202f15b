"""Load forecasts: held against the recorded last week, and blind to it."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerloom.plans import forecast, power

SCHEMA = "site_id long, datetime timestamp_ntz, power_consumption_zone1 decimal(12,5), power_consumption_zone2 decimal(12,5), power_consumption_zone3 decimal(12,5)"


def _error(forecasts, readings):
    total = power.total_consumption()
    actual = readings.where(total > 0).groupBy(
        "site_id", F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.avg(total).cast("double").alias("actual"))
    both = forecasts.join(actual, ["site_id", "hour_start"])
    return both.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))) / F.sum("actual")).first()[0]


def test_last_week_is_forecast_within_ten_percent(spark, sf_small, sf_mid, odd_dir):
    for folder in (sf_small, sf_mid, odd_dir):
        got = forecast.run_load_forecast(spark, folder)
        readings = power.load(spark, folder)
        assert got.count() == 168 * readings.select("site_id").distinct().count()
        assert got.where("forecast IS NULL").count() == 0
        assert _error(got, readings) < 0.10


def test_a_new_level_and_a_weekly_course_are_followed(spark):
    hours = pd.date_range("2023-01-02", periods=24 * 7 * 30, freq="h")
    load = 300 + 100 * np.sin(np.arange(len(hours)) / 24 * 2 * np.pi) - 80 * (hours.dayofweek >= 5)
    load = np.where(hours >= "2023-05-01", load * 2, load)
    rows = [(7, t.to_pydatetime(), *[float(x) / 3] * 3) for t, x in zip(hours, load, strict=True)]
    readings = spark.createDataFrame(rows, "site_id long, datetime timestamp_ntz, a double, b double, c double")
    readings = readings.select("site_id", "datetime", *(F.col(c).cast("decimal(12,5)").alias(z) for c, z in zip("abc", power.ZONES, strict=True)))
    got = forecast.forecast_week(forecast.hourly_loads(readings), weeks_back=1)
    assert _error(got, readings) < 0.10


def test_only_earlier_readings_count(spark, sf_small):
    readings = power.load(spark, sf_small)
    last = readings.groupBy("site_id").agg(F.date_trunc("hour", F.max("datetime")).cast("timestamp_ntz").alias("end"))
    week = F.col("datetime") >= F.col("end") - F.expr("INTERVAL 167 HOURS")
    changed = readings.join(last, "site_id").withColumn(
        power.Z1, F.when(week, F.lit(9)).otherwise(F.col(power.Z1)).cast("decimal(12,5)")
    )
    a, b = (forecast.forecast_week(forecast.hourly_loads(x), weeks_back=1) for x in (readings, changed))
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_sites_without_earlier_totals(spark):
    at = dt.datetime.fromisoformat
    rows = [
        (1, at("2024-01-01 05:10"), 1, 1, 1),  # nothing before its week
        (2, at("2023-01-01 05:10"), 1, None, 1), (2, at("2024-01-01 05:10"), 1, 1, 1),  # no total before it
        (3, at("2023-01-01 05:10"), 0, 0, 0), (3, at("2024-01-01 05:59"), 1, 1, 1), (3, None, 5, 5, 5),  # only an outage
        (4, at("2023-01-01 05:10"), 2, 2, 2), (4, at("2024-01-01 05:59"), None, 1, 1),
    ]
    readings = spark.createDataFrame([(s, t, *(x if x is None else Decimal(x) for x in z)) for s, t, *z in rows], SCHEMA)
    got = forecast.forecast_week(forecast.hourly_loads(readings), weeks_back=1).toPandas()
    assert got.groupby("site_id").size().to_dict() == {3: 168, 4: 168}
    assert (got[got.site_id == 3].forecast == 0).all() and (got[got.site_id == 4].forecast > 0).all()
    assert (got.hour_start.min(), got.hour_start.max()) == (at("2023-12-25 06:00"), at("2024-01-01 05:00"))

