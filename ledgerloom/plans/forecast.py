"""Forecast each meter site's hourly consumption one week ahead.

Readings are first summed per site and clock hour, in tasks and then across them, so a site with a third of all readings
costs one row per hour like any other. Each site's hours are then fitted with a daily, weekly and yearly course by
regularised least squares, and the result is scaled to the site's level in its last weeks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timeparse import wall_clock_micros
from ledgerloom.plans import power
from ledgerloom.session import shared_dir

WEEK = 168
YEAR = 365.2425 * 24
# Period in hours and number of harmonics of each course.
COURSES = ((24, 4), (WEEK, 3), (YEAR, 2))
PENALTY = 3.0  # readings' worth of doubt about every harmonic
LEVEL_HOURS = 8 * WEEK
LEVEL_DOUBT = 100.0
HOUR_MICROS = 3_600_000_000


def hourly_loads(readings: DataFrame) -> DataFrame:
    """Per site and clock hour: rows with a total, and the number and sum of totals above 0.

    Hours are counted from 1970-01-01 00:00. Rows without a ``datetime`` are left out.
    """
    total = power.total_consumption()
    hour = F.floor(wall_clock_micros(F.col("datetime")) / HOUR_MICROS).alias("hour")
    return readings.where("datetime IS NOT NULL").groupBy("site_id", hour).agg(
        F.count(total).alias("known"), F.count_if(total > 0).alias("readings"),
        F.coalesce(F.sum(F.when(total > 0, total)).cast("double"), F.lit(0.0)).alias("load"),
    )


def course_terms(hours: np.ndarray, longest: float) -> np.ndarray:
    """A constant and the harmonics of every course of at most ``longest`` hours, one row per hour."""
    angles = [2 * np.pi * k * hours / period for period, n in COURSES if period <= longest for k in range(1, n + 1)]
    return np.stack([np.ones(len(hours)), *(f(a) for a in angles for f in (np.sin, np.cos))], axis=1)


def expected_loads(hours: np.ndarray, readings: np.ndarray, loads: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The expected mean total of a reading in the wanted hours, learned from hourly sums of earlier readings."""
    if not readings.sum():
        return np.zeros(len(wanted))
    mean = loads.sum() / readings.sum()
    known = wanted[0] - hours[0]  # a course has to be seen whole before it can be told from a new level
    terms = course_terms(hours, known)
    doubt = np.full(terms.shape[1], PENALTY)
    doubt[0] = 1e-9
    # The squared error of an hour's mean counts once per reading in it.
    weighted = terms * readings[:, None]
    fit = np.linalg.solve(terms.T @ weighted + np.diag(doubt), terms.T @ (loads - mean * readings))
    lately = hours >= wanted[0] - LEVEL_HOURS
    fitted = np.maximum(mean + terms[lately] @ fit, 0) @ readings[lately]
    level = (loads[lately].sum() + LEVEL_DOUBT * mean) / (fitted + LEVEL_DOUBT * mean)
    return np.maximum(mean + course_terms(wanted, known) @ fit, 0) * level


def _site_forecast(weeks_back: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def forecast(site: pd.DataFrame) -> pd.DataFrame:
        start = int(site["hour"].max()) + 1 - weeks_back * WEEK
        wanted = np.arange(start, start + WEEK)
        past = site[(site["hour"] < start) & (site["known"] > 0)].sort_values("hour")
        if past.empty:
            wanted = wanted[:0]
        found = expected_loads(*(past[c].to_numpy(dtype=float) for c in ("hour", "readings", "load")), wanted)
        return pd.DataFrame({"site_id": site["site_id"].iloc[0], "hour": wanted, "forecast": found})

    return forecast


def forecast_week(hourly: DataFrame, weeks_back: int = 0) -> DataFrame:
    """``site_id, hour_start, forecast`` for the 168 hours after each site's latest hour.

    With ``weeks_back`` the week begins that many weeks earlier, and nothing from then on is used: a forecast to hold
    against what happened. Sites without any known total before the week are left out. A site's group holds a row
    per hour of its history, whatever its number of readings.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    found = hourly.groupBy("site_id").applyInPandas(_site_forecast(weeks_back), "site_id long, hour long, forecast double")
    start = F.timestamp_add("HOUR", F.col("hour").cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return found.select("site_id", start.alias("hour_start"), "forecast")


def run_load_forecast(spark: SparkSession, tables_dir: str, forecast_dir: str | None = None) -> DataFrame:
    """Forecasts of every site's last recorded week; those of the week to come are written to ``forecast_dir``."""
    base = shared_dir(spark, "load-forecast")
    hourly_loads(power.load(spark, tables_dir)).write.parquet(f"{base}/hourly")
    hourly = spark.read.parquet(f"{base}/hourly")
    forecast_week(hourly).write.mode("overwrite").parquet(forecast_dir or f"{base}/next-week")
    return forecast_week(hourly, weeks_back=1)
