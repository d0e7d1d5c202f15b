"""Outages, weather correlation, balance bands, language trend and topic pairs against SQL and by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.plans import  repos


def test_a_listing_without_a_fetch_time_has_no_day_in_the_trend(spark):
    rows = [("Go", "2024-03-01T00:00:00+00:00"), ("Go", None), ("Rust", None)]
    got = repos.language_trend(spark.createDataFrame(rows, "language string, fetched_at string")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 1), "Go", 1, None)]
