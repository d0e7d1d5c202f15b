"""Column expressions on single values, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.numeric import round_half_up
from ledgerloom.functions.timeparse import parse_utc_instant, wall_clock_micros


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r.x for r in df.select(expr(F.col("v")).alias("x")).collect()]


def test_instants_to_utc(spark):
    got = _one(spark, [
        "2024-03-04T20:39:10Z", "2024-03-04 20:39:10", "2024-03-04T20:39:10+02:00",
        "2024-03-04T20:39:10.250-05:30", "2024-02-30T00:00:00Z", "2024-03-04T24:00:00Z",
        "2024-03-04T20:39:60Z", "Mar 3", "yesterday", "NaT", "", None, "2024-03-04T20:39:10+0200",
    ], parse_utc_instant)
    assert got == [
        dt.datetime(2024, 3, 4, 20, 39, 10), dt.datetime(2024, 3, 4, 20, 39, 10),
        dt.datetime(2024, 3, 4, 18, 39, 10), dt.datetime(2024, 3, 5, 2, 9, 10, 250000),
        None, None, None, None, None, None, None, None, None,
    ]


def test_half_away_from_zero(spark):
    got = _one(spark, [2.675, -2.675, 35.25, 0.125, None], lambda c: round_half_up(c, 2), "v double")
    assert got == [2.68, -2.68, 35.25, 0.13, None]


def test_wall_clock_seconds_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York; as a wall-clock reading it still counts.
        got = _one(spark, [dt.datetime(2023, 3, 12, 2, 30)], wall_clock_micros, "v timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [int((dt.datetime(2023, 3, 12, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)]
