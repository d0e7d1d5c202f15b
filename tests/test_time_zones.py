"""Results do not depend on the session time zone."""

import pytest

from ledgerloom.plans import power, repos

ZONE_SENSITIVE = [
    lambda spark, d: power.late_arrivals(power.load(spark, d)),
    lambda spark, d: power.site_reading_gaps(power.load(spark, d)),
    lambda spark, d: power.site_daily_energy(power.load(spark, d)),
    lambda spark, d: power.analysis(power.load(spark, d), "summary"),
    lambda spark, d: repos.top_10_trending(repos.load(spark, d)),
    lambda spark, d: repos.top_10_most_recent(repos.load(spark, d)),
]


@pytest.mark.parametrize("i", range(len(ZONE_SENSITIVE)))
def test_same_in_every_zone(spark, odd_dir, i):
    fn = ZONE_SENSITIVE[i]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in fn(spark, odd_dir).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
