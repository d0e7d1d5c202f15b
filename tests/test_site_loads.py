"""Level shifts and day profiles of meter sites, on planted courses and against brute force."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import site_loads
from ledgerloom.sources.tables import read_table


def table(spark, rows):
    """Made-up readings (site, time, load), a third of the load in each zone."""
    loads = spark.createDataFrame(rows, "site_id long, datetime timestamp_ntz, load double")
    return loads.select("site_id", "datetime", *((F.col("load") / 3).cast("decimal(12,5)").alias(f"power_consumption_zone{i}") for i in (1, 2, 3)))


def cheapest(levels):
    """Every way to cut, the first of the cheapest."""
    x = np.array(levels) / np.mean(levels)
    ways = [c for n in range(len(x)) for c in combinations(range(1, len(x)), n)]
    cost = lambda c: len(c) + sum(((r - r.mean()) ** 2).sum() for r in np.split(x, c))
    least = min(map(cost, ways))
    return next(list(c) for c in ways if cost(c) < least + 1e-9)


def test_cuts_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(40):
        levels = rng.choice([1.0, 1.2, 4.0, 9.0], 3).repeat(rng.integers(1, 5, 3)) + rng.normal(0, 0.1, 1)
        assert site_loads.cuts(levels) == cheapest(levels)
    assert site_loads.cuts(np.array([5.0])) == [] and site_loads.cuts(np.full(400, 7.0)) == []


def test_planted_shift_is_found_at_any_size(spark):
    day = dt.datetime(2024, 1, 1)
    rows = []
    for site, size in ((1, 1.0), (2, 1000.0), (3, 0.0), (4, 50.0)):
        for d in range(40):
            level = size * (3 if d >= 25 and site != 4 else 1)
            rows += [(site, day + dt.timedelta(d, h * 3600), level * (1 + h % 2)) for h in range(0, 24, 3) if d != 7]
    loads = table(spark, [*rows, (1, None, 9e5), (1, day, None)])
    got = site_loads.level_shifts(loads.union(loads)).orderBy("site_id").collect()
    assert [(r.site_id, r.shift_date) for r in got] == [(1, dt.date(2024, 1, 26)), (2, dt.date(2024, 1, 26))]
    assert got[1].level_after / got[1].level_before == pytest.approx(3, rel=1e-4)


def test_planted_profiles_are_separated(spark):
    day, rng = dt.datetime(2024, 1, 1), np.random.default_rng(1)
    courses = [1 + 0.8 * np.sin((np.arange(24) + shift) / 24 * 2 * np.pi) for shift in (0, 6, 12, 18)]
    rows = [
        (site, day + dt.timedelta(0, h * 3600), float(10 ** (site % 5) * courses[site % 4][h] * rng.uniform(0.97, 1.03)))
        for site in range(40) for h in range(24) if (site, h) != (39, 5)
    ]
    shapes = site_loads.day_shapes(table(spark, rows)).cache()
    sites, profiles = site_loads.site_profiles(shapes)
    assert {r.site_id: r.profile for r in sites.collect()} == {s: s % 4 + 1 for s in range(39)}
    assert sorted((r.profile, r.sites) for r in profiles.collect()) == [(1, 10), (2, 10), (3, 10), (4, 9)]
    assert site_loads.site_profiles(shapes.limit(0))[0].count() == 0
    few, _ = site_loads.site_profiles(shapes.where("site_id < 3"))
    assert sorted(r.profile for r in few.collect()) == [1, 2, 3]


def test_shapes_average_one(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        shapes = site_loads.day_shapes(read_table(spark, folder, "site_loads")).collect()
        assert shapes and all(len(r.shape) == 24 and np.mean(r.shape) == pytest.approx(1) for r in shapes)
