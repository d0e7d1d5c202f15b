"""Meter sites over months: lasting changes of their level, and the typical shapes of their day.

Both start from means per site and day or hour, added up in tasks first. What one task then gets of a site is as long as
its history in days, however many readings it has.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.power import total_consumption
from ledgerloom.session import shared_dir
from ledgerloom.sources.tables import read_table

PROFILES = 4
STARTS = 8
SAME_COST = 1e-9


def _mean_total() -> Column:
    return (F.sum(total_consumption()).cast("double") / F.count(total_consumption())).alias("level")


def _known(loads: DataFrame) -> DataFrame:
    return loads.where(F.col("datetime").isNotNull() & total_consumption().isNotNull())


def cuts(levels: np.ndarray) -> list[int]:
    """Where to cut the levels into runs: least squared distance from the runs' means, plus 1 per cut.

    Levels are relative to their mean. On a tie there are fewer cuts, then earlier ones.
    """
    n = len(levels)
    x = levels / levels.mean() - 1
    sums, squares = (np.append(0, np.cumsum(v)) for v in (x, x * x))
    cost, count, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = count[n] = -1  # the last run needs no cut behind it
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        run = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = run + cost[ends] + 1
        best = ends[total <= total.min() + SAME_COST]
        following[i] = best[np.argmin(count[best])]
        cost[i], count[i] = total[following[i] - i - 1], count[following[i]] + 1
    out, at = [], following[0]
    while at < n:
        out.append(int(at))
        at = following[at]
    return out


def _shifts(site: pd.DataFrame) -> pd.DataFrame:
    site = site.sort_values("day")
    levels = site["level"].to_numpy()
    found = cuts(levels) if levels.mean() else []
    means = [levels[a:b].mean() for a, b in zip([0, *found], [*found, len(levels)], strict=True)]
    return pd.DataFrame({
        "site_id": site["site_id"].iloc[0], "shift_date": site["day"].to_numpy()[found],
        "level_before": means[:-1], "level_after": means[1:],
    })


def level_shifts(loads: DataFrame) -> DataFrame:
    """The days on which a site's daily mean consumption moved to a lastingly different level.

    Rows without a time or a zone are left out, days without rows skipped. A shift is relative to the site's mean
    level, so large and small sites are judged alike; a site that never consumes has none.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    daily = _known(loads).groupBy("site_id", F.to_date("datetime").alias("day")).agg(_mean_total())
    schema = "site_id long, shift_date date, level_before double, level_after double"
    return daily.groupBy("site_id").applyInPandas(_shifts, schema)


def day_shapes(loads: DataFrame) -> DataFrame:
    """Per site its mean consumption in each hour of the day over the mean of these 24; incomplete days are left out."""
    hourly = _known(loads).groupBy("site_id", F.hour("datetime").alias("hour")).agg(_mean_total())
    sites = hourly.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("hour", "level"))).alias("hours"))
    mean = F.aggregate("hours", F.lit(0.0), lambda total, h: total + h["level"]) / 24
    shape = F.transform("hours", lambda h: h["level"] / F.col("mean"))
    return sites.where(F.size("hours") == 24).withColumn("mean", mean).where("mean != 0").select("site_id", shape.alias("shape"))


def site_profiles(shapes: DataFrame, profiles: int = PROFILES) -> tuple[DataFrame, DataFrame]:
    """Each site's profile, numbered from 1 by smallest site_id, and the mean shape and sites of every profile.

    k-means is started several times and the closest grouping kept, as one start can end in a poor one. ``shapes`` is
    read many times, so it should be a written table.
    """
    k = min(profiles, shapes.select("shape").distinct().count())
    grouped = shapes.withColumn("prediction", F.lit(0))
    if k > 1:
        points = shapes.withColumn("features", array_to_vector("shape"))
        models = [KMeans(k=k, seed=seed, maxIter=60, tol=1e-7).fit(points) for seed in range(STARTS)]
        grouped = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    means = F.array(*(F.avg(F.col("shape")[h]) for h in range(24))).alias("mean_shape")
    groups = grouped.groupBy("prediction").agg(F.min("site_id").alias("first"), F.count("*").alias("sites"), means)
    order = groups.agg(F.sort_array(F.collect_list("first")).alias("firsts"))  # one entry per profile
    numbered = groups.join(F.broadcast(order)).withColumn("profile", F.array_position("firsts", F.col("first")).cast("int"))
    sites = grouped.join(numbered.select("prediction", "profile"), "prediction").select("site_id", "profile", "shape")
    return sites, numbered.select("profile", "sites", "mean_shape")


def run_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_shifts(read_table(spark, tables_dir, "site_loads"))


def run_site_profiles(spark: SparkSession, tables_dir: str, profiles_dir: str | None = None) -> DataFrame:
    """The profile of every site; the profiles' mean shapes are written to ``profiles_dir``."""
    base = shared_dir(spark, "site-profiles")
    day_shapes(read_table(spark, tables_dir, "site_loads")).write.parquet(f"{base}/shapes")
    sites, profiles = site_profiles(spark.read.parquet(f"{base}/shapes"))
    profiles.write.mode("overwrite").parquet(profiles_dir or f"{base}/profiles")
    return sites
