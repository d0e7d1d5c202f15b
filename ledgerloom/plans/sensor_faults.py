"""Readings that a faulty weather sensor must have produced, judged by the site's last four weeks.

One quantile sketch per site, date and measure is stored. A new day is judged by the merged sketches of the 28 dates
before it, so older readings aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans import power
from ledgerloom.session import shared_dir

MEASURES = ["temperature", "humidity", "wind_speed"]
WINDOW_DAYS = 28
SKETCH_SIZE = 1000  # ranks are off by about 0.3 percent
SPREADS = 3


def measured(readings: DataFrame) -> DataFrame:
    """One row per reading and measure with a value: ``site_id, day, measure, value`` and the reading's ``datetime``."""
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(8,3)").alias("value")) for m in MEASURES))
    rows = readings.where("datetime IS NOT NULL").select("site_id", "datetime", F.to_date("datetime").alias("day"), F.inline(values))
    return rows.where("value IS NOT NULL")


def daily_summaries(readings: DataFrame) -> DataFrame:
    """The values of each site, day and measure as a sketch; tasks summarise their own rows first."""
    sketch = F.expr(f"kll_sketch_agg_double(CAST(value AS DOUBLE), {SKETCH_SIZE})").alias("sketch")
    return measured(readings).groupBy("site_id", "measure", "day").agg(sketch)


def value_ranges(summaries: DataFrame) -> DataFrame:
    """Quartiles of the 28 dates before each stored day; days without any such value are left out."""
    before = Window.partitionBy("site_id", "measure").orderBy(F.unix_date("day")).rangeBetween(-WINDOW_DAYS, -1)
    merged = summaries.select(
        "site_id", "measure", "day", F.count("*").over(before).alias("days"),
        F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE})").over(before).alias("window"),
    )
    quartiles = F.expr("CASE WHEN days > 0 THEN kll_sketch_get_quantile_double(window, array(0.25D, 0.75D)) END")
    found = merged.withColumn("q", quartiles).where("q IS NOT NULL")
    return found.select("site_id", "measure", "day", *(F.col("q")[i].cast("decimal(8,3)").alias(q) for i, q in enumerate(["q1", "q3"])))


def judged(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every measured value beside its day's quartiles, and whether it lies three spreads or more outside them."""
    margin = (F.col("q3") - F.col("q1")) * SPREADS
    faulty = (F.col("value") < F.col("q1") - margin) | (F.col("value") > F.col("q3") + margin)
    return measured(readings).join(ranges, ["site_id", "measure", "day"]).withColumn("faulty", faulty)


def fault_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("site_id", "day", "measure", "q1", "q3").agg(
        F.count("*").alias("readings"), F.count_if("faulty").alias("faults")
    )


def run_sensor_faults(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Faults per site, day and measure. ``store`` gets the daily ``summaries`` and the ``faulty`` readings."""
    store = store or shared_dir(spark, "sensor-faults")
    readings = power.load(spark, tables_dir)
    daily_summaries(readings).write.mode("overwrite").parquet(f"{store}/summaries")
    values = judged(readings, value_ranges(spark.read.parquet(f"{store}/summaries")))
    values.where("faulty").drop("faulty").write.mode("overwrite").parquet(f"{store}/faulty")
    return fault_counts(values)
