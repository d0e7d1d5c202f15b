"""Extract only what a growing table of readings has gained since the last successful run.

A run lands its rows in a folder of its own and only then records the moment it reached. A run that fails leaves no
record: the next one starts from the same moment and replaces the folder, so no reading is lost or landed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import hadoop_path

RUN_SCHEMA = "run int, moment timestamp_ntz, landed long"


def finished_runs(spark: SparkSession, store: str) -> DataFrame:
    """``run``, the ``moment`` it reached and the rows it ``landed``, for every successful run."""
    fs, log = hadoop_path(spark, f"{store}/runs")
    return spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs") if fs.exists(log) else spark.createDataFrame([], RUN_SCHEMA)


def extract_new(source: DataFrame, store: str, moment: dt.datetime) -> int:
    """Land the source's rows that arrived since the last successful run and before ``moment``; returns their number.

    The range of ``received_at`` reaches the source's scan. How old a reading's own ``datetime`` is plays no part.
    """
    spark = source.sparkSession
    last = finished_runs(spark, store).orderBy(F.desc("run")).first()
    run = last.run + 1 if last else 1
    new = source.where(F.col("received_at") < F.lit(moment).cast("timestamp_ntz"))
    if last:
        new = new.where(F.col("received_at") >= F.lit(last.moment).cast("timestamp_ntz"))
    landing = f"{store}/readings/run={run}"
    new.withColumn("extracted_at", F.lit(moment).cast("timestamp_ntz")).write.mode("overwrite").parquet(landing)
    landed = spark.read.parquet(landing).count()
    spark.createDataFrame([(run, moment, landed)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return landed


def read_extracted(spark: SparkSession, store: str) -> DataFrame:
    """All rows that successful runs have landed, with the moment of their run as ``extracted_at``."""
    folders = [f"{store}/readings/run={r.run}" for r in finished_runs(spark, store).collect()]
    return spark.read.parquet(*folders)
