"""Dated snapshots: ``{root}/{layer}/{source}/process_date=YYYY-MM-DD``.

Each day is one directory, so a rerun overwrites exactly that directory and
leaves every other day alone; readers filter on ``process_date`` and Spark
prunes to the one directory. Bronze and silver stores are Parquet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _day_text(day) -> str:
    if isinstance(day, (_dt.date, _dt.datetime)):
        return day.isoformat()[:10]
    return str(day)[:10]


def store_path(root: str, layer: str, source: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{source}"


def day_path(root: str, layer: str, source: str, day) -> str:
    return f"{store_path(root, layer, source)}/process_date={_day_text(day)}"


def write_snapshot(df: DataFrame, root: str, layer: str, source: str, day) -> str:
    """Replace day ``day`` of ``layer``/``source`` with ``df`` (which may be empty)."""
    path = day_path(root, layer, source, day)
    df.drop("process_date").write.mode("overwrite").parquet(path)
    return path


def write_snapshots(df: DataFrame, root: str, layer: str, source: str, date_col: str) -> str:
    """Write every day of ``df`` in one job, one directory per value of ``date_col``.

    Dynamic partition overwrite replaces only the days present in ``df``. Each task
    gets a run of days or a part of a large one, so a small day is one or two files.
    """
    path = store_path(root, layer, source)
    (
        df.withColumn("process_date", F.col(date_col).cast("date"))
        .repartitionByRange("process_date", F.xxhash64(*df.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("process_date")
        .parquet(path)
    )
    return path


def read_store(spark: SparkSession, root: str, layer: str, source: str, schema=None) -> DataFrame:
    """Every stored day of a source, with its ``process_date`` column."""
    reader = spark.read.option("basePath", store_path(root, layer, source))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(store_path(root, layer, source))


def read_snapshot(spark: SparkSession, root: str, layer: str, source: str, day, schema=None) -> DataFrame:
    """The stored rows of one day; other day directories are pruned, not read."""
    df = read_store(spark, root, layer, source, schema)
    return df.where(F.col("process_date") == F.lit(_day_text(day)).cast("date"))


def stored_days(spark: SparkSession, root: str, layer: str, source: str) -> list[str]:
    """Days present in a store, from the directory listing only."""
    from ledgerloom.session import hadoop_path

    fs, p = hadoop_path(spark, store_path(root, layer, source))
    if not fs.exists(p):
        return []
    days = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("process_date="):
            days.append(name.split("=", 1)[1])
    return sorted(days)
