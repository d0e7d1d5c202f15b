"""Keyed tables kept current by merging new data into them.

* Customers: one row per CustomerId. Each merge writes a new version
  directory (``version=N``) and marks it committed only after the write
  succeeded; readers take the newest committed version. A failed merge leaves
  the previous version in place, and merging the same day again changes nothing.
* Readings: one row per (site_id, datetime), partitioned by reading day.
  A batch rewrites only the days it touches (dynamic partition overwrite); the
  merged days are checkpointed first, so the job never reads the files it is
  replacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import merge
from ledgerloom.schemas import POWER_COLUMNS
from ledgerloom.session import ensure_checkpoint_dir, hadoop_path


def _fs(spark: SparkSession, path: str):
    return hadoop_path(spark, path)


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_COMMITTED")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


# ------------------------------------------------------------- customers


def merge_customers_into(spark: SparkSession, table_dir: str, new_rows: DataFrame) -> int:
    """Fold bank rows (one or more days) into the customer state table; returns the new version."""
    versions = _committed_versions(spark, table_dir)
    if versions:
        current = spark.read.parquet(f"{table_dir}/version={versions[-1]}")
        state = merge.merge_bank_states(current, new_rows)
    else:
        state = merge.bank_state(new_rows)
    version = (versions[-1] + 1) if versions else 1
    path = f"{table_dir}/version={version}"
    state.write.mode("overwrite").parquet(path)
    fs, marker = _fs(spark, f"{path}/_COMMITTED")
    fs.create(marker, True).close()
    return version


def read_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current customer rows from the newest committed version."""
    versions = _committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed customer table under {table_dir}")
    return merge.bank_current(spark.read.parquet(f"{table_dir}/version={versions[-1]}"))


# -------------------------------------------------------------- readings


def merge_readings_into(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Fold a batch of readings into the keyed readings table, rewriting only touched days."""
    batch = batch.select(*POWER_COLUMNS).where(F.col("datetime").isNotNull())
    fs, p = _fs(spark, table_dir)
    if fs.exists(p):
        # The days become literals, so the scan opens only their folders.
        days = [r.day for r in batch.select(F.to_date("datetime").alias("day")).distinct().collect()]
        current = spark.read.parquet(table_dir).where(F.col("day").isin(days)).select(*POWER_COLUMNS)
        merged = merge.readings_state(current.unionByName(batch))
    else:
        merged = merge.readings_state(batch)
    ensure_checkpoint_dir(spark)
    merged = merged.withColumn("day", F.to_date("datetime")).checkpoint(eager=True)
    # Range partitioning keeps each task on a contiguous run of days (one file per day and
    # task) while still splitting a heavy day across several tasks.
    (
        merged.repartitionByRange("day", "site_id", "datetime").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_dir)
    )


def read_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*POWER_COLUMNS)
