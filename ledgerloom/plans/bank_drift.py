"""Compare a newly downloaded bank export with the last stored day before it is landed.

A column that is suddenly empty, a mean that jumps or a spelling never seen before usually means that the export
changed, not the customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact
from ledgerloom.operators.shapes import day_value
from ledgerloom.schemas import BANK_COLUMNS, BANK_DOUBLE_COLUMNS, BANK_INTEGER_COLUMNS
from ledgerloom.session import shared_dir
from ledgerloom.sources.delimited import type_bank_fields
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.zip_csv import archives_missing_member, scan_zip_csv

COMPARED = BANK_COLUMNS[BANK_COLUMNS.index("Surname") :]


def _value(name: str) -> Column:
    """The value as text that is equal just where the values are; NaN is null."""
    if name in BANK_DOUBLE_COLUMNS:
        return F.nanvl(F.col(name), F.lit(None)) + F.lit(0.0)  # -0.0 becomes 0.0
    return F.col(name)


def column_drift(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Per compared column: null percentages, means, and distinct new values that no stored row has.

    Repeated lines count. Every column gets a row, also where a side has no rows; its figures are then null.
    All value sets are compared in one aggregation of (column, value), which tasks add up before the shuffle, so a
    value that most rows hold costs no more than a rare one.
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), _value(c).cast("string").alias("value")) for i, c in enumerate(COMPARED)
    ]))
    sides = [
        rows.select(entries.alias("e")).groupBy("e.position", "e.value").agg(F.count("*").alias("rows"))
        .select("position", "value", *(F.when(F.lit(side == kept), F.col("rows")).otherwise(0).alias(side) for side in ("new", "stored")))
        for rows, kept in ((new, "new"), (stored, "stored"))
    ]
    values = sides[0].unionByName(sides[1]).groupBy("position", "value").agg(
        F.sum("new").alias("new"), F.sum("stored").alias("stored")
    )
    numeric = F.col("position").isin([i for i, c in enumerate(COMPARED) if c in BANK_INTEGER_COLUMNS + BANK_DOUBLE_COLUMNS])
    number = F.when(numeric, exact(F.col("value").try_cast("double"), 6))
    figures = []
    for side in ("stored", "new"):
        filled = F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)).cast("double")
        total = F.sum(side).cast("double")
        figures += [
            (F.try_divide(total - filled, total) * 100).alias(f"{side}_null_percent"),
            F.try_divide(F.sum(number * F.col(side)).cast("double"), F.when(F.max(numeric), filled)).alias(f"{side}_mean"),
        ]
    unseen = F.count_if((F.col("new") > 0) & (F.col("stored") == 0) & F.col("value").isNotNull())
    found = values.groupBy("position").agg(*figures, unseen.alias("unseen_values"))
    names = new.sparkSession.createDataFrame(list(enumerate(COMPARED)), "position int, column_name string")
    return names.join(found, "position", "left").orderBy("position").select(
        "column_name", "stored_null_percent", "new_null_percent", "stored_mean", "new_mean",
        F.coalesce("unseen_values", F.lit(0)).alias("unseen_values"),
    )


def export_drift(archives: DataFrame, stored: DataFrame, day=None) -> tuple[DataFrame, DataFrame]:
    """The drift of day ``day`` (default: the latest archived) against the latest stored day before it,
    and the day's archives that lack their named member."""
    day = archives.agg(F.max("snapshot_date")).first()[0] if day is None else day
    todays = archives.where(F.col("snapshot_date") == day_value(day))
    earlier = stored.where(F.col("snapshot_date") < day_value(day))
    last = earlier.where(F.col("snapshot_date") == earlier.select(F.max("snapshot_date")).scalar())
    return column_drift(type_bank_fields(scan_zip_csv(todays)), last), archives_missing_member(todays)


def run_export_drift(spark: SparkSession, tables_dir: str, missing_dir: str | None = None) -> DataFrame:
    """The latest export's drift; archives without their member are listed in ``missing_dir``."""
    drift, missing = export_drift(read_table(spark, tables_dir, "bank_archives"), read_table(spark, tables_dir, "bank_customers"))
    missing.write.mode("overwrite").parquet(missing_dir or shared_dir(spark, "archives-missing-member"))
    return drift
