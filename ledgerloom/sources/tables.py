"""Readers for the landed Parquet tables, with the declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder; pruning and pushdown stay with Spark."""
    return spark.read.parquet(table_path(tables_dir, name))
