"""Loading jobs over the landed tables: archive extraction, load checks, keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators import checks
from ledgerloom.plans import bank, power
from ledgerloom.session import shared_dir
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.zip_csv import scan_zip_csv


def run_scan_zip_csv(spark, tables_dir) -> DataFrame:
    return scan_zip_csv(read_table(spark, tables_dir, "bank_archives"))


def run_check_load_constraints(spark, tables_dir) -> DataFrame:
    return checks.check_load_constraints(power.load(spark, tables_dir))


def run_assign_row_ids(spark, tables_dir) -> DataFrame:
    return checks.assign_row_ids(power.load(spark, tables_dir))


def load_power_table(spark, readings: DataFrame, table_dir: str) -> dict:
    """Load readings into the keyed readings table under ``table_dir``.

    Writes ``readings`` (accepted rows, numbered) and ``quarantine`` (rejected
    rows with their reason) and returns the rule counts, computed before
    anything is written.
    """
    counts = checks.check_load_constraints(readings).collect()
    accepted, rejected = checks.load_readings(readings)
    accepted.write.mode("overwrite").parquet(f"{table_dir}/readings")
    rejected.write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    return {r.rule: r.violations for r in counts}


def run_power_load_readings(spark, tables_dir, table_dir=None) -> DataFrame:
    table_dir = table_dir or shared_dir(spark, "readings-table")
    load_power_table(spark, power.load(spark, tables_dir), table_dir)
    return spark.read.parquet(f"{table_dir}/readings")


def run_power_readings_upsert(spark, tables_dir, table_dir=None) -> DataFrame:
    """All readings merged into a keyed readings table, which is then read back."""
    from ledgerloom.plans import keyed_tables

    table_dir = table_dir or shared_dir(spark, "readings-keyed")
    keyed_tables.merge_readings_into(spark, table_dir, power.load(spark, tables_dir))
    return keyed_tables.read_readings(spark, table_dir)


def run_bank_customer_upsert(spark, tables_dir, table_dir=None) -> DataFrame:
    """All bank snapshots merged into the current-state customer table, read back."""
    from ledgerloom.plans import keyed_tables

    table_dir = table_dir or shared_dir(spark, "customers")
    keyed_tables.merge_customers_into(spark, table_dir, bank.load(spark, tables_dir))
    return keyed_tables.read_customers(spark, table_dir)
