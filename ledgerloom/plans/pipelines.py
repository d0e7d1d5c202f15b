"""Daily jobs: land a source as bronze day D, compute its analyses, publish silver day D.

Every write replaces exactly one day directory, so rerunning a day gives the
same store. The landed day is read back from bronze (partition-pruned). Bank
and power reduce it to their small report rollup, and repositories parse their
text columns once. That input stays in memory-and-disk storage while the
analyses run, and the report itself is a handful of rows. The silver rebuild
runs the same analyses for every stored day in one pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import html_extract
from ledgerloom.plans import bank, power, repos
from ledgerloom.plans.reports import (
    ARRAY, BY_HOUR, BY_MONTH, CHURN, OBJECT, SCALAR, read_report, report_rows, write_report, write_reports,
)
from ledgerloom.schemas import BANK_SCHEMA, POWER_SCHEMA, REPO_SCHEMA
from ledgerloom.sources import snapshots
from ledgerloom.sources.delimited import type_bank_fields
from ledgerloom.sources.html_cards import html_cards
from ledgerloom.sources.zip_csv import archives_missing_member, scan_zip_csv

BANK_SOURCE, POWER_SOURCE, REPOS_SOURCE = "file", "db", "web"

BANK_SHAPES = {
    "distribution_by_geography": ARRAY,
    "distribution_by_gender": ARRAY,
    "active_vs_inactive": ARRAY,
    "high_credit_score_customers": OBJECT,
    "churn_analysis": CHURN,
    "avg_salary_by_geography": ARRAY,
    "avg_age_by_geography": ARRAY,
    "customer_segmentation_by_products": ARRAY,
    "balance_distribution": OBJECT,
    "tenure_analysis": OBJECT,
    "churn_by_geography": ARRAY,
    "summary_stats": OBJECT,
}
POWER_SHAPES = {
    "total_energy_per_zone": OBJECT,
    "total_energy_all_zones": SCALAR,
    "average_consumption_per_zone": OBJECT,
    "energy_distribution_percentage": OBJECT,
    "highest_temperature_all_time": SCALAR,
    "lowest_temperature_all_time": SCALAR,
    "max_temperature_by_month": BY_MONTH,
    "min_temperature_by_month": BY_MONTH,
    "temperature_statistics": OBJECT,
    "humidity_statistics": OBJECT,
    "wind_speed_statistics": OBJECT,
    "average_consumption_by_hour": BY_HOUR,
    "peak_consumption_hour": OBJECT,
    "average_consumption_by_month": BY_MONTH,
    "summary": OBJECT,
}
REPOS_SHAPES = {
    "top_10_most_starred": ARRAY,
    "top_10_most_recent": ARRAY,
    "distribution_by_language": ARRAY,
    "top_10_topics": ARRAY,
    "avg_stars_by_language": ARRAY,
    "top_10_trending": ARRAY,
    "top_10_prolific_owners": ARRAY,
    "summary_stats": OBJECT,
}


@dataclass
class DailyRun:
    """What a daily job produced: the report rows and anything set aside."""

    report: DataFrame
    bronze_path: str
    silver_path: str
    missing_members: DataFrame | None = None


def _day(day) -> str:
    return str(day)[:10]


def _publish(spark, rows_df, analyses, shapes, root, source, process_day, **kw) -> tuple[DataFrame, str]:
    """Run the analyses over one day's rows, write the silver document, read it back.

    The day's rows are persisted (memory and disk) for the duration of the
    analyses and released once the document is written; the returned rows
    come from the written document, so they never recompute the analyses.
    """
    rows_df = rows_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = {k: fn(rows_df, **kw) for k, fn in analyses.items()}
        path = write_report(report_rows(results, shapes, _day(process_day)), root, source, process_day)
    finally:
        rows_df.unpersist()
    return read_report(spark, root, source, _day(process_day)), path


# ---------------------------------------------------------------- bank


def _bank_analyses():
    """Report analyses finished from one persisted rollup of the day's customers.

    The rollup is computed in parallel and persisted; its size depends only on
    the category combinations, so the finishing steps read it as one partition
    instead of scheduling many near-empty tasks per step.
    """
    return {k: (lambda r, fn=fn: fn(r.coalesce(1))) for k, fn in bank.FINISHERS.items()}


def bank_silver(spark: SparkSession, root: str, day) -> tuple[DataFrame, str]:
    """Compute and publish the twelve bank analyses of bronze day ``day``.

    The day's rows are reduced once to the category rollup; that small table
    is what stays persisted while the twelve analyses finish.
    """
    rows = snapshots.read_snapshot(spark, root, "bronze", BANK_SOURCE, day, _with_day(BANK_SCHEMA))
    return _publish(spark, bank.rollup(rows), _bank_analyses(), BANK_SHAPES, root, BANK_SOURCE, day)


def bank_daily(spark: SparkSession, archives: DataFrame, root: str, day) -> DailyRun:
    """Unpack day ``day``'s archives, land typed rows as bronze, publish the silver report."""
    todays = archives.where(F.col("snapshot_date") == F.lit(_day(day)).cast("date"))
    # Archives whose CSV member is absent are recorded for the day (only their
    # central directories are read), then the day's lines are landed.
    snapshots.write_snapshot(archives_missing_member(todays), root, "rejected", BANK_SOURCE, day)
    missing = snapshots.read_snapshot(spark, root, "rejected", BANK_SOURCE, day)
    typed = type_bank_fields(scan_zip_csv(todays)).withColumn(
        "snapshot_date", F.lit(_day(day)).cast("date")
    )
    bronze = snapshots.write_snapshot(typed, root, "bronze", BANK_SOURCE, day)
    report, silver = bank_silver(spark, root, day)
    return DailyRun(report, bronze, silver, missing)


# --------------------------------------------------------------- power


def _power_analyses():
    """Report analyses finished from one persisted rollup of the day's readings.

    At most 289 rows, so the finishing steps read it as one partition.
    """
    return {k: (lambda r, fn=fn: fn(r.coalesce(1))) for k, fn in power.REPORT_ANALYSES.items()}


def power_silver(spark: SparkSession, root: str, day) -> tuple[DataFrame, str]:
    """Compute and publish the fifteen power analyses of bronze day ``day``.

    The readings are reduced once to the hour-by-month rollup (at most 289
    rows); that rollup is what stays persisted while the analyses finish.
    """
    rows = snapshots.read_snapshot(spark, root, "bronze", POWER_SOURCE, day, _with_day(POWER_SCHEMA))
    return _publish(spark, power.rollup(rows), _power_analyses(), POWER_SHAPES, root, POWER_SOURCE, day)


def power_daily(spark: SparkSession, readings: DataFrame, root: str, day) -> DailyRun:
    """Land the whole extracted readings table as bronze day ``day`` and publish its report."""
    bronze = snapshots.write_snapshot(readings.select(*POWER_SCHEMA.fieldNames()), root, "bronze", POWER_SOURCE, day)
    report, silver = power_silver(spark, root, day)
    return DailyRun(report, bronze, silver)


def power_daily_from_jdbc(
    spark: SparkSession, url: str, table: str, root: str, day,
    partition_column: str = "site_id", num_partitions: int = 8, properties: dict | None = None,
) -> DailyRun:
    """Daily power job straight from the relational readings table.

    The whole table is extracted with parallel range reads on
    ``partition_column`` and then handled like any other readings DataFrame.
    """
    from ledgerloom.sources.jdbc import scan_jdbc

    readings = scan_jdbc(
        spark, url, table, partition_column=partition_column, num_partitions=num_partitions,
        properties=properties,
    )
    return power_daily(spark, readings, root, day)


# ---------------------------------------------------------- repositories


def repos_silver(spark: SparkSession, root: str, day, as_of=None) -> tuple[DataFrame, str]:
    """Compute and publish the eight repository analyses of bronze day ``day``."""
    rows = snapshots.read_snapshot(spark, root, "bronze", REPOS_SOURCE, day, _with_day(REPO_SCHEMA))
    analyses = dict(repos.DAILY_ANALYSES)
    as_of = _day(as_of or day)
    analyses["top_10_trending"] = lambda df, day=None: repos.top_10_trending(df, day, as_of=as_of)
    return _publish(spark, repos.prepare(rows), analyses, REPOS_SHAPES, root, REPOS_SOURCE, day, day=_day(day))


def repos_daily(spark: SparkSession, pages: DataFrame, root: str, day) -> DailyRun:
    """Extract records from day ``day``'s stored pages, land them as bronze, publish silver."""
    todays = pages.where(F.col("fetched_at").startswith(_day(day)))
    records = html_extract.repo_records(html_cards(todays, carry=html_extract.PAGE_COLUMNS), todays)
    bronze_rows = records.select(
        *[F.col(c).cast("string").alias(c) if c == "stars" else F.col(c) for c in REPO_SCHEMA.fieldNames()]
    )
    bronze = snapshots.write_snapshot(bronze_rows, root, "bronze", REPOS_SOURCE, day)
    report, silver = repos_silver(spark, root, day)
    return DailyRun(report, bronze, silver)


# ------------------------------------------------------------- rebuild

def _all_days_results(source: str, rows: DataFrame):
    """(results, shapes, persisted input) of every analysis of a source, grouped by day."""
    by = ("process_date",)
    if source == BANK_SOURCE:
        r = bank.rollup(rows, by).persist(StorageLevel.MEMORY_AND_DISK)
        return {k: fn(r, by) for k, fn in bank.FINISHERS.items()}, BANK_SHAPES, r
    if source == REPOS_SOURCE:
        prepared = repos.prepare(rows).persist(StorageLevel.MEMORY_AND_DISK)
        return {k: fn(prepared, by=by) for k, fn in repos.DAILY_ANALYSES.items()}, REPOS_SHAPES, prepared
    raise ValueError(f"no per-day rebuild for source {source!r}")


BRONZE_SCHEMAS = {BANK_SOURCE: BANK_SCHEMA, REPOS_SOURCE: REPO_SCHEMA}


def rebuild_silver(
    spark: SparkSession, root: str, sources=(BANK_SOURCE, POWER_SOURCE, REPOS_SOURCE), days=None
) -> DataFrame:
    """Rewrite the silver report of the days retained in bronze, for each source.

    ``days`` chooses dates (default: every stored day). Reports of other days stay, and so
    does the report of a chosen day that bronze no longer holds.

    Each stored day of the power source is a whole copy of the readings table and is reported by
    itself. All days of the other sources are computed in one pass: every analysis groups by
    ``process_date`` as well, top-10 lists rank within each day, and the
    per-day documents are written in one job with dynamic partition overwrite,
    so silver days without bronze stay as they are. Returns the rebuilt rows
    as ``source, process_date, analysis, value``.
    """
    parts = []
    chosen = None if days is None else {_day(d) for d in days}
    for source in sources:
        stored = [d for d in snapshots.stored_days(spark, root, "bronze", source) if chosen is None or d in chosen]
        if not stored:
            continue
        in_stored = F.col("process_date").isin([dt.date.fromisoformat(d) for d in stored])
        if source == POWER_SOURCE:
            for day in stored:
                power_silver(spark, root, day)
        else:
            schema = _with_day(BRONZE_SCHEMAS[source])
            rows = snapshots.read_store(spark, root, "bronze", source, schema).where(in_stored)
            found = rows.select("process_date").distinct()
            results, shapes, persisted = _all_days_results(source, rows)
            try:
                write_reports(report_rows(results, shapes, by=("process_date",), days=found), root, source)
            finally:
                persisted.unpersist()
        rebuilt = read_report(spark, root, source).where(in_stored)
        parts.append(rebuilt.select(F.lit(source).alias("source"), "process_date", "analysis", "value"))
    if not parts:
        return spark.createDataFrame([], "source string, process_date date, analysis string, value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_day(schema):
    from pyspark.sql.types import DateType, StructField, StructType

    return StructType(list(schema.fields) + [StructField("process_date", DateType())])


# --------------------------------------------------- runners over tables


def _scratch_root(spark, store_root):
    from ledgerloom.session import shared_dir

    return store_root or shared_dir(spark, "store")


def _latest(df: DataFrame, col) -> str:
    return str(df.agg(F.max(col)).first()[0])[:10]


def run_bank_daily_report(spark, tables_dir, day=None, store_root=None):
    """Daily bank job over the archives of ``day`` (default: the latest archive day)."""
    from ledgerloom.sources.tables import read_table

    archives = read_table(spark, tables_dir, "bank_archives")
    day = day or _latest(archives, "snapshot_date")
    return bank_daily(spark, archives, _scratch_root(spark, store_root), day).report


def run_power_daily_report(spark, tables_dir, day=None, store_root=None):
    """Daily power job; ``day`` defaults to the date of the latest arrival."""
    readings = power.load(spark, tables_dir)
    day = day or _latest(readings, F.to_date("received_at"))
    return power_daily(spark, readings, _scratch_root(spark, store_root), day).report


def run_repos_daily_report(spark, tables_dir, day=None, store_root=None):
    """Daily repository job over the pages fetched on ``day`` (default: the latest)."""
    from ledgerloom.sources.tables import read_table

    pages = read_table(spark, tables_dir, "listing_pages")
    day = day or _latest(pages, F.substring("fetched_at", 1, 10))
    return repos_daily(spark, pages, _scratch_root(spark, store_root), day).report


def run_write_report(spark, tables_dir, day=None, store_root=None):
    """Bank report rows of ``day`` (default: the latest snapshot) written to silver and read back."""
    rows = bank.load(spark, tables_dir)
    day = day or _latest(rows, "snapshot_date")
    root = _scratch_root(spark, store_root)
    todays = bank.rollup(bank.snapshot(rows, day))
    report, _ = _publish(spark, todays, _bank_analyses(), BANK_SHAPES, root, BANK_SOURCE, day)
    return report


def run_write_snapshot(spark, tables_dir, store_root=None):
    """Every bank snapshot day written to bronze (one directory per day), read back whole."""
    rows = bank.load(spark, tables_dir)
    root = _scratch_root(spark, store_root)
    snapshots.write_snapshots(rows, root, "bronze", BANK_SOURCE, "snapshot_date")
    return snapshots.read_store(spark, root, "bronze", BANK_SOURCE, _with_day(BANK_SCHEMA))


def run_write_json_records(spark, tables_dir, out_dir=None):
    """Power readings written as JSON Lines with explicit nulls, then read back."""
    from ledgerloom.session import shared_dir
    from ledgerloom.sources.json_files import scan_json_lines, write_json_records

    path = out_dir or shared_dir(spark, "json-records")
    write_json_records(power.load(spark, tables_dir), path)
    return scan_json_lines(spark, path, POWER_SCHEMA)
