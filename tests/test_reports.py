"""Daily jobs and silver reports: shapes, idempotent reruns, rebuilds that leave other days alone."""

import json
import os

from pyspark.sql import functions as F

from ledgerloom.plans import bank, pipelines, power, repos
from ledgerloom.plans.reports import json_value
from ledgerloom.sources import snapshots
from ledgerloom.sources.tables import read_table


def _report(df):
    return {r.analysis: json.loads(r.value) for r in df.collect()}


def test_bank_daily_report_matches_analyses_and_reruns(spark, sf_small, scratch_dir):
    archives = read_table(spark, sf_small, "bank_archives")
    day = "2024-03-06"
    first = _report(pipelines.bank_daily(spark, archives, scratch_dir, day).report)
    again = _report(pipelines.bank_daily(spark, archives, scratch_dir, day).report)
    assert first == again and len(first) == 12
    landed = snapshots.read_snapshot(spark, scratch_dir, "bronze", "file", day)
    expected = [r.asDict() for r in bank.churn_by_geography(landed, day).collect()]
    assert first["churn_by_geography"] == expected
    assert set(first["churn_analysis"]) == {"distribution", "churn_rate"}
    assert set(first["summary_stats"]) == {"total_customers", "countries", "avg_age", "avg_salary", "avg_credit_score"}
    import io
    import zipfile

    run = pipelines.bank_daily(spark, archives, scratch_dir, day)
    expected = {
        r.archive_id for r in archives.collect()
        if r.member_name not in zipfile.ZipFile(io.BytesIO(r.content)).namelist()
    }
    assert {r.archive_id for r in run.missing_members.collect()} == expected


def test_power_report_shapes(spark, sf_small, scratch_dir):
    readings = power.load(spark, sf_small)
    rep = _report(pipelines.power_daily(spark, readings, scratch_dir, "2024-01-01").report)
    assert len(rep) == 15
    assert list(rep["average_consumption_by_hour"]) == [f"hour_{h}" for h in range(24)]
    assert isinstance(rep["total_energy_all_zones"], float)
    assert isinstance(rep["highest_temperature_all_time"], float)
    assert set(rep["peak_consumption_hour"]) == {"hour", "average_kwh"}


def test_missing_distribution_key_and_nulls_kept(spark):
    zero = spark.createDataFrame([(None, None, None)], "zone1_percent double, zone2_percent double, zone3_percent double")
    assert json_value(zero.where("false"), "object").collect() == []
    assert json.loads(json_value(zero, "object").first().value) == {
        "zone1_percent": None, "zone2_percent": None, "zone3_percent": None}


def test_repos_daily_report(spark, sf_small, scratch_dir):
    pages = read_table(spark, sf_small, "listing_pages")
    day = pages.agg(F.max(F.substring("fetched_at", 1, 10))).first()[0]
    rep = _report(pipelines.repos_daily(spark, pages, scratch_dir, day).report)
    assert len(rep) == 8
    assert rep["summary_stats"]["unique_topics"] <= 10
    assert len(rep["top_10_trending"]) <= 10


def test_rebuild_rewrites_every_bronze_day_only(spark, sf_small, scratch_dir):
    rows = bank.load(spark, sf_small)
    snapshots.write_snapshots(rows, scratch_dir, "bronze", "file", "snapshot_date")
    stray = os.path.join(scratch_dir, "silver", "file", "process_date=2020-01-01")
    os.makedirs(stray)
    with open(os.path.join(stray, "part-0.txt"), "w") as f:
        f.write('{"kept": 1}\n')
    out = pipelines.rebuild_silver(spark, scratch_dir, sources=("file",))
    days = {r.process_date.isoformat() for r in out.select("process_date").distinct().collect()}
    assert days == set(snapshots.stored_days(spark, scratch_dir, "bronze", "file"))
    assert open(os.path.join(stray, "part-0.txt")).read() == '{"kept": 1}\n'
    day = sorted(days)[0]
    got = {r.analysis: json.loads(r.value) for r in out.where(F.col("process_date") == day).collect()}
    assert got["summary_stats"] == bank.summary_stats(rows, day).first().asDict()


def test_one_pass_rebuild_equals_day_by_day(spark, odd_dir, scratch_dir):
    rows = bank.load(spark, odd_dir)
    listings = repos.load(spark, odd_dir)
    one, each = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "each")
    for root in (one, each):
        snapshots.write_snapshots(rows, root, "bronze", "file", "snapshot_date")
        snapshots.write_snapshots(
            listings.withColumn("process_date", F.to_date(F.substring("fetched_at", 1, 10))),
            root, "bronze", "web", "process_date")
    rebuilt = {(r.source, r.process_date.isoformat(), r.analysis): json.loads(r.value)
               for r in pipelines.rebuild_silver(spark, one).collect()}
    expected = {}
    for source, build in (("file", pipelines.bank_silver), ("web", pipelines.repos_silver)):
        for day in snapshots.stored_days(spark, each, "bronze", source):
            report, _ = build(spark, each, day)
            for r in report.collect():
                expected[(source, day, r.analysis)] = json.loads(r.value)
    assert rebuilt == expected
