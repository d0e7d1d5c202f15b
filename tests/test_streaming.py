"""Streaming jobs: restart without loss or repeats, and agreement with batch results."""

import io
import os
import shutil
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from ledgerloom.plans import pipelines, power
from ledgerloom.plans.reports import json_value
from ledgerloom.schemas import BANK_COLUMNS
from ledgerloom.streaming import archive_landing, power_stream


def _stage_by_arrival(spark, readings, folder, n):
    """Readings split into n Parquet files by arrival time, returned earliest first."""
    pdf = readings.toPandas().sort_values("received_at", kind="stable").reset_index(drop=True)
    os.makedirs(folder)
    paths = []
    for i, chunk in enumerate(_split(pdf, n)):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(chunk, readings.schema).coalesce(1).write.parquet(path + ".d")
        produced = [f for f in os.listdir(path + ".d") if f.endswith(".parquet")][0]
        shutil.move(os.path.join(path + ".d", produced), path)
        paths.append(path)
    return paths


def _split(pdf, n):
    size = -(-len(pdf) // n)
    return [pdf.iloc[i:i + size] for i in range(0, len(pdf), size)]


def _arrive(paths, watch):
    os.makedirs(watch, exist_ok=True)
    for i, p in enumerate(paths):
        dst = os.path.join(watch, os.path.basename(p))
        shutil.move(p, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_report_equals_batch_after_restart(spark, sf_small, scratch_dir):
    readings = power.load(spark, sf_small)
    paths = _stage_by_arrival(spark, readings, os.path.join(scratch_dir, "staged"), 6)
    watch, ckpt, rollup = (os.path.join(scratch_dir, x) for x in ("watch", "ckpt", "rollup"))
    for chunk in (paths[:3], paths[3:]):
        _arrive(chunk, watch)
        stream = power_stream.readings_stream(spark, watch)
        power_stream.start_stream_report(stream, rollup, ckpt).awaitTermination()
    streamed = {r.analysis: r.value for r in power_stream.report_from_rollup(spark.read.parquet(rollup)).collect()}
    batch = {
        k: json_value(fn(power.rollup(readings)), pipelines.POWER_SHAPES[k]).first()
        for k, fn in power.REPORT_ANALYSES.items()
    }
    assert streamed == {k: v.value for k, v in batch.items() if v is not None}


def _brute_force_hourly(pdf, lateness=pd.Timedelta(hours=6)):
    pdf = pdf[pdf.datetime.notna()].copy()
    pdf["arr"] = pdf.received_at
    seen = None
    keep = []
    for arr, group in pdf.sort_values("arr").groupby("arr", sort=True):
        for _, row in group.iterrows():
            keep.append(seen is None or not (row.datetime < seen - lateness))
        m = group.datetime.max()
        seen = m if seen is None else max(seen, m)
    ordered = pdf.sort_values("arr", kind="stable")
    kept = ordered[keep]
    zones = ["power_consumption_zone1", "power_consumption_zone2", "power_consumption_zone3"]
    kept = kept.assign(total=kept[zones].sum(axis=1, min_count=3), hour_start=kept.datetime.dt.floor("h"))
    out = kept.groupby(["site_id", "hour_start"]).agg(readings=("total", "size"), total=("total", "sum"))
    return {(int(s), h.to_pydatetime()): (int(r.readings), round(float(r.total), 5)) for (s, h), r in out.iterrows()}, len(ordered) - len(kept)


def test_hourly_totals_drop_too_late_rows(spark, sf_small, scratch_dir):
    readings = power.load(spark, sf_small)
    paths = _stage_by_arrival(spark, readings, os.path.join(scratch_dir, "staged"), 5)
    watch, ckpt, state = (os.path.join(scratch_dir, x) for x in ("watch", "ckpt", "state"))
    for chunk in (paths[:2], paths[2:]):
        _arrive(chunk, watch)
        stream = power_stream.readings_stream(spark, watch)
        power_stream.start_hourly_totals(stream, state, ckpt).awaitTermination()
    totals, meta = power_stream.read_hourly_totals(spark, state)
    got = {(r.site_id, r.hour_start): (r.readings, round(float(r.total_kwh), 5)) for r in totals.collect()}
    want, dropped = _brute_force_hourly(readings.toPandas())
    assert got == want
    assert meta.first().dropped == dropped


def _zip_bytes(member, lines):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(member, "\n".join([",".join(BANK_COLUMNS)] + lines) + "\n")
    return buf.getvalue()


def test_archive_landing_exactly_once_across_restart(spark, scratch_dir):
    # Made-up export lines for the test.
    line = "{n},{c},Name,600,Norland,Male,30,2,0,1,1,1,1000,0"
    catalog_rows = []
    downloads = os.path.join(scratch_dir, "downloads")
    os.makedirs(downloads)
    for aid in range(1, 5):
        member = "Bank_Churn.csv" if aid != 3 else "export.csv"
        lines = [line.format(n=i, c=aid * 100 + i) for i in range(1, 4)] + [line.format(n=3, c=aid * 100 + 3)]
        with open(os.path.join(downloads, f"arch-{aid}.zip"), "wb") as f:
            f.write(_zip_bytes(member, lines))
        catalog_rows.append((aid, f"arch-{aid}.zip", "Bank_Churn.csv", "2024-03-06"))
    catalog = spark.createDataFrame(catalog_rows, "archive_id long, archive_name string, member_name string, snapshot_date string") \
        .withColumn("snapshot_date", F.to_date("snapshot_date"))
    watch = os.path.join(scratch_dir, "watch")
    args = dict(catalog=catalog, landed_dir=os.path.join(scratch_dir, "landed"),
                missing_dir=os.path.join(scratch_dir, "missing"), checkpoint_dir=os.path.join(scratch_dir, "ckpt"))
    files = [os.path.join(downloads, f"arch-{i}.zip") for i in range(1, 5)]
    _arrive(files[:2], watch)
    archive_landing.start_archive_landing(spark, watch, **args).awaitTermination()
    _arrive(files[2:], watch)
    archive_landing.start_archive_landing(spark, watch, **args).awaitTermination()
    archive_landing.start_archive_landing(spark, watch, **args).awaitTermination()
    landed = archive_landing.read_landed(spark, args["landed_dir"])
    keys = [(r.archive_id, r.line_no) for r in landed.collect()]
    assert sorted(keys) == [(a, n) for a in (1, 2, 4) for n in range(1, 5)]
    missing = spark.read.parquet(args["missing_dir"]).collect()
    assert [m.archive_id for m in missing] == [3]


def test_arrival_ties_across_batches_are_not_strictly_earlier(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal

    from ledgerloom.schemas import POWER_SCHEMA

    def reading(when, received):
        z = Decimal("1.00000")
        return (7, when, None, None, None, None, None, z, z, z, received)

    t = dt.datetime
    # Made-up readings for the test. The 11:00 arrival is split over two files: the
    # second file's 12:00 reading must only be compared with the 10:00 arrival.
    first = [reading(t(2024, 1, 1, 9, 50), t(2024, 1, 1, 10)), reading(t(2024, 1, 1, 20), t(2024, 1, 1, 11))]
    second = [reading(t(2024, 1, 1, 12), t(2024, 1, 1, 11)), reading(t(2024, 1, 1, 13), t(2024, 1, 1, 12))]
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    paths = []
    for i, rows in enumerate((first, second)):
        out = os.path.join(staged, f"d{i}")
        spark.createDataFrame(rows, POWER_SCHEMA).coalesce(1).write.parquet(out)
        produced = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        path = os.path.join(staged, f"part-{i}.parquet")
        shutil.move(os.path.join(out, produced), path)
        paths.append(path)
    watch, ckpt, state = (os.path.join(scratch_dir, x) for x in ("watch", "ckpt", "state"))
    _arrive(paths, watch)
    stream = power_stream.readings_stream(spark, watch, files_per_batch=1)
    power_stream.start_hourly_totals(stream, state, ckpt).awaitTermination()
    totals, meta = power_stream.read_hourly_totals(spark, state)
    hours = sorted((r.hour_start.hour, r.readings) for r in totals.collect())
    # 13:00 arrived at 12:00, after the 20:00 reading, so it is too late; 12:00 is kept.
    assert hours == [(9, 1), (12, 1), (20, 1)]
    assert meta.first().dropped == 1
