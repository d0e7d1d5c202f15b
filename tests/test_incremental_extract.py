"""Runs that extract only new readings, with a failure between them."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.plans import power
from ledgerloom.plans.incremental_extract import extract_new, finished_runs, read_extracted


def test_late_rows_and_a_failed_run_lose_and_repeat_nothing(spark, odd_dir, scratch_dir):
    readings = power.load(spark, odd_dir)
    moments = [dt.datetime(2022, 7, 1), dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 2, 1)]
    for i, moment in enumerate(moments):
        source = readings.where(F.col("received_at") < moment)
        if i == 1:
            broken = F.when(F.xxhash64("received_at") % 50 == 0, F.raise_error(F.lit("the source went away"))).otherwise(F.col("site_id"))
            with pytest.raises(PySparkException):
                extract_new(source.repartition(8).withColumn("site_id", broken), scratch_dir, moment)
            assert finished_runs(spark, scratch_dir).count() == 1
        extract_new(source, scratch_dir, moment)
    got = read_extracted(spark, scratch_dir)
    first = F.when(F.col("received_at") < moments[0], F.lit(moments[0])).when(F.col("received_at") < moments[1], F.lit(moments[1]))
    want = readings.where(F.col("received_at") < moments[-1]).withColumn(
        "extracted_at", first.otherwise(F.lit(moments[-1])).cast("timestamp_ntz")
    )
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    landed = [r.landed for r in finished_runs(spark, scratch_dir).orderBy("run").collect()]
    assert sum(landed) == want.count() and landed[2] == 0
