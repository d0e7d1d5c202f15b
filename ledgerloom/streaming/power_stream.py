"""Streaming power jobs over readings arriving as files, in arrival order.

``stream_report``: the fifteen report analyses kept current as readings
arrive. The stream maintains exactly the batch job's hour-by-month rollup as
Spark-managed aggregation state (at most 289 groups), output in complete mode;
the analyses are finished from the latest rollup. A restart resumes from the
checkpointed state, so rows are neither lost nor counted twice.

``hourly_totals``: per site and clock hour, readings and exact total
consumption, dropping readings that arrive too late. A reading is too late
when its time is more than ``lateness`` before the latest reading time among
rows that arrived strictly earlier. Each micro-batch carries that running
maximum forward; within a batch the maximum is taken per arrival instant and
accumulated in arrival order, so the rule holds row by row, not only at batch
boundaries. Per-group partial sums are merged into a small versioned state of open hours,
while hours no reading can still reach are written once as final; everything is written
per batch id, which makes a replayed batch idempotent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.plans import power
from ledgerloom.plans.pipelines import POWER_SHAPES
from ledgerloom.plans.reports import json_value
from ledgerloom.schemas import POWER_SCHEMA

LATENESS = _dt.timedelta(hours=6)
STATES_KEPT = 5  # a replayed batch needs the one before it, and readers may still hold an older one


def readings_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    return (
        spark.readStream.format(fmt)
        .schema(POWER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
    )


# ----------------------------------------------------------- live report


def start_stream_report(stream: DataFrame, rollup_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the power rollup current; each batch overwrites ``rollup_dir`` with the full state."""
    rollup = power.rollup(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(rollup_dir)

    writer = (
        rollup.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def report_from_rollup(rollup: DataFrame) -> DataFrame:
    """Report rows ``analysis, value`` finished from a rollup table."""
    parts = [
        json_value(fn(rollup), POWER_SHAPES[key]).select(F.lit(key).alias("analysis"), "value")
        for key, fn in power.REPORT_ANALYSES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- hourly totals


def _latest_state(spark: SparkSession, state_dir: str, before: int):
    from ledgerloom.session import hadoop_path as _hadoop

    fs, p = _hadoop(spark, state_dir)
    if not fs.exists(p):
        return None
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_COMMITTED")):
            bid = int(name.split("=", 1)[1])
            if bid < before:
                ids.append(bid)
    return max(ids) if ids else None


def _commit(spark: SparkSession, path: str) -> None:
    from ledgerloom.session import hadoop_path as _hadoop

    fs, p = _hadoop(spark, path + "/_COMMITTED")
    fs.create(p, True).close()


def hour_start(ts):
    """The zone-free reading time truncated to its clock hour, still TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def _earlier_max(rows: DataFrame, prev_max, prev_last=None, prev_before_last=None) -> DataFrame:
    """Per arrival instant, the latest reading time among rows that arrived strictly earlier.

    A two-level scan: arrivals are grouped into clock-hour buckets, each bucket
    runs its own ordered window in parallel, and only the bucket maxima (one row
    per arrival hour of the batch) go through a single ordered window.
    """
    per_arrival = rows.groupBy("received_at").agg(F.max("datetime").alias("m")).withColumn(
        "bucket", hour_start(F.col("received_at"))
    )
    upto = Window.unboundedPreceding
    within = per_arrival.withColumn(
        "in_bucket", F.max("m").over(Window.partitionBy("bucket").orderBy("received_at").rowsBetween(upto, -1))
    )
    buckets = per_arrival.groupBy("bucket").agg(F.max("m").alias("bm")).withColumn(
        "before", F.max("bm").over(Window.orderBy("bucket").rowsBetween(upto, -1))
    )
    if prev_last is None:
        earlier_batches = prev_max
    else:
        # Rows of earlier batches that arrived at the very same instant as this
        # row are not "strictly earlier": for that instant use the maximum from
        # before the previous last arrival.
        earlier_batches = F.when(F.col("received_at") > prev_last, prev_max).otherwise(prev_before_last)
    return within.join(buckets, "bucket").select(
        "received_at", F.greatest("in_bucket", "before", earlier_batches).alias("seen_max")
    )


def hourly_batch(batch: DataFrame, batch_id: int, state_dir: str, lateness=LATENESS) -> None:
    """Fold one micro-batch into the hourly totals (idempotent per batch id).

    Only hours that a later reading could still reach stay in the open state.
    An hour is final once it ends more than ``lateness`` before the latest
    reading time of the arrivals before the last one: later rows that tie with
    the last arrival are still judged against those alone. Final hours are
    written once, to ``final/batch=N``, so the state stays the size of the
    lateness window however long the stream runs.
    """
    spark = batch.sparkSession
    prev = _latest_state(spark, state_dir, batch_id)
    if prev is not None:
        prev_totals = spark.read.parquet(f"{state_dir}/batch={prev}/open")
        prev_meta = spark.read.parquet(f"{state_dir}/batch={prev}/meta")
        prev_max = prev_meta.select("max_datetime").scalar()
        prev_dropped = prev_meta.select("dropped").scalar()
        prev_last = prev_meta.select("last_arrival").scalar()
        prev_before_last = prev_meta.select("max_before_last").scalar()
    else:
        prev_totals = None
        prev_max = F.lit(None).cast("timestamp_ntz")
        prev_dropped = F.lit(0).cast("long")
        prev_last = F.lit(None).cast("timestamp_ntz")
        prev_before_last = F.lit(None).cast("timestamp_ntz")

    rows = batch.where(F.col("datetime").isNotNull())
    thresholds = _earlier_max(rows, prev_max, prev_last, prev_before_last)
    flagged = rows.join(thresholds, "received_at").withColumn(
        "too_late",
        F.coalesce(F.col("datetime") < F.col("seen_max") - F.lit(lateness), F.lit(False)),
    ).cache()
    try:
        kept = flagged.where(~F.col("too_late"))
        total = power.total_consumption()
        batch_totals = kept.groupBy("site_id", hour_start(F.col("datetime")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.coalesce(F.sum(total), F.lit(0)).cast("decimal(24,5)").alias("total_kwh"),
        )
        if prev_totals is not None:
            merged = prev_totals.unionByName(batch_totals).groupBy("site_id", "hour_start").agg(
                F.sum("readings").cast("long").alias("readings"),
                F.sum("total_kwh").cast("decimal(24,5)").alias("total_kwh"),
            )
        else:
            merged = batch_totals
        out = f"{state_dir}/batch={batch_id}"
        last = flagged.select(F.greatest(F.max("received_at"), prev_last)).scalar()
        earlier_state = F.when(last > prev_last, prev_max).otherwise(prev_before_last)
        meta = flagged.agg(
            F.greatest(F.max("datetime"), prev_max).alias("max_datetime"),
            (F.count_if(F.col("too_late")) + prev_dropped).cast("long").alias("dropped"),
            last.alias("last_arrival"),
            F.greatest(
                F.max(F.when(F.col("received_at") < last, F.col("datetime"))),
                earlier_state,
            ).alias("max_before_last"),
        )
        meta.write.mode("overwrite").parquet(f"{out}/meta")
        settled = spark.read.parquet(f"{out}/meta").select("max_before_last").scalar()
        closed = (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")) <= (settled - F.lit(lateness))
        merged = merged.withColumn("closed", F.coalesce(closed, F.lit(False))).cache()
        merged.where("closed").drop("closed").write.mode("overwrite").parquet(f"{state_dir}/final/batch={batch_id}")
        merged.where("NOT closed").drop("closed").write.mode("overwrite").parquet(f"{out}/open")
        merged.unpersist()
        _commit(spark, out)
    finally:
        flagged.unpersist()


def start_hourly_totals(stream: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start or resume the hourly totals; each run removes its own states but the last few."""
    written: list[int] = []

    def fold(batch: DataFrame, batch_id: int) -> None:
        from ledgerloom.session import hadoop_path

        hourly_batch(batch, batch_id, state_dir)
        written.append(batch_id)
        while len(written) > STATES_KEPT:
            fs, old = hadoop_path(batch.sparkSession, f"{state_dir}/batch={written.pop(0)}")
            fs.delete(old, True)

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_totals(spark: SparkSession, state_dir: str):
    """(totals, meta) as of the latest committed batch; meta holds the dropped-row count.

    Totals are the final hours written by committed batches plus the open hours.
    """
    empty = spark.createDataFrame([], "site_id bigint, hour_start timestamp_ntz, readings bigint, total_kwh decimal(24,5)")
    last = _latest_state(spark, state_dir, 1 << 62)
    if last is None:
        return empty, spark.createDataFrame([], "max_datetime timestamp_ntz, dropped bigint")
    base = f"{state_dir}/batch={last}"
    from ledgerloom.session import hadoop_path as _hadoop

    fs, final_dir = _hadoop(spark, f"{state_dir}/final")
    finals = []
    if fs.exists(final_dir):
        for status in fs.listStatus(final_dir):
            name = status.getPath().getName()
            if name.startswith("batch=") and int(name.split("=", 1)[1]) <= last:
                finals.append(status.getPath().toString())
    totals = spark.read.parquet(f"{base}/open")
    if finals:
        totals = totals.unionByName(spark.read.parquet(*finals).select(*totals.columns))
    return totals, spark.read.parquet(f"{base}/meta")
