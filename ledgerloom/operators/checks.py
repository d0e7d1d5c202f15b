"""Load rules of the readings table, quarantine of rejected rows, and row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType
from pyspark.sql.window import Window

from ledgerloom.schemas import POWER_COLUMNS, POWER_SCHEMA

KEY = ["site_id", "datetime"]
RULES = ["datetime_null", "key_repeated", "value_out_of_range"]


def _out_of_range(df: DataFrame):
    """Aggregate: non-null measure values that do not fit their declared decimal type.

    Typed input cannot break the rule; text input is checked with ``try_cast``.
    """
    total = F.lit(0).cast("long")
    for f in POWER_SCHEMA.fields:
        if not isinstance(f.dataType, DecimalType) or f.name not in df.columns:
            continue
        col = F.col(f.name)
        if isinstance(df.schema[f.name].dataType, StringType):
            bad = col.isNotNull() & (col != "") & col.try_cast(f.dataType).isNull()
        else:
            bad = col.isNotNull() & col.cast("decimal(38,10)").try_cast(f.dataType).isNull()
        total = total + F.count_if(bad)
    return total


def check_load_constraints(df: DataFrame) -> DataFrame:
    """Violations per load rule; every rule has a row, zero included.

    ``key_repeated`` counts every row of a (site_id, datetime) pair held by more
    than one row. One scan and one partial aggregation per key serve all three
    rules: rows with a null time form their own key, and the per-key counts are
    then summed into the three totals.
    """
    per_key = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        _out_of_range(df).alias("bad"),
    )
    timed = F.col("datetime").isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(~timed, F.col("n"))), F.lit(0)).cast("long").alias("datetime_null"),
        F.coalesce(F.sum(F.when(timed & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("long").alias("key_repeated"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("value_out_of_range"),
    )
    return totals.select(
        F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in RULES
        ]))
    )


def split_load(df: DataFrame, materialize: bool = False):
    """(accepted, rejected) readings.

    Rejected: null ``datetime`` (reason ``datetime_null``) and every row of a
    key whose rows are not all identical (``key_conflict``). Identical rows of a
    key collapse into one accepted row. One shuffle on the key serves both
    outputs: a window over each key compares its smallest and largest row.
    With ``materialize`` the tagged rows are checkpointed once, so writing
    both outputs does not repeat the shuffle.
    """
    row = F.struct(*[F.col(c) for c in POWER_COLUMNS])
    per_key = Window.partitionBy(*KEY)
    timed = df.where(F.col("datetime").isNotNull())
    tagged = timed.select(
        *POWER_COLUMNS,
        F.min(row).over(per_key).eqNullSafe(F.max(row).over(per_key)).alias("_same"),
        F.row_number().over(per_key.orderBy(*[F.col(c) for c in POWER_COLUMNS])).alias("_n"),
    )
    if materialize:
        from ledgerloom.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    accepted = tagged.where(F.col("_same") & (F.col("_n") == 1)).select(*POWER_COLUMNS)
    rejected_conflict = tagged.where(~F.col("_same")).select(*POWER_COLUMNS).withColumn(
        "reason", F.lit("key_conflict")
    )
    rejected_null = df.where(F.col("datetime").isNull()).select(*POWER_COLUMNS).withColumn(
        "reason", F.lit("datetime_null")
    )
    return accepted, rejected_null.unionByName(rejected_conflict)


def number_rows(df: DataFrame, order: list, id_col: str = "id") -> DataFrame:
    """Number rows 1..N without gaps in ``order``, without a single-partition window.

    The rows are range-partitioned and sorted by ``order``; each partition then
    counts its rows, a running total over the (few) partition counts gives each
    partition its offset, and the offsets are broadcast back. The sorted data
    is checkpointed first, so both passes see the very same partitioning.
    """
    from ledgerloom.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", "_first", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast(LongType())
    )
    return numbered.select(id_col, *df.columns)


def _order_nulls_first(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def assign_row_ids(df: DataFrame) -> DataFrame:
    """Readings with a non-null time numbered 1..N by time, site, arrival, then the rest."""
    rest = [c for c in POWER_COLUMNS if c not in ("datetime", "site_id", "received_at")]
    order = _order_nulls_first(["datetime", "site_id", "received_at"] + rest)
    return number_rows(df.where(F.col("datetime").isNotNull()).select(*POWER_COLUMNS), order)


def load_readings(df: DataFrame):
    """Accepted readings numbered by (datetime, site_id), and the rejected rows."""
    accepted, rejected = split_load(df, materialize=True)
    numbered = number_rows(accepted, [F.col("datetime").asc(), F.col("site_id").asc()])
    return numbered, rejected
