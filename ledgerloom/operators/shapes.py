"""The few result shapes every report is made of, written once for any table.

* frequency tables (optionally exploded, optionally cut to the top k)
* one-row statistics
* top-k rows by a score with a deterministic tie-break
* one-day selection from a dated table (latest day by default)

Aggregations rely on Spark's partial/final HashAggregate, so each shuffle moves
one partial row per group and task rather than the input rows; top-k becomes
TakeOrderedAndProject, which keeps k rows per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_value(day) -> Column:
    """A date parameter as a DATE literal."""
    if isinstance(day, Column):
        return day
    if isinstance(day, (_dt.date, _dt.datetime)):
        day = day.isoformat()[:10]
    return F.lit(str(day)).cast("date")


def select_day(df: DataFrame, date_col: str, day=None) -> DataFrame:
    """Rows of one day. ``day=None`` means the latest day present in ``date_col``.

    The latest day is a scalar subquery over the pruned date column, so the
    plan stays lazy and a partitioned store prunes to the single day directory.
    """
    if day is None:
        latest = df.select(F.max(date_col)).scalar()
        return df.where(F.col(date_col) == latest)
    return df.where(F.col(date_col) == day_value(day))


def select_fetch_day(df: DataFrame, day=None, text_col: str = "fetched_at") -> DataFrame:
    """Rows whose ISO text timestamp starts with ``day`` (latest day by default).

    A literal day becomes a ``startswith`` predicate, which Parquet pushes down.
    """
    if day is None:
        latest = df.select(F.max(F.substring(text_col, 1, 10))).scalar()
        return df.where(F.substring(text_col, 1, 10) == latest)
    if isinstance(day, (_dt.date, _dt.datetime)):
        day = day.isoformat()[:10]
    return df.where(F.col(text_col).startswith(str(day)[:10]))


def frequency(
    df: DataFrame,
    key: Column,
    key_name: str,
    count_name: str = "count",
    keep: Column | None = None,
    ascending_key: bool = False,
    limit: int | None = None,
    by=(),
) -> DataFrame:
    """Rows per key value, largest first (ties by key ascending), optionally top ``limit``.

    ``keep`` filters rows before counting (null keys are always dropped).
    ``ascending_key=True`` orders by the key instead of the count. ``by`` names
    columns (such as a day) that split the table into independent groups: each
    gets its own counts and its own top ``limit``.
    """
    rows = df.where(key.isNotNull())
    if keep is not None:
        rows = rows.where(keep)
    counted = rows.groupBy(*by, key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    if ascending_key:
        order = [F.col(key_name).asc()]
    else:
        order = [F.col(count_name).desc(), F.col(key_name).asc()]
    return top_k(counted, limit, *order, by=by) if limit is not None else counted.orderBy(*by, *order)


TOP_K_SLICES = 64


def top_k(df: DataFrame, k: int, *order: Column, by=(), slices: int = TOP_K_SLICES) -> DataFrame:
    """The first ``k`` rows by ``order``, per group of ``by`` columns.

    Without groups this is TakeOrderedAndProject (k rows kept per task). With
    groups it ranks in two stages so that no task has to sort a whole group:
    each group is cut into ``slices`` hash slices, every slice keeps its own
    first ``k``, and only those ``slices * k`` candidates per group are ranked
    again. ``order`` must be total (end in a unique tie-break) for a stable result.
    """
    if not by:
        return df.orderBy(*order).limit(k)
    from pyspark.sql.window import Window

    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(slices))
    sliced = df.withColumn("_slice", salt)
    local = sliced.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order))
    ).where(F.col("_rank") <= k)
    final = local.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return final.where(F.col("_rank") <= k).drop("_rank", "_slice").orderBy(*by, *order)
