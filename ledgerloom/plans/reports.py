"""Silver reports: every analysis of a source and day as one JSON document.

An analysis result becomes one JSON value, built on the executors with
``to_json`` (nulls kept): an object for a one-row result, an array of row
objects in the analysis' row order, a plain number, or an object keyed
``month_N``/``hour_N`` in numeric order. Report rows are
``(process_date, analysis, value)``; the document written to the silver store
is the object ``{analysis: value, ...}`` for that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.snapshots import day_path

JSON_OPTIONS = {"ignoreNullFields": "false"}

OBJECT = "object"
ARRAY = "array"
SCALAR = "scalar"
BY_MONTH = "by_month"
BY_HOUR = "by_hour"
CHURN = "churn"


def _row_struct(df: DataFrame, exclude=()) -> Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def _ordered_rows(df: DataFrame, exclude=()) -> Column:
    """Aggregate: the rows as an array of structs in the DataFrame's own order.

    ``monotonically_increasing_id`` taken right after the sort follows the sort
    order (partition index first, then position), so sorting on it restores it.
    """
    tagged = F.struct(F.col("_o"), _row_struct(df, exclude).alias("r"))
    return F.transform(F.sort_array(F.collect_list(tagged)), lambda x: x["r"])


# JSON text of a result with no rows, per shape; one-row shapes have none (the key is absent).
EMPTY_VALUE = {ARRAY: "[]", BY_MONTH: "{}", BY_HOUR: "{}", CHURN: '{"distribution":[],"churn_rate":null}'}


def json_value(df: DataFrame, shape: str, by=()) -> DataFrame:
    """The analysis result as JSON text in column ``value``, one row per ``by`` group.

    Without groups the result is one row; an empty one-row-shaped result gives
    no row, so the report omits the key.
    """
    by = list(by)
    if shape == OBJECT:
        return df.select(*by, F.to_json(_row_struct(df, by), JSON_OPTIONS).alias("value"))
    if shape == SCALAR:
        col = [c for c in df.columns if c not in by][0]
        text = F.regexp_extract(F.to_json(F.struct(F.col(col).alias("v")), JSON_OPTIONS), r'^\{"v":(.*)\}$', 1)
        return df.select(*by, text.alias("value"))
    if shape in (BY_MONTH, BY_HOUR):
        key, val = [c for c in df.columns if c not in by][:2]
        prefix = "month_" if shape == BY_MONTH else "hour_"
        entries = F.sort_array(F.collect_list(F.struct(F.col(key), F.col(val))))
        named = F.transform(
            entries, lambda e: F.struct(F.concat(F.lit(prefix), e[key].cast("string")).alias("k"), e[val].alias("v"))
        )
        return df.groupBy(*by).agg(F.to_json(F.map_from_entries(named), JSON_OPTIONS).alias("value"))
    tagged = df.withColumn("_o", F.monotonically_increasing_id())
    if shape == ARRAY:
        return tagged.groupBy(*by).agg(F.to_json(_ordered_rows(df, by), JSON_OPTIONS).alias("value"))
    if shape == CHURN:
        body = F.struct(
            _ordered_rows(df, by + ["churn_rate"]).alias("distribution"),
            F.first("churn_rate", ignorenulls=True).alias("churn_rate"),
        )
        return tagged.groupBy(*by).agg(F.to_json(body, JSON_OPTIONS).alias("value"))
    raise ValueError(f"unknown report shape {shape!r}")


def report_rows(results: dict, shapes: dict, process_date=None, by=(), days: DataFrame | None = None) -> DataFrame:
    """Union of one row per analysis (and per day): ``process_date, analysis, value, ord``.

    For one day, ``process_date`` is the given date. Per day, ``by`` holds the
    day column and ``days`` the days to report; a day on which a list-shaped
    analysis has no rows gets its empty value.
    """
    parts = []
    for i, (key, df) in enumerate(results.items()):
        shape = shapes[key]
        value = json_value(df, shape, by)
        if by:
            if shape in EMPTY_VALUE and days is not None:
                value = days.join(value, list(by), "left").select(
                    *by, F.coalesce(F.col("value"), F.lit(EMPTY_VALUE[shape])).alias("value")
                )
            day_col = F.col(by[0]).cast("date")
        else:
            day_col = F.lit(str(process_date)[:10]).cast("date")
        parts.append(value.select(day_col.alias("process_date"), F.lit(key).alias("analysis"), "value", F.lit(i).alias("ord")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document(rows: DataFrame) -> DataFrame:
    """Report rows folded into one JSON object per day (columns process_date, value)."""
    entries = F.sort_array(F.collect_list(F.struct("ord", "analysis", "value")))
    members = F.transform(entries, lambda e: F.concat(F.lit('"'), e["analysis"], F.lit('":'), e["value"]))
    return rows.groupBy("process_date").agg(F.concat(F.lit("{"), F.concat_ws(",", members), F.lit("}")).alias("value"))


def write_report(rows: DataFrame, root: str, source: str, day) -> str:
    """Replace the silver document of ``source`` for ``day``."""
    path = day_path(root, "silver", source, day)
    document(rows).select("value").coalesce(1).write.mode("overwrite").text(path)
    return path


def write_reports(rows: DataFrame, root: str, source: str) -> str:
    """Write one silver document per day present in ``rows`` in a single job.

    Dynamic partition overwrite replaces exactly the days written and leaves
    every other day's document untouched.
    """
    from ledgerloom.sources.snapshots import store_path

    path = store_path(root, "silver", source)
    (
        document(rows).repartition("process_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("process_date").text(path)
    )
    return path


def read_report(spark, root: str, source: str, day=None) -> DataFrame:
    """Report rows read back from silver documents (one day, or all days)."""
    from ledgerloom.sources.snapshots import store_path

    base = store_path(root, "silver", source)
    docs = spark.read.option("basePath", base).text(base)
    if day is not None:
        docs = docs.where(F.col("process_date") == F.lit(str(day)[:10]).cast("date"))
    entries = docs.select(
        F.col("process_date").cast("date").alias("process_date"),
        F.explode(F.from_json("value", "map<string,string>")).alias("analysis", "value"),
    )
    # A JSON null value stays the JSON text "null".
    return entries.select("process_date", "analysis", F.coalesce("value", F.lit("null")).alias("value"))
