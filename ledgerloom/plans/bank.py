"""Bank customer analyses over one daily snapshot (default: the latest day).

Every function takes the bank rows (``bank_customers`` schema) and returns a
small DataFrame; ``run_*`` wrappers read the table from a tables folder.
Repeated export lines count as separate customers, as in the daily report.
The twelve daily analyses are finished from one rollup keyed by the
categorical columns (``rollup``), so a report scans its day once and shuffles
only category combinations. With ``by=("process_date",)`` the same code
computes every stored day at once. Cross-day jobs (changes between snapshots,
attribute history, data quality) follow the rollup section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact, round_half_up, share_rounded
from ledgerloom.operators.shapes import select_day
from ledgerloom.sources.tables import read_table

HIGH_CREDIT_THRESHOLD = 700


def snapshot(df: DataFrame, day=None, by=()) -> DataFrame:
    """The rows of one snapshot day (latest when ``day`` is None).

    With ``by`` (for example ``("snapshot_date",)``) every day is kept and each
    analysis groups by those columns instead, so all days are computed at once.
    """
    return df if by else select_day(df, "snapshot_date", day)


# ------------------------------------------------------------------ rollup

ROLLUP_KEYS = ["Geography", "Gender", "IsActiveMember", "NumOfProducts", "Exited"]


def rollup(rows: DataFrame, by=(), threshold: int = HIGH_CREDIT_THRESHOLD, keys=None) -> DataFrame:
    """Partial state of all twelve daily analyses, in one aggregation.

    Keyed by the categorical columns the analyses group on (plus ``by``), it
    holds row counts and exact sums, counts, minima and maxima of the numeric
    columns. Its size depends on the number of category combinations, not on
    the number of customers, so one scan and one small shuffle serve the whole
    report; every analysis is finished from it. ``keys`` narrows the grouping
    for a single analysis, which then reads only the columns it needs.
    """
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("CreditScore") >= threshold).alias("high"),
    ]
    for short, col, scale in (
        ("credit", "CreditScore", None), ("age", "Age", None), ("tenure", "Tenure", None),
        ("salary", "EstimatedSalary", 6), ("balance", "Balance", 6),
    ):
        value = exact(F.col(col), scale)
        aggs += [F.sum(value).alias(f"{short}_sum"), F.count(value).alias(f"{short}_cnt")]
    for short, col in (("tenure", "Tenure"), ("balance", "Balance")):
        aggs += [F.min(col).alias(f"{short}_min"), F.max(col).alias(f"{short}_max")]
    return rows.groupBy(*by, *(ROLLUP_KEYS if keys is None else keys)).agg(*aggs)


def _mean(short: str, digits: int):
    return round_half_up(
        F.try_divide(F.sum(f"{short}_sum").cast("double"), F.sum(f"{short}_cnt").cast("double")), digits
    )


def _total(cond=None):
    n = F.col("n") if cond is None else F.when(cond, F.col("n"))
    return F.coalesce(F.sum(n), F.lit(0)).cast("long")


def _counts_by(r: DataFrame, key: str, name: str, by, ascending_key=False) -> DataFrame:
    counted = r.where(F.col(key).isNotNull()).groupBy(*by, F.col(key).alias(name)).agg(_total().alias("count"))
    if ascending_key:
        return counted.orderBy(*by, F.col(name).asc())
    return counted.orderBy(*by, F.col("count").desc(), F.col(name).asc())


def finish_distribution_by_geography(r: DataFrame, by=()) -> DataFrame:
    return _counts_by(r, "Geography", "geography", by)


def finish_distribution_by_gender(r: DataFrame, by=()) -> DataFrame:
    return _counts_by(r, "Gender", "gender", by)


def _flag_rows(totals: DataFrame, name: str, by, extra=()) -> DataFrame:
    """Rows ``(flag, count)`` from per-group true and false counts, true first."""
    return totals.select(
        *by,
        F.inline(F.array(
            F.struct(F.lit(True).alias(name), F.col("t").alias("count"), *extra),
            F.struct(F.lit(False).alias(name), F.col("f").alias("count"), *extra),
        )),
    ).where(F.col("count") > 0)


def finish_active_vs_inactive(r: DataFrame, by=()) -> DataFrame:
    flag = F.col("IsActiveMember")
    totals = r.groupBy(*by).agg(_total(flag.isNotNull() & (flag != 0)).alias("t"), _total(flag == 0).alias("f"))
    return _flag_rows(totals, "is_active", by)


def finish_high_credit_score_customers(r: DataFrame, by=(), threshold: int = HIGH_CREDIT_THRESHOLD) -> DataFrame:
    high = F.coalesce(F.sum("high"), F.lit(0)).cast("long")
    return r.groupBy(*by).agg(
        F.lit(threshold).cast("long").alias("threshold"),
        high.alias("count"),
        share_rounded(high, _total()).alias("percentage"),
    )


def finish_churn_analysis(r: DataFrame, by=()) -> DataFrame:
    exited = F.col("Exited")
    totals = r.groupBy(*by).agg(
        _total().alias("n"), _total(exited == 1).alias("ones"),
        _total(exited.isNotNull() & (exited != 0)).alias("t"), _total(exited == 0).alias("f"),
    )
    return _flag_rows(totals, "exited", by, extra=(share_rounded(F.col("ones"), F.col("n")).alias("churn_rate"),))


def _mean_by_geography(r: DataFrame, short: str, digits: int, mean_name: str, by=()) -> DataFrame:
    grouped = r.where(F.col("Geography").isNotNull()).groupBy(*by, F.col("Geography").alias("geography")).agg(
        _mean(short, digits).alias(mean_name),
        F.sum(f"{short}_cnt").cast("long").alias("customer_count"),
    ).where(F.col("customer_count") > 0)
    return grouped.orderBy(*by, F.col(mean_name).desc(), F.col("geography").asc())


def finish_avg_salary_by_geography(r: DataFrame, by=()) -> DataFrame:
    return _mean_by_geography(r, "salary", 2, "avg_salary", by)


def finish_avg_age_by_geography(r: DataFrame, by=()) -> DataFrame:
    return _mean_by_geography(r, "age", 1, "avg_age", by)


def finish_customer_segmentation_by_products(r: DataFrame, by=()) -> DataFrame:
    return _counts_by(r, "NumOfProducts", "num_products", by, ascending_key=True)


def finish_balance_distribution(r: DataFrame, by=()) -> DataFrame:
    return r.groupBy(*by).agg(
        F.min("balance_min").alias("min_balance"),
        F.max("balance_max").alias("max_balance"),
        _mean("balance", 2).alias("avg_balance"),
        F.coalesce(F.sum("balance_cnt"), F.lit(0)).cast("long").alias("customers_with_balance"),
    )


def finish_tenure_analysis(r: DataFrame, by=()) -> DataFrame:
    return r.groupBy(*by).agg(
        F.min("tenure_min").alias("min_tenure_years"),
        F.max("tenure_max").alias("max_tenure_years"),
        _mean("tenure", 1).alias("avg_tenure_years"),
        F.coalesce(F.sum("tenure_cnt"), F.lit(0)).cast("long").alias("total_customers"),
    )


def finish_churn_by_geography(r: DataFrame, by=()) -> DataFrame:
    churned = _total(F.col("Exited") == 1)
    total = _total()
    grouped = r.where(F.col("Geography").isNotNull()).groupBy(*by, F.col("Geography").alias("geography")).agg(
        total.alias("total_customers"), churned.alias("churned"), share_rounded(churned, total).alias("churn_rate"),
    )
    return grouped.orderBy(*by, F.col("churned").desc(), F.col("geography").asc())


def finish_summary_stats(r: DataFrame, by=()) -> DataFrame:
    return r.groupBy(*by).agg(
        _total().alias("total_customers"),
        F.count_distinct("Geography").alias("countries"),
        _mean("age", 1).alias("avg_age"),
        _mean("salary", 2).alias("avg_salary"),
        _mean("credit", 1).alias("avg_credit_score"),
    )


# Report order of the twelve daily analyses: report key -> finishing step.
FINISHERS = {
    "distribution_by_geography": finish_distribution_by_geography,
    "distribution_by_gender": finish_distribution_by_gender,
    "active_vs_inactive": finish_active_vs_inactive,
    "high_credit_score_customers": finish_high_credit_score_customers,
    "churn_analysis": finish_churn_analysis,
    "avg_salary_by_geography": finish_avg_salary_by_geography,
    "avg_age_by_geography": finish_avg_age_by_geography,
    "customer_segmentation_by_products": finish_customer_segmentation_by_products,
    "balance_distribution": finish_balance_distribution,
    "tenure_analysis": finish_tenure_analysis,
    "churn_by_geography": finish_churn_by_geography,
    "summary_stats": finish_summary_stats,
}


# Category columns each analysis groups on; a standalone analysis rolls up by these only.
FINISHER_KEYS = {
    "distribution_by_geography": ["Geography"],
    "distribution_by_gender": ["Gender"],
    "active_vs_inactive": ["IsActiveMember"],
    "high_credit_score_customers": [],
    "churn_analysis": ["Exited"],
    "avg_salary_by_geography": ["Geography"],
    "avg_age_by_geography": ["Geography"],
    "customer_segmentation_by_products": ["NumOfProducts"],
    "balance_distribution": [],
    "tenure_analysis": [],
    "churn_by_geography": ["Geography", "Exited"],
    "summary_stats": ["Geography"],
}


def _analysis(key):
    def run(df: DataFrame, day=None, by=()) -> DataFrame:
        return FINISHERS[key](rollup(snapshot(df, day, by), by, keys=FINISHER_KEYS[key]), by)

    run.__name__ = key
    run.__doc__ = f"The ``{key}`` analysis of one snapshot day (or of every day, grouped ``by``)."
    return run


distribution_by_geography = _analysis("distribution_by_geography")
distribution_by_gender = _analysis("distribution_by_gender")
active_vs_inactive = _analysis("active_vs_inactive")
churn_analysis = _analysis("churn_analysis")
avg_salary_by_geography = _analysis("avg_salary_by_geography")
avg_age_by_geography = _analysis("avg_age_by_geography")
customer_segmentation_by_products = _analysis("customer_segmentation_by_products")
balance_distribution = _analysis("balance_distribution")
tenure_analysis = _analysis("tenure_analysis")
churn_by_geography = _analysis("churn_by_geography")
summary_stats = _analysis("summary_stats")


def high_credit_score_customers(
    df: DataFrame, day=None, by=(), threshold: int = HIGH_CREDIT_THRESHOLD
) -> DataFrame:
    rows = snapshot(df, day, by)
    return finish_high_credit_score_customers(rollup(rows, by, threshold, keys=[]), by, threshold)


def _churn_groups(df: DataFrame, key, key_name: str, by=()) -> DataFrame:
    churned = F.count_if(F.col("Exited") == 1)
    total = F.count(F.lit(1))
    return df.groupBy(*by, key.alias(key_name)).agg(
        total.alias("total_customers"),
        churned.alias("churned"),
        share_rounded(churned, total).alias("churn_rate"),
    )


def churn_trend(df: DataFrame) -> DataFrame:
    """Churn per snapshot day over every day present."""
    return _churn_groups(df, F.col("snapshot_date"), "snapshot_date").orderBy("snapshot_date")


# Credit-score bands (lower bound inclusive, label), the common consumer-credit scale.
CREDIT_SCORE_BANDS = [
    (300, "Poor"),
    (580, "Fair"),
    (670, "Good"),
    (740, "Very Good"),
    (800, "Exceptional"),
]


def credit_score_bands(df: DataFrame, day=None) -> DataFrame:
    """Customers, churned customers and churn rate per credit-score band of one day.

    Scores below the lowest bound fall in the lowest band; null scores form no band.
    """
    score = F.col("CreditScore")
    band = F.lit(CREDIT_SCORE_BANDS[0][1])
    order = F.lit(0)
    for i, (low, label) in enumerate(CREDIT_SCORE_BANDS[1:], start=1):
        band = F.when(score >= low, F.lit(label)).otherwise(band)
        order = F.when(score >= low, F.lit(i)).otherwise(order)
    rows = snapshot(df, day).where(score.isNotNull())
    churned = F.count_if(F.col("Exited") == 1)
    total = F.count(F.lit(1))
    return (
        rows.groupBy(order.alias("band_order"), band.alias("band"))
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            total.alias("customers"),
            churned.alias("churned"),
            share_rounded(churned, total).alias("churn_rate"),
        )
        .orderBy("band_order")
        .drop("band_order")
    )


# Report order of the twelve daily analyses: report key -> function over the rows.
DAILY_ANALYSES = {key: _analysis(key) for key in FINISHERS}
DAILY_ANALYSES["high_credit_score_customers"] = high_credit_score_customers


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_customers")


def run_distribution_by_geography(spark, tables_dir):
    return distribution_by_geography(load(spark, tables_dir))


def run_distribution_by_gender(spark, tables_dir):
    return distribution_by_gender(load(spark, tables_dir))


def run_active_vs_inactive(spark, tables_dir):
    return active_vs_inactive(load(spark, tables_dir))


def run_high_credit_score_customers(spark, tables_dir):
    return high_credit_score_customers(load(spark, tables_dir))


def run_churn_analysis(spark, tables_dir):
    return churn_analysis(load(spark, tables_dir))


def run_avg_salary_by_geography(spark, tables_dir):
    return avg_salary_by_geography(load(spark, tables_dir))


def run_avg_age_by_geography(spark, tables_dir):
    return avg_age_by_geography(load(spark, tables_dir))


def run_customer_segmentation_by_products(spark, tables_dir):
    return customer_segmentation_by_products(load(spark, tables_dir))


def run_balance_distribution(spark, tables_dir):
    return balance_distribution(load(spark, tables_dir))


def run_tenure_analysis(spark, tables_dir):
    return tenure_analysis(load(spark, tables_dir))


def run_churn_by_geography(spark, tables_dir):
    return churn_by_geography(load(spark, tables_dir))


def run_summary_stats(spark, tables_dir):
    return summary_stats(load(spark, tables_dir))


def run_churn_trend(spark, tables_dir):
    return churn_trend(load(spark, tables_dir))


def run_credit_score_bands(spark, tables_dir):
    return credit_score_bands(load(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view named bank_customers; tests compare with it.
_LATEST = "snapshot_date = (SELECT max(snapshot_date) FROM bank_customers)"


def _mean_sql(expr: str, digits: int) -> str:
    return (
        f"CAST(round(CAST(CAST(sum({expr}) AS DOUBLE) / count({expr}) AS DECIMAL(38,10)), {digits})"
        " AS DOUBLE)"
    )


def _share_sql(part: str, whole: str) -> str:
    return (
        f"CAST(round(CAST(CAST({part} AS DOUBLE) / CAST(nullif({whole}, 0) AS DOUBLE) * 100.0"
        " AS DECIMAL(38,10)), 2) AS DOUBLE)"
    )


DISTRIBUTION_BY_GEOGRAPHY_SQL = f"""
SELECT Geography AS geography, count(*) AS count FROM bank_customers
WHERE {_LATEST} AND Geography IS NOT NULL GROUP BY Geography ORDER BY count DESC, geography
"""

DISTRIBUTION_BY_GENDER_SQL = f"""
SELECT Gender AS gender, count(*) AS count FROM bank_customers
WHERE {_LATEST} AND Gender IS NOT NULL GROUP BY Gender ORDER BY count DESC, gender
"""

ACTIVE_VS_INACTIVE_SQL = f"""
SELECT IsActiveMember <> 0 AS is_active, count(*) AS count FROM bank_customers
WHERE {_LATEST} AND IsActiveMember IS NOT NULL GROUP BY 1 ORDER BY is_active DESC
"""

HIGH_CREDIT_SCORE_CUSTOMERS_SQL = f"""
SELECT CAST(700 AS BIGINT) AS threshold, count(*) FILTER (WHERE CreditScore >= 700) AS count,
  {_share_sql("count(*) FILTER (WHERE CreditScore >= 700)", "count(*)")} AS percentage
FROM bank_customers WHERE {_LATEST}
"""

CHURN_ANALYSIS_SQL = f"""
WITH d AS (SELECT * FROM bank_customers WHERE {_LATEST}),
r AS (SELECT {_share_sql("count(*) FILTER (WHERE Exited = 1)", "count(*)")} AS churn_rate FROM d)
SELECT Exited <> 0 AS exited, count(*) AS count, any_value(r.churn_rate) AS churn_rate
FROM d, r WHERE Exited IS NOT NULL GROUP BY 1 ORDER BY exited DESC
"""

AVG_SALARY_BY_GEOGRAPHY_SQL = f"""
SELECT Geography AS geography, {_mean_sql("CAST(EstimatedSalary AS DECIMAL(28,6))", 2)} AS avg_salary,
  count(*) AS customer_count FROM bank_customers
WHERE {_LATEST} AND Geography IS NOT NULL AND EstimatedSalary IS NOT NULL
GROUP BY Geography ORDER BY avg_salary DESC, geography
"""

AVG_AGE_BY_GEOGRAPHY_SQL = f"""
SELECT Geography AS geography, {_mean_sql("Age", 1)} AS avg_age, count(*) AS customer_count
FROM bank_customers WHERE {_LATEST} AND Geography IS NOT NULL AND Age IS NOT NULL
GROUP BY Geography ORDER BY avg_age DESC, geography
"""

CUSTOMER_SEGMENTATION_BY_PRODUCTS_SQL = f"""
SELECT NumOfProducts AS num_products, count(*) AS count FROM bank_customers
WHERE {_LATEST} AND NumOfProducts IS NOT NULL GROUP BY NumOfProducts ORDER BY num_products
"""

BALANCE_DISTRIBUTION_SQL = f"""
SELECT min(Balance) AS min_balance, max(Balance) AS max_balance,
  {_mean_sql("CAST(Balance AS DECIMAL(28,6))", 2)} AS avg_balance,
  count(Balance) AS customers_with_balance
FROM bank_customers WHERE {_LATEST}
"""

TENURE_ANALYSIS_SQL = f"""
SELECT min(Tenure) AS min_tenure_years, max(Tenure) AS max_tenure_years,
  {_mean_sql("Tenure", 1)} AS avg_tenure_years, count(Tenure) AS total_customers
FROM bank_customers WHERE {_LATEST}
"""

CHURN_BY_GEOGRAPHY_SQL = f"""
SELECT Geography AS geography, count(*) AS total_customers,
  count(*) FILTER (WHERE Exited = 1) AS churned,
  {_share_sql("count(*) FILTER (WHERE Exited = 1)", "count(*)")} AS churn_rate
FROM bank_customers WHERE {_LATEST} AND Geography IS NOT NULL
GROUP BY Geography ORDER BY churned DESC, geography
"""

SUMMARY_STATS_SQL = f"""
SELECT count(*) AS total_customers, count(DISTINCT Geography) AS countries,
  {_mean_sql("Age", 1)} AS avg_age,
  {_mean_sql("CAST(EstimatedSalary AS DECIMAL(28,6))", 2)} AS avg_salary,
  {_mean_sql("CreditScore", 1)} AS avg_credit_score
FROM bank_customers WHERE {_LATEST}
"""

CHURN_TREND_SQL = f"""
SELECT snapshot_date, count(*) AS total_customers, count(*) FILTER (WHERE Exited = 1) AS churned,
  {_share_sql("count(*) FILTER (WHERE Exited = 1)", "count(*)")} AS churn_rate
FROM bank_customers GROUP BY snapshot_date ORDER BY snapshot_date
"""


# ------------------------------------------------------------ across days

# Columns compared between consecutive snapshots, in report order.
COMPARED_COLUMNS = [
    "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance", "NumOfProducts",
    "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited", "Surname",
]
_STATE_ORDER = [
    "RowNumber", "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance",
    "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited",
]


def daily_states(df: DataFrame) -> DataFrame:
    """One state per customer and day: the line with the largest RowNumber, then largest values."""
    return df.groupBy("snapshot_date", "CustomerId").agg(
        F.max(F.struct(*[F.col(c) for c in _STATE_ORDER])).alias("s")
    )


def snapshot_days(df: DataFrame) -> Column:
    """All snapshot days in order, as one array value: rows find their day's place without a join."""
    return df.select(F.array_sort(F.collect_set("snapshot_date"))).scalar()


def snapshot_changes(df: DataFrame) -> DataFrame:
    """Customers who joined, left or changed between each day and the closest earlier day.

    The per-day states are computed once. Each state row is then emitted under
    two keys: as the current state of its own day (when that day has an
    earlier one) and as the previous state of the next day. One aggregation on
    (day, CustomerId) brings both sides together, so the comparison needs no
    join of the large tables. The neighbouring days come from the short list of all days.
    """
    states = daily_states(df)
    days = snapshot_days(df)
    day_no = F.array_position(days, F.col("snapshot_date")).cast("int")
    roles = states.select(
        "CustomerId",
        F.explode(F.array(
            F.struct(F.when(day_no > 1, F.col("snapshot_date")).alias("day"), F.lit(True).alias("is_cur")),
            F.struct(F.get(days, day_no).alias("day"), F.lit(False).alias("is_cur")),
        )).alias("k"),
        "s",
    ).where(F.col("k.day").isNotNull())
    both = roles.groupBy(F.col("k.day").alias("day"), "CustomerId").agg(
        F.max(F.when(F.col("k.is_cur"), F.col("s"))).alias("cur"),
        F.max(F.when(~F.col("k.is_cur"), F.col("s"))).alias("prv"),
    )
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prv.{c}")), F.lit(c)) for c in COMPARED_COLUMNS
    ]))
    change = (
        F.when(F.col("prv").isNull(), F.lit("joined"))
        .when(F.col("cur").isNull(), F.lit("left"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    out = both.select(
        F.col("day").alias("snapshot_date"),
        "CustomerId",
        change.alias("change"),
        F.when(F.col("cur").isNull() | F.col("prv").isNull(), empty).otherwise(diffs).alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def run_snapshot_changes(spark, tables_dir):
    return snapshot_changes(load(spark, tables_dir))


def _order_desc_nulls_last(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


CUSTOMER_UPSERT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY snapshot_date DESC,
    {_order_desc_nulls_last(_STATE_ORDER)}) AS k,
  min(snapshot_date) OVER (PARTITION BY CustomerId) AS first_seen,
  max(snapshot_date) OVER (PARTITION BY CustomerId) AS last_seen FROM bank_customers)
SELECT CustomerId, Surname, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts,
  HasCrCard, IsActiveMember, EstimatedSalary, Exited, first_seen, last_seen,
  last_seen = (SELECT max(snapshot_date) FROM bank_customers) AS is_current
FROM r WHERE k = 1
"""

_CMP = ", ".join(
    f"CASE WHEN c.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in COMPARED_COLUMNS
)
SNAPSHOT_CHANGES_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, CustomerId
    ORDER BY {_order_desc_nulls_last(_STATE_ORDER)}) AS k FROM bank_customers) WHERE k = 1),
d AS (SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_day
  FROM (SELECT DISTINCT snapshot_date FROM bank_customers)),
c AS (SELECT d.day, s.* FROM s JOIN d ON s.snapshot_date = d.day WHERE d.prev_day IS NOT NULL),
p AS (SELECT d.day, s.* FROM s JOIN d ON s.snapshot_date = d.prev_day),
j AS (SELECT coalesce(c.day, p.day) AS snapshot_date, coalesce(c.CustomerId, p.CustomerId) AS CustomerId,
    CASE WHEN p.CustomerId IS NULL THEN 'joined' WHEN c.CustomerId IS NULL THEN 'left' ELSE 'changed' END AS change,
    CASE WHEN p.CustomerId IS NULL OR c.CustomerId IS NULL THEN []::VARCHAR[]
      ELSE list_filter([{_CMP}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM c FULL OUTER JOIN p ON c.day = p.day AND c.CustomerId = p.CustomerId)
SELECT * FROM j WHERE change <> 'changed' OR len(changed_columns) > 0
"""


# ----------------------------------------------------------- data quality


def geography_variants(df: DataFrame) -> DataFrame:
    """Raw Geography spellings per country and day, with the day's most used spelling.

    Countries are compared ignoring case and surrounding white space, so
    ``Norland``, ``norland`` and ``Norland `` are one country with three
    spellings. The aggregate runs first; the ranking per country works on the
    small table of (day, spelling) counts.
    """
    from pyspark.sql.window import Window

    from ledgerloom.functions.text import strip_ws

    rows = df.where(F.col("Geography").isNotNull())
    counted = rows.groupBy("snapshot_date", F.col("Geography").alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("country", F.lower(strip_ws(F.col("spelling"))))
    best = Window.partitionBy("snapshot_date", "country").orderBy(F.col("rows").desc(), F.col("spelling").asc())
    return counted.select(
        "snapshot_date", "country", "spelling", "rows",
        F.first("spelling").over(best).alias("canonical"),
    ).orderBy("snapshot_date", "country", F.col("rows").desc(), "spelling")


def run_geography_variants(spark, tables_dir):
    return geography_variants(load(spark, tables_dir))


GEOGRAPHY_VARIANTS_SQL = r"""
WITH c AS (SELECT snapshot_date, Geography AS spelling, count(*) AS rows,
    lower(regexp_replace(Geography, '^\s+|\s+$', '', 'g')) AS country
  FROM bank_customers WHERE Geography IS NOT NULL GROUP BY snapshot_date, Geography)
SELECT snapshot_date, country, spelling, rows,
  first_value(spelling) OVER (PARTITION BY snapshot_date, country ORDER BY rows DESC, spelling) AS canonical
FROM c ORDER BY snapshot_date, country, rows DESC, spelling
"""


# --------------------------------------------------------- customer history


def customer_history(df: DataFrame) -> DataFrame:
    """Versions of each customer's attributes over the daily snapshots.

    A version is an unbroken run of consecutive snapshot days on which the
    customer's state (its line with the largest RowNumber that day) keeps the
    same attributes. A new version starts when any compared attribute changes
    or when the customer returns after missing a snapshot day. Each version has
    valid_from and valid_to (its first and last day) and is_current when it
    reaches the latest day. Ordering happens per customer (one row per day), so
    no task holds more than one customer's days.
    """
    from pyspark.sql.window import Window

    states = daily_states(df.where(F.col("snapshot_date").isNotNull()))
    days = snapshot_days(df)
    attrs = F.struct(*[F.col(f"s.{c}") for c in COMPARED_COLUMNS])
    per_customer = Window.partitionBy("CustomerId").orderBy("day_no")
    marked = (
        states.withColumn("day_no", F.array_position(days, F.col("snapshot_date")))
        .withColumn("attrs", attrs)
        .withColumn("prev_attrs", F.lag("attrs").over(per_customer))
        .withColumn("prev_no", F.lag("day_no").over(per_customer))
        .withColumn(
            "starts",
            F.when(
                F.col("prev_no").isNull()
                | (F.col("day_no") - F.col("prev_no") > 1)
                | ~F.col("attrs").eqNullSafe(F.col("prev_attrs")),
                1,
            ).otherwise(0),
        )
        .withColumn("version", F.sum("starts").over(per_customer.rowsBetween(Window.unboundedPreceding, 0)))
    )
    versions = marked.groupBy("CustomerId", "version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.first("attrs").alias("attrs"),
    )
    return versions.select(
        "CustomerId", F.col("version").cast("long").alias("version"),
        *[F.col(f"attrs.{c}").alias(c) for c in COMPARED_COLUMNS],
        "valid_from", "valid_to", (F.col("valid_to") == F.array_max(days)).alias("is_current"),
    ).orderBy("CustomerId", "version")


def run_customer_history(spark, tables_dir):
    return customer_history(load(spark, tables_dir))


CUSTOMER_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, CustomerId
    ORDER BY {_order_desc_nulls_last(_STATE_ORDER)}) AS k FROM bank_customers) WHERE k = 1),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no
  FROM (SELECT DISTINCT snapshot_date FROM bank_customers)),
m AS (SELECT s.*, d.day_no,
    lag(d.day_no) OVER w AS prev_no,
    lag(row({", ".join(COMPARED_COLUMNS)})) OVER w AS prev_attrs,
    row({", ".join(COMPARED_COLUMNS)}) AS attrs
  FROM s JOIN d USING (snapshot_date) WINDOW w AS (PARTITION BY CustomerId ORDER BY d.day_no)),
v AS (SELECT *, sum(CASE WHEN prev_no IS NULL OR day_no - prev_no > 1 OR attrs IS DISTINCT FROM prev_attrs
    THEN 1 ELSE 0 END) OVER (PARTITION BY CustomerId ORDER BY day_no ROWS UNBOUNDED PRECEDING) AS version FROM m)
SELECT CustomerId, CAST(version AS BIGINT) AS version, {", ".join(f"any_value({c}) AS {c}" for c in COMPARED_COLUMNS)},
  min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM bank_customers) AS is_current
FROM v GROUP BY CustomerId, version ORDER BY CustomerId, version
"""


# ------------------------------------------------------------ balance bands

LOW_BALANCE_BELOW, HIGH_BALANCE_FROM = 100_000, 150_000


def balance_bands(df: DataFrame, low_below: float = LOW_BALANCE_BELOW, high_from: float = HIGH_BALANCE_FROM) -> DataFrame:
    """Customers, churned customers and churn rate per balance band of every snapshot day.

    Rows without a balance belong to no band.
    """
    balance = F.col("Balance")
    order = F.when(balance == 0, 0).when(balance < low_below, 1).when(balance < high_from, 2).otherwise(3)
    churned, total = F.count_if(F.col("Exited") == 1), F.count(F.lit(1))
    return (
        df.where(balance.isNotNull() & ~F.isnan(balance))
        .groupBy("snapshot_date", order.alias("band_order"))
        .agg(total.alias("customers"), churned.alias("churned"), share_rounded(churned, total).alias("churn_rate"))
        .orderBy("snapshot_date", "band_order")
        .select(
            "snapshot_date",
            F.element_at(F.array(*map(F.lit, ("zero", "low", "middle", "high"))), F.col("band_order") + 1).alias("band"),
            "customers", "churned", "churn_rate",
        )
    )


def run_balance_bands(spark, tables_dir):
    return balance_bands(load(spark, tables_dir))


BALANCE_BANDS_SQL = f"""
SELECT snapshot_date, ['zero', 'low', 'middle', 'high'][b] AS band, count(*) AS customers,
  count(*) FILTER (WHERE Exited = 1) AS churned,
  round(CAST(count(*) FILTER (WHERE Exited = 1) * 100 AS DOUBLE) / count(*) + 1e-9, 2) AS churn_rate
FROM (SELECT *, CASE WHEN Balance = 0 THEN 1 WHEN Balance < {LOW_BALANCE_BELOW} THEN 2
  WHEN Balance < {HIGH_BALANCE_FROM} THEN 3 ELSE 4 END AS b FROM bank_customers WHERE Balance IS NOT NULL AND NOT isnan(Balance))
GROUP BY snapshot_date, b ORDER BY snapshot_date, b
"""


def tenure_survival(df: DataFrame, day=None) -> DataFrame:
    """Share of customers expected to stay beyond each tenure, per geography, by the Kaplan-Meier estimate.

    Customers who haven't left count as at risk up to their present tenure. Rows without a geography, tenure or exit flag
    are left out; repeated lines count. Only counts per geography and tenure are shuffled.
    """
    known = snapshot(df, day).dropna(subset=["Geography", "Tenure", "Exited"])
    counts = known.groupBy(F.col("Geography").alias("geography"), F.col("Tenure").alias("tenure_years")).agg(
        F.count("*").alias("n"), F.count_if(F.col("Exited") == 1).alias("churned")
    )
    years = Window.partitionBy("geography").orderBy("tenure_years")
    at_risk = F.sum("n").over(years.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = 1 - F.col("churned") / F.col("at_risk")
    return counts.withColumn("at_risk", at_risk).select(
        "geography", "tenure_years", "at_risk", "churned",
        F.product(stay).over(years.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"),
    )


def run_tenure_survival(spark, tables_dir):
    return tenure_survival(load(spark, tables_dir))


TENURE_SURVIVAL_SQL = """
WITH c AS (SELECT Geography, Tenure, count(*) AS n, count(*) FILTER (Exited = 1) AS churned FROM bank_customers
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM bank_customers)
    AND Geography IS NOT NULL AND Tenure IS NOT NULL AND Exited IS NOT NULL GROUP BY 1, 2),
r AS (SELECT a.Geography, a.Tenure, a.churned, CAST(sum(b.n) AS BIGINT) AS at_risk FROM c a
  JOIN c b ON b.Geography = a.Geography AND b.Tenure >= a.Tenure GROUP BY 1, 2, 3)
SELECT a.Geography AS geography, a.Tenure AS tenure_years, a.at_risk, a.churned,
  product(1 - CAST(b.churned AS DOUBLE) / b.at_risk) AS survival
FROM r a JOIN r b ON b.Geography = a.Geography AND b.Tenure <= a.Tenure GROUP BY 1, 2, 3, 4
"""
