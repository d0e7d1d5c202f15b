"""Repository listing analyses over one daily scrape (default: the latest fetch day).

Cleaning (blank placeholders, integer stars, clean topic lists) is a single
projection; every analysis then is one aggregation or one top-k. Top-10 lists
are planned as TakeOrderedAndProject, which keeps ten rows per task, and the
trending score's star maximum is a one-row scalar subquery rather than a value
fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerloom.functions.numeric import mean_rounded, round_half_up
from ledgerloom.functions.text import blank_missing, is_present, stars_to_long
from ledgerloom.functions.timeparse import parse_utc_instant
from ledgerloom.functions.topics import normalize_topics_column
from ledgerloom.operators.shapes import day_value, frequency, select_fetch_day, top_k
from ledgerloom.sources.tables import read_table

TOP_K = 10
BLANKED_COLUMNS = ["owner", "full_name", "url", "description", "language", "updated_at"]


def fetch_day(col: str = "fetched_at") -> Column:
    """Day of a scrape: the first ten characters of its ISO fetch time, as a date."""
    return F.to_date(F.substring(F.col(col), 1, 10))


def coerce_stars(df: DataFrame) -> DataFrame:
    return df.select(
        "full_name", "fetched_at", F.col("stars").alias("stars_text"),
        stars_to_long(F.col("stars")).alias("stars"),
    )


def stars_column(df: DataFrame) -> Column:
    """Integer stars from text (decimal number truncated, else 0) or from integers."""
    if isinstance(df.schema["stars"].dataType, StringType):
        return stars_to_long(F.col("stars"))
    return F.coalesce(F.col("stars").cast("long"), F.lit(0).cast("long"))


def blank_missing_strings(df: DataFrame) -> DataFrame:
    out = []
    for c in ["owner", "name", "full_name", "url", "description", "language", "updated_at", "fetched_at"]:
        out.append(blank_missing(F.col(c)).alias(c) if c in BLANKED_COLUMNS else F.col(c))
    return df.select(*out)


def normalize_topics(df: DataFrame) -> DataFrame:
    return df.select(
        "full_name", "fetched_at",
        normalize_topics_column(F.col("topics"), df.schema["topics"].dataType).alias("topics"),
    )


def prepare(df: DataFrame) -> DataFrame:
    """Typed analysis columns next to the stored ones.

    Adds ``stars_n`` (integer stars), ``topics_n`` (clean labels),
    ``updated_utc`` (parsed instant or null) and blanked ``language_b``/``url_b``.
    Rows that are already prepared are returned as they are, so a persisted
    prepared table is parsed only once for all analyses.
    """
    if "stars_n" in df.columns:
        return df
    return df.withColumns({
        "stars_n": stars_column(df),
        "topics_n": normalize_topics_column(F.col("topics"), df.schema["topics"].dataType)
        if "topics" in df.columns else F.array().cast(ArrayType(StringType())),
        "updated_utc": parse_utc_instant(F.col("updated_at")),
        "language_b": blank_missing(F.col("language")),
        "url_b": blank_missing(F.col("url")),
    })


def scrape(df: DataFrame, day=None, by=()) -> DataFrame:
    """Prepared rows of one scrape day, or of every day when grouping ``by`` a day column."""
    return prepare(df if by else select_fetch_day(df, day))


def top_10_most_starred(df: DataFrame, day=None, by=(), k: int = TOP_K) -> DataFrame:
    rows = scrape(df, day, by).where(F.col("stars_n") > 0)
    order = [F.col("stars_n").desc(), F.col("full_name").asc(), F.col("url").asc()]
    return top_k(rows, k, *order, by=by).select(
        *by, "full_name", F.col("stars_n").alias("stars"), F.col("language_b").alias("language"),
        F.col("url_b").alias("url"),
    )


def top_10_most_recent(df: DataFrame, day=None, by=(), k: int = TOP_K) -> DataFrame:
    rows = scrape(df, day, by).where(F.col("updated_utc").isNotNull())
    order = [F.col("updated_utc").desc(), F.col("full_name").asc()]
    return top_k(rows, k, *order, by=by).select(
        *by, "full_name", "updated_at", F.col("stars_n").alias("stars"),
        F.col("language_b").alias("language"), F.col("url_b").alias("url"),
    )


def distribution_by_language(df: DataFrame, day=None, by=()) -> DataFrame:
    rows = df if by else select_fetch_day(df, day)
    return frequency(rows, F.col("language"), "language", keep=is_present(F.col("language")), by=by)


def _labels(df: DataFrame, by=()) -> DataFrame:
    return df.select(*by, F.explode(F.col("topics_n")).alias("topic"))


def top_10_topics(df: DataFrame, day=None, by=(), k: int = TOP_K) -> DataFrame:
    return frequency(_labels(scrape(df, day, by), by), F.col("topic"), "topic", limit=k, by=by)


def avg_stars_by_language(df: DataFrame, day=None, by=()) -> DataFrame:
    rows = scrape(df, day, by).where((F.col("stars_n") > 0) & is_present(F.col("language")))
    grouped = rows.groupBy(*by, "language").agg(
        F.try_divide(F.sum("stars_n").cast("double"), F.count(F.lit(1)).cast("double")).alias("m"),
        mean_rounded(F.col("stars_n"), 2).alias("avg_stars"),
        F.count(F.lit(1)).alias("project_count"),
    )
    return grouped.orderBy(*by, F.col("m").desc(), F.col("language").asc()).select(
        *by, "language", "avg_stars", "project_count"
    )


def top_10_trending(df: DataFrame, day=None, as_of=None, by=(), k: int = TOP_K) -> DataFrame:
    """Top records by ``recency * 0.4 + stars / max_stars * 100 * 0.6``.

    recency is 100 when the UTC date of ``updated_at`` is on or after ``as_of``
    (default: the scrape day), else 50. The maximum covers every starred row of
    the day. For one day it is a single value; per day (``by``) it is looked up
    in a map of one entry per day, so rows aren't shuffled by day.
    """
    rows = scrape(df, day, by)
    if as_of is not None:
        as_of_col = day_value(as_of)
    elif by:
        as_of_col = F.col(by[0]).cast("date")
    elif day is not None:
        as_of_col = day_value(day)
    else:
        as_of_col = F.to_date(F.substring(F.col("fetched_at"), 1, 10))
    starred_max = F.coalesce(F.max(F.when(F.col("stars_n") > 0, F.col("stars_n"))), F.lit(1).cast("long"))
    if by:
        rows = rows.where(F.col(by[0]).isNotNull())
        per_day = rows.groupBy(by[0]).agg(starred_max.alias("most"))
        maxima = per_day.select(F.map_from_entries(F.collect_list(F.struct(by[0], "most")))).scalar()
        max_stars = F.try_element_at(maxima, F.col(by[0]))
    else:
        max_stars = rows.select(starred_max).scalar()
    recency = F.when(F.to_date(F.col("updated_utc")) >= as_of_col, F.lit(100.0)).otherwise(F.lit(50.0))
    score = recency * F.lit(0.4) + F.col("stars_n").cast("double") / max_stars.cast("double") * F.lit(100.0) * F.lit(0.6)
    candidates = rows.where((F.col("stars_n") > 0) & F.col("updated_utc").isNotNull()).withColumn("score", score)
    return top_k(candidates, k, F.col("score").desc(), F.col("full_name").asc(), by=by).select(
        *by, "full_name", F.col("stars_n").alias("stars"), F.col("language_b").alias("language"),
        "updated_at", round_half_up(F.col("score"), 2).alias("trending_score"), F.col("url_b").alias("url"),
    )


def top_10_prolific_owners(df: DataFrame, day=None, by=(), k: int = TOP_K) -> DataFrame:
    rows = df if by else select_fetch_day(df, day)
    return frequency(
        rows, F.col("owner"), "owner", count_name="project_count",
        keep=is_present(F.col("owner")), limit=k, by=by,
    )


def summary_stats(df: DataFrame, day=None, by=()) -> DataFrame:
    rows = scrape(df, day, by)
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.count_if(F.col("stars_n") > 0).alias("projects_with_stars"),
        F.count_if(is_present(F.col("description"))).alias("projects_with_description"),
        F.count_distinct(F.when(is_present(F.col("language")), F.col("language"))).alias(
            "projects_by_language_count"),
        F.count_distinct(F.when(is_present(F.col("owner")), F.col("owner"))).alias("unique_owners"),
    )
    topic_count = F.count_distinct("topic")
    if by:
        topics = _labels(rows, by).groupBy(*by).agg(topic_count.alias("_topics"))
        counts = counts.join(topics, list(by), "left")
        distinct_topics = F.coalesce(F.col("_topics"), F.lit(0).cast("long"))
    else:
        distinct_topics = _labels(rows).select(topic_count).scalar()
    return counts.select(
        *by, "total_projects", "projects_with_stars", "projects_with_description",
        "projects_by_language_count", "unique_owners",
        F.least(distinct_topics, F.lit(TOP_K).cast("long")).alias("unique_topics"),
        distinct_topics.alias("distinct_topics"),
    )


# Report key -> function, in report order.
DAILY_ANALYSES = {
    "top_10_most_starred": top_10_most_starred,
    "top_10_most_recent": top_10_most_recent,
    "distribution_by_language": distribution_by_language,
    "top_10_topics": top_10_topics,
    "avg_stars_by_language": avg_stars_by_language,
    "top_10_trending": top_10_trending,
    "top_10_prolific_owners": top_10_prolific_owners,
    "summary_stats": summary_stats,
}


# --------------------------------------------------------- across days


def new_per_day(df: DataFrame) -> DataFrame:
    """Distinct repositories per day and how many were never seen on an earlier day.

    Each repository's set of scrape days (bounded by the days retained) is
    gathered in one partial aggregation on full_name; exploding it back gives
    every (repository, day) pair with the repository's first day, so the day
    counts need only one more small shuffle.
    """
    days = df.groupBy("full_name").agg(F.collect_set(fetch_day()).alias("days"))
    pairs = days.select(F.explode("days").alias("day"), F.array_min("days").alias("first_day"))
    return (
        pairs.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("repositories"),
            F.count_if(F.col("day") == F.col("first_day")).alias("new_repositories"),
        )
        .withColumn("returning", F.col("repositories") - F.col("new_repositories"))
        .orderBy("day")
    )


def listing_history(df: DataFrame) -> DataFrame:
    """Per repository: first and last day seen, days seen and the star change between them."""
    rows = df.select("full_name", fetch_day().alias("day"), stars_column(df).alias("s"))
    agg = rows.groupBy("full_name").agg(
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.count_distinct("day").alias("days_seen"),
        F.min(F.struct(F.col("day"), (-F.col("s")).alias("neg"))).alias("first"),
        F.max(F.struct(F.col("day"), F.col("s"))).alias("last"),
    )
    return agg.select(
        "full_name", "first_seen", "last_seen", "days_seen",
        (-F.col("first.neg")).alias("first_stars"),
        F.col("last.s").alias("last_stars"),
        (F.col("last.s") + F.col("first.neg")).alias("star_change"),
    )


DISTINCT_TOPICS_RSD = 0.01


def distinct_topics_approx(df: DataFrame, rsd: float = DISTINCT_TOPICS_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct labels per scrape day (1 % standard error)."""
    labels = df.select(fetch_day().alias("day"), F.explode_outer("topics").alias("topic"))
    present = F.when(F.col("topic").isNotNull() & (F.col("topic") != ""), F.col("topic"))
    return (
        labels.groupBy("day")
        .agg(F.approx_count_distinct(present, rsd).alias("distinct_topics_estimate"))
        .orderBy("day")
    )


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repo_listings")


def run_top_10_most_starred(spark, tables_dir):
    return top_10_most_starred(load(spark, tables_dir))


def run_top_10_most_recent(spark, tables_dir):
    return top_10_most_recent(load(spark, tables_dir))


def run_distribution_by_language(spark, tables_dir):
    return distribution_by_language(load(spark, tables_dir))


def run_top_10_topics(spark, tables_dir):
    return top_10_topics(load(spark, tables_dir))


def run_avg_stars_by_language(spark, tables_dir):
    return avg_stars_by_language(load(spark, tables_dir))


def run_top_10_trending(spark, tables_dir):
    return top_10_trending(load(spark, tables_dir))


def run_top_10_prolific_owners(spark, tables_dir):
    return top_10_prolific_owners(load(spark, tables_dir))


def run_summary_stats(spark, tables_dir):
    return summary_stats(load(spark, tables_dir))


def run_new_per_day(spark, tables_dir):
    return new_per_day(load(spark, tables_dir))


def run_listing_history(spark, tables_dir):
    return listing_history(load(spark, tables_dir))


def run_distinct_topics_approx(spark, tables_dir):
    return distinct_topics_approx(load(spark, tables_dir))


def run_blank_missing_strings(spark, tables_dir):
    return blank_missing_strings(load(spark, tables_dir))


def run_coerce_stars(spark, tables_dir):
    return coerce_stars(load(spark, tables_dir))


def run_normalize_topics(spark, tables_dir):
    return normalize_topics(load(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view named repo_listings; tests compare with it.
_DAY = "substr(fetched_at, 1, 10) = (SELECT max(substr(fetched_at, 1, 10)) FROM repo_listings)"
_TRIM_STARS = r"regexp_replace(stars, '^\s+|\s+$', '', 'g')"
_STARS = (
    f"CASE WHEN regexp_full_match({_TRIM_STARS}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')"
    f" THEN CAST(trunc(CAST({_TRIM_STARS} AS DOUBLE)) AS BIGINT) ELSE 0 END"
)
_PRESENT = "({c} IS NOT NULL AND {c} <> '' AND {c} NOT IN ('None', 'nan'))"
_BLANK = "CASE WHEN {c} IS NULL OR {c} IN ('None', 'nan') THEN '' ELSE {c} END"
_ISO = r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?"
_UTC = (
    f"CASE WHEN regexp_full_match(updated_at, '{_ISO}') THEN "
    f"CASE WHEN regexp_extract(updated_at, '{_ISO}', 4) = '' THEN "
    f"try_cast(regexp_extract(updated_at, '{_ISO}', 1) || ' ' || regexp_extract(updated_at, '{_ISO}', 2) AS TIMESTAMP) "
    f"ELSE timezone('UTC', try_cast(regexp_extract(updated_at, '{_ISO}', 1) || ' ' || regexp_extract(updated_at, '{_ISO}', 2) "
    f"|| replace(regexp_extract(updated_at, '{_ISO}', 4), 'Z', '+00:00') AS TIMESTAMPTZ)) END END"
)
_PREPARED = (
    f"SELECT *, {_STARS} AS stars_n, {_UTC} AS updated_utc, "
    f"{_BLANK.format(c='language')} AS language_b, {_BLANK.format(c='url')} AS url_b "
    f"FROM repo_listings WHERE {_DAY}"
)

TOP_10_MOST_STARRED_SQL = f"""
WITH d AS ({_PREPARED})
SELECT full_name, stars_n AS stars, language_b AS language, url_b AS url FROM d
WHERE stars_n > 0 ORDER BY stars_n DESC, full_name, url LIMIT 10
"""

TOP_10_MOST_RECENT_SQL = f"""
WITH d AS ({_PREPARED})
SELECT full_name, updated_at, stars_n AS stars, language_b AS language, url_b AS url FROM d
WHERE updated_utc IS NOT NULL ORDER BY updated_utc DESC, full_name LIMIT 10
"""

DISTRIBUTION_BY_LANGUAGE_SQL = f"""
SELECT language, count(*) AS count FROM repo_listings
WHERE {_DAY} AND {_PRESENT.format(c='language')} GROUP BY language ORDER BY count DESC, language
"""

TOP_10_TOPICS_SQL = f"""
WITH t AS (SELECT unnest(topics) AS topic FROM repo_listings WHERE {_DAY})
SELECT topic, count(*) AS count FROM t WHERE topic IS NOT NULL AND topic <> ''
GROUP BY topic ORDER BY count DESC, topic LIMIT 10
"""

AVG_STARS_BY_LANGUAGE_SQL = f"""
WITH d AS ({_PREPARED})
SELECT language,
  CAST(round(CAST(CAST(sum(stars_n) AS DOUBLE) / count(*) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_stars,
  count(*) AS project_count
FROM d WHERE stars_n > 0 AND {_PRESENT.format(c='language')}
GROUP BY language ORDER BY CAST(sum(stars_n) AS DOUBLE) / count(*) DESC, language
"""

TOP_10_TRENDING_SQL = f"""
WITH d AS ({_PREPARED}),
m AS (SELECT coalesce(max(stars_n) FILTER (WHERE stars_n > 0), 1) AS m FROM d),
s AS (SELECT d.*, (CASE WHEN CAST(updated_utc AS DATE) >= CAST(substr(fetched_at, 1, 10) AS DATE)
    THEN 100.0 ELSE 50.0 END) * 0.4 + CAST(stars_n AS DOUBLE) / CAST(m.m AS DOUBLE) * 100.0 * 0.6 AS score
  FROM d, m WHERE stars_n > 0 AND updated_utc IS NOT NULL)
SELECT full_name, stars_n AS stars, language_b AS language, updated_at,
  CAST(round(CAST(score AS DECIMAL(38,10)), 2) AS DOUBLE) AS trending_score, url_b AS url
FROM s ORDER BY score DESC, full_name LIMIT 10
"""

TOP_10_PROLIFIC_OWNERS_SQL = f"""
SELECT owner, count(*) AS project_count FROM repo_listings
WHERE {_DAY} AND {_PRESENT.format(c='owner')} GROUP BY owner ORDER BY project_count DESC, owner LIMIT 10
"""

SUMMARY_STATS_SQL = f"""
WITH d AS ({_PREPARED}),
t AS (SELECT count(DISTINCT topic) AS n FROM (SELECT unnest(topics) AS topic FROM d)
  WHERE topic IS NOT NULL AND topic <> '')
SELECT count(*) AS total_projects, count(*) FILTER (WHERE stars_n > 0) AS projects_with_stars,
  count(*) FILTER (WHERE {_PRESENT.format(c='description')}) AS projects_with_description,
  count(DISTINCT language) FILTER (WHERE {_PRESENT.format(c='language')}) AS projects_by_language_count,
  count(DISTINCT owner) FILTER (WHERE {_PRESENT.format(c='owner')}) AS unique_owners,
  least(any_value(t.n), 10) AS unique_topics, any_value(t.n) AS distinct_topics
FROM d, t
"""

NEW_PER_DAY_SQL = """
WITH p AS (SELECT DISTINCT full_name, CAST(substr(fetched_at, 1, 10) AS DATE) AS day FROM repo_listings),
f AS (SELECT *, min(day) OVER (PARTITION BY full_name) AS first_day FROM p)
SELECT day, count(*) AS repositories, count(*) FILTER (WHERE day = first_day) AS new_repositories,
  count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM f GROUP BY day ORDER BY day
"""

LISTING_HISTORY_SQL = f"""
WITH r AS (SELECT full_name, CAST(substr(fetched_at, 1, 10) AS DATE) AS day, {_STARS} AS s FROM repo_listings),
a AS (SELECT full_name, min(day) AS first_seen, max(day) AS last_seen, count(DISTINCT day) AS days_seen
  FROM r GROUP BY full_name)
SELECT a.full_name, first_seen, last_seen, days_seen,
  (SELECT max(s) FROM r WHERE r.full_name = a.full_name AND r.day = a.first_seen) AS first_stars,
  (SELECT max(s) FROM r WHERE r.full_name = a.full_name AND r.day = a.last_seen) AS last_stars,
  (SELECT max(s) FROM r WHERE r.full_name = a.full_name AND r.day = a.last_seen)
  - (SELECT max(s) FROM r WHERE r.full_name = a.full_name AND r.day = a.first_seen) AS star_change
FROM a
"""

BLANK_MISSING_STRINGS_SQL = f"""
SELECT {_BLANK.format(c='owner')} AS owner, name, {_BLANK.format(c='full_name')} AS full_name,
  {_BLANK.format(c='url')} AS url, {_BLANK.format(c='description')} AS description,
  {_BLANK.format(c='language')} AS language, {_BLANK.format(c='updated_at')} AS updated_at, fetched_at
FROM repo_listings
"""

COERCE_STARS_SQL = f"""
SELECT full_name, fetched_at, stars AS stars_text, {_STARS} AS stars FROM repo_listings
"""

NORMALIZE_TOPICS_SQL = """
SELECT full_name, fetched_at,
  coalesce(list_filter(topics, lambda x: x IS NOT NULL AND x <> ''), []) AS topics FROM repo_listings
"""


def owner_mismatch(df: DataFrame) -> DataFrame:
    """Per scrape day: records, records without a present owner, and records whose
    owner differs from the owner part of ``full_name``."""
    owner = F.col("owner")
    from_name = F.split_part(F.col("full_name"), F.lit("/"), F.lit(1))
    return (
        df.groupBy(fetch_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(~is_present(owner)).alias("owner_missing"),
            F.count_if(is_present(owner) & (owner != from_name)).alias("owner_mismatch"),
        )
        .orderBy("day")
    )


def run_owner_mismatch(spark, tables_dir):
    return owner_mismatch(load(spark, tables_dir))


OWNER_MISMATCH_SQL = f"""
SELECT CAST(substr(fetched_at, 1, 10) AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE NOT {_PRESENT.format(c='owner')}) AS owner_missing,
  count(*) FILTER (WHERE {_PRESENT.format(c='owner')} AND owner <> split_part(full_name, '/', 1)) AS owner_mismatch
FROM repo_listings GROUP BY 1 ORDER BY 1
"""


def language_trend(df: DataFrame) -> DataFrame:
    """Records per language on every scrape day, and the change since the scrape day before.

    A language counts on all days of the table once it shows up on any; where it is absent it has
    no records. Each language gathers one count per day, never its records.
    """
    day = fetch_day().alias("day")
    days = df.select(day).agg(F.sort_array(F.collect_set("day"))).scalar()
    known = df.where(is_present(F.col("language")) & fetch_day().isNotNull())
    counts = known.groupBy("language", day).agg(F.count(F.lit(1)).alias("n"))
    per_language = counts.groupBy("language").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("found")
    ).withColumn("days", days)
    on = lambda d: F.coalesce(F.try_element_at("found", d), F.lit(0))
    rows = per_language.select("language", "found", "days", F.posexplode("days").alias("i", "day"))
    return rows.select(
        "day", "language", on(F.col("day")).alias("records"),
        F.when(F.col("i") > 0, on(F.col("day")) - on(F.get("days", F.col("i") - 1))).alias("change"),
    ).orderBy("day", "language")


def topic_pairs(df: DataFrame) -> DataFrame:
    """Labels that repositories carry together, with the lift over independent labels.

    A repository's labels are gathered over all its records first, so repeats don't count.
    """
    labels = df.select("full_name", F.explode("topics").alias("topic")).where("topic <> ''")
    sets = labels.groupBy("full_name").agg(F.sort_array(F.collect_set("topic")).alias("topics"))
    later = lambda i: F.slice("topics", i + 2, F.size("topics"))
    pairs = F.flatten(F.transform("topics", lambda a, i: F.transform(
        later(i), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b"))
    )))
    together = sets.select(F.inline(pairs)).groupBy("topic_a", "topic_b").agg(F.count("*").alias("repositories"))
    uses = sets.select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count("*").alias("n"))
    side = lambda k: uses.select(F.col("topic").alias(f"topic_{k}"), F.col("n").alias(f"n_{k}"))
    all_repositories = sets.agg(F.count("*")).scalar()
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return together.join(side("a"), "topic_a").join(side("b"), "topic_b").select(
        "topic_a", "topic_b", "repositories",
        (F.col("repositories").cast("double") * all_repositories / expected).alias("lift"),
    )


def run_language_trend(spark, tables_dir):
    return language_trend(load(spark, tables_dir))


def run_topic_pairs(spark, tables_dir):
    return topic_pairs(load(spark, tables_dir))


LANGUAGE_TREND_SQL = f"""
WITH r AS (SELECT CAST(substr(fetched_at, 1, 10) AS DATE) AS day, language FROM repo_listings),
l AS (SELECT DISTINCT language FROM r WHERE {_PRESENT.format(c='language')}),
g AS (SELECT d.day, l.language, count(r.language) AS records FROM (SELECT DISTINCT day FROM r) d CROSS JOIN l
  LEFT JOIN r ON r.day = d.day AND r.language = l.language GROUP BY 1, 2)
SELECT day, language, records, records - lag(records) OVER (PARTITION BY language ORDER BY day) AS change
FROM g ORDER BY day, language
"""

TOPIC_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT full_name, topic FROM (SELECT full_name, unnest(topics) AS topic FROM repo_listings)
  WHERE topic <> ''),
u AS (SELECT topic, count(*) AS n FROM t GROUP BY topic),
p AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS n FROM t a JOIN t b USING (full_name)
  WHERE a.topic < b.topic GROUP BY 1, 2)
SELECT topic_a, topic_b, p.n AS repositories,
  CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT full_name) FROM t) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN u a ON a.topic = topic_a JOIN u b ON b.topic = topic_b
"""
