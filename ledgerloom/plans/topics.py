"""Topic labels over time and among each other: distinct counts for any range of days, and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans import repos
from ledgerloom.session import shared_dir

SKETCH_LOG_SIZE = 14  # 16,384 entries: a standard error of 0.8 percent


def daily_topic_sketches(listings: DataFrame) -> DataFrame:
    """One distinct-count sketch of topic labels per scrape day, also for days without labels."""
    text = F.substring("fetched_at", 1, 10)
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date")).alias("day")
    labels = listings.select(day, F.explode_outer("topics").alias("topic")).where("day IS NOT NULL")
    labels = labels.withColumn("topic", F.when(F.col("topic") != "", F.col("topic")))
    return labels.groupBy("day").agg(F.expr(f"theta_sketch_agg(topic, {SKETCH_LOG_SIZE})").alias("sketch"))


def topics_between(sketches: DataFrame) -> DataFrame:
    """Estimated distinct labels from any stored day to any later one, from the days' sketches alone.

    A new day adds the ranges that end with it and leaves all others as they are.
    """
    days = [r.day for r in sketches.select("day").collect()]  # one per scrape day
    stored = F.array(*map(F.lit, days)) if days else F.array().cast("array<date>")
    ranges = sketches.select(F.explode(F.filter(stored, lambda d: d <= F.col("day"))).alias("from_day"), "day", "sketch")
    so_far = Window.partitionBy("from_day").orderBy("day")
    union = F.expr(f"theta_union_agg(sketch, {SKETCH_LOG_SIZE})").over(so_far)
    return ranges.select("from_day", F.col("day").alias("to_day"), union.alias("labels")).select(
        "from_day", "to_day", F.expr("theta_sketch_estimate(labels)").alias("distinct_topics_estimate")
    )


def run_topics_between(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The estimates for every pair of days; ``store`` gets the daily sketches."""
    store = store or shared_dir(spark, "topic-sketches")
    daily_topic_sketches(repos.load(spark, tables_dir)).write.mode("overwrite").parquet(store)
    return topics_between(spark.read.parquet(store))


def topic_communities(pairs: DataFrame) -> DataFrame:
    """``topic, community, labels``: labels that repositories carry together far more often than by chance.

    Takes the rows of ``repos.topic_pairs``. Every label starts as a community. In each round, communities that choose
    each other as the closest are joined, until none are closer than chance. Closeness is the weight between two over
    what their degrees let expect. A community has the name of its first label. Rounds work on links between
    communities, which get fewer each time, and are written so that a lost executor repeats only one.
    """
    spark = pairs.sparkSession
    base = shared_dir(spark, "topic-communities")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    one_way = pairs.select(F.col("topic_a").alias("a"), F.col("topic_b").alias("b"), F.col("repositories").alias("weight"))
    links = saved(one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")), "links-0")
    degrees = links.groupBy("a").agg(F.sum("weight").alias("degree"))
    members = saved(degrees.select(F.col("a").alias("topic"), F.col("a").alias("community"), "degree"), "members-0")
    both_ways = links.agg(F.sum("weight")).first()[0] or 0
    step = 0
    while True:
        step += 1
        degrees = members.groupBy("community").agg(F.sum("degree").cast("double").alias("degree"))
        side = lambda k: degrees.select(F.col("community").alias(k), F.col("degree").alias(f"degree_{k}"))
        closeness = F.col("weight") * F.lit(float(both_ways)) / (F.col("degree_a") * F.col("degree_b"))
        close = links.join(side("a"), "a").join(side("b"), "b").select("a", "b", closeness.alias("closeness")).where("closeness > 1")
        choices = close.groupBy("a").agg(F.min(F.struct(-F.col("closeness"), "b")).alias("best")).select("a", "best.b")
        mutual = choices.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n"))
        joined = saved(mutual.where("n = 2").select("a", "b"), f"joined-{step}")
        if joined.isEmpty():
            sizes = members.groupBy("community").agg(F.count("*").alias("labels"))
            return members.join(sizes, "community").select("topic", "community", "labels")
        renamed = lambda k: joined.select(F.col("b").alias(k), F.col("a").alias(f"new_{k}"))
        name = lambda k: F.coalesce(f"new_{k}", k).alias(k)
        members = saved(
            members.join(renamed("community"), "community", "left").select("topic", name("community"), "degree"), f"members-{step}"
        )
        links = links.join(renamed("a"), "a", "left").join(renamed("b"), "b", "left").select(name("a"), name("b"), "weight")
        links = saved(links.where("a != b").groupBy("a", "b").agg(F.sum("weight").alias("weight")), f"links-{step}")


def run_topic_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_communities(repos.topic_pairs(repos.load(spark, tables_dir)))
