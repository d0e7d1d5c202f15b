"""Power consumption analyses over every reading, all sites together.

All fifteen report analyses are finished from one mergeable rollup: a single
aggregation of the readings by (hour of day, month of year) holding exact
decimal sums, counts, minima and maxima. The rollup has at most 12 x 24 + 1
rows whatever the input size, so one scan and one tiny shuffle serve the whole
report, and the streaming job keeps the very same rollup as its state.

Means are exact decimal sums divided once in double precision and rounded half
away from zero (see ``ledgerloom.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import round_half_up
from ledgerloom.functions.timeparse import wall_clock_micros
from ledgerloom.schemas import ZONES
from ledgerloom.sources.tables import read_table

Z1, Z2, Z3 = ZONES


def total_consumption() -> Column:
    """Row total over the three zones, exact in decimal; null if any zone is null."""
    return F.col(Z1) + F.col(Z2) + F.col(Z3)


def derive_time_parts(df: DataFrame) -> DataFrame:
    """Hour of day and month of year of the zone-free reading time."""
    return df.select(
        "site_id",
        "datetime",
        F.hour("datetime").cast("int").alias("hour"),
        F.month("datetime").cast("int").alias("month"),
    )


def derive_total_consumption(df: DataFrame) -> DataFrame:
    return df.select("site_id", "datetime", total_consumption().alias("total_consumption"))


# ---------------------------------------------------------------- rollup

_MEASURES = {"temp": "temperature", "hum": "humidity", "wind": "wind_speed"}


def rollup(df: DataFrame) -> DataFrame:
    """Partial state of every power analysis, keyed by (hour, month).

    Rows with a null ``datetime`` land in the (null, null) group, which only
    the record count reads.
    """
    total = total_consumption()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, z in enumerate(ZONES, start=1):
        aggs += [F.sum(z).alias(f"z{i}_sum"), F.count(z).alias(f"z{i}_cnt")]
    aggs += [F.sum(total).alias("total_sum"), F.count(total).alias("total_cnt")]
    for short, col in _MEASURES.items():
        aggs += [
            F.sum(col).alias(f"{short}_sum"),
            F.count(col).alias(f"{short}_cnt"),
            F.min(col).alias(f"{short}_min"),
            F.max(col).alias(f"{short}_max"),
        ]
    aggs += [F.min("datetime").alias("dt_min"), F.max("datetime").alias("dt_max")]
    return df.groupBy(
        F.hour("datetime").cast("int").alias("hour"),
        F.month("datetime").cast("int").alias("month"),
    ).agg(*aggs)


def merge_rollups(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two rollups (for example two batches of readings) into one."""
    both = a.unionByName(b)
    aggs = []
    for c in both.columns:
        if c in ("hour", "month"):
            continue
        if c.endswith("_min"):
            aggs.append(F.min(c).alias(c))
        elif c.endswith("_max"):
            aggs.append(F.max(c).alias(c))
        else:
            aggs.append(F.sum(c).alias(c))
    return both.groupBy("hour", "month").agg(*aggs)


def _mean(sum_col: str, cnt_col: str, digits: int) -> Column:
    return round_half_up(
        F.try_divide(F.sum(sum_col).cast("double"), F.sum(cnt_col).cast("double")), digits
    )


def _dbl(c: Column) -> Column:
    return c.cast("double")


# -------------------------------------------------------- finishing steps


def finish_total_energy_per_zone(r: DataFrame) -> DataFrame:
    return r.agg(*[
        round_half_up(F.coalesce(F.sum(f"z{i}_sum"), F.lit(0)), 2).alias(f"zone{i}_kwh")
        for i in (1, 2, 3)
    ])


def finish_total_energy_all_zones(r: DataFrame) -> DataFrame:
    return r.agg(round_half_up(F.coalesce(F.sum("total_sum"), F.lit(0)), 2).alias("total_kwh"))


def finish_average_consumption_per_zone(r: DataFrame) -> DataFrame:
    return r.agg(*[_mean(f"z{i}_sum", f"z{i}_cnt", 2).alias(f"zone{i}_kwh") for i in (1, 2, 3)])


def finish_energy_distribution_percentage(r: DataFrame) -> DataFrame:
    sums = r.agg(
        F.sum("total_sum").alias("t"), *[F.sum(f"z{i}_sum").alias(f"s{i}") for i in (1, 2, 3)]
    )
    return sums.where(F.col("t") > 0).select(*[
        round_half_up(
            F.try_divide(F.coalesce(_dbl(F.col(f"s{i}")), F.lit(0.0)), _dbl(F.col("t"))) * 100.0, 2
        ).alias(f"zone{i}_percent")
        for i in (1, 2, 3)
    ])


def finish_highest_temperature_all_time(r: DataFrame) -> DataFrame:
    return r.agg(_dbl(F.max("temp_max")).alias("highest_celsius"))


def finish_lowest_temperature_all_time(r: DataFrame) -> DataFrame:
    return r.agg(_dbl(F.min("temp_min")).alias("lowest_celsius"))


def _by(r: DataFrame, key: str, *aggs: Column) -> DataFrame:
    return r.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).orderBy(key)


def finish_max_temperature_by_month(r: DataFrame) -> DataFrame:
    return _by(r, "month", _dbl(F.max("temp_max")).alias("max_celsius"))


def finish_min_temperature_by_month(r: DataFrame) -> DataFrame:
    return _by(r, "month", _dbl(F.min("temp_min")).alias("min_celsius"))


def _stats(r: DataFrame, short: str, names, digits_mean: int, digits_extremes=None) -> DataFrame:
    lo, hi = F.min(f"{short}_min"), F.max(f"{short}_max")
    if digits_extremes is None:
        lo, hi = _dbl(lo), _dbl(hi)
    else:
        lo, hi = round_half_up(lo, digits_extremes), round_half_up(hi, digits_extremes)
    return r.agg(
        _mean(f"{short}_sum", f"{short}_cnt", digits_mean).alias(names[0]),
        hi.alias(names[1]),
        lo.alias(names[2]),
    )


def finish_temperature_statistics(r: DataFrame) -> DataFrame:
    return _stats(r, "temp", ("average_celsius", "max_celsius", "min_celsius"), 2)


def finish_humidity_statistics(r: DataFrame) -> DataFrame:
    return _stats(r, "hum", ("average_percent", "max_percent", "min_percent"), 2)


def finish_wind_speed_statistics(r: DataFrame) -> DataFrame:
    return _stats(r, "wind", ("average_mps", "max_mps", "min_mps"), 3, 3)


def finish_average_consumption_by_hour(r: DataFrame) -> DataFrame:
    return _by(r, "hour", _mean("total_sum", "total_cnt", 2).alias("average_kwh"))


def finish_average_consumption_by_month(r: DataFrame) -> DataFrame:
    return _by(r, "month", _mean("total_sum", "total_cnt", 2).alias("average_kwh"))


def finish_peak_consumption_hour(r: DataFrame) -> DataFrame:
    """Hour with the highest unrounded mean total; the smallest hour wins a tie."""
    hourly = (
        r.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.try_divide(F.sum("total_sum").cast("double"), F.sum("total_cnt").cast("double")).alias("m"))
        .where(F.col("m").isNotNull())
    )
    best = hourly.agg(
        F.max_by(F.struct("hour", "m"), F.struct(F.col("m"), -F.col("hour"))).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.hour").alias("hour"), round_half_up(F.col("b.m"), 2).alias("average_kwh")
    )


def finish_summary(r: DataFrame) -> DataFrame:
    # A cast writes the wall-clock time as it is; date_format would pass it through the session's zone.
    to_second = lambda time: F.substring(time.cast("string"), 1, 19)
    return r.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("total_records"),
        F.count_distinct("month").alias("months_covered"),
        to_second(F.min("dt_min")).alias("date_range_start"),
        to_second(F.max("dt_max")).alias("date_range_end"),
    )


# Report key -> finishing step, in report order.
REPORT_ANALYSES = {
    "total_energy_per_zone": finish_total_energy_per_zone,
    "total_energy_all_zones": finish_total_energy_all_zones,
    "average_consumption_per_zone": finish_average_consumption_per_zone,
    "energy_distribution_percentage": finish_energy_distribution_percentage,
    "highest_temperature_all_time": finish_highest_temperature_all_time,
    "lowest_temperature_all_time": finish_lowest_temperature_all_time,
    "max_temperature_by_month": finish_max_temperature_by_month,
    "min_temperature_by_month": finish_min_temperature_by_month,
    "temperature_statistics": finish_temperature_statistics,
    "humidity_statistics": finish_humidity_statistics,
    "wind_speed_statistics": finish_wind_speed_statistics,
    "average_consumption_by_hour": finish_average_consumption_by_hour,
    "peak_consumption_hour": finish_peak_consumption_hour,
    "average_consumption_by_month": finish_average_consumption_by_month,
    "summary": finish_summary,
}


def analysis(df: DataFrame, key: str) -> DataFrame:
    """One report analysis straight from the readings."""
    return REPORT_ANALYSES[key](rollup(df))


# ------------------------------------------------------- per-site analyses


def site_daily_energy(df: DataFrame) -> DataFrame:
    """Readings, incomplete readings and exact total consumption per site and day."""
    total = total_consumption()
    return (
        df.where(F.col("datetime").isNotNull())
        .groupBy("site_id", F.to_date("datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(total.isNull()).alias("incomplete"),
            F.coalesce(F.sum(total), F.lit(0)).cast("decimal(24,5)").alias("total_kwh"),
        )
        .orderBy("site_id", "day")
    )


LATE_AFTER_SECONDS = 3600


def late_arrivals(df: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """How late readings arrive after their reading time, per site."""
    # Zone-free difference: both times are wall-clock readings of the same clock.
    delay = wall_clock_micros(F.col("received_at")) - wall_clock_micros(F.col("datetime"))
    seconds = F.floor(delay / F.lit(1_000_000)).cast("long")
    late = F.count_if(seconds > late_after_seconds)
    readings = F.count(F.lit(1))
    return (
        df.where(F.col("datetime").isNotNull())
        .withColumn("delay", seconds)
        .groupBy("site_id")
        .agg(
            readings.alias("readings"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
            round_half_up(
                F.try_divide(
                    F.count_if(F.col("delay") > late_after_seconds).cast("double"),
                    F.count(F.lit(1)).cast("double"),
                ) * 100.0,
                2,
            ).alias("late_share"),
        )
        .orderBy("site_id")
    )


def site_peak_hour(df: DataFrame) -> DataFrame:
    """Per site, the hour of day with the highest mean total (smallest hour on a tie)."""
    total = total_consumption()
    hourly = (
        df.where(F.col("datetime").isNotNull())
        .groupBy("site_id", F.hour("datetime").cast("int").alias("hour"))
        .agg(F.try_divide(F.sum(total).cast("double"), F.count(total).cast("double")).alias("m"))
        .where(F.col("m").isNotNull())
    )
    best = hourly.groupBy("site_id").agg(
        F.max_by(F.struct("hour", "m"), F.struct(F.col("m"), -F.col("hour"))).alias("b")
    )
    return best.select(
        "site_id", F.col("b.hour").alias("hour"), round_half_up(F.col("b.m"), 2).alias("average_kwh")
    ).orderBy("site_id")


QUANTILE_ACCURACY = 10000


def total_quantiles_approx(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile of row totals per site from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per site and task, so a site
    holding a third of all rows costs memory proportional to ``accuracy``,
    not to its row count; the rank error is at most ``readings / accuracy``.
    """
    total = total_consumption().cast("double")
    q = F.percentile_approx(total, [0.5, 0.95], accuracy)
    return (
        df.groupBy("site_id")
        .agg(F.count(total).alias("readings"), q.alias("q"))
        .where(F.col("readings") > 0)
        .select("site_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
        .orderBy("site_id")
    )


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "power_readings")


def run_total_energy_per_zone(spark, tables_dir):
    return finish_total_energy_per_zone(rollup(load(spark, tables_dir)))


def run_total_energy_all_zones(spark, tables_dir):
    return finish_total_energy_all_zones(rollup(load(spark, tables_dir)))


def run_average_consumption_per_zone(spark, tables_dir):
    return finish_average_consumption_per_zone(rollup(load(spark, tables_dir)))


def run_energy_distribution_percentage(spark, tables_dir):
    return finish_energy_distribution_percentage(rollup(load(spark, tables_dir)))


def run_highest_temperature_all_time(spark, tables_dir):
    return finish_highest_temperature_all_time(rollup(load(spark, tables_dir)))


def run_lowest_temperature_all_time(spark, tables_dir):
    return finish_lowest_temperature_all_time(rollup(load(spark, tables_dir)))


def run_max_temperature_by_month(spark, tables_dir):
    return finish_max_temperature_by_month(rollup(load(spark, tables_dir)))


def run_min_temperature_by_month(spark, tables_dir):
    return finish_min_temperature_by_month(rollup(load(spark, tables_dir)))


def run_temperature_statistics(spark, tables_dir):
    return finish_temperature_statistics(rollup(load(spark, tables_dir)))


def run_humidity_statistics(spark, tables_dir):
    return finish_humidity_statistics(rollup(load(spark, tables_dir)))


def run_wind_speed_statistics(spark, tables_dir):
    return finish_wind_speed_statistics(rollup(load(spark, tables_dir)))


def run_average_consumption_by_hour(spark, tables_dir):
    return finish_average_consumption_by_hour(rollup(load(spark, tables_dir)))


def run_peak_consumption_hour(spark, tables_dir):
    return finish_peak_consumption_hour(rollup(load(spark, tables_dir)))


def run_average_consumption_by_month(spark, tables_dir):
    return finish_average_consumption_by_month(rollup(load(spark, tables_dir)))


def run_summary(spark, tables_dir):
    return finish_summary(rollup(load(spark, tables_dir)))


def run_derive_time_parts(spark, tables_dir):
    return derive_time_parts(load(spark, tables_dir))


def run_derive_total_consumption(spark, tables_dir):
    return derive_total_consumption(load(spark, tables_dir))


def run_site_daily_energy(spark, tables_dir):
    return site_daily_energy(load(spark, tables_dir))


def run_late_arrivals(spark, tables_dir):
    return late_arrivals(load(spark, tables_dir))


def run_site_peak_hour(spark, tables_dir):
    return site_peak_hour(load(spark, tables_dir))


def run_total_quantiles_approx(spark, tables_dir):
    return total_quantiles_approx(load(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view named power_readings; tests compare with it.
_TOTAL = "(power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3)"


def _r(expr: str, digits: int = 2) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def _mean_sql(expr: str, digits: int = 2) -> str:
    return _r(f"CAST(sum({expr}) AS DOUBLE) / count({expr})", digits)


TOTAL_ENERGY_PER_ZONE_SQL = f"""
SELECT {_r("coalesce(sum(power_consumption_zone1), 0)")} AS zone1_kwh,
  {_r("coalesce(sum(power_consumption_zone2), 0)")} AS zone2_kwh,
  {_r("coalesce(sum(power_consumption_zone3), 0)")} AS zone3_kwh FROM power_readings
"""

TOTAL_ENERGY_ALL_ZONES_SQL = f"""
SELECT {_r(f"coalesce(sum({_TOTAL}), 0)")} AS total_kwh FROM power_readings
"""

AVERAGE_CONSUMPTION_PER_ZONE_SQL = f"""
SELECT {_mean_sql("power_consumption_zone1")} AS zone1_kwh,
  {_mean_sql("power_consumption_zone2")} AS zone2_kwh,
  {_mean_sql("power_consumption_zone3")} AS zone3_kwh FROM power_readings
"""

ENERGY_DISTRIBUTION_PERCENTAGE_SQL = f"""
WITH s AS (SELECT sum({_TOTAL}) AS t, sum(power_consumption_zone1) AS s1,
  sum(power_consumption_zone2) AS s2, sum(power_consumption_zone3) AS s3 FROM power_readings)
SELECT {_r("coalesce(CAST(s1 AS DOUBLE), 0) / CAST(t AS DOUBLE) * 100.0")} AS zone1_percent,
  {_r("coalesce(CAST(s2 AS DOUBLE), 0) / CAST(t AS DOUBLE) * 100.0")} AS zone2_percent,
  {_r("coalesce(CAST(s3 AS DOUBLE), 0) / CAST(t AS DOUBLE) * 100.0")} AS zone3_percent
FROM s WHERE t > 0
"""

HIGHEST_TEMPERATURE_ALL_TIME_SQL = """
SELECT CAST(max(temperature) AS DOUBLE) AS highest_celsius FROM power_readings
"""

LOWEST_TEMPERATURE_ALL_TIME_SQL = """
SELECT CAST(min(temperature) AS DOUBLE) AS lowest_celsius FROM power_readings
"""

MAX_TEMPERATURE_BY_MONTH_SQL = """
SELECT CAST(month(datetime) AS INTEGER) AS month, CAST(max(temperature) AS DOUBLE) AS max_celsius
FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MIN_TEMPERATURE_BY_MONTH_SQL = """
SELECT CAST(month(datetime) AS INTEGER) AS month, CAST(min(temperature) AS DOUBLE) AS min_celsius
FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TEMPERATURE_STATISTICS_SQL = f"""
SELECT {_mean_sql("temperature")} AS average_celsius, CAST(max(temperature) AS DOUBLE) AS max_celsius,
  CAST(min(temperature) AS DOUBLE) AS min_celsius FROM power_readings
"""

HUMIDITY_STATISTICS_SQL = f"""
SELECT {_mean_sql("humidity")} AS average_percent, CAST(max(humidity) AS DOUBLE) AS max_percent,
  CAST(min(humidity) AS DOUBLE) AS min_percent FROM power_readings
"""

WIND_SPEED_STATISTICS_SQL = f"""
SELECT {_mean_sql("wind_speed", 3)} AS average_mps, {_r("max(wind_speed)", 3)} AS max_mps,
  {_r("min(wind_speed)", 3)} AS min_mps FROM power_readings
"""

AVERAGE_CONSUMPTION_BY_HOUR_SQL = f"""
SELECT CAST(hour(datetime) AS INTEGER) AS hour, {_mean_sql(_TOTAL)} AS average_kwh
FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

AVERAGE_CONSUMPTION_BY_MONTH_SQL = f"""
SELECT CAST(month(datetime) AS INTEGER) AS month, {_mean_sql(_TOTAL)} AS average_kwh
FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PEAK_CONSUMPTION_HOUR_SQL = f"""
WITH h AS (SELECT CAST(hour(datetime) AS INTEGER) AS hour,
  CAST(sum({_TOTAL}) AS DOUBLE) / count({_TOTAL}) AS m
  FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1)
SELECT hour, {_r("m")} AS average_kwh FROM h WHERE m IS NOT NULL
ORDER BY m DESC, hour LIMIT 1
"""

SUMMARY_SQL = """
SELECT count(*) AS total_records, count(DISTINCT month(datetime)) AS months_covered,
  strftime(min(datetime), '%Y-%m-%d %H:%M:%S') AS date_range_start,
  strftime(max(datetime), '%Y-%m-%d %H:%M:%S') AS date_range_end FROM power_readings
"""

DERIVE_TIME_PARTS_SQL = """
SELECT site_id, datetime, CAST(hour(datetime) AS INTEGER) AS hour,
  CAST(month(datetime) AS INTEGER) AS month FROM power_readings
"""

DERIVE_TOTAL_CONSUMPTION_SQL = f"""
SELECT site_id, datetime, {_TOTAL} AS total_consumption FROM power_readings
"""

SITE_DAILY_ENERGY_SQL = f"""
SELECT site_id, CAST(datetime AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE {_TOTAL} IS NULL) AS incomplete,
  CAST(coalesce(sum({_TOTAL}), 0) AS DECIMAL(24,5)) AS total_kwh
FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT site_id,
  CAST(floor((epoch_us(received_at) - epoch_us(datetime)) / 1000000) AS BIGINT) AS delay
  FROM power_readings WHERE datetime IS NOT NULL)
SELECT site_id, count(*) AS readings, count(*) FILTER (WHERE delay > 3600) AS late_rows,
  max(delay) AS max_delay_seconds,
  CAST(round(CAST(CAST(count(*) FILTER (WHERE delay > 3600) AS DOUBLE) / count(*) * 100.0
    AS DECIMAL(38,10)), 2) AS DOUBLE) AS late_share
FROM d GROUP BY site_id ORDER BY site_id
"""

SITE_PEAK_HOUR_SQL = f"""
WITH h AS (SELECT site_id, CAST(hour(datetime) AS INTEGER) AS hour,
  CAST(sum({_TOTAL}) AS DOUBLE) / count({_TOTAL}) AS m
  FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY m DESC, hour) AS k
  FROM h WHERE m IS NOT NULL)
SELECT site_id, hour, {_r("m")} AS average_kwh FROM r WHERE k = 1 ORDER BY site_id
"""

_VALUES = [
    "temperature", "humidity", "wind_speed", "general_diffuse_flows", "diffuse_flows",
    "power_consumption_zone1", "power_consumption_zone2", "power_consumption_zone3",
]
_ALL = ["site_id", "datetime"] + _VALUES + ["received_at"]

READINGS_UPSERT_SQL = f"""
SELECT {", ".join(_ALL)} FROM (SELECT *, row_number() OVER (PARTITION BY site_id, datetime
  ORDER BY received_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _VALUES)}) AS k
  FROM power_readings WHERE datetime IS NOT NULL) WHERE k = 1
"""

CHECK_LOAD_CONSTRAINTS_SQL = """
SELECT 'datetime_null' AS rule, count(*) FILTER (WHERE datetime IS NULL) AS violations FROM power_readings
UNION ALL
SELECT 'key_repeated', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM
  (SELECT count(*) AS n FROM power_readings WHERE datetime IS NOT NULL GROUP BY site_id, datetime)
UNION ALL
SELECT 'value_out_of_range', 0
"""

ASSIGN_ROW_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY datetime, site_id, received_at NULLS FIRST,
  {", ".join(f"{c} NULLS FIRST" for c in _VALUES)}) AS id, {", ".join(_ALL)}
FROM power_readings WHERE datetime IS NOT NULL
"""

LOAD_READINGS_SQL = f"""
WITH g AS (SELECT site_id, datetime FROM power_readings WHERE datetime IS NOT NULL
  GROUP BY site_id, datetime HAVING count(DISTINCT row({", ".join(_ALL)})) = 1),
a AS (SELECT DISTINCT p.* FROM power_readings p JOIN g USING (site_id, datetime))
SELECT row_number() OVER (ORDER BY datetime, site_id) AS id, {", ".join(_ALL)} FROM a
"""


# ------------------------------------------------------------ reading gaps

GAP_FACTOR = 1.5


def site_reading_gaps(df: DataFrame, gap_factor: float = GAP_FACTOR) -> DataFrame:
    """Per site: its regular cadence and the readings missing against it.

    Readings are the distinct non-null times of a site. The cadence is the most
    common interval between consecutive readings (the shortest on a tie); an
    interval longer than ``gap_factor`` times the cadence is a gap, which misses
    ``round(interval / cadence) - 1`` readings.

    A site may hold a large share of all rows, so consecutive readings are
    paired within (site, day) partitions; each day's first reading is paired
    with the previous day's last through a small per-(site, day) table. The
    pairs are then counted per site and length of interval, and all results
    come from these counts. No task ever has to sort or gather a whole site.
    """
    from pyspark.sql.window import Window

    times = df.where(F.col("datetime").isNotNull()).select(
        "site_id", "datetime", F.to_date("datetime").alias("day")
    ).distinct()
    days = times.groupBy("site_id", "day").agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("readings")
    )
    readings = days.groupBy("site_id").agg(F.sum("readings").alias("readings"))

    def seconds(start, end):
        return ((wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(1_000_000)).cast("long").alias("interval")

    in_day = F.lag("datetime").over(Window.partitionBy("site_id", "day").orderBy("datetime"))
    across = F.lag("last").over(Window.partitionBy("site_id").orderBy("day"))
    pairs = times.select("site_id", seconds(in_day, F.col("datetime"))).unionByName(
        days.select("site_id", seconds(across, F.col("first")))
    )
    lengths = pairs.where(F.col("interval").isNotNull()).groupBy("site_id", "interval").agg(F.count(F.lit(1)).alias("n"))
    most_common = F.max_by("interval", F.struct(F.col("n"), -F.col("interval")))
    lengths = lengths.withColumn("cadence_seconds", most_common.over(Window.partitionBy("site_id")))
    is_gap = F.col("interval") > F.col("cadence_seconds") * F.lit(gap_factor)
    missing = F.round(F.try_divide("interval", "cadence_seconds")).cast("long") - 1
    gaps = lengths.groupBy("site_id", "cadence_seconds").agg(
        F.sum(F.when(is_gap, F.col("n"))).alias("gaps"),
        F.sum(F.when(is_gap, missing * F.col("n"))).alias("missing_readings"),
        F.max(F.when(is_gap, F.col("interval"))).alias("longest_gap_seconds"),
    )
    return (
        readings.join(gaps, "site_id", "left")
        .select("site_id", "readings", "cadence_seconds",
                F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"),
                F.coalesce("missing_readings", F.lit(0).cast("long")).alias("missing_readings"),
                "longest_gap_seconds")
        .orderBy("site_id")
    )


def run_site_reading_gaps(spark, tables_dir):
    return site_reading_gaps(load(spark, tables_dir))


SITE_READING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT site_id, datetime FROM power_readings WHERE datetime IS NOT NULL),
p AS (SELECT site_id, CAST((epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY site_id ORDER BY datetime))) / 1000000 AS BIGINT) AS interval FROM t),
q AS (SELECT site_id, interval FROM p WHERE interval IS NOT NULL),
m AS (SELECT site_id, interval AS cadence_seconds FROM (SELECT site_id, interval,
  row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, interval) AS k FROM q GROUP BY site_id, interval) WHERE k = 1),
g AS (SELECT q.site_id, m.cadence_seconds,
  count(*) FILTER (WHERE interval > cadence_seconds * 1.5) AS gaps,
  coalesce(sum(CAST(round(CAST(interval AS DOUBLE) / cadence_seconds) AS BIGINT) - 1) FILTER (WHERE interval > cadence_seconds * 1.5), 0) AS missing_readings,
  max(interval) FILTER (WHERE interval > cadence_seconds * 1.5) AS longest_gap_seconds
  FROM q JOIN m USING (site_id) GROUP BY q.site_id, m.cadence_seconds),
c AS (SELECT site_id, count(*) AS readings FROM t GROUP BY site_id)
SELECT c.site_id, readings, cadence_seconds, coalesce(gaps, 0) AS gaps,
  coalesce(missing_readings, 0) AS missing_readings, longest_gap_seconds
FROM c LEFT JOIN g USING (site_id) ORDER BY site_id
"""


# ------------------------------------------------------- zone share by site


def zone_share_by_site(df: DataFrame) -> DataFrame:
    """Each site's consumption per zone and calendar month, and its share of that zone's
    month total over all sites (percent, half away from zero to 2 decimals).

    Sums are exact decimals. Readings are first reduced to one row per (month,
    site) by a partial aggregation; only that small table is windowed per month.
    """
    from pyspark.sql.window import Window

    month = F.trunc(F.to_date("datetime"), "month")
    per_site = (
        df.where(F.col("datetime").isNotNull())
        .groupBy(month.alias("month"), "site_id")
        .agg(*[F.coalesce(F.sum(z), F.lit(0)).cast("decimal(22,5)").alias(f"zone{i}_kwh") for i, z in enumerate(ZONES, 1)])
    )
    in_month = Window.partitionBy("month")
    shares = [
        round_half_up(
            F.try_divide(F.col(f"zone{i}_kwh").cast("double"), F.sum(f"zone{i}_kwh").over(in_month).cast("double"))
            * F.lit(100.0), 2,
        ).alias(f"zone{i}_share")
        for i in (1, 2, 3)
    ]
    return per_site.select("month", "site_id", "zone1_kwh", "zone2_kwh", "zone3_kwh", *shares).orderBy(
        "month", "site_id"
    )


def run_zone_share_by_site(spark, tables_dir):
    return zone_share_by_site(load(spark, tables_dir))


ZONE_SHARE_BY_SITE_SQL = """
WITH s AS (SELECT date_trunc('month', datetime)::DATE AS month, site_id,
    CAST(coalesce(sum(power_consumption_zone1), 0) AS DECIMAL(22,5)) AS zone1_kwh,
    CAST(coalesce(sum(power_consumption_zone2), 0) AS DECIMAL(22,5)) AS zone2_kwh,
    CAST(coalesce(sum(power_consumption_zone3), 0) AS DECIMAL(22,5)) AS zone3_kwh
  FROM power_readings WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT month, site_id, zone1_kwh, zone2_kwh, zone3_kwh,
  CAST(round(CAST(CAST(zone1_kwh AS DOUBLE) / nullif(CAST(sum(zone1_kwh) OVER (PARTITION BY month) AS DOUBLE), 0) * 100.0 AS DECIMAL(38,10)), 2) AS DOUBLE) AS zone1_share,
  CAST(round(CAST(CAST(zone2_kwh AS DOUBLE) / nullif(CAST(sum(zone2_kwh) OVER (PARTITION BY month) AS DOUBLE), 0) * 100.0 AS DECIMAL(38,10)), 2) AS DOUBLE) AS zone2_share,
  CAST(round(CAST(CAST(zone3_kwh AS DOUBLE) / nullif(CAST(sum(zone3_kwh) OVER (PARTITION BY month) AS DOUBLE), 0) * 100.0 AS DECIMAL(38,10)), 2) AS DOUBLE) AS zone3_share
FROM s ORDER BY month, site_id
"""
