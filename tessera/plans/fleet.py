"""How many devices are in use at once, from their sign-on sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.periods import micros
from tessera.sources.tables import read_table

DAY = 86_400_000_000  # microseconds


def daily_use(sessions: DataFrame) -> DataFrame:
    """When each device was in use on each day: ``device_id``, ``day``, ``begin``, ``end``, none overlapping.

    Days are numbered from 1970; times are microseconds.  Sessions are cut at midnight,
    so a task merges the sessions that one device has on one day.
    """
    spans = (sessions.select("device_id", micros("created_on").alias("a"), micros("closed_on").alias("z")).filter("z > a")
             .withColumn("day", F.explode(F.sequence(F.floor(F.col("a") / DAY), F.floor((F.col("z") - 1) / DAY))))
             .select("device_id", "day", F.greatest("a", F.col("day") * DAY).alias("begin"),
                     F.least("z", (F.col("day") + 1) * DAY).alias("end")).distinct())
    by_begin = Window.partitionBy("device_id", "day").orderBy("begin", "end")
    reached = F.max("end").over(by_begin.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached.isNull() | (F.col("begin") > reached), 1).otherwise(0)
    return (spans.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(by_begin.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("device_id", "day", "stretch").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("stretch"))


def peak_use(use: DataFrame) -> DataFrame:
    """Per day of :func:`daily_use`: devices, the most at one moment, since when, and hours in use.

    Devices that begin or end at the same moment are summed up first, so the running
    count of a day has at most one row for each moment.
    """
    totals = use.groupBy("day", "device_id").agg(F.sum(F.col("end") - F.col("begin")).alias("used")).groupBy("day").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("used").alias("used"))
    turns = (use.select("day", F.col("begin").alias("t"), F.lit(1).alias("n")).union(use.select("day", "end", F.lit(-1)))
             .groupBy("day", "t").agg(F.sum("n").alias("n")))
    so_far = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    peaks = turns.withColumn("held", F.sum("n").over(so_far)).groupBy("day").agg(
        F.max(F.struct("held", (-F.col("t")).alias("since"))).alias("_p"))
    return totals.join(peaks, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "devices", F.col("_p.held").alias("peak_devices"),
        F.timestamp_micros(-F.col("_p.since")).cast("timestamp_ntz").alias("peak_from"),
        (F.col("used") / 3.6e9).alias("device_hours"))


def peak_devices_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day, how many devices were signed on at once at its busiest moment."""
    return peak_use(daily_use(read_table(spark, base_dir, "device_sessions")))


PEAK_DEVICES_IN_USE_SQL = """
WITH s AS (SELECT device_id, created_on AS a, closed_on AS z FROM device_sessions WHERE closed_on > created_on),
days AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', a), z - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP) AS d
         FROM s),
cut AS (SELECT d, device_id, greatest(a, d) AS a, least(z, d + INTERVAL 1 DAY) AS z FROM days JOIN s ON a < d + INTERVAL 1 DAY AND z > d),
moments AS (SELECT d, a AS t FROM cut UNION SELECT d, z FROM cut),
steps AS (SELECT d, t, lead(t) OVER (PARTITION BY d ORDER BY t) AS u FROM moments),
held AS (SELECT d, t, u, count(DISTINCT device_id) AS n FROM steps JOIN cut USING (d) WHERE cut.a <= t AND t < cut.z GROUP BY d, t, u)
SELECT CAST(d AS DATE) AS day, (SELECT count(DISTINCT device_id) FROM cut WHERE cut.d = held.d) AS devices,
       max(n) AS peak_devices, arg_min(t, (-n, t)) AS peak_from,
       CAST(sum(n * (epoch_us(u) - epoch_us(t))) AS DOUBLE) / 3.6e9 AS device_hours
FROM held GROUP BY d
"""
