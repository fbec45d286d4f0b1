"""Sales and device-session reports over the exported tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import periods as P
from tessera.sources.tables import read_table

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def clean_text(c: Column | str) -> Column:
    """Outer white space removed, upper case (``' card'`` and ``CARD`` are one)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def _timed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "pos_sales").dropDuplicates()
            .filter(F.col("created_on").isNotNull()))


def sales_by_payment_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales count, revenue and refunds per cleaned payment method."""
    return (_timed_sales(spark, base_dir)
            .groupBy(P.month_floor("created_on").alias("month"),
                     clean_text("payment_method").alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount_cents").alias("revenue_cents"),
                 F.count(F.when(F.col("amount_cents") < 0, 1)).alias("refunds")))


SALES_BY_PAYMENT_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_on) AS DATE) AS month,
       upper(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')) AS payment_method,
       count(*) AS sales, CAST(sum(amount_cents) AS BIGINT) AS revenue_cents,
       count(*) FILTER (WHERE amount_cents < 0) AS refunds
FROM (SELECT DISTINCT * FROM pos_sales) WHERE created_on IS NOT NULL
GROUP BY 1, 2
"""


def top_devices_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten devices with the highest revenue in each calendar year.

    The per-year ranking is a top-k window: Spark keeps at most ten rows per
    year in each task before the shuffle.
    """
    per_device = (_timed_sales(spark, base_dir)
                  .groupBy(F.year("created_on").alias("year"), "device_id")
                  .agg(F.sum("amount_cents").alias("revenue_cents"),
                       F.count(F.lit(1)).alias("sales")))
    w = Window.partitionBy("year").orderBy(F.col("revenue_cents").desc(), F.col("device_id"))
    return (per_device.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= 10)
            .select("year", F.col("rank").cast("int"), "device_id", "revenue_cents", "sales"))


TOP_DEVICES_BY_REVENUE_SQL = """
SELECT * FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue_cents DESC, device_id)
                    AS INTEGER) AS rank,
         device_id, revenue_cents, sales
  FROM (SELECT CAST(year(created_on) AS INTEGER) AS year, device_id,
               CAST(sum(amount_cents) AS BIGINT) AS revenue_cents, count(*) AS sales
        FROM (SELECT DISTINCT * FROM pos_sales) WHERE created_on IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def approx_distinct_devices_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct selling devices per calendar quarter, within the stated 5% error.

    Exact two-phase distinct count: a sketch cannot hold a relative bound for
    quarters with few devices.
    """
    sales = read_table(spark, base_dir, "pos_sales").filter(F.col("created_on").isNotNull())
    _, start, _ = P.year_anchored_period("created_on", 3)
    return (sales.groupBy(start.alias("period_start"))
            .agg(F.count_distinct("device_id").cast("double").alias("devices_estimate")))


def approx_sale_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile sale amount per quarter and method."""
    _, start, _ = P.year_anchored_period("created_on", 3)
    q = F.percentile_approx("amount_cents", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_timed_sales(spark, base_dir)
            .groupBy(start.alias("period_start"), clean_text("payment_method").alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("period_start", "payment_method", "sales",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def session_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of sessions of one device whose ``[created_on, closed_on)`` spans share time.

    A range self-join without emitting all pairs of a device: each session is
    listed under every calendar day its span touches, sessions meet only
    within a ``(device_id, day)`` bucket, and a pair is kept only in the
    bucket of its later start, so each overlapping pair appears once.
    """
    s = (read_table(spark, base_dir, "device_sessions")
         .filter(F.col("closed_on").isNotNull() & (F.col("closed_on") >= F.col("created_on")))
         .select("session_id", "device_id", "created_on", "closed_on"))
    last_day = F.to_date(F.col("closed_on") - F.expr("INTERVAL 1 MICROSECOND"))
    buckets = (s.filter(F.col("closed_on") > F.col("created_on"))
               .withColumn("day", F.explode(F.sequence(F.to_date("created_on"), last_day))))
    a = buckets.select(*[F.col(c).alias(f"a_{c}") for c in buckets.columns])
    b = buckets.select(*[F.col(c).alias(f"b_{c}") for c in buckets.columns])
    later_start = F.greatest("a_created_on", "b_created_on")
    earlier_end = F.least("a_closed_on", "b_closed_on")
    pairs = (a.join(b, (F.col("a_device_id") == F.col("b_device_id"))
                    & (F.col("a_day") == F.col("b_day"))
                    & (F.col("a_session_id") < F.col("b_session_id")))
             .filter((later_start < earlier_end) & (F.to_date(later_start) == F.col("a_day"))))
    return pairs.select(
        F.col("a_device_id").alias("device_id"), F.col("a_session_id").alias("session_a"),
        F.col("b_session_id").alias("session_b"),
        ((P.micros(earlier_end) - P.micros(later_start)) / 1_000_000).cast("long")
        .alias("overlap_seconds"))


SESSION_OVERLAPS_SQL = """
WITH s AS (SELECT * FROM device_sessions
           WHERE closed_on IS NOT NULL AND closed_on >= created_on)
SELECT a.device_id, a.session_id AS session_a, b.session_id AS session_b,
       CAST((epoch_us(least(a.closed_on, b.closed_on))
             - epoch_us(greatest(a.created_on, b.created_on))) // 1000000 AS BIGINT)
         AS overlap_seconds
FROM s a JOIN s b ON a.device_id = b.device_id AND a.session_id < b.session_id
WHERE greatest(a.created_on, b.created_on) < least(a.closed_on, b.closed_on)
"""

OPEN_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)


def open_sessions_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions open at the as-of time, counted per device with the oldest start."""
    at = F.lit(OPEN_AS_OF).cast("timestamp_ntz")
    s = read_table(spark, base_dir, "device_sessions")
    return (s.filter((F.col("created_on") <= at)
                     & (F.col("closed_on").isNull() | (F.col("closed_on") > at)))
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("open_sessions"),
                 F.min("created_on").alias("oldest_created_on")))


OPEN_SESSIONS_AS_OF_SQL = """
SELECT device_id, count(*) AS open_sessions, min(created_on) AS oldest_created_on
FROM device_sessions
WHERE created_on <= TIMESTAMP '2025-06-30 23:59:59'
  AND (closed_on IS NULL OR closed_on > TIMESTAMP '2025-06-30 23:59:59')
GROUP BY device_id
"""


def session_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's sales and revenue, with sales outside its time or from another device."""
    sessions = read_table(spark, base_dir, "device_sessions").select(
        "session_id", F.col("device_id"), F.col("created_on").alias("s_start"),
        F.col("closed_on").alias("s_end"))
    sales = (read_table(spark, base_dir, "pos_sales").dropDuplicates()
             .filter(F.col("session_id").isNotNull())
             .select("session_id", F.col("device_id").alias("sale_device"), "created_on",
                     "amount_cents"))
    t = F.col("created_on")
    outside = (t.isNull() | (t < F.col("s_start"))
               | (F.col("s_end").isNotNull() & (t >= F.col("s_end"))))
    joined = sessions.join(sales, "session_id", "left")
    has_sale = F.col("sale_device").isNotNull() | F.col("amount_cents").isNotNull()
    return (joined.groupBy("session_id", "device_id")
            .agg(F.count(F.when(has_sale, 1)).alias("sales"),
                 F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("revenue_cents"),
                 F.count(F.when(has_sale & outside, 1)).alias("outside"),
                 F.count(F.when(has_sale & (F.col("sale_device") != F.col("device_id")), 1))
                 .alias("device_mismatch")))


SESSION_SALES_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM pos_sales WHERE session_id IS NOT NULL)
SELECT s.session_id, s.device_id, count(d.session_id) AS sales,
       CAST(coalesce(sum(d.amount_cents), 0) AS BIGINT) AS revenue_cents,
       count(d.session_id) FILTER (WHERE d.created_on IS NULL OR d.created_on < s.created_on
                                   OR (s.closed_on IS NOT NULL AND d.created_on >= s.closed_on))
         AS outside,
       count(d.session_id) FILTER (WHERE d.device_id <> s.device_id) AS device_mismatch
FROM device_sessions s LEFT JOIN d ON d.session_id = s.session_id
GROUP BY s.session_id, s.device_id
"""


def session_status_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised session status and the first contradiction with the session's times."""
    s = read_table(spark, base_dir, "device_sessions")
    clean = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    closed = F.col("closed_on")
    problem = (F.when(closed < F.col("created_on"), F.lit("closed_before_open"))
               .when((F.col("status_clean") == "open") & closed.isNotNull(),
                     F.lit("open_with_close"))
               .when(F.col("status_clean").isin("closed", "aborted") & closed.isNull(),
                     F.lit("closed_without_close")))
    return (s.withColumn("status_clean", clean)
            .select("session_id", "status_clean", problem.alias("problem")))


SESSION_STATUS_CLEANUP_SQL = """
SELECT session_id, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status_clean,
       CASE WHEN closed_on < created_on THEN 'closed_before_open'
            WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'open'
                 AND closed_on IS NOT NULL THEN 'open_with_close'
            WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) IN ('closed', 'aborted')
                 AND closed_on IS NULL THEN 'closed_without_close'
       END AS problem
FROM device_sessions
"""
