"""Which device session a sale was made in: a join of points in time with open-ended intervals.

A session covers many hours, an open one all that follow.  Its whole hours are cut
into blocks of 1, 2, 4, ... hours, at most two of each size, and the sessions of a
device that cover a block are counted before any sale meets them.  A sale looks up
the one block of each size that holds its hour.  Only the hours in which a session
begins or ends are compared one by one.  So neither the sessions nor the sales of a
busy device ever come together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.periods import micros
from tessera.operators.messages import persist
from tessera.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds
SIZES = 21  # blocks of up to 2**20 hours, 119 years from 1970 on


def fitting_intervals(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """For each point (``id``, ``key``, ``t``) the intervals of its ``key`` that hold it.

    ``intervals`` have ``key``, ``item``, ``begin`` and ``end`` (exclusive, NULL for
    none); all times are microseconds since 1970.  Returns ``id``, ``fits`` and
    ``latest``, the item that began last, on ties the highest.  Points that no
    interval holds are left out, and so are intervals that end before they begin.
    """
    whole = intervals.filter("end IS NULL OR end > begin").withColumns({
        "_from": F.ceil(F.col("begin") / HOUR), "_to": F.coalesce(F.floor(F.col("end") / HOUR), F.lit(1 << (SIZES - 1)))})
    latest = F.struct("begin", "item")
    blocks = (whole.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))))
              .withColumn("_a", F.expr("(_from + shiftleft(1L, size) - 1) div shiftleft(1L, size)"))
              .withColumn("_b", F.expr("_to div shiftleft(1L, size)")).filter("_a < _b")
              .withColumn("block", F.explode(F.expr("filter(array(if(_a % 2 = 1, _a, NULL), if(_b % 2 = 1, _b - 1, NULL)), x -> x IS NOT NULL)")))
              .groupBy(key, "size", "block").agg(F.count(F.lit(1)).alias("fits"), F.max(latest).alias("latest")))
    hour = F.floor(F.col("t") / HOUR)
    covered = (points.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))))
               .withColumn("block", F.expr(f"floor(t / {HOUR}) div shiftleft(1L, size)"))
               .join(blocks, [key, "size", "block"]).select("id", "fits", "latest"))
    edges = whole.withColumn("hour", F.explode(F.expr(f"""array_distinct(filter(array(
        if(begin % {HOUR} != 0, _from - 1, NULL), if(end % {HOUR} != 0, _to, NULL)), x -> x IS NOT NULL))""")))
    partly = (points.withColumn("hour", hour).join(edges, [key, "hour"]).filter("begin <= t AND (end IS NULL OR t < end)")
              .select("id", F.lit(1).cast("long").alias("fits"), latest.alias("latest")))
    return covered.union(partly).groupBy("id").agg(F.sum("fits").alias("fits"), F.max("latest").alias("_l")).select(
        "id", "fits", F.col("_l.item").alias("latest"))


def link_sales_to_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session in which each sale exported without one was made: the latest one open at its time."""
    sales = read_table(spark, base_dir, "pos_sales").filter("session_id IS NULL").distinct().select(
        "sale_id", "device_id", "created_on", "amount_cents", F.monotonically_increasing_id().alias("id"))
    sales = persist(sales, "unlinked-sales")  # the ids must stay
    sessions = read_table(spark, base_dir, "device_sessions").select(
        "device_id", F.col("session_id").alias("item"), micros("created_on").alias("begin"), micros("closed_on").alias("end"))
    found = fitting_intervals(sales.filter("created_on IS NOT NULL").select("id", "device_id", micros("created_on").alias("t")),
                              sessions, "device_id")
    return sales.join(found, "id", "left").select(
        "sale_id", "device_id", "created_on", "amount_cents", F.col("latest").alias("linked_session_id"),
        F.coalesce("fits", F.lit(0)).cast("long").alias("fitting_sessions"))


LINK_SALES_TO_SESSIONS_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM pos_sales WHERE session_id IS NULL))
SELECT s.sale_id, s.device_id, s.created_on, any_value(s.amount_cents) AS amount_cents,
       arg_max(d.session_id, (d.created_on, d.session_id)) AS linked_session_id, count(d.session_id) AS fitting_sessions
FROM s LEFT JOIN device_sessions d ON d.device_id = s.device_id AND d.created_on <= s.created_on
  AND (d.closed_on IS NULL OR d.closed_on > s.created_on)
GROUP BY s.id, s.sale_id, s.device_id, s.created_on
"""
