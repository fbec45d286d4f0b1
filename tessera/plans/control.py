"""Control-table jobs: which views are due, their next slice, and extension.

As of a given day, a view whose coverage ends fewer than ten days later is
due; extension adds the next six-month slice, loads the rows that already
wait for it, and moves the control row's last covered day forward.  Each
control row is handled alone and view names compare exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import periods as P
from tessera.operators.rolling import advance_control as advance_rows
from tessera.operators.rolling import due_for_extension as due_rows
from tessera.operators.rolling import extension_steps
from tessera.operators.rolling import next_period as next_rows
from tessera.operators.tables import MAX_BROADCAST_PERIOD_DAYS, broadcast_if_small
from tessera.session import work_dir
from pyspark.sql import types as T

from tessera.sources.tables import SCHEMAS, SPLITTABLE, VIEW_CONTROL, read_table, with_fields

AS_OF = dt.date(2025, 12, 22)
DAY_CNT = 10
EXTEND_MONTHS = 6


def due_for_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views whose coverage ends fewer than ten days after the as-of day."""
    control = read_table(spark, base_dir, "view_control")
    return due_rows(control, AS_OF, DAY_CNT).select(
        "view_id", "view_name", "last_date", F.col("days_left").cast("int"))


DUE_FOR_EXTENSION_SQL = """
SELECT view_id, view_name, last_date,
       CAST(date_diff('day', DATE '2025-12-22', CAST(last_date AS DATE)) AS INTEGER) AS days_left
FROM view_control
WHERE last_date IS NOT NULL
  AND date_diff('day', DATE '2025-12-22', CAST(last_date AS DATE)) < 10
"""


def next_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next six-month slice of every control row with a last covered day."""
    control = read_table(spark, base_dir, "view_control")
    return next_rows(control, EXTEND_MONTHS).select(
        "view_id", "view_name", "next_start", "next_last_day", "next_end_excl", "next_name")


NEXT_PERIOD_SQL = """
WITH n AS (
  SELECT view_id, view_name,
         CAST(date_trunc('month', last_date) + INTERVAL 1 MONTH AS DATE) AS next_start,
         CAST(last_day(CAST(last_date AS DATE) + INTERVAL 6 MONTH) AS DATE) AS next_last_day
  FROM view_control WHERE last_date IS NOT NULL)
SELECT *, CAST(next_last_day + 1 AS DATE) AS next_end_excl,
       view_name || '_' || CAST(year(next_start) AS VARCHAR) || '_'
         || lpad(CAST(month(next_start) AS VARCHAR), 2, '0') || '_'
         || lpad(CAST(month(next_last_day) AS VARCHAR), 2, '0') AS next_name
FROM n
"""


def advance_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """The control table with due rows moved one period forward, stored as a whole."""
    control = read_table(spark, base_dir, "view_control")
    out = f"{work_dir(spark, 'advance_control')}/view_control"
    advanced = advance_rows(control, AS_OF, DAY_CNT, EXTEND_MONTHS)
    advanced.write.mode("overwrite").parquet(out)
    schema = with_fields(VIEW_CONTROL, ("advanced", T.BooleanType()))
    return spark.read.schema(schema).parquet(out)


ADVANCE_CONTROL_SQL = """
WITH d AS (
  SELECT *, coalesce(last_date IS NOT NULL
            AND date_diff('day', DATE '2025-12-22', CAST(last_date AS DATE)) < 10, false)
            AS advanced
  FROM view_control)
SELECT view_id, view_name, partition_interval,
       CASE WHEN advanced THEN CAST(last_day(CAST(last_date AS DATE) + INTERVAL 6 MONTH) AS TIMESTAMP)
            ELSE last_date END AS last_date,
       base_table_structure, base_table_triggers, advanced
FROM d
"""


def extend_due_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the next six-month slice to every due view, load its rows, advance control.

    Writes, in order: the pending rows of each new slice (for views backed
    by a known table, on ``created_on``), the period list with the new
    periods appended, then the control table with due rows advanced.  The
    catalog is published last, so a failure leaves the old catalog in force.
    """
    out = work_dir(spark, "extend_due_views")
    control = read_table(spark, base_dir, "view_control")
    due = next_rows(due_rows(control, AS_OF, DAY_CNT), EXTEND_MONTHS).select(
        "view_id", "view_name", F.col("next_name").alias("period_name"),
        F.col("next_start").alias("period_start"), F.col("next_end_excl").alias("period_end_excl"),
        F.col("next_last_day").alias("new_last_date"))
    due = due.checkpoint()
    loaded = []
    for table in SPLITTABLE:
        # Each due window, listed once per calendar month it covers, so rows
        # find their windows with an equi-join on the month index.
        windows = (due.filter(F.col("view_name") == table)
                   .select("view_id", "period_start", "period_end_excl")
                   .withColumn("_month", F.explode(F.sequence(
                       P.month_index("period_start"),
                       P.month_index(F.date_sub("period_end_excl", 1))))))
        lo, hi = windows.agg(F.min("period_start"), F.max("period_end_excl")).first()
        windows = broadcast_if_small(windows, MAX_BROADCAST_PERIOD_DAYS)
        t = F.col("created_on")
        # Only the due periods are read, and repeats removed among their rows.
        rows = read_table(spark, base_dir, table).filter(
            (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))).dropDuplicates()
        pending = (rows.withColumn("_month", P.month_index("created_on"))
                   .join(windows, "_month")
                   .filter((t >= P.date_start("period_start"))
                           & (t < P.date_start("period_end_excl")))
                   .drop("_month"))
        (pending.drop("period_end_excl").sortWithinPartitions("view_id", "period_start")
         .write.mode("overwrite").partitionBy("view_id", "period_start")
         .parquet(f"{out}/{table}/data"))
        schema = with_fields(SCHEMAS[table], ("view_id", T.IntegerType()),
                             ("period_start", T.DateType()))
        written = spark.read.schema(schema).parquet(f"{out}/{table}/data")
        loaded.append(written.groupBy("view_id").agg(F.count(F.lit(1)).alias("loaded_rows")))
    counts = loaded[0].unionByName(loaded[1]).groupBy("view_id").agg(
        F.sum("loaded_rows").alias("loaded_rows"))
    periods = read_table(spark, base_dir, "view_periods")
    new_periods = due.select("view_name", "period_name", "period_start", "period_end_excl")
    periods.unionByName(new_periods).write.mode("overwrite").parquet(f"{out}/view_periods")
    (advance_rows(control, AS_OF, DAY_CNT, EXTEND_MONTHS).drop("advanced")
     .write.mode("overwrite").parquet(f"{out}/view_control"))
    return (due.join(counts, "view_id", "left")
            .select("view_id", "view_name", "period_name", "period_start", "period_end_excl",
                    "new_last_date",
                    F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows")))


EXTEND_DUE_VIEWS_SQL = """
WITH d AS (
  SELECT view_id, view_name,
         CAST(date_trunc('month', last_date) + INTERVAL 1 MONTH AS DATE) AS period_start,
         CAST(last_day(CAST(last_date AS DATE) + INTERVAL 6 MONTH) AS DATE) AS new_last_date
  FROM view_control
  WHERE last_date IS NOT NULL
    AND date_diff('day', DATE '2025-12-22', CAST(last_date AS DATE)) < 10),
e AS (SELECT *, CAST(new_last_date + 1 AS DATE) AS period_end_excl FROM d),
s AS (SELECT DISTINCT * FROM pos_sales),
ds AS (SELECT DISTINCT * FROM device_sessions)
SELECT view_id, view_name,
       view_name || '_' || CAST(year(period_start) AS VARCHAR) || '_'
         || lpad(CAST(month(period_start) AS VARCHAR), 2, '0') || '_'
         || lpad(CAST(month(new_last_date) AS VARCHAR), 2, '0') AS period_name,
       period_start, period_end_excl, new_last_date,
       CASE WHEN view_name = 'pos_sales' THEN
              (SELECT count(*) FROM s WHERE created_on >= CAST(period_start AS TIMESTAMP)
                 AND created_on < CAST(period_end_excl AS TIMESTAMP))
            WHEN view_name = 'device_sessions' THEN
              (SELECT count(*) FROM ds WHERE created_on >= CAST(period_start AS TIMESTAMP)
                 AND created_on < CAST(period_end_excl AS TIMESTAMP))
            ELSE 0 END AS loaded_rows
FROM e
"""


def extension_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extend every view period by period until none is due; each added period in order.

    Stores the final last covered day of each control row and appends every
    added period to the period list.
    """
    out = work_dir(spark, "extension_catch_up")
    control = read_table(spark, base_dir, "view_control")
    steps = extension_steps(control, AS_OF, DAY_CNT, EXTEND_MONTHS).select(
        "view_id", "view_name", "step", "period_name", "period_start", "period_end_excl",
        "period_last_day")
    steps.write.mode("overwrite").parquet(f"{out}/added_periods")
    added = spark.read.parquet(f"{out}/added_periods")
    final = added.groupBy("view_id").agg(F.max("period_last_day").alias("_final"))
    (control.join(final, "view_id", "left")
     .withColumn("last_date", F.coalesce(P.date_start("_final"), F.col("last_date")))
     .drop("_final").write.mode("overwrite").parquet(f"{out}/view_control"))
    periods = read_table(spark, base_dir, "view_periods")
    (periods.unionByName(added.select("view_name", "period_name", "period_start",
                                      "period_end_excl"))
     .write.mode("overwrite").parquet(f"{out}/view_periods"))
    return added.select("view_id", "view_name", F.col("step").cast("int"), "period_name",
                        "period_start", "period_end_excl")


EXTENSION_CATCH_UP_SQL = """
WITH RECURSIVE s(view_id, view_name, step, last_d, period_start, period_last_day) AS (
  SELECT view_id, view_name, 1, CAST(last_date AS DATE),
         CAST(date_trunc('month', last_date) + INTERVAL 1 MONTH AS DATE),
         CAST(last_day(CAST(last_date AS DATE) + INTERVAL 6 MONTH) AS DATE)
  FROM view_control
  WHERE last_date IS NOT NULL
    AND date_diff('day', DATE '2025-12-22', CAST(last_date AS DATE)) < 10
  UNION ALL
  SELECT view_id, view_name, step + 1, period_last_day,
         CAST(date_trunc('month', period_last_day) + INTERVAL 1 MONTH AS DATE),
         CAST(last_day(period_last_day + INTERVAL 6 MONTH) AS DATE)
  FROM s WHERE date_diff('day', DATE '2025-12-22', period_last_day) < 10)
SELECT view_id, view_name, CAST(step AS INTEGER) AS step,
       view_name || '_' || CAST(year(period_start) AS VARCHAR) || '_'
         || lpad(CAST(month(period_start) AS VARCHAR), 2, '0') || '_'
         || lpad(CAST(month(period_last_day) AS VARCHAR), 2, '0') AS period_name,
       period_start, CAST(period_last_day + 1 AS DATE) AS period_end_excl
FROM s
"""
