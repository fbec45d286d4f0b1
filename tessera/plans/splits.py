"""Split jobs: slice a table by calendar periods, read slices back, reconcile.

Every split writes a sliced copy below the shared work folder (see
:mod:`tessera.session`), validates the slice key first, publishes the period
list and a control row last, and leaves the source untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import periods as P
from tessera.operators.periods import route_to_periods
from tessera.operators.tables import PeriodTable, SplitError, log_event, read_range, \
    reconcile_split, split_table
from tessera.session import work_dir
from tessera.sources.tables import SCHEMAS, SPLITTABLE, read_table, with_fields

PERIOD_LIST = T.StructType([
    T.StructField("period_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end_excl", T.DateType()),
    T.StructField("row_count", T.LongType()),
])

# Split requests used by the sales and session jobs.
SALES_REQUEST_ID = 7001
SESSIONS_REQUEST_ID = 7002


def _request(spark: SparkSession, base_dir: str, request_id: int):
    return (read_table(spark, base_dir, "split_requests")
            .filter(F.col("request_id") == request_id).first())


def run_split(spark: SparkSession, base_dir: str, table_name: str, ts: str, months: int,
              start, end, job: str, key_cols: list[str] | None = None,
              source: DataFrame | None = None, view_name: str | None = None,
              check_key: bool = True) -> PeriodTable | None:
    """Split one table into a fresh folder; None when the split is refused."""
    df = source if source is not None else read_table(spark, base_dir, table_name)
    keys = key_cols if key_cols is not None else SPLITTABLE[table_name]["key_cols"]
    out = work_dir(spark, job)
    try:
        return split_table(df, view_name or table_name, ts, keys, months, start, end,
                           path=f"{out}/{view_name or table_name}", log_path=f"{out}/split_log",
                           check_key=check_key)
    except SplitError:
        return None


def _period_list(spark: SparkSession, table: PeriodTable | None) -> DataFrame:
    if table is None:
        return spark.createDataFrame([], PERIOD_LIST)
    return table.periods(spark).select("period_name", "period_start", "period_end_excl",
                                       "row_count")


def split_request(spark: SparkSession, base_dir: str, request_id: int, job: str,
                  check_key: bool = True) -> PeriodTable | None:
    """Run the split described by one row of the split requests table."""
    req = _request(spark, base_dir, request_id)
    return run_split(spark, base_dir, req["table_name"], req["column_name"], req["months"],
                     req["start_at"], req["end_at"], job, check_key=check_key)


def split_sales_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the sales by six-month periods of their time; the period list with row counts."""
    return _period_list(spark, split_request(spark, base_dir, SALES_REQUEST_ID,
                                             "split_sales_by_period"))


def split_sessions_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split device sessions into monthly slices; the period list with row counts."""
    return _period_list(spark, split_request(spark, base_dir, SESSIONS_REQUEST_ID,
                                             "split_sessions_by_period"))


# Quarterly archive of the whole queue.
ARCHIVE = {"months": 3, "start": dt.datetime(2023, 1, 1), "end": dt.datetime(2026, 1, 1),
           "name": "message_archive", "ts": "enqueued_at", "key_cols": ["seq"]}


def archive_messages_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the whole queue into quarterly archive slices; the period list with row counts."""
    a = ARCHIVE
    table = run_split(spark, base_dir, "queue_messages", a["ts"], a["months"], a["start"],
                      a["end"], "archive_messages_by_quarter", key_cols=a["key_cols"],
                      view_name=a["name"])
    return _period_list(spark, table)


SPLIT_RESULT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("period_count", T.IntegerType()),
    T.StructField("routed_rows", T.LongType()),
    T.StructField("uncovered_rows", T.LongType()),
])


def split_all_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every split request, refuse invalid ones, report each result.

    The request list is configuration; each accepted request is its own
    distributed split job writing its own sliced copy.  Refusals are logged
    with their reason and write no data.
    """
    out = work_dir(spark, "split_all_requests")
    requests = read_table(spark, base_dir, "split_requests")
    checked = requests.withColumn("n", P.split_period_count("start_at", "end_at", "months"))
    results = []
    for req in checked.orderBy("request_id").collect():
        rid, tname, col = req["request_id"], req["table_name"], req["column_name"]
        status = None
        if tname not in SPLITTABLE:
            status = "unknown_table"
        elif col not in SPLITTABLE[tname]["time_cols"]:
            status = "unknown_column"
        elif req["start_at"] is None or req["end_at"] is None:
            status = "null_bound"
        elif req["months"] is None or req["months"] < 1:
            status = "bad_months"
        elif not req["n"]:
            status = "empty_calendar"
        if status is not None:
            _log_refusal(spark, f"{out}/split_log", tname, status)
            results.append((rid, status, None, None, None))
            continue
        source = read_table(spark, base_dir, tname)
        try:
            table = split_table(source, tname, col, SPLITTABLE[tname]["key_cols"], req["months"],
                                req["start_at"], req["end_at"], path=f"{out}/{tname}_{rid}",
                                log_path=f"{out}/split_log")
        except SplitError as err:
            results.append((rid, err.reason, None, None, None))
            continue
        routed = table.periods(spark).agg(F.sum("row_count")).first()[0] or 0
        uncovered = (route_to_periods(source, col, req["months"], req["start_at"], req["end_at"],
                                      tname, keep_uncovered=True)
                     .filter(F.col("period_start").isNull())
                     .drop("period_start", "period_end_excl", "period_name")
                     .distinct().count())
        results.append((rid, "split", int(req["n"]), int(routed), int(uncovered)))
    return spark.createDataFrame(results, SPLIT_RESULT)


def _log_refusal(spark: SparkSession, log_path: str, table: str, reason: str) -> None:
    log_event(spark, log_path, "split_table", table, reason, f"request refused: {reason}")


def sales_revenue_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the sales, read the slices back, and total them per period.

    A broken slice key refuses the split: no slice is written, the reason is
    logged, and the same totals come from the unsplit table.

    One row per period holding a sale: distinct sales, revenue (refunds
    negative) and distinct devices.
    """
    table = split_request(spark, base_dir, SALES_REQUEST_ID, "sales_revenue_by_period")
    if table is None:
        req = _request(spark, base_dir, SALES_REQUEST_ID)
        rows = route_to_periods(read_table(spark, base_dir, req["table_name"]), req["column_name"], req["months"],
                                req["start_at"], req["end_at"], req["table_name"]).distinct()
    else:
        rows = table.read(spark).join(table.periods(spark).select("period_start", "period_name"), "period_start")
    return (rows.groupBy("period_name")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("amount_cents").alias("revenue_cents"),
                 F.count_distinct("device_id").alias("devices")))


def sessions_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, open sessions, devices and mean session minutes per monthly slice."""
    table = split_request(spark, base_dir, SESSIONS_REQUEST_ID, "sessions_by_period",
                          check_key=False)
    if table is None:
        schema = ("period_name string, sessions bigint, open_sessions bigint, devices bigint, "
                  "avg_minutes double")
        return spark.createDataFrame([], schema)
    names = F.broadcast(table.periods(spark).select("period_start", "period_name"))
    closed_ok = F.col("closed_on") >= F.col("created_on")
    minutes = (P.micros("closed_on") - P.micros("created_on")) / 60e6
    return (table.read(spark).join(names, "period_start")
            .groupBy("period_name")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("closed_on").isNull(), 1)).alias("open_sessions"),
                 F.count_distinct("device_id").alias("devices"),
                 F.avg(F.when(closed_ok, minutes)).alias("avg_minutes")))


# Range read over the split sales.
SALES_RANGE = (dt.datetime(2024, 2, 10), dt.datetime(2024, 11, 5))


def read_sales_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the sales, then read ``[2024-02-10, 2024-11-05)`` from overlapping slices only."""
    table = split_request(spark, base_dir, SALES_REQUEST_ID, "read_sales_range",
                          check_key=False)
    cols = [f.name for f in read_table(spark, base_dir, "pos_sales").schema.fields]
    if table is None:
        schema = with_fields(SCHEMAS["pos_sales"], ("period_name", T.StringType()))
        return spark.createDataFrame([], schema)
    lo, hi = SALES_RANGE
    return read_range(spark, table, lo, hi).select(*cols, "period_name")


def reconcile_sales_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sales the split leaves out of the view, with why.

    ``source EXCEPT ALL view``, checked against the rows actually written,
    then labelled ``null_time``, ``before_first`` or ``after_last``.
    """
    req = _request(spark, base_dir, SALES_REQUEST_ID)
    source = read_table(spark, base_dir, "pos_sales")
    table = split_request(spark, base_dir, SALES_REQUEST_ID, "reconcile_sales_split",
                          check_key=False)
    if table is None:
        return spark.createDataFrame([], with_fields(SCHEMAS["pos_sales"],
                                                     ("reason", T.StringType())))
    first = P.date_start(P.month_floor(F.lit(req["start_at"]).cast("timestamp_ntz")))
    last_end = table.periods(spark).agg(F.max("period_end_excl")).first()[0]
    t = F.col("created_on")
    reason = (F.when(t.isNull(), F.lit("null_time"))
              .when(t < first, F.lit("before_first"))
              .when(t >= F.lit(dt.datetime.combine(last_end, dt.time())).cast("timestamp_ntz"),
                    F.lit("after_last")))
    return reconcile_split(source, table.read(spark)).withColumn("reason", reason)


SPLIT_SALES_BY_PERIOD_SQL = """
WITH r AS (
  SELECT months, end_at, CAST(date_trunc('month', start_at) AS DATE) AS anchor
  FROM split_requests WHERE request_id = 7001),
p AS (
  SELECT CAST(anchor + to_months(g.k * months) AS DATE) AS s,
         CAST(anchor + to_months((g.k + 1) * months) AS DATE) AS e
  FROM r, LATERAL generate_series(0, 2000) AS g(k)
  WHERE CAST(anchor + to_months(g.k * months) AS TIMESTAMP) < end_at),
d AS (SELECT DISTINCT * FROM pos_sales),
c AS (SELECT d.*, p.s, p.e FROM d JOIN p
      ON created_on >= CAST(s AS TIMESTAMP) AND created_on < CAST(e AS TIMESTAMP)),
bad AS (SELECT 1 FROM c GROUP BY sale_id, created_on HAVING count(*) > 1 OR sale_id IS NULL)
SELECT 'pos_sales_' || CAST(year(s) AS VARCHAR) || '_' || lpad(CAST(month(s) AS VARCHAR), 2, '0')
         || '_' || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       s AS period_start, e AS period_end_excl,
       (SELECT count(*) FROM c WHERE c.s = p.s) AS row_count
FROM p WHERE NOT EXISTS (SELECT * FROM bad)
"""

SPLIT_SESSIONS_BY_PERIOD_SQL = """
WITH r AS (
  SELECT months, end_at, CAST(date_trunc('month', start_at) AS DATE) AS anchor
  FROM split_requests WHERE request_id = 7002),
p AS (
  SELECT CAST(anchor + to_months(g.k * months) AS DATE) AS s,
         CAST(anchor + to_months((g.k + 1) * months) AS DATE) AS e
  FROM r, LATERAL generate_series(0, 2000) AS g(k)
  WHERE CAST(anchor + to_months(g.k * months) AS TIMESTAMP) < end_at),
d AS (SELECT DISTINCT * FROM device_sessions),
c AS (SELECT d.*, p.s FROM d JOIN p
      ON created_on >= CAST(s AS TIMESTAMP) AND created_on < CAST(e AS TIMESTAMP)),
bad AS (SELECT 1 FROM c GROUP BY session_id, created_on HAVING count(*) > 1 OR session_id IS NULL)
SELECT 'device_sessions_' || CAST(year(s) AS VARCHAR) || '_'
         || lpad(CAST(month(s) AS VARCHAR), 2, '0') || '_'
         || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       s AS period_start, e AS period_end_excl,
       (SELECT count(*) FROM c WHERE c.s = p.s) AS row_count
FROM p WHERE NOT EXISTS (SELECT * FROM bad)
"""

ARCHIVE_MESSAGES_BY_QUARTER_SQL = """
WITH p AS (
  SELECT CAST(DATE '2023-01-01' + to_months(g.k * 3) AS DATE) AS s,
         CAST(DATE '2023-01-01' + to_months((g.k + 1) * 3) AS DATE) AS e
  FROM generate_series(0, 11) AS g(k)),
d AS (SELECT DISTINCT * FROM queue_messages),
bad AS (SELECT 1 FROM d WHERE enqueued_at >= TIMESTAMP '2023-01-01'
          AND enqueued_at < TIMESTAMP '2026-01-01'
        GROUP BY seq, enqueued_at HAVING count(*) > 1)
SELECT 'message_archive_' || CAST(year(s) AS VARCHAR) || '_'
         || lpad(CAST(month(s) AS VARCHAR), 2, '0') || '_'
         || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       s AS period_start, e AS period_end_excl,
       (SELECT count(*) FROM d WHERE enqueued_at >= CAST(s AS TIMESTAMP)
          AND enqueued_at < CAST(e AS TIMESTAMP)) AS row_count
FROM p WHERE NOT EXISTS (SELECT * FROM bad)
"""

SALES_REVENUE_BY_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT * FROM pos_sales),
p AS (
  SELECT CAST(DATE '2023-04-01' + to_months(g.k * 6) AS DATE) AS s,
         CAST(DATE '2023-04-01' + to_months((g.k + 1) * 6) AS DATE) AS e
  FROM generate_series(0, 4) AS g(k))
SELECT 'pos_sales_' || CAST(year(s) AS VARCHAR) || '_' || lpad(CAST(month(s) AS VARCHAR), 2, '0')
         || '_' || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       count(*) AS sales, CAST(sum(amount_cents) AS BIGINT) AS revenue_cents,
       count(DISTINCT device_id) AS devices
FROM d JOIN p ON created_on >= CAST(s AS TIMESTAMP) AND created_on < CAST(e AS TIMESTAMP)
GROUP BY 1
"""

SESSIONS_BY_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_sessions),
p AS (
  SELECT CAST(DATE '2024-01-01' + to_months(g.k) AS DATE) AS s,
         CAST(DATE '2024-01-01' + to_months(g.k + 1) AS DATE) AS e
  FROM generate_series(0, 17) AS g(k))
SELECT 'device_sessions_' || CAST(year(s) AS VARCHAR) || '_'
         || lpad(CAST(month(s) AS VARCHAR), 2, '0') || '_'
         || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       count(*) AS sessions, count(*) FILTER (WHERE closed_on IS NULL) AS open_sessions,
       count(DISTINCT device_id) AS devices,
       avg(epoch_us(closed_on) - epoch_us(created_on)) FILTER (WHERE closed_on >= created_on)
         / 60e6 AS avg_minutes
FROM d JOIN p ON created_on >= CAST(s AS TIMESTAMP) AND created_on < CAST(e AS TIMESTAMP)
GROUP BY 1
"""

READ_SALES_RANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM pos_sales)
SELECT d.*,
       CASE WHEN created_on < TIMESTAMP '2024-04-01' THEN 'pos_sales_2023_10_03'
            WHEN created_on < TIMESTAMP '2024-10-01' THEN 'pos_sales_2024_04_09'
            ELSE 'pos_sales_2024_10_03' END AS period_name
FROM d
WHERE created_on >= TIMESTAMP '2024-02-10' AND created_on < TIMESTAMP '2024-11-05'
"""

RECONCILE_SALES_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM pos_sales)
SELECT d.*,
       CASE WHEN created_on IS NULL THEN 'null_time'
            WHEN created_on < TIMESTAMP '2023-04-01' THEN 'before_first'
            ELSE 'after_last' END AS reason
FROM d
WHERE created_on IS NULL OR created_on < TIMESTAMP '2023-04-01'
   OR created_on >= TIMESTAMP '2025-10-01'
"""
