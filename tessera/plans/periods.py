"""Period lookups over the probe, sales and request tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the tables (registered as views under their
names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.periods import assign_period, period_bounds, period_calendar, \
    route_to_periods
from tessera.sources.tables import read_table


def period_bounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day of the part-th months-long period of each probe's year."""
    probes = read_table(spark, base_dir, "interval_probes")
    return period_bounds(probes, "months", "year", "part").select(
        "probe_id", "period_start", "period_last_day")


PERIOD_BOUNDS_SQL = """
WITH b AS (
  SELECT probe_id, months,
         CAST(make_date(year, 1, 1) + to_months((part - 1) * months) AS DATE) AS s
  FROM interval_probes)
SELECT probe_id, s AS period_start,
       CAST(last_day(s + to_months(months - 1)) AS DATE) AS period_last_day
FROM b
"""


def _probe_periods(spark: SparkSession, base_dir: str, midnight_end: bool) -> DataFrame:
    probes = read_table(spark, base_dir, "interval_probes")
    return assign_period(probes, "probe_ts", F.col("months"), midnight_end).select(
        "probe_id", "status", "period_start", "period_last_day")


def assign_period_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The January-anchored period holding each probe time (half-open bounds)."""
    return _probe_periods(spark, base_dir, midnight_end=False)


def assign_period_probes_midnight_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Like :func:`assign_period_probes`, matching only up to 00:00 of the last day."""
    return _probe_periods(spark, base_dir, midnight_end=True)


_ASSIGN_SQL = """
WITH k AS (
  SELECT probe_id, months, probe_ts,
         CASE WHEN months BETWEEN 1 AND 12 THEN (month(probe_ts) - 1) // months END AS k,
         CASE WHEN months BETWEEN 1 AND 12 THEN 12 // months END AS n
  FROM interval_probes),
p AS (
  SELECT *, CAST(make_date(year(probe_ts), 1, 1) + to_months(k * months) AS DATE) AS s
  FROM k),
q AS (
  SELECT *, CAST(last_day(s + to_months(months - 1)) AS DATE) AS l FROM p),
f AS (
  SELECT *, (probe_ts IS NOT NULL AND k IS NOT NULL AND k < n {extra}) AS found FROM q)
SELECT probe_id,
       CASE WHEN months IS NULL THEN 'none' WHEN months = 0 THEN 'divide_by_zero'
            WHEN found THEN 'found' ELSE 'none' END AS status,
       CASE WHEN found THEN s END AS period_start,
       CASE WHEN found THEN l END AS period_last_day
FROM f
"""

ASSIGN_PERIOD_PROBES_SQL = _ASSIGN_SQL.format(extra="")
ASSIGN_PERIOD_PROBES_MIDNIGHT_END_SQL = _ASSIGN_SQL.format(
    extra="AND probe_ts <= CAST(l AS TIMESTAMP)")


def assign_sales_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale tagged with the calendar quarter holding its time (repeats kept)."""
    sales = read_table(spark, base_dir, "pos_sales")
    return assign_period(sales, "created_on", 3).select(
        "sale_id", "created_on", "period_start", "period_last_day")


ASSIGN_SALES_QUARTER_SQL = """
SELECT sale_id, created_on,
       CAST(date_trunc('quarter', created_on) AS DATE) AS period_start,
       CAST(date_trunc('quarter', created_on) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
         AS period_last_day
FROM pos_sales
"""


def period_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The named periods each split request would create."""
    requests = read_table(spark, base_dir, "split_requests")
    return period_calendar(requests).select(
        "request_id", "table_name", "period_no", "period_name", "period_start",
        "period_end_excl", "period_last_day")


PERIOD_CALENDAR_SQL = """
WITH r AS (
  SELECT request_id, table_name, months, end_at,
         CAST(date_trunc('month', start_at) AS DATE) AS anchor
  FROM split_requests
  WHERE months >= 1 AND start_at IS NOT NULL AND end_at IS NOT NULL),
k AS (
  SELECT r.*, g.k FROM r, LATERAL generate_series(0, 2000) AS g(k)
  WHERE CAST(anchor + to_months(g.k * months) AS TIMESTAMP) < end_at)
SELECT request_id, table_name, CAST(k + 1 AS INTEGER) AS period_no,
       table_name || '_' || CAST(year(s) AS VARCHAR) || '_' || lpad(CAST(month(s) AS VARCHAR), 2, '0')
         || '_' || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       s AS period_start, e AS period_end_excl, CAST(e - 1 AS DATE) AS period_last_day
FROM (SELECT *, CAST(anchor + to_months(k * months) AS DATE) AS s,
             CAST(anchor + to_months((k + 1) * months) AS DATE) AS e FROM k)
"""

# Split request whose six-month periods tag the sales in route_sales_to_periods.
ROUTE_REQUEST_ID = 7013


def route_sales_to_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales tagged with their half-open period of a split request; uncovered rows dropped."""
    req = (read_table(spark, base_dir, "split_requests")
           .filter(F.col("request_id") == ROUTE_REQUEST_ID).first())
    sales = read_table(spark, base_dir, "pos_sales")
    return route_to_periods(sales, req["column_name"], req["months"], req["start_at"],
                            req["end_at"], req["table_name"]).select(
        "sale_id", "created_on", "amount_cents", "period_name", "period_start")


ROUTE_SALES_TO_PERIODS_SQL = """
WITH r AS (
  SELECT months, end_at, CAST(date_trunc('month', start_at) AS DATE) AS anchor
  FROM split_requests WHERE request_id = 7013),
p AS (
  SELECT CAST(anchor + to_months(g.k * months) AS DATE) AS s,
         CAST(anchor + to_months((g.k + 1) * months) AS DATE) AS e
  FROM r, LATERAL generate_series(0, 2000) AS g(k)
  WHERE CAST(anchor + to_months(g.k * months) AS TIMESTAMP) < end_at)
SELECT sale_id, created_on, amount_cents,
       'pos_sales_' || CAST(year(s) AS VARCHAR) || '_' || lpad(CAST(month(s) AS VARCHAR), 2, '0')
         || '_' || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       s AS period_start
FROM pos_sales JOIN p ON created_on >= CAST(s AS TIMESTAMP) AND created_on < CAST(e AS TIMESTAMP)
"""
