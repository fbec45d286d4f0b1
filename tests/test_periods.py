"""Period lookups and splits against their reference SQL and fixed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import periods as PP
from tessera.plans import splits as SP
from tests.compare import assert_same

CASES = [
    (PP.period_bounds_job, PP.PERIOD_BOUNDS_SQL),
    (PP.assign_period_probes, PP.ASSIGN_PERIOD_PROBES_SQL),
    (PP.assign_period_probes_midnight_end, PP.ASSIGN_PERIOD_PROBES_MIDNIGHT_END_SQL),
    (PP.assign_sales_quarter, PP.ASSIGN_SALES_QUARTER_SQL),
    (PP.period_calendar_job, PP.PERIOD_CALENDAR_SQL),
    (PP.route_sales_to_periods, PP.ROUTE_SALES_TO_PERIODS_SQL),
    (SP.split_sales_by_period, SP.SPLIT_SALES_BY_PERIOD_SQL),
    (SP.split_sessions_by_period, SP.SPLIT_SESSIONS_BY_PERIOD_SQL),
    (SP.archive_messages_by_quarter, SP.ARCHIVE_MESSAGES_BY_QUARTER_SQL),
    (SP.sales_revenue_by_period, SP.SALES_REVENUE_BY_PERIOD_SQL),
    (SP.sessions_by_period, SP.SESSIONS_BY_PERIOD_SQL),
    (SP.read_sales_range, SP.READ_SALES_RANGE_SQL),
    (SP.reconcile_sales_split, SP.RECONCILE_SALES_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


KNOWN = {"pos_sales": ("sale_id", ["created_on", "exported_at"]),
         "device_sessions": ("session_id", ["created_on", "closed_on"])}


def _expected_split(duck, req):
    rid, table, col, months, start, end = req
    if table not in KNOWN:
        return rid, "unknown_table", None, None, None
    key, cols = KNOWN[table]
    if col not in cols:
        return rid, "unknown_column", None, None, None
    if start is None or end is None:
        return rid, "null_bound", None, None, None
    if months is None or months < 1:
        return rid, "bad_months", None, None, None
    starts = []
    cur = dt.datetime(start.year, start.month, 1)
    while cur < end:
        starts.append(cur)
        m = cur.month - 1 + months
        cur = dt.datetime(cur.year + m // 12, m % 12 + 1, 1)
    if not starts:
        return rid, "empty_calendar", None, None, None
    m = starts[-1].month - 1 + months
    last_end = dt.datetime(starts[-1].year + m // 12, m % 12 + 1, 1)
    covered = f"{col} >= TIMESTAMP '{starts[0]}' AND {col} < TIMESTAMP '{last_end}'"
    bad = duck.sql(f"""SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {covered}
                       GROUP BY {key}, {col} HAVING count(*) > 1 OR {key} IS NULL""").fetchall()
    if bad:
        return rid, "key_violation", None, None, None
    routed = duck.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {covered}").fetchall()[0][0]
    total = duck.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchall()[0][0]
    return rid, "split", len(starts), routed, total - routed


def test_split_all_requests(spark, sf_dir, duck):
    reqs = duck.sql("""SELECT request_id, table_name, column_name, months, start_at, end_at
                       FROM split_requests ORDER BY request_id""").fetchall()
    want = [_expected_split(duck, r) for r in reqs]
    got = [tuple(r) for r in SP.split_all_requests(spark, sf_dir).orderBy("request_id").collect()]
    assert got == want
