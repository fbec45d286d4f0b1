"""Sales and session reports against reference SQL; sketches within their stated error."""

from __future__ import annotations

import pytest

from tessera.plans import sales as S
from tests.compare import assert_same

CASES = [
    (S.sales_by_payment_month, S.SALES_BY_PAYMENT_MONTH_SQL),
    (S.top_devices_by_revenue, S.TOP_DEVICES_BY_REVENUE_SQL),
    (S.session_overlaps, S.SESSION_OVERLAPS_SQL),
    (S.open_sessions_as_of, S.OPEN_SESSIONS_AS_OF_SQL),
    (S.session_sales_totals, S.SESSION_SALES_TOTALS_SQL),
    (S.session_status_cleanup, S.SESSION_STATUS_CLEANUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_distinct_devices_within_five_percent(spark, sf_dir, duck):
    got = {r["period_start"]: r["devices_estimate"]
           for r in S.approx_distinct_devices_by_period(spark, sf_dir).collect()}
    exact = dict(duck.sql("""
        SELECT CAST(date_trunc('quarter', created_on) AS DATE), count(DISTINCT device_id)
        FROM pos_sales WHERE created_on IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_amount_quantiles_rank_within_one_percent(spark, sf_dir, duck):
    rows = S.approx_sale_amount_quantiles(spark, sf_dir).collect()
    groups = {}
    for start, method, amount in duck.sql("""
        SELECT CAST(date_trunc('quarter', created_on) AS DATE),
               upper(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')), amount_cents
        FROM (SELECT DISTINCT * FROM pos_sales) WHERE created_on IS NOT NULL""").fetchall():
        groups.setdefault((start, method), []).append(amount)
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r["period_start"], r["payment_method"])])
        n = len(vals)
        assert r["sales"] == n
        for frac, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
