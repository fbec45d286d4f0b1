"""Property tests: period arithmetic against brute-force calendar loops."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.periods import assign_period, period_calendar

times = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def search_period(months: int, ts: dt.datetime):
    """Scan the parts of the year from the last one down, as a lookup loop would."""
    if months < 1 or months > 12:
        return None
    for part in range(12 // months, 0, -1):
        start = add_months(dt.date(ts.year, 1, 1), (part - 1) * months)
        last = add_months(start, months) - dt.timedelta(days=1)
        if dt.datetime.combine(start, dt.time()) <= ts < dt.datetime.combine(last, dt.time()) \
                + dt.timedelta(days=1):
            return start
    return None


def calendar_loop(months: int, start: dt.datetime, end: dt.datetime):
    cur = dt.date(start.year, start.month, 1)
    out = []
    while dt.datetime.combine(cur, dt.time()) < end:
        out.append(cur)
        cur = add_months(cur, months)
    return out


SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(-2, 14), times), min_size=50, max_size=200))
def test_year_anchored_lookup(spark, cases):
    df = spark.createDataFrame(cases, "months int, ts timestamp_ntz")
    got = [r["period_start"] for r in assign_period(df, "ts", F.col("months")).collect()]
    assert got == [search_period(m, t) for m, t in cases]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 13), times, st.integers(-40, 800)),
                min_size=20, max_size=60))
def test_split_calendar_tiles(spark, cases):
    rows = [(i, "t", m, s, s + dt.timedelta(days=d)) for i, (m, s, d) in enumerate(cases)]
    df = spark.createDataFrame(rows, "rid int, table_name string, months int, "
                                     "start_at timestamp_ntz, end_at timestamp_ntz")
    got = {}
    for r in period_calendar(df).collect():
        got.setdefault(r["rid"], []).append((r["period_no"], r["period_start"], r["period_end_excl"]))
    for rid, m, s, e in [(r[0], r[2], r[3], r[4]) for r in rows]:
        want = calendar_loop(m, s, e)
        periods = sorted(got.get(rid, []))
        assert [p[1] for p in periods] == want
        for (_, a, b), (_, c, _) in zip(periods, periods[1:]):
            assert b == c
