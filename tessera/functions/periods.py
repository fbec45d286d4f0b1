"""Calendar-period column expressions.

A period is a run of whole calendar months.  All arithmetic is done with
built-in date functions (``add_months``, ``last_day``, ``trunc``) on a month
index ``year * 12 + month - 1``, so every expression stays inside generated
JVM code and needs no join or Python.

Three anchors exist and are not interchangeable:

* the *year* anchor (1 January) used by the period lookup functions,
* the *split* anchor: the first day of a split request's start month,
* the *extension* anchor: the month after a view's last covered day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def month_index(ts: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1`` (NULL stays NULL)."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def month_floor(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def date_start(d: Column | str) -> Column:
    """Midnight at the start of a date, as a timestamp without time zone."""
    return F.to_timestamp_ntz(F.to_date(_col(d)))


def micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, whatever the session's zone is."""
    since = _col(ts) - date_start(F.lit("1970-01-01"))
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def period_last_day(start: Column, months: Column | int) -> Column:
    """Last day of the month that lies ``months - 1`` months after ``start``."""
    return F.last_day(F.add_months(start, _lit(months) - 1))


def period_name(table: Column | str, start: Column, last_day: Column) -> Column:
    """``<table>_<start year>_<start month>_<last month>``, months two digits."""
    tbl = F.lit(table) if isinstance(table, str) else table
    return F.concat(
        tbl, F.lit("_"), F.year(start).cast("string"),
        F.lit("_"), F.lpad(F.month(start).cast("string"), 2, "0"),
        F.lit("_"), F.lpad(F.month(last_day).cast("string"), 2, "0"),
    )


def year_part_bounds(months: Column | str | int, year: Column | str | int,
                     part: Column | str | int) -> tuple[Column, Column]:
    """First and last day of the ``part``-th ``months``-long period of ``year``.

    No range check on ``part`` or ``months``: periods may spill into other
    years and ``months`` 0 gives a last day before the start.  Any NULL input
    gives NULL bounds.
    """
    m, y, p = _lit(months), _lit(year), _lit(part)
    start = F.add_months(F.make_date(y, F.lit(1), F.lit(1)), (p - 1) * m)
    return start, period_last_day(start, m)


def year_anchored_period(ts: Column | str, months: Column | str | int,
                         midnight_end: bool = False) -> tuple[Column, Column, Column]:
    """The January-anchored ``months``-long period that holds ``ts``.

    Returns ``(status, period_start, period_last_day)``.  ``k = (month - 1)
    div months`` and a period exists only when ``k < 12 div months``, so with
    months 5 November and December match nothing.  Status is ``found``,
    ``none`` (no period, NULL input, months outside 1..12) or
    ``divide_by_zero`` (months 0).  With ``midnight_end`` a time later than
    00:00 on the period's last day matches nothing, as in the legacy lookup
    that compared with midnight of that day.
    """
    t, m = _col(ts), _lit(months)
    valid_m = m.between(1, 12)
    k = F.when(valid_m, F.floor((F.month(t) - 1) / m).cast("int"))
    n_periods = F.when(valid_m, F.floor(F.lit(12) / m).cast("int"))
    start = F.add_months(F.make_date(F.year(t), F.lit(1), F.lit(1)), k * m)
    last = period_last_day(start, m)
    found = t.isNotNull() & valid_m & (k < n_periods)
    if midnight_end:
        found = found & (t <= date_start(last))
    status = (F.when(m.isNull(), F.lit("none"))
              .when(m == 0, F.lit("divide_by_zero"))
              .when(found, F.lit("found"))
              .otherwise(F.lit("none")))
    return status, F.when(found, start), F.when(found, last)


def split_period_count(start_at: Column | str, end_at: Column | str,
                       months: Column | str | int) -> Column:
    """Number of periods a split creates.

    The anchor is the first day of ``start_at``'s month; period ``k`` starts
    ``k * months`` months later and exists while that start (00:00) is before
    ``end_at``.  Closed form, so no calendar has to be generated to count it.
    NULL when an input is NULL or months is below 1.
    """
    s, e, m = _col(start_at), _col(end_at), _lit(months)
    gap = month_index(e) - month_index(s)
    gap = gap + F.when(e > date_start(month_floor(e)), 1).otherwise(0)
    n = F.when(gap > 0, F.ceil(gap / m).cast("int")).otherwise(F.lit(0))
    return F.when(s.isNotNull() & e.isNotNull() & m.isNotNull() & (m >= 1), n)


def split_period_of(ts: Column | str, anchor: Column, months: Column | str | int,
                    n_periods: Column | int) -> Column:
    """Index ``k`` of the split period holding ``ts``, or NULL when uncovered.

    ``floor`` (not ``div``) so that rows before the anchor get a negative
    index and fall out.
    """
    m, n = _lit(months), _lit(n_periods)
    k = F.floor((month_index(ts) - month_index(anchor)) / m).cast("int")
    return F.when((k >= 0) & (k < n), k)


def next_period_bounds(last_date: Column | str, months: Column | str | int = 6
                       ) -> tuple[Column, Column, Column]:
    """The slice that follows a view's last covered day.

    Start is the first day of the month after ``last_date``'s month; the last
    day is the last day of the month ``months`` months after ``last_date``;
    the exclusive end is the day after.
    """
    ld, m = F.to_date(_col(last_date)), _lit(months)
    start = F.add_months(F.trunc(ld, "month"), 1)
    last = F.last_day(F.add_months(ld, m))
    return start, last, F.date_add(last, 1)
