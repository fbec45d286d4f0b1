"""Rolling a partitioned view forward before its coverage runs out.

The control table holds one row per view with the last covered day.  A view
is *due* when fewer than ``day_cnt`` days are left between ``as_of`` and that
day (overdue views count too).  Extension adds one slice of ``months``
months (six by default) per call, starting the month after the last covered
day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import periods as P


def days_left(last_date: str | Column, as_of) -> Column:
    """Days from ``as_of`` to the date of ``last_date`` (negative when past)."""
    ld = F.col(last_date) if isinstance(last_date, str) else last_date
    return F.datediff(F.to_date(ld), F.lit(_date(as_of)))


def _date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


def is_due(last_date: str | Column, as_of, day_cnt: int = 10) -> Column:
    """True when the view's coverage ends fewer than ``day_cnt`` days after ``as_of``."""
    ld = F.col(last_date) if isinstance(last_date, str) else last_date
    return ld.isNotNull() & (days_left(ld, as_of) < day_cnt)


def due_for_extension(control: DataFrame, as_of, day_cnt: int = 10,
                      view: str | None = None) -> DataFrame:
    """Control rows that are due, with ``days_left``; optionally one view only."""
    out = control.withColumn("days_left", days_left("last_date", as_of)).filter(
        is_due("last_date", as_of, day_cnt))
    if view is not None:
        out = out.filter(F.col("view_name") == view)
    return out


def next_period(control: DataFrame, months: int | str = 6) -> DataFrame:
    """Add the next slice of each control row with a last covered day.

    ``next_start``, ``next_last_day``, ``next_end_excl`` and ``next_name``.
    ``months`` may be a column name, so one table can mix widths.
    """
    m = F.col(months) if isinstance(months, str) else F.lit(months)
    start, last, end_excl = P.next_period_bounds("last_date", m)
    return (control.filter(F.col("last_date").isNotNull())
            .withColumns({"next_start": start, "next_last_day": last, "next_end_excl": end_excl})
            .withColumn("next_name", P.period_name(F.col("view_name"), F.col("next_start"),
                                                   F.col("next_last_day"))))


def advance_control(control: DataFrame, as_of, day_cnt: int = 10, months: int = 6) -> DataFrame:
    """The control table with ``last_date`` one period forward on due rows.

    Due rows get 00:00 of the new last day; ``advanced`` tells which rows
    changed.  Exactly one period is added per row and call.
    """
    due = is_due("last_date", as_of, day_cnt)
    _, last, _ = P.next_period_bounds("last_date", months)
    return (control
            .withColumn("advanced", F.coalesce(due, F.lit(False)))
            .withColumn("last_date", F.when(F.col("advanced"), P.date_start(last))
                        .otherwise(F.col("last_date"))))


def extension_steps(control: DataFrame, as_of, day_cnt: int = 10, months: int = 6) -> DataFrame:
    """Every period that repeated extension adds until no row is due.

    Closed form: with ``L`` the last covered month and ``A`` the month of
    ``as_of + day_cnt - 1``, step ``s`` covers months ``L + (s-1)*m + 1`` to
    ``L + s*m``; it is added while the previous last day is due.  The number
    of steps per row is computed, then exploded; no loop over the data.
    Adds ``step``, ``period_start``, ``period_last_day``, ``period_end_excl``
    and ``period_name``.
    """
    as_of_d = _date(as_of)
    # A last day d is due when d < as_of + day_cnt, i.e. d <= limit.
    limit = F.date_add(F.lit(as_of_d), day_cnt - 1)
    ld = F.to_date(F.col("last_date"))
    # After step s >= 1 the last day is last_day(add_months(ld, s*m)), a month
    # end.  Steps continue while it is <= limit; the first step needs only
    # ld itself to be due.
    lim_m = P.month_index(limit)
    ld_m = P.month_index(ld)
    # month ends after step s are in month ld_m + s*m; such a month end is
    # <= limit iff its month < lim_m, or == lim_m and limit is the month end.
    last_full = lim_m - F.when(F.last_day(limit) == limit, 0).otherwise(1)
    extra = F.floor((last_full - ld_m) / F.lit(months)).cast("int")
    n_steps = F.when(ld.isNull() | (ld > limit), F.lit(0)).otherwise(
        F.greatest(F.lit(1), extra + 1))
    out = (control.withColumn("_n", n_steps).filter(F.col("_n") > 0)
           .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("_n")))))
    prev_ld = F.when(F.col("step") == 1, ld).otherwise(
        F.last_day(F.add_months(ld, (F.col("step") - 1) * months)))
    start = F.add_months(F.trunc(prev_ld, "month"), 1)
    last = F.last_day(F.add_months(prev_ld, months))
    return (out.withColumn("period_start", start)
            .withColumn("period_last_day", last)
            .withColumn("period_end_excl", F.date_add(F.col("period_last_day"), 1))
            .withColumn("period_name", P.period_name(F.col("view_name"), F.col("period_start"),
                                                     F.col("period_last_day")))
            .withColumn("step", F.col("step").cast("int"))
            .drop("_n"))
