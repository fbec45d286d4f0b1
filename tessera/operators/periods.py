"""Period operators over DataFrames.

* ``period_bounds``   -- bounds of the part-th period of a year (year anchor)
* ``assign_period``   -- the year-anchored period that holds a time
* ``period_calendar`` -- the named periods a split request creates
* ``route_to_periods`` -- tag rows with their split period, drop the rest

All four are narrow transformations (projections, a filter, one
``explode`` of a bounded sequence); none shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import periods as P


def period_bounds(df: DataFrame, months: str | Column | int, year: str | Column | int,
                  part: str | Column | int, prefix: str = "period_") -> DataFrame:
    """Add ``<prefix>start`` and ``<prefix>last_day`` for each row."""
    start, last = P.year_part_bounds(months, year, part)
    return df.withColumns({f"{prefix}start": start, f"{prefix}last_day": last})


def assign_period(df: DataFrame, ts: str, months: str | Column | int,
                  midnight_end: bool = False) -> DataFrame:
    """Add ``status``, ``period_start`` and ``period_last_day``.

    Half-open by default: a period holds every time of its last day.
    ``midnight_end=True`` keeps compatibility with the legacy lookup, which
    stops at 00:00 on the last day.
    """
    status, start, last = P.year_anchored_period(ts, months, midnight_end)
    return df.withColumns({"status": status, "period_start": start, "period_last_day": last})


def period_calendar(requests: DataFrame, table_col: str = "table_name", months_col: str = "months",
                    start_col: str = "start_at", end_col: str = "end_at") -> DataFrame:
    """One row per period of each split request.

    Adds ``period_no`` (from 1), ``period_name``, ``period_start``,
    ``period_end_excl`` and ``period_last_day``.  The anchor is the first day
    of the start month; the last period is not clipped to the end.  Requests
    with NULL bounds, months below 1 or an empty calendar give no rows.
    """
    n = P.split_period_count(start_col, end_col, months_col)
    anchor = P.month_floor(start_col)
    k = F.explode(F.sequence(F.lit(0), n - 1))
    out = (requests
           .withColumn("_n", n)
           .filter(F.col("_n") > 0)
           .withColumn("_anchor", anchor)
           .withColumn("_k", k))
    start = F.add_months(F.col("_anchor"), F.col("_k") * F.col(months_col))
    end_excl = F.add_months(start, F.col(months_col))
    last = F.date_sub(end_excl, 1)
    return (out
            .withColumn("period_start", start)
            .withColumn("period_end_excl", end_excl)
            .withColumn("period_last_day", last)
            .withColumn("period_no", (F.col("_k") + 1).cast("int"))
            .withColumn("period_name", P.period_name(F.col(table_col), F.col("period_start"),
                                                     F.col("period_last_day")))
            .drop("_n", "_anchor", "_k"))


def route_to_periods(df: DataFrame, ts: str, months: int, start, end, table_name: str,
                     keep_uncovered: bool = False) -> DataFrame:
    """Tag each row with its half-open split period.

    ``start`` and ``end`` are the split bounds (Python datetimes or literal
    columns).  Adds ``period_start``, ``period_end_excl`` and ``period_name``;
    rows with a NULL or uncovered ``ts`` are dropped unless
    ``keep_uncovered``, in which case their period columns are NULL.
    """
    start_c, end_c = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    n = P.split_period_count(start_c, end_c, months)
    anchor = P.month_floor(start_c)
    k = P.split_period_of(ts, anchor, months, n)
    if not keep_uncovered:  # on the raw column, so that the scan can skip
        df = df.filter((F.col(ts) >= P.date_start(anchor)) & (F.col(ts) < P.date_start(F.add_months(anchor, n * months))))
    p_start = F.add_months(anchor, k * months)
    p_end = F.add_months(p_start, months)
    out = df.withColumns({
        "period_start": p_start,
        "period_end_excl": p_end,
        "period_name": F.when(k.isNotNull(),
                              P.period_name(table_name, p_start, F.date_sub(p_end, 1))),
    })
    if not keep_uncovered:
        out = out.filter(F.col("period_start").isNotNull())
    return out
