"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.sql(sql)
    names = res.columns
    data = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(data, columns)


def assert_same(df, con, sql):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
