"""A stored period table from its split to reopening it by its path."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.lasting import LastingTable
from tessera.operators.tables import SplitError
from tessera.plans import lifecycle, splits
from tessera.session import work_dir
from tests.compare import assert_same

SCHEMA = "id long, at timestamp_ntz, v string"


def test_lifecycle_against_sql(spark, sf_dir, duck):
    assert_same(lifecycle.sales_table_lifecycle(spark, sf_dir), duck, lifecycle.SALES_TABLE_LIFECYCLE_SQL)


def test_totals_without_slices_when_the_key_is_broken(spark, sf_dir, duck):
    assert_same(splits.sales_revenue_by_period(spark, sf_dir), duck, splits.SALES_REVENUE_BY_PERIOD_SQL)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_whole_life(spark):
    path = f"{work_dir(spark, 'lasting-test')}/t"
    rows = [(1, day("2024-01-05"), "a"), (1, day("2024-01-05"), "a"), (2, day("2024-04-30T23:59:59"), "b"),
            (3, None, "c"), (4, day("2023-12-31"), "d")]
    table = LastingTable.split(spark.createDataFrame(rows, SCHEMA), "t", "at", ["id"], 2, day("2024-01-20"), day("2024-04-02"), path)
    assert [p[0] for p in table.periods] == ["t_2024_01_02", "t_2024_03_04"]
    assert table.extend(spark, dt.date(2024, 4, 20)) == table  # ten days are left
    table = table.extend(spark, dt.date(2024, 4, 21), months=3)
    assert table.periods[-1] == ("t_2024_05_07", dt.date(2024, 5, 1), dt.date(2024, 8, 1))

    new = [(1, day("2024-01-05"), "other"), (1, day("2024-01-06"), "e"), (5, day("2024-07-31T23:00"), "f"),
           (6, day("2024-08-01"), "g"), (7, None, "h"), (8, day("2024-05-01"), "i"), (8, day("2024-05-01"), "j"),
           (9, day("2024-05-02"), "k"), (9, day("2024-05-02"), "k")]
    table.append(spark.createDataFrame(new, SCHEMA), on_write=lambda df: df.selectExpr("id", "at", "upper(v) AS v", "period_start"))
    again = LastingTable.open(spark, path)
    assert again.version == 3 and again.schema == table.schema
    assert sorted(r.v for r in again.read(spark).collect()) == ["E", "F", "K", "a", "b"]
    assert {(r.v, r.reason) for r in again.rejects(spark).collect()} == {
        ("other", "duplicate_key"), ("g", "no_period"), ("h", "no_period"), ("i", "duplicate_key"), ("j", "duplicate_key")}

    # A write that broke off before its version was published is not seen, nor mixed into the next one.
    again._written(again._located(spark.createDataFrame([(20, day("2024-03-01"), "lost")], SCHEMA)))
    assert LastingTable.open(spark, path).append(spark.createDataFrame([], SCHEMA)).read(spark).count() == 5

    some = again.read(spark, day("2024-03-01"), day("2024-05-01"))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert [r.v for r in some.collect()] == ["b"] and "2024-03-01" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "2024-05-01" not in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.mark.parametrize("rows,reason", [
    ([(1, day("2024-01-05"), "a"), (1, day("2024-01-05"), "b")], "key_violation"),
    ([(None, day("2024-01-05"), "a")], "key_violation"), ([], "empty_calendar")])
def test_refused_splits_publish_nothing(spark, rows, reason):
    path = f"{work_dir(spark, 'lasting-test')}/t"
    end = day("2024-01-01") if reason == "empty_calendar" else day("2024-04-02")
    with pytest.raises(SplitError) as error:
        LastingTable.split(spark.createDataFrame(rows, SCHEMA), "t", "at", ["id"], 2, day("2024-01-20"), end, path)
    assert error.value.reason == reason and spark.read.parquet(f"{path}/log").first()["reason"] == reason
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{path}/data")
