"""Fixed edge cases on rows built here, and plan checks."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import messages as M
from tessera.operators.periods import assign_period, period_bounds, period_calendar
from tessera.operators.rolling import due_for_extension, next_period
from tessera.operators.tables import SplitError, split_table

D = dt.date
T = dt.datetime


def test_period_bounds_cases(spark):
    rows = [(1, 2016, 2), (1, 2015, 2), (3, 2016, 4), (12, 2016, 1), (5, 2016, 3), (6, 2016, 0),
            (0, 2016, 1), (3, None, 1)]
    df = spark.createDataFrame(rows, "months int, year int, part int")
    got = [(r["period_start"], r["period_last_day"])
           for r in period_bounds(df, "months", "year", "part").collect()]
    assert got == [(D(2016, 2, 1), D(2016, 2, 29)), (D(2015, 2, 1), D(2015, 2, 28)),
                   (D(2016, 10, 1), D(2016, 12, 31)), (D(2016, 1, 1), D(2016, 12, 31)),
                   (D(2016, 11, 1), D(2017, 3, 31)), (D(2015, 7, 1), D(2015, 12, 31)),
                   (D(2016, 1, 1), D(2015, 12, 31)), (None, None)]


@pytest.mark.parametrize("midnight_end", [False, True])
def test_assign_period_cases(spark, midnight_end):
    rows = [(3, T(2016, 5, 15, 10)), (3, T(2016, 6, 30)), (3, T(2016, 6, 30, 0, 0, 1)),
            (5, T(2016, 10, 31)), (5, T(2016, 11, 15)), (13, T(2016, 5, 15)), (3, None),
            (0, T(2016, 1, 1)), (None, T(2016, 1, 1)), (-3, T(2016, 2, 2))]
    df = spark.createDataFrame(rows, "months int, ts timestamp_ntz")
    got = [(r["status"], r["period_start"])
           for r in assign_period(df, "ts", F.col("months"), midnight_end).collect()]
    gap = ("none", None) if midnight_end else ("found", D(2016, 4, 1))
    assert got == [("found", D(2016, 4, 1)), ("found", D(2016, 4, 1)), gap,
                   ("found", D(2016, 6, 1)), ("none", None), ("none", None), ("none", None),
                   ("divide_by_zero", None), ("none", None), ("none", None)]


def test_period_calendar_cases(spark):
    rows = [(1, T(2014, 4, 22), T(2014, 5, 12)), (1, T(2014, 4, 22), T(2014, 5, 1)),
            (1, T(2014, 4, 22), T(2014, 4, 10)), (6, T(2014, 10, 5), T(2015, 5, 1)),
            (1, T(2014, 4, 22), T(2014, 4, 1)), (0, T(2014, 1, 1), T(2015, 1, 1)),
            (None, T(2014, 1, 1), T(2015, 1, 1)), (2, None, T(2015, 1, 1))]
    df = spark.createDataFrame([(i, "T", *r) for i, r in enumerate(rows)],
                               "rid int, table_name string, months int, start_at timestamp_ntz, "
                               "end_at timestamp_ntz")
    got = {}
    for r in period_calendar(df).collect():
        got.setdefault(r["rid"], []).append(r["period_name"])
    assert got == {0: ["T_2014_04_04", "T_2014_05_05"], 1: ["T_2014_04_04"],
                   2: ["T_2014_04_04"], 3: ["T_2014_10_03", "T_2015_04_09"]}


def test_next_period_and_due(spark):
    rows = [(1, "v", D(2016, 12, 31)), (2, "v", D(2017, 1, 1)), (3, "v", D(2016, 8, 15)),
            (4, "v", D(2015, 8, 31)), (5, "v", None)]
    df = spark.createDataFrame(rows, "view_id int, view_name string, last_date date")
    due = {r["view_id"]: r["days_left"] for r in due_for_extension(df, D(2016, 12, 22)).collect()}
    assert due == {1: 9, 3: -129, 4: -479}
    nxt = {r["view_id"]: (r["next_start"], r["next_last_day"]) for r in next_period(df).collect()}
    assert nxt == {1: (D(2017, 1, 1), D(2017, 6, 30)), 2: (D(2017, 2, 1), D(2017, 7, 31)),
                   3: (D(2016, 9, 1), D(2017, 2, 28)), 4: (D(2015, 9, 1), D(2016, 2, 29))}


# Message bodies made up for the test, one per rule of the outcome table.
XML_CASES = [
    ("<Data><Params><DeviceID>7</DeviceID><Z>9</Z></Params><Sales/><Shift/></Data>", 7, "Sales",
     "routed"),
    ("<Data><Shift/><Params><Other>3</Other><DeviceID>7</DeviceID></Params></Data>", 3, "Shift",
     "no_handler"),
    ("<Data><Sales/></Data>", None, "Sales", "routed"),
    ("<Data><Params><D/></Params><Sales/></Data>", 0, "Sales", "routed"),
    ("<Data><Params><D><a>1</a><b>2</b></D></Params><Sales/></Data>", 12, "Sales", "routed"),
    ('<Data xmlns:p="u"><Params><D>1</D></Params><p:Sales/></Data>', 1, "Sales", "routed"),
    ("<Data><Params><D>1.5</D></Params><Sales/></Data>", None, "Sales", "bad_device_id"),
    ("<Data><Params><D> 42 </D></Params><Sales/></Data>", 42, "Sales", "routed"),
    ("<Data><Params><D>99999999999</D></Params><Sales/></Data>", None, "Sales", "bad_device_id"),
    ("<Data><Params><D>1</D></Params></Data>", 1, None, "no_payload"),
    ("<Foo><Sales/></Foo>", None, None, "no_payload"),
    ("<Data><Sales/></Data><x", None, None, "malformed_xml"),
    ("<Data/><Data/>", None, None, "malformed_xml"),
    ('<!DOCTYPE D [<!ENTITY e "5">]><D/>', None, None, "malformed_xml"),
    ("", None, None, "malformed_xml"),
    (None, None, None, "malformed_xml"),
    ('  <?xml version="1.0"?><Data><Params><D>5</D></Params><Sales/></Data>  ', 5, "Sales",
     "routed"),
]


def test_xml_outcome_cases(spark):
    rows = [(f"c{i}", i, T(2024, 1, 1), "device_data", b) for i, (b, *_) in enumerate(XML_CASES)]
    q = spark.createDataFrame(rows, "conversation_id string, seq bigint, enqueued_at timestamp_ntz, "
                                    "message_type string, body string")
    reg = spark.createDataFrame([("Sales", "save_sales", "sales", True, T(2024, 1, 1)),
                                 ("Shift", "save_shift", "shifts", False, T(2024, 1, 1))],
                                "route_name string, handler_name string, target_table string, "
                                "enabled boolean, registered_at timestamp_ntz")
    got = {r["seq"]: (r["device_id"], r["route"], r["outcome"])
           for r in M.message_outcomes(q, reg).collect()}
    for i, (_, dev, route, outcome) in enumerate(XML_CASES):
        assert got[i] == (dev, route, outcome), XML_CASES[i]


def test_closing_follows_seq_not_arrival(spark):
    rows = [("c", 3, T(2024, 1, 1, 10), "device_data", "<Data><Params><D>1</D></Params><S/></Data>"),
            ("c", 1, T(2024, 1, 1, 12), "end_dialog", None),
            ("c", 2, T(2024, 1, 1, 9), "broker_error", "<Error><Code>-1</Code></Error>"),
            ("c", 3, T(2024, 1, 1, 10), "device_data", "<Data><Params><D>1</D></Params><S/></Data>"),
            ("d", 5, T(2024, 1, 1), "ping", None)]
    q = spark.createDataFrame(rows, "conversation_id string, seq bigint, enqueued_at timestamp_ntz, "
                                    "message_type string, body string")
    reg = spark.createDataFrame([("S", "h", "t", True, T(2024, 1, 1))],
                                "route_name string, handler_name string, target_table string, "
                                "enabled boolean, registered_at timestamp_ntz")
    o = M.message_outcomes(q, reg)
    got = {r["seq"]: r["outcome"] for r in o.collect()}
    assert got == {1: "end_dialog", 2: "after_close", 3: "after_close", 5: "ignored"}
    st = {r["conversation_id"]: (r["status"], r["close_seq"], r["messages"], r["after_close"])
          for r in M.conversation_status(o).collect()}
    assert st == {"c": ("ended", 1, 3, 2), "d": ("open", None, 1, 0)}


def test_refused_split_publishes_nothing(spark, tmp_path):
    rows = [(1, T(2024, 1, 5), 10), (1, T(2024, 1, 5), 11), (2, T(2024, 2, 5), 12)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, v int")
    path = str(tmp_path / "t")
    with pytest.raises(SplitError) as err:
        split_table(df, "t", "ts", ["id"], 1, T(2024, 1, 1), T(2024, 3, 1), path,
                    log_path=str(tmp_path / "log"))
    assert err.value.reason == "key_violation"
    assert not (tmp_path / "t").exists()
    log = spark.read.parquet(str(tmp_path / "log")).collect()
    assert [r["reason"] for r in log] == ["key_violation"]


def test_split_round_trip(spark, tmp_path):
    rows = [(1, T(2024, 1, 5), 10), (1, T(2024, 1, 5), 10), (2, T(2024, 2, 29, 23, 59), 12),
            (3, None, 13), (4, T(2023, 12, 31), 14), (5, T(2024, 3, 1), 15)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, v int")
    table = split_table(df, "t", "ts", ["id"], 1, T(2024, 1, 20), T(2024, 3, 1), str(tmp_path / "t"))
    counts = {r["period_name"]: r["row_count"] for r in table.periods(spark).collect()}
    assert counts == {"t_2024_01_01": 1, "t_2024_02_02": 1}
    from tessera.operators.tables import reconcile_split
    rest = {r["id"] for r in reconcile_split(df, table.read(spark)).collect()}
    assert rest == {3, 4, 5}


def test_period_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(3, T(2024, 5, 1))], "months int, ts timestamp_ntz")
    plan = assign_period(df, "ts", F.col("months"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_range_read_prunes_partitions(spark, tmp_path):
    rows = [(i, T(2024, 1 + i % 6, 3), i) for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, v int")
    table = split_table(df, "t", "ts", ["id"], 1, T(2024, 1, 1), T(2024, 7, 1), str(tmp_path / "t"))
    from tessera.operators.tables import read_range
    r = read_range(spark, table, T(2024, 2, 10), T(2024, 4, 1))
    plan = r._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[period_start#\d+ IN \(2024-02-01,2024-03-01\)\]", plan)
    assert r.count() == 10


def test_split_that_covers_no_row(spark):
    from tessera.operators.tables import split_table
    from tessera.session import work_dir
    rows = spark.createDataFrame([(1, dt.datetime(2019, 5, 1))], "id long, at timestamp_ntz")
    table = split_table(rows, "quiet", "at", ["id"], 3, dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31),
                        work_dir(spark, "quiet"))
    assert [r.row_count for r in spark.read.parquet(table.periods_path).collect()] == [0, 0, 0, 0]


def test_times_do_not_depend_on_the_session_zone(spark):
    from tessera.functions.periods import micros
    from tessera.plans.payloads import as_timestamp
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # 02:30 does not exist there on that day
    try:
        at = as_timestamp(F.col("t"))
        rows = spark.createDataFrame([("2024-03-31T02:30:00",), ("2024-02-30T00:00:00",), ("1969-12-31T23:59:59",)], "t string")
        got = [tuple(r) for r in rows.select(at.cast("string"), micros(at)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2024-03-31 02:30:00", 1711852200000000), (None, None), ("1969-12-31 23:59:59", -1000000)]


def test_outcomes_store_only_the_bodies_asked_for(spark):
    q = spark.createDataFrame([("c", 1, T(2024, 1, 1), "device_data", "<Data><S/></Data>"),
                               ("d", 2, T(2024, 1, 1), "device_data", "no xml")],
                              "conversation_id string, seq bigint, enqueued_at timestamp_ntz, "
                              "message_type string, body string")
    reg = spark.createDataFrame([("S", "h", "t", True)],
                                "route_name string, handler_name string, target_table string, enabled boolean")
    assert "body" not in M.message_outcomes(q, reg).columns
    some = M.message_outcomes(q, reg, bodies=M.failed_bodies())
    assert {r["seq"]: r["body"] for r in some.collect()} == {1: None, 2: "no xml"}
