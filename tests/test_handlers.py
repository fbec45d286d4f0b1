"""Handlers whose failures close conversations, against a row-by-row reading of the queue."""

from __future__ import annotations

import re

import pandas as pd

from tessera.plans import handlers, queue
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tests import oracle_messages as O


def fails(row) -> bool:
    """Whether the message has no key in its handler's table."""
    payload = next(c for c in O.parse(row.body) if O._local(c.tag) != "Params")

    def field(name):
        return next(("".join(c.itertext()).strip() for c in payload if O._local(c.tag) == name), "")

    def integer(text, bits):
        return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -2 ** (bits - 1) <= int(text) < 2 ** (bits - 1)

    if row.route == "Sale":
        at = field("At")
        time = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", at) and pd.notna(pd.to_datetime(at, errors="coerce"))
        return not (integer(field("SaleID"), 64) and time)
    if row.route == "Session":
        return not integer(field("SessionID"), 64)
    if row.route == "Shift":
        return not integer(field("ShiftNo"), 32)
    return row.route in ("Heartbeat", "StockCount") and pd.isna(row.device_id)


def test_failures_close_conversations(spark, sf_dir):
    registry = pd.read_parquet(f"{sf_dir}/handler_registry.parquet")
    o = O.outcomes(pd.read_parquet(f"{sf_dir}/queue_messages.parquet"), registry).sort_values("seq")
    closed, want, failures, states = set(), {}, {}, {}
    for r in o.itertuples():
        status = r.outcome_alone
        if r.conversation_id in closed:
            continue
        if status == "routed":
            status = "handler_failed" if fails(r) else "stored"
            want[r.seq] = (r.route, status)
        if status in O.TERMINAL | {"handler_failed"}:
            closed.add(r.conversation_id)
            states[r.conversation_id] = "ended" if status == "end_dialog" else "failed"
            if status != "end_dialog":
                failures[r.seq] = (status, r.body)
    assert "handler_failed" in {s for _, s in want.values()}

    out = work_dir(spark, "handlers-test")
    rows = handlers.run_handlers(queue.queue(spark, sf_dir), read_table(spark, sf_dir, "handler_registry"), out)
    got = {r.seq: (r.route, "stored" if r.outcome == "routed" else r.outcome)
           for r in rows.filter("outcome IN ('routed', 'handler_failed')").collect()}
    assert got == want
    log = {r.seq: (r.reason, r.body) for r in spark.read.parquet(f"{out}/log").collect()}
    assert {k: (s, b or None) for k, (s, b) in log.items()} == {k: (s, b or None) for k, (s, b) in failures.items()}
    assert spark.read.parquet(f"{out}/log").filter("module IS NULL OR error_message IS NULL").isEmpty()
    ends = {r.conversation_id: r.status for r in spark.read.parquet(f"{out}/conversations").collect()}
    assert {c: s for c, s in ends.items() if s != "open"} == states
    sales = spark.read.parquet(f"{out}/tables/pos_sales")
    assert {r.seq for r in sales.collect()} == {s for s, v in want.items() if v == ("Sale", "stored")}
    assert sales.filter("sale_id IS NULL OR sold_at IS NULL").isEmpty()


def test_bodies_are_parsed_once_and_not_moved(spark, sf_dir):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    errors = plan(queue.extract_broker_errors(spark, sf_dir))
    assert errors.count("ArrowEvalPython") == 1
    for job in (queue.extract_broker_errors, queue.classify_messages, queue.validate_messages, queue.extract_device_id):
        shuffled = [line for line in plan(job(spark, sf_dir)).split("\n") if "HashAggregate(" in line]
        assert shuffled and not any("body" in line for line in shuffled)
