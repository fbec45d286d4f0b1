"""Payload handlers against an ElementTree reading of the same messages."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from tessera.plans import payloads as PL
from tests import oracle_messages as O


@pytest.fixture(scope="module")
def oracle(sf_dir):
    q = pd.read_parquet(f"{sf_dir}/queue_messages.parquet")
    reg = pd.read_parquet(f"{sf_dir}/handler_registry.parquet")
    return O.outcomes(q, reg)


def _payload(body):
    root = O.parse(body)
    for child in root:
        if O._local(child.tag) != "Params":
            return root, child
    return root, None


def _first(el, name):
    for c in el:
        if O._local(c.tag) == name:
            return "".join(c.itertext())
    return None


def _int(t, bits=32):
    if t is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", t):
        return None
    v = int(t)
    return v if -2**(bits - 1) <= v < 2**(bits - 1) else None


def _ts(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _lines(sale):
    out = []
    for c in sale:
        if O._local(c.tag) == "Lines":
            out += [ln for ln in c if O._local(ln.tag) == "Line"]
    return out


def test_sale_payloads(spark, sf_dir, oracle):
    got = {r["seq"]: r for r in PL.sale_payloads(spark, sf_dir).collect()}
    want = oracle[(oracle["outcome"] == "routed") & (oracle["route"] == "Sale")]
    assert set(got) == set(want["seq"])
    for r in want.itertuples():
        _, sale = _payload(r.body)
        lines = _lines(sale)
        qc = [(_int(_first(ln, "Qty")), _int(_first(ln, "Cents"))) for ln in lines]
        amount = None if any(q is None or c is None for q, c in qc) else sum(q * c for q, c in qc)
        g = got[r.seq]
        assert g["sale_id"] == _int(_first(sale, "SaleID"), 64)
        assert g["session_id"] == _int(_first(sale, "SessionID"), 64)
        assert g["sold_at"] == _ts(_first(sale, "At"))
        assert g["payment"] == _first(sale, "Payment")
        assert g["line_count"] == len(lines)
        assert g["amount_cents"] == amount


def test_stock_and_lines(spark, sf_dir, oracle):
    items = PL.stock_count_items(spark, sf_dir).collect()
    want = oracle[(oracle["outcome"] == "routed") & (oracle["route"] == "StockCount")]
    expected = []
    for r in want.itertuples():
        _, sc = _payload(r.body)
        its = [c for c in sc if O._local(c.tag) == "Item"]
        for i, it in enumerate(its, 1):
            expected.append((r.seq, i, _first(it, "Sku"), _int(_first(it, "Qty"))))
    assert sorted((x["seq"], x["item_no"], x["sku"], x["qty"]) for x in items) == sorted(expected)
    lines = PL.sale_payload_lines(spark, sf_dir).count()
    sales = oracle[(oracle["outcome"] == "routed") & (oracle["route"] == "Sale")]
    assert lines == sum(len(_lines(_payload(b)[1])) for b in sales["body"])


def test_heartbeat_session_shift(spark, sf_dir, oracle):
    hb = {r["seq"]: r for r in PL.heartbeat_readings(spark, sf_dir).collect()}
    for r in oracle[(oracle["outcome"] == "routed") & (oracle["route"] == "Heartbeat")].itertuples():
        root, p = _payload(r.body)
        params = [c for c in root if O._local(c.tag) == "Params"]
        clock = _first(params[0], "Clock") if params else None
        assert hb[r.seq]["read_at"] == _ts(clock)
        assert hb[r.seq]["battery"] == _int(_first(p, "Battery"))
    ses = {r["seq"]: r for r in PL.session_events(spark, sf_dir).collect()}
    for r in oracle[(oracle["outcome"] == "routed") & (oracle["route"] == "Session")].itertuples():
        _, p = _payload(r.body)
        assert ses[r.seq]["station"] == _first(p, "Station")
        assert ses[r.seq]["session_id"] == _int(_first(p, "SessionID"), 64)
    sh = {r["seq"]: r for r in PL.shift_events(spark, sf_dir).collect()}
    for r in oracle[(oracle["outcome"] == "routed") & (oracle["route"] == "Shift")].itertuples():
        _, p = _payload(r.body)
        assert sh[r.seq]["cash_cents"] == _int(_first(p, "CashCents"), 64)
        assert sh[r.seq]["operator"] == _first(p, "Operator")


def test_refunds_and_merge(spark, sf_dir, oracle):
    ref = PL.refunds_from_dead_letters(spark, sf_dir).collect()
    want = oracle[(oracle["outcome"] == "no_handler") & (oracle["route"] == "Refund")]
    assert sorted(r["seq"] for r in ref) == sorted(want["seq"])
    merged = PL.upsert_sales_from_messages(spark, sf_dir)
    assert merged.count() == merged.select("sale_id").distinct().count()
    rec = PL.sales_message_reconcile(spark, sf_dir)
    assert rec.count() == merged.count()


def test_handler_tables_hold_every_routed_message(spark, sf_dir):
    from tessera.plans import payloads, queue
    stored = {}
    for r in payloads.handler_tables(spark, sf_dir).collect():
        stored[r["route_name"]] = stored.get(r["route_name"], 0) + r["rows"]
    routed = {r["route"]: r["count"] for r in queue.outcomes(spark, sf_dir).filter("outcome = 'routed'")
              .groupBy("route").count().collect()}
    del stored["StockCount"], routed["StockCount"]  # one row per counted item
    assert stored == routed
