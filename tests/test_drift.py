"""Stock drift against a row-by-row reading of the queue."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

from tessera.plans import drift
from tests import oracle_messages as O


def number(text: str | None) -> int | None:
    return O.device_id(text) if text and text.strip() else None


def children(node, name):
    return [c for c in node if O._local(c.tag) == name]


def first(node, name):
    return next(("".join(c.itertext()) for c in children(node, name)), None)


def test_against_a_row_by_row_reading(spark, sf_dir, monkeypatch):
    o = O.outcomes(pd.read_parquet(f"{sf_dir}/queue_messages.parquet"), pd.read_parquet(f"{sf_dir}/handler_registry.parquet"))
    sales, events = {}, []
    for r in o[(o["outcome"] == "routed") & o["route"].isin(["Sale", "StockCount"])].sort_values("seq").itertuples():
        payload = next(c for c in O.parse(r.body) if O._local(c.tag) != "Params")
        if r.route == "Sale":
            sale = first(payload, "SaleID")
            if sale and sale.strip().lstrip("+-").isdigit():
                sales[int(sale)] = (r, [line for lines in children(payload, "Lines")[:1] for line in children(lines, "Line")])
        else:
            held = defaultdict(int)
            for item in children(payload, "Item"):
                if number(first(item, "Qty")) is not None and first(item, "Sku") is not None and pd.notna(r.device_id):
                    held[first(item, "Sku")] += number(first(item, "Qty"))
            events += [(r.seq, "count", r.device_id, sku, n) for sku, n in held.items()]
    for r, lines in sales.values():
        events += [(r.seq, "sale", r.device_id, first(x, "Sku"), number(first(x, "Qty"))) for x in lines]
    want, last, sold = {}, {}, defaultdict(int)
    for seq, kind, device, sku, n in sorted(events, key=lambda e: e[0]):
        if pd.isna(device) or sku is None or n is None:
            continue
        if kind == "sale":
            sold[device, sku] += n
            continue
        before = last.get((device, sku))
        out = sold.pop((device, sku), 0)
        want[seq, sku] = (device, n, *((*before, out, n - before[1] + out) if before else (None,) * 4))
        last[device, sku] = (seq, n)
    for block in (drift.BLOCK, 50):
        monkeypatch.setattr(drift.count_drift, "__defaults__", (block,))
        got = {(r.seq, r.sku): tuple(r)[2:] for r in drift.stock_count_drift(spark, sf_dir).collect()}
        assert got == want and any(v[4] for v in want.values())
