"""Products sold together and refunds per sale, against a row-by-row reading of the queue."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from tessera.plans import baskets
from tests import oracle_messages as O


def fields(node, name):
    return [c for c in node if O._local(c.tag) == name]


def number(node, name):
    text = next(("".join(c.itertext()).strip() for c in fields(node, name)), "")
    return int(text) if text.lstrip("+-").isdigit() else None


@pytest.fixture(scope="module")
def outcomes(sf_dir):
    return O.outcomes(pd.read_parquet(f"{sf_dir}/queue_messages.parquet"), pd.read_parquet(f"{sf_dir}/handler_registry.parquet"))


def payload(body):
    return next(c for c in O.parse(body) if O._local(c.tag) != "Params")


def test_pairs_of_products(spark, sf_dir, outcomes):
    sales = {}
    for r in outcomes[(outcomes["outcome"] == "routed") & (outcomes["route"] == "Sale")].sort_values("seq").itertuples():
        sale = payload(r.body)
        skus = {"".join(s.itertext()) for lines in fields(sale, "Lines")[:1] for line in fields(lines, "Line") for s in fields(line, "Sku")[:1]}
        if number(sale, "SaleID") is not None:
            sales[number(sale, "SaleID")] = skus - {""}
    held = [s for s in sales.values() if s]
    one = Counter(sku for s in held for sku in s)
    both = Counter(pair for s in held for pair in combinations(sorted(s), 2))
    want = {p: (n, one[p[0]], one[p[1]], pytest.approx(n * len(held) / (one[p[0]] * one[p[1]]))) for p, n in both.items()}
    assert {(r.sku_a, r.sku_b): tuple(r)[2:] for r in baskets.skus_bought_together(spark, sf_dir).collect()} == want and want


def test_no_baskets(spark):
    assert baskets.sold_together(spark.createDataFrame([], "skus array<string>")).collect() == []
