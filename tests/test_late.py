"""Late arrivals counted by ranks, against comparing every pair."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans.queue import _ranks_before, late_arrivals

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("block", [7, 1000])
def test_equals_comparing_every_pair(spark, block):
    rng = np.random.default_rng(5)
    seqs = np.sort(rng.choice(5000, 600, replace=False))
    # Few different times, so that many messages arrive at the same one; a tenth comes late.
    times = seqs // 40 + np.where(rng.random(600) < 0.1, rng.integers(0, 60, 600), 0)
    rows = [(str(c), int(s), int(t)) for c, s, t in zip(rng.choice(3, 600, p=[0.8, 0.19, 0.01]), seqs, times)]
    want = {}
    for c, s, t in rows:
        before = [u for d, r, u in rows if d == c and r > s and u < t]
        if before:
            want[s] = (len(before), float(t - min(before)))
    table = spark.createDataFrame([(c, s, START + dt.timedelta(seconds=t)) for c, s, t in rows],
                                  "conversation_id string, seq long, enqueued_at timestamp_ntz")
    assert {r.seq: (r.overtaken_by, r.delay_seconds) for r in late_arrivals(table, block).collect()} == want and len(want) > 40


def test_no_messages(spark):
    assert late_arrivals(spark.createDataFrame([], "conversation_id string, seq long, enqueued_at timestamp_ntz")).collect() == []


def test_nothing_that_grows_with_the_queue_is_broadcast(spark):
    rows = [(str(i % 9), i, START + dt.timedelta(seconds=(i * 7) % 50)) for i in range(60)]
    table = spark.createDataFrame(rows, "conversation_id string, seq long, enqueued_at timestamp_ntz")
    late = late_arrivals(table)
    ranked = _ranks_before(table, ["conversation_id"], "seq", 10, F.lit(1), "lower")
    for df in (late, ranked):
        assert df.count() and "Broadcast" not in df._jdf.queryExecution().toString()
