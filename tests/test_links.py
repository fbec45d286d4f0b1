"""Points in open-ended intervals, against plain SQL and against comparing every pair."""

from __future__ import annotations

import numpy as np

from tessera.plans import links
from tests.compare import assert_same


def test_against_sql(spark, sf_dir, duck):
    assert_same(links.link_sales_to_sessions(spark, sf_dir), duck, links.LINK_SALES_TO_SESSIONS_SQL)


def test_equals_comparing_every_pair(spark):
    rng, hour = np.random.default_rng(0), links.HOUR
    # Times on and around full hours, intervals of all lengths, some open, some ending before they begin.
    def times(n):
        return rng.integers(400_000, 400_600, n) * hour + rng.choice([0, 1, -1, hour // 2], n)

    begin = times(400)
    end = [None if x < 0.1 else int(b + (x - 0.15) * s) for x, b, s in zip(rng.random(400), begin, rng.choice([hour, 50 * hour, 600 * hour], 400))]
    intervals = [(int(k), i, int(b), e) for i, (k, b, e) in enumerate(zip(rng.integers(0, 3, 400), begin, end))]
    points = [(i, int(k), int(t)) for i, (k, t) in enumerate(zip(rng.integers(0, 4, 500), times(500)))]
    want = {}
    for i, k, t in points:
        fits = [(b, item) for key, item, b, e in intervals if key == k and b <= t and (e is None or t < e)]
        if fits:
            want[i] = (len(fits), max(fits)[1])
    found = links.fitting_intervals(spark.createDataFrame(points, "id long, k int, t long"),
                                    spark.createDataFrame(intervals, "k int, item int, begin long, end long"), "k")
    assert {r.id: (r.fits, r.latest) for r in found.collect()} == want and len(want) > 300
