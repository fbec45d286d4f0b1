"""Devices in use at once, against plain SQL and against looking at every moment."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tessera.plans import fleet
from tests.compare import assert_same

START = dt.datetime(2024, 2, 28)


def test_against_sql(spark, sf_dir, duck):
    assert_same(fleet.peak_devices_in_use(spark, sf_dir), duck, fleet.PEAK_DEVICES_IN_USE_SQL)


def test_against_every_moment(spark):
    rng = np.random.default_rng(3)
    # Quarter hours over four days; sessions overlap, meet, last for days, or end before they begin.
    begin = rng.integers(0, 300, 120)
    rows = [(int(d), int(b), None if x < 0.05 else int(b + n)) for d, b, n, x in zip(
        rng.integers(0, 9, 120), begin, rng.choice([-2, 0, 1, 4, 4, 30, 130], 120), rng.random(120))]
    rows += [(20, 96, 192), (20, 192, 200)]  # one whole day, then a session that meets it at midnight
    quarter = dt.timedelta(minutes=15)
    held = {}
    for device, a, z in rows:
        for q in range(a, z or a):
            held.setdefault(q, set()).add(device)
    want = {}
    for day in {q // 96 for q in held}:
        sizes = [len(held.get(q, ())) for q in range(day * 96, day * 96 + 96)]
        want[(START + dt.timedelta(days=day)).date()] = (
            len(set().union(*(held.get(q, set()) for q in range(day * 96, day * 96 + 96)))), max(sizes),
            START + (day * 96 + sizes.index(max(sizes))) * quarter, sum(sizes) / 4)
    sessions = spark.createDataFrame([(d, START + a * quarter, None if z is None else START + z * quarter) for d, a, z in rows],
                                     "device_id long, created_on timestamp_ntz, closed_on timestamp_ntz")
    assert {r.day: tuple(r)[1:] for r in fleet.peak_use(fleet.daily_use(sessions)).collect()} == want and len(want) > 3
