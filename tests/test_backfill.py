"""Batch ingest, dead-letter replay and loading merged sales into the period view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import messages as M
from tessera.plans import backfill as B
from tessera.plans import queue as Q
from tessera.session import work_dir
from tessera.sources.tables import POS_SALES, read_table


def test_backfill_equals_routed_outcomes(spark, sf_dir):
    got = {r["seq"] for r in B.backfill_messages_batch(spark, sf_dir).select("seq").collect()}
    want = {r["seq"] for r in Q.outcomes(spark, sf_dir).filter("outcome = 'routed'")
            .select("seq").collect()}
    assert got == want


def test_dead_letter_replay_matches_rejudging(spark, sf_dir):
    replay = {r["seq"]: r for r in B.stream_dead_letter_replay(spark, sf_dir).collect()}
    queue, registry = (read_table(spark, sf_dir, t) for t in ("queue_messages", "handler_registry"))
    disabled = {r["route_name"] for r in registry.filter(~F.col("enabled")).collect()}
    before = {r["seq"]: r for r in M.message_outcomes(queue, registry).collect()}
    after = {r["seq"]: r["outcome"] for r in M.message_outcomes(queue, B.enable_handlers(registry)).collect()}
    dead = {s for s, r in before.items() if r["outcome"] == "no_handler" and r["route"] in disabled}
    reopened = {s for s, r in before.items() if r["outcome"] == "after_close" != after[s]}
    assert dead and reopened and set(replay) == dead | reopened
    for seq, row in replay.items():
        assert row["new_outcome"] == after[seq]
        assert row["succeeded"] == (after[seq] == "routed")


def test_tables_after_replay_equal_a_new_ingest(spark, sf_dir):
    queue, registry = (read_table(spark, sf_dir, t) for t in ("queue_messages", "handler_registry"))
    enabled = B.enable_handlers(registry)
    old = B.backfill_ingest(spark, queue, registry, work_dir(spark, "old"))
    new = B.backfill_ingest(spark, queue, enabled, work_dir(spark, "new"))
    result = B.replay_dead_letters(spark, queue, enabled, old, f"{old}/replay")

    def rows(path, columns):
        return sorted(spark.read.parquet(path).select(*columns).collect(), key=str)

    routed = ["seq", "conversation_id", "target_table", "device_id", "body"]
    assert sorted(rows(f"{old}/routes", routed) + rows(f"{old}/replay/routes", routed), key=str) == rows(f"{new}/routes", routed)
    recovered = {r["seq"] for r in result.filter("succeeded").collect()}
    letters = M.DEAD_LETTER_SCHEMA.fieldNames()
    still = [r for r in rows(f"{old}/dead_letters", letters) if r["seq"] not in recovered]
    assert sorted(still + rows(f"{old}/replay/dead_letters", letters), key=str) == rows(f"{new}/dead_letters", letters)
    states = ["conversation_id", "status", "close_seq", "messages", "after_close"]
    assert rows(f"{old}/replay/conversations", states) == rows(f"{new}/conversations", states)


def test_sales_into_periods(spark, sf_dir):
    rows = B.ingest_sales_into_periods(spark, sf_dir).collect()
    assert len({r["sale_id"] for r in rows}) == len(rows)
    for r in rows:
        if r["status"] in ("appended", "replaced"):
            _, year, first, last = r["period_name"].rsplit("_", 3)
            y, m1, m2 = int(year), int(first), int(last)
            start = dt.datetime(y, m1, 1)
            end_year = y if m2 >= m1 else y + 1
            end = dt.datetime(end_year + m2 // 12, m2 % 12 + 1, 1)
            assert start <= r["created_on"] < end
        else:
            assert r["status"] in ("no_period", "implausible_time") and r["period_name"] is None


def test_reported_sale_replaces_the_stored_one(spark):
    day = dt.datetime(2024, 1, 10)
    stored = spark.createDataFrame(
        [(1, 7, 1, 1, day, 100, "EUR", "CARD", 1, "s", day), (2, 7, 1, 1, day, 200, "EUR", "CARD", 1, "s", day),
         (3, 7, 1, 1, day, 300, "EUR", "CARD", 1, "s", day)], POS_SALES)
    late = dt.datetime(2024, 8, 1)
    reported = spark.createDataFrame(
        [(1, 7, 1, day, 150, "CASH", 1, late), (2, 7, 1, dt.datetime(9999, 1, 1), 250, "CASH", 1, late),
         (4, 7, 1, late, 400, "CASH", 1, late), (5, 7, 1, None, 500, "CASH", 1, late)],
        "sale_id long, device_id long, session_id long, created_on timestamp_ntz, amount_cents long, "
        "payment_method string, line_count int, enqueued_at timestamp_ntz")
    control = spark.createDataFrame([("pos_sales", dt.datetime(2024, 6, 30))], "view_name string, last_date timestamp_ntz")
    periods = spark.createDataFrame([("pos_sales", "pos_sales_2024_01_06", dt.date(2024, 1, 1), dt.date(2024, 7, 1))],
                                    "view_name string, period_name string, period_start date, period_end_excl date")
    out = work_dir(spark, "load_sales")
    got = {r["sale_id"]: r["status"] for r in B.load_sales(stored, reported, control, periods, out).collect()}
    assert got == {1: "replaced", 2: "implausible_time", 4: "appended", 5: "no_period"}
    view = sorted((r["sale_id"], r["amount_cents"], r["period_start"].month)
                  for r in spark.read.parquet(f"{out}/pos_sales").collect())
    assert view == [(1, 150, 1), (2, 200, 1), (3, 300, 1), (4, 400, 7)]
    assert spark.read.parquet(f"{out}/view_periods").count() == 2
