"""Queue jobs against the brute-force outcome reference and plain SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from tessera.operators import messages as M
from tessera.plans import queue as Q
from tests import oracle_messages as O
from tests.compare import assert_same


@pytest.fixture(scope="module")
def oracle(sf_dir, duck):
    q = pd.read_parquet(f"{sf_dir}/queue_messages.parquet")
    reg = pd.read_parquet(f"{sf_dir}/handler_registry.parquet")
    o = O.outcomes(q, reg)
    duck.register("oracle_outcomes", o)
    return o


SQL_CASES = [
    (Q.dedupe_replayed_messages, Q.DEDUPE_REPLAYED_MESSAGES_SQL),
    (Q.classify_messages, Q.CLASSIFY_MESSAGES_SQL),
    (Q.late_messages, Q.LATE_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_against_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


ORACLE_CASES = {
    "message_outcomes": """SELECT seq, conversation_id, enqueued_at, message_type,
        CAST(device_id AS INTEGER) AS device_id, route, outcome FROM oracle_outcomes""",
    "validate_messages": """SELECT seq, message_type, well_formed FROM oracle_outcomes
        WHERE message_type IN ('device_data', 'broker_error')""",
    "extract_device_id": """SELECT seq, device_text, CAST(device_id AS INTEGER) AS device_id,
        CASE WHEN device_text IS NULL THEN 'missing' WHEN device_id IS NULL THEN 'bad'
             ELSE 'ok' END AS status
        FROM oracle_outcomes WHERE message_type = 'device_data' AND well_formed""",
    "extract_route": """SELECT seq, route, h.handler_name FROM oracle_outcomes o
        LEFT JOIN handler_registry h ON h.route_name = o.route AND h.enabled
        WHERE message_type = 'device_data' AND well_formed""",
    "conversation_status": """SELECT conversation_id,
        CASE WHEN any_value(close_seq) IS NULL THEN 'open'
             WHEN any_value(close_reason) = 'end_dialog' THEN 'ended' ELSE 'failed' END AS status,
        any_value(close_seq) AS close_seq, any_value(close_reason) AS close_reason,
        count(*) AS messages, count(*) FILTER (WHERE outcome = 'after_close') AS after_close
        FROM oracle_outcomes GROUP BY conversation_id""",
    "outcome_counts": """WITH n(outcome) AS (VALUES ('routed'), ('end_dialog'), ('broker_error'),
          ('ignored'), ('malformed_xml'), ('bad_device_id'), ('no_payload'), ('no_handler'),
          ('after_close'))
        SELECT n.outcome,
          (SELECT count(*) FROM oracle_outcomes WHERE outcome_alone = n.outcome) AS alone,
          (SELECT count(*) FROM oracle_outcomes WHERE outcome = n.outcome) AS after_closing
        FROM n""",
    "device_failure_rates": """SELECT CAST(device_id AS INTEGER) AS device_id,
        count(*) FILTER (WHERE outcome = 'routed') AS routed,
        count(*) FILTER (WHERE outcome IN ('no_payload', 'no_handler')) AS failed,
        count(*) FILTER (WHERE outcome = 'after_close') AS after_close,
        CASE WHEN count(*) FILTER (WHERE outcome IN ('routed', 'no_payload', 'no_handler')) > 0
             THEN count(*) FILTER (WHERE outcome IN ('no_payload', 'no_handler'))
                  / count(*) FILTER (WHERE outcome IN ('routed', 'no_payload', 'no_handler')) END
          AS failure_rate
        FROM oracle_outcomes WHERE device_id IS NOT NULL GROUP BY 1""",
    "device_daily_messages": """SELECT CAST(device_id AS INTEGER) AS device_id,
        CAST(enqueued_at AS DATE) AS day, count(*) AS messages,
        count(*) FILTER (WHERE outcome = 'routed') AS routed,
        count(*) FILTER (WHERE outcome IN ('no_payload', 'no_handler')) AS failed,
        count(*) FILTER (WHERE outcome = 'after_close') AS after_close
        FROM oracle_outcomes WHERE device_id IS NOT NULL GROUP BY 1, 2""",
    "conversation_durations": """SELECT conversation_id, min(enqueued_at) AS first_at,
        max(enqueued_at) AS last_at,
        (epoch_us(max(enqueued_at)) - epoch_us(min(enqueued_at))) / 1e6 AS span_seconds,
        count(*) AS messages, count(DISTINCT device_id) AS devices
        FROM oracle_outcomes GROUP BY 1""",
    "route_volume_daily": """SELECT CAST(enqueued_at AS DATE) AS day, route, count(*) AS messages,
        count(DISTINCT device_id) AS devices, CAST(sum(length(body)) AS BIGINT) AS bytes
        FROM oracle_outcomes WHERE outcome = 'routed' GROUP BY 1, 2""",
    "device_last_seen": """SELECT CAST(device_id AS INTEGER) AS device_id, max(seq) AS last_seq,
        arg_max(route, seq) AS last_route, arg_max(enqueued_at, seq) AS last_enqueued_at,
        count(*) AS messages
        FROM oracle_outcomes WHERE outcome = 'routed' AND device_id IS NOT NULL GROUP BY 1""",
    "dispatch_routes": """SELECT h.route_name, h.handler_name, h.target_table,
        count(o.seq) AS messages, count(DISTINCT o.device_id) AS devices,
        count(o.seq) FILTER (WHERE o.device_id IS NULL) AS null_device,
        min(o.seq) AS first_seq, max(o.seq) AS last_seq
        FROM handler_registry h LEFT JOIN oracle_outcomes o
          ON o.route = h.route_name AND o.outcome = 'routed'
        WHERE h.enabled GROUP BY 1, 2, 3""",
    "dead_letters": None,
    "hot_key_report": """WITH c AS (
          SELECT 'conversation' AS kind, conversation_id AS key_value, count(*) AS messages
          FROM oracle_outcomes GROUP BY 2
          UNION ALL
          SELECT 'device', CAST(device_id AS VARCHAR), count(*) FROM oracle_outcomes
          WHERE device_id IS NOT NULL GROUP BY 2),
        r AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY messages DESC, key_value)
                         AS INTEGER) AS rank FROM c)
        SELECT kind, rank, key_value, messages,
               messages / (SELECT count(*) FROM oracle_outcomes) AS share
        FROM r WHERE rank <= 5""",
    "device_activity_bursts": """WITH m AS (
          SELECT CAST(device_id AS INTEGER) AS device_id, seq, enqueued_at,
                 lag(enqueued_at) OVER (PARTITION BY device_id ORDER BY enqueued_at, seq) AS prev
          FROM oracle_outcomes WHERE outcome = 'routed' AND device_id IS NOT NULL),
        s AS (SELECT *, CAST(sum(CASE WHEN prev IS NULL
                   OR epoch_us(enqueued_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY device_id ORDER BY enqueued_at, seq) AS INTEGER) AS burst_no
              FROM m)
        SELECT device_id, burst_no, min(enqueued_at) AS first_at, max(enqueued_at) AS last_at,
               count(*) AS messages FROM s GROUP BY 1, 2""",
}


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_against_oracle(spark, sf_dir, duck, oracle, name):
    df = getattr(Q, name)(spark, sf_dir)
    if name == "dead_letters":
        sql = """SELECT conversation_id, seq, 'QueueListener' AS module, outcome AS reason, body
                 FROM oracle_outcomes
                 WHERE outcome IN ('malformed_xml', 'bad_device_id', 'no_payload', 'no_handler')"""
        assert df.filter("error_message IS NULL").count() == 0
        df = df.drop("error_message")
    else:
        sql = ORACLE_CASES[name]
    assert_same(df, duck, sql)


def test_broker_errors(spark, sf_dir, oracle):
    errs = {r["seq"]: r for r in Q.extract_broker_errors(spark, sf_dir).collect()}
    want = oracle[(oracle["message_type"] == "broker_error") & oracle["well_formed"]]
    assert set(errs) == set(want["seq"])
    for r in want.itertuples():
        root = O.parse(r.body)
        code = desc = None
        if O._local(root.tag) == "Error":
            for c in root:
                if O._local(c.tag) == "Code" and code is None:
                    code = O.device_id("".join(c.itertext()) or "x")
                if O._local(c.tag) == "Description" and desc is None:
                    desc = "".join(c.itertext())
        got = errs[r.seq]
        assert (got["code"], got["description"]) == (code, desc)
        if code is not None and desc is not None:
            assert got["notice"] == f"Service broker error received. Error {code}:{desc}."


def test_sketches_within_error(spark, sf_dir, oracle):
    o = oracle
    daily = {r["day"]: r for r in Q.approx_distinct_conversations_daily(spark, sf_dir).collect()}
    o2 = o.assign(day=pd.to_datetime(o["enqueued_at"]).dt.date)
    exact = o2.groupby("day").agg(m=("seq", "count"), c=("conversation_id", "nunique"),
                                  d=("device_id", "nunique"))
    assert set(daily) == set(exact.index)
    for day, e in exact.iterrows():
        g = daily[day]
        assert g["messages"] == e.m
        assert abs(g["conversations_estimate"] - e.c) <= 0.05 * e.c
        assert abs(g["devices_estimate"] - e.d) <= 0.05 * e.d
    top = Q.approx_top_devices_by_messages(spark, sf_dir).collect()
    counts = o[o["device_id"].notna()].groupby("device_id").size().sort_values(ascending=False)
    n = counts.sum()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r["count_estimate"] - counts[r["device_id"]]) <= 0.001 * n
    sizes = Q.approx_body_size_quantiles(spark, sf_dir).collect()
    routed = o[o["outcome"] == "routed"]
    for r in sizes:
        lens = sorted(routed.loc[routed["route"] == r["route"], "body"].str.len())
        assert r["messages"] == len(lens) and r["max_chars"] == lens[-1]


def test_dead_letters_outlive_a_run(spark, tmp_path):
    def letters(*rows):
        return spark.createDataFrame([("c", seq, "m", "no_handler", "e", body) for seq, body in rows], M.DEAD_LETTER_SCHEMA)

    path = str(tmp_path / "log")
    M.log_dead_letters(letters((1, "a"), (2, None)), path)
    files = set((tmp_path / "log").glob("*.parquet"))
    M.log_dead_letters(letters((2, None), (3, "c")), path)
    got = M.log_dead_letters(letters(), path)
    assert sorted((r["seq"], r["body"]) for r in got.collect()) == [(1, "a"), (2, None), (3, "c")]
    assert files <= set((tmp_path / "log").glob("*.parquet"))
