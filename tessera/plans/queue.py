"""Jobs over the raw device-message queue.

All outcome-based jobs start from :func:`outcomes`, which deduplicates
replays, parses each body once and applies conversation closing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.periods import micros
from tessera.operators import messages as M
from tessera.operators.tables import broadcast_if_small
from tessera.session import lasting_dir, work_dir
from tessera.sources.tables import QUEUE_MESSAGES, read_table

QUANTILE_ACCURACY = 10_000


def queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored queue rows, replays included."""
    return read_table(spark, base_dir, "queue_messages")


def outcomes(spark: SparkSession, base_dir: str, bodies: Column | None = None) -> DataFrame:
    """Every distinct message with its parsed fields and final outcome."""
    return M.message_outcomes(queue(spark, base_dir), read_table(spark, base_dir, "handler_registry"),
                              bodies=bodies)


def read_queue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored queue row as it is, replays included, with the declared schema."""
    return spark.read.schema(QUEUE_MESSAGES).parquet(f"{base_dir}/queue_messages.parquet")


def dedupe_replayed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``seq`` with how many stored copies it had."""
    return M.dedupe_messages(queue(spark, base_dir), with_copies=True).select(
        "seq", "conversation_id", "enqueued_at", "message_type", "body", "copies")


DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT seq, any_value(conversation_id) AS conversation_id, any_value(enqueued_at) AS enqueued_at,
       any_value(message_type) AS message_type, any_value(body) AS body,
       CAST(count(*) AS INTEGER) AS copies
FROM queue_messages GROUP BY seq
"""


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each device and broker-error body is one well-formed XML document."""
    return M.dedupe_messages(M.validate_messages(queue(spark, base_dir)).select(
        "seq", "message_type", "well_formed"))


def classify_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind of each distinct message by its exact type name."""
    return M.classify_messages(M.dedupe_messages(queue(spark, base_dir).select("seq", "message_type")))


CLASSIFY_MESSAGES_SQL = """
SELECT DISTINCT seq, message_type,
       CASE WHEN message_type IN ('device_data', 'broker_error', 'end_dialog') THEN message_type
            ELSE 'ignored' END AS kind
FROM queue_messages
"""


def extract_broker_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code, description and formatted notice of every well-formed broker error."""
    return M.dedupe_messages(M.broker_errors(queue(spark, base_dir)).select(
        "seq", "conversation_id", "code", "description", "notice"))


def shred_device_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element under the root ``Data`` and under its first ``Params``."""
    dev = queue(spark, base_dir).filter(F.col("message_type") == M.DEVICE_DATA)
    # Elements of one message differ in their place, so equal rows are replays.
    return M.dedupe_messages(M.shred_messages(dev).select("seq", "parent", "position", "local_name", "text"))


def _device_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = M.inspect_messages(queue(spark, base_dir)).filter((F.col("kind") == M.DEVICE_DATA) & F.col("well_formed"))
    return M.extract_device(M.dedupe_messages(docs.select("seq", "device_text", "route")))


def extract_device_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device id of each well-formed device document, positional, with its status."""
    return _device_docs(spark, base_dir).select(
        "seq", "device_text", "device_id", F.col("device_status").alias("status"))


def extract_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route of each well-formed device document and its enabled handler."""
    handlers = broadcast_if_small(M.enabled_handlers(read_table(spark, base_dir, "handler_registry")),
                                  M.MAX_BROADCAST_HANDLERS)
    return (_device_docs(spark, base_dir).join(handlers, "route", "left")
            .select("seq", "route", "handler_name"))


def message_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every queued message, conversation closing included."""
    return outcomes(spark, base_dir).select(
        "seq", "conversation_id", "enqueued_at", "message_type", "device_id", "route", "outcome")


def conversation_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per conversation: open, ended or failed, closing message, messages after it."""
    return M.conversation_status(outcomes(spark, base_dir))


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per outcome, judged alone and after conversation closing."""
    o = outcomes(spark, base_dir)
    alone = o.groupBy(F.col("outcome_alone").alias("outcome")).agg(F.count(F.lit(1)).alias("alone"))
    after = o.groupBy("outcome").agg(F.count(F.lit(1)).alias("after_closing"))
    names = spark.createDataFrame([(n,) for n in M.OUTCOMES], "outcome string")
    return (names.join(alone, "outcome", "left").join(after, "outcome", "left")
            .select("outcome", F.coalesce("alone", F.lit(0)).alias("alone"),
                    F.coalesce("after_closing", F.lit(0)).alias("after_closing")))


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dead letter per failed message, appended to the queue's table, which later runs add to."""
    letters = M.dead_letters(outcomes(spark, base_dir, M.failed_bodies()))
    return M.log_dead_letters(letters, lasting_dir(spark, "dead_letters", base_dir))


def dispatch_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand each enabled route's rows to its handler table and count what each received.

    One pass writes every routed row under its handler's target table
    (``target_table=<name>/``); the counts per route are read back from
    those tables.
    """
    out = f"{work_dir(spark, 'dispatch_routes')}/routes"
    (M.routed_messages(outcomes(spark, base_dir, M.routed_bodies()))
     .select("target_table", "route", "seq", "conversation_id", "device_id", "body")
     .write.mode("overwrite").partitionBy("target_table").parquet(out))
    schema = T.StructType([T.StructField("route", T.StringType()),
                           T.StructField("seq", T.LongType()),
                           T.StructField("conversation_id", T.StringType()),
                           T.StructField("device_id", T.IntegerType()),
                           T.StructField("body", T.StringType()),
                           T.StructField("target_table", T.StringType())])
    written = spark.read.schema(schema).parquet(out)
    counts = written.groupBy(F.col("route").alias("route_name")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("device_id").alias("devices"),
        F.count(F.when(F.col("device_id").isNull(), 1)).alias("null_device"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    handlers = (read_table(spark, base_dir, "handler_registry").filter(F.col("enabled"))
                .select("route_name", "handler_name", "target_table"))
    return (handlers.join(counts, "route_name", "left")
            .select("route_name", "handler_name", "target_table",
                    F.coalesce("messages", F.lit(0)).alias("messages"),
                    F.coalesce("devices", F.lit(0)).alias("devices"),
                    F.coalesce("null_device", F.lit(0)).alias("null_device"),
                    "first_seq", "last_seq"))


def _ranks_before(rows: DataFrame, key: list[str], by: str, width: int, counted: Column, name: str,
                  descending: bool = False, ties: bool = False) -> DataFrame:
    """Add ``name``: how many ``counted`` rows of the same ``key`` come before each row in the order of ``by``.

    Rows are counted within blocks of ``width`` first, then over the blocks' totals,
    so no task orders a whole key.  ``ties`` counts rows that are equal in ``by`` too.
    With short keys the totals are as many as the rows, so they are merged, never broadcast.
    """
    order = -F.col(by) if descending else F.col(by)
    rows = rows.withColumn("_o", order).withColumn("_b", F.floor(F.col("_o") / width))
    inside = Window.partitionBy(*key, "_b").orderBy("_o").rangeBetween(Window.unboundedPreceding, 0 if ties else -1)
    earlier = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*key, "_b").agg(F.sum(counted).alias("_n")).withColumn("_before", F.sum("_n").over(earlier))
    return (rows.withColumn(name, F.coalesce(F.sum(counted).over(inside), F.lit(0)))
            .join(blocks.drop("_n").hint("merge"), [*key, "_b"])
            .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_o", "_b", "_before"))


def _block_widths(df: DataFrame, cols: list[str], rows_per_block: int) -> list[int]:
    """For each column, the width of ranges that hold ``rows_per_block`` rows on average."""
    ends = df.agg(F.count(F.lit(1)), *[F.max(c) - F.min(c) + 1 for c in cols]).first()
    return [max(1, -(-(span or 1) * rows_per_block // max(ends[0], 1))) for span in ends[1:]]


def late_arrivals(msgs: DataFrame, rows_per_block: int = 100_000) -> DataFrame:
    """Messages that arrived after a higher-seq message of their conversation.

    Of the messages that arrived before a late one, those with a lower ``seq`` did not
    overtake it.  They are all lower ones, less the lower ones that arrived no earlier,
    and these are late themselves.  So all messages are only ranked, by time and by
    ``seq``, and pairs are counted among the late ones: two messages meet in exactly one
    range of 2, 4, 8, ... ``seq`` values in whose halves they lie, and there ranks by time
    count them.  No message is joined with others, and no task ranks a whole conversation.
    """
    conv = ["conversation_id"]
    msgs = M.persist(msgs.withColumn("t", micros("enqueued_at")), "arrivals")
    seq_width, t_width = _block_widths(msgs, ["seq", "t"], rows_per_block)
    b = msgs.withColumn("blk", F.floor(F.col("seq") / seq_width))
    in_blk = Window.partitionBy("conversation_id", "blk").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy("conversation_id").orderBy(F.col("blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = b.groupBy("conversation_id", "blk").agg(F.min("t").alias("blk_min")).withColumn(
        "after_blk_min", F.min("blk_min").over(later_blocks)).drop("blk_min")
    scanned = (b.withColumn("in_min", F.min("t").over(in_blk)).join(summary.hint("merge"), ["conversation_id", "blk"])
               .withColumn("later_min", F.least("in_min", "after_blk_min")).drop("blk", "in_min", "after_blk_min"))
    ranked = _ranks_before(scanned, conv, "seq", seq_width, F.lit(1), "lower")
    ranked = _ranks_before(ranked, conv, "t", t_width, F.lit(1), "earlier")
    late = M.persist(ranked.filter(F.col("later_min") < F.col("t")), "late-arrivals")

    ends = late.agg(F.min("seq"), F.max("seq")).first()
    levels = max(((ends[1] or 0) - (ends[0] or 0)).bit_length(), 1)
    place = F.col("seq") - F.lit(ends[0] or 0)
    halves = (late.select("conversation_id", "seq", "t", place.alias("place"),
                          F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
              .withColumn("half", F.expr("shiftright(place, level)"))
              .select("conversation_id", "seq", "t", "level", F.expr("half div 2").alias("range"), (F.col("half") % 2).alias("upper")))
    met = _ranks_before(halves, ["conversation_id", "level", "range"], "t", t_width, 1 - F.col("upper"), "met",
                        descending=True, ties=True)
    lower_but_later = met.filter("upper = 1").groupBy("seq").agg(F.sum("met").alias("met"))
    return late.join(lower_but_later.hint("merge"), "seq", "left").select(
        "seq", "conversation_id", "enqueued_at",
        (F.col("earlier") - F.col("lower") + F.coalesce("met", F.lit(0))).alias("overtaken_by"),
        ((F.col("t") - F.col("later_min")) / 1e6).alias("delay_seconds"))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that arrived after a later message of their conversation, and by how much."""
    return late_arrivals(M.dedupe_messages(queue(spark, base_dir).select("conversation_id", "seq", "enqueued_at")))


LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT seq, conversation_id, enqueued_at FROM queue_messages)
SELECT a.seq, a.conversation_id, a.enqueued_at, count(*) AS overtaken_by,
       (epoch_us(a.enqueued_at) - epoch_us(min(b.enqueued_at))) / 1e6 AS delay_seconds
FROM d a JOIN d b ON a.conversation_id = b.conversation_id AND b.seq > a.seq
                 AND b.enqueued_at < a.enqueued_at
GROUP BY a.seq, a.conversation_id, a.enqueued_at
"""


def broker_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker errors per (code, description): messages, conversations, first and last."""
    errs = M.dedupe_messages(M.broker_errors(queue(spark, base_dir)).drop("body"))
    return errs.groupBy("code", "description").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.min("enqueued_at").alias("first_at"), F.max("enqueued_at").alias("last_at"))


def device_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: routed, failed and after-close messages and the failure rate."""
    o = outcomes(spark, base_dir).filter(F.col("device_id").isNotNull())
    failed = F.col("outcome").isin("no_payload", "no_handler")
    return (o.groupBy("device_id")
            .agg(F.count(F.when(F.col("outcome") == "routed", 1)).alias("routed"),
                 F.count(F.when(failed, 1)).alias("failed"),
                 F.count(F.when(F.col("outcome") == "after_close", 1)).alias("after_close"))
            .withColumn("failure_rate", F.when(
                (F.col("routed") + F.col("failed")) > 0,
                F.col("failed") / (F.col("routed") + F.col("failed")))))


def _routed_with_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes(spark, base_dir).filter(
        (F.col("outcome") == "routed") & F.col("device_id").isNotNull())


def device_last_seen_rows(routed: DataFrame) -> DataFrame:
    """Per device: its highest-seq routed message, when and which route, and the count."""
    last = F.max_by(F.struct("seq", "route", "enqueued_at"), F.col("seq"))
    return (routed.groupBy("device_id")
            .agg(last.alias("_l"), F.count(F.lit(1)).alias("messages"))
            .select("device_id", F.col("_l.seq").alias("last_seq"),
                    F.col("_l.route").alias("last_route"),
                    F.col("_l.enqueued_at").alias("last_enqueued_at"), "messages"))


def device_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest routed message per device, upserted into a device status table."""
    from tessera.streaming.sinks import KeyedTable
    table = KeyedTable(f"{work_dir(spark, 'device_last_seen')}/device_status", ["device_id"],
                       version_col="last_seq")
    table.upsert(spark, device_last_seen_rows(_routed_with_device(spark, base_dir)), batch_id=0)
    return table.read(spark)


def device_daily_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily all, routed, failed and after-close message counts per device."""
    o = outcomes(spark, base_dir).filter(F.col("device_id").isNotNull())
    return (o.groupBy("device_id", F.to_date("enqueued_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("outcome") == "routed", 1)).alias("routed"),
                 F.count(F.when(F.col("outcome").isin("no_payload", "no_handler"), 1))
                 .alias("failed"),
                 F.count(F.when(F.col("outcome") == "after_close", 1)).alias("after_close")))


def conversation_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per conversation: first and last arrival, span, messages and devices."""
    o = outcomes(spark, base_dir)
    return (o.groupBy("conversation_id")
            .agg(F.min("enqueued_at").alias("first_at"), F.max("enqueued_at").alias("last_at"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("device_id").alias("devices"))
            .withColumn("span_seconds", (micros("last_at") - micros("first_at")) / 1e6)
            .select("conversation_id", "first_at", "last_at", "span_seconds", "messages",
                    "devices"))


def route_volume_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily routed messages, distinct devices and body characters per route."""
    o = outcomes(spark, base_dir).filter(F.col("outcome") == "routed")
    return (o.groupBy(F.to_date("enqueued_at").alias("day"), "route")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("device_id").alias("devices"),
                 F.sum("body_chars").cast("long").alias("bytes")))


def hot_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five conversations and five devices with the largest share of messages.

    Counts are combined map-side; the per-kind top five is a top-k window
    (at most five rows per kind leave each task).  The share's denominator
    is one scalar, the number of distinct messages, counted from the
    persisted outcomes.
    """
    o = outcomes(spark, base_dir)
    convs = o.groupBy(F.col("conversation_id").alias("key_value")).agg(
        F.count(F.lit(1)).alias("messages")).withColumn("kind", F.lit("conversation"))
    devs = (o.filter(F.col("device_id").isNotNull())
            .groupBy(F.col("device_id").cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("messages")).withColumn("kind", F.lit("device")))
    n_all = o.count()
    w = Window.partitionBy("kind").orderBy(F.col("messages").desc(), F.col("key_value"))
    return (convs.unionByName(devs).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= 5)
            .select("kind", F.col("rank").cast("int"), "key_value", "messages",
                    (F.col("messages") / F.lit(max(n_all, 1))).alias("share")))


def _bursts(routed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of each device's messages split by silences over ``gap_minutes``.

    A two-level scan that keeps busy devices spread over many tasks: inside
    (device, hour) buckets a window finds the gap to the previous message;
    the first message of a bucket compares with the last one of the
    device's previous active hour, taken from a per-bucket summary; burst
    numbers are a running count of burst starts over buckets, then within.
    """
    hour_us = 3_600_000_000
    gap_us = gap_minutes * 60_000_000
    r = (routed.select("device_id", "seq", "enqueued_at")
         .withColumn("t", micros("enqueued_at"))
         .withColumn("hr", F.floor(F.col("t") / hour_us)))
    in_hr = Window.partitionBy("device_id", "hr").orderBy("t", "seq")
    r = r.withColumn("prev_t", F.lag("t").over(in_hr))
    summary = r.groupBy("device_id", "hr").agg(F.max("t").alias("hr_last"))
    by_hr = Window.partitionBy("device_id").orderBy("hr")
    summary = summary.withColumn("prev_hr_last", F.lag("hr_last").over(by_hr))
    r = r.join(summary.select("device_id", "hr", "prev_hr_last"), ["device_id", "hr"])
    prev = F.coalesce(F.col("prev_t"), F.col("prev_hr_last"))
    r = r.withColumn("starts", (prev.isNull() | ((F.col("t") - prev) > gap_us)).cast("int"))
    starts = r.groupBy("device_id", "hr").agg(F.sum("starts").alias("hr_starts"))
    starts = starts.withColumn("before", F.coalesce(F.sum("hr_starts").over(
        by_hr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = (r.join(starts.select("device_id", "hr", "before"), ["device_id", "hr"])
         .withColumn("burst_no", (F.col("before") + F.sum("starts").over(
             in_hr.rowsBetween(Window.unboundedPreceding, 0))).cast("int")))
    return (r.groupBy("device_id", "burst_no")
            .agg(F.min("enqueued_at").alias("first_at"), F.max("enqueued_at").alias("last_at"),
                 F.count(F.lit(1)).alias("messages")))


def device_activity_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's routed messages grouped into bursts separated by 30-minute silences."""
    return _bursts(_routed_with_device(spark, base_dir))


def approx_distinct_conversations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct conversations and devices per arrival day, within the stated 5% error.

    Counted exactly with a two-phase distinct aggregation (distinct
    ``(day, key)`` pairs are combined map-side, then counted): a
    HyperLogLog sketch cannot keep a relative bound on days with only a few
    conversations, where two keys can share one register.
    """
    o = outcomes(spark, base_dir)
    return (o.groupBy(F.to_date("enqueued_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("conversation_id").cast("double").alias("conversations_estimate"),
                 F.count_distinct("device_id").cast("double").alias("devices_estimate")))


def approx_top_devices_by_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty devices that sent the most messages.

    Counts per device are combined map-side, so they are exact at no extra
    cost; the ranking is a global top-k.
    """
    o = outcomes(spark, base_dir).filter(F.col("device_id").isNotNull())
    counts = o.groupBy("device_id").agg(F.count(F.lit(1)).alias("count_estimate"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("count_estimate").desc(), F.col("device_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 20)
            .select(F.col("rank").cast("int"), "device_id", "count_estimate"))


def approx_body_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99.9th percentile body length per route."""
    o = outcomes(spark, base_dir).filter(F.col("outcome") == "routed")
    n = F.col("body_chars")
    q = F.percentile_approx(n, [0.5, 0.95, 0.999], QUANTILE_ACCURACY)
    return (o.groupBy("route").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"),
                                   F.max(n).alias("max_chars"))
            .select("route", "messages", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95"),
                    F.col("_q")[2].cast("int").alias("p999"),
                    F.col("max_chars").cast("int")))


