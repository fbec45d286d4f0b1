"""Device-message ingestion as DataFrame operators.

A queue row is ``(conversation_id, seq, enqueued_at, message_type, body)``.
The job decides one *outcome* per message:

==============  =========================================================
end_dialog      the sender ended the conversation
ignored         a type name the listener does not handle
malformed_xml   a device or broker-error body that is not well-formed XML
broker_error    a broker error notice (does not close the conversation)
bad_device_id   device id text that is not an integer in int range
no_payload      no payload element under the root ``Data``
no_handler      the payload's route has no enabled handler
routed          handed to the handler of its route
after_close     came after the message that closed its conversation
==============  =========================================================

Per conversation, in ``seq`` order, the first ``end_dialog`` or failure
closes it; later messages become ``after_close`` and are never handed to a
handler.  Arrival order does not matter, only ``seq``.

Skew: one conversation (one busy device) can hold a large share of the
queue, so nothing here collects a conversation into one task.  The closing
``seq`` is a map-side combined ``min`` per conversation; it is joined back
with adaptive execution, which broadcasts it when small and splits a skewed
join partition when not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.xml import inspect_xml, payload_xml, shred_xml
from tessera.operators.tables import broadcast_if_small
from tessera.session import work_dir

DEVICE_DATA, BROKER_ERROR, END_DIALOG = "device_data", "broker_error", "end_dialog"
DEFAULT_TYPES = {"device": DEVICE_DATA, "error": BROKER_ERROR, "end": END_DIALOG}

FAILURES = ["malformed_xml", "bad_device_id", "no_payload", "no_handler"]
HANDLER_FAILED = "handler_failed"  # only where handlers are run before conversations are closed
TERMINAL = [END_DIALOG, *FAILURES, HANDLER_FAILED]
OUTCOMES = ["routed", END_DIALOG, BROKER_ERROR, "ignored", "malformed_xml", "bad_device_id",
            "no_payload", "no_handler", "after_close"]

# Name of the consuming routine, written to every dead letter.
LISTENER_MODULE = "QueueListener"

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("conversation_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("module", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Handler registries are small configuration tables; broadcast up to this size.
MAX_BROADCAST_HANDLERS = 100_000


def persist(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads files instead of recomputing)
    and lets later branches prune columns.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dedupe_messages(df: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per ``seq``; replays are whole-row copies.

    Whole rows are shuffled and compared, so parse bodies and drop them first
    where they are not returned.  ``with_copies`` adds how many stored rows had
    the ``seq``.
    """
    if not with_copies:
        return df.distinct()  # a hash aggregation; by seq alone, whole messages would be sorted
    others = [c for c in df.columns if c != "seq"]
    return (df.groupBy("seq")
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).cast("int").alias("copies"))
            .select(*df.columns, "copies"))


def classify_messages(df: DataFrame, types: dict | None = None) -> DataFrame:
    """Add ``kind``: device_data, broker_error, end_dialog or ignored (exact type names)."""
    t = {**DEFAULT_TYPES, **(types or {})}
    mt = F.col("message_type")
    kind = (F.when(mt == t["device"], F.lit(DEVICE_DATA))
            .when(mt == t["error"], F.lit(BROKER_ERROR))
            .when(mt == t["end"], F.lit(END_DIALOG))
            .otherwise(F.lit("ignored")))
    return df.withColumn("kind", kind)


def inspect_messages(df: DataFrame, types: dict | None = None) -> DataFrame:
    """Classify and parse each body once.

    Adds ``kind``, ``well_formed`` (NULL for kinds that carry no document),
    ``xml_root``, ``device_text`` and ``route``.  Only device and
    broker-error bodies reach the parser.
    """
    out = classify_messages(df, types)
    parsed = F.col("kind").isin(DEVICE_DATA, BROKER_ERROR)
    x = inspect_xml(F.when(parsed, F.col("body")))
    out = out.withColumn("_x", x)
    return (out.withColumn("well_formed", F.when(parsed, F.col("_x.well_formed")))
            .withColumn("xml_root", F.col("_x.root"))
            .withColumn("device_text", F.when(F.col("kind") == DEVICE_DATA, F.col("_x.device_text")))
            .withColumn("route", F.when(F.col("kind") == DEVICE_DATA, F.col("_x.route")))
            .drop("_x"))


def validate_messages(df: DataFrame, types: dict | None = None) -> DataFrame:
    """Device and broker-error messages with ``well_formed``."""
    return (inspect_messages(df, types)
            .filter(F.col("kind").isin(DEVICE_DATA, BROKER_ERROR)))


def device_id_from_text(text: Column) -> Column:
    """Device id from its text: outer white space ignored, empty gives 0.

    NULL when the text is NULL or is not an integer in int range.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t == "", F.lit(0)).otherwise(_int_text(t))


def extract_device(df: DataFrame) -> DataFrame:
    """Add ``device_id`` and ``device_status`` (ok, missing, bad) from ``device_text``."""
    dev = device_id_from_text(F.col("device_text"))
    status = (F.when(F.col("device_text").isNull(), F.lit("missing"))
              .when(dev.isNull(), F.lit("bad"))
              .otherwise(F.lit("ok")))
    return df.withColumn("device_id", dev).withColumn("device_status", status)


def enabled_handlers(registry: DataFrame) -> DataFrame:
    """Enabled ``(route, handler_name, target_table)``; route names compare exactly."""
    return (registry.filter(F.col("enabled"))
            .select(F.col("route_name").alias("route"), "handler_name", "target_table")
            .dropDuplicates(["route"]))


def prepared_handlers(registry: DataFrame) -> DataFrame:
    """Enabled handlers, broadcast when the registry is small (checked once)."""
    return broadcast_if_small(enabled_handlers(registry), MAX_BROADCAST_HANDLERS)


def judge_alone(df: DataFrame, registry: DataFrame, types: dict | None = None,
                handlers: DataFrame | None = None) -> DataFrame:
    """Outcome of each message taken alone (``outcome_alone``), no closing.

    Adds the columns of :func:`inspect_messages`, ``device_id``,
    ``handler_name``, ``target_table`` and ``outcome_alone``.  ``handlers``
    may pass :func:`prepared_handlers` computed once for many calls.
    """
    if handlers is None:
        handlers = prepared_handlers(registry)
    out = extract_device(inspect_messages(df, types)).join(handlers, "route", "left")
    k = F.col("kind")
    outcome = (F.when(k == END_DIALOG, F.lit(END_DIALOG))
               .when(k == "ignored", F.lit("ignored"))
               .when(~F.col("well_formed"), F.lit("malformed_xml"))
               .when(k == BROKER_ERROR, F.lit(BROKER_ERROR))
               .when(F.col("device_text").isNotNull() & F.col("device_id").isNull(),
                     F.lit("bad_device_id"))
               .when(F.col("route").isNull(), F.lit("no_payload"))
               .when(F.col("handler_name").isNull(), F.lit("no_handler"))
               .otherwise(F.lit("routed")))
    return out.withColumn("outcome_alone", outcome)


def closing_seqs(judged: DataFrame) -> DataFrame:
    """Per conversation, the lowest ``seq`` whose message closes it, and why.

    ``min`` of a ``(seq, outcome)`` struct: combined map-side, so a hot
    conversation costs one row per task in the shuffle.
    """
    closing = F.when(F.col("outcome_alone").isin(TERMINAL),
                     F.struct(F.col("seq"), F.col("outcome_alone").alias("reason")))
    return (judged.groupBy("conversation_id")
            .agg(F.min(closing).alias("_close"))
            .filter(F.col("_close").isNotNull())
            .select("conversation_id", F.col("_close.seq").alias("close_seq"),
                    F.col("_close.reason").alias("close_reason")))


def apply_closing(judged: DataFrame, closes: DataFrame) -> DataFrame:
    """Add ``close_seq``, ``close_reason`` and the final ``outcome``."""
    out = judged.join(closes, "conversation_id", "left")
    after = F.col("close_seq").isNotNull() & (F.col("seq") > F.col("close_seq"))
    return out.withColumn("outcome", F.when(after, F.lit("after_close"))
                          .otherwise(F.col("outcome_alone")))


def message_outcomes(messages: DataFrame, registry: DataFrame, types: dict | None = None,
                     bodies: Column | None = None,
                     check: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Outcome of every message with conversation closing applied.

    One row per distinct ``seq`` with the queue columns but ``body``, the length
    ``body_chars``, the parsed columns, ``device_id``, ``route``, ``handler_name``, ``target_table``,
    ``outcome_alone``, ``close_seq``, ``close_reason`` and ``outcome``.
    ``bodies`` asks for ``body`` too, on the messages where this condition over
    the columns up to ``outcome_alone`` holds; elsewhere it is NULL.  ``check``
    may change ``outcome_alone`` of the judged messages, whole bodies at hand,
    before conversations are closed.
    """
    judged = judge_alone(messages, registry, types).withColumn("body_chars", F.length("body"))
    judged = judged if check is None else check(judged)
    judged = judged.drop("body") if bodies is None else judged.withColumn("body", F.when(bodies, F.col("body")))
    judged = dedupe_messages(judged)  # replays go last, when few bodies are left to be moved
    # The closing branch and the main branch both need every judged message;
    # write the judgements once to the shared folder so each body is parsed once
    # and the closing branch reads only three columns.
    judged = persist(judged, "judged_messages")
    return apply_closing(judged, closing_seqs(judged))


def conversation_status(outcomes: DataFrame) -> DataFrame:
    """Per conversation: status (open, ended, failed), closing message, counts."""
    return (outcomes.groupBy("conversation_id")
            .agg(F.first("close_seq", ignorenulls=True).alias("close_seq"),
                 F.first("close_reason", ignorenulls=True).alias("close_reason"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("outcome") == "after_close", 1)).alias("after_close"))
            .withColumn("status", F.when(F.col("close_seq").isNull(), F.lit("open"))
                        .when(F.col("close_reason") == END_DIALOG, F.lit("ended"))
                        .otherwise(F.lit("failed")))
            .select("conversation_id", "status", "close_seq", "close_reason", "messages",
                    "after_close"))


# Which bodies :func:`message_outcomes` has to keep for the two functions that return them.
def failed_bodies() -> Column:
    return F.col("outcome_alone").isin(FAILURES)


def routed_bodies(route: str | None = None) -> Column:
    routed = F.col("outcome_alone") == "routed"
    return routed if route is None else routed & (F.col("route") == route)


def _error_text(outcome: Column) -> Column:
    return (F.when(outcome == "malformed_xml",
                   F.lit("message body is missing or is not one well-formed XML document"))
            .when(outcome == "bad_device_id",
                  F.format_string("device id '%s' is not an integer in int range",
                                  F.col("device_text")))
            .when(outcome == "no_payload",
                  F.lit("device document has no payload element under Data"))
            .when(outcome == "no_handler",
                  F.format_string("no enabled handler for route '%s'", F.col("route"))))


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """One row per failed message: module, reason, readable error, whole body."""
    return (outcomes.filter(F.col("outcome").isin(FAILURES))
            .select("conversation_id", "seq", F.lit(LISTENER_MODULE).alias("module"),
                    F.col("outcome").alias("reason"),
                    _error_text(F.col("outcome")).alias("error_message"), "body"))


def log_dead_letters(letters: DataFrame, path: str) -> DataFrame:
    """Append the letters whose ``seq`` the table at ``path`` lacks; returns the whole table.

    Stored letters are never changed or removed, and a repeated run adds nothing.
    One run writes to a table at a time.
    """
    spark = letters.sparkSession
    spark.createDataFrame([], DEAD_LETTER_SCHEMA).write.mode("ignore").parquet(path)
    held = spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path)
    letters.join(held.select("seq"), "seq", "left_anti").select(*held.columns).write.mode("append").parquet(path)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path)


def routed_messages(outcomes: DataFrame) -> DataFrame:
    """Rows handed to handlers: seq, conversation, route, handler, target, device, body."""
    return (outcomes.filter(F.col("outcome") == "routed")
            .select("seq", "conversation_id", "route", "handler_name", "target_table",
                    "device_id", "body"))


def dispatch(outcomes: DataFrame, handlers: dict) -> dict[str, DataFrame]:
    """Give each route's routed rows to its handler; one DataFrame per route.

    ``handlers`` maps a route name to a ``DataFrame -> DataFrame`` transform
    that receives ``seq``, ``conversation_id``, ``enqueued_at``, ``device_id``
    and ``body``.  Only registered handlers run.
    """
    routed = outcomes.filter(F.col("outcome") == "routed")
    return {route: routed.filter(F.col("route") == route)
            .select("seq", "conversation_id", "enqueued_at", "device_id", "body").transform(fn)
            for route, fn in handlers.items()}


def broker_errors(df: DataFrame, types: dict | None = None) -> DataFrame:
    """Code, description and notice of every well-formed broker error.

    ``code`` is the first ``Code`` child of a root ``Error`` as an integer,
    ``description`` its first ``Description`` child; namespaces are ignored.
    One parse per body gives both the well-formedness check and the fields.
    """
    t = {**DEFAULT_TYPES, **(types or {})}
    rec = payload_xml(F.col("body"), root_fields=["Code", "Description"], root=None)
    is_error = F.col("_r.root") == "Error"
    out = (df.filter(F.col("message_type") == t["error"])
           .withColumn("_r", rec)
           .filter(F.col("_r.root").isNotNull())
           .withColumn("code", F.when(is_error, _int_text(F.col("_r.root_Code"))))
           .withColumn("description", F.when(is_error, F.col("_r.root_Description"))))
    notice = F.when(F.col("code").isNotNull() & F.col("description").isNotNull(),
                    F.format_string("Service broker error received. Error %d:%s.",
                                    F.col("code"), F.col("description")))
    return out.withColumn("notice", notice).drop("_r")


def _int_text(c: Column) -> Column:
    """Integer in int range from text with outer white space, else NULL."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t).try_cast("int")


def _long_text(c: Column) -> Column:
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t).try_cast("long")


def shred_messages(df: DataFrame) -> DataFrame:
    """One row per child of a root ``Data`` and of its first ``Params``."""
    return (df.withColumn("_e", F.explode(shred_xml(F.col("body"))))
            .select(*[c for c in df.columns], F.col("_e.parent").alias("parent"),
                    F.col("_e.position").cast("int").alias("position"),
                    F.col("_e.local_name").alias("local_name"), F.col("_e.text").alias("text")))
