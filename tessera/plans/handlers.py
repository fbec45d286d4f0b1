"""Run the handlers of device messages; a handler's failure closes the conversation.

A handler stores a message's rows under the key of its target table.  A message
whose key would hold a NULL can't be stored: its handler fails.  Failures have to
be known before conversations are closed, so every routed message is checked while
it is judged.  Then each handler gets only the messages that count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.xml import payload_xml
from tessera.operators import messages as M
from tessera.plans.payloads import HANDLERS, as_int, as_long, as_timestamp, target_tables
from tessera.plans.queue import queue
from tessera.session import work_dir
from tessera.sources.tables import read_table


def key_errors() -> dict[str, Column]:
    """Per route, why a message has no key in the target table; NULL if it has one.

    Reads ``device_id`` and the payload fields in ``_p``.
    """
    def field(name: str) -> Column:
        return F.regexp_replace(F.col(f"_p.{name}"), r"^\s+|\s+$", "")

    def lacking(value: Column, name: str, kind: str) -> Column:
        return F.when(value.isNull(), F.lit(f"{name} is missing or not {kind}"))

    device = lacking(F.col("device_id"), "device id", "an integer")
    return {
        "Sale": F.coalesce(lacking(as_long(field("SaleID")), "SaleID", "a bigint"),
                           lacking(as_timestamp(field("At")), "At", "a time as YYYY-MM-DDTHH:MM:SS")),
        "Session": lacking(as_long(field("SessionID")), "SessionID", "a bigint"),
        "Shift": lacking(as_int(field("ShiftNo")), "ShiftNo", "an int"),
        "Heartbeat": device,
        "StockCount": device,
    }


def check_keys(judged: DataFrame) -> DataFrame:
    """Turn routed messages that their handler can't store into ``handler_failed``.

    ``handler_error`` says why.  Routes without a key never fail.
    """
    routed = F.col("outcome_alone") == "routed"
    error = F.lit(None).cast("string")
    for route, problem in key_errors().items():
        error = F.when(F.col("route") == route, problem).otherwise(error)
    return (judged.withColumn("_p", payload_xml(F.when(routed, F.col("body")), ["SaleID", "At", "SessionID", "ShiftNo"]))
            .withColumn("handler_error", F.when(routed, error)).drop("_p")
            .withColumn("outcome_alone", F.when(F.col("handler_error").isNotNull(), M.HANDLER_FAILED)
                        .otherwise(F.col("outcome_alone"))))


def run_handlers(messages: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Judge all messages, run one handler for each enabled route, and log the failures.

    Writes below ``out``: the typed rows of each handler in its target table under
    ``tables/``, ``log/`` with one row per failed message (module, reason, error
    message and whole body), and ``conversations/``.  Returns the outcomes.
    """
    spark = messages.sparkSession
    outcomes = M.message_outcomes(messages, registry, bodies=M.routed_bodies() | M.failed_bodies() | (
        F.col("outcome_alone") == M.HANDLER_FAILED), check=check_keys)
    targets = target_tables(registry)
    tables = M.dispatch(outcomes, {route: save for route, save in HANDLERS.items() if route in targets})
    failed = outcomes.filter(F.col("outcome") == M.HANDLER_FAILED).select(
        "conversation_id", "seq", F.col("handler_name").alias("module"), F.col("outcome").alias("reason"),
        F.col("handler_error").alias("error_message"), "body")
    writes = [(rows, f"tables/{targets[route]}/route={route}") for route, rows in tables.items()]
    writes += [(M.dead_letters(outcomes).unionByName(failed), "log"), (M.conversation_status(outcomes), "conversations")]
    with ThreadPoolExecutor(len(writes)) as pool:  # independent jobs
        list(pool.map(lambda w: w[0].write.parquet(f"{out}/{w[1]}"), writes))
    return outcomes


def run_route_handlers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message given to a handler, and whether it was stored or failed."""
    outcomes = run_handlers(queue(spark, base_dir), read_table(spark, base_dir, "handler_registry"),
                            f"{work_dir(spark, 'run_route_handlers')}/handlers")
    return outcomes.filter(F.col("outcome").isin("routed", M.HANDLER_FAILED)).select(
        "seq", "conversation_id", "route", "handler_name", "target_table", "device_id",
        F.when(F.col("outcome") == "routed", "stored").otherwise(M.HANDLER_FAILED).alias("status"))
