"""Batch runs of the ingest over a whole stored queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import periods as P
from tessera.operators import messages as M
from tessera.operators.rolling import extension_steps
from tessera.operators.tables import find_slice
from tessera.plans.payloads import MERGED_SALE_COLUMNS, latest_message_sales, latest_table_sales, message_sales, \
    routed_messages_of, save_sale
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.streaming.sinks import read_batches, write_batch

ROUTE_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("handler_name", T.StringType()),
    T.StructField("device_id", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("target_table", T.StringType()),
])


def backfill_ingest(spark: SparkSession, queue: DataFrame, registry: DataFrame, out: str) -> str:
    """Run the ingest once over ``queue`` and replace its output tables as a whole.

    Writes ``routes/target_table=<name>/``, ``dead_letters/``, ``discarded/`` (what
    came after its conversation had closed) and ``conversations/`` below ``out``.
    Running it twice leaves the same tables.
    """
    # Stored once: else each table below would move all bodies to their conversations' closes again.
    o = M.persist(M.message_outcomes(queue, registry, bodies=M.routed_bodies() | M.failed_bodies()).select(
        "seq", "conversation_id", "route", "handler_name", "target_table", "device_id", "device_text", "outcome",
        "close_seq", "close_reason", "body"), "outcomes")
    (M.routed_messages(o).write.mode("overwrite").partitionBy("target_table")
     .parquet(f"{out}/routes"))
    M.dead_letters(o).write.mode("overwrite").parquet(f"{out}/dead_letters")
    (o.filter("outcome = 'after_close'").select("conversation_id", "seq", F.col("outcome").alias("reason"), "body")
     .write.mode("overwrite").parquet(f"{out}/discarded"))
    M.conversation_status(o).write.mode("overwrite").parquet(f"{out}/conversations")
    return out


def backfill_messages_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route tables of one batch run of the ingest over the whole queue."""
    out = backfill_ingest(spark, read_table(spark, base_dir, "queue_messages"),
                          read_table(spark, base_dir, "handler_registry"),
                          work_dir(spark, "backfill_messages_batch"))
    return (spark.read.schema(ROUTE_ROWS).parquet(f"{out}/routes")
            .select("seq", "conversation_id", "route", "handler_name", "target_table",
                    "device_id", "body"))


REPLAY_RESULT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("old_reason", T.StringType()),
    T.StructField("new_outcome", T.StringType()),
    T.StructField("succeeded", T.BooleanType()),
])


def enable_handlers(registry: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """The registry with the given routes (all disabled ones when None) enabled."""
    target = F.lit(True) if routes is None else F.col("route_name").isin(routes)
    return registry.withColumn("enabled", F.col("enabled") | target)


def replay_dead_letters(spark: SparkSession, queue: DataFrame, new_registry: DataFrame,
                        ingested: str, out: str) -> DataFrame:
    """Replay what an ingest left out, under ``new_registry``.

    ``ingested`` is the folder of :func:`backfill_ingest`.  Enabling a handler can
    reopen a conversation that a failure had closed, so its discarded messages are
    replayed with the dead letters.  Both tables are read as one stream; each
    micro-batch is judged with the whole queue as context and written under its own
    partition: all results to ``out/replayed``, messages that succeed to their
    route's table below ``out/routes``, discarded messages that now fail to
    ``out/dead_letters``.  Discarded messages of conversations that stay closed are
    no result.  ``out/conversations`` holds the new state of every conversation.
    """
    outcomes = M.message_outcomes(queue, new_registry)
    judged = outcomes.select("seq", "outcome", "route", "handler_name", "target_table", "device_id", "device_text")

    def replay(batch: DataFrame, batch_id: int) -> None:
        res = (batch.withColumnRenamed("reason", "old_reason").join(judged, "seq", "left")
               .filter("old_reason <> 'after_close' OR outcome <> 'after_close'")
               .withColumn("new_outcome", F.col("outcome")).withColumn("succeeded", F.col("outcome") == "routed"))
        res = M.persist(res, "replayed")  # three tables are written from it
        write_batch(res.filter("succeeded").select(*ROUTE_ROWS.fieldNames()), f"{out}/routes", batch_id,
                    "target_table")
        write_batch(M.dead_letters(res.filter("old_reason = 'after_close'")), f"{out}/dead_letters", batch_id)
        write_batch(res.select(*REPLAY_RESULT.fieldNames()), f"{out}/replayed", batch_id)

    columns = ["conversation_id", "seq", "reason", "body"]
    left_out = [spark.readStream.schema(M.DEAD_LETTER_SCHEMA).parquet(f"{ingested}/{table}").select(*columns)
                for table in ("dead_letters", "discarded")]
    q = (left_out[0].union(left_out[1]).writeStream.foreachBatch(replay)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    M.conversation_status(outcomes).write.mode("overwrite").parquet(f"{out}/conversations")
    return read_batches(spark, f"{out}/replayed", REPLAY_RESULT).drop("batch_id")


def stream_dead_letter_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enable the disabled handlers and replay the dead letters they would have taken.

    The messages of conversations that this reopens follow, with ``old_reason`` after_close.
    """
    queue = read_table(spark, base_dir, "queue_messages")
    registry = read_table(spark, base_dir, "handler_registry")
    out = backfill_ingest(spark, queue, registry, work_dir(spark, "stream_dead_letter_replay"))
    disabled = [r["route_name"] for r in registry.filter(~F.col("enabled")).collect()]
    replayed = replay_dead_letters(spark, queue, enable_handlers(registry, disabled), out, f"{out}/replay")
    return replayed.filter((F.col("old_reason") == "after_close")
                           | ((F.col("old_reason") == "no_handler") & F.col("route").isin(disabled)))


def load_sales(stored: DataFrame, reported: DataFrame, control: DataFrame, periods: DataFrame,
               out: str) -> DataFrame:
    """Merge reported sales into a period-partitioned view of one row per ``sale_id``.

    ``reported`` holds the newest report per sale and its ``enqueued_at``.  A
    report replaces the stored row of its sale.  A time over a day after the
    report's arrival comes from a wrong clock: it is refused as
    ``implausible_time`` and adds no period.  The view is extended by six-month
    periods until it covers the other reports.  Writes the merged view, the new
    period list and the refused rows below ``out``.  Returns each report with
    ``status`` (appended, replaced, no_period, implausible_time) and ``period_name``.
    """
    spark = stored.sparkSession
    wrong = F.col("created_on") > F.col("enqueued_at") + F.make_dt_interval(days=F.lit(1))
    reported = reported.withColumn("_wrong", F.coalesce(wrong, F.lit(False))).checkpoint()
    newest = reported.filter("NOT _wrong").agg(F.max("created_on")).first()[0]
    if newest is not None:
        periods = periods.unionByName(extension_steps(control, newest.date(), day_cnt=1).select(*periods.columns))
    periods.write.parquet(f"{out}/view_periods")
    periods = spark.read.parquet(f"{out}/view_periods")

    held = stored.select("sale_id").distinct().withColumn("_held", F.lit(True))
    accepted = F.col("status").isin("appended", "replaced")
    judged = (find_slice(reported, "created_on", periods).join(held, "sale_id", "left")
              .withColumn("status", F.when(F.col("_wrong"), "implausible_time")
                          .when(F.col("period_name").isNull(), "no_period")
                          .when(F.col("_held"), "replaced").otherwise("appended"))
              .withColumn("period_name", F.when(accepted, F.col("period_name")))
              .drop("_wrong", "_held").checkpoint())
    columns = [*MERGED_SALE_COLUMNS, "period_start"]
    new = judged.filter(accepted).select(*columns)
    kept = find_slice(latest_table_sales(stored).join(new, "sale_id", "left_anti"), "created_on", periods)
    (kept.select(*columns).unionByName(new).hint("rebalance", F.col("period_start"))
     .write.partitionBy("period_start").parquet(f"{out}/pos_sales"))
    judged.filter(~accepted).select(*MERGED_SALE_COLUMNS, "status").write.parquet(f"{out}/rejects")
    return judged


def ingest_sales_into_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the sales that devices report into the period-partitioned sales view.

    One row per reported sale with its status and slice; see :func:`load_sales`.
    The control row of the view moves to the last covered day.
    """
    out = work_dir(spark, "ingest_sales_into_periods")
    messages = routed_messages_of(spark, base_dir, "Sale")
    reported = latest_message_sales(message_sales(save_sale(messages))
                                    .join(messages.select("seq", "enqueued_at"), "seq"))
    control = read_table(spark, base_dir, "view_control")
    in_view = F.col("view_name") == "pos_sales"
    judged = load_sales(read_table(spark, base_dir, "pos_sales").filter(F.col("source_slice").isNotNull()),
                        reported, control.filter(in_view),
                        read_table(spark, base_dir, "view_periods").filter(in_view)
                        .select("view_name", "period_name", "period_start", "period_end_excl"), out)
    last = spark.read.parquet(f"{out}/view_periods").agg(F.max("period_end_excl")).first()[0]
    (control.withColumn("last_date", F.when(in_view, P.date_start(F.date_sub(F.lit(last), 1)))
                        .otherwise(F.col("last_date")))
     .write.parquet(f"{out}/view_control"))
    return judged.select("sale_id", "created_on", "amount_cents", "status", "period_name")
