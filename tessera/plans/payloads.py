"""Typed payloads of routed device messages, as the route handlers store them.

Each handler is a ``DataFrame -> DataFrame`` transform over the routed rows
of its route (``seq``, ``conversation_id``, ``enqueued_at``, ``device_id``, ``body``).  The
body is parsed once per message; conversions (integers, timestamps,
decimals) are Spark expressions that give NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.xml import payload_xml
from tessera.operators import messages as M
from tessera.plans.queue import outcomes
from tessera.session import work_dir
from tessera.sources.tables import read_table

ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

SALE_FIELDS = ["SaleID", "SessionID", "At", "Payment"]
SALE_LINES = ("Lines", "Line")
LINE_FIELDS = ["Sku", "Qty", "Cents"]


def as_int(c: Column) -> Column:
    """Integer text (outer white space allowed) as an int, NULL otherwise."""
    return F.when(c.rlike(INTEGER), F.trim(c)).try_cast("int")


def as_long(c: Column) -> Column:
    """Integer text (outer white space allowed) as a bigint, NULL otherwise."""
    return F.when(c.rlike(INTEGER), F.trim(c)).try_cast("long")


def as_double(c: Column) -> Column:
    """Plain decimal text as a double, NULL otherwise (no exponents, no NaN)."""
    return F.when(c.rlike(DECIMAL), F.trim(c)).try_cast("double")


def as_timestamp(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` as a timestamp without zone, NULL otherwise."""
    return F.when(c.rlike(ISO_SECONDS), c).try_cast("timestamp_ntz")


# -- handlers ---------------------------------------------------------------

def save_sale(rows: DataFrame) -> DataFrame:
    """Sale header per message: ids, time, payment, line count, amount."""
    p = payload_xml("body", SALE_FIELDS, SALE_LINES, LINE_FIELDS)
    line_ok = F.aggregate(
        F.arrays_zip(F.col("_p.items_Qty").alias("q"), F.col("_p.items_Cents").alias("c")),
        F.lit(True), lambda acc, x: acc & as_int(x["q"]).isNotNull() & as_int(x["c"]).isNotNull())
    total = F.aggregate(
        F.arrays_zip(F.col("_p.items_Qty").alias("q"), F.col("_p.items_Cents").alias("c")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + as_int(x["q"]).cast("long") * as_int(x["c"]).cast("long"))
    return (rows.withColumn("_p", p)
            .select("seq", "device_id",
                    as_long(F.col("_p.SaleID")).alias("sale_id"),
                    as_long(F.col("_p.SessionID")).alias("session_id"),
                    as_timestamp(F.col("_p.At")).alias("sold_at"),
                    F.col("_p.Payment").alias("payment"),
                    F.col("_p.item_count").alias("line_count"),
                    F.when(line_ok, total).alias("amount_cents")))


def save_sale_lines(rows: DataFrame) -> DataFrame:
    """One row per sale line, numbered from 1 in document order."""
    p = payload_xml("body", SALE_FIELDS, SALE_LINES, LINE_FIELDS)
    lines = F.arrays_zip(F.col("_p.items_Sku").alias("sku"), F.col("_p.items_Qty").alias("qty"),
                         F.col("_p.items_Cents").alias("cents"))
    out = (rows.withColumn("_p", p)
           .select("seq", as_long(F.col("_p.SaleID")).alias("sale_id"),
                   F.posexplode(lines).alias("pos", "line")))
    qty, cents = as_int(F.col("line.qty")), as_int(F.col("line.cents"))
    return out.select("seq", (F.col("pos") + 1).cast("int").alias("line_no"), "sale_id",
                      F.col("line.sku").alias("sku"), qty.alias("qty"), cents.alias("cents"),
                      (qty.cast("long") * cents.cast("long")).alias("line_cents"))


def save_heartbeat(rows: DataFrame) -> DataFrame:
    """Heartbeat reading per message: device clock, battery, signal, position."""
    p = payload_xml("body", ["Battery", "Signal", "Lat", "Lon"], params=["Clock"])
    return (rows.withColumn("_p", p)
            .select("seq", "device_id", as_timestamp(F.col("_p.param_Clock")).alias("read_at"),
                    as_int(F.col("_p.Battery")).alias("battery"),
                    as_int(F.col("_p.Signal")).alias("signal"),
                    as_double(F.col("_p.Lat")).alias("lat"),
                    as_double(F.col("_p.Lon")).alias("lon")))


def save_session(rows: DataFrame) -> DataFrame:
    """Session event per message: session id, train, action, station, arrival time."""
    p = payload_xml("body", ["SessionID", "Train", "Action", "Station"])
    return (rows.withColumn("_p", p)
            .select("seq", "device_id", as_long(F.col("_p.SessionID")).alias("session_id"),
                    F.col("_p.Train").alias("train"), F.col("_p.Action").alias("action"),
                    F.col("_p.Station").alias("station"),
                    F.col("enqueued_at").alias("event_at")))


def save_shift(rows: DataFrame) -> DataFrame:
    """Shift event per message: shift number, action, operator, cash total."""
    p = payload_xml("body", ["ShiftNo", "Action", "Operator", "CashCents"])
    return (rows.withColumn("_p", p)
            .select("seq", "device_id", as_int(F.col("_p.ShiftNo")).alias("shift_no"),
                    F.col("_p.Action").alias("action"), F.col("_p.Operator").alias("operator"),
                    as_long(F.col("_p.CashCents")).alias("cash_cents")))


def save_stock_count(rows: DataFrame) -> DataFrame:
    """One row per counted item, numbered from 1 in document order."""
    p = payload_xml("body", [], ("Item",), ["Sku", "Qty"])
    items = F.arrays_zip(F.col("_p.items_Sku").alias("sku"), F.col("_p.items_Qty").alias("qty"))
    return (rows.withColumn("_p", p)
            .select("seq", "device_id", F.posexplode(items).alias("pos", "item"))
            .select("seq", (F.col("pos") + 1).cast("int").alias("item_no"), "device_id",
                    F.col("item.sku").alias("sku"), as_int(F.col("item.qty")).alias("qty")))


def save_refund(rows: DataFrame) -> DataFrame:
    """Refund request per message: sale id, cents, reason text."""
    p = payload_xml("body", ["SaleID", "Cents", "Reason"])
    return (rows.withColumn("_p", p)
            .select("seq", "device_id", as_long(F.col("_p.SaleID")).alias("sale_id"),
                    as_long(F.col("_p.Cents")).alias("cents"), F.col("_p.Reason").alias("reason")))


# Handlers by route name, as registered in the handler registry.
HANDLERS = {
    "Sale": save_sale,
    "Heartbeat": save_heartbeat,
    "Session": save_session,
    "Shift": save_shift,
    "StockCount": save_stock_count,
    "Refund": save_refund,
}

# The field without which a handler's row is of no use; such rows are kept apart.
REQUIRED_FIELDS = {
    "Sale": "sale_id",
    "Heartbeat": "read_at",
    "Session": "session_id",
    "Shift": "shift_no",
    "StockCount": "qty",
    "Refund": "sale_id",
}


def routed_messages_of(spark: SparkSession, base_dir: str, route: str) -> DataFrame:
    """Routed messages of one route, with every column of the outcomes."""
    return (outcomes(spark, base_dir, M.routed_bodies(route))
            .filter((F.col("outcome") == "routed") & (F.col("route") == route)))


# -- jobs -------------------------------------------------------------------

def target_tables(registry: DataFrame) -> dict[str, str]:
    """The target table of each enabled route; the registry is a small configuration table."""
    return {r["route"]: r["target_table"] for r in M.enabled_handlers(registry).collect()}


def handler_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the handler of every enabled route and count what it stored.

    Each handler's typed rows go to its route's target table.  Rows without the
    handler's required field are stored apart, under ``accepted=false``.
    """
    out = work_dir(spark, "handler_tables")
    targets = target_tables(read_table(spark, base_dir, "handler_registry"))
    judged = outcomes(spark, base_dir, M.routed_bodies())
    counts = spark.createDataFrame([], "route_name string, target_table string, accepted boolean, rows long")
    for route, rows in M.dispatch(judged, {r: f for r, f in HANDLERS.items() if r in targets}).items():
        path = f"{out}/{targets[route]}"
        rows = rows.withColumn("accepted", F.col(REQUIRED_FIELDS[route]).isNotNull())
        rows.write.mode("append").partitionBy("accepted").parquet(path)
        counts = counts.unionByName(
            spark.read.schema(rows.schema).parquet(path).groupBy("accepted").agg(F.count(F.lit(1)).alias("rows"))
            .withColumns({"route_name": F.lit(route), "target_table": F.lit(targets[route])}))
    return counts


def sale_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sale headers of routed Sale messages, written to the Sale target table."""
    # Without an enabled Sale handler no message is routed, and the table stays empty.
    name = target_tables(read_table(spark, base_dir, "handler_registry")).get("Sale", "sale")
    out = f"{work_dir(spark, 'sale_payloads')}/{name}"
    save_sale(routed_messages_of(spark, base_dir, "Sale")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sale_payload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of each routed Sale message."""
    return save_sale_lines(routed_messages_of(spark, base_dir, "Sale"))


def heartbeat_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battery, signal and position readings of routed Heartbeat messages."""
    return save_heartbeat(routed_messages_of(spark, base_dir, "Heartbeat"))


def session_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session start and end events of routed Session messages."""
    return save_session(routed_messages_of(spark, base_dir, "Session"))


def shift_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift open and close events with cash totals of routed Shift messages."""
    return save_shift(routed_messages_of(spark, base_dir, "Shift"))


def stock_count_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per counted item of routed StockCount messages."""
    return save_stock_count(routed_messages_of(spark, base_dir, "StockCount"))


def refunds_from_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refund requests recovered from messages whose route had no enabled handler."""
    refunds = (F.col("outcome_alone") == "no_handler") & (F.col("route") == "Refund")
    dead = outcomes(spark, base_dir, refunds).filter(refunds & (F.col("outcome") == "no_handler"))
    return save_refund(dead).select("seq", "device_id", "sale_id", "cents", "reason")


def latest_table_sales(sales: DataFrame) -> DataFrame:
    """Per ``sale_id`` the exported row with the latest ``created_on`` (NULL last), then export.

    Rows that tie are ranked by amount, the largest first, then by their other columns.
    """
    cols = sales.columns
    first = ["created_on", "exported_at", "amount_cents"]
    rank = F.struct(F.col("created_on").isNotNull().alias("has_time"), *first, *[c for c in cols if c not in first])
    return (sales.dropDuplicates().groupBy("sale_id")
            .agg(F.max_by(F.struct(*cols), rank).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def latest_message_sales(headers: DataFrame) -> DataFrame:
    """Per ``sale_id`` the sale header of the message with the highest ``seq``."""
    cols = headers.columns
    return (headers.filter(F.col("sale_id").isNotNull()).groupBy("sale_id")
            .agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def sales_message_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales reported by message against the exported sales table, per sale id."""
    msg = latest_message_sales(save_sale(routed_messages_of(spark, base_dir, "Sale"))).select(
        "sale_id", F.col("amount_cents").alias("message_amount_cents"), F.lit(True).alias("_m"))
    tbl = latest_table_sales(read_table(spark, base_dir, "pos_sales")).select(
        "sale_id", F.col("amount_cents").alias("table_amount_cents"), F.lit(True).alias("_t"))
    m, t = F.col("message_amount_cents"), F.col("table_amount_cents")
    status = (F.when(F.col("_t").isNull(), F.lit("message_only"))
              .when(F.col("_m").isNull(), F.lit("table_only"))
              .when(m.isNotNull() & t.isNotNull() & (m == t), F.lit("same_amount"))
              .otherwise(F.lit("different_amount")))
    return (msg.join(tbl, "sale_id", "full")
            .select("sale_id", "message_amount_cents", "table_amount_cents", status.alias("status")))


MERGED_SALE_COLUMNS = ["sale_id", "device_id", "session_id", "created_on", "amount_cents",
                       "payment_method", "line_count"]


def message_sales(headers: DataFrame) -> DataFrame:
    """Sale headers in the shape of the sales table."""
    return headers.select("seq", "sale_id", F.col("device_id").cast("long").alias("device_id"),
                          "session_id", F.col("sold_at").alias("created_on"), "amount_cents",
                          F.col("payment").alias("payment_method"), "line_count")


def merge_sales(table_rows: DataFrame, message_rows: DataFrame) -> DataFrame:
    """One row per sale id: the newest message wins over older ones and over the table."""
    msg = (latest_message_sales(message_rows).select(*MERGED_SALE_COLUMNS)
           .withColumn("source", F.lit("message")))
    tbl = (latest_table_sales(table_rows).select(*MERGED_SALE_COLUMNS)
           .withColumn("source", F.lit("table")))
    return tbl.join(msg.select("sale_id"), "sale_id", "left_anti").unionByName(msg)


def upsert_sales_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge sales sent by devices into the sales table by sale id; newest message wins.

    The merged table is written as a whole to a new folder, so a rerun on the
    same input writes the same rows.
    """
    out = f"{work_dir(spark, 'upsert_sales_from_messages')}/pos_sales"
    headers = message_sales(save_sale(routed_messages_of(spark, base_dir, "Sale")))
    merged = merge_sales(read_table(spark, base_dir, "pos_sales"), headers)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
