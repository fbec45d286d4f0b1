"""Stock counts compared with the previous count less what was sold since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.xml import payload_xml
from tessera.operators import messages as M
from tessera.plans.payloads import LINE_FIELDS, SALE_LINES, as_int, as_long, save_stock_count
from tessera.plans.queue import outcomes

BLOCK = 100_000  # seq values to a block; seq is unique, so no block has more messages


def sold_items(sales: DataFrame) -> DataFrame:
    """Items sold (seq, device_id, sku, qty) by the last message of each sale."""
    p = payload_xml("body", ["SaleID"], SALE_LINES, LINE_FIELDS)
    lines = F.arrays_zip(F.col("_p.items_Sku").alias("sku"), F.col("_p.items_Qty").alias("qty"))
    last = F.max_by(F.struct("seq", "device_id", lines.alias("lines")), "seq")
    return (sales.withColumn("_p", p).withColumn("sale_id", as_long(F.col("_p.SaleID"))).filter("sale_id IS NOT NULL")
            .groupBy("sale_id").agg(last.alias("_s"))
            .select("_s.seq", "_s.device_id", F.explode("_s.lines").alias("line"))
            .select("seq", "device_id", "line.sku", as_int(F.col("line.qty")).alias("qty")))


def count_drift(counts: DataFrame, sold: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each count of an item with the count before it and the units sold in between.

    Both tables have seq, device_id, sku and qty; rows with a NULL are left out.
    Running totals are taken within blocks of ``seq`` first and then over the
    blocks' totals, so a busy device is spread over its blocks.
    """
    events = counts.withColumn("counted", F.col("qty").cast("long")).withColumn("out", F.lit(0).cast("long")).unionByName(
        sold.withColumn("counted", F.lit(None).cast("long")).withColumn("out", F.col("qty").cast("long")))
    key = ["device_id", "sku"]
    events = (events.dropna(subset=[*key, "qty"]).groupBy(*key, "seq").agg(F.sum("counted").alias("counted"), F.sum("out").alias("out"))
              .withColumn("block", F.floor(F.col("seq") / block)))
    inside = Window.partitionBy(*key, "block").orderBy("seq")
    events = events.withColumn("run", F.sum("out").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    count = F.when(F.col("counted").isNotNull(), F.struct("seq", "counted", "run"))
    events = events.withColumn("_near", F.last(count, True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))

    before = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*key, "block").agg(F.sum("out").alias("_out"), F.max(count).alias("_last"))
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_out").over(before), F.lit(0)))
    far = F.when(F.col("_last").isNotNull(), F.struct(
        F.col("_last.seq"), F.col("_last.counted"), (F.col("_last.run") + F.col("_start")).alias("run")))
    blocks = blocks.withColumn("_far", F.last(far, True).over(before)).select(*key, "block", "_start", "_far")

    near = F.when(F.col("_near").isNotNull(), F.struct(
        F.col("_near.seq"), F.col("_near.counted"), (F.col("_near.run") + F.col("_start")).alias("run")))
    return (events.filter("counted IS NOT NULL").join(blocks, [*key, "block"]).withColumn("_p", F.coalesce(near, "_far"))
            .withColumn("sold", F.col("run") + F.col("_start") - F.col("_p.run"))
            .select("seq", "sku", "device_id", "counted", F.col("_p.seq").alias("previous_seq"),
                    F.col("_p.counted").alias("previous_counted"), "sold",
                    (F.col("counted") - F.col("_p.counted") + F.col("sold")).alias("drift")))


def stock_count_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing (negative) or added stock at every count that devices reported."""
    routed = outcomes(spark, base_dir, M.routed_bodies()).filter("outcome = 'routed'")
    counts = save_stock_count(routed.filter("route = 'StockCount'")).drop("item_no")
    return count_drift(counts, sold_items(routed.filter("route = 'Sale'")))
