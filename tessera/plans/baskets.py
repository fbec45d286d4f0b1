"""Products that are sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.xml import payload_xml
from tessera.operators import messages as M
from tessera.plans.payloads import LINE_FIELDS, SALE_LINES, as_long, routed_messages_of


def sale_skus(sales: DataFrame) -> DataFrame:
    """The different SKUs of each sale, in order, by the last message of its ``sale_id``.

    ``sales`` are routed Sale messages.  Sales without a SKU are left out.
    """
    p = payload_xml("body", ["SaleID"], SALE_LINES, LINE_FIELDS)
    skus = F.array_sort(F.array_distinct(F.filter("_p.items_Sku", lambda s: s != "")))
    return (sales.withColumn("_p", p).select(as_long(F.col("_p.SaleID")).alias("sale_id"), "seq", skus.alias("skus"))
            .filter("sale_id IS NOT NULL").groupBy("sale_id").agg(F.max_by("skus", "seq").alias("skus")).filter("size(skus) > 0"))


def sold_together(sales: DataFrame) -> DataFrame:
    """Each pair of SKUs that a sale holds, with how many sales hold both or either, and the lift.

    ``sales`` have ``skus``, ordered and without repeats.  Equal baskets are counted
    before their pairs are made, so a frequent basket costs no more than a rare one.
    """
    baskets = M.persist(sales.groupBy("skus").agg(F.count(F.lit(1)).alias("n")), "baskets")
    n = baskets.agg(F.sum("n")).first()[0] or 0
    single = baskets.select(F.explode("skus").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("sales"))
    pairs = (baskets.select("skus", "n", F.posexplode("skus").alias("pos", "sku_a"))
             .select("sku_a", F.explode(F.expr("slice(skus, pos + 2, size(skus))")).alias("sku_b"), "n")
             .groupBy("sku_a", "sku_b").agg(F.sum("n").alias("sales_both")))
    return (pairs.join(single.toDF("sku_a", "sales_a"), "sku_a").join(single.toDF("sku_b", "sales_b"), "sku_b")
            .select("sku_a", "sku_b", "sales_both", "sales_a", "sales_b",
                    (F.col("sales_both").cast("double") * n / (F.col("sales_a").cast("double") * F.col("sales_b"))).alias("lift")))


def skus_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same sale, compared with what chance would give."""
    return sold_together(sale_skus(routed_messages_of(spark, base_dir, "Sale")))
