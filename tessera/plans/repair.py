"""Put stored sales back into the slices that cover their time.

Only slices whose rows change are written anew.  A repair is checked as a whole before it
is published, and published by one small catalog that says where each slice now lies;
until then, and if anything fails, readers go on with the old slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as M
from tessera.operators.tables import broadcast_if_small, find_slice, range_violations
from tessera.plans.slices import MAX_BROADCAST_SLICES, sales_slices
from tessera.session import work_dir
from tessera.sources.tables import read_table

KEY = ["sale_id", "created_on"]
SLICE = "source_slice"


class RepairError(RuntimeError):
    """The repaired slices would still break their range or key; nothing was published."""


def place_sales(sales: DataFrame, slices: DataFrame) -> DataFrame:
    """Where each stored sale lies and belongs.

    One row per different sale with its columns, ``stored_in`` (its slices, with repeats),
    ``period_name`` (the slice that it belongs to) and ``reason``, set where it goes into
    quarantine: ``null_time``, ``no_slice`` or ``repeated_key``.
    """
    names = broadcast_if_small(slices.select(F.col("period_name").alias(SLICE)), MAX_BROADCAST_SLICES)
    columns = [c for c in sales.columns if c != SLICE]
    # Copies are counted per slice first, so a sale's list has at most one entry for each slice.
    stored = (sales.join(names, SLICE, "left_semi").groupBy(*columns, SLICE).agg(F.count(F.lit(1)).alias("copies"))
              .groupBy(*columns).agg(F.collect_list(F.struct(SLICE, "copies")).alias("stored_in")))
    stored = M.persist(stored, "stored-sales")
    repeated = stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1 AND created_on IS NOT NULL").select(
        *KEY, F.lit(True).alias("_repeated"))
    placed = find_slice(stored, "created_on", slices).drop("period_start", "period_end_excl").join(repeated, KEY, "left")
    reason = F.when(F.col("created_on").isNull(), "null_time").when(F.col("period_name").isNull(), "no_slice").when(
        F.col("_repeated"), "repeated_key")
    return M.persist(placed.withColumn("reason", reason).drop("_repeated"), "placed-sales")


def slice_changes(placed: DataFrame, slices: DataFrame) -> DataFrame:
    """Per slice: sales before and after, moved in and out, quarantined, and spare ``copies``."""
    keeps = F.col("reason").isNull()
    before = placed.select(F.explode("stored_in").alias("_s"), "period_name", "reason").groupBy(F.col(f"_s.{SLICE}").alias("name")).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(keeps & (F.col("period_name") != F.col(f"_s.{SLICE}")), 1)).alias("moved_out"),
        F.count(F.when(~keeps, 1)).alias("quarantined"), F.sum(F.col("_s.copies") - 1).alias("copies"))
    arrived = ~F.exists("stored_in", lambda s: s[SLICE] == F.col("period_name"))
    after = placed.filter(keeps).groupBy(F.col("period_name").alias("name")).agg(
        F.count(F.lit(1)).alias("rows_after"), F.count(F.when(arrived, 1)).alias("moved_in"))
    return (slices.select("period_name", F.col("period_name").alias("name")).join(before, "name", "left").join(after, "name", "left")
            .fillna(0).select("period_name", "rows_before", "moved_in", "moved_out", "quarantined", "rows_after", "copies"))


def repair_slices(sales: DataFrame, slices: DataFrame, out: str) -> DataFrame:
    """Repair the slices of ``sales`` below the new folder ``out`` and return the changes per slice.

    Writes ``slices/`` (the changed ones), ``quarantine/`` (sales with the reason) and, last,
    ``catalog/``: which slices are to be read from here.
    """
    spark = sales.sparkSession
    placed = place_sales(sales, slices)
    changes = M.persist(slice_changes(placed, slices), "slice-changes")
    changed = changes.filter("moved_in + moved_out + quarantined + copies > 0").select("period_name")
    few = broadcast_if_small(changed, MAX_BROADCAST_SLICES)
    placed.filter("reason IS NOT NULL").drop("period_name").write.parquet(f"{out}/quarantine")
    (placed.filter("reason IS NULL").join(few, "period_name", "left_semi").withColumn(SLICE, F.col("period_name"))
     .select(*sales.columns).write.parquet(f"{out}/slices"))

    written = spark.read.schema(sales.schema).parquet(f"{out}/slices")
    bounds = broadcast_if_small(slices.withColumnRenamed("period_name", SLICE), MAX_BROADCAST_SLICES)
    misplaced = range_violations(written.join(bounds, SLICE, "left"), "created_on")
    twice = written.groupBy(SLICE, *KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if not misplaced.isEmpty() or not twice.isEmpty():
        raise RepairError("repaired slices break their range or key")
    changed.coalesce(1).write.parquet(f"{out}/catalog")
    return changes.drop("copies")


def read_repaired(sales: DataFrame, out: str) -> DataFrame:
    """The rows of ``sales`` after the repair below ``out``: changed slices from there, all others as they were."""
    spark = sales.sparkSession
    moved = broadcast_if_small(spark.read.schema("period_name string").parquet(f"{out}/catalog").withColumnRenamed("period_name", SLICE),
                               MAX_BROADCAST_SLICES)
    return sales.join(moved, SLICE, "left_anti").select(*sales.columns).unionByName(
        spark.read.schema(sales.schema).parquet(f"{out}/slices"))


def repair_sales_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move stored sales to the slices that cover their time; report what changed in each slice."""
    return repair_slices(read_table(spark, base_dir, "pos_sales"), sales_slices(spark, base_dir),
                         f"{work_dir(spark, 'repair_sales_slices')}/repair")


REPAIR_SALES_SLICES_SQL = """
WITH v AS (SELECT * FROM view_periods WHERE view_name = 'pos_sales'),
s AS (SELECT DISTINCT * FROM pos_sales WHERE source_slice IN (SELECT period_name FROM v)),
d AS (SELECT DISTINCT * EXCLUDE (source_slice) FROM s),
k AS (SELECT sale_id, created_on, count(*) AS n FROM d GROUP BY ALL),
p AS (SELECT s.*, CASE WHEN k.n = 1 THEN (
        SELECT period_name FROM v WHERE s.created_on >= period_start AND s.created_on < period_end_excl
        ORDER BY period_start DESC, period_name DESC LIMIT 1) END AS home
      FROM s JOIN k ON s.sale_id = k.sale_id AND s.created_on IS NOT DISTINCT FROM k.created_on),
h AS (SELECT home, sale_id, bool_or(source_slice = home) AS was_there FROM p WHERE home IS NOT NULL GROUP BY home, sale_id, created_on)
SELECT period_name, (SELECT count(*) FROM p WHERE source_slice = period_name) AS rows_before,
       (SELECT count(*) FROM h WHERE home = period_name AND NOT was_there) AS moved_in,
       (SELECT count(*) FROM p WHERE source_slice = period_name AND home <> period_name) AS moved_out,
       (SELECT count(*) FROM p WHERE source_slice = period_name AND home IS NULL) AS quarantined,
       (SELECT count(*) FROM h WHERE home = period_name) AS rows_after
FROM v
"""
