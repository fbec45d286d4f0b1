"""The sales table through its whole life, on one stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lasting import LastingTable
from tessera.operators.tables import SplitError
from tessera.plans.control import AS_OF, DAY_CNT, EXTEND_MONTHS
from tessera.plans.splits import SALES_REQUEST_ID
from tessera.session import work_dir
from tessera.sources.tables import SPLITTABLE, read_table


def sales_table_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the sales known at the time of the request, extend the table, append later sales, and reopen it.

    One row per period with the rows of the split, those appended since, and the revenue.
    """
    request = read_table(spark, base_dir, "split_requests").filter(F.col("request_id") == SALES_REQUEST_ID).first()
    sales = read_table(spark, base_dir, "pos_sales")
    path = f"{work_dir(spark, 'sales_table_lifecycle')}/pos_sales"
    early = F.col("exported_at") < F.lit(request["requested_at"]).cast("timestamp_ntz")
    try:
        table = LastingTable.split(sales.filter(early), request["table_name"], request["column_name"],
                                   SPLITTABLE["pos_sales"]["key_cols"], request["months"], request["start_at"],
                                   request["end_at"], path)
    except SplitError:
        return spark.createDataFrame([], "period_name string, period_start date, period_end_excl date, "
                                         "split_rows long, appended_rows long, revenue_cents long")
    table.extend(spark, AS_OF, DAY_CNT, EXTEND_MONTHS).append(sales.filter(~early))

    table = LastingTable.open(spark, path)
    first = F.col("batch") == table.batches[0]
    totals = table.read(spark).groupBy("period_start").agg(
        F.count(F.when(first, 1)).alias("split_rows"), F.count(F.when(~first, 1)).alias("appended_rows"),
        F.sum("amount_cents").alias("revenue_cents"))
    return table.period_list(spark).join(totals, "period_start", "left").fillna(0).select(
        "period_name", "period_start", "period_end_excl", "split_rows", "appended_rows", "revenue_cents")


SALES_TABLE_LIFECYCLE_SQL = """
WITH r AS (SELECT * FROM split_requests WHERE request_id = 7001),
p AS (
  SELECT CAST(date_trunc('month', start_at) + to_months(g.k * months) AS DATE) AS s,
         CAST(date_trunc('month', start_at) + to_months((g.k + 1) * months) AS DATE) AS e
  FROM r, LATERAL generate_series(0, 2000) AS g(k)
  WHERE date_trunc('month', start_at) + to_months(g.k * months) < end_at),
q AS (SELECT * FROM p UNION ALL SELECT max(e), CAST(max(e) + INTERVAL 6 MONTH AS DATE) FROM p),
d AS (SELECT DISTINCT s.*, exported_at < requested_at AS early FROM pos_sales s, r),
old AS (SELECT d.*, p.s FROM d JOIN p ON created_on >= s AND created_on < e WHERE early),
bad AS (SELECT 1 FROM old GROUP BY sale_id, created_on HAVING count(*) > 1),
new AS (
  SELECT d.*, q.s FROM d JOIN q ON created_on >= s AND created_on < e
  WHERE NOT early AND NOT EXISTS (SELECT 1 FROM old o WHERE o.sale_id = d.sale_id AND o.created_on = d.created_on)
    AND (SELECT count(*) FROM d x WHERE NOT x.early AND x.sale_id = d.sale_id AND x.created_on = d.created_on) = 1)
SELECT 'pos_sales_' || CAST(year(s) AS VARCHAR) || '_' || lpad(CAST(month(s) AS VARCHAR), 2, '0')
         || '_' || lpad(CAST(month(e - 1) AS VARCHAR), 2, '0') AS period_name,
       s AS period_start, e AS period_end_excl,
       (SELECT count(*) FROM old WHERE old.s = q.s) AS split_rows,
       (SELECT count(*) FROM new WHERE new.s = q.s) AS appended_rows,
       CAST(coalesce((SELECT sum(amount_cents) FROM old WHERE old.s = q.s), 0)
            + coalesce((SELECT sum(amount_cents) FROM new WHERE new.s = q.s), 0) AS BIGINT) AS revenue_cents
FROM q WHERE NOT EXISTS (SELECT * FROM bad)
"""
