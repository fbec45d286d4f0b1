"""Period-partitioned tables: split, check, read back, reconcile, append.

A split table lives in one folder:

* ``data/period_start=YYYY-MM-DD/`` -- the rows, one Parquet partition per
  period (the slice),
* ``periods/`` -- the published period list, the only thing that defines
  which slices the view shows (empty periods have no data folder),
* ``control/`` -- the control row: view name, interval, last covered day.

Writes publish the period list last, so a failed job leaves no visible view.
There is no multi-table transaction: one writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import periods as P
from tessera.operators.periods import period_calendar, route_to_periods

PERIODS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("period_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end_excl", T.DateType()),
    T.StructField("row_count", T.LongType()),
])

CONTROL_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("partition_interval", T.IntegerType()),
    T.StructField("last_date", T.TimestampNTZType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("module", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

# Largest day map (one row per calendar day covered by some slice) that is
# broadcast to executors: more than a thousand years of slices.
MAX_BROADCAST_PERIOD_DAYS = 400_000


class SplitError(RuntimeError):
    """A split or extension refused before anything was published."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


@dataclass
class PeriodTable:
    """Handle on a period-partitioned table."""

    path: str
    name: str
    ts: str
    key_cols: list[str]
    schema: T.StructType = field(default=None)

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def periods_path(self) -> str:
        return f"{self.path}/periods"

    @property
    def control_path(self) -> str:
        return f"{self.path}/control"

    def periods(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PERIODS_SCHEMA).parquet(self.periods_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of all published slices, with their ``period_start``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("period_start", T.DateType())])
        return (spark.read.schema(full).option("basePath", self.data_path)
                .parquet(self.data_path))


def key_violations(df: DataFrame, key_cols: list[str], ts: str) -> DataFrame:
    """Groups of the slice key ``(key_cols, ts)`` that break it.

    One row per key group with more than one *different* row, or with a NULL
    key part.  ``row_count`` counts rows (whole-row repeats included) and
    ``distinct_rows`` different rows.  One shuffle on the key; the count of
    different rows is exact (a set of whole-row hashes would not be).
    """
    keys = list(key_cols) + [ts]
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = (df.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(row).alias("distinct_rows")))
    null_key = F.lit(False)
    for c in keys:
        null_key = null_key | F.col(c).isNull()
    return grouped.filter((F.col("row_count") > 1) | null_key)


def _conflicting_keys(df: DataFrame, key_cols: list[str], ts: str) -> DataFrame:
    """Key groups holding two different rows or a NULL key part.

    Whole-row copies go first, in a hash aggregation; then only the keys are counted.
    """
    keys = list(key_cols) + [ts]
    grouped = df.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_different"))
    null_key = F.lit(False)
    for c in keys:
        null_key = null_key | F.col(c).isNull()
    return grouped.filter((F.col("_different") > 1) | null_key)


def range_violations(df: DataFrame, ts: str, start_col: str = "period_start",
                     end_col: str = "period_end_excl") -> DataFrame:
    """Rows whose ``ts`` is NULL or outside their slice's ``[start, end_excl)``."""
    t = F.col(ts)
    outside = t.isNull() | (t < P.date_start(start_col)) | (t >= P.date_start(end_col))
    return df.filter(outside)


def union_periods(slices: list[DataFrame], columns: list[str]) -> DataFrame:
    """One relation over many slices with a fixed column list, duplicates kept.

    Columns are matched by name; a slice missing a column raises.
    """
    if not slices:
        raise ValueError("no slices to union")
    out = None
    for s in slices:
        missing = [c for c in columns if c not in s.columns]
        if missing:
            raise ValueError(f"slice lacks columns {missing}")
        part = s.select(*columns)
        out = part if out is None else out.unionByName(part)
    return out


def log_event(spark: SparkSession, log_path: str | None, module: str, table: str,
         reason: str, message: str) -> None:
    """Append one ``(module, table, reason, message, time)`` row to the log at ``log_path``."""
    if not log_path:
        return
    row = [(module, table, reason, message, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, LOG_SCHEMA).write.mode("append").parquet(log_path)


def split_table(df: DataFrame, name: str, ts: str, key_cols: list[str], months: int,
                start, end, path: str, log_path: str | None = None,
                distinct_rows: bool = True, view_interval: int | None = None,
                check_key: bool = True) -> PeriodTable:
    """Split ``df`` into ``months``-long slices from ``start``'s month to ``end``.

    Steps: (1) tag every row with its split period; (2) validate the slice
    key ``(key_cols, ts)`` over covered rows; (3) write covered rows, one
    Parquet partition per period; (4) publish the period list (empty periods
    included) with row counts, then the control row.  On a refused split
    nothing is written, the reason is logged and :class:`SplitError` raised.
    The source is never modified; rows outside every period stay only there.
    ``check_key=False`` skips step (2), for slices that are only read back
    (key problems are then reported separately by :func:`key_violations`).
    """
    spark = df.sparkSession
    if months is None or months < 1:
        log_event(spark, log_path, "split_table", name, "bad_months", f"months={months}")
        raise SplitError("bad_months", f"months must be at least 1, got {months}")
    if start is None or end is None:
        log_event(spark, log_path, "split_table", name, "null_bound", "start or end is NULL")
        raise SplitError("null_bound", "start and end are required")
    req = spark.createDataFrame(
        [(name, months, start, end)],
        "table_name string, months int, start_at timestamp_ntz, end_at timestamp_ntz")
    calendar = period_calendar(req).select("table_name", "period_name", "period_start",
                                           "period_end_excl")
    first, end_excl = calendar.agg(F.min("period_start"), F.max("period_end_excl")).first()
    if first is None:
        log_event(spark, log_path, "split_table", name, "empty_calendar", f"{start} .. {end}")
        raise SplitError("empty_calendar", f"no period between {start} and {end}")

    source_cols = df.columns
    in_range = ((F.col(ts) >= F.lit(first).cast("timestamp_ntz"))  # on the raw column, so the scan can skip
                & (F.col(ts) < F.lit(end_excl).cast("timestamp_ntz")))
    tagged = route_to_periods(df.filter(in_range), ts, months, start, end, name)
    covered = tagged.select(*source_cols, "period_start")
    if check_key and not _conflicting_keys(covered.drop("period_start"), key_cols, ts).isEmpty():
        log_event(spark, log_path, "split_table", name, "key_violation",
             f"slice key ({', '.join(key_cols + [ts])}) is not unique or has NULL parts")
        raise SplitError("key_violation", "slice key is not unique")

    rows = covered.dropDuplicates() if distinct_rows else covered
    table = PeriodTable(path=path, name=name, ts=ts, key_cols=list(key_cols), schema=df.schema)
    # Few files per period, yet several tasks for a large one.
    (rows.hint("rebalance", F.col("period_start")).sortWithinPartitions("period_start", ts)
     .write.mode("overwrite").partitionBy("period_start").parquet(table.data_path))

    # With its schema declared, a split that covers no row can be read back too.
    counts = (spark.read.schema(covered.schema).option("basePath", table.data_path).parquet(table.data_path)
              .groupBy("period_start").agg(F.count(F.lit(1)).alias("row_count")))
    published = (calendar.join(F.broadcast(counts), "period_start", "left")
                 .select("table_name", "period_name", "period_start", "period_end_excl",
                         F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
    published.coalesce(1).write.mode("overwrite").parquet(table.periods_path)
    last_day = calendar.agg(F.max("period_end_excl").alias("e")).select(
        P.date_start(F.date_sub("e", 1)).alias("last_date"))
    (last_day.select(F.lit(name).alias("view_name"),
                     F.lit(view_interval or months).cast("int").alias("partition_interval"),
                     "last_date")
     .write.mode("overwrite").parquet(table.control_path))
    return table


def day_map(periods: DataFrame) -> DataFrame:
    """Resolve a period list to at most one slice per calendar day.

    Slices hold ``[period_start 00:00, period_end_excl 00:00)``, so the date
    of a time decides its slice exactly, whatever the slice widths.  Where
    slices overlap the one with the latest start wins, on ties the highest name.  The result grows with
    the calendar (one row per covered day), not with the data.
    """
    days = (periods
            .filter(F.col("period_end_excl") > F.col("period_start"))
            .withColumn("_day", F.explode(F.sequence(F.col("period_start"),
                                                     F.date_sub("period_end_excl", 1)))))
    return (days.groupBy("_day")
            .agg(F.max_by(F.struct("period_name", "period_start", "period_end_excl"),
                          F.struct("period_start", "period_name")).alias("_p"))
            .select("_day", "_p.period_name", "_p.period_start", "_p.period_end_excl"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    Larger inputs are returned as they are and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def find_slice(df: DataFrame, ts: str, periods: DataFrame) -> DataFrame:
    """Add the slice holding ``ts``: ``period_name``, ``period_start``, ``period_end_excl``.

    Slices may overlap; the one with the latest start wins.  Rows whose time
    is NULL or in no slice get NULL columns.  An equi-join on the date of
    ``ts`` against :func:`day_map`, broadcast only behind a size check.
    """
    days = broadcast_if_small(day_map(periods), MAX_BROADCAST_PERIOD_DAYS)
    return (df.withColumn("_day", F.to_date(F.col(ts)))
            .join(days, "_day", "left")
            .drop("_day"))


def read_range(spark: SparkSession, table: PeriodTable, lo, hi) -> DataFrame:
    """Rows with ``lo <= ts < hi``, scanning only slices that overlap the range.

    The overlapping slices come from the published period list (catalog
    metadata, one row per slice), so the scan gets a ``period_start``
    partition filter as well as the pushed ``ts`` range.  Adds
    ``period_name``.
    """
    lo_d, hi_d = _as_date(lo), _as_date(hi, ceil=True)
    plist = (table.periods(spark)
             .filter((F.col("period_start") < F.lit(hi_d)) & (F.col("period_end_excl") > F.lit(lo_d)))
             .select("period_start", "period_name").collect())
    starts = [r["period_start"] for r in plist]
    names = F.create_map(*[x for r in plist for x in (F.lit(r["period_start"]), F.lit(r["period_name"]))]) \
        if plist else F.create_map().cast("map<date,string>")
    t = F.col(table.ts)
    rows = (table.read(spark)
            .filter(F.col("period_start").isin(starts))
            .filter((t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))))
    return rows.withColumn("period_name", names[F.col("period_start")])


def _as_date(v, ceil: bool = False) -> dt.date:
    if isinstance(v, dt.datetime):
        d = v.date()
        if ceil and v.time() != dt.time(0):
            d = d + dt.timedelta(days=1)
        return d
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v)[:10])


def reconcile_split(source: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Distinct source rows that the split table does not hold.

    ``source.distinct() EXCEPT ALL table``: together with the table's rows it
    gives back every distinct source row exactly once.
    """
    return source.distinct().exceptAll(table_rows.select(*source.columns))


def append_rows(new_rows: DataFrame, stored_keys: DataFrame, periods: DataFrame,
                key_cols: list[str], ts: str, out_path: str | None = None,
                rejects_path: str | None = None, on_write=None) -> DataFrame:
    """Route new rows to existing slices and report each distinct row's fate.

    ``status`` is ``no_period`` (NULL time, or no slice holds it),
    ``duplicate_key`` (a stored row or another distinct new row has the same
    ``(key_cols, ts)``) or ``appended``.  Accepted rows pass through the
    ``on_write`` hook (a ``DataFrame -> DataFrame`` applied to every slice)
    and are appended under ``out_path`` partitioned by ``period_start``;
    rejects go to ``rejects_path`` with their reason.  Stored rows are not
    touched.
    """
    keys = list(key_cols) + [ts]
    distinct_new = new_rows.dropDuplicates()
    located = find_slice(distinct_new, ts, periods)
    stored = stored_keys.select(*keys).dropDuplicates().withColumn("_stored", F.lit(True))
    new_key_counts = (distinct_new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_same_key")))
    judged = (located
              .join(stored, keys, "left")
              .join(new_key_counts, keys, "left")
              .withColumn("status",
                          F.when(F.col("period_name").isNull(), F.lit("no_period"))
                          .when(F.col("_stored") | (F.col("_same_key") > 1), F.lit("duplicate_key"))
                          .otherwise(F.lit("appended")))
              .withColumn("period_name", F.when(F.col("status") == "appended", F.col("period_name")))
              .drop("_stored", "_same_key"))
    if out_path is None:
        return judged
    judged = judged.checkpoint()
    accepted = judged.filter(F.col("status") == "appended").drop("status", "period_name",
                                                                 "period_end_excl")
    if on_write is not None:
        accepted = accepted.transform(on_write)
    (accepted.sortWithinPartitions("period_start")
     .write.mode("append").partitionBy("period_start").parquet(out_path))
    if rejects_path:
        (judged.filter(F.col("status") != "appended")
         .drop("period_name", "period_start", "period_end_excl")
         .withColumnRenamed("status", "reason")
         .write.mode("append").parquet(rejects_path))
    return judged
