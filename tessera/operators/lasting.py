"""A period table that lives on: split once, then extended, appended to and reopened by its path.

* ``data/batch=<label>/period_start=YYYY-MM-DD/`` holds the rows of one write,
* ``versions/version=<n>/`` holds one row per period, together with the table's
  name, key, schema, last covered day and the batches that belong to it,
* ``rejects/`` holds rows that were not appended, with their reason.

A change writes its rows first and then one new version, a single small file.
Readers follow the newest version, so a write that broke off is never seen, and
its leftovers are never mixed into a later one.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import periods as P
from tessera.operators.periods import period_calendar
from tessera.operators.rolling import due_for_extension, next_period
from tessera.operators.tables import SplitError, find_slice, log_event

PERIOD = "period_name string, period_start date, period_end_excl date"
VERSION = f"name string, ts string, key_cols array<string>, schema string, last_date timestamp_ntz, batches array<string>, {PERIOD}"


def key_is_broken(df: DataFrame, keys: list[str]) -> bool:
    """Whether two different rows share a key or a key part is NULL.

    Only keys and 128-bit digests of the rows are shuffled, combined before that.
    """
    row = F.struct(F.xxhash64(*df.columns), F.xxhash64(F.lit(1), *df.columns))
    missing = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda x: x)
    found = df.select(*keys, row.alias("_row")).groupBy(*keys).agg(F.min("_row").alias("_a"), F.max("_row").alias("_b"))
    return not found.filter((F.col("_a") != F.col("_b")) | missing).isEmpty()


@dataclass(frozen=True)
class LastingTable:
    """One version of a stored period table."""

    path: str
    name: str
    ts: str
    key_cols: list[str]
    schema: T.StructType
    last_date: dt.datetime
    batches: list[str]
    periods: list[tuple[str, dt.date, dt.date]]  # name, start, exclusive end
    version: int = 0

    @classmethod
    def split(cls, df: DataFrame, name: str, ts: str, key_cols: list[str], months: int, start, end, path: str) -> LastingTable:
        """Split ``df`` into slices and publish the first version at ``path``.

        Whole-row repeats are stored once; rows outside every period stay in the
        source, which is never changed.  A broken slice key ``(key_cols, ts)``
        refuses the split: nothing is written but a row in the log.
        """
        spark = df.sparkSession
        request = spark.createDataFrame([(name, months, start, end)],
                                        "table_name string, months int, start_at timestamp_ntz, end_at timestamp_ntz")
        periods = [tuple(r) for r in period_calendar(request).select(
            "period_name", "period_start", "period_end_excl").orderBy("period_start").collect()]
        if not periods:
            log_event(spark, f"{path}/log", "split", name, "empty_calendar", f"{months} months from {start} to {end}")
            raise SplitError("empty_calendar", f"no period of {months} months between {start} and {end}")
        end_excl = dt.datetime.combine(periods[-1][2], dt.time())
        table = cls(path, name, ts, list(key_cols), df.schema, end_excl - dt.timedelta(days=1), [], periods)
        covered = table._located(df.filter((F.col(ts) >= F.lit(periods[0][1]).cast("timestamp_ntz"))
                                           & (F.col(ts) < F.lit(end_excl).cast("timestamp_ntz"))))
        if key_is_broken(covered.select(*df.columns), table.keys):
            log_event(spark, f"{path}/log", "split", name, "key_violation", f"({', '.join(table.keys)}) is not a key")
            raise SplitError("key_violation", f"({', '.join(table.keys)}) is not a key")
        # Repeats share their key, so one shuffle serves to find them and to write.
        return table._written(covered.repartition(*table.keys).dropDuplicates())._published(spark)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LastingTable:
        """The newest version of the table at ``path``."""
        log = spark.read.schema(f"{VERSION}, version int").option("basePath", f"{path}/versions").parquet(f"{path}/versions")
        newest = log.agg(F.max("version")).first()[0]
        rows = log.filter(F.col("version") == newest).orderBy("period_start").collect()
        r = rows[0]
        return cls(path, r.name, r.ts, list(r.key_cols), T.StructType.fromJson(json.loads(r.schema)), r.last_date,
                   list(r.batches), [(x.period_name, x.period_start, x.period_end_excl) for x in rows], newest)

    @property
    def keys(self) -> list[str]:
        return [*self.key_cols, self.ts]

    def period_list(self, spark: SparkSession) -> DataFrame:
        """Every period of the table, empty ones included."""
        return spark.createDataFrame(self.periods, PERIOD)

    def read(self, spark: SparkSession, lo: dt.datetime | None = None, hi: dt.datetime | None = None) -> DataFrame:
        """Rows with ``lo <= ts < hi``, with their ``batch`` and ``period_start``; other slices aren't read."""
        first = lo.date() if lo else dt.date.min
        starts = [s for _, s, e in self.periods if e > first and (hi is None or dt.datetime.combine(s, dt.time()) < hi)]
        full = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType()),
                             T.StructField("period_start", T.DateType())])
        if not self.batches:
            return spark.createDataFrame([], full)
        rows = spark.read.schema(full).option("basePath", f"{self.path}/data").parquet(
            *[f"{self.path}/data/batch={b}" for b in self.batches]).filter(F.col("period_start").isin(starts))
        for bound, keeps in ((lo, F.col(self.ts).__ge__), (hi, F.col(self.ts).__lt__)):
            rows = rows if bound is None else rows.filter(keeps(F.lit(bound).cast("timestamp_ntz")))
        return rows

    def extend(self, spark: SparkSession, as_of, day_cnt: int = 10, months: int = 6) -> LastingTable:
        """Add the next period, still empty, if fewer than ``day_cnt`` days are left; else change nothing."""
        control = spark.createDataFrame([(self.name, self.last_date)], "view_name string, last_date timestamp_ntz")
        due = next_period(due_for_extension(control, as_of, day_cnt), months).first()
        if due is None:
            return self
        return replace(self, periods=[*self.periods, (due.next_name, due.next_start, due.next_end_excl)],
                       last_date=dt.datetime.combine(due.next_last_day, dt.time()))._published(spark)

    def append(self, rows: DataFrame, on_write: Callable[[DataFrame], DataFrame] | None = None) -> LastingTable:
        """Add rows to the slices that hold their time; ``on_write`` may change accepted rows.

        Whole-row repeats count once.  Rows are refused as ``no_period``, or as
        ``duplicate_key`` if a stored row or another new one has the same key.  For
        that only keys of the slices and times that the new rows fall into are read.
        """
        spark = rows.sparkSession
        columns = self.schema.fieldNames()
        new = self._located(rows.select(*columns).repartition(*self.keys).dropDuplicates()).checkpoint()
        lo, hi = new.filter("period_start IS NOT NULL").agg(F.min(self.ts), F.max(self.ts)).first()
        same = new.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("_same"))
        judged = new.join(same, self.keys, "left").withColumn("_held", F.lit(False))
        if lo is not None:
            held = self.read(spark, lo, hi + dt.timedelta(microseconds=1)).select(*self.keys).withColumn("_held", F.lit(True))
            judged = judged.drop("_held").join(held, self.keys, "left")
        reason = F.when(F.col("period_start").isNull(), "no_period").when(
            F.col("_held") | (F.col("_same") > 1), "duplicate_key")
        judged = judged.withColumn("reason", reason).checkpoint()
        accepted = judged.filter("reason IS NULL").select(*columns, "period_start")
        table = self._written(accepted if on_write is None else accepted.transform(on_write))
        judged.filter("reason IS NOT NULL").select(*columns, "reason").write.parquet(
            f"{self.path}/rejects/batch={table.batches[-1]}")
        return table._published(spark)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Rows that appends refused, with ``reason`` and ``batch``."""
        full = T.StructType([*self.schema.fields, T.StructField("reason", T.StringType()), T.StructField("batch", T.StringType())])
        if len(self.batches) < 2:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", f"{self.path}/rejects").parquet(
            *[f"{self.path}/rejects/batch={b}" for b in self.batches[1:]])

    def _located(self, rows: DataFrame) -> DataFrame:
        return find_slice(rows, self.ts, self.period_list(rows.sparkSession)).drop("period_name", "period_end_excl")

    def _written(self, rows: DataFrame) -> LastingTable:
        batch = f"{len(self.batches):06d}-{uuid.uuid4().hex[:8]}"
        rows.sortWithinPartitions("period_start", self.ts).write.partitionBy("period_start").parquet(
            f"{self.path}/data/batch={batch}")
        return replace(self, batches=[*self.batches, batch])

    def _published(self, spark: SparkSession) -> LastingTable:
        own = (self.name, self.ts, self.key_cols, self.schema.json(), self.last_date, self.batches)
        rows = spark.createDataFrame([(*own, *p) for p in self.periods], VERSION).coalesce(1)
        rows.write.parquet(f"{self.path}/versions/version={self.version + 1}")
        return replace(self, version=self.version + 1)
