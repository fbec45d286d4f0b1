"""Typed tables written by the ingest, one for each route, next to the raw route rows.

Every batch of the ingest runs the handlers over its newly routed messages.  A
late close takes messages back; the tables leave their rows out when they are read.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming.ingest import IngestStore
from tessera.streaming.sinks import read_batches, write_batch

# The columns of each route's table, as its handler stores them.
TABLES = {
    "Heartbeat": "seq long, device_id int, read_at timestamp_ntz, battery int, signal int, lat double, lon double",
    "Session": "seq long, device_id int, session_id long, train string, action string, station string, event_at timestamp_ntz",
    "Shift": "seq long, device_id int, shift_no int, action string, operator string, cash_cents long",
    "StockCount": "seq long, item_no int, device_id int, sku string, qty int",
}


@dataclass
class TypedTables:
    """Runs after each batch of an ingest and keeps the typed tables below ``path``.

    ``handlers`` and ``targets`` give the handler and the table name of each route.
    """

    store: IngestStore
    path: str
    handlers: dict[str, Callable[[DataFrame], DataFrame]]
    targets: dict[str, str]

    @property
    def routes(self) -> list[str]:
        return [r for r in TABLES if r in self.handlers and r in self.targets]

    def _folder(self, route: str) -> str:
        return f"{self.path}/{self.targets[route]}/{route}"

    def __call__(self, spark: SparkSession, result: dict[str, DataFrame], batch_id: int) -> None:
        new = self.store.new_routes(spark, batch_id).drop("batch_id")

        def write(route: str) -> None:
            write_batch(self.handlers[route](new.filter(F.col("route") == route)), self._folder(route), batch_id)

        if self.routes:
            with ThreadPoolExecutor(len(self.routes)) as pool:  # independent jobs
                list(pool.map(write, self.routes))

    def read(self, spark: SparkSession, route: str) -> DataFrame:
        """The current rows of one route's table."""
        rows = read_batches(spark, self._folder(route), T.StructType.fromDDL(TABLES[route])).drop("batch_id")
        return rows.join(self.store.retracted(spark, "route"), "seq", "left_anti")

    def read_all(self, spark: SparkSession) -> DataFrame:
        """The rows of all tables, with ``route``, ``target_table`` and ``row_no``; other tables' columns are NULL."""
        every = ", ".join(dict.fromkeys(c for ddl in TABLES.values() for c in ddl.split(", ") if not c.startswith("item_no")))
        out = spark.createDataFrame([], f"{every}, route string, target_table string, row_no int")
        for route in self.routes:
            rows = self.read(spark, route)
            number = F.col("item_no") if "item_no" in rows.columns else F.lit(1)
            out = out.unionByName(rows.withColumns({"row_no": number, "route": F.lit(route), "target_table": F.lit(
                self.targets[route])}).drop("item_no"), allowMissingColumns=True)
        return out
