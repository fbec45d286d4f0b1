"""Declared schemas and readers for the tables the engine works on.

Schemas are declared, never inferred: a stream needs them, and a batch read
with a declared schema fails early when a file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUEUE_MESSAGES = T.StructType([
    T.StructField("conversation_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("enqueued_at", T.TimestampNTZType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

POS_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("shift_no", T.IntegerType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("created_on", T.TimestampNTZType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("line_count", T.IntegerType()),
    T.StructField("source_slice", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

DEVICE_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("operator_code", T.StringType()),
    T.StructField("train_no", T.StringType()),
    T.StructField("created_on", T.TimestampNTZType()),
    T.StructField("closed_on", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
])

VIEW_CONTROL = T.StructType([
    T.StructField("view_id", T.IntegerType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("partition_interval", T.IntegerType()),
    T.StructField("last_date", T.TimestampNTZType()),
    T.StructField("base_table_structure", T.StringType()),
    T.StructField("base_table_triggers", T.StringType()),
])

VIEW_PERIODS = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("period_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end_excl", T.DateType()),
])

SPLIT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("months", T.IntegerType()),
    T.StructField("start_at", T.TimestampNTZType()),
    T.StructField("end_at", T.TimestampNTZType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

HANDLER_REGISTRY = T.StructType([
    T.StructField("route_name", T.StringType()),
    T.StructField("handler_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

INTERVAL_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("months", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("probe_ts", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "queue_messages": QUEUE_MESSAGES,
    "pos_sales": POS_SALES,
    "device_sessions": DEVICE_SESSIONS,
    "view_control": VIEW_CONTROL,
    "view_periods": VIEW_PERIODS,
    "split_requests": SPLIT_REQUESTS,
    "handler_registry": HANDLER_REGISTRY,
    "interval_probes": INTERVAL_PROBES,
}

# Tables that can be split into period slices: their key and timestamp columns.
SPLITTABLE = {
    "pos_sales": {"key_cols": ["sale_id"], "time_cols": ["created_on", "exported_at"]},
    "device_sessions": {"key_cols": ["session_id"], "time_cols": ["created_on", "closed_on"]},
}


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with ``(name, type)`` fields appended."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in fields])


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Several tables of ``base_dir``, each with its declared schema."""
    return [read_table(spark, base_dir, n) for n in names]
