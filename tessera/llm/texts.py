"""Helpers shared by the text operators: batched text functions and bounded samples.

A text function gets a list of texts and returns one list or array per output
field.  Missing texts arrive as ``None``.  The function is built once per task.
Worker processes outlive their tasks: what tasks of one kind share is kept for the
next of them and dropped when a task of another kind begins, and freed memory goes
back to the system after every task.
"""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import broadcast_if_small
from tessera.session import work_dir

TextFunction = Callable[[list], dict]
MAX_BROADCAST_STRATA = 100_000  # more strata are joined by a shuffle

_shared: dict = {}  # what the current kind of task shares within this worker
_asked: set = set()  # the keys that the current task has asked for


def shared(key: object, build: Callable[[], object]) -> object:
    """``build()``, kept for the next tasks of this worker as long as they ask for ``key`` too."""
    _asked.add(key)
    if key not in _shared:
        _shared[key] = build()
    return _shared[key]


def give_back_memory() -> None:
    """Return freed memory to the system; Arrow and glibc keep it otherwise."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over a task's batches that gives memory back at the end."""
    def tidied(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            give_back_memory()

    return tidied


def text_column(make: Callable[[], TextFunction], schema: str) -> Callable[[Column], Column]:
    """A column function that applies ``make()`` to batches of texts.

    ``schema`` names the fields of the struct it returns.  Only the text column
    is read, so other columns of the table may have any name or content.
    """
    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        _asked.clear()
        apply = make()
        if set(_shared) - _asked:
            for key in set(_shared) - _asked:
                del _shared[key]
            give_back_memory()
        try:
            for batch in batches:
                yield pd.DataFrame(apply([x if isinstance(x, str) else None for x in batch]))
        finally:
            del apply
            give_back_memory()

    return run


def slices(texts: list, most: int = 2_000_000) -> Iterator[list]:
    """Consecutive parts of ``texts`` of about ``most`` characters, to bound working memory."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read the table instead of repeating the work, also after an
    executor was lost.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, job)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, strata: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of every value of ``strata``, chosen by a hash of ``key``.

    A stratum with fewer rows is kept whole.  Rows are picked one by one, so a
    stratum that holds most of the table is never gathered in one task.  Adds
    ``stratum_rows``, the size of the row's stratum.
    """
    counts = stored(df.groupBy(F.col(strata).alias("_stratum")).agg(F.count(F.lit(1)).alias("stratum_rows")), "strata")
    share = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return (df.join(broadcast_if_small(counts, MAX_BROADCAST_STRATA), F.col(strata).eqNullSafe(F.col("_stratum")))
            .filter(share * F.col("stratum_rows") < rows).drop("_stratum"))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")
