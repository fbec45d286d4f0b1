"""Spark session defaults and the shared work folder for sinks.

Every job that writes (period slices, route tables, dead letters, control
rows) writes below one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Executors can be lost at any time, so results are
never kept only in executor memory; a job writes a table and reads it back.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the engine relies on: UTC session time, ANSI casts, adaptive
# execution (runtime broadcast of small sides, skew-join splitting, partition
# coalescing) and Arrow for the few vectorised Python helpers.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (seen message ids, counts) can grow large: keep it in
    # RocksDB on local disk, checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _export_package_path() -> None:
    """Let Python workers started by a new local JVM import this package."""
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_ROOT not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([_PACKAGE_ROOT] + paths)


def get_session(master: str | None = None, app: str = "tessera", **conf: str) -> SparkSession:
    """Return a session with the engine defaults; ``conf`` overrides them.

    On a cluster, ship the package to executors as usual (``--py-files``).
    """
    _export_package_path()
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (tests, a
    laptop), a fresh folder is created and set; on a cluster a missing
    setting is an error, because a machine-local folder is not visible to
    other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, table: str, source: str) -> str:
    """The folder of a table that outlives a run: the same one for each run over ``source``."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tessera/lasting/{table}-{key}"
