"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: one clock zone, ANSI arithmetic, runtime
# re-planning with skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (request ids, orders, drivers, days) lives in RocksDB on
    # the executors' disks rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_CONF = "spark.plateflow.outputDir"


def build_session(master: str | None = None, app_name: str = "plateflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster must name it in ``spark.checkpoint.dir``.  Only a local
    session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plateflow-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.plateflow.outputDir`` if set,
    else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(os.path.dirname(base), "plateflow-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return the frame
    read from it, cutting the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
