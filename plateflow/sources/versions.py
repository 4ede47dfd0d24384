"""Versioned table sets: several outputs written together, marked complete last.

Spark offers no multi-table transaction.  A job writes every output of one
run under a fresh version folder and writes the ``_COMPLETE`` marker only
after all outputs succeeded; readers take the newest complete version.  A run
that stops half-way leaves an unmarked folder that nobody reads, so a rerun
never sees doubled rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, root: str, outputs: dict[str, DataFrame],
                  version: str | None = None, fmt: str = "parquet",
                  finish: Callable[[str], None] | None = None, compression: str | None = None) -> str:
    """Write each output to ``root/<version>/<name>`` and mark the version
    complete last.  ``finish(folder)`` writes what is made from these outputs,
    before the mark.  Returns the version folder."""
    version = version or new_version_name()
    folder = f"{root.rstrip('/')}/{version}"
    packed = {"compression": compression} if compression else {}
    for name, df in outputs.items():
        df.write.mode("overwrite").format(fmt).options(**packed).save(f"{folder}/{name}")
    if finish:
        finish(folder)
    spark.createDataFrame([(version, len(outputs))], "version string, outputs int") \
        .coalesce(1).write.mode("overwrite").json(f"{folder}/{MARKER}")
    return folder


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder under ``root`` that carries the marker."""
    for name in reversed(list_dirs(spark, root)):
        folder = f"{root.rstrip('/')}/{name}"
        if exists(spark, f"{folder}/{MARKER}"):
            return folder
    return None


def read_output(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{folder}/{name}")
