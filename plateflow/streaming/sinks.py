"""Idempotent micro-batch sinks.

Each micro-batch writes its rows to ``<root>/batch_id=<n>`` in overwrite
mode, so a batch that is replayed after a restart replaces its own earlier
attempt instead of adding to it.  The current view of an updated key is its
row from the highest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import versions


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def batch_writer(root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed)
    micro-batch to its own batch folder."""
    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df, batch_id) if transform else df, root, batch_id)
    return run


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Every batch written under ``root`` with its ``batch_id`` column."""
    if not versions.list_dirs(spark, root):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", root).parquet(root)


def latest_per_key(batches: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the highest batch that updated it; the window
    is partitioned by the key, so no single task sees all keys."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return batches.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def run_available(query_builder, checkpoint: str, sink: Callable, trigger_once: bool = True,
                  output_mode: str = "update"):
    """Start a checkpointed query that processes what is available and stops."""
    writer = (query_builder.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    return query
