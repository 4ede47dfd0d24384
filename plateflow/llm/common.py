"""Helpers shared by the training-text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir
from ..sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one text table with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there,
    so that later steps neither repeat the work nor depend on lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
