"""Total orders over whole tables: distributed positions and bounded top-k.

A position over a whole table must not pull the table into one task, as a
window without ``partitionBy`` would.  ``global_position`` range-partitions
on the sort key, numbers rows inside each partition, and adds the row counts
of the partitions before it (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a key).  The range-sorted
    rows are checkpointed once, so the per-partition counts and the rows
    they number come from the same materialised data.
    """
    n = num_partitions or _partitions(df)
    checkpoint_dir(df.sparkSession)
    tagged = materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_pf_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_pf_pid", F.shiftright("_pf_mid", _ROW_BITS))
              .withColumn("_pf_idx", F.col("_pf_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    # One count per partition (at most n values) comes back to the driver,
    # as RDD.zipWithIndex does, and returns as a broadcast table of offsets.
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pf_pid").count().collect())
    running, rows = 0, []
    for pid, n_rows in counts:
        rows.append((pid, running))
        running += n_rows
    offsets = df.sparkSession.createDataFrame(rows or [(0, 0)], "_pf_pid long, _pf_off long")
    return (tagged.join(F.broadcast(offsets), "_pf_pid")
            .withColumn(name, F.col("_pf_off") + F.col("_pf_idx") + 1)
            .drop("_pf_pid", "_pf_off", "_pf_idx", "_pf_mid"))


def top_k(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``name`` column.

    Each partition keeps its own best ``k`` before one task merges them, so
    the merge holds at most ``k`` rows per partition.  ``k=None`` ranks every
    row with ``global_position``.
    """
    if k is None:
        return global_position(df, order, name)
    best = df.orderBy(*order).limit(int(k))
    # At most k rows remain, so one ordered window over them is bounded.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def position_within(partition_cols: list[str], order: list[Column]) -> Column:
    """1-based position inside each group."""
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
