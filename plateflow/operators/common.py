"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL is not counted); 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def sum_if(cond: Column) -> Column:
    """Like ``count_if`` but NULL over no rows, as SUM(CASE ..) gives."""
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))).cast("long")


def money_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(20,2)")


def money_sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")


def mean_double(total: Column, count: Column) -> Column:
    """total / count as a double; NULL when count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    Each input is a global aggregate (one row); they are stacked and folded
    with ``first(ignorenulls)``, so no cross join is needed.
    """
    columns = [c for df in frames for c in df.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def dedupe_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id.  Redelivered rows are whole copies, so any one
    of them stands for all; ``dropDuplicates`` keeps a single copy with a
    partial (map-side) pass before the shuffle."""
    return df.dropDuplicates([key])
