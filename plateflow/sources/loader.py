"""Typed load of the raw domain tables.

Every table is read with its declared schema, legacy history rows are lifted
to the current layout, rows with NULL in a NOT NULL column are quarantined
with the names of the broken columns, and the typed tables are written as
one version, marked complete last.  A stopped run leaves an unmarked folder
that readers skip; a rerun writes a complete version of its own, so no row
is ever doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .schemas import SCHEMAS, not_null_columns

col = F.col


def conform(df: DataFrame, table: str) -> DataFrame:
    """Exactly the declared columns and types: absent columns become NULL,
    extra columns are dropped."""
    present = set(df.columns)
    return df.select([(col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[table].fields])


def lift_legacy_history(history: DataFrame) -> DataFrame:
    """Rows of the old six-column layout (actor_type, source and
    effective_from all NULL) get the defaults of the current layout."""
    flagged = history.withColumn(
        "_legacy", col("actor_type").isNull() & col("source").isNull() & col("effective_from").isNull())
    legacy = col("_legacy")
    return (flagged
            .withColumn("customer_notified", F.when(legacy, F.lit(False)).otherwise(col("customer_notified")))
            .withColumn("effective_from", F.when(legacy, col("changed_at")).otherwise(col("effective_from")))
            .withColumn("actor_type", F.when(legacy, F.lit("system")).otherwise(col("actor_type")))
            .withColumn("source", F.when(legacy, F.lit("web")).otherwise(col("source")))
            .drop("_legacy"))


def broken_columns(table: str) -> Column:
    """Names of the NOT NULL columns that are NULL in a row (empty if none)."""
    return F.array_compact(F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in not_null_columns(table)]))


def split_quarantine(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows to write, quarantined rows with ``broken_columns``)."""
    tagged = df.withColumn("broken_columns", broken_columns(table))
    good = tagged.filter(F.size("broken_columns") == 0).drop("broken_columns")
    bad = tagged.filter(F.size("broken_columns") > 0)
    return good, bad


# Time column that report filters use on each large table; typed tables are
# written clustered by it so Parquet min/max statistics can skip files and
# row groups outside a period.
CLUSTER_BY = {
    "delivery_orders": "created_at",
    "order_status_history": "changed_at",
    "order_items": "created_at",
    "order_requests": "requested_at",
    "order_actions": "requested_at",
    "driver_pings": "pinged_at",
}


def clustered(df: DataFrame, table: str) -> DataFrame:
    """Range-partition a table on its time column (ties broken by its key)
    and sort inside each file; tables without one are left as they are."""
    time_col = CLUSTER_BY.get(table)
    if time_col is None:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [col(time_col).asc_nulls_last(), col(SCHEMAS[table].fields[0].name).asc()]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)
