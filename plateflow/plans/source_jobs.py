"""Jobs that move whole tables: typed load, snapshots and order documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import to_datetime
from ..functions.predicates import one_of
from ..operators.common import combine_rows
from ..session import materialize, new_run_dir
from ..sources import documents, loader, snapshot, versions
from ..sources.schemas import DOMAIN_TABLES, STORED_TABLES, not_null_columns
from ..sources.tables import Tables, read_table, table_path

SNAPSHOT_CLOCK = "2026-01-01 00:00:00"


def load_domain_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read every raw table with its declared schema, lift legacy history
    rows, quarantine rows with NULL in NOT NULL columns, and write the typed
    tables and the quarantine as one version, marked complete last.  Returns
    rows read, written and quarantined per table."""
    outputs: dict[str, DataFrame] = {}
    stats = []
    for name in DOMAIN_TABLES:
        typed = loader.conform(read_table(spark, tables_dir, name), name)
        if name == "order_status_history":
            typed = loader.lift_legacy_history(typed)
        good, bad = loader.split_quarantine(typed, name)
        outputs[name] = loader.clustered(good, name)
        outputs[f"quarantine_{name}"] = bad
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, "load_domain_tables"), outputs)
    for name in DOMAIN_TABLES:
        read = spark.read.parquet(table_path(tables_dir, name)).agg(F.count(F.lit(1)).alias("rows_read"))
        written = versions.read_output(spark, folder, name).agg(F.count(F.lit(1)).alias("rows_written"))
        quarantined = versions.read_output(spark, folder, f"quarantine_{name}").agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        stats.append(combine_rows(read, written, quarantined).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_quarantined"))
    return reduce(lambda a, b: a.unionByName(b), stats)


def snapshot_tables(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_CLOCK, output_dir: str | None = None) -> DataFrame:
    """Gzipped tab-separated copy of every stored table under a folder named
    for ``as_of``, reloaded and compared with its source."""
    t = Tables(spark, tables_dir)
    root = output_dir or new_run_dir(spark, "snapshot_tables")
    folder = f"{root}/snapshot_{to_datetime(as_of).strftime('%Y%m%d_%H%M%S')}"
    out = snapshot.snapshot_tables(spark, {name: t[name] for name in STORED_TABLES}, folder)
    out = materialize(out)
    return out


def export_order_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None, order_ids=None) -> DataFrame:
    """Write one JSON document per order and return the per-order figures
    with the documents as written; of the given orders only, if any are given."""
    t, wanted = Tables(spark, tables_dir), one_of("order_id", order_ids)
    docs = documents.order_documents(t.delivery_orders.filter(wanted), t.customers, t.restaurants, t.drivers, t.addresses,
                                     t.order_items.filter(wanted), t.menu_items, t.order_status_history.filter(wanted))
    root = output_dir or new_run_dir(spark, "export_order_documents")
    folder = versions.write_version(spark, root, {"documents_table": docs}, compression="zstd", finish=lambda f: documents.write_documents(
        versions.read_output(spark, f, "documents_table"), f"{f}/documents"))
    return versions.read_output(spark, folder, "documents_table")


LOAD_DOMAIN_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_read, "
    f"count(*) FILTER (WHERE NOT ({' OR '.join(c + ' IS NULL' for c in not_null_columns(name))}))::BIGINT AS rows_written, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in not_null_columns(name))})::BIGINT AS rows_quarantined "
    f"FROM {name}" for name in DOMAIN_TABLES)
