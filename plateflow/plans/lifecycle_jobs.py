"""Order lifecycle jobs: each applies one kind of order action from the feed
and writes the next versions of the tables it touches, the appended history
rows and a rejects table as one version, marked complete last.  The
returned frame is the per-request outcome read back from that version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ids, lifecycle
from ..operators.common import combine_rows
from ..session import materialize, new_run_dir
from ..sources import versions
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables

col = F.col


def _history(t: Tables, rows: DataFrame) -> DataFrame:
    """Full history rows with new consecutive ids after the stored ones."""
    numbered = ids.assign_ids(rows, [col("changed_at").asc(), col("request_id").asc()],
                              ids.next_id(t.order_status_history, "history_id"), "history_id")
    return numbered.select([(col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS["order_status_history"].fields])


def _write(spark: SparkSession, job: str, output_dir: str | None, outputs: dict[str, DataFrame],
           result: DataFrame) -> DataFrame:
    outputs = {"result": result, **outputs}
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, job), outputs)
    return versions.read_output(spark, folder, "result")


def _rejects(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(~col("accepted")).select("request_id", "reason")


def apply_status_changes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.apply_status_changes(t.order_actions, t.delivery_orders))
    acc = out.filter(col("accepted")).join(
        lifecycle.requests_of(t.order_actions, "status").select("request_id", "changed_by", "reason_code", "notes"),
        "request_id")
    return _write(spark, "apply_status_changes", output_dir, {
        "delivery_orders": lifecycle.orders_after_status_changes(t.delivery_orders, out),
        "order_status_history": _history(t, lifecycle.history_rows(acc)),
        "rejects": _rejects(out)},
        out.select("request_id", "order_id", "accepted", "reason", "old_status", "new_status"))


def override_status(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.override_status(t.order_actions, t.delivery_orders, t.drivers))
    acc = out.filter(col("accepted"))
    orders = lifecycle.orders_after_status_changes(t.delivery_orders, out)
    assigned = acc.filter(col("assigned_driver_id").isNotNull()).select(
        "request_id", "order_id", col("assigned_driver_id").alias("driver_id"), "requested_at")
    last_driver = assigned.groupBy("order_id").agg(
        F.max_by("driver_id", F.struct("requested_at", "request_id")).alias("_drv"))
    orders = (orders.join(last_driver, "order_id", "left")
              .withColumn("driver_id", F.coalesce(col("_drv"), col("driver_id"))).drop("_drv"))
    asked = lifecycle.requests_of(t.order_actions, "admin_status").select("request_id", "changed_by", "reason_code", "notes")
    hist = acc.select("request_id", "order_id", "old_status", "new_status", col("assigned_driver_id").alias("driver_id"),
                      "requested_at").join(asked, "request_id")
    return _write(spark, "override_status", output_dir, {
        "delivery_orders": orders,
        "drivers": lifecycle.drivers_after_dispatch(t.drivers, assigned, count_delivery=True),
        "order_status_history": _history(t, lifecycle.history_rows(hist, "admin")),
        "rejects": _rejects(out)},
        out.select("request_id", "order_id", "accepted", "reason", "old_status", "new_status",
                   "assigned_driver_id"))


def cancel_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.cancel_orders(t.order_actions, t.delivery_orders))
    acc = out.filter(col("accepted"))
    last = acc.groupBy("order_id").agg(
        F.max_by("payment_status", F.struct("requested_at", "request_id")).alias("_pay"),
        F.max("requested_at").alias("_at"))
    orders = (t.delivery_orders.join(last, "order_id", "left")
              .withColumn("order_status", F.when(col("_at").isNotNull(), F.lit("cancelled")).otherwise(col("order_status")))
              .withColumn("payment_status", F.when(col("_at").isNotNull(), col("_pay")).otherwise(col("payment_status")))
              .withColumn("updated_at", F.coalesce(col("_at"), col("updated_at"))).drop("_pay", "_at"))
    freed = (t.delivery_orders.filter(col("driver_id").isNotNull()).select("order_id", "driver_id")
             .join(acc.select("order_id").distinct(), "order_id", "left_semi").select("driver_id").distinct()
             .withColumn("_free", F.lit(True)))
    drivers = (t.drivers.join(freed, "driver_id", "left")
               .withColumn("is_available", F.when(col("_free"), F.lit(True)).otherwise(col("is_available")))
               .drop("_free"))
    reqs = lifecycle.requests_of(t.order_actions, "cancel").select("request_id", "changed_by", "notes")
    hist = (acc.join(reqs, "request_id").withColumn("new_status", F.lit("cancelled"))
            .withColumn("reason_code", F.lit("admin_cancelled")))
    return _write(spark, "cancel_orders", output_dir, {
        "delivery_orders": orders, "drivers": drivers,
        "order_status_history": _history(t, lifecycle.history_rows(hist, "admin")),
        "rejects": _rejects(out)},
        out.select("request_id", "order_id", "accepted", "reason", "old_status", "payment_status"))


def edit_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.edit_orders(t.order_actions, t.delivery_orders))
    final = lifecycle.edited_orders(out)
    last_at = out.filter(col("accepted")).groupBy("order_id").agg(F.max("requested_at").alias("_at"))
    fields = lifecycle.EDIT_FIELDS + ["total_amount"]
    orders = (t.delivery_orders.join(final.select("order_id", *[col(f).alias("_n_" + f) for f in fields]),
                                     "order_id", "left").join(last_at, "order_id", "left"))
    for f in fields:
        orders = orders.withColumn(f, F.when(col("_n_order_status").isNotNull() | col("_n_total_amount").isNotNull()
                                             | col("_at").isNotNull(), col("_n_" + f)).otherwise(col(f)))
    orders = (orders.withColumn("updated_at", F.coalesce(col("_at"), col("updated_at")))
              .select(*SCHEMAS["delivery_orders"].fieldNames()))
    return _write(spark, "edit_orders", output_dir, {"delivery_orders": orders, "rejects": _rejects(out)}, final)


def complete_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.complete_deliveries(t.order_actions, t.delivery_orders, t.drivers))
    acc = out.filter(col("accepted"))
    ratings = lifecycle.requests_of(t.order_actions, "complete").select("request_id", "driver_rating")
    done = acc.join(ratings, "request_id").select("order_id", col("requested_at").alias("_at"),
                                                  col("driver_rating").alias("_rating"))
    orders = (t.delivery_orders.join(done, "order_id", "left")
              .withColumn("order_status", F.when(col("_at").isNotNull(), F.lit("delivered")).otherwise(col("order_status")))
              .withColumn("delivered_at", F.coalesce(col("_at"), col("delivered_at")))
              .withColumn("driver_rating", F.when(col("_at").isNotNull(), F.coalesce(col("_rating"), col("driver_rating")))
                          .otherwise(col("driver_rating")))
              .withColumn("updated_at", F.coalesce(col("_at"), col("updated_at"))).drop("_at", "_rating"))
    hist = acc.select("request_id", "order_id", F.lit("out_for_delivery").alias("old_status"),
                      F.lit("delivered").alias("new_status"), "driver_id", "requested_at")
    return _write(spark, "complete_deliveries", output_dir, {
        "delivery_orders": orders, "drivers": lifecycle.drivers_after_completion(t.drivers, out),
        "order_status_history": _history(t, lifecycle.history_rows(hist, "driver")),
        "rejects": _rejects(out)},
        out.select("request_id", "order_id", "driver_id", "accepted", "reason", "minutes", "rating_after",
                   "avg_delivery_time_after", "total_earnings_after", "total_deliveries_after"))


def assign_drivers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.assign_drivers(t.order_actions, t.delivery_orders, t.drivers))
    acc = out.filter(col("accepted"))
    hist = acc.select("request_id", "order_id", "old_status", F.lit("out_for_delivery").alias("new_status"), "driver_id",
                      "requested_at")
    return _write(spark, "assign_drivers", output_dir, {
        "delivery_orders": lifecycle.orders_after_dispatch(t.delivery_orders, out, set_eta=True),
        "drivers": lifecycle.drivers_after_dispatch(t.drivers, acc, count_delivery=False),
        "order_status_history": _history(t, lifecycle.history_rows(hist, "system")),
        "rejects": _rejects(out)},
        out.select("request_id", "order_id", "driver_id", "accepted", "reason"))


def auto_dispatch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = materialize(lifecycle.auto_dispatch(t.order_actions, t.delivery_orders, t.drivers, t.accounts))
    acc = out.filter(col("accepted"))
    hist = acc.select("request_id", "order_id", "old_status", F.lit("out_for_delivery").alias("new_status"), "driver_id",
                      "requested_at")
    return _write(spark, "auto_dispatch", output_dir, {
        "delivery_orders": lifecycle.orders_after_dispatch(t.delivery_orders, out, set_eta=False),
        "drivers": lifecycle.drivers_after_dispatch(t.drivers, acc, count_delivery=False),
        "order_status_history": _history(t, lifecycle.history_rows(hist, "system")),
        "rejects": _rejects(out)},
        out.select("request_id", "order_id", "accepted", "reason", "driver_id"))


def delete_orders(spark: SparkSession, tables_dir: str, order_ids: list[str] | None = None, prefix: str = "TEST-",
                  output_dir: str | None = None) -> DataFrame:
    """Remove orders by id list or prefix with their lines and history."""
    t = Tables(spark, tables_dir)
    kept = lifecycle.delete_orders(t.delivery_orders, t.order_items, t.order_status_history, order_ids, prefix)
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, "delete_orders"), {
        name: kept[name] for name in ("delivery_orders", "order_items", "order_status_history")})
    rows = []
    for name in ("delivery_orders", "order_items", "order_status_history"):
        before = t[name].agg(F.count(F.lit(1)).alias("rows_before"))
        after = versions.read_output(spark, folder, name).agg(F.count(F.lit(1)).alias("rows_after"))
        rows.append(combine_rows(before, after).select(
            F.lit(name).alias("table_name"), "rows_before",
            (col("rows_before") - col("rows_after")).alias("rows_deleted"), "rows_after"))
    return reduce(lambda a, b: a.unionByName(b), rows)


DELETE_ORDERS_SQL = """
WITH doomed AS (SELECT order_id FROM delivery_orders WHERE starts_with(order_id, 'TEST-'))
SELECT 'delivery_orders' AS table_name, count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM doomed))::BIGINT AS rows_deleted,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM doomed))::BIGINT AS rows_after FROM delivery_orders
UNION ALL
SELECT 'order_items', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM doomed)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM doomed)) FROM order_items
UNION ALL
SELECT 'order_status_history', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM doomed)),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM doomed)) FROM order_status_history
"""
