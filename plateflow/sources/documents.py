"""One JSON document per order with its customer, restaurant, driver,
address, priced lines and history.

Everything that belongs to an order travels to it once: the order, the rows
it refers to, its lines and its history are put together in one grouping by
order id, so no wide row is moved again for the next join.  Documents are
serialised by ``to_json`` with NULL fields kept, ISO-8601 timestamps and
decimals as JSON numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import item_customizations

col = F.col

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "dateFormat": "yyyy-MM-dd"}


def _referred(orders: DataFrame, df: DataFrame, key: str, name: str) -> DataFrame:
    """Per order, the list of rows of ``df`` with the order's ``key``."""
    rows = df.groupBy(key).agg(F.collect_list(F.struct(*df.columns)).alias(name))
    return orders.select("order_id", key).join(rows, key).select("order_id", name)


def order_documents(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, drivers: DataFrame,
                    addresses: DataFrame, items: DataFrame, menu_items: DataFrame, history: DataFrame) -> DataFrame:
    """(order_id, line_count, items_total, history_count, document) per order."""
    lines = (items.filter(col("order_id").isNotNull())
             .join(menu_items.select("item_id", col("name").alias("_menu_name")), "item_id", "left")
             .select("order_id", F.struct("order_item_id", F.struct(
                 "item_id", F.coalesce(col("_menu_name"), F.lit("Unknown")).alias("name"), "quantity", "unit_price",
                 (col("unit_price") * col("quantity")).alias("line_total"),
                 item_customizations(col("customizations")).alias("customizations")).alias("line")).alias("item")))
    # Newest first, so the time and the id lead; the order id is known from the group.
    sorted_cols = ["changed_at", "history_id"]
    sorted_cols += [c for c in history.columns if c not in (*sorted_cols, "order_id")]
    changes = history.filter(col("order_id").isNotNull()).select("order_id", F.struct(*sorted_cols).alias("change"))
    referred = {"customer": (customers, "customer_id"), "restaurant": (restaurants, "restaurant_id"),
                "driver": (drivers, "driver_id"), "address": (addresses, "address_id")}
    parts = [orders.select("order_id", F.struct(*orders.columns).alias("order")), lines, changes,
             *(_referred(orders, df, key, name) for name, (df, key) in referred.items())]
    # Spread before grouping: lists started on the other side would travel half empty.
    doc = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
           .repartition("order_id").groupBy("order_id")
           .agg(*(F.collect_list(name).alias(name) for name in ("item", "change", *referred)),
                F.collect_list("order").alias("_orders"), F.sum("item.line.line_total").alias("items_total"))
           .withColumn("order", F.explode("_orders")).drop("_orders"))
    for name, (_, key) in referred.items():
        own = F.get(F.filter(name, lambda rows: rows[0][key] == col("order")[key]), F.lit(0))
        doc = doc.select(*(c for c in doc.columns if c != name), F.explode_outer(own).alias(name))
    items_array = F.transform(F.array_sort("item"), lambda x: x["line"])
    hist_array = F.transform(F.sort_array("change", asc=False), lambda x: F.struct(
        *(col("order_id") if c == "order_id" else x[c].alias(c) for c in history.columns)))
    document = F.to_json(F.struct("order", *referred, items_array.alias("items"), hist_array.alias("history")), JSON_OPTIONS)
    return doc.select("order_id", F.size("item").cast("long").alias("line_count"),
                      F.coalesce(col("items_total"), F.lit(0)).cast("decimal(22,2)").alias("items_total"),
                      F.size("change").cast("long").alias("history_count"), document.alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """The documents as JSON lines, one per order."""
    docs.select("document").write.mode("overwrite").option("compression", "gzip").text(path)
