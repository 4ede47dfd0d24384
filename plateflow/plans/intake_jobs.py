"""Order intake jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ids, intake
from ..session import materialize, new_run_dir
from ..sources import versions
from ..sources.tables import Tables

col = F.col


def _assessed(t: Tables) -> tuple[DataFrame, DataFrame]:
    parsed = intake.parsed_requests(t.order_requests)
    return parsed, intake.assess_orders(parsed, t.customers, t.restaurants, t.addresses, t.menu_items)


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing validation rule of every distinct order request."""
    _, assessed = _assessed(Tables(spark, tables_dir))
    return intake.validate_orders(assessed)


def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard price of every request whose items are valid."""
    _, assessed = _assessed(Tables(spark, tables_dir))
    return intake.price_orders(assessed)


def price_orders_flat_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return intake.price_orders_flat_fee(intake.parsed_requests(t.order_requests), t.menu_items)


def price_orders_always_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return intake.price_orders_always_fee(intake.parsed_requests(t.order_requests), t.restaurants, t.menu_items)


def split_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return intake.split_order_totals(t.delivery_orders, t.customers, t.restaurants)


def assign_ids(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Consecutive ids and REQ- labels for the distinct order requests."""
    return ids.request_labels(Tables(spark, tables_dir).order_requests, start)


def place_orders_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate, price and place every distinct order request.

    Writes one version holding the outcome per request, the appended orders,
    order lines and history rows (with new consecutive ids after the stored
    ones) and the rejects, marked complete last; returns the outcome table
    read back from that version.
    """
    t = Tables(spark, tables_dir)
    parsed, assessed = _assessed(t)
    # The assessment feeds five outputs; materialise it once so they agree.
    assessed = materialize(assessed)
    out = intake.place_orders(assessed, parsed, t.menu_items, t.delivery_orders)
    lines = ids.assign_ids(out["order_items"], [col("request_id").asc(), col("pos").asc()],
                           ids.next_id(t.order_items, "order_item_id"), "order_item_id")
    lines = lines.select("order_item_id", "order_id", "item_id", "quantity", "unit_price", "customizations",
                         "created_at")
    history = ids.assign_ids(out["order_status_history"], [col("changed_at").asc(), col("order_id").asc()],
                             ids.next_id(t.order_status_history, "history_id"), "history_id")
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, "place_orders_batch"), {
        "result": out["result"], "delivery_orders": out["orders"], "order_items": lines,
        "order_status_history": history, "rejects": out["rejects"]})
    return versions.read_output(spark, folder, "result")
