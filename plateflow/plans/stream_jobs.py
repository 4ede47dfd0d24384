"""Streaming jobs run over a folder of stored tables: each feed table is the
stream source, consumed to the end with a checkpoint, and the job returns
the stream's final view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources.tables import Tables, table_path
from ..streaming import jobs as streams


def place_orders_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The order intake stream over the request feed, consumed to the end."""
    t = Tables(spark, tables_dir)
    root = output_dir or new_run_dir(spark, "place_orders_stream")
    tables = {n: t[n] for n in ("customers", "restaurants", "addresses", "menu_items", "delivery_orders",
                                "order_items", "order_status_history")}
    streams.stream_order_intake(spark, table_path(tables_dir, "order_requests"), tables, root)
    return streams.order_intake_view(spark, root)


def stream_order_status(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current status per order from the status-change feed, consumed to the end."""
    t = Tables(spark, tables_dir)
    root = output_dir or new_run_dir(spark, "stream_order_status")
    streams.stream_order_status(spark, table_path(tables_dir, "order_actions"), t.delivery_orders, root)
    return streams.order_status_view(spark, root)


def stream_driver_locations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest location per known driver from the ping feed, consumed to the end."""
    t = Tables(spark, tables_dir)
    root = output_dir or new_run_dir(spark, "stream_driver_locations")
    streams.stream_driver_locations(spark, table_path(tables_dir, "driver_pings"), t.drivers, root)
    return streams.driver_locations_view(spark, root)


def stream_daily_revenue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running order count and revenue per day from the order stream, consumed to the end."""
    root = output_dir or new_run_dir(spark, "stream_daily_revenue")
    streams.stream_daily_revenue(spark, table_path(tables_dir, "delivery_orders"), root)
    return streams.daily_revenue_view(spark, root)
