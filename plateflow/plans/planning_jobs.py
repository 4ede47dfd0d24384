"""Jobs that check deliveries and books, and plan menus, areas and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import books, demand, places, workload
from ..session import materialize, new_run_dir
from ..sources import versions
from ..sources.tables import Tables

FORECAST_FIRST_DAY, FORECAST_LAST_DAY = "2025-12-01", "2025-12-31"


def proof_of_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near each delivery's driver came to the customer's address."""
    t = Tables(spark, tables_dir)
    return places.proof_of_delivery(t.delivery_orders, t.order_status_history, t.driver_pings, t.addresses)


def delivery_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants that deliver to each customer address, to find areas nobody serves."""
    t = Tables(spark, tables_dir)
    return places.delivery_coverage(t.addresses, t.restaurants)


def suggest_menu_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three items to offer with each menu item."""
    t = Tables(spark, tables_dir)
    return demand.suggest_menu_items(t.order_items, t.menu_items)


def forecast_restaurant_orders(spark: SparkSession, tables_dir: str, first_day=FORECAST_FIRST_DAY,
                               last_day=FORECAST_LAST_DAY) -> DataFrame:
    """Orders to expect at each restaurant on each day of the coming month."""
    t = Tables(spark, tables_dir)
    return demand.forecast_restaurant_orders(t.delivery_orders, t.restaurants, first_day, last_day)


def driver_work_log(spark: SparkSession, tables_dir: str, gap_minutes: int = workload.TRIP_GAP_MINUTES) -> DataFrame:
    """When each driver was on the road, and how far they drove."""
    t = Tables(spark, tables_dir)
    return workload.driver_work_log(t.driver_pings, t.drivers, gap_minutes)


def kitchen_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most orders each kitchen prepared at the same moment, day by day."""
    t = Tables(spark, tables_dir)
    return workload.kitchen_load(t.order_status_history, t.delivery_orders)


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose total, lines or history disagree with what is stored."""
    t = Tables(spark, tables_dir)
    return books.reconcile_orders(t.delivery_orders, t.order_items, t.order_status_history)


def driver_pay_statements(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Monthly pay per driver, written beside the drivers whose stored earnings differ from it."""
    t = Tables(spark, tables_dir)
    statements = materialize(books.driver_pay_statements(t.delivery_orders, t.drivers))
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, "driver_pay_statements"), {
        "result": statements, "differing_earnings": books.differing_earnings(statements, t.drivers)})
    return versions.read_output(spark, folder, "result")
