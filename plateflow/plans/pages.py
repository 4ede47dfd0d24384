"""Report pages: several outputs of one page written together as one
version, each exactly as its own report.  Each job returns one row per
output with its name and row count, read back from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import listings, reports, views
from ..session import materialize, new_run_dir
from ..sources import versions
from ..sources.tables import Tables
from .jobs import REPORT_CLOCK, REPORT_PERIOD


def write_page(spark: SparkSession, job: str, outputs: dict[str, DataFrame], output_dir: str | None = None) -> DataFrame:
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, job), outputs)
    counts = [versions.read_output(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("output_name"), "row_count") for name in outputs]
    return reduce(lambda a, b: a.unionByName(b), counts)


def sales_report(spark: SparkSession, tables_dir: str, period=REPORT_PERIOD, as_of=REPORT_CLOCK,
                 output_dir: str | None = None) -> DataFrame:
    """Summary, ledger, top restaurants and peak hours of a period, from one
    read of the period's orders (checkpointed and shared by the four)."""
    t = Tables(spark, tables_dir)
    period_orders = materialize(reports.period_orders(t.delivery_orders, period, as_of))
    return write_page(spark, "sales_report", {
        "summary": reports.sales_summary(period_orders),
        "ledger": views.sales_ledger(period_orders, t.customers, t.restaurants),
        "top_restaurants": listings.top_restaurants_in_period(t.restaurants, period_orders, 5),
        "peak_hours": listings.peak_hours(period_orders, 5)}, output_dir)


def admin_dashboard(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, output_dir: str | None = None) -> DataFrame:
    """Dashboard counters, ten recent orders and five top drivers, written together."""
    t = Tables(spark, tables_dir)
    return write_page(spark, "admin_dashboard", {
        "stats": reports.dashboard_stats(t.accounts, t.restaurants, t.drivers, t.delivery_orders, as_of),
        "recent_orders": listings.recent_orders(t.delivery_orders, 10),
        "top_drivers": listings.top_drivers(t.drivers, 5)}, output_dir)


def analytics_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Business overview, orders by status and revenue by payment method, written together."""
    t = Tables(spark, tables_dir)
    return write_page(spark, "analytics_report", {
        "overview": reports.business_overview(t.delivery_orders, t.customers),
        "by_status": reports.orders_by_status(t.delivery_orders),
        "by_payment_method": reports.revenue_by_payment_method(t.delivery_orders)}, output_dir)


def revenue_report(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, output_dir: str | None = None) -> DataFrame:
    """Monthly revenue of the last 180 days and the ten top restaurants, written together."""
    t = Tables(spark, tables_dir)
    return write_page(spark, "revenue_report", {
        "monthly": reports.monthly_revenue(t.delivery_orders, as_of, 180),
        "top_restaurants": listings.top_restaurants(t.restaurants, t.delivery_orders, 10)}, output_dir)


def driver_management_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Driver roster with duty labels and stars, and driver counters, written together."""
    t = Tables(spark, tables_dir)
    return write_page(spark, "driver_management_report", {
        "roster": views.driver_roster(t.drivers, t.accounts, False),
        "stats": reports.driver_stats(t.drivers, t.accounts)}, output_dir)


def customer_management_report(spark: SparkSession, tables_dir: str, search="kalo",
                               output_dir: str | None = None) -> DataFrame:
    """Customer search results, customer counters and recent customers, written together."""
    t = Tables(spark, tables_dir)
    return write_page(spark, "customer_management_report", {
        "results": listings.search_customers(t.customers, search),
        "stats": reports.customer_stats(t.customers, t.delivery_orders),
        "recent": listings.recent_customers(t.customers, 5)}, output_dir)


def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS output_name, count(*)::BIGINT AS row_count FROM ({sql})"
                                for name, sql in parts.items())


SALES_REPORT_SQL = _counts_sql({"summary": reports.SALES_SUMMARY_SQL, "ledger": views.SALES_LEDGER_SQL,
                                "top_restaurants": listings.TOP_RESTAURANTS_IN_PERIOD_SQL,
                                "peak_hours": listings.PEAK_HOURS_SQL})
ADMIN_DASHBOARD_SQL = _counts_sql({"stats": reports.DASHBOARD_STATS_SQL, "recent_orders": listings.RECENT_ORDERS_SQL,
                                   "top_drivers": listings.TOP_DRIVERS_SQL})
ANALYTICS_REPORT_SQL = _counts_sql({"overview": reports.BUSINESS_OVERVIEW_SQL, "by_status": reports.ORDERS_BY_STATUS_SQL,
                                    "by_payment_method": reports.REVENUE_BY_PAYMENT_METHOD_SQL})
REVENUE_REPORT_SQL = _counts_sql({"monthly": reports.MONTHLY_REVENUE_SQL,
                                  "top_restaurants": listings.TOP_RESTAURANTS_SQL})
DRIVER_MANAGEMENT_REPORT_SQL = _counts_sql({"roster": views.DRIVER_ROSTER_SQL, "stats": reports.DRIVER_STATS_SQL})
CUSTOMER_MANAGEMENT_REPORT_SQL = _counts_sql({"results": listings.SEARCH_CUSTOMERS_SQL,
                                              "stats": reports.CUSTOMER_STATS_SQL,
                                              "recent": listings.RECENT_CUSTOMERS_SQL})
