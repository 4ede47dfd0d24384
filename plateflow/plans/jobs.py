"""Runnable jobs: each reads a folder of stored tables and runs one operator
with the parameters of the standard run.

Every job has the signature ``job(spark, tables_dir, **parameters)`` and
returns a DataFrame.  The defaults below are the parameters of the standard
report run; pass others to report on another clock or period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.predicates import one_of
from ..operators import listings, reports, views
from ..sources.schemas import DOMAIN_TABLES
from ..sources.tables import Tables

# Clock of the standard report run, and the standard reporting period.
REPORT_CLOCK = "2025-12-17 15:30:00"
REPORT_PERIOD = "month"


def restaurant_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.restaurant_sales(t.restaurants, t.delivery_orders)


def customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.customer_orders(t.customers, t.delivery_orders, t.restaurants)


def driver_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.driver_performance(t.drivers, t.accounts, t.delivery_orders)


def dashboard_stats(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.dashboard_stats(t.accounts, t.restaurants, t.drivers, t.delivery_orders, as_of)


def order_stats(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return reports.order_stats(Tables(spark, tables_dir).delivery_orders, as_of)


def driver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.driver_stats(t.drivers, t.accounts)


def driver_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.driver_metrics(Tables(spark, tables_dir).drivers)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_summary(Tables(spark, tables_dir).menu_items)


def menu_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.menu_categories(Tables(spark, tables_dir).menu_items)


def menu_by_category(spark: SparkSession, tables_dir: str, category=None, is_available=True) -> DataFrame:
    return reports.menu_by_category(Tables(spark, tables_dir).menu_items, category, is_available)


def menu_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.menu_stats(Tables(spark, tables_dir).menu_items)


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.customer_stats(t.customers, t.delivery_orders)


def restaurant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.restaurant_totals(t.restaurants, t.delivery_orders)


def order_metrics(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, days: int = 7) -> DataFrame:
    return reports.order_metrics(Tables(spark, tables_dir).delivery_orders, as_of, days)


def daily_revenue(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, days: int = 7) -> DataFrame:
    return reports.daily_revenue(Tables(spark, tables_dir).delivery_orders, as_of, days)


def operational_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.operational_counts(t.delivery_orders, t.drivers, t.menu_items)


def business_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.business_overview(t.delivery_orders, t.customers)


def orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orders_by_status(Tables(spark, tables_dir).delivery_orders)


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_payment_method(Tables(spark, tables_dir).delivery_orders)


def monthly_revenue(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, days: int = 180) -> DataFrame:
    return reports.monthly_revenue(Tables(spark, tables_dir).delivery_orders, as_of, days)


def sales_summary(spark: SparkSession, tables_dir: str, period=REPORT_PERIOD, as_of=REPORT_CLOCK,
                  start_date=None, end_date=None) -> DataFrame:
    orders = reports.period_orders(Tables(spark, tables_dir).delivery_orders, period, as_of,
                                   start_date, end_date)
    return reports.sales_summary(orders)


def sales_comparison(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK) -> DataFrame:
    return reports.sales_comparison(Tables(spark, tables_dir).delivery_orders, as_of)


def user_role_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_role_stats(Tables(spark, tables_dir).accounts)


def tagged_order_stats(spark: SparkSession, tables_dir: str, as_of=REPORT_CLOCK, prefix="TEST-") -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.tagged_order_stats(t.delivery_orders, t.restaurants, t.drivers, as_of, prefix)


# ---------------------------------------------------------------- listings and searches


def list_restaurants(spark: SparkSession, tables_dir: str, is_active=True, is_open=None) -> DataFrame:
    return listings.list_restaurants(Tables(spark, tables_dir).restaurants, is_active, is_open)


def restaurant_menu(spark: SparkSession, tables_dir: str, category=None, is_available=True,
                    restaurant_id=None) -> DataFrame:
    menu_items = Tables(spark, tables_dir).menu_items.filter(one_of("restaurant_id", restaurant_id))
    return listings.restaurant_menu(menu_items, category, is_available)


def search_menu_items(spark: SparkSession, tables_dir: str, search="spicy", restaurant_id=None,
                      category=None, availability=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.search_menu_items(t.menu_items, t.restaurants, search, restaurant_id, category, availability)


def search_orders(spark: SparkSession, tables_dir: str, search="kalo", start_date="2025-12-01",
                  end_date="2025-12-31", status=None, restaurant_id=None, payment_status=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.search_orders(t.delivery_orders, t.customers, search, start_date, end_date, status,
                                  restaurant_id, payment_status)


def search_customers(spark: SparkSession, tables_dir: str, search="kalo") -> DataFrame:
    return listings.search_customers(Tables(spark, tables_dir).customers, search)


def customer_addresses(spark: SparkSession, tables_dir: str, customer_id=None) -> DataFrame:
    return listings.customer_addresses(Tables(spark, tables_dir).addresses.filter(one_of("customer_id", customer_id)))


def restaurants_open_at(spark: SparkSession, tables_dir: str, as_of="2025-07-04 21:45:00") -> DataFrame:
    return listings.restaurants_open_at(Tables(spark, tables_dir).restaurants, as_of)


def orders_in_period(spark: SparkSession, tables_dir: str, period=REPORT_PERIOD, as_of=REPORT_CLOCK,
                     start_date=None, end_date=None) -> DataFrame:
    return listings.orders_in_period(Tables(spark, tables_dir).delivery_orders, period, as_of,
                                     start_date, end_date)


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.lookup_keys(t.order_actions, t.delivery_orders)


def list_users(spark: SparkSession, tables_dir: str, role="all", status="all") -> DataFrame:
    return listings.list_users(Tables(spark, tables_dir).accounts, role, status)


def recent_orders(spark: SparkSession, tables_dir: str, k=10, prefix=None) -> DataFrame:
    return listings.recent_orders(Tables(spark, tables_dir).delivery_orders, k, prefix)


def recent_customers(spark: SparkSession, tables_dir: str, k=5) -> DataFrame:
    return listings.recent_customers(Tables(spark, tables_dir).customers, k)


def top_drivers(spark: SparkSession, tables_dir: str, k=5) -> DataFrame:
    return listings.top_drivers(Tables(spark, tables_dir).drivers, k)


def paginate_menu(spark: SparkSession, tables_dir: str, page=3, per_page=20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.paginate_menu(t.menu_items, t.restaurants, page, per_page)


def top_restaurants(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.top_restaurants(t.restaurants, t.delivery_orders, k)


def top_restaurants_in_period(spark: SparkSession, tables_dir: str, period=REPORT_PERIOD, as_of=REPORT_CLOCK,
                              k=5, start_date=None, end_date=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.top_restaurants_in_period(t.restaurants,
                                              reports.period_orders(t.delivery_orders, period, as_of, start_date, end_date), k)


def peak_hours(spark: SparkSession, tables_dir: str, period=REPORT_PERIOD, as_of=REPORT_CLOCK, k=5,
               start_date=None, end_date=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.peak_hours(reports.period_orders(t.delivery_orders, period, as_of, start_date, end_date), k)


def top_items(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.top_items(t.order_items, t.menu_items, k)


def rank_drivers(spark: SparkSession, tables_dir: str, k=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.rank_drivers(t.drivers, t.accounts, t.delivery_orders, k)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return listings.table_row_counts({name: t[name] for name in DOMAIN_TABLES})


# ---------------------------------------------------------------- joined views
def active_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.active_orders(t.delivery_orders, t.customers, t.restaurants, t.addresses, t.drivers, t.accounts)


def available_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.available_drivers(t.drivers, t.accounts)


def dispatchable_drivers(spark: SparkSession, tables_dir: str, vehicle_type=None, min_rating=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.dispatchable_drivers(t.drivers, t.accounts, vehicle_type, min_rating)


def driver_roster(spark: SparkSession, tables_dir: str, available_only=False) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.driver_roster(t.drivers, t.accounts, available_only)


def order_tracking(spark: SparkSession, tables_dir: str, as_of="2025-12-31 20:00:00", order_ids=None) -> DataFrame:
    t, wanted = Tables(spark, tables_dir), one_of("order_id", order_ids)
    return views.order_tracking(t.delivery_orders.filter(wanted), t.drivers, t.restaurants, t.addresses,
                                t.order_status_history.filter(wanted), as_of)


def customer_profiles(spark: SparkSession, tables_dir: str, customer_ids=None) -> DataFrame:
    t, wanted = Tables(spark, tables_dir), one_of("customer_id", customer_ids)
    return views.customer_profiles(t.customers.filter(wanted), t.addresses.filter(wanted))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.user_profiles(t.accounts, t.customers, t.drivers, t.delivery_orders)


def sales_ledger(spark: SparkSession, tables_dir: str, period=REPORT_PERIOD, as_of=REPORT_CLOCK,
                 start_date=None, end_date=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.sales_ledger(reports.period_orders(t.delivery_orders, period, as_of, start_date, end_date),
                              t.customers, t.restaurants)


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.status_timeline(Tables(spark, tables_dir).order_status_history)


def approx_restaurant_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_restaurant_reach(Tables(spark, tables_dir).delivery_orders)


def on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.on_time_rate(Tables(spark, tables_dir).delivery_orders)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_retention(Tables(spark, tables_dir).delivery_orders)
