"""Sales, revenue, customer, driver and menu reports.

Every report pre-aggregates the large order tables before joining the
small dimension tables, so the only shuffles carry one partial aggregate per
(partition, key).  Counters over several tables are single-row aggregates
merged with ``combine_rows``.  The ``*_SQL`` constants state each report's
result for DuckDB over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_position
from ..functions.periods import date_lit, in_period, on_date, since, to_date, ts_lit
from ..functions.predicates import driver_on_duty, in_progress_order, open_order
from .common import combine_rows, count_if, mean_double, money_sum, money_sum_or_zero, sum_if

col = F.col


# ---------------------------------------------------------------- restaurant_sales
def restaurant_sales(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Per restaurant, orders that are not cancelled (NULL status dropped too).

    A restaurant with no orders at all stays with 0 orders and NULL sums; one
    whose every order is cancelled or NULL disappears.
    """
    kept = F.coalesce(col("order_status") != F.lit("cancelled"), F.lit(False))
    per_rest = (orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("_all"),
        count_if(kept).alias("total_orders"),
        F.sum(F.when(kept, col("total_amount"))).cast("decimal(20,2)").alias("total_revenue"),
        F.count_distinct(F.when(kept, col("customer_id"))).alias("unique_customers"),
        F.min(F.when(kept, col("created_at"))).alias("first_order_date"),
        F.max(F.when(kept, col("created_at"))).alias("last_order_date")))
    joined = (restaurants.select("restaurant_id", col("name").alias("restaurant_name"))
              .join(per_rest, "restaurant_id", "left")
              .filter(col("_all").isNull() | (col("total_orders") > 0))
              .select("restaurant_id", "restaurant_name",
                      F.coalesce(col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                      "total_revenue",
                      mean_double(col("total_revenue"), col("total_orders")).alias("avg_order_value"),
                      F.coalesce(col("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
                      "first_order_date", "last_order_date"))
    ranked = global_position(joined, [col("total_revenue").desc_nulls_last(), col("restaurant_id").asc()])
    return ranked.select("restaurant_id", "restaurant_name", col("position").cast("int"),
                         "total_orders", "total_revenue", "avg_order_value", "unique_customers",
                         "first_order_date", "last_order_date")


RESTAURANT_SALES_SQL = """
SELECT r.restaurant_id, r.name AS restaurant_name,
       CAST(row_number() OVER (ORDER BY sum(o.total_amount) DESC NULLS LAST, r.restaurant_id) AS INTEGER) AS position,
       CAST(count(o.order_id) AS BIGINT) AS total_orders,
       sum(o.total_amount) AS total_revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.order_id), 0) AS avg_order_value,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS unique_customers,
       min(o.created_at) AS first_order_date, max(o.created_at) AS last_order_date
FROM restaurants r LEFT JOIN delivery_orders o ON r.restaurant_id = o.restaurant_id
WHERE o.order_id IS NULL OR (o.order_status IS NOT NULL AND o.order_status <> 'cancelled')
GROUP BY r.restaurant_id, r.name
"""


# ---------------------------------------------------------------- customer_orders
def customer_orders(customers: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per customer over all statuses: count, spend, mean, first and last
    order, and the distinct names of the restaurants ordered from."""
    per_pair = (orders.filter(col("customer_id").isNotNull())
                .groupBy("customer_id", "restaurant_id").agg(
                    F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spent"),
                    F.min("created_at").alias("first_order"), F.max("created_at").alias("last_order")))
    named = per_pair.join(restaurants.select("restaurant_id", "name"), "restaurant_id", "left")
    per_cust = named.groupBy("customer_id").agg(
        F.sum("n").alias("total_orders"), F.sum("spent").cast("decimal(20,2)").alias("total_spent"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.array_sort(F.collect_set("name")).alias("_names"))
    joined = (customers.select("customer_id", col("name").alias("customer_name"), "phone_number", "email")
              .join(per_cust, "customer_id", "left")
              .select("customer_id", "customer_name", "phone_number", "email",
                      F.coalesce(col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
                      "total_spent",
                      mean_double(col("total_spent"), col("total_orders")).alias("avg_order_value"),
                      "first_order", "last_order",
                      F.when(F.size("_names") > 0, F.array_join("_names", ", "))
                      .alias("restaurants_ordered_from")))
    ranked = global_position(joined, [col("total_spent").desc_nulls_last(), col("customer_id").asc()])
    return ranked.select("customer_id", "customer_name", "phone_number", "email",
                         col("position").cast("int"), "total_orders", "total_spent", "avg_order_value",
                         "first_order", "last_order", "restaurants_ordered_from")


CUSTOMER_ORDERS_SQL = """
WITH names AS (
  SELECT o.customer_id, string_agg(DISTINCT r.name, ', ' ORDER BY r.name) AS restaurants_ordered_from
  FROM delivery_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  GROUP BY o.customer_id),
agg AS (
  SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS total_spent,
         min(created_at) AS first_order, max(created_at) AS last_order
  FROM delivery_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.name AS customer_name, c.phone_number, c.email,
       CAST(row_number() OVER (ORDER BY a.total_spent DESC NULLS LAST, c.customer_id) AS INTEGER) AS position,
       CAST(coalesce(a.total_orders, 0) AS BIGINT) AS total_orders, a.total_spent,
       CAST(a.total_spent AS DOUBLE) / a.total_orders AS avg_order_value,
       a.first_order, a.last_order, n.restaurants_ordered_from
FROM customers c LEFT JOIN agg a ON c.customer_id = a.customer_id
LEFT JOIN names n ON c.customer_id = n.customer_id
"""


# ---------------------------------------------------------------- driver_performance
def driver_performance(drivers: DataFrame, accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per driver with an account: stored counters, success rate, orders
    currently ready or out for delivery, and the latest delivery among them."""
    from ..functions.scalars import success_rate
    current = (orders.filter(col("order_status").isin("ready", "out_for_delivery")
                             & col("driver_id").isNotNull())
               .groupBy("driver_id").agg(F.count(F.lit(1)).alias("current_assignments"),
                                         F.max("delivered_at").alias("last_delivery")))
    base = (drivers.join(accounts.select("user_id", "username", "email"), "user_id", "inner")
            .join(current, "driver_id", "left")
            .select("driver_id", "username", "email", "rating", "total_deliveries",
                    "completed_deliveries", "failed_deliveries", "total_earnings",
                    "avg_delivery_time",
                    success_rate(col("completed_deliveries"), col("total_deliveries")).alias("success_rate"),
                    F.coalesce(col("current_assignments"), F.lit(0)).cast("long").alias("current_assignments"),
                    "last_delivery"))
    ranked = global_position(base, [col("rating").desc_nulls_first(),
                                    col("success_rate").desc_nulls_first(), col("driver_id").asc()])
    return ranked.select("driver_id", "username", "email", col("position").cast("int"), "rating",
                         "total_deliveries", "completed_deliveries", "failed_deliveries",
                         "total_earnings", "avg_delivery_time", "success_rate",
                         "current_assignments", "last_delivery")


DRIVER_PERFORMANCE_SQL = """
WITH cur AS (
  SELECT driver_id, count(*) AS n, max(delivered_at) AS last_delivery FROM delivery_orders
  WHERE order_status IN ('ready', 'out_for_delivery') AND driver_id IS NOT NULL GROUP BY driver_id),
base AS (
  SELECT d.driver_id, a.username, a.email, d.rating, d.total_deliveries, d.completed_deliveries,
         d.failed_deliveries, d.total_earnings, d.avg_delivery_time,
         CASE WHEN d.total_deliveries IS NULL OR d.total_deliveries = 0 THEN NULL
              ELSE CAST(round(CAST(d.completed_deliveries AS DECIMAL(20,0)) * 100 / d.total_deliveries, 2) AS DECIMAL(7,2)) END AS success_rate,
         CAST(coalesce(cur.n, 0) AS BIGINT) AS current_assignments, cur.last_delivery
  FROM drivers d JOIN accounts a ON d.user_id = a.user_id LEFT JOIN cur ON d.driver_id = cur.driver_id)
SELECT driver_id, username, email,
       CAST(row_number() OVER (ORDER BY rating DESC NULLS FIRST, success_rate DESC NULLS FIRST, driver_id) AS INTEGER) AS position,
       rating, total_deliveries, completed_deliveries, failed_deliveries, total_earnings,
       avg_delivery_time, success_rate, current_assignments, last_delivery
FROM base
"""


# ---------------------------------------------------------------- dashboard_stats
def dashboard_stats(accounts: DataFrame, restaurants: DataFrame, drivers: DataFrame,
                    orders: DataFrame, as_of) -> DataFrame:
    """The 14 admin dashboard counters, one aggregate pass per table."""
    role = col("role")
    users = accounts.agg(
        F.count(F.lit(1)).alias("total_users"), count_if(col("is_active")).alias("active_users"),
        count_if(role == "admin").alias("admins"), count_if(role == "driver").alias("drivers"),
        count_if(role == "manager").alias("managers"), count_if(role == "employee").alias("employees"),
        count_if(role == "user").alias("customers"))
    rests = restaurants.agg(F.count(F.lit(1)).alias("restaurants_count"))
    drv = drivers.agg(count_if(col("is_available")).alias("active_drivers"),
                      count_if(col("is_on_shift")).alias("on_shift_drivers"))
    ords = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                      count_if(col("order_status") == "pending").alias("pending_orders"),
                      count_if(in_progress_order(col("order_status"))).alias("active_orders"),
                      count_if(on_date(col("created_at"), as_of)).alias("today_orders"))
    out = combine_rows(users, rests, drv, ords)
    return out.select([col(c).cast("long") for c in out.columns])


DASHBOARD_STATS_SQL = """
SELECT (SELECT count(*) FROM accounts)::BIGINT AS total_users,
       (SELECT count(*) FILTER (WHERE is_active) FROM accounts)::BIGINT AS active_users,
       (SELECT count(*) FILTER (WHERE role = 'admin') FROM accounts)::BIGINT AS admins,
       (SELECT count(*) FILTER (WHERE role = 'driver') FROM accounts)::BIGINT AS drivers,
       (SELECT count(*) FILTER (WHERE role = 'manager') FROM accounts)::BIGINT AS managers,
       (SELECT count(*) FILTER (WHERE role = 'employee') FROM accounts)::BIGINT AS employees,
       (SELECT count(*) FILTER (WHERE role = 'user') FROM accounts)::BIGINT AS customers,
       (SELECT count(*) FROM restaurants)::BIGINT AS restaurants_count,
       (SELECT count(*) FILTER (WHERE is_available) FROM drivers)::BIGINT AS active_drivers,
       (SELECT count(*) FILTER (WHERE is_on_shift) FROM drivers)::BIGINT AS on_shift_drivers,
       (SELECT count(*) FROM delivery_orders)::BIGINT AS total_orders,
       (SELECT count(*) FILTER (WHERE order_status = 'pending') FROM delivery_orders)::BIGINT AS pending_orders,
       (SELECT count(*) FILTER (WHERE order_status IN ('confirmed','preparing','ready','out_for_delivery')) FROM delivery_orders)::BIGINT AS active_orders,
       (SELECT count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-17') FROM delivery_orders)::BIGINT AS today_orders
"""


# ---------------------------------------------------------------- order_stats
def order_stats(orders: DataFrame, as_of) -> DataFrame:
    """Order page counters over all orders; revenue counts every order."""
    s = col("order_status")
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(s == "pending").alias("pending_orders"),
        count_if(in_progress_order(s)).alias("active_orders"),
        count_if(s == "delivered").alias("delivered_orders"),
        count_if(s == "cancelled").alias("cancelled_orders"),
        money_sum_or_zero(col("total_amount")).alias("total_revenue"),
        count_if(on_date(col("created_at"), as_of)).alias("today_orders"),
        count_if((s == "delivered") & on_date(col("delivered_at"), as_of)).alias("delivered_today"))


ORDER_STATS_SQL = """
SELECT count(*)::BIGINT AS total_orders,
       count(*) FILTER (WHERE order_status = 'pending')::BIGINT AS pending_orders,
       count(*) FILTER (WHERE order_status IN ('confirmed','preparing','ready','out_for_delivery'))::BIGINT AS active_orders,
       count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'cancelled')::BIGINT AS cancelled_orders,
       coalesce(sum(total_amount), 0) AS total_revenue,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-17')::BIGINT AS today_orders,
       count(*) FILTER (WHERE order_status = 'delivered' AND CAST(delivered_at AS DATE) = DATE '2025-12-17')::BIGINT AS delivered_today
FROM delivery_orders
"""


# ---------------------------------------------------------------- driver_stats / driver_metrics
def driver_stats(drivers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drivers that have an account: counts and mean rating with NULL as 0."""
    with_account = drivers.join(accounts.select("user_id"), "user_id", "left_semi")
    return with_account.agg(
        F.count(F.lit(1)).alias("total_drivers"),
        count_if(col("is_available")).alias("available_drivers"),
        count_if(col("is_on_shift")).alias("on_shift_drivers"),
        F.coalesce(F.avg(F.coalesce(col("rating"), F.lit(0)).cast("double")), F.lit(0.0)).alias("avg_rating"))


DRIVER_STATS_SQL = """
SELECT count(*)::BIGINT AS total_drivers,
       count(*) FILTER (WHERE d.is_available)::BIGINT AS available_drivers,
       count(*) FILTER (WHERE d.is_on_shift)::BIGINT AS on_shift_drivers,
       coalesce(avg(CAST(coalesce(d.rating, 0) AS DOUBLE)), 0.0) AS avg_rating
FROM drivers d WHERE d.user_id IN (SELECT user_id FROM accounts)
"""


def driver_metrics(drivers: DataFrame) -> DataFrame:
    """All drivers; available and on shift; mean of non-NULL ratings."""
    return drivers.agg(
        F.count(F.lit(1)).alias("total_drivers"),
        count_if(driver_on_duty(col("is_available"), col("is_on_shift"))).alias("available_drivers"),
        F.avg(col("rating").cast("double")).alias("avg_driver_rating"))


DRIVER_METRICS_SQL = """
SELECT count(*)::BIGINT AS total_drivers,
       count(*) FILTER (WHERE is_available AND is_on_shift)::BIGINT AS available_drivers,
       avg(CAST(rating AS DOUBLE)) AS avg_driver_rating
FROM drivers
"""


# ---------------------------------------------------------------- menus
def category_summary(menu_items: DataFrame) -> DataFrame:
    """Item count and summed price per stored category; the NULL group is
    labelled 'Uncategorized' after grouping and sorts last."""
    grouped = menu_items.groupBy("category").agg(
        F.count(F.lit(1)).alias("item_count"), money_sum_or_zero(col("price")).alias("total_value"))
    ranked = global_position(grouped, [col("category").asc_nulls_last()])
    return ranked.select(F.coalesce(col("category"), F.lit("Uncategorized")).alias("category_name"),
                         col("position").cast("int"), col("item_count").cast("long"), "total_value")


CATEGORY_SUMMARY_SQL = """
SELECT coalesce(category, 'Uncategorized') AS category_name,
       CAST(row_number() OVER (ORDER BY category ASC NULLS LAST) AS INTEGER) AS position,
       count(*)::BIGINT AS item_count, coalesce(sum(price), 0) AS total_value
FROM menu_items GROUP BY category
"""


def menu_categories(menu_items: DataFrame) -> DataFrame:
    """Distinct non-empty categories, bytewise ascending."""
    cats = menu_items.select("category").filter(col("category").isNotNull() & (col("category") != "")).distinct()
    ranked = global_position(cats, [col("category").asc()])
    return ranked.select("category", col("position").cast("int"))


MENU_CATEGORIES_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM menu_items WHERE category IS NOT NULL AND category <> '')
"""


def menu_by_category(menu_items: DataFrame, category: str | None = None,
                     is_available: bool | None = True) -> DataFrame:
    """Per restaurant: a map from category (NULL or empty → 'Other') to its
    items sorted by name, then id, and the sorted category list.

    Items are grouped per (restaurant, category) first, so each collected
    list is one category of one menu.
    """
    items = menu_items
    if is_available is not None:
        items = items.filter(col("is_available") == F.lit(is_available))
    label = F.when(col("category").isNull() | (col("category") == ""), F.lit("Other")).otherwise(col("category"))
    items = items.withColumn("_cat", label)
    if category not in (None, "", "all"):
        items = items.filter(col("_cat") == F.lit(category))
    per_cat = items.groupBy("restaurant_id", "_cat").agg(
        F.array_sort(F.collect_list(F.struct("name", "item_id", "price"))).alias("_items"))
    per_cat = per_cat.withColumn("_items", F.transform("_items", lambda s: F.struct(
        s["item_id"].alias("item_id"), s["name"].alias("name"), s["price"].alias("price"))))
    per_rest = per_cat.groupBy("restaurant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_cat", "_items"))).alias("categories"))
    return per_rest.select("restaurant_id", F.array_sort(F.map_keys("categories")).alias("category_list"),
                           "categories")


def menu_stats(menu_items: DataFrame) -> DataFrame:
    """Menu items in total and available."""
    return menu_items.agg(F.count(F.lit(1)).alias("total_items"),
                          count_if(col("is_available")).alias("available_items"))


MENU_STATS_SQL = """
SELECT count(*)::BIGINT AS total_items, count(*) FILTER (WHERE is_available)::BIGINT AS available_items
FROM menu_items
"""


# ---------------------------------------------------------------- customers
def customer_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, and distinct non-NULL customer ids among the orders."""
    return combine_rows(
        customers.agg(F.count(F.lit(1)).alias("total_customers")),
        orders.agg(F.count_distinct("customer_id").alias("customers_with_orders")))


CUSTOMER_STATS_SQL = """
SELECT (SELECT count(*) FROM customers)::BIGINT AS total_customers,
       (SELECT count(DISTINCT customer_id) FROM delivery_orders)::BIGINT AS customers_with_orders
"""


# ---------------------------------------------------------------- restaurant_totals
def restaurant_totals(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Every restaurant with its all-time order count and revenue."""
    per_rest = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("total_amount").alias("total_revenue"))
    return (restaurants.select("restaurant_id", "name", "is_active", "is_open")
            .join(per_rest, "restaurant_id", "left")
            .select("restaurant_id", "name",
                    F.coalesce(col("orders_count"), F.lit(0)).cast("long").alias("orders_count"),
                    F.coalesce(col("total_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
                    "is_active", "is_open"))


RESTAURANT_TOTALS_SQL = """
SELECT r.restaurant_id, r.name, count(o.order_id)::BIGINT AS orders_count,
       coalesce(sum(o.total_amount), 0) AS total_revenue, r.is_active, r.is_open
FROM restaurants r LEFT JOIN delivery_orders o ON r.restaurant_id = o.restaurant_id
GROUP BY r.restaurant_id, r.name, r.is_active, r.is_open
"""


# ---------------------------------------------------------------- API metrics
def order_metrics(orders: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Orders created since ``days`` before the clock, no upper bound.

    delivered and cancelled counts are NULL over no rows, mean and revenue 0.
    """
    recent = orders.filter(since(col("created_at"), as_of, days))
    s = col("order_status")
    return recent.agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_if(s == "delivered").alias("delivered_orders"),
        sum_if(s == "cancelled").alias("cancelled_orders"),
        F.coalesce(F.avg(col("total_amount").cast("double")), F.lit(0.0)).alias("avg_order_value"),
        money_sum_or_zero(col("total_amount")).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"))


ORDER_METRICS_SQL = """
SELECT count(*)::BIGINT AS total_orders,
       sum(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END)::BIGINT AS delivered_orders,
       sum(CASE WHEN order_status = 'cancelled' THEN 1 ELSE 0 END)::BIGINT AS cancelled_orders,
       coalesce(avg(CAST(total_amount AS DOUBLE)), 0.0) AS avg_order_value,
       coalesce(sum(total_amount), 0) AS total_revenue,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM delivery_orders WHERE created_at >= TIMESTAMP '2025-12-10 15:30:00'
"""


def daily_revenue(orders: DataFrame, as_of=None, days: int | None = 7) -> DataFrame:
    """Order count and revenue per calendar day since ``days`` before the clock
    (all days when ``as_of`` is None)."""
    rows = orders.filter(col("created_at").isNotNull())
    if as_of is not None and days is not None:
        rows = rows.filter(since(col("created_at"), as_of, days))
    return (rows.groupBy(F.to_date("created_at").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum(col("total_amount")).alias("daily_revenue")))


DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS order_date, count(*)::BIGINT AS order_count, sum(total_amount) AS daily_revenue
FROM delivery_orders WHERE created_at >= TIMESTAMP '2025-12-10 15:30:00' GROUP BY 1
"""


def operational_counts(orders: DataFrame, drivers: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Health counters: orders, open orders, drivers available and on shift, available items."""
    return combine_rows(
        orders.agg(F.count(F.lit(1)).alias("total_orders"),
                   count_if(open_order(col("order_status"))).alias("open_orders")),
        drivers.agg(count_if(driver_on_duty(col("is_available"), col("is_on_shift"))).alias("available_drivers")),
        menu_items.agg(count_if(col("is_available")).alias("available_menu_items")))


OPERATIONAL_COUNTS_SQL = """
SELECT (SELECT count(*) FROM delivery_orders)::BIGINT AS total_orders,
       (SELECT count(*) FILTER (WHERE order_status NOT IN ('delivered', 'cancelled')) FROM delivery_orders)::BIGINT AS open_orders,
       (SELECT count(*) FILTER (WHERE is_available AND is_on_shift) FROM drivers)::BIGINT AS available_drivers,
       (SELECT count(*) FILTER (WHERE is_available) FROM menu_items)::BIGINT AS available_menu_items
"""


# ---------------------------------------------------------------- analytics page
def business_overview(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """All-time orders, revenue, customers and mean order value (0 without orders)."""
    o = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                   money_sum_or_zero(col("total_amount")).alias("total_revenue"))
    c = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    out = combine_rows(o, c)
    return out.select("total_orders", "total_revenue", "total_customers",
                      F.coalesce(mean_double(col("total_revenue"), col("total_orders")), F.lit(0.0))
                      .alias("avg_order_value"))


BUSINESS_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM delivery_orders)::BIGINT AS total_orders,
       (SELECT coalesce(sum(total_amount), 0) FROM delivery_orders) AS total_revenue,
       (SELECT count(*) FROM customers)::BIGINT AS total_customers,
       coalesce((SELECT CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0) FROM delivery_orders), 0.0) AS avg_order_value
"""


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Order count per stored status value (NULL is its own group)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


ORDERS_BY_STATUS_SQL = """
SELECT order_status, count(*)::BIGINT AS order_count FROM delivery_orders GROUP BY order_status
"""


def revenue_by_payment_method(orders: DataFrame) -> DataFrame:
    """Order count and revenue per non-NULL payment method as stored."""
    return (orders.filter(col("payment_method").isNotNull()).groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum(col("total_amount")).alias("revenue")))


REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, count(*)::BIGINT AS order_count, sum(total_amount) AS revenue
FROM delivery_orders WHERE payment_method IS NOT NULL GROUP BY payment_method
"""


def monthly_revenue(orders: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Revenue and orders per calendar month since ``days`` before the clock,
    newest month first."""
    grouped = (orders.filter(since(col("created_at"), as_of, days))
               .groupBy(F.trunc("created_at", "month").alias("month"))
               .agg(money_sum(col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("orders")))
    ranked = global_position(grouped, [col("month").desc()])
    return ranked.select("month", col("position").cast("int"), "revenue", "orders")


MONTHLY_REVENUE_SQL = """
SELECT month, CAST(row_number() OVER (ORDER BY month DESC) AS INTEGER) AS position, revenue, orders FROM (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, sum(total_amount) AS revenue, count(*)::BIGINT AS orders
  FROM delivery_orders WHERE created_at >= TIMESTAMP '2025-06-20 15:30:00' GROUP BY 1)
"""


# ---------------------------------------------------------------- sales report
def sales_summary(period_orders: DataFrame) -> DataFrame:
    """Summary over the orders of a period; every value 0 when it is empty."""
    z = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    agg = period_orders.agg(
        z(F.sum("total_amount")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        count_if(col("order_status") == "delivered").alias("completed_orders"),
        z(F.sum("subtotal")).alias("subtotal_sum"), z(F.sum("tax")).alias("tax_sum"),
        z(F.sum("delivery_fee")).alias("delivery_fee_sum"),
        count_if(col("delivery_type") == "delivery").alias("delivery_count"),
        count_if(col("delivery_type") == "pickup").alias("pickup_count"))
    return agg.select("total_revenue", "total_orders", "completed_orders",
                      F.coalesce(mean_double(col("total_revenue"), col("total_orders")), F.lit(0.0))
                      .alias("average_order_value"),
                      "subtotal_sum", "tax_sum", "delivery_fee_sum", "delivery_count", "pickup_count")


PERIOD_FILTER_SQL = ("created_at >= TIMESTAMP '2025-12-01 00:00:00' "
                     "AND created_at <= TIMESTAMP '2025-12-18 00:00:00'")

SALES_SUMMARY_SQL = f"""
SELECT coalesce(sum(total_amount), 0) AS total_revenue, count(*)::BIGINT AS total_orders,
       count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS completed_orders,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0), 0.0) AS average_order_value,
       coalesce(sum(subtotal), 0) AS subtotal_sum, coalesce(sum(tax), 0) AS tax_sum,
       coalesce(sum(delivery_fee), 0) AS delivery_fee_sum,
       count(*) FILTER (WHERE delivery_type = 'delivery')::BIGINT AS delivery_count,
       count(*) FILTER (WHERE delivery_type = 'pickup')::BIGINT AS pickup_count
FROM delivery_orders WHERE {PERIOD_FILTER_SQL}
"""


def sales_comparison(orders: DataFrame, as_of) -> DataFrame:
    """Revenue today, yesterday, this month so far and last month, one scan."""
    d = to_date(as_of)
    m = d.replace(day=1)
    p = (m - dt.timedelta(days=1)).replace(day=1)
    day = F.to_date("created_at")
    amt = col("total_amount")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)).cast("decimal(20,2)")

    return orders.filter(col("created_at") >= ts_lit(p)).agg(
        total(day == date_lit(d)).alias("today_sales"),
        total(day == date_lit(d - dt.timedelta(days=1))).alias("yesterday_sales"),
        total(day >= date_lit(m)).alias("month_sales"),
        total((day >= date_lit(p)) & (day < date_lit(m))).alias("last_month_sales"))


SALES_COMPARISON_SQL = """
SELECT coalesce(sum(total_amount) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-17'), 0) AS today_sales,
       coalesce(sum(total_amount) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-16'), 0) AS yesterday_sales,
       coalesce(sum(total_amount) FILTER (WHERE CAST(created_at AS DATE) >= DATE '2025-12-01'), 0) AS month_sales,
       coalesce(sum(total_amount) FILTER (WHERE CAST(created_at AS DATE) >= DATE '2025-11-01'
                                           AND CAST(created_at AS DATE) < DATE '2025-12-01'), 0) AS last_month_sales
FROM delivery_orders
"""


def user_role_stats(accounts: DataFrame) -> DataFrame:
    """Accounts in total and per role (exact role text)."""
    role = col("role")
    return accounts.agg(F.count(F.lit(1)).alias("total_users"),
                        count_if(role == "user").alias("total_customers"),
                        count_if(role == "driver").alias("total_drivers"),
                        count_if(role == "admin").alias("total_admins"),
                        count_if(role == "restaurant").alias("total_restaurants"))


USER_ROLE_STATS_SQL = """
SELECT count(*)::BIGINT AS total_users,
       count(*) FILTER (WHERE role = 'user')::BIGINT AS total_customers,
       count(*) FILTER (WHERE role = 'driver')::BIGINT AS total_drivers,
       count(*) FILTER (WHERE role = 'admin')::BIGINT AS total_admins,
       count(*) FILTER (WHERE role = 'restaurant')::BIGINT AS total_restaurants
FROM accounts
"""


def tagged_order_stats(orders: DataFrame, restaurants: DataFrame, drivers: DataFrame,
                       as_of, prefix: str = "TEST-") -> DataFrame:
    """Orders whose id has the tag prefix, in total and today; active
    restaurants; available drivers."""
    tagged = col("order_id").startswith(prefix)
    return combine_rows(
        orders.agg(count_if(tagged).alias("total_test_orders"),
                   count_if(tagged & on_date(col("created_at"), as_of)).alias("today_test_orders")),
        restaurants.agg(count_if(col("is_active")).alias("active_restaurants")),
        drivers.agg(count_if(col("is_available")).alias("available_drivers")))


TAGGED_ORDER_STATS_SQL = """
SELECT (SELECT count(*) FILTER (WHERE starts_with(order_id, 'TEST-')) FROM delivery_orders)::BIGINT AS total_test_orders,
       (SELECT count(*) FILTER (WHERE starts_with(order_id, 'TEST-') AND CAST(created_at AS DATE) = DATE '2025-12-17') FROM delivery_orders)::BIGINT AS today_test_orders,
       (SELECT count(*) FILTER (WHERE is_active) FROM restaurants)::BIGINT AS active_restaurants,
       (SELECT count(*) FILTER (WHERE is_available) FROM drivers)::BIGINT AS available_drivers
"""


def period_orders(orders: DataFrame, period: str, as_of, start_date=None, end_date=None) -> DataFrame:
    """Orders of a named reporting period (see ``functions.periods``)."""
    return orders.filter(in_period(col("created_at"), period, as_of, start_date, end_date))


# ---------------------------------------------------------------- approximate reach
REACH_LG_K = 14  # 2^14 registers: a standard error of 0.65%


def approx_restaurant_reach(orders: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Orders and approximate distinct customers per restaurant and month.

    Every (restaurant, month) keeps one mergeable sketch of bounded size.  It
    lists the hashes of the first customers one by one and turns to registers
    as they grow in number, so small groups are not blurred.  The result is
    clamped into [1, order_count], which only moves it toward the exact value.
    """
    kept = orders.filter(col("customer_id").isNotNull() & col("restaurant_id").isNotNull()
                         & col("created_at").isNotNull()
                         & F.coalesce(col("order_status") != F.lit("cancelled"), F.lit(False)))
    sketch = (kept.groupBy("restaurant_id", F.trunc("created_at", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("order_count"), F.hll_sketch_agg("customer_id", F.lit(lg_k)).alias("_sketch")))
    return sketch.select("restaurant_id", "month", "order_count", F.least(
        F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1)), col("order_count")).cast("long").alias("approx_customers"))


# ---------------------------------------------------------------- on-time deliveries
def on_time_rate(orders: DataFrame) -> DataFrame:
    """Per restaurant and month of delivery: delivered orders that have both
    an estimate and a delivery time, how many arrived by the estimate, the
    share in percent (half up, 2 places) and the mean minutes late of the
    late ones."""
    done = orders.filter((col("order_status") == "delivered") & col("delivered_at").isNotNull()
                         & col("estimated_delivery").isNotNull() & col("restaurant_id").isNotNull())
    late_min = (F.unix_micros(col("delivered_at").cast("timestamp"))
                - F.unix_micros(col("estimated_delivery").cast("timestamp"))) / F.lit(60_000_000.0)
    on_time = col("delivered_at") <= col("estimated_delivery")
    grouped = done.groupBy("restaurant_id", F.trunc("delivered_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_if(on_time).alias("on_time_orders"),
        F.avg(F.when(~on_time, late_min)).alias("avg_minutes_late"))
    return grouped.select("restaurant_id", "month", "delivered_orders", "on_time_orders",
                          F.round(col("on_time_orders").cast("decimal(20,0)") * 100
                                  / col("delivered_orders").cast("decimal(20,0)"), 2).cast("decimal(5,2)")
                          .alias("on_time_pct"),
                          "avg_minutes_late")


ON_TIME_RATE_SQL = """
SELECT restaurant_id, CAST(date_trunc('month', delivered_at) AS DATE) AS month,
       count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE delivered_at <= estimated_delivery)::BIGINT AS on_time_orders,
       CAST(round(CAST(count(*) FILTER (WHERE delivered_at <= estimated_delivery) AS DECIMAL(20,0)) * 100
                  / count(*), 2) AS DECIMAL(5,2)) AS on_time_pct,
       avg(CASE WHEN delivered_at > estimated_delivery
                THEN (epoch_us(delivered_at) - epoch_us(estimated_delivery)) / 60000000.0 END) AS avg_minutes_late
FROM delivery_orders
WHERE order_status = 'delivered' AND delivered_at IS NOT NULL AND estimated_delivery IS NOT NULL
  AND restaurant_id IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- retention cohorts
def customer_retention(orders: DataFrame) -> DataFrame:
    """Monthly retention: customers grouped by the month of their first
    order (cohort); for each later month offset, how many of them ordered
    in that month, and the share of the cohort in percent.

    Orders are reduced to distinct (customer, month) pairs first, keyed by
    the pair, so a customer with a large share of the orders adds at most one
    row per month to the later joins.
    """
    pairs = (orders.filter(col("customer_id").isNotNull() & col("created_at").isNotNull())
             .select("customer_id", F.trunc("created_at", "month").alias("month")).distinct())
    firsts = pairs.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = (pairs.join(firsts, "customer_id")
              .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = active.filter(col("month_offset") == 0).select("cohort_month", col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", col("cohort_size").cast("long"),
                    col("active_customers").cast("long"),
                    F.round(col("active_customers").cast("decimal(20,0)") * 100
                            / col("cohort_size").cast("decimal(20,0)"), 2).cast("decimal(5,2)")
                    .alias("retention_pct")))


CUSTOMER_RETENTION_SQL = """
WITH pairs AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM delivery_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM pairs GROUP BY customer_id),
active AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, p.month) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM pairs p JOIN firsts f USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, s.active_customers::BIGINT AS cohort_size,
       a.active_customers::BIGINT AS active_customers,
       CAST(round(CAST(a.active_customers AS DECIMAL(20,0)) * 100 / s.active_customers, 2) AS DECIMAL(5,2)) AS retention_pct
FROM active a JOIN active s ON a.cohort_month = s.cohort_month AND s.month_offset = 0
"""
