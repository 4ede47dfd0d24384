"""Listings, searches, paging and top-k reports.

Positions over whole tables come from ``global_position`` (range-sorted, no
single-task window); top-k lists keep ``k`` rows per partition before one
merge.  Searches push their filters to the scan and join a second table only
when the search needs it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_position, position_within, top_k
from ..functions.periods import in_period, to_date, ts_lit
from ..functions.predicates import driver_free_for_work
from ..functions.scalars import ilike_contains
from .common import money_sum

col = F.col


# ---------------------------------------------------------------- restaurants
def list_restaurants(restaurants: DataFrame, is_active: bool | None = True,
                     is_open: bool | None = None) -> DataFrame:
    """Restaurants by flag, sorted by name bytewise; NULL fee, minimum and rating as 0."""
    rows = restaurants
    if is_active is not None:
        rows = rows.filter(col("is_active") == F.lit(is_active))
    if is_open is not None:
        rows = rows.filter(col("is_open") == F.lit(is_open))
    rows = rows.select("restaurant_id", "name", "is_open",
                       F.coalesce(col("delivery_fee"), F.lit(0)).cast("decimal(10,2)").alias("delivery_fee"),
                       F.coalesce(col("min_order_amount"), F.lit(0)).cast("decimal(10,2)").alias("min_order_amount"),
                       F.coalesce(col("rating"), F.lit(0)).cast("decimal(3,2)").alias("rating"),
                       "opening_time", "closing_time")
    ranked = global_position(rows, [col("name").asc(), col("restaurant_id").asc()])
    return ranked.select("restaurant_id", "name", col("position").cast("int"), "is_open", "delivery_fee",
                         "min_order_amount", "rating", "opening_time", "closing_time")


LIST_RESTAURANTS_SQL = """
SELECT restaurant_id, name, CAST(row_number() OVER (ORDER BY name, restaurant_id) AS INTEGER) AS position,
       is_open, coalesce(delivery_fee, 0) AS delivery_fee, coalesce(min_order_amount, 0) AS min_order_amount,
       coalesce(rating, 0) AS rating, opening_time, closing_time
FROM restaurants WHERE is_active
"""


def restaurants_open_at(restaurants: DataFrame, as_of) -> DataFrame:
    """Open flag set and opening <= time of day <= closing, compared as
    'HH:mm:ss' text; NULL hours mean closed and hours never wrap."""
    t = F.date_format(ts_lit(as_of), "HH:mm:ss")
    return (restaurants.filter(F.coalesce(col("is_open"), F.lit(False))
                               & (col("opening_time") <= t) & (t <= col("closing_time")))
            .select("restaurant_id", "name", "opening_time", "closing_time"))


RESTAURANTS_OPEN_AT_SQL = """
SELECT restaurant_id, name, opening_time, closing_time FROM restaurants
WHERE is_open AND opening_time <= '21:45:00' AND '21:45:00' <= closing_time
"""


# ---------------------------------------------------------------- menus
def restaurant_menu(menu_items: DataFrame, category: str | None = None,
                    is_available: bool | None = True) -> DataFrame:
    """Flat menu per restaurant: category (NULL last), then name, then id."""
    rows = menu_items
    if is_available is not None:
        rows = rows.filter(col("is_available") == F.lit(is_available))
    if category not in (None, "", "all"):
        rows = rows.filter(col("category") == F.lit(category))
    pos = position_within(["restaurant_id"], [col("category").asc_nulls_last(), col("name").asc(),
                                              col("item_id").asc()])
    return rows.select("item_id", "restaurant_id", pos.alias("position"), "category", "name", "price")


RESTAURANT_MENU_SQL = """
SELECT item_id, restaurant_id,
       CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY category ASC NULLS LAST, name, item_id) AS INTEGER) AS position,
       category, name, price
FROM menu_items WHERE is_available
"""


def search_menu_items(menu_items: DataFrame, restaurants: DataFrame, search: str | None = None,
                      restaurant_id: str | None = None, category: str | None = None,
                      availability: bool | None = None) -> DataFrame:
    """Items of existing restaurants matching optional filters and a
    case-insensitive search on name, description or category; newest first."""
    rows = menu_items
    if restaurant_id is not None:
        rows = rows.filter(col("restaurant_id") == F.lit(restaurant_id))
    if category not in (None, "", "all"):
        rows = rows.filter(col("category") == F.lit(category))
    if availability is not None:
        rows = rows.filter(col("is_available") == F.lit(availability))
    if search:
        rows = rows.filter(F.coalesce(ilike_contains(col("name"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("description"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("category"), search), F.lit(False)))
    rows = rows.join(restaurants.select("restaurant_id", col("name").alias("restaurant_name")),
                     "restaurant_id", "inner")
    ranked = global_position(rows.select("item_id", "restaurant_name", "name", "category", "created_at"),
                             [col("created_at").desc_nulls_first(), col("item_id").asc()])
    return ranked.select("item_id", "restaurant_name", col("position").cast("int"), "name", "category")


SEARCH_MENU_ITEMS_SQL = """
SELECT m.item_id, r.name AS restaurant_name,
       CAST(row_number() OVER (ORDER BY m.created_at DESC NULLS FIRST, m.item_id) AS INTEGER) AS position,
       m.name, m.category
FROM menu_items m JOIN restaurants r ON m.restaurant_id = r.restaurant_id
WHERE lower(m.name) LIKE '%spicy%' OR lower(m.description) LIKE '%spicy%' OR lower(m.category) LIKE '%spicy%'
"""


def paginate(listing: DataFrame, time: str, order: list, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of ``listing`` in ``order``, which starts with the column
    ``time``, newest first and NULL before all; paging figures on every row.

    Rows are counted by day first (one number a day reaches the driver), and
    only the days that the page touches are put in order.  total_pages is at
    least 1 and ``page`` is clamped into range.
    """
    day = F.to_date(time)
    counts = sorted(listing.groupBy(day.alias("day")).count().collect(), key=lambda r: (r["day"] is None, r["day"] or dt.date.min), reverse=True)
    total = sum(r["count"] for r in counts)
    total_pages = max(1, math.ceil(total / per_page))
    page = min(max(1, int(page)), total_pages)
    lo, hi = (page - 1) * per_page + 1, page * per_page
    newer, seen, touched = 0, 0, F.lit(False)
    for r in counts:
        if seen + r["count"] < lo:
            newer += r["count"]
        elif seen < hi:
            touched |= day.eqNullSafe(F.lit(r["day"]).cast("date"))
        seen += r["count"]
    ranked = global_position(listing.filter(touched), order).withColumn("position", col("position") + newer)
    return (ranked.filter((col("position") >= lo) & (col("position") <= hi))
            .withColumn("page", F.lit(page))
            .withColumn("total_items", F.lit(total).cast("long"))
            .withColumn("total_pages", F.lit(total_pages))
            .withColumn("has_prev", F.lit(page > 1))
            .withColumn("has_next", F.lit(page < total_pages)))


def paginate_menu(menu_items: DataFrame, restaurants: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """Admin menu listing (items of existing restaurants, newest first), one page."""
    listing = menu_items.join(restaurants.select("restaurant_id"), "restaurant_id", "left_semi")
    out = paginate(listing.select("item_id", "created_at"), "created_at",
                   [col("created_at").desc_nulls_first(), col("item_id").asc()], page, per_page)
    return out.select("item_id", "position", "page", "total_items", "total_pages", "has_prev", "has_next")


PAGINATE_MENU_SQL = """
WITH listing AS (
  SELECT item_id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, item_id) AS position
  FROM menu_items WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants)),
tot AS (SELECT count(*) AS n, greatest(1, CAST(ceil(count(*) / 20.0) AS INTEGER)) AS pages FROM listing),
pg AS (SELECT least(greatest(3, 1), pages) AS page, n, pages FROM tot)
SELECT item_id, CAST(position AS BIGINT) AS position, CAST(page AS INTEGER) AS page, CAST(n AS BIGINT) AS total_items,
       CAST(pages AS INTEGER) AS total_pages, page > 1 AS has_prev, page < pages AS has_next
FROM listing, pg WHERE position BETWEEN (page - 1) * 20 + 1 AND page * 20
"""


# ---------------------------------------------------------------- orders and customers
def search_orders(orders: DataFrame, customers: DataFrame, search: str | None = None,
                  start_date=None, end_date=None, status: str | None = None,
                  restaurant_id: str | None = None, payment_status: str | None = None) -> DataFrame:
    """Orders by optional filters and a search on order id, customer name or
    phone; the customer table is joined only when searching.  Dates are
    [start 00:00, end + 1 day 00:00)."""
    import datetime as dt
    rows = orders
    if status is not None:
        rows = rows.filter(col("order_status") == F.lit(status))
    if restaurant_id is not None:
        rows = rows.filter(col("restaurant_id") == F.lit(restaurant_id))
    if payment_status is not None:
        rows = rows.filter(col("payment_status") == F.lit(payment_status))
    if start_date is not None:
        rows = rows.filter(col("created_at") >= ts_lit(to_date(start_date)))
    if end_date is not None:
        rows = rows.filter(col("created_at") < ts_lit(to_date(end_date) + dt.timedelta(days=1)))
    rows = rows.select("order_id", "customer_id", "created_at", "order_status")
    cust = customers.select("customer_id", col("name").alias("customer_name"), "phone_number")
    rows = rows.join(cust, "customer_id", "left")
    if search:
        rows = rows.filter(F.coalesce(ilike_contains(col("order_id"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("customer_name"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("phone_number"), search), F.lit(False)))
    ranked = global_position(rows, [col("created_at").desc_nulls_first(), col("order_id").asc()])
    return ranked.select("order_id", col("position").cast("int"), "created_at", "order_status", "customer_name")


SEARCH_ORDERS_SQL = """
SELECT o.order_id, CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.order_id) AS INTEGER) AS position,
       o.created_at, o.order_status, c.name AS customer_name
FROM delivery_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.created_at >= TIMESTAMP '2025-12-01 00:00:00' AND o.created_at < TIMESTAMP '2026-01-01 00:00:00'
  AND (lower(o.order_id) LIKE '%kalo%' OR lower(c.name) LIKE '%kalo%' OR lower(c.phone_number) LIKE '%kalo%')
"""


def search_customers(customers: DataFrame, search: str | None = None) -> DataFrame:
    """Customers matching a term in name, phone, email or id, newest first;
    without a term every customer, by id."""
    rows = customers
    if search:
        rows = rows.filter(F.coalesce(ilike_contains(col("name"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("phone_number"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("email"), search), F.lit(False))
                           | F.coalesce(ilike_contains(col("customer_id"), search), F.lit(False)))
        order = [col("created_at").desc_nulls_first(), col("customer_id").asc()]
    else:
        order = [col("customer_id").asc()]
    ranked = global_position(rows.select("customer_id", "name", "phone_number", "email", "created_at"), order)
    return ranked.select("customer_id", col("position").cast("int"), "name", "phone_number", "email")


SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, customer_id) AS INTEGER) AS position,
       name, phone_number, email
FROM customers
WHERE lower(name) LIKE '%kalo%' OR lower(phone_number) LIKE '%kalo%' OR lower(email) LIKE '%kalo%'
   OR lower(customer_id) LIKE '%kalo%'
"""


def customer_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses per customer: default first (NULL, true, false), newest, id."""
    pos = position_within(["customer_id"], [col("is_default").desc_nulls_first(),
                                            col("created_at").desc_nulls_first(), col("address_id").asc()])
    return addresses.select("address_id", "customer_id", pos.alias("position"), "is_default")


CUSTOMER_ADDRESSES_SQL = """
SELECT address_id, customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY is_default DESC NULLS FIRST,
                                created_at DESC NULLS FIRST, address_id) AS INTEGER) AS position, is_default
FROM addresses
"""


def orders_in_period(orders: DataFrame, period: str, as_of, start_date=None, end_date=None) -> DataFrame:
    """Orders of a reporting period, newest first."""
    rows = (orders.filter(in_period(col("created_at"), period, as_of, start_date, end_date))
            .select("order_id", "created_at", "total_amount", "order_status"))
    ranked = global_position(rows, [col("created_at").desc(), col("order_id").asc()])
    return ranked.select("order_id", col("position").cast("int"), "created_at", "total_amount", "order_status")


ORDERS_IN_PERIOD_SQL = """
SELECT order_id, CAST(row_number() OVER (ORDER BY created_at DESC, order_id) AS INTEGER) AS position,
       created_at, total_amount, order_status
FROM delivery_orders
WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00' AND created_at <= TIMESTAMP '2025-12-18 00:00:00'
"""


def lookup(keys: DataFrame, table: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``keys`` with a ``found`` flag and
    the ``values`` of the matching ``table`` row (NULL when not found).

    One left join replaces a lookup per key; ``table`` must be unique on
    ``key``."""
    distinct = keys.select(key).filter(col(key).isNotNull()).distinct()
    found = table.select(key, *values).withColumn("found", F.lit(True))
    return (distinct.join(found, key, "left")
            .select(key, F.coalesce(col("found"), F.lit(False)).alias("found"), *values))


def lookup_keys(keys: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Orders named by incoming requests, with the stored status, restaurant
    and total, flagging ids that do not exist."""
    return lookup(keys, orders, key, ["order_status", "restaurant_id", "total_amount"])


LOOKUP_KEYS_SQL = """
SELECT k.order_id, o.order_id IS NOT NULL AS found, o.order_status, o.restaurant_id, o.total_amount
FROM (SELECT DISTINCT order_id FROM order_actions WHERE order_id IS NOT NULL) k
LEFT JOIN delivery_orders o ON k.order_id = o.order_id
"""


def list_users(accounts: DataFrame, role: str = "all", status: str = "all") -> DataFrame:
    """Accounts by role and active state, newest first."""
    rows = accounts
    if role != "all":
        rows = rows.filter(col("role") == F.lit(role))
    if status == "active":
        rows = rows.filter(col("is_active") == F.lit(True))
    elif status == "inactive":
        rows = rows.filter(col("is_active") == F.lit(False))
    ranked = global_position(rows.select("user_id", "username", "role", "is_active", "created_at"),
                             [col("created_at").desc_nulls_first(), col("user_id").asc()])
    return ranked.select("user_id", col("position").cast("int"), "username", "role", "is_active")


LIST_USERS_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, user_id) AS INTEGER) AS position,
       username, role, is_active
FROM accounts
"""


# ---------------------------------------------------------------- top-k
def recent_orders(orders: DataFrame, k: int = 10, prefix: str | None = None) -> DataFrame:
    """The k newest orders, optionally only ids with a prefix."""
    rows = orders if prefix is None else orders.filter(col("order_id").startswith(prefix))
    best = top_k(rows.select("order_id", "created_at", "order_status", "total_amount"),
                 [col("created_at").desc_nulls_first(), col("order_id").asc()], k)
    return best.select("order_id", col("rank").cast("int"), "created_at", "order_status", "total_amount")


RECENT_ORDERS_SQL = """
SELECT order_id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, order_id) AS INTEGER) AS rank,
       created_at, order_status, total_amount
FROM delivery_orders ORDER BY created_at DESC NULLS FIRST, order_id LIMIT 10
"""


def recent_customers(customers: DataFrame, k: int = 5) -> DataFrame:
    """The k most recently created customers."""
    best = top_k(customers.select("customer_id", "name", "created_at"),
                 [col("created_at").desc_nulls_first(), col("customer_id").asc()], k)
    return best.select("customer_id", col("rank").cast("int"), "name", "created_at")


RECENT_CUSTOMERS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, customer_id) AS INTEGER) AS rank,
       name, created_at
FROM customers ORDER BY created_at DESC NULLS FIRST, customer_id LIMIT 5
"""


def top_drivers(drivers: DataFrame, k: int = 5) -> DataFrame:
    """The k best drivers by rating, then completed deliveries."""
    best = top_k(drivers.select("driver_id", "rating", "completed_deliveries"),
                 [col("rating").desc_nulls_first(), col("completed_deliveries").desc_nulls_first(),
                  col("driver_id").asc()], k)
    return best.select("driver_id", col("rank").cast("int"), "rating", "completed_deliveries")


TOP_DRIVERS_SQL = """
SELECT driver_id, CAST(row_number() OVER (ORDER BY rating DESC NULLS FIRST, completed_deliveries DESC NULLS FIRST, driver_id) AS INTEGER) AS rank,
       rating, completed_deliveries
FROM drivers ORDER BY rating DESC NULLS FIRST, completed_deliveries DESC NULLS FIRST, driver_id LIMIT 5
"""


def top_restaurants(restaurants: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """All-time revenue and orders; only restaurants that have orders."""
    per_rest = orders.groupBy("restaurant_id").agg(money_sum(col("total_amount")).alias("revenue"),
                                                   F.count(F.lit(1)).alias("orders"))
    rows = per_rest.join(restaurants.select("restaurant_id", "name"), "restaurant_id", "inner")
    best = top_k(rows, [col("revenue").desc_nulls_last(), col("restaurant_id").asc()], k)
    return best.select("restaurant_id", "name", col("rank").cast("int"), "revenue", "orders")


TOP_RESTAURANTS_SQL = """
SELECT r.restaurant_id, r.name,
       CAST(row_number() OVER (ORDER BY sum(o.total_amount) DESC NULLS LAST, r.restaurant_id) AS INTEGER) AS rank,
       sum(o.total_amount) AS revenue, count(*)::BIGINT AS orders
FROM restaurants r JOIN delivery_orders o ON r.restaurant_id = o.restaurant_id
GROUP BY r.restaurant_id, r.name
ORDER BY revenue DESC NULLS LAST, r.restaurant_id LIMIT 10
"""


def top_restaurants_in_period(restaurants: DataFrame, period_orders: DataFrame, k: int = 5) -> DataFrame:
    """Revenue in a period; restaurants without orders rank with 0."""
    per_rest = period_orders.groupBy("restaurant_id").agg(F.sum("total_amount").alias("revenue"),
                                                          F.count(F.lit(1)).alias("orders"))
    rows = (restaurants.select("restaurant_id", "name").join(per_rest, "restaurant_id", "left")
            .select("restaurant_id", "name",
                    F.coalesce(col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.coalesce(col("orders"), F.lit(0)).cast("long").alias("orders")))
    best = top_k(rows, [col("revenue").desc(), col("restaurant_id").asc()], k)
    return best.select("restaurant_id", "name", col("rank").cast("int"), "revenue", "orders")


TOP_RESTAURANTS_IN_PERIOD_SQL = """
WITH p AS (
  SELECT restaurant_id, sum(total_amount) AS revenue, count(*) AS orders FROM delivery_orders
  WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00' AND created_at <= TIMESTAMP '2025-12-18 00:00:00'
  GROUP BY restaurant_id)
SELECT r.restaurant_id, r.name,
       CAST(row_number() OVER (ORDER BY coalesce(p.revenue, 0) DESC, r.restaurant_id) AS INTEGER) AS rank,
       coalesce(p.revenue, 0) AS revenue, coalesce(p.orders, 0)::BIGINT AS orders
FROM restaurants r LEFT JOIN p ON r.restaurant_id = p.restaurant_id
ORDER BY coalesce(p.revenue, 0) DESC, r.restaurant_id LIMIT 5
"""


def peak_hours(period_orders: DataFrame, k: int = 5, first_hour: int = 8, last_hour: int = 21) -> DataFrame:
    """Busiest hours of day (8 to 21) by order count, the earlier hour winning ties."""
    hourly = (period_orders.withColumn("hour", F.hour("created_at"))
              .filter((col("hour") >= first_hour) & (col("hour") <= last_hour))
              .groupBy("hour").agg(F.count(F.lit(1)).alias("order_count"),
                                   money_sum(col("total_amount")).alias("revenue")))
    best = top_k(hourly, [col("order_count").desc(), col("hour").asc()], k)
    return best.select(col("hour").cast("int"), col("rank").cast("int"), "order_count", "revenue")


PEAK_HOURS_SQL = """
SELECT CAST(hour AS INTEGER) AS hour, CAST(row_number() OVER (ORDER BY order_count DESC, hour) AS INTEGER) AS rank,
       order_count, revenue FROM (
  SELECT hour(created_at) AS hour, count(*)::BIGINT AS order_count, sum(total_amount) AS revenue
  FROM delivery_orders
  WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00' AND created_at <= TIMESTAMP '2025-12-18 00:00:00'
    AND hour(created_at) BETWEEN 8 AND 21
  GROUP BY 1)
ORDER BY order_count DESC, hour LIMIT 5
"""


def top_items(order_items: DataFrame, menu_items: DataFrame, k: int = 10) -> DataFrame:
    """Menu items by quantity sold over all lines, with revenue.

    Lines are summed per item before the join, so a very hot item costs one
    partial aggregate per partition, not a skewed join.
    """
    per_item = order_items.groupBy("item_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(col("quantity") * col("unit_price")).cast("decimal(22,2)").alias("revenue"))
    rows = per_item.join(menu_items.select("item_id", "name"), "item_id", "inner")
    best = top_k(rows, [col("quantity").desc_nulls_last(), col("item_id").asc()], k)
    return best.select("item_id", "name", col("rank").cast("int"), "quantity", "revenue")


TOP_ITEMS_SQL = """
SELECT i.item_id, m.name,
       CAST(row_number() OVER (ORDER BY sum(i.quantity) DESC NULLS LAST, i.item_id) AS INTEGER) AS rank,
       sum(i.quantity)::BIGINT AS quantity, sum(i.quantity * i.unit_price) AS revenue
FROM order_items i JOIN menu_items m ON i.item_id = m.item_id
GROUP BY i.item_id, m.name
ORDER BY sum(i.quantity) DESC NULLS LAST, i.item_id LIMIT 10
"""


def rank_drivers(drivers: DataFrame, accounts: DataFrame, orders: DataFrame, k: int | None = None) -> DataFrame:
    """Free drivers for automatic dispatch: best rating (NULL first), then
    fewest orders out for delivery, then id."""
    pool = driver_pool(drivers, accounts, orders)
    best = top_k(pool, [col("rating").desc_nulls_first(), col("out_for_delivery_orders").asc(),
                        col("driver_id").asc()], k)
    return best.select("driver_id", col("rank").cast("int"), "rating", "out_for_delivery_orders")


def driver_pool(drivers: DataFrame, accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Drivers free for work with their count of orders out for delivery."""
    acc = accounts.select("user_id", col("is_active").alias("_acct_active"))
    pool = (drivers.join(acc, "user_id", "inner")
            .filter(driver_free_for_work(col("is_available"), col("is_on_shift"), col("shift_start"),
                                         col("_acct_active"))))
    busy = (orders.filter((col("order_status") == "out_for_delivery") & col("driver_id").isNotNull())
            .groupBy("driver_id").agg(F.count(F.lit(1)).alias("out_for_delivery_orders")))
    return (pool.join(busy, "driver_id", "left")
            .select("driver_id", "rating",
                    F.coalesce(col("out_for_delivery_orders"), F.lit(0)).cast("long").alias("out_for_delivery_orders")))


RANK_DRIVERS_SQL = """
WITH busy AS (SELECT driver_id, count(*) AS n FROM delivery_orders WHERE order_status = 'out_for_delivery' GROUP BY driver_id)
SELECT d.driver_id,
       CAST(row_number() OVER (ORDER BY d.rating DESC NULLS FIRST, coalesce(b.n, 0), d.driver_id) AS INTEGER) AS rank,
       d.rating, coalesce(b.n, 0)::BIGINT AS out_for_delivery_orders
FROM drivers d JOIN accounts a ON d.user_id = a.user_id LEFT JOIN busy b ON d.driver_id = b.driver_id
WHERE d.is_available AND a.is_active AND (d.is_on_shift OR d.shift_start IS NULL)
"""


# ---------------------------------------------------------------- catalogue
def table_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, row_count) for each named frame, by name."""
    from functools import reduce
    names = sorted(frames)
    parts = [frames[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    ranked = global_position(stacked, [col("table_name").asc()])
    return ranked.select("table_name", col("position").cast("int"), "row_count")


TABLE_ROW_COUNTS_SQL = """
SELECT table_name, CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position, row_count FROM (
  SELECT 'accounts' AS table_name, count(*)::BIGINT AS row_count FROM accounts UNION ALL
  SELECT 'addresses', count(*) FROM addresses UNION ALL
  SELECT 'customers', count(*) FROM customers UNION ALL
  SELECT 'delivery_orders', count(*) FROM delivery_orders UNION ALL
  SELECT 'driver_pings', count(*) FROM driver_pings UNION ALL
  SELECT 'drivers', count(*) FROM drivers UNION ALL
  SELECT 'menu_items', count(*) FROM menu_items UNION ALL
  SELECT 'order_actions', count(*) FROM order_actions UNION ALL
  SELECT 'order_items', count(*) FROM order_items UNION ALL
  SELECT 'order_requests', count(*) FROM order_requests UNION ALL
  SELECT 'order_status_history', count(*) FROM order_status_history UNION ALL
  SELECT 'restaurants', count(*) FROM restaurants)
"""
