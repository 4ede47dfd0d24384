"""What customers order: items bought together, and the orders to expect."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import date_lit, to_date, ts_lit
from ..functions.predicates import is_true
from ..session import materialize

col = F.col

SUGGESTIONS = 3


# ---------------------------------------------------------------- menu suggestions
def suggest_menu_items(order_items: DataFrame, menu_items: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """For each menu item, the available items of its restaurant that most
    orders hold together with it.

    What an order holds of one restaurant is a basket, no larger than the
    menu.  Equal baskets are counted before any pair is made, so a popular
    item adds to a few counts instead of making pairs in every order.
    """
    menu = menu_items.filter(col("restaurant_id").isNotNull()).select(
        "item_id", "restaurant_id", is_true(col("is_available")).alias("available"))
    baskets = (order_items.filter(col("order_id").isNotNull()).select("order_id", "item_id").join(menu, "item_id")
               .groupBy("order_id", "restaurant_id").agg(F.array_sort(F.collect_set(F.struct("item_id", "available"))).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    pairs = (baskets.select("basket", F.explode("basket.item_id").alias("item_id"), "orders")
             .select("item_id", F.explode("basket").alias("other"), "orders")
             .filter(col("other.available") | (col("other.item_id") == col("item_id")))
             .groupBy("item_id", col("other.item_id").alias("companion_id")).agg(F.sum("orders").alias("orders_together")))
    # The pair of an item with itself counts the orders that hold it.
    itself = col("companion_id") == col("item_id")
    holding = F.max(F.when(itself, col("orders_together"))).over(Window.partitionBy("item_id"))
    best = Window.partitionBy("item_id").orderBy(itself, F.desc("orders_together"), "companion_id")
    return (pairs.withColumn("_holding", holding).withColumn("position", F.row_number().over(best))
            .filter(~itself & (col("position") <= most))
            .select("item_id", "position", "companion_id", "orders_together",
                    (col("orders_together") / col("_holding")).cast("double").alias("share")))


SUGGEST_MENU_ITEMS_SQL = """
WITH held AS (SELECT DISTINCT i.order_id, i.item_id, m.restaurant_id, m.is_available
              FROM order_items i JOIN menu_items m USING (item_id) WHERE i.order_id IS NOT NULL),
pair AS (SELECT a.item_id, b.item_id AS companion_id, count(*) AS n
         FROM held a JOIN held b ON a.order_id = b.order_id AND a.restaurant_id = b.restaurant_id AND a.item_id <> b.item_id
         WHERE b.is_available GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, companion_id) AS position FROM pair)
SELECT item_id, position::INTEGER AS position, companion_id, n::BIGINT AS orders_together,
       n / (SELECT count(*) FROM held h WHERE h.item_id = ranked.item_id) AS share
FROM ranked WHERE position <= 3
"""


# ---------------------------------------------------------------- demand forecast
RECENT_DAYS, LONG_DAYS, WEEKS = 28, 182, 8
PAST_STARTS = 4  # earlier forecasts that the weights are learnt from
_FEATURES = ["recent", "long", "weekday", "one"]


def _weekday(day: Column) -> Column:
    return F.weekday(day)


def _levels(daily: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Per restaurant and start: mean orders a day over the days before it, and
    by day of the week.  Only days before the start are read."""
    dated = daily.withColumn("start", F.explode(F.array(*map(date_lit, starts))))
    age = F.datediff("start", "day")
    mean = lambda days, *only: F.sum(F.when((age <= days) & (F.lit(True) if not only else only[0]), col("n")).otherwise(0))
    return (dated.filter((age > 0) & (age <= LONG_DAYS)).groupBy("restaurant_id", "start").agg(
        (mean(RECENT_DAYS) / RECENT_DAYS).alias("recent"), (mean(LONG_DAYS) / LONG_DAYS).alias("long"),
        F.array(*[mean(7 * WEEKS, _weekday(col("day")) == w) / WEEKS for w in range(7)]).alias("_by_weekday")))


def _rows(restaurants: DataFrame, daily: DataFrame, starts: list[dt.date], days: int) -> DataFrame:
    """One row for each restaurant, start and day from there on, with its features."""
    wanted = (restaurants.select("restaurant_id").withColumn("start", F.explode(F.array(*map(date_lit, starts))))
              .join(_levels(daily, starts), ["restaurant_id", "start"], "left")
              .withColumn("day", F.explode(F.sequence("start", F.date_add("start", days - 1)))))
    zero = lambda c: F.coalesce(c, F.lit(0.0)).cast("double")
    return wanted.select("restaurant_id", "day", zero(col("recent")).alias("recent"), zero(col("long")).alias("long"),
                         zero(F.get("_by_weekday", _weekday(col("day")))).alias("weekday"), F.lit(1.0).alias("one"))


def forecast_restaurant_orders(orders: DataFrame, restaurants: DataFrame, first_day, last_day) -> DataFrame:
    """Expected orders of every restaurant on each day of a period.

    A forecast weighs the restaurant's mean over the last weeks, over half a
    year and on the same day of the week.  The weights are those that would
    have suited the periods before best (least squares over all restaurants;
    only the sums for four weights reach the driver).  Orders from
    ``first_day`` on are never read.
    """
    first, last = to_date(first_day), to_date(last_day)
    days = (last - first).days + 1
    daily = materialize(orders.filter((col("created_at") < ts_lit(first)) & col("restaurant_id").isNotNull())
                        .groupBy("restaurant_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    past = [first - dt.timedelta(days=days * k) for k in range(1, PAST_STARTS + 1)]
    seen = (_rows(restaurants, daily, past, days).join(daily, ["restaurant_id", "day"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("double")))
    size = len(_FEATURES)
    sums = seen.agg(*[F.sum(col(a) * col(b)) for a in _FEATURES for b in [*_FEATURES, "n"]]).first()
    table = np.array([v or 0.0 for v in sums]).reshape(size, size + 1)
    weights = np.linalg.lstsq(table[:, :size], table[:, size], rcond=1e-9)[0].tolist()
    expected = sum((col(name) * weight for name, weight in zip(_FEATURES, weights)), F.lit(0.0))
    return _rows(restaurants, daily, [first], days).select(
        "restaurant_id", "day", F.greatest(expected, F.lit(0.0)).alias("predicted_orders"))
