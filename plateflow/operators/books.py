"""Checks of the order books and the drivers' monthly pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

col = F.col

DRIVER_SHARE = "0.20"  # of an order's total


# ---------------------------------------------------------------- reconciliation
def reconcile_orders(orders: DataFrame, order_items: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order and failed check: the total against its parts, the
    subtotal against the order's lines, the status against its latest history
    row.  Lines and history are reduced to one row per order before they meet
    the orders, which are read once for all checks."""
    lines = order_items.groupBy("order_id").agg(F.sum(col("quantity") * col("unit_price")).alias("_lines"))
    latest = history.groupBy("order_id").agg(F.max_by("new_status", F.struct("changed_at", "history_id")).alias("_latest"))
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    parts = amount(col("subtotal")) + amount(col("tax")) + amount(col("delivery_fee")) - amount(col("discount"))

    def check(name: str, fails, stored, expected):
        return F.when(fails, F.struct(F.lit(name).alias("check_name"), stored.cast("string").alias("stored"),
                                      expected.cast("string").alias("expected")))

    def compare(name: str, stored, expected):
        return check(name, amount(stored) != amount(expected), amount(stored), amount(expected))

    checks = F.array_compact(F.array(
        compare("total", col("total_amount"), parts), compare("lines", col("subtotal"), col("_lines")),
        check("status", col("order_status").isNull() | col("_latest").isNull() | (col("order_status") != col("_latest")),
              col("order_status"), col("_latest"))))
    return (orders.select("order_id", "total_amount", "subtotal", "tax", "delivery_fee", "discount", "order_status")
            .join(lines, "order_id", "left").join(latest, "order_id", "left")
            .select("order_id", F.inline(checks)))


RECONCILE_ORDERS_SQL = """
WITH l AS (SELECT order_id, sum(quantity * unit_price) AS lines FROM order_items GROUP BY order_id),
h AS (SELECT order_id, arg_max(new_status, (changed_at, history_id)) AS latest FROM order_status_history GROUP BY order_id),
o AS (SELECT *, coalesce(subtotal, 0) + coalesce(tax, 0) + coalesce(delivery_fee, 0) - coalesce(discount, 0) AS parts
      FROM delivery_orders LEFT JOIN l USING (order_id) LEFT JOIN h USING (order_id))
SELECT order_id, 'total' AS check_name, coalesce(total_amount, 0)::DECIMAL(20,2)::VARCHAR AS stored, parts::DECIMAL(20,2)::VARCHAR AS expected
FROM o WHERE coalesce(total_amount, 0) <> parts
UNION ALL
SELECT order_id, 'lines', coalesce(subtotal, 0)::DECIMAL(20,2)::VARCHAR, coalesce(lines, 0)::DECIMAL(20,2)::VARCHAR
FROM o WHERE coalesce(subtotal, 0) <> coalesce(lines, 0)
UNION ALL
SELECT order_id, 'status', order_status, latest FROM o WHERE order_status IS NULL OR latest IS NULL OR order_status <> latest
"""


# ---------------------------------------------------------------- driver pay
def driver_pay_statements(orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Deliveries, order value and pay per driver and month, with the pay so
    far.  A driver earns ``DRIVER_SHARE`` of each delivered order, rounded to
    cents; the order counts in the month of its delivery, or of its creation
    where no delivery time is stored."""
    money = lambda c: c.cast("decimal(20,2)")
    earned = F.round(col("total_amount") * F.lit(DRIVER_SHARE).cast("decimal(3,2)"), 2)
    monthly = (orders.filter(col("order_status") == "delivered")
               .select("driver_id", F.trunc(F.coalesce("delivered_at", "created_at"), "month").alias("month"), "total_amount")
               .filter(col("month").isNotNull()).join(drivers.select("driver_id"), "driver_id", "left_semi")
               .groupBy("driver_id", "month").agg(F.count(F.lit(1)).alias("deliveries"), money(F.sum("total_amount")).alias("order_value"),
                                                  money(F.sum(earned)).alias("pay")))
    so_far = F.sum("pay").over(Window.partitionBy("driver_id").orderBy("month"))
    return monthly.withColumn("pay_to_date", money(so_far))


DRIVER_PAY_STATEMENTS_SQL = """
WITH m AS (
  SELECT driver_id, date_trunc('month', coalesce(delivered_at, created_at))::DATE AS month, count(*)::BIGINT AS deliveries,
         sum(total_amount)::DECIMAL(20,2) AS order_value, sum(round(total_amount * 0.20, 2))::DECIMAL(20,2) AS pay
  FROM delivery_orders SEMI JOIN drivers USING (driver_id)
  WHERE order_status = 'delivered' AND coalesce(delivered_at, created_at) IS NOT NULL GROUP BY ALL)
SELECT *, sum(pay) OVER (PARTITION BY driver_id ORDER BY month)::DECIMAL(20,2) AS pay_to_date FROM m
"""


def differing_earnings(statements: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers whose stored earnings are not the pay of all their months."""
    paid = statements.groupBy("driver_id").agg(F.sum("pay").alias("pay"))
    none = F.lit(0).cast("decimal(20,2)")
    both = drivers.select("driver_id", F.coalesce(col("total_earnings"), none).cast("decimal(20,2)").alias("total_earnings"))
    return (both.join(paid, "driver_id", "left").withColumn("pay", F.coalesce("pay", none).cast("decimal(20,2)"))
            .filter(col("total_earnings") != col("pay")))
