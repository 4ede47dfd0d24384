"""Customers as people to reach: one record for each, and news of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from .common import count_if
from .master_data import strip_ws

col = F.col

PHONE_DIGITS = 10  # the last digits of a number, without country code


# ---------------------------------------------------------------- duplicates
def match_customers(customers: DataFrame) -> DataFrame:
    """The record to keep for each customer, and the number of records it stands for.

    Records match by phone number or email, however written, and matches
    chain.  The oldest record of a group is kept.  Each record is linked to
    one other of the same phone or email only, so a number that very many
    share makes as many links, not pairs.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    email = strip_ws(F.lower("email"))
    phone_key = F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS))))
    email_key = F.when(email != "", F.concat(F.lit("email "), email))
    held = customers.select("customer_id", F.explode(F.array_compact(F.array(phone_key, email_key))).alias("_key"))
    first = held.groupBy("_key").agg(F.min("customer_id").alias("b"))
    groups = connected_components(held.join(first, "_key").select(col("customer_id").alias("a"), "b"))
    grouped = (customers.select("customer_id", "created_at").join(groups, col("customer_id") == col("node"), "left")
               .select("customer_id", "created_at", F.coalesce("component", "customer_id").alias("_group")))
    oldest = F.struct(col("created_at").isNull(), col("created_at"), col("customer_id"))
    kept = grouped.groupBy("_group").agg(F.min_by("customer_id", oldest).alias("kept_customer_id"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(kept, "_group").select("customer_id", "kept_customer_id", "group_size")


def move_to_kept(table: DataFrame, matched: DataFrame) -> DataFrame:
    """``table`` with the rows of merged customers under the record that is kept."""
    merged = matched.filter(col("customer_id") != col("kept_customer_id")).select("customer_id", "kept_customer_id")
    owner = F.coalesce("kept_customer_id", "customer_id").alias("customer_id")
    return table.join(merged, "customer_id", "left").select(*[owner if c == "customer_id" else c for c in table.columns])


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT customer_id, created_at, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS mail FROM customers),
link AS (SELECT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b ON length(a.digits) >= 10 AND length(b.digits) >= 10 AND right(a.digits, 10) = right(b.digits, 10)
         UNION SELECT a.customer_id, b.customer_id FROM k a JOIN k b ON a.mail <> '' AND a.mail = b.mail
         UNION SELECT customer_id, customer_id FROM k),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
SELECT a AS customer_id, arg_min(b, (created_at IS NULL, coalesce(created_at, TIMESTAMP '2000-01-01'), b)) AS kept_customer_id,
       count(*)::BIGINT AS group_size
FROM reach JOIN k ON k.customer_id = b GROUP BY a
"""


# ---------------------------------------------------------------- notices
def customer_notices(history: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One notice per order whose latest change its customer was never told.

    Earlier untold changes are counted, not sent: they are out of date.  A
    change with no mark (NULL) counts as told.
    """
    untold = col("customer_notified") == F.lit(False)
    change = F.struct("history_id", "new_status", "public_notes", F.coalesce(untold, F.lit(False)).alias("untold"))
    latest = history.groupBy("order_id").agg(F.max_by(change, F.struct("changed_at", "history_id")).alias("_latest"),
                                             count_if(untold).alias("unsent_changes")).filter("_latest.untold")
    return (latest.join(orders.select("order_id", "customer_id"), "order_id")
            .join(customers.select("customer_id", "phone_number", "email"), "customer_id")
            .select("order_id", "_latest.history_id", "_latest.new_status", "_latest.public_notes", "unsent_changes",
                    "customer_id", "phone_number", "email"))


def untold_changes(history: DataFrame, notices: DataFrame) -> DataFrame:
    """history_id of every change that the notices settle."""
    return (history.filter(col("customer_notified") == F.lit(False)).select("order_id", "history_id")
            .join(notices.select("order_id"), "order_id", "left_semi").select("history_id"))


def mark_told(history: DataFrame, told: DataFrame) -> DataFrame:
    """``history`` with the changes listed in ``told`` marked as notified."""
    mark = F.coalesce("_told", "customer_notified").alias("customer_notified")
    return (history.join(told.select("history_id", F.lit(True).alias("_told")), "history_id", "left")
            .select(*[mark if c == "customer_notified" else c for c in history.columns]))


NOTIFY_CUSTOMERS_SQL = """
WITH h AS (SELECT *, count(*) FILTER (NOT customer_notified) OVER (PARTITION BY order_id) AS unsent,
                  row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, history_id DESC) AS back
           FROM order_status_history)
SELECT order_id, history_id, new_status, public_notes, unsent::BIGINT AS unsent_changes, customer_id, c.phone_number, c.email
FROM h JOIN delivery_orders o USING (order_id) JOIN customers c USING (customer_id) WHERE back = 1 AND NOT customer_notified
"""
