"""Order intake: validation, the four pricing rules, and placement.

A table of order requests replaces the one-request-per-call handler.  Every
request is checked against the stored tables only, so requests never affect
each other and the whole batch is a handful of joins:

* payload items are exploded with their position and joined to the menu;
* each item gets its first failing check, and the request keeps the item
  failure with the lowest position (``min`` of a (position, reason) struct);
* the request-level rules then run as one ``when`` chain in the fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import zero_padded
from ..sources.requests import explode_items, parse_order_requests
from .common import dedupe_requests

col = F.col

TAX_RATE = "0.08"        # sales tax on the subtotal, before any discount
FLAT_DELIVERY_FEE = "2.99"  # fee of the stored-procedure pricing on deliveries
MONEY = "decimal(10,2)"
AMOUNT = "decimal(20,2)"


def _tax(subtotal):
    return F.round(subtotal * F.lit(TAX_RATE).cast("decimal(3,2)"), 2)


def parsed_requests(order_requests: DataFrame) -> DataFrame:
    """Distinct requests (a redelivered row counts once), parsed."""
    return parse_order_requests(dedupe_requests(order_requests))


# ---------------------------------------------------------------- validation
def assess_orders(parsed: DataFrame, customers: DataFrame, restaurants: DataFrame,
                  addresses: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every request with its first failing rule (``reason``, NULL when it
    passes) and its standard price."""
    # The payload is parsed once: item rows carry the request's fields, and
    # one aggregation per request folds the item checks back in.
    request_cols = [c for c in parsed.columns if c not in ("request_id", "payload", "items")] + ["_n_items"]
    items = explode_items(parsed.withColumn("_n_items", F.size("items")), request_cols, keep_empty=True)
    menu = menu_items.select("item_id", col("restaurant_id").alias("_menu_rest"), "price", "is_available")
    items = items.join(menu, "item_id", "left")
    item_reason = (F.when(col("pos").isNull(), F.lit(None).cast("string"))
                   .when(~(col("has_item_id") & col("has_quantity")), F.lit("item_missing_fields"))
                   .when(col("_menu_rest").isNull() | (col("_menu_rest") != col("restaurant_id"))
                         | col("restaurant_id").isNull(), F.lit("item_not_found"))
                   .when(~F.coalesce(col("is_available"), F.lit(False)), F.lit("item_unavailable"))
                   .when(col("quantity").isNull() | (col("quantity") < 1), F.lit("invalid_quantity")))
    per_request = (items.withColumn("_reason", item_reason)
                   .groupBy("request_id").agg(
                       *[F.first(c).alias(c) for c in request_cols],
                       F.min(F.when(col("_reason").isNotNull(), F.struct("pos", "_reason"))).alias("_first"),
                       F.try_sum(F.try_multiply(col("price"), col("quantity"))).alias("_subtotal")))
    rest = restaurants.select("restaurant_id", col("is_open").alias("_open"), col("is_active").alias("_active"),
                              col("min_order_amount").alias("_min"), col("delivery_fee").alias("_fee"),
                              F.lit(True).alias("_rest_found"))
    cust = customers.select("customer_id", F.lit(True).alias("_cust_found"))
    addr = addresses.select("address_id", col("customer_id").alias("_addr_cust"), F.lit(True).alias("_addr_found"))
    joined = (per_request.join(cust, "customer_id", "left").join(rest, "restaurant_id", "left")
              .join(addr, (per_request["address_id"] == addr["address_id"])
                    & (per_request["customer_id"] == addr["_addr_cust"]), "left").drop(addr["address_id"]))
    dtype = col("delivery_type")
    addr_given = col("address_text").isNotNull() & ~F.coalesce(col("address_text").try_cast("double") == 0,
                                                                F.lit(False))
    subtotal = F.when(F.coalesce(col("_n_items"), F.lit(0)) > 0, col("_subtotal")).otherwise(F.lit(0)).try_cast(AMOUNT)
    tax = _tax(subtotal).try_cast(AMOUNT)
    fee = F.when(dtype == "delivery", F.coalesce(col("_fee"), F.lit(0))).otherwise(F.lit(0)).cast(MONEY)
    total = (subtotal + tax + fee - col("discount")).try_cast(AMOUNT)
    reason = (F.when(~col("is_object"), F.lit("malformed"))
              .when(~col("has_required"), F.lit("missing_fields"))
              .when(col("_cust_found").isNull(), F.lit("customer_not_found"))
              .when(col("_rest_found").isNull(), F.lit("restaurant_not_found"))
              .when(~(F.coalesce(col("_open"), F.lit(False)) & F.coalesce(col("_active"), F.lit(False))),
                    F.lit("restaurant_closed"))
              .when(~F.coalesce(dtype.isin("delivery", "pickup"), F.lit(False)), F.lit("invalid_delivery_type"))
              .when((dtype == "delivery") & ~addr_given, F.lit("address_required"))
              .when(addr_given & col("_addr_found").isNull(), F.lit("address_not_found"))
              .when(col("_n_items").isNull() | (col("_n_items") <= 0), F.lit("no_items"))
              .when(col("_first").isNotNull(), col("_first._reason"))
              .when(subtotal < F.coalesce(col("_min"), F.lit(0)), F.lit("below_minimum"))
              # An amount too large for its column comes out as NULL.
              .when((col("discount") < 0) | F.coalesce(total < 0, F.lit(True)), F.lit("constraint_violation")))
    return joined.select("request_id", "requested_at", "customer_id", "restaurant_id", "delivery_type",
                         "address_id", "payment_method", "special_instructions",
                         reason.alias("reason"), subtotal.alias("subtotal"), tax.alias("tax"),
                         fee.alias("delivery_fee"), col("discount").try_cast(MONEY).alias("discount"),
                         total.alias("total_amount"))


def validate_orders(assessed: DataFrame) -> DataFrame:
    return assessed.select("request_id", "reason")


def price_orders(assessed: DataFrame) -> DataFrame:
    """Standard price of the requests whose items are all valid."""
    passed = col("reason").isNull() | col("reason").isin("below_minimum", "constraint_violation")
    return assessed.filter(passed).select("request_id", "subtotal", "tax", "delivery_fee", "discount",
                                          "total_amount")


# ---------------------------------------------------------------- other pricing rules
def _priced_items(parsed: DataFrame, menu_items: DataFrame, default_quantity: int | None) -> DataFrame:
    """Per request: whether every item is priceable under the rule, its
    subtotal, and the restaurants of its items (for same-restaurant checks)."""
    items = explode_items(parsed)
    menu = menu_items.select("item_id", col("restaurant_id").alias("_menu_rest"), "price")
    items = items.join(menu, "item_id", "left")
    if default_quantity is None:
        qty_ok = col("has_quantity") & F.coalesce(col("is_whole"), F.lit(False)) & (col("quantity") >= 1)
        qty = col("quantity")
    else:
        qty_ok = ~col("has_quantity") | (F.coalesce(col("is_whole"), F.lit(False)) & (col("quantity") >= 1))
        qty = F.when(col("has_quantity"), col("quantity")).otherwise(F.lit(default_quantity))
    ok = col("has_item_id") & col("price").isNotNull() & qty_ok
    return items.groupBy("request_id").agg(
        F.bool_and(ok).alias("_all_ok"),
        F.try_sum(F.try_multiply(col("price"), qty)).alias("_subtotal"),
        F.collect_set("_menu_rest").alias("_rests"),
        F.count_if(col("_menu_rest").isNull()).alias("_no_rest"))


def price_orders_flat_fee(parsed: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Menu prices by item id from any restaurant, 8% tax, a flat fee on
    deliveries, no discount or minimum."""
    per = _priced_items(parsed, menu_items, None)
    rows = (parsed.filter(col("is_object") & col("items").isNotNull())
            .join(per, "request_id", "left")
            .filter(F.coalesce(col("_all_ok"), F.lit(True))))
    subtotal = F.coalesce(col("_subtotal"), F.lit(0)).try_cast(AMOUNT)
    fee = F.when(col("delivery_type") == "delivery", F.lit(FLAT_DELIVERY_FEE)).otherwise(F.lit("0")).cast(MONEY)
    return rows.select("request_id", subtotal.alias("subtotal"), _tax(subtotal).try_cast(AMOUNT).alias("tax"),
                       fee.alias("delivery_fee"),
                       (subtotal + _tax(subtotal) + fee).try_cast(AMOUNT).alias("total_amount"))


def price_orders_always_fee(parsed: DataFrame, restaurants: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Items of an open, active restaurant at menu prices (absent quantity
    means 1), 8% tax, and the restaurant fee whatever the delivery type."""
    per = _priced_items(parsed, menu_items, 1)
    rest = (restaurants.filter(F.coalesce(col("is_open"), F.lit(False)) & F.coalesce(col("is_active"), F.lit(False)))
            .select("restaurant_id", col("delivery_fee").alias("_fee")))
    rows = (parsed.filter(col("is_object") & col("items").isNotNull())
            .join(rest, "restaurant_id", "inner")
            .join(per, "request_id", "left")
            .filter(F.coalesce(col("_all_ok"), F.lit(True)) & (F.coalesce(col("_no_rest"), F.lit(0)) == 0)
                    & F.coalesce(F.forall("_rests", lambda r: r == col("restaurant_id")), F.lit(True))))
    subtotal = F.coalesce(col("_subtotal"), F.lit(0)).try_cast(AMOUNT)
    fee = F.coalesce(col("_fee"), F.lit(0)).cast(MONEY)
    return rows.select("request_id", subtotal.alias("subtotal"), _tax(subtotal).try_cast(AMOUNT).alias("tax"),
                       fee.alias("delivery_fee"),
                       (subtotal + _tax(subtotal) + fee).try_cast(AMOUNT).alias("total_amount"))


def split_order_totals(orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Split each order's total into 85% subtotal, 8% tax and 7% fee (half up)
    when its customer and restaurant exist."""
    cust = customers.select("customer_id", F.lit(True).alias("_c"))
    rest = restaurants.select("restaurant_id", F.lit(True).alias("_r"))
    rows = (orders.select("order_id", "customer_id", "restaurant_id", col("total_amount").alias("total"))
            .join(cust, "customer_id", "left").join(rest, "restaurant_id", "left"))
    reason = (F.when(col("_c").isNull(), F.lit("customer_not_found"))
              .when(col("_r").isNull(), F.lit("restaurant_not_found")))
    t = col("total")

    def part(share: str):
        return F.when(reason.isNull(), F.round(t * F.lit(share).cast("decimal(3,2)"), 2)).cast("decimal(12,2)")

    sub, tax, fee = part("0.85"), part("0.08"), part("0.07")
    return rows.select("order_id", reason.alias("reason"), t.cast(MONEY).alias("total"),
                       sub.alias("subtotal"), tax.alias("tax"), fee.alias("delivery_fee"),
                       (sub + tax + fee).cast("decimal(13,2)").alias("parts_sum"))


# ---------------------------------------------------------------- placement
def new_order_ids(accepted: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """``ORD-<requested_at>-<request id in hex, 10 digits or more>``.

    Distinct request ids give distinct ids.  Stored ids use 8 hex digits; any
    candidate that still meets a stored id takes the request id in 17 digits
    instead, which is longer than any candidate.
    """
    candidate = F.concat(F.lit("ORD-"), F.date_format("requested_at", "yyyyMMddHHmmss"), F.lit("-"),
                         zero_padded(F.hex(col("request_id")), 10))
    fallback = F.concat(F.substring(candidate, 1, 19), F.lit("F"), F.lpad(F.hex(col("request_id")), 16, "0"))
    with_id = accepted.withColumn("order_id", candidate)
    taken = existing_orders.select(col("order_id").alias("_taken"))
    return (with_id.join(taken, with_id["order_id"] == taken["_taken"], "left")
            .withColumn("order_id", F.when(col("_taken").isNull(), col("order_id")).otherwise(fallback))
            .drop("_taken"))


def place_orders(assessed: DataFrame, parsed: DataFrame, menu_items: DataFrame,
                 existing_orders: DataFrame) -> dict[str, DataFrame]:
    """Outcome per request plus the rows accepted requests append: orders,
    order lines at the menu price, first history rows, and rejects."""
    outcome = assessed.withColumn("outcome", F.when(col("reason").isNull(), F.lit("accepted"))
                                  .otherwise(F.lit("rejected")))
    accepted = new_order_ids(outcome.filter(col("reason").isNull()), existing_orders)
    orders = accepted.select(
        "order_id", "customer_id", "restaurant_id",
        F.when(col("delivery_type") == "delivery", col("address_id")).alias("address_id"),
        F.lit("pending").alias("order_status"), "delivery_type", "special_instructions",
        "subtotal", "tax",
        "delivery_fee", "discount", "total_amount",
        F.coalesce(col("payment_method"), F.lit("cash")).alias("payment_method"),
        F.lit("pending").alias("payment_status"), F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("long").alias("driver_id"), F.lit(None).cast("int").alias("driver_rating"),
        col("requested_at").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("estimated_delivery"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"), col("requested_at").alias("updated_at"))
    lines = (explode_items(parsed.join(accepted.select("request_id"), "request_id", "left_semi"))
             .join(accepted.select("request_id", "order_id", "requested_at"), "request_id")
             .join(menu_items.select("item_id", "price"), "item_id", "left")
             .select(col("request_id"), col("pos"), "order_id", "item_id", col("quantity").try_cast("long").alias("quantity"),
                     col("price").alias("unit_price"), col("customizations"),
                     col("requested_at").alias("created_at")))
    history = accepted.select(
        "order_id", F.lit(None).cast("string").alias("old_status"), F.lit("pending").alias("new_status"),
        F.lit("customer").alias("actor_type"), col("requested_at").alias("changed_at"),
        col("requested_at").alias("effective_from"), F.lit("api").alias("source"),
        F.lit(False).alias("customer_notified"))
    result = (outcome.join(accepted.select("request_id", "order_id"), "request_id", "left")
              .select("request_id", "outcome", "reason", "order_id",
                      F.when(col("reason").isNull(), col("subtotal")).alias("subtotal"),
                      F.when(col("reason").isNull(), col("tax")).alias("tax"),
                      F.when(col("reason").isNull(), col("delivery_fee")).alias("delivery_fee"),
                      F.when(col("reason").isNull(), col("discount")).alias("discount"),
                      F.when(col("reason").isNull(), col("total_amount")).alias("total_amount")))
    rejects = outcome.filter(col("reason").isNotNull()).select("request_id", "reason")
    return {"result": result, "orders": orders, "order_items": lines, "order_status_history": history,
            "rejects": rejects}


SPLIT_ORDER_TOTALS_SQL = """
SELECT o.order_id,
       CASE WHEN c.customer_id IS NULL THEN 'customer_not_found'
            WHEN r.restaurant_id IS NULL THEN 'restaurant_not_found' END AS reason,
       o.total_amount AS total,
       CASE WHEN c.customer_id IS NOT NULL AND r.restaurant_id IS NOT NULL THEN round(o.total_amount * 0.85, 2) END AS subtotal,
       CASE WHEN c.customer_id IS NOT NULL AND r.restaurant_id IS NOT NULL THEN round(o.total_amount * 0.08, 2) END AS tax,
       CASE WHEN c.customer_id IS NOT NULL AND r.restaurant_id IS NOT NULL THEN round(o.total_amount * 0.07, 2) END AS delivery_fee,
       CASE WHEN c.customer_id IS NOT NULL AND r.restaurant_id IS NOT NULL THEN
            round(o.total_amount * 0.85, 2) + round(o.total_amount * 0.08, 2) + round(o.total_amount * 0.07, 2) END AS parts_sum
FROM delivery_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
"""


_ASSESS_CTES = """
WITH req AS (
  SELECT DISTINCT ON (request_id) request_id, payload FROM order_requests ORDER BY request_id),
p AS (
  SELECT request_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM req),
ok AS (SELECT request_id, CAST(payload AS JSON) AS j FROM p WHERE is_object),
f AS (
  SELECT request_id, true AS is_object,
         json_exists(j, '$.customer_id') AND json_exists(j, '$.restaurant_id')
              AND json_exists(j, '$.items') AND json_exists(j, '$.delivery_type') AS has_required,
         j->>'$.customer_id' AS customer_id,
         j->>'$.restaurant_id' AS restaurant_id,
         j->>'$.delivery_type' AS delivery_type,
         j->>'$.address_id' AS address_text,
         coalesce(TRY_CAST(j->>'$.discount' AS DECIMAL(10,2)), 0) AS discount,
         CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items') END AS items
  FROM ok),
it AS (
  SELECT f.request_id, i AS pos, json_extract(f.items, '$[' || i || ']') AS item
  FROM f, range(0, CAST(coalesce(json_array_length(f.items), 0) AS BIGINT)) t(i)),
itf AS (
  SELECT it.request_id, it.pos,
         coalesce(json_type(item) = 'OBJECT' AND json_exists(item, '$.item_id') AND json_exists(item, '$.quantity'),
                  false) AS has_fields,
         item->>'$.item_id' AS item_id,
         TRY_CAST(item->>'$.quantity' AS DOUBLE) AS qn
  FROM it),
itr AS (
  SELECT itf.request_id, itf.pos, m.price,
         CASE WHEN isfinite(qn) THEN CAST(greatest(least(trunc(qn), 9e18), -9e18) AS BIGINT) END AS q,
         CASE WHEN NOT has_fields THEN 'item_missing_fields'
              WHEN m.item_id IS NULL OR m.restaurant_id IS NULL OR f.restaurant_id IS NULL
                   OR m.restaurant_id <> f.restaurant_id THEN 'item_not_found'
              WHEN m.is_available IS NOT TRUE THEN 'item_unavailable'
              WHEN NOT isfinite(qn) OR qn IS NULL OR trunc(qn) < 1 THEN 'invalid_quantity' END AS reason
  FROM itf JOIN f USING (request_id) LEFT JOIN menu_items m ON m.item_id = itf.item_id),
per AS (
  SELECT request_id, arg_min(reason, pos) FILTER (WHERE reason IS NOT NULL) AS item_reason,
         coalesce(sum(price * q), 0) AS subtotal
  FROM itr GROUP BY request_id),
a AS (
  SELECT f.*, per.item_reason, coalesce(per.subtotal, 0) AS subtotal,
         c.customer_id IS NOT NULL AS cust_found, r.restaurant_id IS NOT NULL AS rest_found,
         r.is_open, r.is_active, r.min_order_amount, r.delivery_fee AS rest_fee,
         ad.address_id IS NOT NULL AS addr_found,
         f.address_text IS NOT NULL AND coalesce(TRY_CAST(f.address_text AS DOUBLE) <> 0, true) AS addr_given
  FROM f LEFT JOIN per USING (request_id)
  LEFT JOIN customers c ON c.customer_id = f.customer_id
  LEFT JOIN restaurants r ON r.restaurant_id = f.restaurant_id
  LEFT JOIN addresses ad ON ad.customer_id = f.customer_id
        AND TRY_CAST(f.address_text AS DOUBLE) = ad.address_id),
scored AS (
  SELECT a.*, round(subtotal * 0.08, 2) AS tax,
         CASE WHEN delivery_type = 'delivery' THEN coalesce(rest_fee, 0) ELSE 0 END AS fee,
  CASE WHEN NOT has_required THEN 'missing_fields'
       WHEN NOT cust_found THEN 'customer_not_found'
       WHEN NOT rest_found THEN 'restaurant_not_found'
       WHEN NOT (coalesce(is_open, false) AND coalesce(is_active, false)) THEN 'restaurant_closed'
       WHEN delivery_type IS NULL OR delivery_type NOT IN ('delivery', 'pickup') THEN 'invalid_delivery_type'
       WHEN delivery_type = 'delivery' AND NOT addr_given THEN 'address_required'
       WHEN addr_given AND NOT addr_found THEN 'address_not_found'
       WHEN items IS NULL OR json_array_length(items) = 0 THEN 'no_items'
       WHEN item_reason IS NOT NULL THEN item_reason
       WHEN subtotal < coalesce(min_order_amount, 0) THEN 'below_minimum'
       WHEN discount < 0 OR subtotal + round(subtotal * 0.08, 2)
            + CASE WHEN delivery_type = 'delivery' THEN coalesce(rest_fee, 0) ELSE 0 END - discount < 0
            THEN 'constraint_violation' END AS reason
  FROM a)
"""

VALIDATE_ORDERS_SQL = _ASSESS_CTES + """
SELECT request_id, reason FROM scored
UNION ALL
SELECT request_id, 'malformed' FROM p WHERE NOT is_object
"""

PRICE_ORDERS_SQL = _ASSESS_CTES + """
SELECT request_id, subtotal, tax, fee AS delivery_fee, discount,
       subtotal + tax + fee - discount AS total_amount
FROM scored
WHERE reason IS NULL OR reason IN ('below_minimum', 'constraint_violation')
"""
