"""Parsing of raw order-request payloads.

Each payload is parsed once into ``map<string,string>``: keys present in the
JSON object (a JSON null stays a present key with a NULL value), string
values unquoted, numbers, arrays and objects as their JSON text.  A payload
that is not a JSON object parses to NULL and is kept as a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

col = F.col

# Strict JSON: texts in single quotes are not JSON.
STRICT = {"allowSingleQuotes": "false"}

REQUIRED_KEYS = ["customer_id", "restaurant_id", "items", "delivery_type"]


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.map_keys(m), F.lit(key)), F.lit(False))


def _get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _discount(text: Column) -> Column:
    """Amount in cents, 0 if absent or not a number.  One too large for the type
    becomes the largest, and a negative one stays below 0 however small it is."""
    amount = lambda value: F.lit(value).cast("decimal(36,2)")
    number, exact = text.try_cast("double"), text.try_cast("decimal(36,2)")
    return (F.when(number < 0, F.least(F.coalesce(exact, amount("-1e33")), amount("-0.01")))
            .when(number > 0, F.least(F.coalesce(exact, amount("1e33")), amount("1e33"))).otherwise(amount("0")))


def _whole_part(text: Column) -> tuple[Column, Column]:
    """A number without its fraction, and whether it has none.  Both come from
    the digits themselves: a cast would round 0.99999999999 up to 1."""
    plain = text.rlike(r"\A-?[0-9]+([.][0-9]+)?\z")
    exact, large = text.try_cast("decimal(38,18)"), text.try_cast("decimal(38,0)")
    cut = F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact)).cast("decimal(38,0)")
    whole = F.when(plain, F.regexp_extract(text, r"\A-?[0-9]+", 0).try_cast("decimal(38,0)")).otherwise(F.coalesce(cut, large))
    return whole, F.when(plain, ~text.rlike(r"[.][0-9]*[1-9]")).otherwise(F.coalesce(exact == F.floor(exact), large.isNotNull()))


def parse_order_requests(requests: DataFrame) -> DataFrame:
    """One row per request with typed payload fields.

    Adds ``is_object`` (payload is a JSON object), ``has_required`` (the four
    required keys are present), the field texts, ``address_id`` (NULL if
    absent, null or not an integer), ``discount`` (0 if absent or null),
    and ``items``: the item array as JSON texts, NULL when ``items`` is not
    an array.
    """
    # Parsed inside a one-element array, so the parser must meet ']' right
    # after the object: trailing text after it makes the payload malformed.
    wrapped = F.from_json(F.concat(F.lit("["), col("payload"), F.lit("]")), "array<map<string,string>>", STRICT)
    m = F.when(F.size(wrapped) == 1, F.element_at(wrapped, 1))
    parsed = requests.withColumn("_m", m)
    mc = col("_m")
    has_all = F.lit(True)
    for key in REQUIRED_KEYS:
        has_all = has_all & _has(mc, key)
    address_text = _get(mc, "address_id")
    address_num = address_text.try_cast("double")
    return parsed.select(
        "request_id", "requested_at", "received_at", "channel", "payload",
        mc.isNotNull().alias("is_object"),
        (mc.isNotNull() & has_all).alias("has_required"),
        _get(mc, "customer_id").alias("customer_id"),
        _get(mc, "restaurant_id").alias("restaurant_id"),
        _get(mc, "delivery_type").alias("delivery_type"),
        address_text.alias("address_text"),
        F.when(address_num == F.floor(address_num), address_num.cast("long")).alias("address_id"),
        _get(mc, "payment_method").alias("payment_method"),
        _discount(_get(mc, "discount")).alias("discount"),
        _get(mc, "special_instructions").alias("special_instructions"),
        _has(mc, "items").alias("has_items_key"),
        # Read from the payload itself: a text that holds an array is not an array.
        F.when(mc.isNotNull(), F.from_json(col("payload"), "items array<string>", STRICT)["items"]).alias("items"),
    )


def explode_items(parsed: DataFrame, carry: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per payload item with its position (0-based) and fields.

    ``quantity`` is the quantity as a number (a numeric string counts)
    truncated toward zero, ``is_whole`` whether it has no fraction.  An item that is not a JSON object has no keys.  ``carry``
    names request columns to keep on every item row; with ``keep_empty`` a
    request without items keeps one row whose ``pos`` is NULL.
    """
    carry = [c for c in (carry or []) if c != "request_id"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    items = parsed.select("request_id", *carry, explode("items").alias("pos", "_raw"))
    im = F.from_json(col("_raw"), "map<string,string>", STRICT)
    items = items.withColumn("_im", im)
    imc = col("_im")
    qty_text = _get(imc, "quantity")
    quantity, is_whole = _whole_part(qty_text)
    return items.select(
        "request_id", *carry, "pos",
        _has(imc, "item_id").alias("has_item_id"),
        _has(imc, "quantity").alias("has_quantity"),
        _get(imc, "item_id").alias("item_id"),
        qty_text.alias("quantity_text"),
        quantity.alias("quantity"),
        is_whole.alias("is_whole"),
        _get(imc, "customizations").alias("customizations"),
    )
