"""A plain Python reading of the order validation and pricing rules, one
request at a time, for tests only."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CENT = Decimal("0.01")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _text(v):
    """A JSON value as the text the validator compares: strings as they are,
    numbers as their JSON text."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, Decimal):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _number(v):
    try:
        x = float(v) if isinstance(v, (int, float, str, Decimal)) and not isinstance(v, bool) else None
    except ValueError:
        return None
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return x


def _trunc(x: float) -> int:
    return int(math.floor(x)) if x >= 0 else int(math.ceil(x))


def assess(tables_dir: str) -> dict[int, tuple]:
    """request_id -> (reason, subtotal, tax, fee, discount, total)."""
    customers = {c["customer_id"] for c in load(tables_dir, "customers")}
    rests = {r["restaurant_id"]: r for r in load(tables_dir, "restaurants")}
    addrs = {(a["address_id"], a["customer_id"]) for a in load(tables_dir, "addresses")}
    menu = {m["item_id"]: m for m in load(tables_dir, "menu_items")}
    out = {}
    for req in load(tables_dir, "order_requests"):
        if req["request_id"] in out:
            continue
        out[req["request_id"]] = _one(req["payload"], customers, rests, addrs, menu)
    return out


def _one(payload, customers, rests, addrs, menu):
    try:
        p = json.loads(payload, parse_float=Decimal)
    except (TypeError, ValueError):
        return ("malformed",)
    if not isinstance(p, dict):
        return ("malformed",)
    if any(k not in p for k in ("customer_id", "restaurant_id", "items", "delivery_type")):
        return ("missing_fields",)
    cust, rest_id = _text(p["customer_id"]), _text(p["restaurant_id"])
    if cust not in customers:
        return ("customer_not_found",)
    rest = rests.get(rest_id)
    if rest is None:
        return ("restaurant_not_found",)
    if not (rest["is_open"] is True and rest["is_active"] is True):
        return ("restaurant_closed",)
    dtype = p["delivery_type"]
    if dtype not in ("delivery", "pickup"):
        return ("invalid_delivery_type",)
    addr = p.get("address_id")
    addr_num = _number(addr) if addr is not None else None
    given = addr is not None and addr_num != 0
    if dtype == "delivery" and not given:
        return ("address_required",)
    if given:
        ok = addr_num is not None and addr_num == int(addr_num) and (int(addr_num), cust) in addrs
        if not ok:
            return ("address_not_found",)
    items = p["items"]
    if not isinstance(items, list) or not items:
        return ("no_items",)
    subtotal = Decimal(0)
    for it in items:
        if not isinstance(it, dict) or "item_id" not in it or "quantity" not in it:
            return ("item_missing_fields",)
        m = menu.get(_text(it["item_id"]))
        if m is None or m["restaurant_id"] != rest_id:
            return ("item_not_found",)
        if m["is_available"] is not True:
            return ("item_unavailable",)
        q = _number(it["quantity"])
        if q is None or abs(q) >= 1e15 or _trunc(q) < 1:
            return ("invalid_quantity",)
        subtotal += m["price"] * _trunc(q)
    tax = (subtotal * Decimal("0.08")).quantize(CENT, rounding=ROUND_HALF_UP)
    fee = (rest["delivery_fee"] or Decimal(0)) if dtype == "delivery" else Decimal(0)
    disc = p.get("discount")
    discount = Decimal(0) if disc is None else Decimal(str(disc)).quantize(CENT, rounding=ROUND_HALF_UP)
    total = subtotal + tax + fee - discount
    priced = (subtotal, tax, fee, discount, total)
    if subtotal < (rest["min_order_amount"] or 0):
        return ("below_minimum",) + priced
    if discount < 0 or total < 0:
        return ("constraint_violation",) + priced
    return (None,) + priced


def _whole(v):
    x = _number(v)
    return x is not None and abs(x) < 1e15 and x == int(x) and x >= 1


def flat_fee(tables_dir: str) -> dict[int, tuple]:
    """Stored-procedure pricing: menu prices from any restaurant, flat fee."""
    menu = {m["item_id"]: m for m in load(tables_dir, "menu_items")}
    out, seen = {}, set()
    for req in load(tables_dir, "order_requests"):
        if req["request_id"] in seen:
            continue
        seen.add(req["request_id"])
        try:
            p = json.loads(req["payload"], parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        if not isinstance(p, dict) or not isinstance(p.get("items"), list):
            continue
        subtotal, ok = Decimal(0), True
        for it in p["items"]:
            m = menu.get(_text(it.get("item_id"))) if isinstance(it, dict) and "item_id" in it else None
            if m is None or "quantity" not in it or not _whole(it["quantity"]):
                ok = False
                break
            subtotal += m["price"] * int(_number(it["quantity"]))
        if not ok:
            continue
        tax = (subtotal * Decimal("0.08")).quantize(CENT, rounding=ROUND_HALF_UP)
        fee = Decimal("2.99") if p.get("delivery_type") == "delivery" else Decimal(0)
        out[req["request_id"]] = (subtotal, tax, fee, subtotal + tax + fee)
    return out


def always_fee(tables_dir: str) -> dict[int, tuple]:
    """Second service's pricing: the restaurant's items, its fee always."""
    menu = {m["item_id"]: m for m in load(tables_dir, "menu_items")}
    rests = {r["restaurant_id"]: r for r in load(tables_dir, "restaurants")}
    out, seen = {}, set()
    for req in load(tables_dir, "order_requests"):
        if req["request_id"] in seen:
            continue
        seen.add(req["request_id"])
        try:
            p = json.loads(req["payload"], parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        if not isinstance(p, dict) or not isinstance(p.get("items"), list):
            continue
        rest = rests.get(_text(p.get("restaurant_id")))
        if rest is None or rest["is_open"] is not True or rest["is_active"] is not True:
            continue
        subtotal, ok = Decimal(0), True
        for it in p["items"]:
            m = menu.get(_text(it.get("item_id"))) if isinstance(it, dict) and "item_id" in it else None
            if m is None or m["restaurant_id"] != rest["restaurant_id"]:
                ok = False
                break
            if "quantity" in it and not _whole(it["quantity"]):
                ok = False
                break
            q = int(_number(it["quantity"])) if "quantity" in it else 1
            subtotal += m["price"] * q
        if not ok:
            continue
        tax = (subtotal * Decimal("0.08")).quantize(CENT, rounding=ROUND_HALF_UP)
        fee = rest["delivery_fee"] or Decimal(0)
        out[req["request_id"]] = (subtotal, tax, fee, subtotal + tax + fee)
    return out
