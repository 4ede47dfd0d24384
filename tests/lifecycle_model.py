"""A plain sequential model of the order lifecycle rules, for tests only.

It applies requests one at a time in (requested_at, request_id) order, the
way the back office handles single calls, so the distributed operators can
be checked against it on small made-up tables.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

STATUSES = ["pending", "confirmed", "preparing", "ready", "out_for_delivery", "delivered", "cancelled"]
NEXT = {"pending": {"confirmed", "cancelled"}, "confirmed": {"preparing", "cancelled"},
        "preparing": {"ready", "cancelled"}, "ready": {"out_for_delivery", "cancelled"},
        "out_for_delivery": {"delivered"}}
CENT = Decimal("0.01")


def made_up_tables(seed: int, n_orders: int = 24, n_drivers: int = 8, n_actions: int = 220):
    """Small random orders, drivers, accounts and actions (all made up for
    the tests), with unknown keys, invalid values, ties and redelivered rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 6, 1, 12, 0, 0)
    statuses = STATUSES + ["Delivered", None]
    orders = []
    for i in range(n_orders):
        status = rnd.choice(statuses)
        driver = rnd.choice([None, None, rnd.randint(1, n_drivers + 2)])
        orders.append({"order_id": f"O-{i:03d}", "order_status": status, "payment_status": rnd.choice(["pending", "paid"]),
                       "driver_id": driver, "created_at": base + dt.timedelta(minutes=rnd.randint(0, 300)),
                       "total_amount": Decimal(rnd.randint(100, 9999)) / 100,
                       "subtotal": Decimal(rnd.randint(100, 5000)) / 100, "tax": Decimal(rnd.randint(0, 400)) / 100,
                       "delivery_fee": Decimal(rnd.choice([0, 199, 299])) / 100, "discount": Decimal(0),
                       "payment_method": "card", "special_instructions": None})
    drivers, accounts = [], []
    for d in range(1, n_drivers + 1):
        drivers.append({"driver_id": d, "user_id": 100 + d if d % 5 else None,
                        "is_available": rnd.choice([True, True, False, None]),
                        "is_on_shift": rnd.choice([True, True, False, None]),
                        "shift_start": rnd.choice([None, "09:00:00"]),
                        "rating": rnd.choice([None, Decimal("0.00"), Decimal("4.50"), Decimal("4.50"), Decimal("3.25")]),
                        "total_deliveries": rnd.choice([None, 0, 3, 10]),
                        "completed_deliveries": rnd.choice([None, 0, 2]),
                        "total_earnings": rnd.choice([None, Decimal("10.00")]),
                        "avg_delivery_time": rnd.choice([None, 25, 40])})
        accounts.append({"user_id": 100 + d, "is_active": rnd.choice([True, True, False])})
    actions = []
    kinds = ["status", "admin_status", "assign", "assign", "complete", "cancel", "edit", "bogus"]
    for r in range(1, n_actions + 1):
        kind = rnd.choice(kinds)
        order = rnd.choice([o["order_id"] for o in orders] + ["O-999"])
        at = base + dt.timedelta(hours=6, minutes=rnd.randint(0, 40))
        edit = None
        if kind == "edit":
            edit = {"order_status": rnd.choice([None, None, "ready", "READY"]),
                    "payment_status": rnd.choice([None, "refunded"]), "payment_method": None,
                    "subtotal": rnd.choice([None, Decimal("12.50")]), "tax": None, "delivery_fee": None,
                    "discount": rnd.choice([None, Decimal("0.50"), Decimal("500.00")]),
                    "special_instructions": rnd.choice([None, "ring twice"])}
        actions.append({"request_id": r, "requested_at": at, "received_at": at, "action": kind, "order_id": order,
                        "status": rnd.choice(statuses + ["on_the_way", " ready"]),
                        "driver_id": rnd.choice([None, rnd.randint(1, n_drivers + 2)]),
                        "driver_rating": rnd.choice([None, 1, 4, 5, 0, 6]),
                        "changed_by": 1, "reason_code": None, "notes": None,
                        "process_refund": rnd.choice([None, True, False]), "edit": edit})
    actions += [dict(a) for a in rnd.sample(actions, 12)]  # redelivered copies
    return orders, drivers, accounts, actions


def _requests(actions, kind, with_driver=None):
    seen, out = set(), []
    for a in sorted(actions, key=lambda a: (a["requested_at"], a["request_id"])):
        if a["action"] != kind or a["request_id"] in seen:
            continue
        if with_driver is True and a["driver_id"] is None:
            continue
        if with_driver is False and a["driver_id"] is not None:
            continue
        seen.add(a["request_id"])
        out.append(a)
    return out


def status_changes(orders, actions):
    cur = {o["order_id"]: o["order_status"] for o in orders}
    out = {}
    for a in _requests(actions, "status"):
        oid = a["order_id"]
        if oid not in cur:
            out[a["request_id"]] = (False, "order_not_found", None, None)
        elif a["status"] not in STATUSES:
            out[a["request_id"]] = (False, "invalid_status", cur[oid], None)
        elif a["status"] not in NEXT.get(cur[oid], set()):
            out[a["request_id"]] = (False, "invalid_transition", cur[oid], None)
        else:
            out[a["request_id"]] = (True, None, cur[oid], a["status"])
            cur[oid] = a["status"]
    return out


def overrides(orders, drivers, actions):
    cur = {o["order_id"]: o["order_status"] for o in orders}
    known = {d["driver_id"] for d in drivers}
    out = {}
    for a in _requests(actions, "admin_status"):
        oid = a["order_id"]
        if oid not in cur:
            out[a["request_id"]] = (False, "order_not_found", None, None, None)
        elif a["status"] not in STATUSES:
            out[a["request_id"]] = (False, "invalid_status", cur[oid], None, None)
        elif a["status"] == cur[oid]:
            out[a["request_id"]] = (False, "same_status", cur[oid], None, None)
        else:
            drv = a["driver_id"] if a["status"] == "out_for_delivery" and a["driver_id"] in known else None
            out[a["request_id"]] = (True, None, cur[oid], a["status"], drv)
            cur[oid] = a["status"]
    return out


def cancellations(orders, actions):
    cur = {o["order_id"]: [o["order_status"], o["payment_status"]] for o in orders}
    out = {}
    for a in _requests(actions, "cancel"):
        oid = a["order_id"]
        if oid not in cur:
            out[a["request_id"]] = (False, "order_not_found", None, None)
        elif cur[oid][0] == "cancelled":
            out[a["request_id"]] = (False, "already_cancelled", "cancelled", None)
        else:
            old = cur[oid][0]
            if a["process_refund"] is True:
                cur[oid][1] = "refunded"
            cur[oid][0] = "cancelled"
            out[a["request_id"]] = (True, None, old, cur[oid][1])
    return out


def completions(orders, drivers, actions):
    order = {o["order_id"]: dict(o) for o in orders}
    drv = {d["driver_id"]: {"n": d["total_deliveries"] or 0, "rating": d["rating"], "avg": d["avg_delivery_time"],
                            "earn": d["total_earnings"] if d["total_earnings"] is not None else Decimal(0)}
           for d in drivers}
    out = {}
    for a in _requests(actions, "complete"):
        o = order.get(a["order_id"])
        if o is None:
            out[a["request_id"]] = (False, "order_not_found", None)
            continue
        if o["order_status"] != "out_for_delivery":
            out[a["request_id"]] = (False, "invalid_order_status", None)
            continue
        if o["driver_id"] is None or o["driver_id"] not in drv:
            out[a["request_id"]] = (False, "no_driver", None)
            continue
        r = a["driver_rating"]
        if r is not None and not 1 <= r <= 5:
            out[a["request_id"]] = (False, "invalid_rating", None)
            continue
        d = drv[o["driver_id"]]
        secs = Decimal(int((a["requested_at"] - o["created_at"]).total_seconds() * 1_000_000)) / 1_000_000
        minutes = int((secs / 60).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        n = d["n"]
        if r is not None:
            d["rating"] = (((d["rating"] or Decimal(0)) * n + r) / (n + 1)).quantize(CENT, rounding=ROUND_HALF_UP)
        d["avg"] = minutes if d["avg"] is None else (d["avg"] * n + minutes) // (n + 1)
        d["earn"] += (o["total_amount"] * Decimal("0.20")).quantize(CENT, rounding=ROUND_HALF_UP)
        d["n"] = n + 1
        o["order_status"] = "delivered"
        out[a["request_id"]] = (True, None, (minutes, d["rating"], d["avg"], d["earn"], d["n"]))
    return out


def named_assignments(orders, drivers, actions):
    order = {o["order_id"]: dict(o) for o in orders}
    drv = {d["driver_id"]: dict(d) for d in drivers}
    out = {}
    for a in _requests(actions, "assign", with_driver=True):
        o = order.get(a["order_id"])
        d = drv.get(a["driver_id"])
        if o is None:
            reason = "order_not_found"
        elif o["order_status"] not in ("ready", "confirmed"):
            reason = "invalid_order_status"
        elif o["driver_id"] is not None:
            reason = "order_has_driver"
        elif d is None:
            reason = "driver_not_found"
        elif d["is_available"] is not True:
            reason = "driver_unavailable"
        elif d["is_on_shift"] is not True:
            reason = "driver_off_shift"
        else:
            reason = None
            o["order_status"], o["driver_id"] = "out_for_delivery", a["driver_id"]
            d["is_available"] = False
        out[a["request_id"]] = (reason is None, reason)
    return out


def auto_dispatches(orders, drivers, accounts, actions):
    active = {a["user_id"]: a["is_active"] for a in accounts}
    busy = {}
    for o in orders:
        if o["order_status"] == "out_for_delivery" and o["driver_id"] is not None:
            busy[o["driver_id"]] = busy.get(o["driver_id"], 0) + 1
    pool = [d for d in drivers if d["is_available"] is True and active.get(d["user_id"]) is True
            and (d["is_on_shift"] is True or d["shift_start"] is None)]
    pool.sort(key=lambda d: (d["rating"] is not None, -(d["rating"] or 0), busy.get(d["driver_id"], 0), d["driver_id"]))
    order = {o["order_id"]: dict(o) for o in orders}
    out, k = {}, 0
    for a in _requests(actions, "assign", with_driver=False):
        o = order.get(a["order_id"])
        if o is None:
            out[a["request_id"]] = (False, "order_not_found", None)
        elif o["order_status"] not in ("ready", "confirmed"):
            out[a["request_id"]] = (False, "invalid_order_status", None)
        elif k >= len(pool):
            out[a["request_id"]] = (False, "no_driver_available", None)
        else:
            o["order_status"] = "out_for_delivery"
            out[a["request_id"]] = (True, None, pool[k]["driver_id"])
            k += 1
    return out


EDIT_FIELDS = ["order_status", "payment_status", "payment_method", "subtotal", "tax", "delivery_fee", "discount",
               "special_instructions"]


def edits(orders, actions):
    cur = {o["order_id"]: dict(o, edits_applied=0) for o in orders}
    touched = set()
    for a in _requests(actions, "edit"):
        o = cur.get(a["order_id"])
        if o is None:
            continue
        touched.add(a["order_id"])
        e = a["edit"] or {}
        new = dict(o)
        for f in EDIT_FIELDS:
            if e.get(f) is not None:
                new[f] = e[f]
        z = {f: new[f] if new[f] is not None else Decimal(0) for f in ("subtotal", "tax", "delivery_fee", "discount")}
        total = z["subtotal"] + z["tax"] + z["delivery_fee"] - z["discount"]
        bad = e.get("order_status") is not None and e["order_status"] not in STATUSES
        if bad or z["discount"] < 0 or total < 0:
            continue
        new["total_amount"] = total
        new["edits_applied"] = o["edits_applied"] + 1
        cur[a["order_id"]] = new
    return {oid: cur[oid] for oid in touched}
