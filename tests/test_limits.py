"""Values near a type's limit, strict payloads and ids that must not repeat."""

import datetime as dt
import json

from pyspark.sql import functions as F

from plateflow.operators import ids, intake, master_data
from plateflow.sources.requests import explode_items, parse_order_requests
from plateflow.sources.schemas import SCHEMAS

AT = dt.datetime(2025, 5, 1, 12)


def table(spark, name, rows):
    """Made-up rows of a stored table; fields not given are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def test_large_orders_and_strict_payloads(spark):
    from decimal import Decimal
    good = {"customer_id": "C", "restaurant_id": "R", "delivery_type": "pickup", "items": [{"item_id": "I", "quantity": 1}]}
    with_quantity = lambda q: {**good, "items": [{"item_id": "I", "quantity": q}]}
    payloads = {1: json.dumps(with_quantity(20_000_000)), 2: json.dumps(with_quantity(2e15)),
                3: json.dumps({**good, "discount": 999999999.99}), 4: json.dumps(good).replace('"', "'"),
                5: json.dumps({**good, "items": json.dumps(good["items"])}), 2 ** 40: json.dumps(good),
                2 ** 40 + 1: json.dumps(good), 6: json.dumps(with_quantity("x")), 7: json.dumps(with_quantity(0.5)),
                8: json.dumps(with_quantity(0.99999999999)), 9: json.dumps({**good, "discount": 1e29}),
                10: json.dumps({**good, "discount": 1e60}), 11: json.dumps({**good, "discount": -0.001})}
    requests = table(spark, "order_requests", [dict(request_id=i, requested_at=AT, received_at=AT, channel="web", payload=p)
                                               for i, p in payloads.items()])
    menu = table(spark, "menu_items", [dict(item_id="I", restaurant_id="R", name="n", price=Decimal("9.50"), is_available=True)])
    parsed = intake.parsed_requests(requests)
    assessed = intake.assess_orders(
        parsed, table(spark, "customers", [dict(customer_id="C", name="n", phone_number="1")]),
        table(spark, "restaurants", [dict(restaurant_id="R", name="n", address="a", is_open=True, is_active=True)]),
        table(spark, "addresses", []), menu)
    reasons = {r.request_id: r.reason for r in assessed.collect()}
    assert reasons == {1: None, 2: None, 3: "constraint_violation", 4: "malformed", 5: "no_items", 2 ** 40: None,
                       2 ** 40 + 1: None, 6: "invalid_quantity", 7: "invalid_quantity", 8: "invalid_quantity", 9: "constraint_violation",
                       10: "constraint_violation", 11: "constraint_violation"}
    for priced in (intake.price_orders(assessed), intake.price_orders_flat_fee(parsed, menu)):
        assert {r.request_id: r.subtotal for r in priced.collect()}[2] == Decimal("19000000000000000.00")
    out = intake.place_orders(assessed, parsed, menu, table(spark, "delivery_orders", []))
    orders = out["orders"].collect()
    assert len({r.order_id for r in orders}) == 4 and max(r.subtotal for r in orders) == Decimal("19000000000000000.00")
    assert {r.quantity for r in out["order_items"].collect()} == {1, 20_000_000, 2 * 10 ** 15}


def test_quantities_keep_their_whole_part(spark):
    quantities = {"1.99999999999": (1, False), "1e30": (10 ** 30, True), "3": (3, True), '"2.50"': (2, False), "-0.5": (0, False), "4.0": (4, True),
                  "2.5e1": (25, True), "null": (None, False)}
    requests = table(spark, "order_requests", [dict(request_id=i, payload='{"items": [{"item_id": "I", "quantity": %s}]}' % q)
                                               for i, q in enumerate(quantities)])
    got = explode_items(parse_order_requests(requests)).orderBy("request_id").collect()
    assert [(r.quantity if r.quantity is None else int(r.quantity), r.is_whole) for r in got] == list(quantities.values())


def test_ids_do_not_repeat(spark):
    requests = table(spark, "order_requests", [dict(request_id=i, requested_at=AT, received_at=AT) for i in range(3)])
    labels = {r.label for r in ids.request_labels(requests, start=10 ** 10).collect()}
    assert labels == {f"REQ-{10 ** 10 + i}" for i in range(3)}
    many = spark.range(300_000).select(F.concat(F.lit("customer:"), "id").alias("request_key"), F.lit(AT).alias("created_at"))
    assert master_data.new_customer_ids(many).select("customer_id").distinct().count() == 300_000


def test_emails_with_any_white_space_are_invalid(spark):
    mails = ["a@b.c", "a@b.c\n", "a b@c.d", "a@b"]
    customers = table(spark, "customers", [dict(customer_id=str(i), name=f"name{i}", phone_number="1", email=m)
                                           for i, m in enumerate(mails)])
    got = master_data.register_accounts(customers, table(spark, "accounts", [])).collect()
    assert {r.customer_id for r in got if r.accepted} == {"0"}
