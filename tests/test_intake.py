"""Order intake against a one-request-at-a-time Python reading of the rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from plateflow.operators import intake
from plateflow.plans import intake_jobs

from . import intake_model


@pytest.fixture(scope="module", params=["mid", "odd", "big"])
def tables_dir(request, mid_dir, odd_dir):
    import os

    from .conftest import data_root
    return {"mid": mid_dir, "odd": odd_dir, "big": os.path.join(data_root(), "sf0.1")}[request.param]


def test_validation_matches_model(spark, tables_dir):
    want = {k: v[0] for k, v in intake_model.assess(tables_dir).items()}
    got = {r.request_id: r.reason for r in intake_jobs.validate_orders(spark, tables_dir).collect()}
    assert got == want


def test_standard_pricing_matches_model(spark, tables_dir):
    model = intake_model.assess(tables_dir)
    want = {k: v[1:] for k, v in model.items() if len(v) > 1}
    got = {r.request_id: (r.subtotal, r.tax, r.delivery_fee, r.discount, r.total_amount)
           for r in intake_jobs.price_orders(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert tuple(Decimal(x) for x in got[k]) == tuple(Decimal(x) for x in w), k


def test_placement_writes_one_order_per_accepted_request(spark, mid_dir, tmp_path):
    out = intake_jobs.place_orders_batch(spark, mid_dir, str(tmp_path / "placed"))
    rows = out.collect()
    accepted = [r for r in rows if r.outcome == "accepted"]
    assert len({r.request_id for r in rows}) == len(rows)
    assert len({r.order_id for r in accepted}) == len(accepted)
    assert all(r.order_id.startswith("ORD-") and len(r.order_id) <= 30 for r in accepted)
    assert all(r.reason is None and r.total_amount is not None for r in accepted)
    assert all(r.order_id is None and r.total_amount is None for r in rows if r.outcome == "rejected")
    from plateflow.sources import versions
    folder = versions.latest_version(spark, str(tmp_path / "placed"))
    orders = versions.read_output(spark, folder, "delivery_orders")
    assert orders.count() == len(accepted)
    hist = versions.read_output(spark, folder, "order_status_history")
    assert hist.filter("old_status IS NULL AND new_status = 'pending'").count() == len(accepted)
    lines = versions.read_output(spark, folder, "order_items")
    assert lines.select("order_item_id").distinct().count() == lines.count()


def test_split_totals_example(spark):
    from plateflow.sources.schemas import SCHEMAS
    orders = spark.createDataFrame([("O1", "C1", "R1", Decimal("35.50")), ("O2", None, "R1", Decimal("1.00")),
                                    ("O3", "C1", "R9", Decimal("1.00"))],
                                   "order_id string, customer_id string, restaurant_id string, total_amount decimal(10,2)")
    customers = spark.createDataFrame([("C1", "n", "p", None, None, None)], SCHEMAS["customers"])
    rests = spark.createDataFrame([tuple(["R1"] + [None] * 21)], SCHEMAS["restaurants"])
    got = {r.order_id: r for r in intake.split_order_totals(orders, customers, rests).collect()}
    assert (got["O1"].subtotal, got["O1"].tax, got["O1"].delivery_fee) == (Decimal("30.18"), Decimal("2.84"),
                                                                          Decimal("2.49"))
    assert got["O1"].parts_sum == Decimal("35.51")
    assert got["O2"].reason == "customer_not_found" and got["O2"].subtotal is None
    assert got["O3"].reason == "restaurant_not_found"


def test_payload_parsing_edge_cases(spark):
    # Payloads made up for the test: malformed text, a JSON null key, numeric
    # strings, fractions and an item that is not an object.
    rows = [(1, '{"customer_id": 5, "restaurant_id": "R", "items": [{"item_id": "X", "quantity": "2.7"}, 3],'
                ' "delivery_type": null}'),
            (2, "not json"), (3, "[1, 2]"), (4, '{"items": "nope"}')]
    df = spark.createDataFrame([(i, None, None, None, p) for i, p in rows], intake_model_schema())
    parsed = {r.request_id: r for r in intake.parsed_requests(df).collect()}
    assert parsed[1].is_object and parsed[1].has_required and parsed[1].customer_id == "5"
    assert not parsed[2].is_object and not parsed[3].is_object
    assert parsed[4].items is None
    from plateflow.sources.requests import explode_items
    items = {r.pos: r for r in explode_items(intake.parsed_requests(df)).collect()}
    assert items[0].quantity == 2 and items[0].is_whole is False
    assert not items[1].has_item_id and not items[1].has_quantity


def intake_model_schema():
    from plateflow.sources.schemas import SCHEMAS
    return SCHEMAS["order_requests"]


def test_flat_fee_pricing_matches_model(spark, tables_dir):
    want = intake_model.flat_fee(tables_dir)
    got = {r.request_id: (r.subtotal, r.tax, r.delivery_fee, r.total_amount)
           for r in intake_jobs.price_orders_flat_fee(spark, tables_dir).collect()}
    assert got == want


def test_always_fee_pricing_matches_model(spark, tables_dir):
    want = intake_model.always_fee(tables_dir)
    got = {r.request_id: (r.subtotal, r.tax, r.delivery_fee, r.total_amount)
           for r in intake_jobs.price_orders_always_fee(spark, tables_dir).collect()}
    assert got == want


def test_validation_matches_sql(spark, tables_dir):
    from .oracle import assert_same
    assert_same(intake_jobs.validate_orders(spark, tables_dir), tables_dir, intake.VALIDATE_ORDERS_SQL)


def test_pricing_matches_sql(spark, tables_dir):
    from .oracle import assert_same
    assert_same(intake_jobs.price_orders(spark, tables_dir), tables_dir, intake.PRICE_ORDERS_SQL)


def test_payload_with_trailing_text_is_malformed(spark):
    # Payloads made up for the test.
    rows = [(1, '{"a": 1} trailing'), (2, '{"a": 1} {"b": 2}'), (3, '{"a": 1}, {"b": 2}'), (4, '  {"a": 1}  '),
            (5, "null"), (6, '{"a": [1, 2}'), (7, None)]
    df = spark.createDataFrame([(i, None, None, None, p) for i, p in rows], intake_model_schema())
    got = {r.request_id: r.is_object for r in intake.parsed_requests(df).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False}
