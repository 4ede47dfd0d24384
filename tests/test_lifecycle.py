"""Order lifecycle operators against the sequential model on made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from plateflow.operators import lifecycle
from plateflow.sources.schemas import SCHEMAS

from . import lifecycle_model as model


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module", params=[1, 2, 3])
def world(request, spark):
    orders, drivers, accounts, actions = model.made_up_tables(request.param)
    return {
        "raw": (orders, drivers, accounts, actions),
        "orders": frame(spark, "delivery_orders", orders),
        "drivers": frame(spark, "drivers", drivers),
        "accounts": frame(spark, "accounts", accounts),
        "actions": frame(spark, "order_actions", [dict(a, edit=None if a["edit"] is None else tuple(
            a["edit"][f] for f in model.EDIT_FIELDS)) for a in actions]),
    }


def test_status_changes_follow_the_state_machine(world):
    orders, _, _, actions = world["raw"]
    want = model.status_changes(orders, actions)
    got = {r.request_id: (r.accepted, r.reason, r.old_status, r.new_status)
           for r in lifecycle.apply_status_changes(world["actions"], world["orders"]).collect()}
    assert got == want


def test_overrides_match_model(world):
    orders, drivers, _, actions = world["raw"]
    want = model.overrides(orders, drivers, actions)
    got = {r.request_id: (r.accepted, r.reason, r.old_status, r.new_status, r.assigned_driver_id)
           for r in lifecycle.override_status(world["actions"], world["orders"], world["drivers"]).collect()}
    assert got == want


def test_cancellations_match_model(world):
    orders, _, _, actions = world["raw"]
    want = model.cancellations(orders, actions)
    got = {r.request_id: (r.accepted, r.reason, r.old_status, r.payment_status)
           for r in lifecycle.cancel_orders(world["actions"], world["orders"]).collect()}
    assert got == want


def test_completions_settle_step_by_step(world):
    orders, drivers, _, actions = world["raw"]
    want = model.completions(orders, drivers, actions)
    got = {}
    for r in lifecycle.complete_deliveries(world["actions"], world["orders"], world["drivers"]).collect():
        values = None if not r.accepted else (r.minutes, r.rating_after, r.avg_delivery_time_after,
                                              r.total_earnings_after, r.total_deliveries_after)
        got[r.request_id] = (r.accepted, r.reason, values)
    assert got == want


def test_named_assignments_settle_conflicts_in_request_order(world):
    orders, drivers, _, actions = world["raw"]
    want = model.named_assignments(orders, drivers, actions)
    got = {r.request_id: (r.accepted, r.reason)
           for r in lifecycle.assign_drivers(world["actions"], world["orders"], world["drivers"]).collect()}
    assert got == want


def test_auto_dispatch_gives_kth_request_the_kth_driver(world):
    orders, drivers, accounts, actions = world["raw"]
    want = model.auto_dispatches(orders, drivers, accounts, actions)
    got = {r.request_id: (r.accepted, r.reason, r.driver_id)
           for r in lifecycle.auto_dispatch(world["actions"], world["orders"], world["drivers"],
                                            world["accounts"]).collect()}
    assert got == want


def test_edits_apply_in_order_and_recompute_totals(world):
    orders, _, _, actions = world["raw"]
    want = model.edits(orders, actions)
    out = lifecycle.edited_orders(lifecycle.edit_orders(world["actions"], world["orders"])).collect()
    got = {r.order_id: r for r in out}
    assert set(got) == set(want)
    for oid, w in want.items():
        g = got[oid]
        assert g.edits_applied == w["edits_applied"]
        for f in model.EDIT_FIELDS + ["total_amount"]:
            gv, wv = getattr(g, f), w[f]
            if isinstance(wv, Decimal) or isinstance(gv, Decimal):
                assert Decimal(gv) == Decimal(wv), (oid, f)
            else:
                assert gv == wv, (oid, f)


def test_delete_orders_removes_children_of_deleted_orders_only(spark):
    orders = frame(spark, "delivery_orders", [{"order_id": "TEST-1"}, {"order_id": "ORD-1"}, {"order_id": "test-2"}])
    items = frame(spark, "order_items", [{"order_item_id": 1, "order_id": "TEST-1"}, {"order_item_id": 2, "order_id": "ORD-1"},
                                         {"order_item_id": 3, "order_id": "TEST-9"}])
    hist = frame(spark, "order_status_history", [{"history_id": 1, "order_id": "TEST-1"}])
    kept = lifecycle.delete_orders(orders, items, hist, ["ORD-1"], "TEST-")
    assert sorted(r.order_id for r in kept["delivery_orders"].collect()) == ["test-2"]
    assert sorted(r.order_item_id for r in kept["order_items"].collect()) == [3]
    assert kept["order_status_history"].count() == 0


@pytest.fixture(scope="module", params=["mid", "odd"])
def stored(request, spark, mid_dir, odd_dir):
    from plateflow.sources.tables import Tables

    from .intake_model import load
    d = mid_dir if request.param == "mid" else odd_dir
    t = Tables(spark, d)
    actions = load(d, "order_actions")
    for a in actions:
        if a["edit"] is not None:
            a["edit"] = dict(a["edit"])
    return {"raw": (load(d, "delivery_orders"), load(d, "drivers"), load(d, "accounts"), actions),
            "orders": t.delivery_orders, "drivers": t.drivers, "accounts": t.accounts, "actions": t.order_actions}


def test_stored_tables_status_changes(stored):
    test_status_changes_follow_the_state_machine(stored)


def test_stored_tables_overrides(stored):
    test_overrides_match_model(stored)


def test_stored_tables_cancellations(stored):
    test_cancellations_match_model(stored)


def test_stored_tables_completions(stored):
    test_completions_settle_step_by_step(stored)


def test_stored_tables_named_assignments(stored):
    test_named_assignments_settle_conflicts_in_request_order(stored)


def test_stored_tables_auto_dispatch(stored):
    test_auto_dispatch_gives_kth_request_the_kth_driver(stored)


def test_stored_tables_edits(stored):
    test_edits_apply_in_order_and_recompute_totals(stored)


def test_unrated_drivers_stay_unrated_until_a_rating_comes(spark):
    """Made-up completions of one driver; the third asks for a delivered order."""
    at = dt.datetime(2025, 3, 1, 12)
    frame = lambda table, rows: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[table].fieldNames()) for r in rows], SCHEMAS[table])
    orders = frame("delivery_orders", [dict(order_id=f"O{i}", order_status="out_for_delivery", driver_id=1, created_at=at, subtotal=Decimal(10),
                                            total_amount=Decimal(10)) for i in (1, 2)])
    asked = [("O1", None), ("O2", 9), ("O1", 5), ("O2", 4), ("O2", 9)]
    actions = frame("order_actions", [dict(request_id=i, action="complete", order_id=o, driver_rating=r, requested_at=at + dt.timedelta(minutes=i))
                                      for i, (o, r) in enumerate(asked)])
    got = lifecycle.complete_deliveries(actions, orders, frame("drivers", [dict(driver_id=1)])).orderBy("request_id").collect()
    assert [(r.reason, r.rating_after, r.total_deliveries_after) for r in got] == [
        (None, None, 1), ("invalid_rating", None, None), ("invalid_order_status", None, None), (None, Decimal("2.00"), 2),
        ("invalid_order_status", None, None)]
