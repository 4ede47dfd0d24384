"""The tables the lifecycle jobs write: next versions of orders and drivers
and the appended history, checked against the sequential model."""

from __future__ import annotations

import datetime as dt

import pytest

from plateflow.plans import lifecycle_jobs
from plateflow.sources import versions
from plateflow.sources.schemas import SCHEMAS

from . import lifecycle_model as model


def write_tables(spark, folder, orders, drivers, accounts, actions):
    def frame(table, rows):
        schema = SCHEMAS[table]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    acts = [dict(a, edit=None if a["edit"] is None else tuple(a["edit"][f] for f in model.EDIT_FIELDS))
            for a in actions]
    history = [{"history_id": i + 1, "order_id": o["order_id"], "new_status": "pending",
                "changed_at": o["created_at"]} for i, o in enumerate(orders)]
    for name, rows in (("delivery_orders", orders), ("drivers", drivers), ("accounts", accounts),
                       ("order_actions", acts), ("order_status_history", history)):
        frame(name, rows).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    raw = model.made_up_tables(13)
    write_tables(spark, folder, *raw)
    return folder, raw


def latest(spark, root, name):
    return {r[0]: r for r in versions.read_output(spark, versions.latest_version(spark, root), name).collect()}


def test_status_changes_write_orders_and_history(spark, made_up, tmp_path):
    folder, (orders, _, _, actions) = made_up
    root = str(tmp_path / "out")
    lifecycle_jobs.apply_status_changes(spark, folder, root).collect()
    outcome = model.status_changes(orders, actions)
    final = {o["order_id"]: o["order_status"] for o in orders}
    ofd_at, delivered_at = {}, {}
    by_id = {a["request_id"]: a for a in actions}
    for rid, (accepted, _, _, new) in sorted(outcome.items(), key=lambda kv: (by_id[kv[0]]["requested_at"], kv[0])):
        if accepted:
            oid = by_id[rid]["order_id"]
            final[oid] = new
            if new == "out_for_delivery":
                ofd_at[oid] = by_id[rid]["requested_at"] + dt.timedelta(minutes=30)
            if new == "delivered":
                delivered_at[oid] = by_id[rid]["requested_at"]
    assert any(v[0] for v in outcome.values())
    written = latest(spark, root, "delivery_orders")
    assert {k: r.order_status for k, r in written.items()} == final
    for oid, eta in ofd_at.items():
        assert written[oid].estimated_delivery == eta
    for oid, at in delivered_at.items():
        assert written[oid].delivered_at == at
    hist = latest(spark, root, "order_status_history")
    assert len(hist) == sum(1 for v in outcome.values() if v[0])
    assert min(hist) > len(orders)


def test_overrides_mark_assigned_drivers_busy(spark, made_up, tmp_path):
    folder, (orders, drivers, _, actions) = made_up
    root = str(tmp_path / "out")
    lifecycle_jobs.override_status(spark, folder, root).collect()
    outcome = model.overrides(orders, drivers, actions)
    taken = {}
    for v in outcome.values():
        if v[0] and v[4] is not None:
            taken[v[4]] = taken.get(v[4], 0) + 1
    assert taken
    written = latest(spark, root, "drivers")
    for d in drivers:
        w = written[d["driver_id"]]
        if d["driver_id"] in taken:
            assert w.is_available is False
            assert w.total_deliveries == (d["total_deliveries"] or 0) + taken[d["driver_id"]]
        else:
            assert w.is_available == d["is_available"] and w.total_deliveries == d["total_deliveries"]


def test_cancellations_free_drivers_and_refund(spark, made_up, tmp_path):
    folder, (orders, drivers, _, actions) = made_up
    root = str(tmp_path / "out")
    lifecycle_jobs.cancel_orders(spark, folder, root).collect()
    outcome = model.cancellations(orders, actions)
    by_id = {a["request_id"]: a for a in actions}
    cancelled = {by_id[r]["order_id"] for r, v in outcome.items() if v[0]}
    assert cancelled
    written = latest(spark, root, "delivery_orders")
    for o in orders:
        assert written[o["order_id"]].order_status == ("cancelled" if o["order_id"] in cancelled else o["order_status"])
    freed = {o["driver_id"] for o in orders if o["order_id"] in cancelled and o["driver_id"] is not None}
    wd = latest(spark, root, "drivers")
    for d in drivers:
        assert wd[d["driver_id"]].is_available == (True if d["driver_id"] in freed else d["is_available"])


def test_completions_write_settled_drivers(spark, made_up, tmp_path):
    folder, (orders, drivers, _, actions) = made_up
    root = str(tmp_path / "out")
    lifecycle_jobs.complete_deliveries(spark, folder, root).collect()
    outcome = model.completions(orders, drivers, actions)
    by_id = {a["request_id"]: a for a in actions}
    order_driver = {o["order_id"]: o["driver_id"] for o in orders}
    last = {}
    for rid, v in sorted(outcome.items(), key=lambda kv: (by_id[kv[0]]["requested_at"], kv[0])):
        if v[0]:
            last[order_driver[by_id[rid]["order_id"]]] = v[2]
    assert last
    wd = latest(spark, root, "drivers")
    for drv, (minutes, rating, avg, earnings, n) in last.items():
        w = wd[drv]
        assert (w.rating, w.avg_delivery_time, w.total_earnings, w.total_deliveries, w.is_available) == \
            (rating, avg, earnings, n, True)


def test_assignments_write_orders_and_busy_drivers(spark, made_up, tmp_path):
    folder, (orders, drivers, _, actions) = made_up
    root = str(tmp_path / "out")
    out = {r.request_id: r for r in lifecycle_jobs.assign_drivers(spark, folder, root).collect()}
    by_id = {a["request_id"]: a for a in actions}
    written = latest(spark, root, "delivery_orders")
    wd = latest(spark, root, "drivers")
    assert any(r.accepted for r in out.values())
    for rid, r in out.items():
        if r.accepted:
            w = written[r.order_id]
            assert (w.order_status, w.driver_id) == ("out_for_delivery", r.driver_id)
            assert w.estimated_delivery == by_id[rid]["requested_at"] + dt.timedelta(minutes=30)
            assert wd[r.driver_id].is_available is False
