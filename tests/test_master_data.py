"""Master-data operators against sequential readings of their rules."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from plateflow.operators import master_data
from plateflow.plans import master_jobs
from plateflow.sources.schemas import SCHEMAS

from .intake_model import load


def _arrival_key(row, key):
    return (row["created_at"] is None, row["created_at"] or dt.datetime.min, row[key])


def registrations_model(customers, accounts):
    regs = [dict(request_key=f"customer:{c['customer_id']}", name=c["name"], phone=c["phone_number"],
                 email=c["email"], created_at=c["created_at"]) for c in customers]
    regs += [dict(request_key=f"account:{a['user_id']}", name=a["username"], phone=a["phone_number"],
                  email=a["email"], created_at=a["created_at"]) for a in accounts if a["role"] == "user"]
    phones, emails, out = set(), set(), {}
    for r in sorted(regs, key=lambda r: _arrival_key(r, "request_key")):
        if r["name"] is None or not r["name"].strip() or r["phone"] is None or not r["phone"].strip():
            out[r["request_key"]] = "missing_fields"
        elif r["phone"] in phones:
            out[r["request_key"]] = "phone_in_use"
        elif r["email"] is not None and r["email"] in emails:
            out[r["request_key"]] = "email_in_use"
        else:
            out[r["request_key"]] = None
            phones.add(r["phone"])
            if r["email"] is not None:
                emails.add(r["email"])
    return out


def accounts_model(customers, accounts):
    users = {a["username"] for a in accounts}
    mails = {a["email"] for a in accounts if a["email"] is not None}
    out = {}
    guests = [c for c in customers if c["user_id"] is None]
    for c in sorted(guests, key=lambda c: _arrival_key(c, "customer_id")):
        username = re.sub(r"\s+", "", c["name"]) if c["name"] is not None else None
        email = c["email"]
        good = (email is not None and email.count("@") == 1 and not re.search(r"\s", email)
                and email.split("@")[0] != "" and re.fullmatch(r".+\..+", email.split("@")[1] or "") is not None)
        if username is None or not 3 <= len(username) <= 50:
            out[c["customer_id"]] = "invalid_username"
        elif not good:
            out[c["customer_id"]] = "invalid_email"
        elif username in users:
            out[c["customer_id"]] = "username_in_use"
        elif email in mails:
            out[c["customer_id"]] = "email_in_use"
        else:
            out[c["customer_id"]] = None
            users.add(username)
            mails.add(email)
    return out


@pytest.fixture(scope="module", params=["mid", "odd"])
def tables_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_register_customers_matches_model(spark, tables_dir, tmp_path):
    want = registrations_model(load(tables_dir, "customers"), load(tables_dir, "accounts"))
    got = {r.request_key: r.reason for r in
           master_jobs.register_customers(spark, tables_dir, str(tmp_path / "reg")).collect()}
    assert got == want


def test_register_accounts_matches_model(spark, tables_dir, tmp_path):
    want = accounts_model(load(tables_dir, "customers"), load(tables_dir, "accounts"))
    got = {r.customer_id: r.reason for r in
           master_jobs.register_accounts(spark, tables_dir, str(tmp_path / "acc")).collect()}
    assert got == want


def test_request_log_rerun_adds_nothing(spark, tables_dir, tmp_path):
    root = str(tmp_path / "logs")
    first = {r.feed: r for r in master_jobs.insert_ignore_requests(spark, tables_dir, root).collect()}
    for feed in ("order_requests", "order_actions"):
        rows = load(tables_dir, feed)
        assert first[feed].rows_in == len(rows)
        assert first[feed].rows_inserted == len({r["request_id"] for r in rows})
    from plateflow.sources.tables import read_table
    again = master_jobs.append_request_log(spark, read_table(spark, tables_dir, "order_requests"),
                                           f"{root}/order_requests")
    assert again.count() == 0


def test_first_arrival_wins_in_the_log(spark):
    feed = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), "late", None),
         (1, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "early", None),
         (2, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "x", None)], SCHEMAS["order_requests"])
    empty = spark.createDataFrame([], SCHEMAS["order_requests"])
    inserted, log = master_data.insert_ignore(empty, feed, "request_id", ["received_at", "request_id"])
    assert {r.request_id: r.channel for r in log.collect()} == {1: "early", 2: "x"}


def toggle_model(stored, requests):
    state = dict(stored)
    for key, value, at, rid in sorted(requests, key=lambda r: (r[2], r[3])):
        if value is not None:
            state[key] = value
        else:
            state[key] = True if state[key] is None else not state[key]
    return state


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_toggles_match_sequential_flips(spark, seed):
    rnd = random.Random(seed)
    stored = {f"I{i}": rnd.choice([True, False, None]) for i in range(12)}
    base = dt.datetime(2025, 1, 1)
    reqs = [(rnd.choice(list(stored)), rnd.choice([None, None, True, False]),
             base + dt.timedelta(minutes=rnd.randint(0, 20)), n) for n in range(60)]
    table = spark.createDataFrame([(k, v) for k, v in stored.items()], "item_id string, is_available boolean")
    feed = spark.createDataFrame(reqs, "item_id string, set_value boolean, requested_at timestamp_ntz, request_id long")
    _, nxt = master_data.toggle_availability(table, "item_id", feed)
    assert {r.item_id: r.is_available for r in nxt.collect()} == toggle_model(stored, reqs)


def test_delete_users_cascades_once(spark, odd_dir, tmp_path):
    out = {r.table_name: r for r in master_jobs.delete_users(spark, odd_dir, 1, str(tmp_path / "del")).collect()}
    accounts = load(odd_dir, "accounts")
    doomed = {a["user_id"] for a in accounts if a["is_active"] is False and a["user_id"] != 1}
    assert out["accounts"].rows_deleted == sum(1 for a in accounts if a["user_id"] in doomed)
    customers = [c for c in load(odd_dir, "customers") if c["user_id"] in doomed]
    cust_ids = {c["customer_id"] for c in customers}
    orders = [o for o in load(odd_dir, "delivery_orders") if o["customer_id"] in cust_ids]
    order_ids = {o["order_id"] for o in orders}
    assert out["customers"].rows_deleted == len(customers)
    assert out["delivery_orders"].rows_deleted == len(orders)
    assert out["order_items"].rows_deleted == sum(1 for i in load(odd_dir, "order_items") if i["order_id"] in order_ids)


def test_delete_drivers_refuses_busy_drivers(spark, mid_dir, tmp_path):
    out = master_jobs.delete_drivers(spark, mid_dir, output_dir=str(tmp_path / "drv")).collect()
    orders = load(mid_dir, "delivery_orders")
    for r in out:
        busy = sum(1 for o in orders if o["driver_id"] == r.driver_id
                   and o["order_status"] in ("confirmed", "preparing", "ready", "out_for_delivery"))
        assert r.active_orders == busy and r.deleted == (busy == 0)
        if r.deleted:
            assert r.orders_cleared == sum(1 for o in orders if o["driver_id"] == r.driver_id)


def test_save_menu_items_trims_and_rejects(spark):
    from decimal import Decimal
    rows = [("A", "R1", "  Soup\t", None, Decimal("3.00"), " Starters ", None, " ", None, None),
            ("B", "R1", "   ", None, Decimal("3.00"), "x", True, None, None, None),
            ("C", "R1", "Tea", None, Decimal("0.00"), "x", True, None, None, None),
            ("D", "R9", "Tea", None, Decimal("1.00"), "x", True, None, None, None)]
    menu = spark.createDataFrame(rows, SCHEMAS["menu_items"])
    rests = spark.createDataFrame([tuple(["R1"] + [None] * 21)], SCHEMAS["restaurants"])
    saves = menu.select("item_id", "restaurant_id", "name", "description", "price", "category", "image_url",
                        "is_available")
    outcome, _ = master_data.save_menu_items(menu, saves, rests, "2026-01-01 00:00:00")
    got = {r.item_id: r for r in outcome.collect()}
    assert got["A"].accepted and got["A"].name == "Soup" and got["A"].category == "Starters"
    assert got["A"].image_url is None and got["A"].is_available is True
    assert got["B"].reason == "missing_name" and got["C"].reason == "invalid_price"
    assert got["D"].reason == "restaurant_not_found" and got["D"].name == "Tea"
    assert outcome.filter(F.col("accepted")).count() == 1


def test_record_logins_takes_latest_success_of_active_accounts(spark):
    t0 = dt.datetime(2025, 1, 1)
    accounts = spark.createDataFrame(
        [(1, None, "a", "a@x.io", "user", True, None, None, t0, None, None),
         (2, None, "b", "b@x.io", "user", False, None, None, None, None, None),
         (3, None, "c", "c@x.io", "user", True, None, None, t0 + dt.timedelta(days=9), None, None)],
        SCHEMAS["accounts"])
    logins = spark.createDataFrame(
        [(1, t0 + dt.timedelta(days=1), True), (1, t0 + dt.timedelta(days=3), False),
         (2, t0 + dt.timedelta(days=2), True), (3, t0 + dt.timedelta(days=5), True)],
        "user_id long, logged_in_at timestamp_ntz, success boolean")
    _, nxt = master_data.record_logins(accounts, logins)
    got = {r.user_id: r.last_login for r in nxt.collect()}
    assert got == {1: t0 + dt.timedelta(days=1), 2: None, 3: t0 + dt.timedelta(days=9)}


def test_update_where_with_lookup_stamps_matched_rows(spark):
    from decimal import Decimal
    menu = spark.createDataFrame([("A", "R1", "a", None, Decimal("1.00"), "x", True, None, None, None),
                                  ("B", "R2", "b", None, Decimal("1.00"), "x", True, None, None, None)],
                                 SCHEMAS["menu_items"])
    rests = spark.createDataFrame([("R1", False), ("R2", True)], "restaurant_id string, _active boolean")
    nxt, hit = master_data.update_where(menu, ~F.col("_active"), {"is_available": F.lit(False)},
                                        "2026-01-01 00:00:00", rests, "restaurant_id")
    got = {r.item_id: (r.is_available, r.updated_at) for r in nxt.collect()}
    assert got["A"] == (False, dt.datetime(2026, 1, 1)) and got["B"] == (True, None)
    assert [r.item_id for r in hit.collect()] == ["A"]


def test_upsert_overwrites_listed_columns_with_nulls(spark):
    target = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", None)],
                                   "k int, v string, w string, updated_at timestamp_ntz")
    rows = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    got = {r.k: (r.v, r.w, r.updated_at is not None) for r in
           master_data.upsert(target, rows, "k", ["v"], "2026-01-01 00:00:00").collect()}
    assert got == {1: (None, "x", True), 2: ("b", "y", False), 3: ("c", None, True)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_come_settlement_matches_greedy(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c", "d", None]), rnd.choice(["x", "y", "z", None]), rnd.randint(0, 30))
            for i in range(150)]
    df = (spark.createDataFrame(rows, "id long, ka string, kb string, t int")
          .withColumn("_ord", F.struct("t", "id")))
    got = {r.id for r in master_data.settle_first_come(df, "ka", "kb").collect()}
    used_a, used_b, want = set(), set(), set()
    for i, ka, kb, t in sorted(rows, key=lambda r: (r[3], r[0])):
        if (ka is None or ka not in used_a) and (kb is None or kb not in used_b):
            want.add(i)
            if ka is not None:
                used_a.add(ka)
            if kb is not None:
                used_b.add(kb)
    assert got == want
