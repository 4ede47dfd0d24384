"""Registrations, edits, logins and toggles from their feeds against plain sequential readings."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from plateflow.plans import master_jobs
from plateflow.sources import versions

VEHICLES = ("car", "motorcycle", "bicycle", "scooter")


@pytest.fixture(params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def rows_of(folder, name, key=None, time="requested_at"):
    """Rows of a table; of a feed, one for each key in request order."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return sorted({r[key]: r for r in rows}.values(), key=lambda r: (r[time], r[key])) if key else rows


def valid_email(text):
    return bool(text and not re.search(r"\s", text) and re.fullmatch(r"[^@]+@[^@]+\.[^@]+", text))


def newest(spark, root, name):
    return versions.read_output(spark, versions.latest_version(spark, str(root)), name).collect()


def test_driver_registrations(spark, folder, tmp_path):
    accounts = rows_of(folder, "accounts")
    names, emails = ({a[k] for a in accounts} for k in ("username", "email"))
    want = {}
    for r in rows_of(folder, "driver_registrations", "request_id"):
        d = r["driver"] or {}
        needed = [r["username"], r["email"], r["phone_number"], d.get("license_number"), d.get("vehicle_type")]
        want[r["request_id"]] = reason = (
            "missing_fields" if any(v is None or not v.strip() for v in needed) else "invalid_username" if not 3 <= len(r["username"]) <= 50
            else "invalid_email" if not valid_email(r["email"]) else "invalid_vehicle_type" if d["vehicle_type"] not in VEHICLES
            else "username_in_use" if r["username"] in names else "email_in_use" if r["email"] in emails else None)
        if not reason:
            names.add(r["username"])
            emails.add(r["email"])
    got = master_jobs.register_drivers(spark, folder, output_dir=str(tmp_path / "r")).collect()
    assert {r.request_id: r.reason for r in got} == want and len(got) == len(want)
    new = [r for r in got if r.accepted]
    assert new and all((r.user_id is None) == (r.driver_id is None) == (not r.accepted) for r in got)
    users, drivers = newest(spark, tmp_path / "r", "accounts"), newest(spark, tmp_path / "r", "drivers")
    assert len({u.user_id for u in users}) == len(users) == len(accounts) + len(new)
    assert {(d.user_id, d.driver_id) for d in drivers} >= {(r.user_id, r.driver_id) for r in new}
    assert len({d.driver_id for d in drivers}) == len(drivers)


def test_account_edits(spark, folder, tmp_path):
    accounts, drivers = {a["user_id"]: a for a in rows_of(folder, "accounts")}, {d["user_id"] for d in rows_of(folder, "drivers")}
    forms, want = rows_of(folder, "account_edits", "request_id"), {}
    owner = {k: {} for k in ("username", "email")}
    for user, a in sorted(accounts.items()):
        for k in owner:
            owner[k].setdefault(a[k], user)
    for r in forms:
        a, d = r["account"] or {}, r["driver"]
        name = a.get("username")
        want[r["request_id"]] = reason = (
            "account_not_found" if r["user_id"] not in accounts else "invalid_username" if not name or not 3 <= len(name) <= 50
            else "invalid_email" if not valid_email(a["email"]) else "invalid_role" if a["role"] not in (None, "admin", "manager", "employee", "driver", "user")
            else "driver_not_found" if d and r["user_id"] not in drivers else "invalid_vehicle_type" if d and d["vehicle_type"] not in VEHICLES else None)
        if not reason:
            for k in owner:
                owner[k].setdefault(a[k], r["user_id"])
    phones = {u: a["phone_number"] for u, a in accounts.items()}
    for r in forms:
        if not want[r["request_id"]]:
            taken = [f"{k}_in_use" for k in owner if owner[k][r["account"][k]] != r["user_id"]]
            want[r["request_id"]] = taken[0] if taken else None
            if not taken:
                phones[r["user_id"]] = r["account"]["phone_number"]
    got = master_jobs.update_accounts(spark, folder, output_dir=str(tmp_path / "u")).collect()
    assert {r.request_id: r.reason for r in got} == want and len(got) == len(want)
    after = newest(spark, tmp_path / "u", "accounts")
    assert {a.user_id: a.phone_number for a in after} == phones and len(after) == len(accounts)
    count = lambda values: len(values) - len(set(values))  # edits bring no new collision
    assert count([a.username for a in after]) <= count([a["username"] for a in accounts.values()])


def test_logins_and_toggles(spark, folder, tmp_path):
    last = {}
    for r in rows_of(folder, "login_attempts", "attempt_id", "attempted_at"):
        if r["success"]:
            last[r["user_id"]] = r["attempted_at"]
    master_jobs.record_logins(spark, folder, output_dir=str(tmp_path / "l"))
    stored = {a["user_id"]: a for a in rows_of(folder, "accounts")}
    for a in newest(spark, tmp_path / "l", "accounts"):
        old = stored[a.user_id]
        times = [t for t in (old["last_login"], last.get(a.user_id) if old["is_active"] else None) if t]
        assert a.last_login == (max(times) if times else None)

    flags = {("menu_items", m["item_id"]): m["is_available"] for m in rows_of(folder, "menu_items")}
    flags |= {("drivers", d["driver_id"]): d["is_available"] for d in rows_of(folder, "drivers")}
    for r in rows_of(folder, "availability_toggles", "request_id"):
        key = (r["table_name"], r["item_id"] if r["table_name"] == "menu_items" else r["driver_id"])
        if key in flags:
            flags[key] = r["set_value"] if r["set_value"] is not None else not flags[key]
    master_jobs.toggle_availability(spark, folder, output_dir=str(tmp_path / "t"))
    got = {("menu_items", m.item_id): m.is_available for m in newest(spark, tmp_path / "t", "menu_items")}
    got |= {("drivers", d.driver_id): d.is_available for d in newest(spark, tmp_path / "t", "drivers")}
    assert got == flags
