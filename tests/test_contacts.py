"""Duplicate customers and notices of status changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateflow.operators import contacts
from plateflow.plans import master_jobs
from plateflow.sources import versions
from plateflow.sources.tables import Tables

from .oracle import assert_same
from .test_planning import rows_of

CASES = [("merge_duplicate_customers", contacts.MERGE_DUPLICATE_CUSTOMERS_SQL), ("notify_customers", contacts.NOTIFY_CUSTOMERS_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_results_match_sql(spark, mid_dir, odd_dir, name, sql):
    for folder in (mid_dir, odd_dir):
        assert_same(getattr(master_jobs, name)(spark, folder), folder, sql)


def test_long_chains_and_shared_numbers_are_one_customer(spark):
    # Customers made up for the test: a chain of 40 linked by phone and email in turn, 30 with one number, 3 alone.
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    chain = [dict(customer_id=f"A{i:02d}", phone_number=f"+1 (555) 000-{(i + 1) // 2:04d}", email=f" Chain{i // 2}@Mail.test\t", created_at=day(40 - i)) for i in range(40)]
    shared = [dict(customer_id=f"B{i:02d}", phone_number="555.111.2222", created_at=day(3) if i in (4, 7) else None) for i in range(30)]
    alone = [dict(customer_id="C1", phone_number="12345", email=" "), dict(customer_id="C2", phone_number="12345", email=""), dict(customer_id="C3")]
    customers = rows_of(spark, "customers", chain + shared + alone)
    got = {r.customer_id: (r.kept_customer_id, r.group_size) for r in contacts.match_customers(customers).collect()}
    want = {r["customer_id"]: ("A39", 40) for r in chain} | {r["customer_id"]: ("B04", 30) for r in shared} | {r["customer_id"]: (r["customer_id"], 1) for r in alone}
    assert got == want


def test_merged_tables_keep_their_rows_and_merge_no_further(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    matched = master_jobs.merge_duplicate_customers(spark, mid_dir, output_dir=str(tmp_path))
    read = lambda name: versions.read_output(spark, versions.latest_version(spark, str(tmp_path)), name)
    assert contacts.match_customers(read("customers")).filter("group_size > 1").count() == 0
    kept = {r.customer_id: r.kept_customer_id for r in matched.collect()}
    for name, key in (("delivery_orders", "order_id"), ("addresses", "address_id")):
        before = {r[0]: kept.get(r[1], r[1]) for r in t[name].select(key, "customer_id").collect()}
        assert {r[0]: r[1] for r in read(name).select(key, "customer_id").collect()} == before
        assert read(name).columns == t[name].columns


def test_a_second_run_sends_nothing(spark, mid_dir, tmp_path):
    first = master_jobs.notify_customers(spark, mid_dir, output_dir=str(tmp_path))
    told, sent = first.agg(F.sum("unsent_changes")).first()[0], first.count()
    history = versions.read_output(spark, versions.latest_version(spark, str(tmp_path)), "order_status_history")
    stored = Tables(spark, mid_dir).order_status_history
    unsent = lambda rows: rows.filter("customer_notified = false").count()
    assert sent > 0 and history.count() == stored.count() and unsent(stored) - unsent(history) == told
    assert master_jobs.notify_customers(spark, mid_dir, output_dir=str(tmp_path)).count() == 0
    assert master_jobs.notify_customers(spark, mid_dir, output_dir=str(tmp_path)).count() == 0
