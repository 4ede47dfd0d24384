"""Listings, top-k reports and joined views against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateflow.operators import listings
from plateflow.plans import jobs, source_jobs
from plateflow.sources.tables import Tables


def test_global_position_spans_partitions(spark):
    from pyspark.sql import functions as F
    from plateflow.functions.ordering import global_position
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    ranked = global_position(df, [F.col("k").desc(), F.col("id").asc()], num_partitions=7)
    rows = ranked.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 1001))
    assert [r.k for r in rows] == sorted((r.k for r in rows), reverse=True)


def test_search_treats_backslash_literally(spark):
    from plateflow.sources.schemas import SCHEMAS
    rows = [("C-1", "a\\b", "1", None, None, None), ("C-2", "ab", "2", None, None, None),
            ("C-3", "A%B", "3", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["customers"])
    got = {r.customer_id for r in listings.search_customers(df, "\\").collect()}
    assert got == {"C-1"}
    got = {r.customer_id for r in listings.search_customers(df, "a%b").collect()}
    assert got == {"C-1", "C-2", "C-3"}


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 3), (3, 8), (4, 13)])
def test_global_position_matches_python_sort(spark, seed, parts):
    import random

    from pyspark.sql import functions as F

    from plateflow.functions.ordering import global_position, top_k
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3]), rnd.choice([None, "a", "b", "b", ""])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, x int, s string")
    order = [F.col("x").desc_nulls_first(), F.col("s").asc_nulls_last(), F.col("id").asc()]
    ranked = global_position(df, order, num_partitions=parts).collect()

    def key(r):
        x, s = r[1], r[2]
        return (x is not None, -(x or 0), s is None, s or "", r[0])

    want = [r[0] for r in sorted(rows, key=key)]
    got = [r.id for r in sorted(ranked, key=lambda r: r.position)]
    assert got == want
    assert sorted(r.position for r in ranked) == list(range(1, len(rows) + 1))
    best = [r.id for r in sorted(top_k(df, order, 7).collect(), key=lambda r: r["rank"])]
    assert best == want[:7]


def test_jobs_for_given_keys_and_dates(spark, sf_dir):
    def same(job, column, keys, **given):
        rows = lambda df: sorted(map(str, df.collect()))
        assert rows(job(spark, sf_dir, **given)) == rows(job(spark, sf_dir).filter(F.col(column).isin(keys)))
    t = Tables(spark, sf_dir)
    orders = [r[0] for r in t.delivery_orders.select("order_id").orderBy("order_id").limit(3).collect()]
    people = [r[0] for r in t.addresses.filter("customer_id is not null").select("customer_id").distinct().orderBy("customer_id").limit(3).collect()]
    same(jobs.order_tracking, "order_id", orders, order_ids=orders)
    same(jobs.customer_profiles, "customer_id", people, customer_ids=people)
    same(jobs.customer_addresses, "customer_id", people[:1], customer_id=people[0])
    same(jobs.restaurant_menu, "restaurant_id", ["REST-00003"], restaurant_id="REST-00003")
    same(source_jobs.export_order_documents, "order_id", orders, order_ids=orders)
    march = dict(period="custom", start_date="2025-03-01", end_date="2025-03-31")
    sold = t.delivery_orders.filter("created_at >= '2025-03-01' and created_at <= '2025-04-01'").count()
    assert jobs.sales_ledger(spark, sf_dir, **march).count() == sold
    assert jobs.peak_hours(spark, sf_dir, k=24, **march).agg(F.sum("order_count")).first()[0] <= sold
