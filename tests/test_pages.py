"""Report pages and the approximate reach report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateflow.plans import jobs, pages

from .oracle import assert_same

CASES = [
    ("sales_report", pages.SALES_REPORT_SQL),
    ("admin_dashboard", pages.ADMIN_DASHBOARD_SQL),
    ("analytics_report", pages.ANALYTICS_REPORT_SQL),
    ("revenue_report", pages.REVENUE_REPORT_SQL),
    ("driver_management_report", pages.DRIVER_MANAGEMENT_REPORT_SQL),
    ("customer_management_report", pages.CUSTOMER_MANAGEMENT_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_page_counts_match_sql(spark, mid_dir, name, sql, tmp_path):
    out = getattr(pages, name)(spark, mid_dir, output_dir=str(tmp_path / name))
    assert_same(out, mid_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_reach_is_within_five_percent(spark, scale):
    import os

    from plateflow.sources.tables import Tables

    from .conftest import data_root
    mid_dir = os.path.join(data_root(), scale)
    orders = Tables(spark, mid_dir).delivery_orders
    approx = jobs.approx_restaurant_reach(spark, mid_dir)
    exact = (orders.filter(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull()
                           & F.col("created_at").isNotNull() & (F.col("order_status") != "cancelled"))
             .groupBy("restaurant_id", F.trunc("created_at", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = approx.join(exact, ["restaurant_id", "month"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.order_count == r.n
        assert 1 <= r.approx_customers <= r.order_count
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_reach_sketch_path_on_large_groups(spark):
    import datetime as dt

    from plateflow.operators import reports
    from plateflow.sources.schemas import SCHEMAS
    names = SCHEMAS["delivery_orders"].fieldNames()
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(12000):
        r = dict.fromkeys(names)
        r.update(order_id=f"O{i}", restaurant_id="R1" if i % 3 else "R2", customer_id=f"C{i % 7000}",
                 order_status="delivered", created_at=t0 + dt.timedelta(minutes=i))
        rows.append(tuple(r[n] for n in names))
    orders = spark.createDataFrame(rows, SCHEMAS["delivery_orders"])
    exact = {}
    for i in range(12000):
        month = (t0 + dt.timedelta(minutes=i)).replace(day=1, hour=0, minute=0).date()
        exact.setdefault(("R1" if i % 3 else "R2", month), set()).add(i % 7000)
    got = reports.approx_restaurant_reach(orders).collect()
    assert len(got) == len(exact)
    for r in got:
        e = len(exact[(r.restaurant_id, r.month)])
        assert abs(r.approx_customers - e) <= 0.05 * e and 1 <= r.approx_customers <= r.order_count
