"""Reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from plateflow.operators import reports
from plateflow.plans import jobs

from .oracle import assert_same

CASES = [
    ("restaurant_sales", reports.RESTAURANT_SALES_SQL),
    ("customer_orders", reports.CUSTOMER_ORDERS_SQL),
    ("driver_performance", reports.DRIVER_PERFORMANCE_SQL),
    ("dashboard_stats", reports.DASHBOARD_STATS_SQL),
    ("order_stats", reports.ORDER_STATS_SQL),
    ("driver_stats", reports.DRIVER_STATS_SQL),
    ("driver_metrics", reports.DRIVER_METRICS_SQL),
    ("category_summary", reports.CATEGORY_SUMMARY_SQL),
    ("menu_categories", reports.MENU_CATEGORIES_SQL),
    ("menu_stats", reports.MENU_STATS_SQL),
    ("customer_stats", reports.CUSTOMER_STATS_SQL),
    ("restaurant_totals", reports.RESTAURANT_TOTALS_SQL),
    ("order_metrics", reports.ORDER_METRICS_SQL),
    ("daily_revenue", reports.DAILY_REVENUE_SQL),
    ("operational_counts", reports.OPERATIONAL_COUNTS_SQL),
    ("business_overview", reports.BUSINESS_OVERVIEW_SQL),
    ("orders_by_status", reports.ORDERS_BY_STATUS_SQL),
    ("revenue_by_payment_method", reports.REVENUE_BY_PAYMENT_METHOD_SQL),
    ("monthly_revenue", reports.MONTHLY_REVENUE_SQL),
    ("sales_summary", reports.SALES_SUMMARY_SQL),
    ("sales_comparison", reports.SALES_COMPARISON_SQL),
    ("user_role_stats", reports.USER_ROLE_STATS_SQL),
    ("tagged_order_stats", reports.TAGGED_ORDER_STATS_SQL),
    ("on_time_rate", reports.ON_TIME_RATE_SQL),
    ("customer_retention", reports.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, mid_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_menu_by_category_groups_null_and_empty_as_other(spark):
    from decimal import Decimal
    from plateflow.sources.schemas import SCHEMAS
    rows = [
        ("A-1", "R1", "b", None, Decimal("1.00"), None, True, None, None, None),
        ("A-2", "R1", "a", None, Decimal("2.00"), "", True, None, None, None),
        ("A-3", "R1", "c", None, Decimal("3.00"), "Pizza", True, None, None, None),
        ("A-4", "R1", "d", None, Decimal("4.00"), "Pizza", None, None, None, None),
        ("A-5", "R2", "e", None, Decimal("5.00"), "pizza ", True, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["menu_items"])
    out = {r.restaurant_id: r for r in reports.menu_by_category(df).collect()}
    assert out["R1"].category_list == ["Other", "Pizza"]
    assert [i.item_id for i in out["R1"].categories["Other"]] == ["A-2", "A-1"]
    assert [i.item_id for i in out["R1"].categories["Pizza"]] == ["A-3"]
    assert out["R2"].category_list == ["pizza "]
