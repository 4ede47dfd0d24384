"""Plan checks: filters reach the Parquet scan, only needed columns are
read, and no window without a partition runs over a large table."""

from __future__ import annotations

import contextlib
import io
import re

from plateflow.plans import intake_jobs, jobs


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_clock_filter_reaches_the_scan(spark, mid_dir):
    plan = formatted(jobs.order_metrics(spark, mid_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(created_at,", plan)
    assert "ReadSchema: struct<customer_id:string,order_status:string,total_amount:decimal(10,2)," \
           "created_at:timestamp_ntz>" in plan


def test_period_reports_read_only_the_period(spark, mid_dir):
    plan = formatted(jobs.sales_summary(spark, mid_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(created_at,.*LessThanOrEqual\(created_at,", plan)


def test_aggregates_are_partial_before_the_shuffle(spark, mid_dir):
    plan = formatted(jobs.top_items(spark, mid_dir))
    # A partial HashAggregate sits below the first exchange of the line table.
    ops = re.findall(r"^\(\d+\) (\w+)", plan, flags=re.M)
    first_exchange = ops.index("Exchange")
    assert "HashAggregate" in ops[:first_exchange]


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first element is already a sort key, that is,
    windows with no partition expression."""
    specs = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    return [x for x in specs if re.search(r" (ASC|DESC) NULLS ", x)]


def test_no_unpartitioned_window_over_orders(spark, mid_dir):
    for df in (jobs.restaurant_sales(spark, mid_dir), jobs.customer_orders(spark, mid_dir),
               jobs.status_timeline(spark, mid_dir), jobs.orders_in_period(spark, mid_dir),
               jobs.customer_addresses(spark, mid_dir), jobs.active_orders(spark, mid_dir)):
        plan = formatted(df)
        assert unpartitioned_windows(plan) == [], plan


def test_top_k_window_runs_only_over_k_rows(spark, mid_dir):
    plan = formatted(jobs.top_drivers(spark, mid_dir))
    ops = re.findall(r"^\(\d+\) (\w+)", plan, flags=re.M)
    assert unpartitioned_windows(plan)
    assert ops.index("TakeOrderedAndProject") < ops.index("Window")


def test_payload_is_scanned_once_in_validation(spark, mid_dir):
    plan = formatted(intake_jobs.validate_orders(spark, mid_dir))
    locations = re.findall(r"Location: \w+ \[[^\]]*order_requests[^\]]*\]", plan)
    assert len(locations) == 1
