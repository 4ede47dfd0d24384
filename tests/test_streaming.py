"""Each stream equals its batch twin after several micro-batches and a
restart from its checkpoint, with redelivered and late rows in the feed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plateflow.operators import intake, lifecycle, reports
from plateflow.plans import stream_jobs
from plateflow.sources.tables import Tables, table_path
from plateflow.streaming import jobs as streams

from .test_planning import rows_of


def split_feed(tables_dir: str, table: str, order_col: str, folder: str, parts: int = 4, repeat: int = 7) -> list[str]:
    """Write the table as ``parts`` files in arrival order; every ``repeat``-th
    row of the first file is delivered again in the last file."""
    data = pq.read_table(table_path(tables_dir, table)).sort_by(order_col)
    n = data.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        chunk = data.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            first = data.slice(0, bounds[1])
            chunk = pa.concat_tables([chunk, first.take(list(range(0, first.num_rows, repeat)))])
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def stage(files: list[str], source: str, upto: int) -> None:
    """Make the first ``upto`` files visible to the stream."""
    os.makedirs(source, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(source, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def run_twice(tmp_path, tables_dir, table, order_col, start):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = split_feed(tables_dir, table, order_col, str(staged))
    source = str(tmp_path / "source")
    out = str(tmp_path / "out")
    stage(files, source, 2)
    start(source, out)          # first run: two files, then the job stops
    stage(files, source, len(files))
    start(source, out)          # restart from the checkpoint with the rest
    return out


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_revenue_stream_equals_batch(spark, mid_dir, tmp_path):
    out = run_twice(tmp_path, mid_dir, "delivery_orders", "updated_at",
                    lambda s, o: streams.stream_daily_revenue(spark, s, o, max_files_per_trigger=1))
    orders = Tables(spark, mid_dir).delivery_orders
    cols = ["order_date", "order_count", "daily_revenue"]
    # Redelivered order rows are stored rows delivered twice; the batch twin
    # counts the same stream of rows.
    staged = spark.read.parquet(str(tmp_path / "source"))
    assert rows(streams.daily_revenue_view(spark, out), cols) == rows(reports.daily_revenue(staged, None, None), cols)
    assert orders.count() > 0


def test_order_status_stream_equals_batch(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)

    def start(source, out):
        orders = t.delivery_orders
        if os.path.exists(out):  # by the restart the stored orders have taken over the first run's statuses
            seen = streams.order_status_view(spark, out).select("order_id", F.col("status").alias("_seen"))
            orders = orders.join(seen, "order_id", "left").withColumn("order_status", F.coalesce("_seen", "order_status"))
        streams.stream_order_status(spark, source, orders, out, max_files_per_trigger=1)

    out = run_twice(tmp_path, mid_dir, "order_actions", "received_at", start)
    outcomes = lifecycle.apply_status_changes(t.order_actions, t.delivery_orders).filter(
        F.col("reason").isNull() | (F.col("reason") != "order_not_found"))
    stored = t.delivery_orders.select("order_id", F.col("order_status").alias("_stored"))
    want = (outcomes.groupBy("order_id").agg(
        F.count_if("accepted").alias("accepted_changes"), F.count_if(~F.col("accepted")).alias("rejected_changes"),
        F.max(F.when(F.col("accepted"), F.col("requested_at"))).alias("last_change_at"),
        F.max_by(F.col("new_status"), F.when(F.col("accepted"), F.struct("requested_at", "request_id")))
        .alias("_last"))
        .join(stored, "order_id").select("order_id", F.coalesce("_last", "_stored").alias("status"),
                                         "accepted_changes", "rejected_changes", "last_change_at"))
    cols = ["order_id", "status", "accepted_changes", "rejected_changes", "last_change_at"]
    assert rows(streams.order_status_view(spark, out), cols) == rows(want, cols)


def test_intake_stream_equals_batch(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    tables = {n: t[n] for n in ("customers", "restaurants", "addresses", "menu_items", "delivery_orders",
                                "order_items", "order_status_history")}
    out = run_twice(tmp_path, mid_dir, "order_requests", "received_at",
                    lambda s, o: streams.stream_order_intake(spark, s, tables, o, max_files_per_trigger=1))
    got = streams.order_intake_view(spark, out)
    parsed = intake.parsed_requests(t.order_requests)
    assessed = intake.assess_orders(parsed, t.customers, t.restaurants, t.addresses, t.menu_items)
    want = intake.place_orders(assessed, parsed, t.menu_items, t.delivery_orders)["result"]
    cols = ["request_id", "outcome", "reason", "order_id", "subtotal", "tax", "delivery_fee", "discount",
            "total_amount"]
    assert got.count() == got.select("request_id").distinct().count()
    assert rows(got, cols) == rows(want, cols)
    from plateflow.streaming.sinks import read_batches
    lines = read_batches(spark, f"{out}/order_items")
    hist = read_batches(spark, f"{out}/order_status_history")
    assert lines.select("order_item_id").distinct().count() == lines.count()
    assert hist.select("history_id").distinct().count() == hist.count()
    stored_max = t.order_items.agg(F.max("order_item_id")).first()[0]
    assert lines.agg(F.min("order_item_id")).first()[0] > stored_max
    # A batch that stopped before its count file was written does not show.
    got.limit(5).write.parquet(f"{out}/result/batch_id=99")
    assert streams.order_intake_view(spark, out).count() == want.count()


NOON = dt.datetime(2025, 3, 1, 12)


def store_in_parts(spark, folder, **tables):
    """Store rows made up for a test, each table as a folder of two part files."""
    for table, made_up in tables.items():
        rows_of(spark, table, made_up).repartition(2).write.parquet(table_path(str(folder), table))
    return str(folder)


def test_intake_reads_a_feed_of_part_files(spark, tmp_path):
    order = '{"customer_id": "C1", "restaurant_id": "%s", "delivery_type": "pickup", "items": [{"item_id": "M1", "quantity": 2}]}'
    folder = store_in_parts(
        spark, tmp_path / "tables", addresses=[], delivery_orders=[], order_items=[], order_status_history=[],
        customers=[dict(customer_id="C1", name="Ann", phone_number="1")],
        restaurants=[dict(restaurant_id="R1", name="Inn", address="Here", is_active=True, is_open=True)],
        menu_items=[dict(item_id="M1", restaurant_id="R1", name="Soup", price=Decimal(5), is_available=True)],
        order_requests=[dict(request_id=i, requested_at=NOON, received_at=NOON, payload=order % r)
                        for i, r in ((1, "R1"), (2, "R2"), (3, "R1"), (1, "R1"))])
    got = stream_jobs.place_orders_stream(spark, folder, str(tmp_path / "out"))
    assert rows(got, ["request_id", "outcome", "subtotal"]) == [
        (1, "accepted", Decimal(10)), (2, "rejected", None), (3, "accepted", Decimal(10))]


def test_daily_revenue_reads_part_files(spark, tmp_path):
    folder = store_in_parts(spark, tmp_path / "tables", delivery_orders=[
        dict(order_id=f"O{i}", subtotal=Decimal(1), total_amount=Decimal(i), created_at=NOON + dt.timedelta(days=i % 2))
        for i in range(1, 6)])
    got = stream_jobs.stream_daily_revenue(spark, folder, str(tmp_path / "out"))
    assert rows(got, ["order_date", "order_count", "daily_revenue"]) == [
        (dt.date(2025, 3, 1), 2, Decimal(6)), (dt.date(2025, 3, 2), 3, Decimal(9))]


def test_driver_locations_read_part_files(spark, tmp_path):
    minute = lambda i: NOON + dt.timedelta(minutes=i)
    folder = store_in_parts(spark, tmp_path / "tables", drivers=[dict(driver_id=1), dict(driver_id=2)], driver_pings=[
        dict(driver_id=d, location=f"at {i}", pinged_at=minute(i), received_at=minute(9))
        for d, i in ((1, 3), (1, 5), (2, 1), (1, 4), (3, 8))])
    got = stream_jobs.stream_driver_locations(spark, folder, str(tmp_path / "out"))
    assert rows(got, ["driver_id", "location", "pinged_at", "pings"]) == [(1, "at 5", minute(5), 3), (2, "at 1", minute(1), 1)]


def test_order_status_reads_part_files(spark, tmp_path):
    minute = lambda i: NOON + dt.timedelta(minutes=i)
    folder = store_in_parts(
        spark, tmp_path / "tables",
        delivery_orders=[dict(order_id=o, order_status="pending", subtotal=Decimal(1), total_amount=Decimal(1)) for o in "AB"],
        order_actions=[dict(request_id=i, order_id=o, action="status", status=s, requested_at=minute(i), received_at=minute(9))
                       for i, o, s in ((2, "A", "preparing"), (1, "A", "confirmed"), (3, "B", "delivered"), (4, "C", "confirmed"))])
    got = stream_jobs.stream_order_status(spark, folder, str(tmp_path / "out"))
    assert rows(got, ["order_id", "status", "accepted_changes", "rejected_changes", "last_change_at"]) == [
        ("A", "preparing", 2, 0, minute(2)), ("B", "pending", 0, 1, None)]


def test_order_status_keeps_the_state_machine_in_spark(spark):
    minute = lambda i: NOON + dt.timedelta(minutes=i)
    orders = rows_of(spark, "delivery_orders", [
        dict(order_id=o, order_status=s, subtotal=Decimal(1), total_amount=Decimal(1))
        for o, s in (("A", "pending"), ("B", "ready"), ("C", None), ("D", "delivered"))])
    feed = [(5, "A", "ready", 3), (4, "A", "confirmed", 3), (6, "A", "preparing", 4), (6, "A", "preparing", 4), (7, "A", None, 5),
            (8, "B", "cancelled", 1), (9, "B", "Cancelled ", 0), (1, "C", "confirmed", 1), (2, "D", "delivered", 1)]
    actions = rows_of(spark, "order_actions", [
        dict(request_id=i, order_id=o, action="status", status=s, requested_at=minute(m), received_at=minute(9)) for i, o, s, m in feed])
    got = streams.current_statuses(actions, orders)
    assert rows(got, ["order_id", "status", "accepted_changes", "rejected_changes", "last_change_at"]) == [
        ("A", "preparing", 2, 2, minute(4)), ("B", "cancelled", 1, 1, minute(1)), ("C", None, 0, 1, None), ("D", "delivered", 0, 1, None)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan  # a Python call for each order takes milliseconds
