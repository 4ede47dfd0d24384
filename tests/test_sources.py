"""Snapshots, typed load and order documents."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from pyspark.sql import functions as F

from plateflow.plans import source_jobs
from plateflow.sources import documents, loader, snapshot
from plateflow.sources.schemas import SCHEMAS

from .intake_model import load
from .test_planning import rows_of
from .test_plans import formatted


def test_snapshot_round_trip_keeps_awkward_text(spark, tmp_path):
    # Values made up for the test: tabs, newlines, backslashes, the NULL
    # marker as text, and non-ASCII letters.
    awkward = ["a\tb", "line1\nline2", "back\\slash", "\\N", "\\t literally", "crlf\r\n", "ünï 🍕", "", None,
               "\\\\t", "trailing\\"]
    rows = [(f"C-{i}", v, "555", v, None, dt.datetime(2025, 1, 1, 0, 0, i)) for i, v in enumerate(awkward)]
    df = spark.createDataFrame(rows, SCHEMAS["customers"])
    out = snapshot.snapshot_tables(spark, {"customers": df}, str(tmp_path / "snap")).collect()
    assert out[0].rows_written == len(awkward) and out[0].round_trip_equal
    back = snapshot.read_snapshot(spark, str(tmp_path / "snap" / "customers"), SCHEMAS["customers"])
    assert sorted(back.collect(), key=lambda r: r.customer_id) == sorted(df.collect(), key=lambda r: r.customer_id)


def test_snapshot_of_every_table(spark, odd_dir, tmp_path):
    out = source_jobs.snapshot_tables(spark, odd_dir, output_dir=str(tmp_path / "snaps")).collect()
    assert len(out) == 9
    for r in out:
        assert r.round_trip_equal, r.table_name
        assert r.rows_written == len(load(odd_dir, r.table_name))


def test_legacy_history_rows_are_lifted(spark):
    t = dt.datetime(2025, 1, 1, 12, 0)
    rows = [{"history_id": 1, "order_id": "O", "new_status": "pending", "changed_at": t},
            {"history_id": 2, "order_id": "O", "new_status": "ready", "changed_at": t, "actor_type": "driver"},
            {"history_id": 3, "order_id": "O", "new_status": None, "changed_at": t}]
    schema = SCHEMAS["order_status_history"]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    lifted = {r.history_id: r for r in loader.lift_legacy_history(df).collect()}
    assert (lifted[1].actor_type, lifted[1].source, lifted[1].customer_notified, lifted[1].effective_from) == \
        ("system", "web", False, t)
    assert (lifted[2].actor_type, lifted[2].source, lifted[2].effective_from) == ("driver", None, None)
    good, bad = loader.split_quarantine(loader.lift_legacy_history(df), "order_status_history")
    assert good.count() == 2
    assert bad.select("history_id", "broken_columns").collect()[0].broken_columns == ["new_status"]


def test_load_counts_add_up(spark, odd_dir, tmp_path):
    out = source_jobs.load_domain_tables(spark, odd_dir, str(tmp_path / "typed")).collect()
    assert len(out) == 12
    for r in out:
        assert r.rows_read == len(load(odd_dir, r.table_name))
        assert r.rows_written + r.rows_quarantined == r.rows_read


def test_documents_carry_lines_and_history(spark, mid_dir, tmp_path):
    docs = source_jobs.export_order_documents(spark, mid_dir, str(tmp_path / "docs"))
    items = load(mid_dir, "order_items")
    hist = load(mid_dir, "order_status_history")
    sample = docs.orderBy(F.col("line_count").desc(), "order_id").limit(5).collect()
    for d in sample:
        doc = json.loads(d.document)
        mine = sorted((i for i in items if i["order_id"] == d.order_id), key=lambda i: i["order_item_id"])
        assert d.line_count == len(mine) == len(doc["items"])
        assert [x["item_id"] for x in doc["items"]] == [i["item_id"] for i in mine]
        assert Decimal(str(sum(Decimal(str(x["line_total"])) for x in doc["items"]))) == d.items_total
        theirs = sorted((h for h in hist if h["order_id"] == d.order_id),
                        key=lambda h: (h["changed_at"], h["history_id"]), reverse=True)
        assert [h["history_id"] for h in doc["history"]] == [h["history_id"] for h in theirs]
        assert d.history_count == len(theirs)
        assert doc["order"]["order_id"] == d.order_id
    assert docs.count() == len(load(mid_dir, "delivery_orders"))


def test_documents_move_each_order_once(spark):
    # Rows made up for the test, with an order id stored twice and one missing.
    noon = dt.datetime(2025, 3, 1, 12)
    money = dict(subtotal=Decimal(1), total_amount=Decimal(1))
    tables = dict(
        orders=[dict(order_id=o, customer_id=c, driver_id=d, **money)
                for o, c, d in (("A", "C1", 1), ("A", "C2", None), (None, "C1", 2), ("B", None, 1))],
        customers=[dict(customer_id=c, name=c, phone_number="1") for c in ("C1", "C2")], restaurants=[],
        drivers=[dict(driver_id=1)], addresses=[], menu_items=[dict(item_id="M", name="Soup", price=Decimal(2))],
        items=[dict(order_item_id=i, order_id=o, item_id=m, quantity=2, unit_price=Decimal(i))
               for i, o, m in ((3, "A", "M"), (1, "A", "X"), (2, None, "M"))],
        history=[dict(history_id=i, order_id=o, new_status="ready", changed_at=noon) for i, o in ((1, "A"), (2, "A"), (3, "Z"))])
    stored = {"orders": "delivery_orders", "items": "order_items", "history": "order_status_history"}
    frames = {name: rows_of(spark, stored.get(name, name), rows) if rows else spark.createDataFrame([], SCHEMAS[name])
              for name, rows in tables.items()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = documents.order_documents(**frames)
        moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", formatted(docs), flags=re.M)
        assert len([columns for columns in moved if re.search(r"\border#", columns)]) == 1
        got = []
        for r in docs.collect():
            d = json.loads(r.document)
            got.append((str(r.order_id), str((d["customer"] or {}).get("name")), (d["driver"] or {}).get("driver_id"), d["restaurant"],
                        [i["name"] for i in d["items"]], r.items_total, [h["history_id"] for h in d["history"]]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(got, key=lambda g: g[:2]) == [
        ("A", "C1", 1, None, ["Unknown", "Soup"], 8, [2, 1]), ("A", "C2", None, None, ["Unknown", "Soup"], 8, [2, 1]),
        ("B", "None", 1, None, [], 0, []), ("None", "C1", None, None, [], 0, [])]


def test_stopped_run_is_never_read(spark, mid_dir, tmp_path):
    from plateflow.sources import versions
    root = str(tmp_path / "typed")
    # A run that stopped half-way: one table written, no completion marker.
    half = f"{root}/v99990101T000000000000-stopped"
    spark.range(5).write.parquet(f"{half}/restaurants")
    assert versions.latest_version(spark, root) is None
    out = {r.table_name: r for r in source_jobs.load_domain_tables(spark, mid_dir, root).collect()}
    folder = versions.latest_version(spark, root)
    assert folder is not None and folder != half
    for name in ("restaurants", "delivery_orders"):
        assert versions.read_output(spark, folder, name).count() == out[name].rows_written
    again = {r.table_name: r for r in source_jobs.load_domain_tables(spark, mid_dir, root).collect()}
    newest = versions.latest_version(spark, root)
    assert newest != folder
    for name in out:
        assert again[name].rows_written == out[name].rows_written
        assert versions.read_output(spark, newest, name).count() == out[name].rows_written


def test_typed_orders_are_clustered_by_time(spark, mid_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from plateflow.sources import versions
    root = str(tmp_path / "typed")
    source_jobs.load_domain_tables(spark, mid_dir, root).collect()
    folder = versions.latest_version(spark, root)
    ranges = []
    for path in sorted(glob.glob(f"{folder}/delivery_orders/*.parquet")):
        meta = pq.ParquetFile(path).metadata
        if meta.num_rows == 0:
            continue
        idx = meta.schema.to_arrow_schema().get_field_index("created_at")
        stats = [meta.row_group(i).column(idx).statistics for i in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    assert len(ranges) > 1
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_snapshot_summary_matches_sql(spark, mid_dir, tmp_path):
    from .oracle import assert_same
    assert_same(source_jobs.snapshot_tables(spark, mid_dir, output_dir=str(tmp_path / "s")), mid_dir,
                snapshot.SNAPSHOT_TABLES_SQL)
