"""Column functions, periods and helpers on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plateflow.functions import periods, scalars
from plateflow.sources import snapshot


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_duty_status(spark):
    got = one(spark, scalars.duty_status("a", "s"), "a boolean, s boolean",
              [(True, True), (True, False), (True, None), (False, True), (None, True)])
    assert got == ["On Duty", "Off Duty", "Off Duty", "Busy", "Busy"]


def test_rating_stars(spark):
    got = one(spark, scalars.rating_stars("r"), "r decimal(3,2)",
              [(Decimal("4.50"),), (Decimal("3.49"),), (Decimal("0.00"),), (None,), (Decimal("5.00"),)])
    assert [None if g is None else tuple(g) for g in got] == [(4, 1, 0), (3, 0, 2), None, None, (5, 0, 0)]


def test_status_labels_and_rank(spark):
    got = one(spark, scalars.status_labels("s"), "s string", [("out_for_delivery",), ("weird",), ("pending",)])
    assert [tuple(g) for g in got] == [(1, "info", "Out For Delivery"), (5, "secondary", "Weird"),
                                       (5, "warning", "Pending")]


def test_success_rate(spark):
    got = one(spark, scalars.success_rate("c", "t"), "c int, t int", [(2, 3), (1, 0), (1, None), (0, 7)])
    assert got == [Decimal("66.67"), None, None, Decimal("0.00")]


def test_eta_minutes_truncates_and_floors_at_zero(spark):
    now = dt.datetime(2025, 1, 1, 12, 0, 0)
    got = one(spark, scalars.eta_minutes("e", periods.ts_lit(now)), "e timestamp_ntz",
              [(now + dt.timedelta(minutes=5, seconds=59),), (now - dt.timedelta(minutes=3),), (None,)])
    assert got == [5, 0, None]


def test_money_and_ids(spark):
    assert one(spark, scalars.format_money("x"), "x decimal(10,2)", [(Decimal("12.30"),), (Decimal("1234.50"),)]) == \
        ["$12.30", "$1234.50"]
    ids = one(spark, scalars.business_id("CUST", "t", "k", 8, "yyyyMMdd"), "t timestamp_ntz, k string",
              [(dt.datetime(2025, 3, 4, 5, 6, 7), "a")])
    assert ids[0].startswith("CUST-20250304-") and len(ids[0]) == 22


def test_parse_flag(spark):
    rows = [("true",), ("ON",), ("1",), (None,), ("no",), ("TRUE",)]
    assert one(spark, scalars.parse_flag("x", form=True), "x string", rows) == [True, True, True, True, False, True]
    assert one(spark, scalars.parse_flag("x", form=False), "x string", rows) == [True, False, False, False, False, True]


def test_customizations_read_once_or_twice_encoded(spark):
    rows = [('{"spice": "mild"}',), ('"{\\"spice\\": \\"hot\\"}"',), ("",), (None,)]
    got = one(spark, scalars.item_customizations("c"), "c string", rows)
    assert got == ['{"spice": "mild"}', '{"spice": "hot"}', None, None]


def test_periods():
    as_of = "2025-12-17 15:30:00"
    assert periods.period_bounds("today", as_of) == (dt.date(2025, 12, 17),) * 2
    assert periods.period_bounds("week", as_of) == (dt.date(2025, 12, 15), dt.date(2025, 12, 17))
    assert periods.period_bounds("quarter", as_of)[0] == dt.date(2025, 10, 1)
    assert periods.period_bounds("bogus", as_of)[0] == dt.date(2025, 12, 1)
    assert periods.period_bounds("custom", as_of, "2025-01-01", "2025-01-31") == (dt.date(2025, 1, 1),
                                                                                  dt.date(2025, 1, 31))
    assert periods.period_bounds("custom", as_of, "2025-01-01")[0] == dt.date(2025, 12, 1)


def test_period_includes_next_midnight(spark):
    rows = [(dt.datetime(2025, 12, 18, 0, 0, 0),), (dt.datetime(2025, 12, 18, 0, 0, 1),),
            (dt.datetime(2025, 12, 1, 0, 0, 0),), (dt.datetime(2025, 11, 30, 23, 59, 59),)]
    got = one(spark, periods.in_period(F.col("t"), "month", "2025-12-17 15:30:00"), "t timestamp_ntz", rows)
    assert got == [True, False, True, False]


def test_multiset_comparison_sees_a_changed_row(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "k int, v string")
    r = snapshot.compare_multisets(a, b).first()
    assert r.rows_written == 3 and r.round_trip_equal is False
    assert snapshot.compare_multisets(a, a).first().round_trip_equal is True
    left, right = (spark.createDataFrame([row], "a string, b string") for row in ((None, "x"), ("x", None)))
    assert snapshot.compare_multisets(left, right).first().round_trip_equal is False
    assert snapshot.compare_multisets(left.limit(0), right.limit(0)).first() == (0, True)
