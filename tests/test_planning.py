"""Deliveries, coverage, suggestions, forecasts, books, pay and workload."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from plateflow.operators import books, demand, places, workload
from plateflow.plans import planning_jobs
from plateflow.sources import versions
from plateflow.sources.schemas import SCHEMAS
from plateflow.sources.tables import Tables

from .oracle import assert_same

CASES = [
    ("proof_of_delivery", places.PROOF_OF_DELIVERY_SQL),
    ("delivery_coverage", places.DELIVERY_COVERAGE_SQL),
    ("suggest_menu_items", demand.SUGGEST_MENU_ITEMS_SQL),
    ("reconcile_orders", books.RECONCILE_ORDERS_SQL),
    ("driver_pay_statements", books.DRIVER_PAY_STATEMENTS_SQL),
    ("driver_work_log", workload.DRIVER_WORK_LOG_SQL),
    ("kitchen_load", workload.KITCHEN_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_results_match_sql(spark, mid_dir, odd_dir, name, sql):
    for folder in (mid_dir, odd_dir):
        assert_same(getattr(planning_jobs, name)(spark, folder), folder, sql)


def rows_of(spark, table, rows):
    """Rows made up for a test; columns that are not given are NULL."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[table])


def km(a, b):
    (la, ga), (lb, gb) = ((radians(x), radians(y)) for x, y in (a, b))
    return 2 * 6371 * asin(sqrt(min(1, sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((gb - ga) / 2) ** 2)))


def test_coverage_at_poles_and_date_line(spark):
    rnd = random.Random(4)

    def position():
        lat, lng = rnd.choice([(89.9, rnd.uniform(-179, 179)), (-89.9, 5.0), (rnd.uniform(-3, 3), rnd.choice([179.9, -179.9])),
                               (40.0, -74.0), (rnd.uniform(-89, 89), rnd.uniform(-179, 179))])
        return tuple(round(c + rnd.uniform(-0.09, 0.009), 6) for c in (lat, lng))
    reach = lambda: rnd.choice([0, 1, 5, 30, 400, 9000, 2 ** 31 - 1, None])
    rests = [(f"R{i:03d}", position(), reach()) for i in range(120)] + [("R900", (40.0, -74.0), 0)]
    spots = [(i, position()) for i in range(200)] + [(900, (40.0, -74.0)), (901, (None, 1.0)), (902, (0, 5))]
    decimal = lambda v: None if v is None else Decimal(str(v))
    got = places.delivery_coverage(
        rows_of(spark, "addresses", [dict(address_id=i, latitude=decimal(p[0]), longitude=decimal(p[1])) for i, p in spots]),
        rows_of(spark, "restaurants", [dict(restaurant_id=r, latitude=decimal(p[0]), longitude=decimal(p[1]), delivery_radius=d, is_active=True)
                                       for r, p, d in rests])).collect()
    for row in got:
        spot = dict(spots)[row.address_id]
        if row.address_id in (901, 902):
            assert tuple(row)[1:] == (None, None, None)
            continue
        near = sorted((km(p, spot), r) for r, p, d in rests if d is not None and km(p, spot) <= d)
        assert row.restaurants_in_reach == len(near)
        assert (row.nearest_restaurant_id, round(row.nearest_km, 6)) == (near[0][1], round(near[0][0], 6))


def test_one_driver_with_most_pings_and_very_long_trips(spark):
    start = dt.datetime(2025, 3, 1)
    pings = [dict(driver_id=1, location=f"10.{i % 90:02d}, -20.5", pinged_at=start + dt.timedelta(minutes=i), received_at=start) for i in range(3000)]
    orders = [dict(order_id=f"O{i}", order_status="delivered", delivery_type="delivery", driver_id=1, address_id=1,
                   delivered_at=start + dt.timedelta(minutes=40 * i)) for i in range(1, 60)]
    left = [dict(order_id=o["order_id"], new_status="out_for_delivery",
                 changed_at=start if i % 5 == 0 else o["delivered_at"] - dt.timedelta(minutes=25)) for i, o in enumerate(orders)]
    left[3]["changed_at"] = orders[3]["delivered_at"] + dt.timedelta(hours=2)  # left after it arrived
    got = {r.order_id: r for r in places.proof_of_delivery(
        rows_of(spark, "delivery_orders", orders), rows_of(spark, "order_status_history", left), rows_of(spark, "driver_pings", pings + pings[:500]),
        rows_of(spark, "addresses", [dict(address_id=1, latitude=Decimal("10.5"), longitude=Decimal("-20.5"))])).collect()}
    for order, row in zip(orders, left):
        during = [p for p in pings if row["changed_at"] <= p["pinged_at"] <= order["delivered_at"]]
        assert got[order["order_id"]].pings == len(during)
        if during:
            want = min(km((float(p["location"].split(",")[0]), -20.5), (10.5, -20.5)) for p in during)
            assert abs(got[order["order_id"]].closest_km - want) < 1e-6


def test_a_hot_item_makes_few_pairs(spark):
    menu = rows_of(spark, "menu_items", [dict(item_id=f"I{i}", restaurant_id="R", is_available=i != 4) for i in range(6)])
    lines = [dict(order_id=f"O{n}", item_id=item) for n in range(3000) for item in {"I0", f"I{n % 6}", f"I{n % 2}"}]
    got = [tuple(r) for r in demand.suggest_menu_items(rows_of(spark, "order_items", lines), menu).orderBy("item_id", "position").collect()]
    # Items 2 and 4 come with 0 only, 3 and 5 with 0 and 1.
    assert got[:3] == [("I0", 1, "I1", 1500, 0.5), ("I0", 2, "I2", 500, 500 / 3000), ("I0", 3, "I3", 500, 500 / 3000)]
    assert [r for r in got if r[0] == "I4"] == [("I4", 1, "I0", 500, 1.0)]


def error_of(forecast, orders, restaurants):
    actual = (orders.filter("created_at >= '2025-12-01' and created_at < '2026-01-01'")
              .groupBy("restaurant_id", F.to_date("created_at").alias("day")).count())
    plain = (orders.filter("created_at >= '2025-11-03' and created_at < '2025-12-01'").groupBy("restaurant_id").agg((F.count("*") / 28).alias("plain")))
    both = (forecast.join(actual, ["restaurant_id", "day"], "left").join(plain, "restaurant_id", "left").fillna(0, ["count", "plain"]))
    return both.agg(F.avg(F.pow(F.col("predicted_orders") - F.col("count"), 2)), F.avg(F.pow(F.col("plain") - F.col("count"), 2)),
                    F.count("*"), F.min("predicted_orders")).first()


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_forecast_is_as_good_as_recent_means_and_ignores_later_orders(spark, mid_dir, odd_dir, which):
    folder = mid_dir if which == "mid" else odd_dir
    t = Tables(spark, folder)
    forecast = planning_jobs.forecast_restaurant_orders(spark, folder)
    error, plain, rows, least = error_of(forecast, t.delivery_orders, t.restaurants)
    assert error <= 1.05 * plain + 0.01 and least >= 0
    assert rows == 31 * t.restaurants.count()
    earlier = t.delivery_orders.filter("created_at < '2025-12-01'")
    same = demand.forecast_restaurant_orders(earlier, t.restaurants, "2025-12-01", "2025-12-31")
    joined = forecast.join(same.withColumnRenamed("predicted_orders", "p"), ["restaurant_id", "day"])
    assert joined.filter("abs(predicted_orders - p) > 1e-9").count() == 0


def test_drivers_with_other_stored_earnings_are_listed(spark, mid_dir, tmp_path):
    result = planning_jobs.driver_pay_statements(spark, mid_dir, output_dir=str(tmp_path / "pay"))
    listed = {r.driver_id for r in versions.read_output(spark, versions.latest_version(spark, str(tmp_path / "pay")), "differing_earnings").collect()}
    pay = {r.driver_id: r.pay for r in result.groupBy("driver_id").agg(F.sum("pay").alias("pay")).collect()}
    assert listed == {d.driver_id for d in Tables(spark, mid_dir).drivers.collect() if (d.total_earnings or 0) != pay.get(d.driver_id, 0)}


def test_trips_cross_midnight_and_end_after_the_gap(spark):
    at = lambda day, hour, minute, second=0: dt.datetime(2025, 3, day, hour, minute, second)
    times = [at(1, 23, 10), at(1, 23, 40), at(2, 0, 10), at(2, 0, 40, 1), at(4, 0, 0), at(4, 0, 0)]
    spots = ["10.0, 20.0", "10.1,20.0", "10.2,20.0", "10.3,20.0", "1.0,1.0", "2.0,2.0"]
    pings = [dict(driver_id=1, pinged_at=t, received_at=t + dt.timedelta(minutes=i), location=s) for i, (t, s) in enumerate(zip(times, spots))]
    pings += [pings[0], dict(pings[1], driver_id=9), dict(pings[1], pinged_at=at(1, 5, 0), location="0,0")]
    got = workload.driver_work_log(rows_of(spark, "driver_pings", pings), rows_of(spark, "drivers", [dict(driver_id=1)])).orderBy("started_at").collect()
    assert [tuple(r)[1:4] for r in got] == [(times[0], times[2], 3), (times[3], times[3], 1), (times[4], times[4], 1)]
    assert abs(got[0].km - km((10.0, 20.0), (10.2, 20.0))) < 1e-6 and got[1].km == got[2].km == 0


def test_kitchen_peak_carries_over_midnight(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    # Two orders overlap on the first evening and stay past midnight; C enters as A leaves; D never leaves; E stays no time.
    stays = {"A": (at(1, 20), at(2, 1)), "B": (at(1, 22), at(2, 0)), "C": (at(2, 1), at(2, 3)), "D": (at(1, 1), None), "E": (at(2, 2), at(2, 2))}
    history = []
    for order, (start, end) in stays.items():
        history.append(dict(order_id=order, history_id=len(history), new_status="preparing", changed_at=start))
        if end:
            history.append(dict(order_id=order, history_id=len(history), new_status="ready", changed_at=end))
    got = workload.kitchen_load(rows_of(spark, "order_status_history", history),
                                rows_of(spark, "delivery_orders", [dict(order_id=o, restaurant_id="R") for o in stays])).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("R", dt.date(2025, 3, 1), 2, at(1, 22)), ("R", dt.date(2025, 3, 2), 1, at(2, 0))]
