"""Keys holding a third of the rows give the same answers as everywhere else."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from plateflow.functions.fold import fold_in_order
from plateflow.operators import reports
from plateflow.sources.schemas import SCHEMAS
from pyspark.sql import functions as F


def made_up_orders(spark, n=9000, seed=5):
    """Orders made up for the test: a third on restaurant R0, customer C0 and driver 0."""
    rnd = random.Random(seed)
    names = SCHEMAS["delivery_orders"].fieldNames()
    t0 = dt.datetime(2025, 1, 1)
    rows, plain = [], []
    for i in range(n):
        hot = i % 3 == 0
        r = dict.fromkeys(names)
        r.update(order_id=f"O{i:05d}", restaurant_id="R0" if hot else f"R{rnd.randint(1, 40)}",
                 customer_id="C0" if hot else f"C{rnd.randint(1, 900)}", driver_id=0 if hot else rnd.randint(1, 60),
                 order_status=rnd.choice(["delivered", "cancelled", "pending"]),
                 total_amount=Decimal(rnd.randint(100, 9999)) / 100, subtotal=Decimal(1),
                 created_at=t0 + dt.timedelta(minutes=rnd.randint(0, 500000)))
        rows.append(tuple(r[c] for c in names))
        plain.append(r)
    return spark.createDataFrame(rows, SCHEMAS["delivery_orders"]), plain


def test_hot_restaurant_sales(spark):
    orders, plain = made_up_orders(spark)
    rest_rows = [tuple([f"R{i}", f"name {i}"] + [None] * 20) for i in range(41)]
    rests = spark.createDataFrame(rest_rows, SCHEMAS["restaurants"])
    got = {r.restaurant_id: r for r in reports.restaurant_sales(rests, orders).collect()}
    for rid in [f"R{i}" for i in range(41)]:
        mine = [o for o in plain if o["restaurant_id"] == rid and o["order_status"] != "cancelled"]
        g = got[rid]
        assert g.total_orders == len(mine)
        assert g.total_revenue == sum(o["total_amount"] for o in mine)
        assert g.unique_customers == len({o["customer_id"] for o in mine})
    ranked = sorted(got.values(), key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, 42))
    assert ranked[0].restaurant_id == "R0"


def test_hot_key_fold_streams_in_order(spark):
    orders, plain = made_up_orders(spark)

    def step(state, r):
        state = state + 1
        return state, {"order_id": r["order_id"], "driver_id": r["driver_id"], "seq": state}

    folded = fold_in_order(orders.select("order_id", "driver_id", "created_at"), ["driver_id"],
                           [F.col("created_at").asc(), F.col("order_id").asc()], lambda r: 0, step,
                           "order_id string, driver_id long, seq long", num_partitions=4)
    got = {r.order_id: r.seq for r in folded.collect()}
    want = {}
    for d in {o["driver_id"] for o in plain}:
        mine = sorted((o for o in plain if o["driver_id"] == d), key=lambda o: (o["created_at"], o["order_id"]))
        want.update({o["order_id"]: k + 1 for k, o in enumerate(mine)})
    assert got == want
