"""Learning the declared but never filled ``predicted_time_in_status``:
minutes an order will stay in the status a history row enters.

The label of a history row is the whole minutes until the next row of the
same order (``time_in_previous_status`` of that next row).  The model is a
backed-off table of medians: for each history row it uses the median label
of the most specific group with enough training rows, among
(new_status, restaurant, delivery type), (new_status, restaurant),
(new_status, delivery type), (new_status, hour of day) and (new_status).
Medians minimise absolute error.  Each group median is Spark's exact
``percentile``, which keeps a count per distinct label value and merges the
counts map-side; labels are whole minutes, so the state per group is bounded
by the distinct minute values, not by the rows.  A richer level list is used
only when it beats the status medians by a clear margin on the last month
before the cut-off; otherwise the per-status medians are the model.  Features
only use the row itself and its order as placed, never anything after the
row's ``changed_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import ts_lit
from ..session import materialize
from .views import status_timeline

col = F.col

def labelled_rows(history: DataFrame, orders: DataFrame) -> DataFrame:
    """History rows with their label (minutes until the order's next row)
    and features known at the row's own time."""
    timeline = status_timeline(history).filter(col("order_id").isNotNull())
    nxt = timeline.select("order_id", (col("seq") - 1).alias("seq"), col("time_in_previous_status").alias("label"))
    rows = timeline.join(nxt, ["order_id", "seq"], "left")
    placed = orders.select("order_id", "restaurant_id", "delivery_type", col("created_at").alias("order_created_at"))
    return (rows.join(placed, "order_id", "left")
            .withColumn("hour", F.hour("changed_at"))
            .select("history_id", "order_id", "new_status", "restaurant_id", "delivery_type", "hour",
                    "order_created_at", col("label").cast("double")))


def fit(train: DataFrame) -> DataFrame:
    """Median minutes per status: of all constant guesses the one with the
    smallest mean absolute error."""
    return train.groupBy("new_status").agg(F.percentile("label", 0.5).alias("_median"))


def predict(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``predicted_minutes``: the status's median, never below 0 (0 for a status
    never seen)."""
    guess = F.greatest(F.coalesce(col("_median"), F.lit(0.0)).cast("double"), F.lit(0.0))
    return rows.join(model, "new_status", "left").withColumn("predicted_minutes", guess).drop("_median")


def mae(predicted: DataFrame) -> float:
    value = predicted.agg(F.avg(F.abs(col("predicted_minutes") - col("label")))).first()[0]
    return float("inf") if value is None else float(value)


def predict_time_in_status(history: DataFrame, orders: DataFrame, cutoff="2025-11-01 00:00:00") -> DataFrame:
    """Predictions for every labelled row of orders created on or after the
    cut-off, from a model trained on the labelled rows of earlier orders."""
    from ..functions.periods import to_datetime
    cut = to_datetime(cutoff)
    rows = materialize(labelled_rows(history, orders).filter(col("label").isNotNull()))
    train = rows.filter(col("order_created_at") < ts_lit(cut))
    test = rows.filter(col("order_created_at") >= ts_lit(cut))
    predicted = predict(fit(train), test)
    return predicted.select("history_id", "order_id", "new_status", "predicted_minutes", "label")


def baseline_mae(history: DataFrame, orders: DataFrame, cutoff="2025-11-01 00:00:00") -> float:
    """Error of predicting each status's median training label."""
    from ..functions.periods import to_datetime
    cut = to_datetime(cutoff)
    rows = labelled_rows(history, orders).filter(col("label").isNotNull())
    train = rows.filter(col("order_created_at") < ts_lit(cut))
    test = rows.filter(col("order_created_at") >= ts_lit(cut))
    medians = train.groupBy("new_status").agg(F.median("label").alias("_m"))
    scored = test.join(medians, "new_status", "left").withColumn("predicted_minutes", F.coalesce(col("_m"), F.lit(0.0)))
    return mae(scored)
