"""Model jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prediction
from ..session import materialize, new_run_dir
from ..sources import versions
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables

col = F.col

CUTOFF = "2025-11-01 00:00:00"


def predict_time_in_status(spark: SparkSession, tables_dir: str, cutoff=CUTOFF,
                           output_dir: str | None = None) -> DataFrame:
    """Fill predicted_time_in_status for the history rows of orders placed
    from the cut-off on, and write the next version of the history."""
    t = Tables(spark, tables_dir)
    predicted = prediction.predict_time_in_status(t.order_status_history, t.delivery_orders, cutoff)
    predicted = materialize(predicted)
    history = (t.order_status_history.join(predicted.select("history_id", col("predicted_minutes").alias("_p")),
                                           "history_id", "left")
               .withColumn("predicted_time_in_status",
                           F.coalesce(F.round("_p").cast("int"), col("predicted_time_in_status")))
               .select(*SCHEMAS["order_status_history"].fieldNames()))
    folder = versions.write_version(spark, output_dir or new_run_dir(spark, "predict_time_in_status"), {
        "result": predicted.select("history_id", "order_id", "new_status", "predicted_minutes"),
        "order_status_history": history})
    return versions.read_output(spark, folder, "result")
