"""The time-in-status model must not do worse than per-status medians."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateflow.operators import prediction
from plateflow.plans import learning_jobs
from plateflow.sources.tables import Tables


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_error_no_worse_than_status_medians(spark, mid_dir, odd_dir, which):
    d = mid_dir if which == "mid" else odd_dir
    t = Tables(spark, d)
    predicted = prediction.predict_time_in_status(t.order_status_history, t.delivery_orders)
    assert predicted.filter(F.col("predicted_minutes") < 0).count() == 0
    assert predicted.count() == predicted.select("history_id").distinct().count()
    assert prediction.mae(predicted) <= prediction.baseline_mae(t.order_status_history, t.delivery_orders) + 1e-9


def test_job_writes_history_with_predictions(spark, mid_dir, tmp_path):
    out = learning_jobs.predict_time_in_status(spark, mid_dir, output_dir=str(tmp_path / "pred"))
    assert set(out.columns) == {"history_id", "order_id", "new_status", "predicted_minutes"}
    from plateflow.sources import versions
    hist = versions.read_output(spark, versions.latest_version(spark, str(tmp_path / "pred")), "order_status_history")
    assert hist.count() == Tables(spark, mid_dir).order_status_history.count()
    assert hist.filter(F.col("predicted_time_in_status").isNotNull()).count() == out.count()
