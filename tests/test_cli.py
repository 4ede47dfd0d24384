"""The command-line runner finds every job and passes parameters through."""

from __future__ import annotations

from plateflow.__main__ import _value, available_jobs, describe


def test_every_job_is_listed_with_a_description():
    jobs = available_jobs()
    assert {"restaurant_sales", "validate_orders", "apply_status_changes", "snapshot_tables",
            "stream_order_status", "sales_report", "predict_time_in_status"} <= set(jobs)
    assert all(describe(name, fn) for name, fn in jobs.items())


def test_parameter_values_are_typed():
    assert _value("3") == 3 and _value("0.5") == 0.5 and _value("none") is None
    assert _value("true") is True and _value("2025-12-17 15:30:00") == "2025-12-17 15:30:00"
