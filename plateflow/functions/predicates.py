"""Named predicates.

The back office uses two meanings of "active order" and four meanings of
"available driver"; each has its own name here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IN_PROGRESS_STATUSES = ["confirmed", "preparing", "ready", "out_for_delivery"]


def open_order(status: Column) -> Column:
    """Neither delivered nor cancelled; a NULL status is not open."""
    return F.coalesce(~status.isin("delivered", "cancelled"), F.lit(False))


def in_progress_order(status: Column) -> Column:
    """Confirmed, preparing, ready or out for delivery (pending excluded)."""
    return F.coalesce(status.isin(*IN_PROGRESS_STATUSES), F.lit(False))


def is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def driver_free_for_work(is_available: Column, is_on_shift: Column, shift_start: Column,
                         account_active: Column) -> Column:
    """Available, account active, and on shift or without a shift start."""
    return (is_true(is_available) & is_true(account_active)
            & (is_true(is_on_shift) | shift_start.isNull()))


def driver_dispatchable(is_available: Column, is_on_shift: Column, account_active: Column) -> Column:
    """Available and on shift with an active account."""
    return is_true(is_available) & is_true(is_on_shift) & is_true(account_active)


def driver_on_duty(is_available: Column, is_on_shift: Column) -> Column:
    """Available and on shift, account not considered."""
    return is_true(is_available) & is_true(is_on_shift)


def one_of(column: str, keys) -> Column:
    """``column`` is the given key or in the given list; always true for None,
    so a job without keys covers the whole table."""
    if keys is None:
        return F.lit(True)
    return F.col(column).isin([keys] if isinstance(keys, (str, int)) else list(keys))
