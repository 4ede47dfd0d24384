"""Order lifecycle: status changes, admin overrides, cancellations, edits,
completions with driver settlement, driver assignment and deletion.

Requests come from the ``order_actions`` feed; redelivered copies are dropped
first.  A rejected request changes nothing, so the outcome of a request
depends on the earlier *accepted* requests of the same order (or, for
settlement, the same driver).  Those are ordered folds per key
(``functions.fold``); everything around them — lookups, driver side
effects, next table versions — is joins and aggregates.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fold import fold_in_order
from .master_data import settle_first_come
from ..session import materialize
from ..sources.schemas import ORDER_STATUSES
from .common import dedupe_requests

col = F.col

# Legal moves of the order state machine; delivered and cancelled are final.
NEXT_STATUS = {
    "pending": {"confirmed", "cancelled"},
    "confirmed": {"preparing", "cancelled"},
    "preparing": {"ready", "cancelled"},
    "ready": {"out_for_delivery", "cancelled"},
    "out_for_delivery": {"delivered"},
}
ETA_MINUTES = 30           # estimated delivery after leaving the restaurant
COMMISSION = Decimal("0.20")  # driver's share of an order's total


def request_order() -> list:
    """Requests apply in (requested_at, request_id) order."""
    return [col("requested_at").asc(), col("request_id").asc()]


def requests_of(actions: DataFrame, action: str) -> DataFrame:
    """Distinct requests of one action kind."""
    return dedupe_requests(actions.filter(col("action") == F.lit(action)))


def _with_order(requests: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    stored = orders.select("order_id", F.lit(True).alias("_found"), *order_cols)
    return requests.join(stored, "order_id", "left").withColumn("_found", F.coalesce(col("_found"), F.lit(False)))


# ---------------------------------------------------------------- status changes
def is_legal_move(current: Column, target: Column) -> Column:
    """Whether the state machine allows the move; never NULL."""
    moves = [(current == old) & target.isin(*sorted(new)) for old, new in NEXT_STATUS.items()]
    return F.coalesce(reduce(or_, moves), F.lit(False))


def _status_step(state, r):
    cur = state
    target = r["status"]
    if target not in ORDER_STATUSES:
        return cur, {"request_id": r["request_id"], "order_id": r["order_id"], "accepted": False,
                     "reason": "invalid_status", "old_status": cur, "new_status": None,
                     "requested_at": r["requested_at"]}
    if target not in NEXT_STATUS.get(cur, set()):
        return cur, {"request_id": r["request_id"], "order_id": r["order_id"], "accepted": False,
                     "reason": "invalid_transition", "old_status": cur, "new_status": None,
                     "requested_at": r["requested_at"]}
    return target, {"request_id": r["request_id"], "order_id": r["order_id"], "accepted": True,
                    "reason": None, "old_status": cur, "new_status": target, "requested_at": r["requested_at"]}


OUTCOME_SCHEMA = ("request_id long, order_id string, accepted boolean, reason string, old_status string, "
                  "new_status string, requested_at timestamp_ntz")


def apply_status_changes(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per 'status' request under the state machine, in request order
    per order, starting from the stored status."""
    reqs = _with_order(requests_of(actions, "status").select("request_id", "order_id", "status", "requested_at"),
                       orders, col("order_status").alias("_stored"))
    known = reqs.filter(col("_found"))
    folded = fold_in_order(known, ["order_id"], request_order(), lambda r: r["_stored"], _status_step,
                           OUTCOME_SCHEMA)
    unknown = reqs.filter(~col("_found")).select(
        "request_id", "order_id", F.lit(False).alias("accepted"), F.lit("order_not_found").alias("reason"),
        F.lit(None).cast("string").alias("old_status"), F.lit(None).cast("string").alias("new_status"),
        "requested_at")
    return folded.unionByName(unknown)


def orders_after_status_changes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next version of the orders: last accepted status; out_for_delivery sets
    the ETA to +30 minutes, delivered sets delivered_at."""
    acc = outcomes.filter(col("accepted"))
    last = acc.groupBy("order_id").agg(
        F.max_by("new_status", F.struct("requested_at", "request_id")).alias("_status"),
        F.max_by(F.when(col("new_status") == "out_for_delivery", col("requested_at")),
                 F.when(col("new_status") == "out_for_delivery", F.struct("requested_at", "request_id")))
        .alias("_ofd_at"),
        F.max_by(F.when(col("new_status") == "delivered", col("requested_at")),
                 F.when(col("new_status") == "delivered", F.struct("requested_at", "request_id")))
        .alias("_delivered_at"),
        F.max("requested_at").alias("_changed_at"))
    return (orders.join(last, "order_id", "left")
            .withColumn("order_status", F.coalesce(col("_status"), col("order_status")))
            .withColumn("estimated_delivery", F.coalesce(
                col("_ofd_at") + F.expr(f"INTERVAL {ETA_MINUTES} MINUTES"), col("estimated_delivery")))
            .withColumn("delivered_at", F.coalesce(col("_delivered_at"), col("delivered_at")))
            .withColumn("updated_at", F.coalesce(col("_changed_at"), col("updated_at")))
            .drop("_status", "_ofd_at", "_delivered_at", "_changed_at"))


def history_rows(accepted: DataFrame, actor_type: str = "system") -> DataFrame:
    """History rows (without ids) for accepted changes: old → new status.
    ``request_id`` gives changes at the same time their order."""
    return accepted.select(
        "request_id", "order_id", "old_status", "new_status",
        (col("changed_by") if "changed_by" in accepted.columns else F.lit(None)).cast("long").alias("changed_by"),
        F.lit(actor_type).alias("actor_type"),
        (col("driver_id") if "driver_id" in accepted.columns else F.lit(None)).cast("long").alias("driver_id"),
        (col("reason_code") if "reason_code" in accepted.columns else F.lit(None)).cast("string").alias("reason_code"),
        (col("notes") if "notes" in accepted.columns else F.lit(None)).cast("string").alias("public_notes"),
        col("requested_at").alias("changed_at"), col("requested_at").alias("effective_from"),
        F.lit(False).alias("customer_notified"), F.lit("api").alias("source"))


# ---------------------------------------------------------------- admin overrides
def override_status(actions: DataFrame, orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Outcome per 'admin_status' request: any valid status other than the
    current one; out_for_delivery with a known driver assigns that driver."""
    reqs = requests_of(actions, "admin_status").select("request_id", "order_id", "status", "driver_id",
                                                       "requested_at")
    known_drivers = drivers.select("driver_id", F.lit(True).alias("_driver_known"))
    reqs = (reqs.join(known_drivers, "driver_id", "left")
            .withColumn("_driver_known", F.coalesce(col("_driver_known"), F.lit(False))))
    reqs = _with_order(reqs, orders, col("order_status").alias("_stored"))
    # A request leaves its order at its own target or where it was, so the last valid target before it is the status it meets.
    target = F.when(col("status").isin(*ORDER_STATUSES), col("status"))
    before = Window.partitionBy("order_id").orderBy(*request_order()).rowsBetween(Window.unboundedPreceding, -1)
    reqs = reqs.filter(col("_found")).withColumn("old_status", F.coalesce(F.last(target, ignorenulls=True).over(before), "_stored")).unionByName(
        reqs.filter(~col("_found")).withColumn("old_status", F.lit(None).cast("string")))
    reason = (F.when(~col("_found"), F.lit("order_not_found")).when(target.isNull(), F.lit("invalid_status"))
              .when(target == col("old_status"), F.lit("same_status")))
    accepted = col("reason").isNull()
    assigned = accepted & (col("status") == "out_for_delivery") & col("_driver_known")
    return reqs.withColumn("reason", reason).select(
        "request_id", "order_id", accepted.alias("accepted"), "reason", "old_status", F.when(accepted, col("status")).alias("new_status"),
        "requested_at", F.when(assigned, col("driver_id")).alias("assigned_driver_id"))


def drivers_after_dispatch(drivers: DataFrame, assigned: DataFrame, count_delivery: bool) -> DataFrame:
    """Drivers taken by accepted assignments become unavailable; with
    ``count_delivery`` their total_deliveries grows by their assignments."""
    per = assigned.filter(col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("requested_at").alias("_at"))
    out = drivers.join(per, "driver_id", "left")
    out = out.withColumn("is_available", F.when(col("_n").isNotNull(), F.lit(False)).otherwise(col("is_available")))
    if count_delivery:
        out = out.withColumn("total_deliveries", F.when(col("_n").isNotNull(),
                                                        (F.coalesce(col("total_deliveries"), F.lit(0)) + col("_n"))
                                                        .cast("int")).otherwise(col("total_deliveries")))
    return out.withColumn("updated_at", F.coalesce(col("_at"), col("updated_at"))).drop("_n", "_at")


# ---------------------------------------------------------------- cancellations
def cancel_orders(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per 'cancel' request: any status but cancelled is cancelled;
    a refund request marks the payment refunded."""
    reqs = requests_of(actions, "cancel").select("request_id", "order_id", "process_refund", "requested_at",
                                                 "changed_by", "notes")
    reqs = _with_order(reqs, orders, col("order_status").alias("_stored"), col("payment_status").alias("_pay"))
    # Only the first request of an order can cancel it.
    first = reqs.filter(col("_found")).groupBy("order_id").agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    reqs = reqs.join(first, "order_id", "left").withColumn("old_status", F.when(
        col("_found"), F.when(F.struct("requested_at", "request_id") == col("_first"), col("_stored")).otherwise(F.lit("cancelled"))))
    reason = F.when(~col("_found"), F.lit("order_not_found")).when(col("old_status") == "cancelled", F.lit("already_cancelled"))
    accepted = col("reason").isNull()
    payment = F.when(F.coalesce("process_refund", F.lit(False)), F.lit("refunded")).otherwise(col("_pay"))
    return reqs.withColumn("reason", reason).select(
        "request_id", "order_id", "requested_at", "old_status", accepted.alias("accepted"), "reason",
        F.when(accepted, payment).alias("payment_status"))


# ---------------------------------------------------------------- edits
EDIT_FIELDS = ["order_status", "payment_status", "payment_method", "subtotal", "tax", "delivery_fee",
               "discount", "special_instructions"]
_CENT = Decimal("0.01")


def _edit_step(state, r):
    edit = r["edit"] or {}
    if hasattr(edit, "asDict"):
        edit = edit.asDict()
    proposed = dict(state)
    for field in EDIT_FIELDS:
        value = edit.get(field)
        if value is not None:
            proposed[field] = value
    # A missing part counts as 0, the declared default of the amount columns.
    sub, tax, fee, disc = (Decimal(proposed[f]) if proposed[f] is not None else Decimal(0)
                           for f in ("subtotal", "tax", "delivery_fee", "discount"))
    total = sub + tax + fee - disc
    proposed["total_amount"] = total
    bad_status = edit.get("order_status") is not None and edit.get("order_status") not in ORDER_STATUSES
    negative = (proposed["discount"] is not None and Decimal(proposed["discount"]) < 0) or \
               (total is not None and total < 0)
    base = {"request_id": r["request_id"], "order_id": r["order_id"], "requested_at": r["requested_at"]}
    if bad_status or negative:
        return state, {**base, "accepted": False, "reason": "invalid_status" if bad_status else "negative_amount",
                       **{f: state[f] for f in EDIT_FIELDS}, "total_amount": state["total_amount"]}
    proposed["edits_applied"] = state["edits_applied"] + 1
    return proposed, {**base, "accepted": True, "reason": None, **{f: proposed[f] for f in EDIT_FIELDS},
                      "total_amount": total}


def edit_orders(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per 'edit' request on a known order: non-NULL fields overwrite
    the order, total = subtotal + tax + fee - discount; invalid edits change
    nothing.  Rows carry the order's values after each request."""
    reqs = requests_of(actions, "edit").select("request_id", "order_id", "edit", "requested_at")
    stored_cols = [col(f).alias("_s_" + f) for f in EDIT_FIELDS + ["total_amount"]]
    reqs = _with_order(reqs, orders, *stored_cols).filter(col("_found"))

    def init(r):
        s = {f: r["_s_" + f] for f in EDIT_FIELDS + ["total_amount"]}
        s["edits_applied"] = 0
        return s

    money = "decimal(10,2)"
    schema = (f"request_id long, order_id string, requested_at timestamp_ntz, accepted boolean, reason string, "
              f"order_status string, payment_status string, payment_method string, subtotal {money}, "
              f"tax {money}, delivery_fee {money}, discount {money}, special_instructions string, "
              f"total_amount {money}")
    return fold_in_order(reqs, ["order_id"], request_order(), init, _edit_step, schema)


def edited_orders(outcomes: DataFrame) -> DataFrame:
    """Final values per edited order and the number of accepted edits."""
    last = outcomes.groupBy("order_id").agg(
        F.max_by(F.struct(*EDIT_FIELDS, "total_amount"), F.struct("requested_at", "request_id")).alias("_v"),
        F.count_if(col("accepted")).alias("edits_applied"))
    return last.select("order_id", *[col("_v." + f).alias(f) for f in EDIT_FIELDS[:3]],
                       *[col("_v." + f).alias(f) for f in ("subtotal", "tax", "delivery_fee", "discount",
                                                           "total_amount")],
                       col("_v.special_instructions").alias("special_instructions"),
                       col("edits_applied").cast("long"))


# ---------------------------------------------------------------- completions and settlement
def _round_cents(x: Decimal) -> Decimal:
    return x.quantize(_CENT, rounding=ROUND_HALF_UP)


def _minutes(created, requested) -> int | None:
    if created is None or requested is None:
        return None
    seconds = Decimal((requested - created).value) / Decimal(1_000_000_000) if hasattr(
        requested - created, "value") else Decimal(str((requested - created).total_seconds()))
    return int((seconds / Decimal(60)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _settle_step(state, r):
    """Running values of one driver after one more delivery."""
    n, rating = state["n"], r["driver_rating"]
    minutes = _minutes(r["_created_at"], r["requested_at"])
    if rating is not None:
        state["rating"] = _round_cents(((state["rating"] or Decimal(0)) * n + Decimal(int(rating))) / Decimal(n + 1))
    if minutes is not None:
        state["avg"] = minutes if state["avg"] is None else (state["avg"] * n + minutes) // (n + 1)
    state["earnings"] += _round_cents(Decimal(r["_total"] or 0) * COMMISSION)
    state["n"] = n + 1
    return state, {"request_id": r["request_id"], "minutes": minutes, "rating_after": state["rating"], "avg_delivery_time_after": state["avg"],
                   "total_earnings_after": state["earnings"], "total_deliveries_after": state["n"],
                   **{c: r[c] for c in ("order_id", "driver_id", "requested_at")}}


def complete_deliveries(actions: DataFrame, orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Outcome per 'complete' request with the driver's settled values after it.

    An order is delivered by its first request that passes all checks; later
    ones meet a delivered order.  So who is accepted is known per order, and
    the ordered fold per driver sees accepted requests only and holds nothing
    but the running rating, mean minutes and earnings (rounded at each step).
    """
    reqs = requests_of(actions, "complete").select("request_id", "order_id", "driver_rating", "requested_at")
    reqs = _with_order(reqs, orders, col("order_status").alias("_status"), col("driver_id"),
                       col("created_at").alias("_created_at"), col("total_amount").alias("_total"))
    drv = drivers.select("driver_id", F.lit(True).alias("_drv_known"), col("rating").alias("_rating"),
                         col("total_deliveries").alias("_n"), col("total_earnings").alias("_earnings"),
                         col("avg_delivery_time").alias("_avg"))
    reason = (F.when(~col("_found"), F.lit("order_not_found"))
              .when(F.coalesce(col("_status") != "out_for_delivery", F.lit(True)), F.lit("invalid_order_status"))
              .when(col("_drv_known").isNull(), F.lit("no_driver"))
              .when(~F.coalesce(col("driver_rating").between(1, 5), F.lit(True)), F.lit("invalid_rating")))
    reqs = reqs.join(drv, "driver_id", "left").withColumn("reason", reason).withColumn("_ord", F.struct("requested_at", "request_id"))
    first = reqs.filter(col("reason").isNull()).groupBy("order_id").agg(F.min("_ord").alias("_first"))
    late = F.coalesce(col("_ord") > col("_first"), F.lit(False))
    reqs = materialize(reqs.join(first, "order_id", "left")
                       .withColumn("reason", F.when(late, F.lit("invalid_order_status")).otherwise(col("reason"))).drop("_ord", "_first"))

    def init(r):
        return {"n": int(r["_n"] or 0), "rating": None if r["_rating"] is None else Decimal(r["_rating"]),
                "earnings": Decimal(r["_earnings"] if r["_earnings"] is not None else 0),
                "avg": None if r["_avg"] is None else int(r["_avg"])}

    settled = ("minutes int, rating_after decimal(3,2), avg_delivery_time_after int, total_earnings_after decimal(10,2), "
               "total_deliveries_after int")
    keys = "request_id long, order_id string, driver_id long, requested_at timestamp_ntz, "
    accepted = fold_in_order(reqs.filter(col("reason").isNull()), ["driver_id"], request_order(), init, _settle_step, keys + settled)
    outcome = [F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")]
    key_columns = ["request_id", "order_id", "driver_id", "requested_at"]
    rejected = reqs.filter(col("reason").isNotNull()).select(*key_columns, F.lit(False).alias("accepted"), "reason")
    return accepted.select(*key_columns, *outcome, *[c.split(" ")[0] for c in settled.split(", ")]).unionByName(rejected, allowMissingColumns=True)


def drivers_after_completion(drivers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Drivers' settled values after their last accepted completion; they
    become available."""
    acc = outcomes.filter(col("accepted"))
    last = acc.groupBy("driver_id").agg(
        F.max_by(F.struct("rating_after", "avg_delivery_time_after", "total_earnings_after",
                          "total_deliveries_after", "requested_at"),
                 F.struct("requested_at", "request_id")).alias("_v"),
        F.count(F.lit(1)).alias("_n"))
    out = drivers.join(last, "driver_id", "left")
    done = col("_n").isNotNull()
    return (out.withColumn("rating", F.when(done, col("_v.rating_after")).otherwise(col("rating")))
            .withColumn("avg_delivery_time", F.when(done, col("_v.avg_delivery_time_after"))
                        .otherwise(col("avg_delivery_time")))
            .withColumn("total_earnings", F.when(done, col("_v.total_earnings_after")).otherwise(col("total_earnings")))
            .withColumn("total_deliveries", F.when(done, col("_v.total_deliveries_after"))
                        .otherwise(col("total_deliveries")))
            .withColumn("completed_deliveries", F.when(done, (F.coalesce(col("completed_deliveries"), F.lit(0))
                                                              + col("_n")).cast("int"))
                        .otherwise(col("completed_deliveries")))
            .withColumn("is_available", F.when(done, F.lit(True)).otherwise(col("is_available")))
            .withColumn("updated_at", F.when(done, col("_v.requested_at")).otherwise(col("updated_at")))
            .drop("_v", "_n"))


# ---------------------------------------------------------------- named assignments
def assign_drivers(actions: DataFrame, orders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Outcome per 'assign' request naming a driver, in request order.

    A request passes its static checks against the stored tables, then is
    accepted only if no earlier accepted request took its order or its
    driver.  Rounds settle the conflicts on the two keys: each round accepts
    the candidates that come first for both their order and their driver
    among the remaining ones, and drops the later candidates of the keys it
    used; rounds repeat until no candidate is left.
    """
    reqs = (requests_of(actions, "assign").filter(col("driver_id").isNotNull())
            .select("request_id", "order_id", "driver_id", "requested_at"))
    reqs = _with_order(reqs, orders, col("order_status").alias("_status"), col("driver_id").alias("_stored_driver"))
    drv = drivers.select("driver_id", F.lit(True).alias("_drv_found"), col("is_available").alias("_avail"),
                         col("is_on_shift").alias("_shift"))
    reqs = reqs.join(drv, "driver_id", "left")
    static = (F.when(~col("_found"), F.lit("order_not_found"))
              .when(~F.coalesce(col("_status").isin("ready", "confirmed"), F.lit(False)), F.lit("invalid_order_status"))
              .when(col("_stored_driver").isNotNull(), F.lit("order_has_driver"))
              .when(col("_drv_found").isNull(), F.lit("driver_not_found"))
              .when(~F.coalesce(col("_avail"), F.lit(False)), F.lit("driver_unavailable"))
              .when(~F.coalesce(col("_shift"), F.lit(False)), F.lit("driver_off_shift")))
    reqs = materialize(reqs.withColumn("_static", static))
    # Only a request that passes every static check can take its keys.
    passing = reqs.filter(col("_static").isNull()).select("request_id", "order_id", "driver_id", "requested_at")
    accepted = settle_first_come(passing.withColumn("_ord", F.struct("requested_at", "request_id")),
                                 "order_id", "driver_id")
    acc_keys = accepted.select("request_id", F.lit(True).alias("_acc"))
    first_order = accepted.select("order_id", col("requested_at").alias("_o_at"), col("request_id").alias("_o_id"))
    first_driver = accepted.select("driver_id", col("requested_at").alias("_d_at"), col("request_id").alias("_d_id"))
    out = (reqs.join(acc_keys, "request_id", "left").join(first_order, "order_id", "left")
           .join(first_driver, "driver_id", "left"))
    me = F.struct(col("requested_at"), col("request_id"))
    after_order = col("_o_id").isNotNull() & (me > F.struct(col("_o_at"), col("_o_id")))
    after_driver = col("_d_id").isNotNull() & (me > F.struct(col("_d_at"), col("_d_id")))
    st = col("_static")
    reason = (F.when(col("_acc").isNotNull(), F.lit(None).cast("string"))
              .when(st.isin("order_not_found", "invalid_order_status"), st)
              .when(after_order, F.lit("invalid_order_status"))
              .when(st.isin("order_has_driver", "driver_not_found", "driver_unavailable"), st)
              .when(after_driver, F.lit("driver_unavailable"))
              .otherwise(st))
    return out.select("request_id", "order_id", "driver_id", col("_acc").isNotNull().alias("accepted"),
                      reason.alias("reason"), "requested_at", col("_status").alias("old_status"))


# ---------------------------------------------------------------- automatic dispatch
def auto_dispatch(actions: DataFrame, orders: DataFrame, drivers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome per 'assign' request without a driver: the k-th eligible
    request takes the k-th best free driver.

    A taken driver only leaves the pool and no rank changes, so numbering the
    eligible requests (request order) and the pool (rank order) and joining
    on the number is exact: no loop.  A request is eligible when its order
    exists, is ready or confirmed, and no earlier request took it.
    """
    from ..functions.ordering import global_position
    from .listings import driver_pool
    reqs = (requests_of(actions, "assign").filter(col("driver_id").isNull())
            .select("request_id", "order_id", "requested_at"))
    reqs = _with_order(reqs, orders, col("order_status").alias("_status"))
    status_ok = F.coalesce(col("_status").isin("ready", "confirmed"), F.lit(False))
    first_for_order = F.row_number().over(Window.partitionBy("order_id").orderBy(*request_order())) == 1
    reqs = reqs.withColumn("_first", F.when(col("_found") & status_ok, first_for_order).otherwise(F.lit(False)))
    eligible = reqs.filter(col("_first")).select("request_id", "requested_at")
    numbered = global_position(eligible, request_order(), "_k")
    pool = global_position(driver_pool(drivers, accounts, orders),
                           [col("rating").desc_nulls_first(), col("out_for_delivery_orders").asc(),
                            col("driver_id").asc()], "_k")
    matched = numbered.join(pool.select("_k", "driver_id"), "_k", "left").select("request_id", "driver_id")
    out = reqs.join(matched, "request_id", "left")
    # An order whose first eligible request got no driver stays eligible, but
    # the pool is exhausted from then on, so later requests get no driver too.
    got = out.filter(col("driver_id").isNotNull()).select("order_id", col("requested_at").alias("_t"),
                                                          col("request_id").alias("_tid"))
    out = out.join(got, "order_id", "left")
    later = col("_tid").isNotNull() & (F.struct("requested_at", "request_id") > F.struct("_t", "_tid"))
    reason = (F.when(~col("_found"), F.lit("order_not_found"))
              .when(col("driver_id").isNotNull(), F.lit(None).cast("string"))
              .when(~status_ok | later, F.lit("invalid_order_status"))
              .otherwise(F.lit("no_driver_available")))
    return out.select("request_id", "order_id", col("driver_id").isNotNull().alias("accepted"), reason.alias("reason"),
                      "driver_id", "requested_at", col("_status").alias("old_status"))


def orders_after_dispatch(orders: DataFrame, assigned: DataFrame, set_eta: bool) -> DataFrame:
    """Orders taken by accepted assignments go out for delivery with their driver."""
    acc = assigned.filter(col("accepted")).select("order_id", col("driver_id").alias("_drv"),
                                                  col("requested_at").alias("_at"))
    out = orders.join(acc, "order_id", "left")
    hit = col("_drv").isNotNull()
    out = (out.withColumn("order_status", F.when(hit, F.lit("out_for_delivery")).otherwise(col("order_status")))
           .withColumn("driver_id", F.when(hit, col("_drv")).otherwise(col("driver_id"))))
    if set_eta:
        out = out.withColumn("estimated_delivery", F.when(hit, col("_at") + F.expr(f"INTERVAL {ETA_MINUTES} MINUTES"))
                             .otherwise(col("estimated_delivery")))
    return out.withColumn("updated_at", F.when(hit, col("_at")).otherwise(col("updated_at"))).drop("_drv", "_at")


# ---------------------------------------------------------------- deletion
def delete_orders(orders: DataFrame, items: DataFrame, history: DataFrame, order_ids: list[str] | None = None,
                  prefix: str | None = "TEST-") -> dict[str, DataFrame]:
    """Orders named in ``order_ids`` or whose id starts with ``prefix``, with
    their lines and history; returns the kept rows of each table and the
    deleted order ids."""
    cond = F.lit(False)
    if order_ids:
        cond = cond | col("order_id").isin(*order_ids)
    if prefix:
        cond = cond | col("order_id").startswith(prefix)
    doomed = orders.filter(F.coalesce(cond, F.lit(False))).select("order_id")
    return {
        "delivery_orders": orders.join(doomed, "order_id", "left_anti"),
        "order_items": items.join(doomed, "order_id", "left_anti"),
        "order_status_history": history.join(doomed, "order_id", "left_anti"),
        "deleted": doomed,
    }