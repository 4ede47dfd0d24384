"""Master-data upkeep: idempotent request logs, registrations, menu saves,
availability toggles, conditional updates and guarded or cascading deletes.

Each operator takes the current tables and a frame of requests and returns
the next version of what it changes plus one outcome row per request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import in_progress_order
from ..functions.scalars import zero_padded
from ..session import materialize
from .ids import assign_ids

col = F.col

WS_TRIM = r"(?U)^\s+|\s+$"  # leading and trailing white space, Unicode-aware


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, WS_TRIM, "")


# ---------------------------------------------------------------- insert-ignore and upsert
def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row of each key in ``order``.  A ``min_by`` aggregate is
    combined map-side, so a key with many copies costs one partial row per
    partition instead of a sorted window over all its copies."""
    others = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return best.select(key, *[col("_row." + c).alias(c) for c in others])


def insert_ignore(target: DataFrame, rows: DataFrame, key: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """ON CONFLICT DO NOTHING: the first row per key wins, and keys already in
    ``target`` are ignored.  Returns (inserted rows, next target)."""
    new = first_per_key(rows, key, order).join(target.select(key), key, "left_anti")
    return new, target.unionByName(new.select(*target.columns))


def upsert(target: DataFrame, rows: DataFrame, key: str, update_cols: list[str], as_of=None) -> DataFrame:
    """ON CONFLICT DO UPDATE: matched rows take the listed columns from
    ``rows`` (NULL overwrites too) and a new ``updated_at``; new keys are
    added with the columns they carry."""
    incoming = rows.select(key, *[col(c).alias("_new_" + c) for c in update_cols]).withColumn("_hit", F.lit(True))
    joined = target.join(incoming, key, "full_outer")
    out = []
    for f in target.schema.fields:
        if f.name in update_cols:
            out.append(F.when(col("_hit"), col("_new_" + f.name)).otherwise(col(f.name)).cast(f.dataType).alias(f.name))
        elif f.name == "updated_at" and as_of is not None:
            from ..functions.periods import ts_lit
            out.append(F.when(col("_hit"), ts_lit(as_of)).otherwise(col(f.name)).alias(f.name))
        else:
            out.append(col(f.name))
    return joined.select(*out)


def update_where(table: DataFrame, predicate: Column, assignments: dict[str, Column], as_of=None,
                 lookup: DataFrame | None = None, on: str | list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Conditional update: rows matching ``predicate`` take ``assignments``
    (which may read columns of ``lookup``, left-joined on ``on``) and a new
    ``updated_at``.  Returns (next table, matched keys)."""
    base = table if lookup is None else table.join(lookup, on, "left")
    hit = F.coalesce(predicate, F.lit(False))
    base = base.withColumn("_hit", hit)
    out = []
    for f in table.schema.fields:
        if f.name in assignments:
            out.append(F.when(col("_hit"), assignments[f.name]).otherwise(col(f.name)).cast(f.dataType).alias(f.name))
        elif f.name == "updated_at" and as_of is not None:
            from ..functions.periods import ts_lit
            out.append(F.when(col("_hit"), ts_lit(as_of)).otherwise(col(f.name)).alias(f.name))
        else:
            out.append(col(f.name))
    return base.select(*out), base.filter(col("_hit")).select(table.columns[0])


# ---------------------------------------------------------------- first-come conflicts on two keys
def settle_first_come(cands: DataFrame, key_a: str, key_b: str) -> DataFrame:
    """Accept, in ``_ord`` order (a sortable struct column of ``cands``), every
    candidate whose two keys were not taken by an earlier accepted candidate;
    a NULL key never conflicts.

    Each round accepts the candidates that come first for both keys among
    those left, and drops later candidates of the keys just taken.  The
    earliest candidate left always wins, so rounds end.  NULL keys get a
    per-row surrogate so they neither collide nor gather in one group, and a
    key that many ask for is reduced to its first candidate before the shuffle.
    Rounds are checkpointed to keep the plans short.
    """
    def surrogate(k):
        return F.coalesce(col(k).cast("string"), F.concat(F.lit("\u0000"), col("_sid")))

    remaining = materialize(cands.withColumn("_sid", F.monotonically_increasing_id().cast("string"))
                            .withColumn("_ka", surrogate(key_a)).withColumn("_kb", surrogate(key_b)))
    winners: list[DataFrame] = []
    # Every round accepts at least the earliest candidate left, so the loop
    # ends after at most as many rounds as the longest chain of conflicts.
    while not remaining.isEmpty():
        first_a, first_b = (remaining.groupBy(key).agg(F.min(F.struct("_ord", "_sid")).alias("_first")).select("_first._sid")
                            for key in ("_ka", "_kb"))
        won = materialize(remaining.join(first_a.intersect(first_b), "_sid", "left_semi").select(remaining.columns))
        winners.append(won)
        if len(winners) >= 64:  # keep the final union's plan small
            winners = [materialize(reduce(lambda a, b: a.unionByName(b), winners))]
        taken_a = won.select("_ka", col("_ord").alias("_ta"))
        taken_b = won.select("_kb", col("_ord").alias("_tb"))
        remaining = materialize(remaining.join(won.select("_sid"), "_sid", "left_anti")
                                .join(taken_a, "_ka", "left").join(taken_b, "_kb", "left")
                                .filter(~F.coalesce(col("_ord") > col("_ta"), F.lit(False))
                                        & ~F.coalesce(col("_ord") > col("_tb"), F.lit(False)))
                                .drop("_ta", "_tb"))
    if not winners:
        return cands.limit(0)
    return reduce(lambda a, b: a.unionByName(b), winners).select(*cands.columns)


def first_come_outcome(reqs: DataFrame, accepted: DataFrame, id_col: str, keys: list[tuple[str, str]],
                       static_reason: Column) -> DataFrame:
    """Outcome rows: the static reason first, then the first key (in
    ``keys``) taken by an earlier accepted request."""
    out = reqs.withColumn("_static", static_reason).join(
        accepted.select(id_col, F.lit(True).alias("_acc")), id_col, "left")
    reason = F.when(col("_acc").isNotNull(), F.lit(None).cast("string")).when(col("_static").isNotNull(),
                                                                             col("_static"))
    for key, label in keys:
        firsts = accepted.filter(col(key).isNotNull()).select(col(key).alias("_k_" + key),
                                                             col("_ord").alias("_t_" + key))
        out = out.join(firsts, out[key] == firsts["_k_" + key], "left")
        reason = reason.when(F.coalesce(col("_ord") > col("_t_" + key), F.lit(False)), F.lit(label))
    return out.select(id_col, col("_acc").isNotNull().alias("accepted"), reason.alias("reason"),
                      *[c for c in reqs.columns if c != id_col and not c.startswith("_")])


def _arrival(created_at: Column, key: Column) -> Column:
    """Sort key (created_at with NULL last, then key) as one struct."""
    return F.struct(col("created_at").isNull().alias("n"), created_at.alias("t"), key.alias("k"))


# ---------------------------------------------------------------- registrations
def register_customers(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registrations from every customer row and every 'user' account, into
    an empty customer table, by (created_at, key).  Rejects missing name or
    phone, and a phone or (non-NULL) email taken by an earlier accepted
    registration; accepted ones get a new customer id."""
    from_customers = customers.select(F.concat(F.lit("customer:"), col("customer_id")).alias("request_key"),
                                      "name", "phone_number", "email", "user_id", "created_at")
    from_accounts = accounts.filter(col("role") == "user").select(
        F.concat(F.lit("account:"), col("user_id").cast("string")).alias("request_key"),
        col("username").alias("name"), "phone_number", "email", "user_id", "created_at")
    regs = from_customers.unionByName(from_accounts)
    missing = (col("name").isNull() | (strip_ws(col("name")) == "")
               | col("phone_number").isNull() | (strip_ws(col("phone_number")) == ""))
    regs = materialize(regs.withColumn("_missing", missing)
                       .withColumn("_ord", _arrival(col("created_at"), col("request_key"))))
    cands = regs.filter(~col("_missing")).select("request_key", "phone_number", "email", "_ord")
    accepted = settle_first_come(cands, "phone_number", "email")
    out = first_come_outcome(regs, accepted, "request_key", [("phone_number", "phone_in_use"),
                                                             ("email", "email_in_use")],
                             F.when(col("_missing"), F.lit("missing_fields")))
    return out.select("request_key", "accepted", "reason", "name", "phone_number", "email", "user_id",
                      "created_at")


def new_customer_ids(accepted: DataFrame) -> DataFrame:
    """``CUST-yyyyMMdd-`` plus the registration's number in hex (8 digits or
    more), so that no two are alike."""
    numbered = assign_ids(accepted, [col("created_at").asc_nulls_last(), col("request_key").asc()], id_col="_number")
    day = F.date_format(F.coalesce(col("created_at"), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyyMMdd")
    return numbered.withColumn("customer_id", F.concat(
        F.lit("CUST-"), day, F.lit("-"), zero_padded(F.hex("_number"), 8))).drop("_number")


def valid_email(email: Column) -> Column:
    """Exactly one '@' with text before it and a dot inside the part after it; no white space."""
    return F.coalesce(email.rlike(r"(?U)\A[^@\s]+@[^@\s]+\z")
                      & F.get(F.split(email, "@"), F.lit(1)).rlike(r"(?U)\A\S+[.]\S+\z"), F.lit(False))


def register_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Login accounts for guest customers (NULL user_id), by (created_at,
    customer_id): username is the name without white space, role 'user'.

    An email is valid with exactly one '@', a non-empty part before it, a
    dot inside the part after it, and no white space.
    """
    reqs = customers.filter(col("user_id").isNull()).select(
        "customer_id", F.regexp_replace(col("name"), r"(?U)\s+", "").alias("username"), "email", "created_at")
    ulen = F.length("username")
    taken_user = accounts.select(col("username").alias("_u")).distinct().withColumn("_u_taken", F.lit(True))
    taken_mail = (accounts.select(col("email").alias("_e")).filter(col("_e").isNotNull()).distinct()
                  .withColumn("_e_taken", F.lit(True)))
    reqs = (reqs.join(taken_user, reqs["username"] == taken_user["_u"], "left")
            .join(taken_mail, reqs["email"] == taken_mail["_e"], "left").drop("_u", "_e"))
    static = (F.when(col("username").isNull() | (ulen < 3) | (ulen > 50), F.lit("invalid_username"))
              .when(~valid_email(col("email")), F.lit("invalid_email"))
              .when(col("_u_taken").isNotNull(), F.lit("username_in_use"))
              .when(col("_e_taken").isNotNull(), F.lit("email_in_use")))
    reqs = materialize(reqs.withColumn("_static_r", static)
                       .withColumn("_ord", _arrival(col("created_at"), col("customer_id"))))
    cands = reqs.filter(col("_static_r").isNull()).select("customer_id", "username", "email", "_ord")
    accepted = settle_first_come(cands, "username", "email")
    out = first_come_outcome(reqs, accepted, "customer_id",
                             [("username", "username_in_use"), ("email", "email_in_use")], col("_static_r"))
    return out.select("customer_id", "username", "accepted", "reason", "email", "created_at")


# ---------------------------------------------------------------- menu items
def save_menu_items(menu_items: DataFrame, saves: DataFrame, restaurants: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Validate and upsert menu item saves.  Returns (outcome per save, next
    menu_items).  Accepted saves overwrite name, description, category
    (trimmed), price, image_url (blank → NULL), is_available (NULL → true)
    and restaurant_id, NULL included."""
    rest = restaurants.select("restaurant_id", F.lit(True).alias("_rest"))
    s = saves.join(rest, "restaurant_id", "left")
    name, cat = strip_ws(col("name")), strip_ws(col("category"))
    reason = (F.when(col("name").isNull() | (name == ""), F.lit("missing_name"))
              .when(col("price").isNull() | (col("price") <= 0), F.lit("invalid_price"))
              .when(col("category").isNull() | (cat == ""), F.lit("missing_category"))
              .when(col("_rest").isNull(), F.lit("restaurant_not_found")))
    cleaned = s.select("item_id", "restaurant_id", reason.alias("reason"), name.alias("name"),
                       strip_ws(col("description")).alias("description"), "price", cat.alias("category"),
                       F.when(strip_ws(col("image_url")) == "", F.lit(None).cast("string"))
                       .otherwise(col("image_url")).alias("image_url"),
                       F.coalesce(col("is_available"), F.lit(True)).alias("is_available"))
    accepted = cleaned.filter(col("reason").isNull())
    cols = ["restaurant_id", "name", "description", "price", "category", "image_url", "is_available"]
    nxt = upsert(menu_items, accepted, "item_id", cols, as_of)
    outcome = (cleaned.select("item_id", "reason").join(nxt.select("item_id", *cols), "item_id", "left")
               .select("item_id", col("reason").isNull().alias("accepted"), "reason", "name", "category", "price",
                       "image_url", "is_available"))
    return outcome, nxt


def toggle_availability(table: DataFrame, key: str, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply toggle requests (key, set_value, requested_at, request_id) in
    order: a non-NULL ``set_value`` sets the flag, a NULL one flips it, and
    flipping NULL gives true.

    No sequential pass is needed: the result is the last explicit value (or
    the stored one) followed by the number of later flips.  The first flip
    gives ``coalesce(not start, true)`` and each further flip negates.  Both
    steps are partial aggregates, so a key with very many toggles costs one
    row per partition.  Returns (outcome per key, next table).
    """
    t = F.struct("requested_at", "request_id")
    explicit = F.when(col("set_value").isNotNull(), t)
    last = requests.groupBy(key).agg(F.max_by(col("set_value"), explicit).alias("_set_v"), F.max(explicit).alias("_set_t"))
    per_key = requests.join(last, key).groupBy(key, "_set_v").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(col("set_value").isNull() & F.coalesce(t > col("_set_t"), F.lit(True))).alias("_flips"))
    joined = table.join(per_key, key, "left")
    start = F.coalesce("_set_v", "is_available")
    first_flip = F.coalesce(~start, F.lit(True))
    final = (F.when(F.coalesce(col("_flips"), F.lit(0)) == 0, start)
             .when(col("_flips") % 2 == 1, first_flip)
             .otherwise(~first_flip))
    nxt = joined.withColumn("_final", final)
    outcome = nxt.filter(col("requests").isNotNull()).select(key, col("is_available").alias("before"),
                                                           col("_final").alias("after"), col("requests").cast("long"))
    return outcome, nxt.withColumn("is_available", col("_final")).select(*table.columns)


def delete_menu_items(menu_items: DataFrame, order_items: DataFrame, requested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete requested items that no order line names.  Returns (outcome per
    requested item, next menu_items)."""
    lines = order_items.groupBy("item_id").agg(F.count(F.lit(1)).alias("order_lines"))
    outcome = (requested.select("item_id").distinct().join(lines, "item_id", "left")
               .select("item_id", F.coalesce(col("order_lines"), F.lit(0)).cast("long").alias("order_lines"))
               .withColumn("deleted", col("order_lines") == 0))
    nxt = menu_items.join(outcome.filter(col("deleted")).select("item_id"), "item_id", "left_anti")
    return outcome, nxt


# ---------------------------------------------------------------- drivers and users
def delete_drivers(drivers: DataFrame, accounts: DataFrame, orders: DataFrame, history: DataFrame,
                   requested: DataFrame) -> dict[str, DataFrame]:
    """Delete requested drivers without in-progress orders, with their
    accounts; clear their ids on remaining orders and history."""
    active = (orders.filter(in_progress_order(col("order_status")) & col("driver_id").isNotNull())
              .groupBy("driver_id").agg(F.count(F.lit(1)).alias("active_orders")))
    req = (requested.select("driver_id").distinct().join(drivers.select("driver_id", "user_id"), "driver_id", "left")
           .join(active, "driver_id", "left")
           .withColumn("active_orders", F.coalesce(col("active_orders"), F.lit(0)).cast("long"))
           .withColumn("deleted", col("active_orders") == 0))
    gone = req.filter(col("deleted")).select("driver_id", "user_id")
    gone_ids = gone.select("driver_id").withColumn("_gone", F.lit(True))
    o_counts = orders.join(gone_ids, "driver_id", "left_semi").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("orders_cleared"))
    h_counts = history.join(gone_ids, "driver_id", "left_semi").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("history_cleared"))
    outcome = (req.join(o_counts, "driver_id", "left").join(h_counts, "driver_id", "left")
               .select("driver_id", "active_orders", "deleted",
                       F.when(col("deleted"), F.coalesce(col("orders_cleared"), F.lit(0))).otherwise(F.lit(0))
                       .cast("long").alias("orders_cleared"),
                       F.when(col("deleted"), F.coalesce(col("history_cleared"), F.lit(0))).otherwise(F.lit(0))
                       .cast("long").alias("history_cleared")))

    def clear(df):
        return (df.join(gone_ids, "driver_id", "left")
                .withColumn("driver_id", F.when(col("_gone").isNotNull(), F.lit(None).cast("long"))
                            .otherwise(col("driver_id")))
                .select(*df.columns))

    return {
        "result": outcome,
        "drivers": drivers.join(gone_ids, "driver_id", "left_anti"),
        "accounts": accounts.join(gone.filter(col("user_id").isNotNull()).select("user_id"), "user_id", "left_anti"),
        "delivery_orders": clear(orders),
        "order_status_history": clear(history),
    }


def delete_users(tables: dict[str, DataFrame], requested: DataFrame, acting_user_id: int = 1) -> dict[str, DataFrame]:
    """Delete requested accounts (never the acting user) with their driver
    and customer profiles, the customers' addresses and orders, and those
    orders' lines and history.  Each table is cut once by anti-joins, so a
    row reachable by several paths is deleted once."""
    users = requested.select("user_id").filter(col("user_id") != F.lit(acting_user_id)).distinct()
    customers = tables["customers"].join(users, "user_id", "left_semi").select("customer_id").distinct()
    orders = tables["delivery_orders"].join(customers, "customer_id", "left_semi").select("order_id").distinct()
    return {
        "accounts": tables["accounts"].join(users, "user_id", "left_anti"),
        "drivers": tables["drivers"].join(users, "user_id", "left_anti"),
        "customers": tables["customers"].join(users, "user_id", "left_anti"),
        "addresses": tables["addresses"].join(customers, "customer_id", "left_anti"),
        "delivery_orders": tables["delivery_orders"].join(customers, "customer_id", "left_anti"),
        "order_items": tables["order_items"].join(orders, "order_id", "left_anti"),
        "order_status_history": tables["order_status_history"].join(orders, "order_id", "left_anti"),
    }


def record_logins(accounts: DataFrame, logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """last_login of each active account becomes its latest successful
    login (user_id, logged_in_at, success) when that is later than the
    stored one.  Returns (changed accounts, next accounts)."""
    latest = (logins.filter(F.coalesce(col("success"), F.lit(False)))
              .groupBy("user_id").agg(F.max("logged_in_at").alias("_latest"), F.count(F.lit(1)).alias("logins")))
    joined = accounts.join(latest, "user_id", "left")
    eligible = F.coalesce(col("is_active"), F.lit(False)) & col("_latest").isNotNull()
    new_last = F.when(eligible, F.greatest(col("_latest"), col("last_login"))).otherwise(col("last_login"))
    nxt = joined.withColumn("_new", new_last)
    changed = nxt.filter(eligible).select("user_id", col("last_login").alias("previous_login"),
                                          col("_new").alias("last_login"), col("logins").cast("long"))
    return changed, nxt.withColumn("last_login", col("_new")).select(*accounts.columns)
