"""Master-data jobs over a folder of stored tables.

Each job writes the next versions of the tables it changes together with
its outcome table as one version, marked complete last, and returns the
outcome read back from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import date_lit, to_date
from ..operators import contacts, ids, master_data, people, views
from ..operators.common import combine_rows, dedupe_requests
from ..session import materialize, new_run_dir
from ..sources import versions
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables

col = F.col

UPKEEP_CLOCK = "2026-01-01 00:00:00"


def _write(spark: SparkSession, job: str, output_dir: str | None, outputs: dict[str, DataFrame]) -> str:
    return versions.write_version(spark, output_dir or new_run_dir(spark, job), outputs)


# ---------------------------------------------------------------- request logs
def append_request_log(spark: SparkSession, feed: DataFrame, log_root: str, key: str = "request_id",
                       order: tuple[str, ...] = ("received_at", "request_id")) -> DataFrame:
    """Insert a feed into its request log, ignoring ids already logged (by an
    earlier row or an earlier run); the first arriving row of an id wins.
    Writes the next log version and returns the inserted rows."""
    current = versions.latest_version(spark, log_root)
    log = (versions.read_output(spark, current, "log") if current
           else spark.createDataFrame([], feed.schema))
    inserted, nxt = master_data.insert_ignore(log, feed, key, list(order))
    nxt = materialize(nxt)
    folder = versions.write_version(spark, log_root, {"log": nxt})
    return versions.read_output(spark, folder, "log").join(log.select(key), key, "left_anti")


def insert_ignore_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append both raw request feeds to their logs; one row per feed with rows
    in, inserted and ignored."""
    t = Tables(spark, tables_dir)
    root = output_dir or new_run_dir(spark, "insert_ignore_requests")
    rows = []
    for feed in ("order_requests", "order_actions"):
        inserted = append_request_log(spark, t[feed], f"{root}/{feed}")
        rows.append(combine_rows(t[feed].agg(F.count(F.lit(1)).alias("rows_in")),
                                 inserted.agg(F.count(F.lit(1)).alias("rows_inserted")))
                    .select(F.lit(feed).alias("feed"), "rows_in", "rows_inserted",
                            (col("rows_in") - col("rows_inserted")).alias("rows_ignored")))
    return reduce(lambda a, b: a.unionByName(b), rows)


# ---------------------------------------------------------------- registrations
def register_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the customer registry from customer rows and user accounts in
    arrival order; accepted registrations get new customer ids."""
    t = Tables(spark, tables_dir)
    out = materialize(master_data.register_customers(t.customers, t.accounts))
    registry = master_data.new_customer_ids(out.filter(col("accepted"))).select(
        *[col(f.name).cast(f.dataType) for f in SCHEMAS["customers"].fields])
    folder = _write(spark, "register_customers", output_dir, {
        "result": out.select("request_key", "accepted", "reason"), "customers": registry,
        "rejects": out.filter(~col("accepted")).select("request_key", "reason")})
    return versions.read_output(spark, folder, "result")


def register_accounts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Create 'user' accounts for guest customers and link them."""
    t = Tables(spark, tables_dir)
    out = materialize(master_data.register_accounts(t.customers, t.accounts))
    acc = ids.assign_ids(out.filter(col("accepted")), [col("created_at").asc_nulls_last(), col("customer_id").asc()],
                         ids.next_id(t.accounts, "user_id"), "user_id")
    new_accounts = acc.select(
        "user_id", F.expr("uuid()").alias("public_id"), "username", "email", F.lit("user").alias("role"),
        F.lit(True).alias("is_active"), F.lit(None).cast("string").alias("restaurant_id"),
        F.lit(None).cast("string").alias("phone_number"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        col("created_at"), col("created_at").alias("updated_at"))
    new_accounts = materialize(new_accounts)
    links = new_accounts.join(acc.select("user_id", "customer_id"), "user_id").select(
        "customer_id", col("user_id").alias("_new_user"))
    customers = (t.customers.join(links, "customer_id", "left")
                 .withColumn("user_id", F.coalesce(col("user_id"), col("_new_user"))).drop("_new_user"))
    folder = _write(spark, "register_accounts", output_dir, {
        "result": out.select("customer_id", "username", "accepted", "reason"),
        "accounts": t.accounts.unionByName(new_accounts), "customers": customers,
        "rejects": out.filter(~col("accepted")).select("customer_id", "reason")})
    return versions.read_output(spark, folder, "result")


# ---------------------------------------------------------------- customers
def merge_duplicate_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep one record of each customer and move orders and addresses to it."""
    t = Tables(spark, tables_dir)
    matched = materialize(contacts.match_customers(t.customers))
    kept = matched.filter(col("customer_id") == col("kept_customer_id"))
    folder = _write(spark, "merge_duplicate_customers", output_dir, {
        "result": matched, "customers": t.customers.join(kept.select("customer_id"), "customer_id", "left_semi").select(t.customers.columns),
        "delivery_orders": contacts.move_to_kept(t.delivery_orders, matched),
        "addresses": contacts.move_to_kept(t.addresses, matched)})
    return versions.read_output(spark, folder, "result")


def notify_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a notice for each order whose latest change its customer was never
    told, and mark its changes as notified.  Changes settled by an earlier run
    into the same ``output_dir`` count as told, so nothing is sent twice."""
    t = Tables(spark, tables_dir)
    root = output_dir or new_run_dir(spark, "notify_customers")
    history, earlier = t.order_status_history, versions.latest_version(spark, root)
    if earlier:
        told = versions.read_output(spark, earlier, "told")
        history = contacts.mark_told(history, told)
    notices = materialize(contacts.customer_notices(history, t.delivery_orders, t.customers))
    settled = materialize(contacts.untold_changes(history, notices))
    folder = versions.write_version(spark, root, {
        "result": notices, "told": told.unionByName(settled) if earlier else settled,
        "order_status_history": contacts.mark_told(history, settled)})
    return versions.read_output(spark, folder, "result")


# ---------------------------------------------------------------- menu
def save_menu_items(spark: SparkSession, tables_dir: str, as_of=UPKEEP_CLOCK, output_dir: str | None = None) -> DataFrame:
    """Re-save every stored menu item through the save rules: invalid items
    are rejected and left as they are, valid ones are normalised."""
    t = Tables(spark, tables_dir)
    saves = t.menu_items.select("item_id", "restaurant_id", "name", "description", "price", "category",
                                "image_url", "is_available")
    outcome, nxt = master_data.save_menu_items(t.menu_items, saves, t.restaurants, as_of)
    folder = _write(spark, "save_menu_items", output_dir, {
        "result": outcome, "menu_items": nxt,
        "rejects": outcome.filter(~col("accepted")).select("item_id", "reason")})
    return versions.read_output(spark, folder, "result")


def delete_menu_items(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Delete unavailable menu items that no order line uses."""
    t = Tables(spark, tables_dir)
    requested = t.menu_items.filter(col("is_available") == F.lit(False))
    outcome, nxt = master_data.delete_menu_items(t.menu_items, t.order_items, requested)
    folder = _write(spark, "delete_menu_items", output_dir, {"result": outcome, "menu_items": nxt})
    return versions.read_output(spark, folder, "result")


# ---------------------------------------------------------------- drivers and accounts
def delete_drivers(spark: SparkSession, tables_dir: str, as_of=UPKEEP_CLOCK, output_dir: str | None = None) -> DataFrame:
    """Offboard drivers whose insurance lapsed before the clock's date,
    unless they hold in-progress orders."""
    t = Tables(spark, tables_dir)
    requested = t.drivers.filter(col("insurance_expiry") < date_lit(to_date(as_of)))
    out = master_data.delete_drivers(t.drivers, t.accounts, t.delivery_orders, t.order_status_history, requested)
    folder = _write(spark, "delete_drivers", output_dir, out)
    return versions.read_output(spark, folder, "result")


def delete_users(spark: SparkSession, tables_dir: str, acting_user_id: int = 1,
                 output_dir: str | None = None) -> DataFrame:
    """Purge inactive accounts with every profile, order, line and history
    row that hangs off them; the acting user is never deleted."""
    t = Tables(spark, tables_dir)
    names = ["accounts", "drivers", "customers", "addresses", "delivery_orders", "order_items",
             "order_status_history"]
    tables = {n: t[n] for n in names}
    requested = t.accounts.filter(col("is_active") == F.lit(False))
    nxt = master_data.delete_users(tables, requested, acting_user_id)
    folder = _write(spark, "delete_users", output_dir, nxt)
    rows = [combine_rows(tables[n].agg(F.count(F.lit(1)).alias("rows_before")),
                         versions.read_output(spark, folder, n).agg(F.count(F.lit(1)).alias("_after")))
            .select(F.lit(n).alias("table_name"), "rows_before",
                    (col("rows_before") - col("_after")).alias("rows_deleted")) for n in names]
    return reduce(lambda a, b: a.unionByName(b), rows)


def update_driver_locations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest valid ping per known driver becomes its current location; pings
    of unknown drivers are rejected."""
    t = Tables(spark, tables_dir)
    updated, rejects = views.latest_driver_locations(t.driver_pings, t.drivers)
    updated = materialize(updated)
    drivers = (t.drivers.join(updated.select("driver_id", col("current_location").alias("_loc"),
                                             "location_updated_at"), "driver_id", "left")
               .withColumn("current_location", col("_loc"))
               .withColumn("updated_at", F.coalesce(col("location_updated_at"), col("updated_at")))
               .select(*SCHEMAS["drivers"].fieldNames()))
    folder = _write(spark, "update_driver_locations", output_dir, {
        "result": updated, "drivers": drivers, "rejects": rejects})
    return versions.read_output(spark, folder, "result")


def update_where(spark: SparkSession, tables_dir: str, as_of=UPKEEP_CLOCK, output_dir: str | None = None) -> DataFrame:
    """Nightly availability upkeep with conditional updates: menu items of
    inactive restaurants become unavailable (a lookup into restaurants), and
    drivers whose licence expired before the clock's date go off duty.
    Returns the number of rows each update matched."""
    t = Tables(spark, tables_dir)
    inactive = t.restaurants.select("restaurant_id", col("is_active").alias("_rest_active"))
    menu, menu_hit = master_data.update_where(
        t.menu_items, ~F.coalesce(col("_rest_active"), F.lit(False)) & F.coalesce(col("is_available"), F.lit(True)),
        {"is_available": F.lit(False)}, as_of, inactive, "restaurant_id")
    drivers, drv_hit = master_data.update_where(
        t.drivers, (col("license_expiry") < date_lit(to_date(as_of))) & F.coalesce(col("is_available"), F.lit(False)),
        {"is_available": F.lit(False), "is_on_shift": F.lit(False)}, as_of)
    folder = _write(spark, "update_where", output_dir, {"menu_items": menu, "drivers": drivers,
                                                        "menu_items_matched": menu_hit, "drivers_matched": drv_hit})
    return reduce(lambda a, b: a.unionByName(b), [
        versions.read_output(spark, folder, f"{n}_matched").agg(F.count(F.lit(1)).alias("rows_matched"))
        .select(F.lit(n).alias("table_name"), "rows_matched") for n in ("menu_items", "drivers")])


# ---------------------------------------------------------------- feeds about people and availability
def record_logins(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest successful login of each active account from the login feed."""
    t = Tables(spark, tables_dir)
    logins = dedupe_requests(t.login_attempts, "attempt_id").select("user_id", col("attempted_at").alias("logged_in_at"), "success")
    changed, nxt = master_data.record_logins(t.accounts, logins)
    folder = _write(spark, "record_logins", output_dir, {"result": changed, "accounts": nxt})
    return versions.read_output(spark, folder, "result")


def toggle_availability(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the toggle feed to menu items and drivers; toggles of anything unknown are rejected."""
    t = Tables(spark, tables_dir)
    feed = dedupe_requests(t.availability_toggles)
    results, outputs, rejects = [], {}, []
    for table, key in (("menu_items", "item_id"), ("drivers", "driver_id")):
        own = feed.filter(col("table_name") == table)
        outcome, outputs[table] = master_data.toggle_availability(t[table], key, own)
        results.append(outcome.select(F.lit(table).alias("table_name"), col(key).cast("string").alias("key"), "before", "after", "requests"))
        rejects.append(own.join(t[table].select(key), key, "left_anti").select("request_id", F.lit("not_found").alias("reason")))
    rejects.append(feed.filter(~F.coalesce(col("table_name").isin(*outputs), F.lit(False)))
                   .select("request_id", F.lit("unknown_table").alias("reason")))
    union = lambda frames: reduce(lambda a, b: a.unionByName(b), frames)
    folder = _write(spark, "toggle_availability", output_dir, {"result": union(results), **outputs, "rejects": union(rejects)})
    return versions.read_output(spark, folder, "result")


def update_accounts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the account edit feed to accounts and driver profiles together."""
    t = Tables(spark, tables_dir)
    outcome = materialize(people.edit_accounts(t.account_edits, t.accounts, t.drivers))
    accounts, drivers = people.apply_edits(outcome, t.accounts, t.drivers)
    folder = _write(spark, "update_accounts", output_dir, {
        "result": outcome.select("request_id", "user_id", "accepted", "reason"), "accounts": accounts, "drivers": drivers,
        "rejects": outcome.filter(~col("accepted")).select("request_id", "reason")})
    return versions.read_output(spark, folder, "result")


def register_drivers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Create the login account and the driver profile of every valid registration."""
    t = Tables(spark, tables_dir)
    outcome = materialize(people.register_drivers(t.driver_registrations, t.accounts))
    order = [col("requested_at").asc(), col("request_id").asc()]
    accepted = ids.assign_ids(outcome.filter("accepted"), order, ids.next_id(t.accounts, "user_id"), "user_id")
    accepted = materialize(ids.assign_ids(accepted, order, ids.next_id(t.drivers, "driver_id"), "driver_id")
                           .withColumn("public_id", F.expr("uuid()")))
    stamps = {"created_at": col("requested_at"), "updated_at": col("requested_at")}

    def rows(table: str, values: dict) -> DataFrame:
        """New rows of a table; columns without a value are NULL."""
        return accepted.select([values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])

    account = {c: col(c) for c in ("user_id", "public_id", "username", "email", "phone_number")}
    profile = {f: col("driver")[f] for f in people.DRIVER_FIELDS}
    result = outcome.join(accepted.select("request_id", "user_id", "driver_id"), "request_id", "left").select(
        "request_id", "accepted", "reason", "user_id", "driver_id")
    folder = _write(spark, "register_drivers", output_dir, {
        "result": result,
        "accounts": t.accounts.unionByName(rows("accounts", {**account, **stamps, "role": F.lit("driver"), "is_active": F.lit(True)})),
        "drivers": t.drivers.unionByName(rows("drivers", {**profile, **stamps, "user_id": col("user_id"), "driver_id": col("driver_id")})),
        "rejects": outcome.filter(~col("accepted")).select("request_id", "reason")})
    return versions.read_output(spark, folder, "result")


INSERT_IGNORE_REQUESTS_SQL = """
SELECT 'order_requests' AS feed, count(*)::BIGINT AS rows_in, count(DISTINCT request_id)::BIGINT AS rows_inserted,
       (count(*) - count(DISTINCT request_id))::BIGINT AS rows_ignored FROM order_requests
UNION ALL
SELECT 'order_actions', count(*), count(DISTINCT request_id), count(*) - count(DISTINCT request_id) FROM order_actions
"""

DELETE_MENU_ITEMS_SQL = """
SELECT m.item_id, count(i.order_item_id)::BIGINT AS order_lines, count(i.order_item_id) = 0 AS deleted
FROM menu_items m LEFT JOIN order_items i ON m.item_id = i.item_id
WHERE m.is_available = false GROUP BY m.item_id
"""

DELETE_DRIVERS_SQL = """
WITH req AS (SELECT driver_id FROM drivers WHERE insurance_expiry < DATE '2026-01-01'),
act AS (SELECT driver_id, count(*) AS n FROM delivery_orders
        WHERE order_status IN ('confirmed', 'preparing', 'ready', 'out_for_delivery') GROUP BY driver_id),
o AS (SELECT driver_id, count(*) AS n FROM delivery_orders GROUP BY driver_id),
h AS (SELECT driver_id, count(*) AS n FROM order_status_history GROUP BY driver_id)
SELECT req.driver_id, coalesce(act.n, 0)::BIGINT AS active_orders, coalesce(act.n, 0) = 0 AS deleted,
       CASE WHEN coalesce(act.n, 0) = 0 THEN coalesce(o.n, 0) ELSE 0 END::BIGINT AS orders_cleared,
       CASE WHEN coalesce(act.n, 0) = 0 THEN coalesce(h.n, 0) ELSE 0 END::BIGINT AS history_cleared
FROM req LEFT JOIN act ON req.driver_id = act.driver_id LEFT JOIN o ON req.driver_id = o.driver_id
LEFT JOIN h ON req.driver_id = h.driver_id
"""

DELETE_USERS_SQL = """
WITH u AS (SELECT user_id FROM accounts WHERE is_active = false AND user_id <> 1),
c AS (SELECT customer_id FROM customers WHERE user_id IN (SELECT user_id FROM u)),
o AS (SELECT order_id FROM delivery_orders WHERE customer_id IN (SELECT customer_id FROM c))
SELECT 'accounts' AS table_name, count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM u))::BIGINT AS rows_deleted FROM accounts
UNION ALL SELECT 'drivers', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM u)) FROM drivers
UNION ALL SELECT 'customers', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM u)) FROM customers
UNION ALL SELECT 'addresses', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM c)) FROM addresses
UNION ALL SELECT 'delivery_orders', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM c))
          FROM delivery_orders
UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM o)) FROM order_items
UNION ALL SELECT 'order_status_history', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM o))
          FROM order_status_history
"""
