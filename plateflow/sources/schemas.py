"""Declared schemas of the domain tables.

Money is ``decimal(10,2)``, timestamps carry no zone (``timestamp_ntz``),
times of day are ``HH:mm:ss`` strings.  The first column of each table is
its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
LAT = T.DecimalType(10, 8)
LNG = T.DecimalType(11, 8)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EDIT_STRUCT = _schema(
    ("order_status", S), ("payment_status", S), ("payment_method", S),
    ("subtotal", MONEY), ("tax", MONEY), ("delivery_fee", MONEY), ("discount", MONEY),
    ("special_instructions", S),
)

DRIVER_FORM = _schema(
    ("license_number", S), ("vehicle_type", S), ("vehicle_model", S), ("license_plate", S),
    ("emergency_contact", S), ("emergency_phone", S), ("shift_start", S), ("shift_end", S),
    ("is_available", B), ("is_on_shift", B))
ACCOUNT_FORM = _schema(("username", S), ("email", S), ("phone_number", S), ("role", S), ("is_active", B))

SCHEMAS: dict[str, T.StructType] = {
    "restaurants": _schema(
        ("restaurant_id", S), ("name", S), ("description", S), ("address", S), ("phone", S),
        ("email", S), ("latitude", LAT), ("longitude", LNG), ("delivery_radius", I),
        ("is_active", B), ("is_open", B), ("opening_time", S), ("closing_time", S),
        ("min_order_amount", MONEY), ("delivery_fee", MONEY), ("estimated_prep_time", I),
        ("rating", RATING), ("total_reviews", I), ("logo_url", S), ("banner_url", S),
        ("created_at", TS), ("updated_at", TS)),
    "menu_items": _schema(
        ("item_id", S), ("restaurant_id", S), ("name", S), ("description", S), ("price", MONEY),
        ("category", S), ("is_available", B), ("image_url", S), ("created_at", TS),
        ("updated_at", TS)),
    "drivers": _schema(
        ("driver_id", L), ("user_id", L), ("license_number", S), ("vehicle_type", S),
        ("vehicle_model", S), ("license_plate", S), ("is_available", B), ("current_location", S),
        ("rating", RATING), ("total_deliveries", I), ("completed_deliveries", I),
        ("failed_deliveries", I), ("total_earnings", MONEY), ("avg_delivery_time", I),
        ("shift_start", S), ("shift_end", S), ("is_on_shift", B), ("emergency_contact", S),
        ("emergency_phone", S), ("license_expiry", D), ("insurance_expiry", D),
        ("created_at", TS), ("updated_at", TS)),
    "accounts": _schema(
        ("user_id", L), ("public_id", S), ("username", S), ("email", S), ("role", S),
        ("is_active", B), ("restaurant_id", S), ("phone_number", S), ("last_login", TS),
        ("created_at", TS), ("updated_at", TS)),
    "customers": _schema(
        ("customer_id", S), ("name", S), ("phone_number", S), ("email", S), ("user_id", L),
        ("created_at", TS)),
    "addresses": _schema(
        ("address_id", L), ("customer_id", S), ("street", S), ("city", S), ("state", S),
        ("postal_code", S), ("country", S), ("latitude", LAT), ("longitude", LNG),
        ("is_default", B), ("created_at", TS)),
    "delivery_orders": _schema(
        ("order_id", S), ("customer_id", S), ("restaurant_id", S), ("address_id", L),
        ("order_status", S), ("delivery_type", S), ("special_instructions", S),
        ("subtotal", MONEY), ("tax", MONEY), ("delivery_fee", MONEY), ("discount", MONEY),
        ("total_amount", MONEY), ("payment_method", S), ("payment_status", S),
        ("transaction_id", S), ("driver_id", L), ("driver_rating", I), ("created_at", TS),
        ("estimated_delivery", TS), ("delivered_at", TS), ("updated_at", TS)),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", S), ("item_id", S), ("quantity", I),
        ("unit_price", MONEY), ("customizations", S), ("created_at", TS)),
    "order_status_history": _schema(
        ("history_id", L), ("order_id", S), ("old_status", S), ("new_status", S),
        ("changed_by", L), ("actor_type", S), ("driver_id", L), ("location_lat", LAT),
        ("location_lng", LNG), ("estimated_arrival", TS), ("customer_notified", B),
        ("notification_method", S), ("public_notes", S), ("internal_notes", S),
        ("reason_code", S), ("changed_at", TS), ("effective_from", TS), ("effective_until", TS),
        ("ip_address", S), ("user_agent", S), ("source", S), ("time_in_previous_status", I),
        ("predicted_time_in_status", I)),
    "order_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("received_at", TS), ("channel", S),
        ("payload", S)),
    "order_actions": _schema(
        ("request_id", L), ("requested_at", TS), ("received_at", TS), ("action", S),
        ("order_id", S), ("status", S), ("driver_id", L), ("driver_rating", I),
        ("changed_by", L), ("reason_code", S), ("notes", S), ("process_refund", B),
        ("edit", EDIT_STRUCT)),
    "driver_pings": _schema(
        ("driver_id", L), ("location", S), ("pinged_at", TS), ("received_at", TS), ("source", S)),
    "login_attempts": _schema(
        ("attempt_id", L), ("user_id", L), ("ip_address", S), ("user_agent", S), ("success", B),
        ("attempted_at", TS), ("received_at", TS)),
    "account_edits": _schema(
        ("request_id", L), ("requested_at", TS), ("received_at", TS), ("user_id", L),
        ("account", ACCOUNT_FORM), ("driver", DRIVER_FORM)),
    "driver_registrations": _schema(
        ("request_id", L), ("requested_at", TS), ("received_at", TS), ("username", S), ("email", S),
        ("phone_number", S), ("driver", DRIVER_FORM)),
    "availability_toggles": _schema(
        ("request_id", L), ("requested_at", TS), ("received_at", TS), ("table_name", S), ("item_id", S),
        ("driver_id", L), ("set_value", B)),
}

# Tables holding the stored state of the back office (the three feeds excluded).
STORED_TABLES = [
    "restaurants", "menu_items", "drivers", "accounts", "customers", "addresses",
    "delivery_orders", "order_items", "order_status_history",
]
FEED_TABLES = ["order_requests", "order_actions", "driver_pings"]
DOMAIN_TABLES = STORED_TABLES + FEED_TABLES

# Columns declared NOT NULL besides each table's key column.
NOT_NULL: dict[str, list[str]] = {
    "restaurants": ["name", "address"],
    "menu_items": ["name", "price"],
    "drivers": [],
    "accounts": ["username", "email"],
    "customers": ["name", "phone_number"],
    "addresses": ["street", "city"],
    "delivery_orders": ["subtotal", "total_amount"],
    "order_items": ["quantity", "unit_price"],
    "order_status_history": ["new_status", "changed_at"],
    "order_requests": [],
    "order_actions": [],
    "driver_pings": [],
}


def key_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def not_null_columns(table: str) -> list[str]:
    """Key column first, then the other NOT NULL columns, in schema order."""
    declared = set(NOT_NULL[table])
    key = key_column(table)
    return [key] + [f.name for f in SCHEMAS[table].fields if f.name in declared and f.name != key]


# Enumerations checked by the CHECK constraints (exact text).
ORDER_STATUSES = ["pending", "confirmed", "preparing", "ready", "out_for_delivery",
                  "delivered", "cancelled"]
DELIVERY_TYPES = ["delivery", "pickup"]
PAYMENT_STATUSES = ["pending", "paid", "failed", "refunded"]
ROLES = ["admin", "manager", "employee", "driver", "user"]
VEHICLE_TYPES = ["car", "motorcycle", "bicycle", "scooter"]
ACTOR_TYPES = ["customer", "driver", "restaurant", "admin", "system"]
