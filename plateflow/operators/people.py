"""Forms about people: driver registrations and account edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.schemas import DRIVER_FORM, ROLES, VEHICLE_TYPES
from .common import dedupe_requests
from .master_data import first_come_outcome, settle_first_come, strip_ws, valid_email

col = F.col

DRIVER_FIELDS = DRIVER_FORM.fieldNames()


def _valid_username(name: Column) -> Column:
    return F.coalesce(F.length(name).between(3, 50), F.lit(False))


def _invalid_vehicle(vehicle: Column) -> Column:
    return ~F.coalesce(vehicle.isin(*VEHICLE_TYPES), F.lit(False))


# ---------------------------------------------------------------- driver registrations
def register_drivers(registrations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome per distinct registration, in (requested_at, request_id) order,
    with the form's values: the first failing check, or none.

    A name or email is in use if an account or an earlier accepted
    registration has the same text; a rejected one blocks nothing.
    """
    blank = lambda c: c.isNull() | (strip_ws(c) == "")
    required = [col("username"), col("email"), col("phone_number"), col("driver.license_number"), col("driver.vehicle_type")]
    held = lambda key: accounts.filter(col(key).isNotNull()).select(key, F.lit(True).alias("_held_" + key)).distinct()
    forms = dedupe_requests(registrations).join(held("username"), "username", "left").join(held("email"), "email", "left")
    reason = (F.when(reduce(lambda a, b: a | b, map(blank, required)), F.lit("missing_fields"))
              .when(~_valid_username(col("username")), F.lit("invalid_username"))
              .when(~valid_email(col("email")), F.lit("invalid_email"))
              .when(_invalid_vehicle(col("driver.vehicle_type")), F.lit("invalid_vehicle_type"))
              .when(col("_held_username"), F.lit("username_in_use")))
    # An email of a stored account loses to a name taken earlier in this feed, which is checked first.
    forms = materialize(forms.withColumn("_reason", reason).withColumn("_ord", F.struct("requested_at", "request_id")))
    free = forms.filter(col("_reason").isNull() & col("_held_email").isNull()).select("request_id", "username", "email", "_ord")
    accepted = settle_first_come(free, "username", "email")
    taken = accepted.select("username", col("_ord").alias("_taken_at"))
    static = forms.join(taken, "username", "left").withColumn("_reason", F.coalesce("_reason", F.when(
        col("_held_email"), F.when(col("_taken_at") < col("_ord"), F.lit("username_in_use")).otherwise(F.lit("email_in_use")))))
    return first_come_outcome(static.drop("_taken_at", "_held_username", "_held_email"), accepted, "request_id",
                              [("username", "username_in_use"), ("email", "email_in_use")], col("_reason"))


# ---------------------------------------------------------------- account edits
def edit_accounts(edits: DataFrame, accounts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Outcome per distinct edit form; account and driver part pass together or
    not at all.

    A username or email belongs to the account that holds it, else to the one
    whose well-formed edit asked for it first, so no two accounts end with the
    same one.  What an account gives up is free from the next run on.
    """
    known = accounts.select("user_id", F.lit(True).alias("_account"))
    profile = drivers.filter(col("user_id").isNotNull()).select("user_id", F.lit(True).alias("_profile")).distinct()
    forms = dedupe_requests(edits).join(known, "user_id", "left").join(profile, "user_id", "left")
    reason = (F.when(col("_account").isNull(), F.lit("account_not_found"))
              .when(~_valid_username(col("account.username")), F.lit("invalid_username"))
              .when(~valid_email(col("account.email")), F.lit("invalid_email"))
              .when(~F.coalesce(col("account.role").isin(*ROLES), F.lit(True)), F.lit("invalid_role"))
              .when(col("driver").isNotNull() & col("_profile").isNull(), F.lit("driver_not_found"))
              .when(col("driver").isNotNull() & _invalid_vehicle(col("driver.vehicle_type")), F.lit("invalid_vehicle_type")))
    forms = materialize(forms.select("request_id", "requested_at", "user_id", "account", "driver", reason.alias("reason")))
    for key in ("username", "email"):
        value = col("account." + key)
        asked = (forms.filter(col("reason").isNull()).groupBy(value.alias("_value"))
                 .agg(F.min_by("user_id", F.struct("requested_at", "request_id")).alias("_first")))
        holder = accounts.groupBy(col(key).alias("_value")).agg(F.min("user_id").alias("_holder"))
        owner = asked.join(holder, "_value", "left").select("_value", F.coalesce("_holder", "_first").alias("_owner"))
        forms = (forms.join(owner, value == col("_value"), "left")
                 .withColumn("reason", F.coalesce("reason", F.when(col("_owner") != col("user_id"), F.lit(key + "_in_use"))))
                 .drop("_value", "_owner"))
    return forms.withColumn("accepted", col("reason").isNull())


def apply_edits(outcome: DataFrame, accounts: DataFrame, drivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next accounts and drivers: each takes the last accepted form.  A role or
    active flag that a form leaves out stays; a form without a driver part
    leaves the driver's profile as it is."""
    order = F.struct("requested_at", "request_id")
    last = lambda value: F.max_by(value, F.when(value.isNotNull(), order))
    final = outcome.filter("accepted").groupBy("user_id").agg(
        last(col("account")).alias("_form"), last(col("account.role")).alias("_role"), last(col("account.is_active")).alias("_active"),
        last(col("driver")).alias("_driver"), F.max("requested_at").alias("_at"),
        F.max(F.when(col("driver").isNotNull(), col("requested_at"))).alias("_driver_at"))
    edited = col("_at").isNotNull()
    new = {"username": F.coalesce("_form.username", "username"), "email": F.coalesce("_form.email", "email"),
           "phone_number": F.when(edited, col("_form.phone_number")).otherwise(col("phone_number")), "role": F.coalesce("_role", "role"),
           "is_active": F.coalesce("_active", "is_active"), "updated_at": F.coalesce("_at", "updated_at")}
    next_accounts = accounts.join(final, "user_id", "left").select(*[new.get(c, col(c)).alias(c) for c in accounts.columns])
    fields = {f: F.when(col("_driver").isNotNull(), col("_driver")[f]).otherwise(col(f)) for f in DRIVER_FIELDS}
    fields["updated_at"] = F.coalesce("_driver_at", "updated_at")
    next_drivers = drivers.join(final, "user_id", "left").select(*[fields.get(c, col(c)).alias(c) for c in drivers.columns])
    return next_accounts, next_drivers
