"""Column expressions shared by the reports and order jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import ORDER_STATUSES


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def duty_status(is_available, is_on_shift) -> Column:
    """'Busy' unless available; then 'On Duty' on shift, else 'Off Duty'."""
    return (F.when(F.coalesce(_c(is_available), F.lit(False)) == F.lit(False), F.lit("Busy"))
            .when(F.coalesce(_c(is_on_shift), F.lit(False)), F.lit("On Duty"))
            .otherwise(F.lit("Off Duty")))


def rating_stars(rating) -> Column:
    """Struct of full, half and empty star counts; NULL for a NULL or 0 rating."""
    r = _c(rating)
    full = F.floor(r).cast("int")
    half = F.when((r - F.floor(r)) >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    stars = F.struct(full.alias("full_stars"), half.alias("half_star"),
                     (F.lit(5) - full - half).alias("empty_stars"))
    return F.when(r.isNull() | (r == 0), F.lit(None).cast(STARS_TYPE)).otherwise(stars)


STARS_TYPE = "struct<full_stars:int,half_star:int,empty_stars:int>"


# Priority of an order status on the active-orders board (lower is more urgent),
# the badge class shown for each status, and the default class.
STATUS_PRIORITY = {"out_for_delivery": 1, "ready": 2, "preparing": 3, "confirmed": 4}
STATUS_BADGE = {
    "pending": "warning", "confirmed": "info", "preparing": "primary", "ready": "success",
    "out_for_delivery": "info", "delivered": "success", "cancelled": "danger",
}
DEFAULT_BADGE = "secondary"


def status_rank(status) -> Column:
    """1 out_for_delivery, 2 ready, 3 preparing, 4 confirmed, 5 anything else."""
    s = _c(status)
    expr = F.lit(5)
    for name, rank in sorted(STATUS_PRIORITY.items(), key=lambda kv: -kv[1]):
        expr = F.when(s == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def status_labels(status) -> Column:
    """Struct of (rank, badge, label): label is the status in title case with spaces."""
    s = _c(status)
    badges = F.create_map(*[x for k, v in STATUS_BADGE.items() for x in (F.lit(k), F.lit(v))])
    return F.struct(status_rank(s).alias("rank"),
                    F.coalesce(F.try_element_at(badges, s), F.lit(DEFAULT_BADGE)).alias("badge"),
                    F.initcap(F.translate(s, "_", " ")).alias("label"))


def success_rate(completed, total) -> Column:
    """completed / total x 100, half up to 2 places; NULL when total is 0 or NULL."""
    c, t = _c(completed), _c(total)
    ratio = F.try_divide(c.cast("decimal(20,0)") * F.lit(100), t.cast("decimal(20,0)"))
    return F.when(t.isNull() | (t == 0), F.lit(None)).otherwise(F.round(ratio, 2)).cast("decimal(7,2)")


def whole_minutes_truncated(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    micros = F.unix_micros(_c(end).cast("timestamp")) - F.unix_micros(_c(start).cast("timestamp"))
    return F.when(micros >= 0, F.floor(micros / F.lit(60_000_000))).otherwise(
        -F.floor(-micros / F.lit(60_000_000))).cast("long")


def eta_minutes(estimated, as_of) -> Column:
    """Whole minutes left until ``estimated``, truncated, never below 0."""
    left = whole_minutes_truncated(as_of, estimated)
    return F.when(_c(estimated).isNull(), F.lit(None).cast("long")).otherwise(
        F.greatest(left, F.lit(0).cast("long")))


def line_total(unit_price, quantity) -> Column:
    return _c(unit_price) * _c(quantity)


def format_money(x) -> Column:
    """'$12.30': two decimals, no thousands separator."""
    return F.concat(F.lit("$"), _c(x).cast("decimal(20,2)").cast("string"))


def zero_padded(text: Column, width: int) -> Column:
    """``text`` with zeros in front up to ``width``; longer texts stay whole."""
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def business_id(prefix: str, ts, key, digits: int = 8, date_format: str = "yyyyMMddHHmmss") -> Column:
    """``PREFIX-<time>-<hex>`` with hex digits taken from the md5 of ``key``."""
    return F.concat(F.lit(prefix + "-"), F.date_format(_c(ts), date_format), F.lit("-"),
                    F.upper(F.substring(F.md5(_c(key).cast("string")), 1, digits)))


def parse_flag(x, form: bool = True) -> Column:
    """Form fields: true for 'true', 'on', '1' and when absent.  Query strings:
    true only for 'true' in any case."""
    v = F.lower(F.trim(_c(x)))
    if form:
        return F.when(_c(x).isNull(), F.lit(True)).otherwise(v.isin("true", "on", "1"))
    return F.coalesce(v == F.lit("true"), F.lit(False))


def item_customizations(json_text) -> Column:
    """Customisations as JSON text: empty becomes NULL, text encoded twice is
    decoded once."""
    t = _c(json_text)
    inner = F.get_json_object(F.concat(F.lit('{"v":'), t, F.lit("}")), "$.v")
    is_double = F.startswith(F.ltrim(t), F.lit('"'))
    return (F.when(t.isNull() | (F.trim(t) == ""), F.lit(None).cast("string"))
            .when(is_double, inner).otherwise(t))


def is_valid_status(status) -> Column:
    return _c(status).isin(*ORDER_STATUSES)


def ilike_contains(col, term: str) -> Column:
    """Case-insensitive containment where '%' and '_' in ``term`` are wildcards
    and a backslash is literal."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return F.lower(_c(col)).like(pattern.lower())
