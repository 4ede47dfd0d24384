"""Integrity checks over the stored tables: declared constraints, unique
keys and foreign keys, and the nightly audit that summarises them.

Parquet enforces none of the database's constraints, so these checks find
the rows that break them.  Each check is one pass per table: constraint
rules become an array of rule names per row that is exploded; unique and
reference checks aggregate per key value before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import (ACTOR_TYPES, DELIVERY_TYPES, ORDER_STATUSES, PAYMENT_STATUSES, ROLES, SCHEMAS,
                               STORED_TABLES, VEHICLE_TYPES, key_column, not_null_columns)

col = F.col

# Longest allowed text of the id columns, wherever they occur.
ID_LENGTHS = {"order_id": 30, "customer_id": 22, "restaurant_id": 20, "item_id": 20}

# Enumerated columns per table and their allowed values (exact text).
ENUMS = {
    "accounts": {"role": ROLES},
    "drivers": {"vehicle_type": VEHICLE_TYPES},
    "delivery_orders": {"order_status": ORDER_STATUSES, "delivery_type": DELIVERY_TYPES,
                        "payment_status": PAYMENT_STATUSES},
    "order_status_history": {"old_status": ORDER_STATUSES, "new_status": ORDER_STATUSES,
                             "actor_type": ACTOR_TYPES},
}

MONEY_COLUMNS = ["subtotal", "tax", "delivery_fee", "discount", "total_amount"]

# Unique columns besides each table's key.
UNIQUE = {
    "drivers": ["user_id"],
    "accounts": ["public_id", "username", "email"],
    "customers": ["phone_number", "email"],
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("accounts", "restaurant_id", "restaurants", "restaurant_id"),
    ("menu_items", "restaurant_id", "restaurants", "restaurant_id"),
    ("delivery_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("drivers", "user_id", "accounts", "user_id"),
    ("customers", "user_id", "accounts", "user_id"),
    ("order_status_history", "changed_by", "accounts", "user_id"),
    ("addresses", "customer_id", "customers", "customer_id"),
    ("delivery_orders", "customer_id", "customers", "customer_id"),
    ("delivery_orders", "address_id", "addresses", "address_id"),
    ("delivery_orders", "driver_id", "drivers", "driver_id"),
    ("order_status_history", "driver_id", "drivers", "driver_id"),
    ("order_items", "order_id", "delivery_orders", "order_id"),
    ("order_status_history", "order_id", "delivery_orders", "order_id"),
    ("order_items", "item_id", "menu_items", "item_id"),
]


def _range_rules(table: str) -> list[tuple[str, object]]:
    """(rule, builder of the violation) for range checks; a NULL value passes."""
    if table == "drivers":
        return [("rating_range", lambda: (col("rating") < 0) | (col("rating") > 5))]
    if table == "delivery_orders":
        rules = [("driver_rating_range", lambda: (col("driver_rating") < 1) | (col("driver_rating") > 5))]
        return rules + [(f"{c}_range", lambda c=c: col(c) < 0) for c in MONEY_COLUMNS]
    if table == "order_items":
        return [("quantity_range", lambda: col("quantity") <= 0), ("unit_price_range", lambda: col("unit_price") < 0)]
    return []


def _rule_specs(table: str) -> list[tuple[str, object]]:
    """(rule name, builder of its violation predicate) for ``table``."""
    names = SCHEMAS[table].fieldNames()
    rules = [(f"{c}_not_null", lambda c=c: col(c).isNull()) for c in not_null_columns(table)]
    rules += [(f"{c}_length", lambda c=c, n=limit: F.length(col(c)) > n)
              for c, limit in ID_LENGTHS.items() if c in names]
    rules += [(f"{c}_enum", lambda c=c, v=values: ~col(c).isin(*v)) for c, values in ENUMS.get(table, {}).items()]
    rules += _range_rules(table)
    if table == "order_status_history":
        rules.append(("status_unchanged", lambda: col("old_status") == col("new_status")))
    return rules


def constraint_rule_names(table: str) -> list[str]:
    return [name for name, _ in _rule_specs(table)]


def constraint_rules(table: str) -> list[tuple[str, Column]]:
    """Every (rule name, violation predicate) declared for ``table``."""
    return [(name, build()) for name, build in _rule_specs(table)]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, rule) for each broken rule of each row."""
    parts = []
    for table in STORED_TABLES:
        rules = constraint_rules(table)
        broken = F.array_compact(F.array(*[F.when(F.coalesce(v, F.lit(False)), F.lit(r)) for r, v in rules]))
        parts.append(tables[table].select(F.lit(table).alias("table_name"),
                                          col(key_column(table)).cast("string").alias("key_value"),
                                          F.explode(broken).alias("rule")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, occurrences) for key values held by
    two or more rows; NULL never collides."""
    parts = []
    for table in STORED_TABLES:
        for column in [key_column(table)] + UNIQUE.get(table, []):
            parts.append(tables[table].filter(col(column).isNotNull()).groupBy(column)
                         .agg(F.count(F.lit(1)).alias("occurrences")).filter(col("occurrences") > 1)
                         .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 col(column).cast("string").alias("value"), "occurrences"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, rows) for non-NULL foreign key values
    without a parent row.  Children are counted per value first, so the
    anti-join meets one row per distinct value."""
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        counts = (tables[child].filter(col(ccol).isNotNull()).groupBy(ccol)
                  .agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(col(pcol).alias(ccol)).filter(col(ccol).isNotNull())
        parts.append(counts.join(parents, ccol, "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"),
                             col(ccol).cast("string").alias("value"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def rule_catalog(spark) -> DataFrame:
    """Every rule of the three checks as (table_name, check_kind, rule)."""
    rows = []
    for table in STORED_TABLES:
        rows += [(table, "constraint", r) for r in constraint_rule_names(table)]
        rows += [(table, "unique", c) for c in [key_column(table)] + UNIQUE.get(table, [])]
    rows += [(child, "reference", ccol) for child, ccol, _, _ in REFERENCES]
    return spark.createDataFrame(rows, "table_name string, check_kind string, rule string")


def integrity_summary(catalog: DataFrame, constraints: DataFrame, unique: DataFrame,
                      references: DataFrame) -> DataFrame:
    """Violations per rule, zero for rules nothing broke."""
    counts = reduce(lambda a, b: a.unionByName(b), [
        constraints.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("check_kind", F.lit("constraint")),
        unique.groupBy("table_name", col("column_name").alias("rule")).agg(F.sum("occurrences").alias("n"))
        .withColumn("check_kind", F.lit("unique")),
        references.groupBy("table_name", col("column_name").alias("rule")).agg(F.sum("rows").alias("n"))
        .withColumn("check_kind", F.lit("reference")),
    ])
    return (catalog.join(counts, ["table_name", "check_kind", "rule"], "left")
            .select("table_name", "check_kind", "rule", F.coalesce(col("n"), F.lit(0)).cast("long").alias("violations")))


CHECK_UNIQUE_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t in STORED_TABLES for c in [SCHEMAS[t].fields[0].name] + UNIQUE.get(t, [])) + "\n)"

CHECK_REFERENCES_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{ch}' AS table_name, '{cc}' AS column_name, CAST(c.{cc} AS VARCHAR) AS value, count(*)::BIGINT AS rows "
    f"FROM {ch} c WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM {pa} WHERE {pc} IS NOT NULL) "
    f"GROUP BY c.{cc}"
    for ch, cc, pa, pc in REFERENCES) + "\n)"


def _constraint_sql() -> str:
    """The constraint check as DuckDB SQL, one SELECT per (table, rule)."""
    def quoted(values):
        return ", ".join(f"'{v}'" for v in values)

    selects = []
    for t in STORED_TABLES:
        names = SCHEMAS[t].fieldNames()
        key = names[0]
        preds = [(f"{c}_not_null", f"{c} IS NULL") for c in not_null_columns(t)]
        preds += [(f"{c}_length", f"length({c}) > {n}") for c, n in ID_LENGTHS.items() if c in names]
        preds += [(f"{c}_enum", f"{c} NOT IN ({quoted(v)})") for c, v in ENUMS.get(t, {}).items()]
        if t == "drivers":
            preds.append(("rating_range", "rating < 0 OR rating > 5"))
        if t == "delivery_orders":
            preds.append(("driver_rating_range", "driver_rating < 1 OR driver_rating > 5"))
            preds += [(f"{c}_range", f"{c} < 0") for c in MONEY_COLUMNS]
        if t == "order_items":
            preds += [("quantity_range", "quantity <= 0"), ("unit_price_range", "unit_price < 0")]
        if t == "order_status_history":
            preds.append(("status_unchanged", "old_status = new_status"))
        selects += [f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS key_value, '{r}' AS rule "
                    f"FROM {t} WHERE coalesce({p}, false)" for r, p in preds]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(selects) + "\n)"


CHECK_CONSTRAINTS_SQL = _constraint_sql()


def _audit_sql() -> str:
    """The per-rule audit summary as DuckDB SQL: every rule of the catalog,
    with the violations found by the three checks (0 when none)."""
    catalog = []
    for table in STORED_TABLES:
        catalog += [(table, "constraint", r) for r in constraint_rule_names(table)]
        catalog += [(table, "unique", c) for c in [key_column(table)] + UNIQUE.get(table, [])]
    catalog += [(child, "reference", ccol) for child, ccol, _, _ in REFERENCES]
    values = ",\n".join(f"('{t}', '{k}', '{r}')" for t, k, r in catalog)
    return f"""
WITH catalog(table_name, check_kind, rule) AS (VALUES
{values}),
c AS (SELECT table_name, 'constraint' AS check_kind, rule, count(*) AS n FROM ({CHECK_CONSTRAINTS_SQL}) GROUP BY 1, 3),
u AS (SELECT table_name, 'unique' AS check_kind, column_name AS rule, sum(occurrences) AS n FROM ({CHECK_UNIQUE_SQL}) GROUP BY 1, 3),
r AS (SELECT table_name, 'reference' AS check_kind, column_name AS rule, sum(rows) AS n FROM ({CHECK_REFERENCES_SQL}) GROUP BY 1, 3),
allc AS (SELECT * FROM c UNION ALL SELECT * FROM u UNION ALL SELECT * FROM r)
SELECT k.table_name, k.check_kind, k.rule, coalesce(a.n, 0)::BIGINT AS violations
FROM catalog k LEFT JOIN allc a ON k.table_name = a.table_name AND k.check_kind = a.check_kind AND k.rule = a.rule
"""


INTEGRITY_AUDIT_SQL = _audit_sql()
