"""Table snapshots as gzipped tab-separated text in the database's COPY text
form, and their lossless reload.

Each field is written as text: NULL as ``\\N``, booleans as ``t``/``f``,
numbers, dates and timestamps in their canonical text.  Backslash, tab,
newline and carriage return inside a value are escaped (``\\\\``, ``\\t``,
``\\n``, ``\\r``), so a line holds exactly one row and a tab always
separates fields.  Encoding and decoding are column expressions; nothing
passes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS

NULL_TEXT = "\\N"
_BOUNDARY = r"(?<!\\)((?:\\\\)*)"  # an even run of backslashes not preceded by another


def encode_field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).otherwise(F.lit("f"))
    elif isinstance(dtype, T.StringType):
        text = c
        for raw, escaped in (("\\\\", "\\\\\\\\"), ("\t", "\\\\t"), ("\n", "\\\\n"), ("\r", "\\\\r")):
            text = F.regexp_replace(text, raw, escaped)
        # Most values hold none of the four characters; test once, replace rarely.
        text = F.when(c.rlike(r"[\\\t\n\r]"), text).otherwise(c)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL_TEXT)).otherwise(text)


def decode_field(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        value = F.when(text == "t", F.lit(True)).when(text == "f", F.lit(False))
    elif isinstance(dtype, T.StringType):
        value = text
        for letter, raw in (("t", "\t"), ("n", "\n"), ("r", "\r")):
            value = F.regexp_replace(value, _BOUNDARY + r"\\" + letter, "$1" + raw)
        value = F.regexp_replace(value, r"\\\\", "\\\\")
        value = F.when(F.instr(text, "\\") > 0, value).otherwise(text)
    else:
        value = text.cast(dtype)
    return F.when(text == F.lit(NULL_TEXT), F.lit(None).cast(dtype)).otherwise(value.cast(dtype))


def encode_rows(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(F.concat_ws("\t", *[encode_field(F.col(f.name), f.dataType) for f in schema.fields])
                     .alias("value"))


def decode_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select([decode_field(F.element_at(parts, i + 1), f.dataType).alias(f.name)
                         for i, f in enumerate(schema.fields)])


def write_snapshot(df: DataFrame, path: str, schema: T.StructType) -> None:
    encode_rows(df, schema).write.mode("overwrite").option("compression", "gzip").text(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return decode_rows(spark.read.text(path), schema)


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every table under ``folder`` and reload it; one row per table
    with the rows written and whether the reload equals the source as a
    multiset of rows."""
    from functools import reduce
    rows = []
    for name, df in tables.items():
        schema = SCHEMAS.get(name, df.schema)
        path = f"{folder}/{name}"
        write_snapshot(df, path, schema)
        back = read_snapshot(spark, path, schema)
        rows.append(compare_multisets(df.select(*schema.fieldNames()), back).select(
            F.lit(name).alias("table_name"), "rows_written", "round_trip_equal"))
    return reduce(lambda a, b: a.unionByName(b), rows)


def compare_multisets(source: DataFrame, back: DataFrame) -> DataFrame:
    """One row: rows in ``back`` and whether both frames hold the same rows
    the same number of times.  Rows are counted +1 / -1 per side and summed
    per distinct row in one aggregation (a single shuffle); any non-zero sum
    is a difference."""
    cols = source.columns
    signed = (source.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1))))
    per_row = signed.groupBy(*cols).agg(F.sum("_side").alias("_net"),
                                        F.sum(F.when(F.col("_side") < 0, 1).otherwise(0)).alias("_back"))
    return per_row.agg(F.coalesce(F.sum("_back"), F.lit(0)).cast("long").alias("rows_written"),
                       (F.coalesce(F.sum(F.abs("_net")), F.lit(0)) == 0).alias("round_trip_equal"))


def _snapshot_sql() -> str:
    from .schemas import STORED_TABLES
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_written, true AS round_trip_equal "
                                f"FROM {t}" for t in STORED_TABLES)


SNAPSHOT_TABLES_SQL = _snapshot_sql()
