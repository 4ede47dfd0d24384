"""Consecutive ids for new rows, as SERIAL columns give.

Rows are numbered in a stated total order over the whole input with
``global_position`` (range partitions plus per-partition offsets), so no
single task numbers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import global_position
from ..functions.scalars import zero_padded

col = F.col


def assign_ids(rows: DataFrame, order: list[Column], start: int = 1, id_col: str = "new_id") -> DataFrame:
    """``id_col`` = start + position - 1 in ``order`` (a total order)."""
    ranked = global_position(rows, order, "_pf_pos")
    return ranked.withColumn(id_col, (F.lit(int(start)) + col("_pf_pos") - 1).cast("long")).drop("_pf_pos")


def next_id(table: DataFrame, key: str) -> int:
    """One more than the largest stored id (1 for an empty table)."""
    top = table.agg(F.max(key)).first()[0]
    return int(top or 0) + 1


def request_labels(requests: DataFrame, start: int = 1, prefix: str = "REQ-", width: int = 10) -> DataFrame:
    """New ids for the distinct request ids of a feed, by (requested_at,
    request_id), with labels ``prefix`` + id zero-padded to ``width``."""
    distinct = requests.select("request_id", "requested_at").dropDuplicates(["request_id"])
    numbered = assign_ids(distinct, [col("requested_at").asc(), col("request_id").asc()], start)
    return numbered.select("request_id", "new_id",
                           F.concat(F.lit(prefix), zero_padded(col("new_id").cast("string"), width)).alias("label"))


ASSIGN_IDS_SQL = """
SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id)::BIGINT AS new_id,
       'REQ-' || lpad(CAST(row_number() OVER (ORDER BY requested_at, request_id) AS VARCHAR), 10, '0') AS label
FROM (SELECT DISTINCT request_id, requested_at FROM order_requests)
"""
