"""Stable placement of records on weighted shards by rendezvous hashing.

Every shard draws a pseudo-random arrival time for a record from the hash of
(record key, shard number), scaled by the shard's weight; the earliest shard
takes the record.  The draw of one shard does not depend on the others, so a
new shard only takes the records for which it is now the earliest, and no
record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed

# Row numbers are given inside this many slices of a shard, side by side.
SLOT_SLICES = 256


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """Shard number (0 to ``len(weights) - 1``) of the record with ``keys``.

    A share of ``weight / sum(weights)`` of the records goes to each shard; a
    shard of weight 0 gets none.  NULL keys count as a value of their own.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative and one must be above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11).cast("double")
            uniform = (bits + F.lit(0.5)) * F.lit(2.0 ** -53)
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("arrival"),
                                  F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def number_slots(df: DataFrame, order: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, by ``order`` within a slice.

    A shard is dealt into slices by row position, not by key, so repeated or
    hot keys cannot fill one slice.  Each slice is numbered by itself and
    moved up by the rows in the slices before it.
    """
    cut = checkpointed(df.withColumn("_slice", F.pmod(F.xxhash64(F.monotonically_increasing_id()),
                                                      F.lit(SLOT_SLICES))))
    counts = cut.groupBy(shard, "_slice").count()
    before = Window.partitionBy(shard).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(shard), F.col("_slice"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_slice").orderBy(order)
    return (cut.withColumn("_row", F.row_number().over(inside))
            .join(starts, [shard, "_slice"])
            .withColumn(slot, F.col("_start") + F.col("_row") - 1)
            .drop("_slice", "_start", "_row"))


def shard_documents(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Shard, slot and size of every document.

    ``grown_shard`` is the document's shard once one more shard of
    ``added_weight`` exists.  ``size`` is the UTF-8 length of the text plus 8
    bytes for the key.  A NULL text has no bytes; repeated documents are each
    placed, on the same shard; an empty table gives no rows.  Other columns
    of ``docs`` are not used.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = [F.col("doc_id")]
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, added_weight]).alias("grown_shard"))
    return number_slots(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, weights: Sequence[float], path: str) -> None:
    """Write whole documents to one folder per shard below ``path``."""
    (docs.withColumn("shard", rendezvous_shard([F.col("doc_id")], weights))
     .write.partitionBy("shard").parquet(path))
