"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the text's shingle hashes have
it.  Fingerprints are cut into segments and each becomes the vector of its
segments' bit counts.  One differing bit changes one count by one, so the
Manhattan distance of two vectors is never above the number of differing
bits: all near pairs lie within reach on the grid of vectors, and the few
pairs found there are verified on the fingerprints themselves.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..functions.graph import connected_components
from .common import checkpointed

SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
_LOW_BITS = 0x5555555555555555  # of every segment of two bits
_BLOCK = 1 << 16  # shingle hashes added up at a time
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a text without words.  A text of
    fewer words than a shingle is one shingle."""
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        ones += np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _segment_counts(bits: Column) -> Column:
    """Number of bits set in every segment of two bits, in the segment's place."""
    upper = F.shiftrightunsigned(bits, 1)
    odd, both = bits.bitwiseXOR(upper).bitwiseAND(_LOW_BITS), bits.bitwiseAND(upper).bitwiseAND(_LOW_BITS)
    return odd.bitwiseOR(F.shiftleft(both, 1))


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def with_cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint with the cells within one step of its vector of counts.

    Two vectors at most two steps apart share a cell within one step of both,
    so equal cells bring all pairs within two steps together.
    """
    # Changing a count's last bit turns 0 into 1 and back; changing both turns 1 into 2 and back.
    steps = [(_signed(1 << s), _signed(2 << s), True) for s in range(0, 64, 2)] + [(_signed(3 << s), _signed(3 << s), False) for s in range(0, 64, 2)]
    listed = F.array(*[F.struct(F.lit(flip).cast("long").alias("flip"), F.lit(mask).cast("long").alias("mask"), F.lit(clear).alias("clear"))
                       for flip, mask, clear in steps])
    possible = F.filter(listed, lambda step: (F.col("_own").bitwiseAND(step["mask"]) == 0) == step["clear"])
    cells = F.concat(F.array("_own"), F.transform(possible, lambda step: F.col("_own").bitwiseXOR(step["flip"])))
    return (prints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("_own"))
            .select("fingerprint", F.explode(cells).alias("cell")))


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a < b) of distinct ``fingerprint`` values that differ in at most
    ``max_distance`` bits (2 at most)."""
    if max_distance > 2:
        raise ValueError("cells within one step find distances up to 2")
    placed = with_cells(prints)
    other = placed.select(F.col("fingerprint").alias("b"), "cell")
    return (placed.withColumnRenamed("fingerprint", "a").join(other, "cell")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b").distinct())


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """doc_id, hash of the text, fingerprint and component of every row."""
    marked = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text", shingle).alias("fingerprint")))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    near = near_fingerprints(prints, max_distance)
    ends = prints.select(F.col("fingerprint").alias("b"), F.col("least").alias("least_b"))
    links = (near.join(prints.withColumnRenamed("fingerprint", "a"), "a").join(ends, "b")
             .select(F.col("least").alias("a"), F.col("least_b").alias("b")))
    groups = connected_components(links)
    named = (prints.join(groups, F.col("least") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "least").alias("component_id")))
    return marked.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits, its own included.  Texts without words
    (NULL, empty) have fingerprint zero and are linked like any other.  Equal
    fingerprints are joined into one before pairs are searched, so copies
    make no pairs.  Repeated rows each give a row; an empty table gives none.
    """
    return _grouped(docs, shingle, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each component, with its smallest doc_id, columns unchanged.

    Where several rows have that id, one of them stays; an id with different
    texts may stay once for each component.  Rows without an id all stay."""
    first = (_grouped(docs, shingle, max_distance).where(F.col("doc_id") == F.col("component_id"))
             .groupBy("component_id").agg(F.min("text_hash").alias("text_hash")))
    # A struct keeps the columns apart from those of the join.
    rows = docs.where("doc_id is not null").select(F.struct("*").alias("row"))
    kept = (rows.join(first, (F.col("row.doc_id") == F.col("component_id")) & (F.xxhash64("row.text") == F.col("text_hash")))
            .dropDuplicates(["component_id"]).select("row.*"))
    return kept.unionByName(docs.where("doc_id is null"))
