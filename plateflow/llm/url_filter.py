"""Allow and block lists of web addresses, checked through a Bloom filter.

A listed address is a host and the start of a path.  It covers its host, all
subdomains and every path that begins with its own.  Each URL is broken into
the addresses that could be listed for it; those that pass a blocked Bloom
filter of the list go on to an exact hash join with the list, which removes
the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the Bloom filter: bits set per address, addresses per 64-bit
# block it is sized for, and the most blocks (512 KB) it may have.  A longer
# list makes more false positives, which the exact join removes.
BITS_PER_KEY = 4
KEYS_PER_BLOCK = 4
MAX_BLOCKS = 65_536

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for NULL or a URL without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(key: Column, n_blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks) if isinstance(n_blocks, int) else n_blocks)


def _mask(key: Column) -> Column:
    """The bits that ``key`` sets in its block."""
    bits, mask = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_filter(listed: DataFrame, key: str) -> tuple[DataFrame, int]:
    """One row with the filter's blocks as an array of 64-bit words, and the
    number of blocks.  Blocks are filled by ``bit_or`` in a distributed
    aggregation; at most ``MAX_BLOCKS`` of them meet in the final array."""
    n_blocks = min(MAX_BLOCKS, max(1, listed.count() // KEYS_PER_BLOCK + 1))
    filled = listed.groupBy(_block(F.col(key), n_blocks).alias("block")).agg(F.bit_or(_mask(F.col(key))).alias("word"))
    words = filled.agg(F.map_from_entries(F.collect_list(F.struct("block", "word"))).alias("words"))
    every = F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))
    return words.select(F.transform(every, lambda b: F.coalesce(F.try_element_at("words", b), F.lit(0).cast("long")))
                        .alias("words")), n_blocks


def candidate_addresses(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every address that could be listed for a URL: each suffix of the host at
    a label, followed by each start of the path with a listed length."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths])
    starts = F.filter(starts, lambda s: s.isNotNull())
    return F.when(host != "", F.flatten(F.transform(
        suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the longest fitting list entry as ``rule``
    and the ``verdict``.

    ``listed`` has the columns host, path and verdict (allow or block).  If an
    address is listed twice, block wins.  A URL without an entry, a NULL URL
    and one without a host have rule NULL and the ``default`` verdict.  Every
    input row gives one row, repeated rows included; columns of ``pages``
    named like an added one are replaced.
    """
    rules = (listed.select(F.concat("host", "path").alias("_address"), F.length("path").alias("_length"), "verdict")
             .groupBy("_address", "_length").agg(F.max("verdict").alias("_verdict")))
    # Distinct lengths of listed paths: a handful of numbers, however long the list.
    lengths = sorted(r[0] for r in rules.select("_length").distinct().collect())
    if not lengths:
        lengths = [0]
    words, n_blocks = bloom_filter(rules, "_address")
    words = words.scalar()

    def may_be_listed(address: Column) -> Column:
        mask = _mask(address)
        return F.element_at(words, (_block(address, n_blocks) + 1).cast("int")).bitwiseAND(mask) == mask

    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in added]
    cut = (pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
           .select(*kept, "host", "path", F.monotonically_increasing_id().alias("_row")))
    # Every row also keeps one address that no host can have, so that it stays
    # when nothing listed fits, on a join key of its own.
    own = F.concat(F.lit("#"), F.col("_row").cast("string"))
    hits = cut.withColumn("_address", F.explode(F.array_append(
        candidate_addresses(F.col("host"), F.col("path"), lengths), own)))
    hits = hits.where(F.col("_address").startswith("#") | may_be_listed(F.col("_address")))
    found = hits.join(rules.drop("_length"), "_address", "left")
    entry = F.when(F.col("_verdict").isNotNull(),
                   F.struct(F.length("_address").alias("n"), F.col("_address").alias("rule"), F.col("_verdict").alias("verdict")))
    best = found.groupBy("_row").agg(F.max(entry).alias("_best"),
                                     *[F.first(c).alias(c) for c in [*kept, "host", "path"]])
    return best.select(*kept, "host", "path", F.col("_best.rule").alias("rule"),
                       F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
