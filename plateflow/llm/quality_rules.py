"""Quality rules whose limits follow the corpus.

Counts of each document are turned into shares, and the quantiles of every
share are sketched for each language and source.  Sketches merge, so each
task sends one small sketch per group however many rows the group has.  A
document is kept if none of its shares lies far outside its own group's
usual range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import checkpointed

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Shares held to the group's range, each with the least spread it is judged
# by: a group in which nearly all documents agree still allows this much.
SHARES = {"symbols": 0.02, "repeated": 0.07, "repeated_lines": 0.05, "word_length": 1.0}
SPREADS = 4.0  # distance from the middle half of the group, in spreads


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by ``window``-word runs that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.uint64)
    # Pairs, fours and eights of words: a hash per run of words.
    run, size = ids, 1
    with np.errstate(over="ignore"):
        while size < window:
            run = (run[:-size] ^ (run[:-size] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + \
                (run[size:] ^ (run[size:] >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
            size *= 2
    order = np.argsort(run, kind="stable")
    same = run[order][1:] == run[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts, seen = np.flatnonzero(again), {}
    for s in starts.tolist():  # hashes may collide, words do not
        seen.setdefault(ids[s:s + window].tobytes(), []).append(s)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for places in seen.values():
        if len(places) > 1:
            np.add.at(covered, places, 1)
            np.add.at(covered, np.array(places) + window, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def count_text(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for one UTF-8 text; zeros for NULL."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(text.translate(None, SPACE).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    rows = [count_text(t.as_py()) for t in text.cast(pa.binary())]
    columns = list(zip(*rows)) or [()] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "repeated": F.col("n_repeat_words") / words,
            "repeated_lines": F.col("n_dup_lines") / words,
            "word_length": F.col("word_chars") / words}


def group_limits(counted: DataFrame, groups: list[str]) -> DataFrame:
    """Lowest and highest usual value of every share in each group, from
    mergeable quantile sketches over the documents that pass the base rules."""
    sketches = (counted.where(~F.col("base_failed")).groupBy(*groups)
                .agg(*[F.kll_sketch_agg_double(share.cast("double")).alias(name) for name, share in _shares().items()]))
    quartiles = sketches.select(*groups, *[
        F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.25), F.lit(0.75))).alias(name) for name in SHARES])
    limits = []
    for name, least in SHARES.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = SPREADS * F.greatest(high - low, F.lit(least))
        limits += [(low - reach).alias(f"_{name}_low"), (high + reach).alias(f"_{name}_high")]
    return quartiles.select(*groups, *limits)


def apply_quality_rules(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts and verdict (``base_failed``, ``kept``) of every document.

    Returns doc_id, the group columns, ``COUNTS`` and the verdicts.  A text
    that is NULL, empty or has under ``MIN_WORDS`` words fails the base
    rules.  NULL languages and sources form groups of their own; repeated
    rows are judged alike; an empty table gives no rows.
    """
    names = [f"_group{i}" for i in range(len(groups))]
    counted = docs.select("doc_id", *[F.col(g).cast("string").alias(n) for g, n in zip(groups, names)],
                          text_counts("text").alias("_counts"))
    counted = checkpointed(counted.select("doc_id", *names, "_counts.*").withColumn("base_failed", (
        F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))
    limits = group_limits(counted, names)
    same = [F.col(f"a.{n}").eqNullSafe(F.col(f"b.{n}")) for n in names]
    inside = F.lit(True)
    for name, share in _shares().items():
        inside = inside & share.between(F.col(f"_{name}_low"), F.col(f"_{name}_high"))
    return (counted.alias("a").join(limits.alias("b"), same, "left")
            .select("doc_id", *[F.col(f"a.{n}").alias(g) for g, n in zip(groups, names)], *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")))


def keep_good_documents(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with unchanged columns.

    Rows are matched by doc_id; should an id be repeated, its rows stay if
    one of them passes.
    """
    rejected = (apply_quality_rules(docs, groups).groupBy("doc_id").agg(F.max("kept").alias("_kept"))
                .where(~F.col("_kept")).select(F.col("doc_id").alias("_rejected")))
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")
