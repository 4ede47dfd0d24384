"""Document quality scores from a sparse ensemble of rules.

A small forest of shallow trees proposes rules: every path from a root is a
conjunction of limits on text statistics.  A logistic regression with a lasso
penalty weighs the rules and drops most of them.  What remains is compiled to
one Spark column expression, so scoring needs neither Python nor the model.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

TRAINING_ROWS = 20_000  # labelled documents a model is fitted on, at most
TREES, DEPTH = 20, 3
PENALTY = 0.001

Condition = tuple[str, str, float]  # statistic, "<=" or ">", limit


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text that rules may use; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    n_words, chars = F.size(words), F.greatest(F.length(text), F.lit(1))
    lines = F.split(text, "\n")
    return {
        "log_words": F.log1p(n_words.cast("double")),
        "word_length": F.length(text) / n_words,
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>@{}\[\]=~^\\]")) / chars,
        "exclamations": F.regexp_count(text, F.lit("[!?]")) / chars,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit(r"\p{N}")) / chars,
        "repeated_next": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s\1(?!\S)")) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of good quality: ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self) -> Column:
        """Score between 0 and 1 from the statistics' columns."""
        odds = F.lit(self.intercept)
        for conditions, weight in self.rules:
            odds = odds + F.when(_holds(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def _holds(conditions: tuple[Condition, ...]) -> Column:
    held = F.lit(True)
    for name, side, limit in conditions:
        held = held & (F.col(name) <= limit if side == "<=" else F.col(name) > limit)
    return held


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path below a root in the printed form of a forest, as conditions;
    a path keeps only its tightest limit of each kind."""
    paths, path = set(), []
    for m in re.finditer(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        depth, feature, side, limit = len(m[1]), names[int(m[2])], m[3], float(m[4])
        path = [p for p in path if p[0] < depth] + [(depth, feature, side, limit)]
        tight: dict[tuple[str, str], float] = {}
        for _, name, way, value in path:
            pick = min if way == "<=" else max
            tight[name, way] = pick(tight.get((name, way), value), value)
        paths.add(tuple(sorted((name, way, value) for (name, way), value in tight.items())))
    return paths


def fit_rules(labelled: DataFrame, names: list[str], seed: int = 7) -> RuleModel:
    """Fit a model on rows with the statistics ``names`` and ``label`` (0 or 1).

    With a single class the score is that class's share, with one row of
    each class assumed beside the given ones; without rows it is 0.5."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    prior = RuleModel(math.log((good + 1) / (bad + 1)))
    if not good or not bad:
        return prior
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(tree_paths(forest.toDebugString, names))
    if not rules:
        return prior
    holds = labelled.select("label", *[_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=holds.columns[1:], outputCol="features").transform(holds).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(held.cache())
    held.unpersist()
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((r, w) for r, w in zip(rules, weights) if abs(w) > 1e-6))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by their id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learnt from ``labels`` (doc_id, quality).

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    At most ``TRAINING_ROWS`` labelled documents, spread evenly by a hash of
    their id, are learnt from.  NULL and empty texts get a score like any
    other; repeated rows are scored alike; an empty table gives no rows.
    """
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    measured = checkpointed(docs.select("doc_id", *[c.cast("double").alias(n) for n, c in statistics.items()]))
    known = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
             .where(~is_held_out(F.col("doc_id"))))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS)
    model = fit_rules(checkpointed(measured.join(sample, "doc_id").select("label", *names)).coalesce(8), names)
    return (measured.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                            model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
