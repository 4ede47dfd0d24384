"""The rule ensemble: path extraction, held-out accuracy and edge cases."""

import random
import zlib

from plateflow.llm.quality_classifier import score_documents, tree_paths


def test_paths_keep_the_tightest_limits():
    text = """Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 0 <= 1.0)
      Predict: 0.0
     Else (feature 0 > 1.0)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 1.0
"""
    assert tree_paths(text, ["a"]) == {(("a", "<=", 2.5),), (("a", "<=", 1.0),), (("a", "<=", 2.5), ("a", ">", 1.0)),
                                       (("a", ">", 2.5),)}


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randrange(20, 80))]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + "$$" for w in words) if bad else " ".join(words), "s"))
        labels.append((i, int(not bad)))
    rows += [(900, None, "s"), (901, "", "s"), (5, rows[5][1], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels + [(900, None)], "doc_id long, quality int")
    got = score_documents(docs, known).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(held) > 90 and sum(r.predicted == int(r.doc_id % 4 != 0) for r in held) / len(held) > 0.97
    assert {r.score for r in score_documents(docs, known.limit(0)).collect()} == {0.5}
    assert score_documents(docs.limit(0), known).count() == 0
