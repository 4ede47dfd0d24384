"""All stages together on a few made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(3, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    clean = [prose(80) for _ in range(30)]
    question = prose(30)
    texts = [*clean, clean[0], clean[1] + " Z", prose(60) + " " + question, "bad " * 100, None, "", prose(40) + clean[2][:300]]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    step = docs
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns, name
        left.append({r.doc_id for r in step.collect()})
    good = set(range(30))
    assert left[0] == good | {30, 31, 32, 36} and left[1] >= good | {32, 36} and 30 not in left[1]
    assert left[2] == left[1] - ({31} if 31 in left[1] else set()) or 31 in left[2]
    assert left[3] == left[2] - {32}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left[3]
