"""Quality counts against brute force, and limits that follow the group."""

import random
import re

from plateflow.llm.quality_rules import apply_quality_rules, count_text, keep_good_documents


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_counts_equal_brute_force():
    rng = random.Random(1)
    texts = [None, "", " \n ", "é x #   y\x1cz", "a " * 30, "a b c d e f g h\n" * 2]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "\x0b"]) for _ in range(rng.randrange(200))) for _ in range(300)]
    for text in texts:
        assert count_text(text and text.encode()) == brute(text), repr(text)


def made_up(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(60)]
        if i % 10 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), None if i % 2 else "en", "s", 1))
    rows += [(1000, None, "en", "s", 1), (1001, "", None, None, 1), (1002, "word " * 50, "en", "s", 1), (3, rows[3][1], None, "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")


def test_outliers_of_a_group_are_rejected(spark):
    docs = made_up(spark)
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == 404
    for r in rows:
        assert r.base_failed == (r.doc_id >= 1000)
        assert r.kept == (r.doc_id < 1000 and r.doc_id % 10 != 0), r
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 361
    assert apply_quality_rules(docs.limit(0)).count() == 0
