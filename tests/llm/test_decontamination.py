"""Benchmark items in documents: whole, re-parameterised, and look-alikes."""

import random

import pytest

from plateflow.llm.decontamination import benchmark_leaks, remove_leaks

# Made-up questions and documents.
ITEM = "Yesterday Anna drove 120 km to the harbour with Tom and then Anna walked 3 miles along the windy shore before lunch."
OTHER = "The committee considered several unusual proposals about regional fisheries before adjourning until spring arrives."
FILL = "Nothing of interest happened in this paragraph about gardening tools. "


def docs(spark):
    swapped = ITEM.replace("Anna", "Berta").replace("Tom", "Karl").replace("120 km", "75 km").replace("3 miles", "9 miles")
    mixed = ITEM.replace("drove", "drove", 1).replace("then Anna", "then Berta")
    texts = [FILL + ITEM + FILL, FILL * 40 + swapped, mixed, FILL * 3, None, "", OTHER.upper(), FILL + OTHER[:60],
             OTHER.replace("regional", "local"), OTHER + " " + ITEM, "short one", "a short one here"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")


def test_items_are_found_with_other_values(spark):
    bench = spark.createDataFrame([(1, ITEM), (2, OTHER), (2, OTHER), (3, None), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs(spark), bench).collect()}
    assert set(got) == {(0, 1), (1, 1), (6, 2), (9, 1), (9, 2)}
    assert got[1, 1].reworded and not got[0, 1].reworded and got[0, 1].n_slots >= 5
    clean = remove_leaks(docs(spark), bench)
    assert clean.columns == ["doc_id", "text", "item_id"]
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5, 7, 8, 10, 11]


def test_short_items_and_empty_tables(spark):
    bench = spark.createDataFrame([(1, "Short one!"), (2, "12 13")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks(docs(spark), bench).collect()] == [(10, 1)]
    assert benchmark_leaks(docs(spark).limit(0), bench).count() == 0
    assert benchmark_leaks(docs(spark), bench.limit(0)).count() == 0


def test_an_earlier_likeness_does_not_hide_an_item(spark):
    # Made-up sentences with the item's templates and other values around it.
    before = "On Monday we heard that then Tom drove 80 km to the harbour with Karl and slept. "
    after = " Later on Berta walked 7 miles along the windy shore before lunch."
    edited = ITEM.replace("Anna drove", "Anna " + "as nobody had expected " * 12 + "drove")
    texts = [before + ITEM, ITEM + after, before + FILL * 9 + ITEM + after, before + after, before * 30 + ITEM, edited]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in benchmark_leaks(df, spark.createDataFrame([(1, ITEM)], "item_id long, text string")).collect()}
    assert set(got) == {0, 1, 2, 4, 5}
    assert not any(r.reworded for r in got.values())


def test_names_that_open_sentences_may_change(spark):
    # A made-up question with other people, and the same in other letters.
    item = "Two friends share fruit. Tom gives Anna 3 apples. Mary takes 5 pears from the basket. How many pieces are left?"
    other = item.replace("Tom", "Karl").replace("Anna", "Berta").replace("Mary", "Lena")
    texts = [FILL + other, other.replace("fruit. Karl", "fruit, Karl"), item.replace("Tom", "tom").replace("Mary", "mary"), FILL]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in benchmark_leaks(df, bench).collect()) == [0, 1, 2]


# A made-up item of 40 plain words, and as many others as a test asks for.
LONG = ("quiet harbour lights guided several tired sailors towards narrow stone steps where patient relatives waited holding lanterns while "
        "church bells announced another safe return after seven stormy weeks spent catching silver herring beyond those distant northern islands together again")


@pytest.mark.parametrize("between", [10, 60, 200, 5000])
def test_items_split_by_other_words_are_found(spark, between):
    words = LONG.split(" ")
    filler = " ".join(f"filler{chr(97 + i % 26)}" for i in range(between))
    text = " ".join(words[:20]) + " " + filler + " " + " ".join(words[20:])
    df = spark.createDataFrame([(1, text), (2, filler), (3, " ".join(words[:20]) + " " + filler)], "doc_id long, text string")
    got = benchmark_leaks(df, spark.createDataFrame([(1, LONG)], "item_id long, text string")).collect()
    assert [(r.doc_id, round(r.share, 2)) for r in got] == [(1, 0.89)]


def test_leaks_equal_a_plain_search(spark):
    """Without names, numbers and units, a leak is a document with 80 % of the
    item's distinct five-word runs."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    vocabulary = [w for w in vocabulary if w not in ("h", "m", "g", "a")]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(rng.randrange(5, 50)) for _ in range(25)]
    docs = []
    for _ in range(150):
        parts, item = text(rng.randrange(80)), list(rng.choice(items))
        for _ in range(rng.randrange(4)):  # edits, some of which leave too little
            at = rng.randrange(len(item))
            item[at:at + rng.randrange(2)] = text(rng.choice([1, 1, 70]))
        docs.append(parts + item + text(rng.randrange(20)))
    runs = lambda words: {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if len(runs(item) & runs(doc)) >= 0.8 * len(runs(item)) - 1e-9}
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{key} long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert 30 < len(want) < 150 and got == want
