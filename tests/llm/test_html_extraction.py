"""Blocks, gradients of the labeller, and main text of unseen pages."""

import random

import numpy as np
import pytest

from plateflow.llm.html_blocks import read_blocks
from plateflow.llm.html_extraction import BlockLabeller, block_vectors, extract_main_text, train_labeller
from plateflow.llm.training_pages import MAIN_MARK, made_up_page

WORDS = ("the quick brown fox jumps over a lazy dog. " * 20 + "und der kleine Hund läuft schnell nach Hause, wo er schläft. " * 20).split(" ")


@pytest.fixture(scope="module")
def model():
    return train_labeller(WORDS)


def test_blocks_of_awkward_markup():
    page = """<!doctype html><title>no</title><script>var a="</p><b>";</script><style>p{}</style><!-- <p>no</p> -->
    <div class='post main-text'><p>One <b>bo</b>ld&amp;&nbsp;x\n\n y<br>two<p>a < b <a href="x>y">link</a></div></i>
    <p title="open>tail <textarea>"""
    blocks = read_blocks(page)
    assert [b.text for b in blocks] == ["One bold& x y", "two", "a < b link", "tail"]
    assert blocks[0].path == ("div", ".post", ".main", ".text", "p") and 0 < blocks[2].linked < 1
    assert read_blocks(None) == read_blocks("") == read_blocks("<script>never closed") == []


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    model = BlockLabeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, lengths = rng.random((5, 3, model.weights["in0"].shape[0])), np.array([5, 3, 1])
    labels = rng.integers(0, 2, (5, 3)).astype(float)
    inside = np.arange(5)[:, None] < lengths

    def loss():
        odds = model.odds(x, lengths)[0]
        return ((np.log1p(np.exp(odds)) - labels * odds) * inside).sum() / inside.sum()
    slopes = model.gradients(x, lengths, labels)
    for name, slope in slopes.items():
        at = tuple(int(rng.integers(n)) for n in slope.shape)
        model.weights[name][at] += 0.01
        up = loss()
        model.weights[name][at] -= 0.02
        down = loss()
        model.weights[name][at] += 0.01
        assert abs((up - down) / 0.02 - slope[at]) < 1e-4, name


def test_blocks_of_unseen_pages_are_told_apart(model):
    rng, right, total = random.Random(77), 0, 0
    for _ in range(150):
        blocks = read_blocks(made_up_page(WORDS, rng), MAIN_MARK)
        want = [[n for n in b.path if n[0] == "*"][-1:] == ["*1"] for b in blocks]
        right += (model.label([block_vectors(blocks)])[0] == want).sum()
        total += len(want)
    assert right / total > 0.98


def test_page_rows(spark, model):
    body = "".join(f"<p>Paragraph {i} tells &amp; shows.</p>" for i in range(3000))
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>{}"
            "<footer>&copy; site</footer></body></html>")
    rows = [(1, page.format("<article><h1>Head</h1><p>Text  here.</p></article>"), "u", 0), (2, None, "u", 0), (3, "", "u", 0),
            (4, page.format(f"<article>{body}</article>"), None, 0), (4, None, "u", 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text int")
    got = [tuple(r) for r in extract_main_text(pages, model).collect()]
    assert got[0] == (1, "u", "Head Text here.", 15) and got[1] == (2, "u", "", 0) and got[2] == (3, "u", "", 0)
    assert got[3][2] == " ".join(f"Paragraph {i} tells & shows." for i in range(3000)) and len(got) == 5
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_may_use_the_attributes_of_training_pages(spark, model):
    article = "<p>First part of the story.</p><p>Second part of it, which is longer than the first.</p>"
    pages = [f"<body><nav><a href=/>Home</a></nav><article {mark}>{article}</article><footer>&copy; site</footer></body>"
             for mark in ('data-main-image="x.jpg"', "data-main='0'", "data-main", 'data-main="', 'data-main=""', "")]
    df = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df, model).collect()}
    want = "First part of the story. Second part of it, which is longer than the first."
    assert [got[i] for i in (0, 1, 2, 4, 5)] == [want] * 5 and len(got) == 6


def test_every_word_of_a_block_counts():
    middle = " ".join(["word"] * 20 + ["cookies"] * 5 + ["word"] * 20)
    a, b = (block_vectors(read_blocks(f"<p>{t}</p>"))[0] for t in (middle, middle.replace("cookies", "word")))
    assert (a != b).any()


def test_hand_made_pages_give_the_expected_text(spark, model):
    # Pages made up for the test, each with the text a reader would call the article.
    story = "It rained for three days. Then the river rose &amp; the bridge closed."
    cases = [
        (f"<html><body><div class='menu'><a href=/a>Home</a> <a href=/b>News</a></div><div class='content'><h1>Flood</h1><p>{story}</p>"
         "<ul><li>Stay inside.</li></ul></div><div id='comments'><p>Thanks for the report! Reply</p></div></body></html>",
         "Flood It rained for three days. Then the river rose & the bridge closed. Stay inside."),
        (f"<body><header>Town paper</header><main><h2>Flood</h2><p>{story}</p></main><aside><p>Related articles</p></aside>"
         "<form><label>Email</label><button>Subscribe</button></form></body>",
         "Flood It rained for three days. Then the river rose & the bridge closed."),
    ]
    df = spark.createDataFrame([(i, "u", page) for i, (page, _) in enumerate(cases)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(df, model).collect()} == {i: text for i, (_, text) in enumerate(cases)}
