"""Main text of web pages by a recurrent labeller of text blocks.

A bidirectional LSTM in numpy reads the blocks of a page in order.  Each block
is a vector of its hashed element path, its hashed words and a few measures;
the states of both directions carry what stands before and after it, so every
block is judged in the context of the whole page.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .html_blocks import Block, read_blocks
from .training_pages import MAIN_MARK, made_up_page

PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 256, 64, 5, 16
SIZE = PATH_SIZE + WORD_SIZE + MEASURES
SAMPLE_PAGES = 200  # pages whose words fill the training pages, at most
SAMPLE_WORDS = 50_000
TRAINING_PAGES, EPOCHS, BATCH = 1200, 10, 32
CELLS = 100_000  # blocks and padding read at a time


@lru_cache(maxsize=100_000)
def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of ``SIZE`` numbers for each block."""
    rows = np.zeros((len(blocks), SIZE), np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for row, block in zip(rows, blocks):
        if (at := paths.get(block.path)) is None:
            at = paths[block.path] = [_bucket(n, PATH_SIZE) for n in block.path if n[0] != "*"]
        row[at] = 1
        words = block.text.split(" ")
        hashed = np.fromiter((_bucket(w, WORD_SIZE) for w in block.text.lower().split(" ")), np.int64)
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = np.bincount(hashed, minlength=WORD_SIZE) / (len(hashed) + 4)
        row[-MEASURES:] = (np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?:", "©" in block.text, 1)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Weights of both directions (0: forwards, 1: backwards) and the output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}
        for way in (0, 1):
            self.weights[f"in{way}"] = rng.normal(0, 0.1, (SIZE, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"back{way}"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def _read(self, x: np.ndarray, way: int, keep: bool) -> tuple[np.ndarray, list]:
        """States after each step of x (steps, pages, SIZE)."""
        steps, pages, _ = x.shape
        h, c = np.zeros((2, pages, HIDDEN), np.float32)
        states, trace = np.empty((steps, pages, HIDDEN), np.float32), []
        entering, back = x @ self.weights[f"in{way}"], self.weights[f"back{way}"]
        for t in range(steps):
            z = entering[t] + h @ back
            gates, new = _sigmoid(z[:, :3 * HIDDEN] + 0.5), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before_h, before_c, c = h, c, f * c + i * new
            h = o * np.tanh(c)
            states[t] = h
            if keep:
                trace.append((before_h, before_c, c, i, f, o, new))
        return states, trace

    @staticmethod
    def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Every page's steps in reverse, padding kept at the end."""
        at = np.arange(len(x))[:, None]
        return x[np.where(at < lengths, lengths - 1 - at, at), np.arange(x.shape[1])]

    def odds(self, x: np.ndarray, lengths: np.ndarray, keep: bool = False):
        first, trace0 = self._read(x, 0, keep)
        other = self._reversed(x, lengths)
        second, trace1 = self._read(other, 1, keep)
        states = np.concatenate([first, self._reversed(second, lengths)], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, (x, trace0), (other, trace1)

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks, by back-propagation through time."""
        odds, states, *ways = self.odds(x, lengths, keep=True)
        inside = np.arange(len(x))[:, None] < lengths
        error = (_sigmoid(odds) - labels) * inside / inside.sum()
        found = {"out": np.einsum("tp,tph->h", error, states), "bias": error.sum(keepdims=True)[0, :1]}
        to_states = error[:, :, None] * self.weights["out"]
        for way, (seen, trace) in enumerate(ways):
            arriving = to_states[:, :, way * HIDDEN:(way + 1) * HIDDEN]
            arriving = self._reversed(arriving, lengths) if way else arriving
            back, dh, dc = self.weights[f"back{way}"], 0.0, 0.0
            at_gates, at_back = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(back)
            for t in reversed(range(len(x))):
                before_h, before_c, c, i, f, o, new = trace[t]
                dh = dh + arriving[t]
                squashed = np.tanh(c)
                dc = dc + dh * o * (1 - squashed ** 2)
                dz = at_gates[t] = np.concatenate([dc * new * i * (1 - i), dc * before_c * f * (1 - f),
                                                   dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
                at_back += before_h.T @ dz
                dh, dc = dz @ back.T, dc * f
            found[f"in{way}"] = np.einsum("tps,tpg->sg", seen, at_gates, optimize=True)
            found[f"back{way}"] = at_back
        return found

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            take = max(1, min(len(order), CELLS // len(pages[order[-1]])))
            order, group = order[:-take], order[-take:]
            x, lengths = pad([pages[i] for i in group])
            odds = self.odds(x, lengths)[0]
            for column, i in enumerate(group):
                found[i] = odds[:lengths[column], column] > 0
        return found


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), *pages[0].shape[1:]), np.float32)
    for column, page in enumerate(pages):
        x[:len(page), column] = page
    return x, lengths


def train_labeller(words: list[str], seed: int = 1) -> BlockLabeller:
    """A labeller fitted to made-up pages that use the given words (Adam)."""
    rng, model = random.Random(seed), BlockLabeller(seed)
    pages = []
    for _ in range(TRAINING_PAGES):
        blocks = read_blocks(made_up_page(words, rng), MAIN_MARK)
        marks = [[n for n in b.path if n[0] == "*"] for b in blocks]
        pages.append((block_vectors(blocks), np.array([bool(m) and m[-1] == "*1" for m in marks], np.float32)))
    pages = sorted((p for p in pages if len(p[0])), key=lambda p: len(p[0]))
    batches = [pages[i:i + BATCH] for i in range(0, len(pages), BATCH)]
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.02 * (1 - epoch / EPOCHS) + 0.002
        for batch in rng.sample(batches, len(batches)):
            x, lengths = pad([p[0] for p in batch])
            labels = pad([p[1] for p in batch])[0]
            step += 1
            for name, slope in model.gradients(x, lengths, labels).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                model.weights[name] -= (rate * mean[name] / (1 - 0.9 ** step)
                                        / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return model


def page_words(pages: DataFrame) -> list[str]:
    """Words of at most ``SAMPLE_PAGES`` different pages, chosen by a hash of the page."""
    hashed = pages.where(F.col("html").isNotNull()).select(F.xxhash64("html").alias("h"), "html")
    last = hashed.select("h").distinct().orderBy("h").limit(SAMPLE_PAGES).agg(F.max("h")).first()[0]
    rows = (hashed.where(F.col("h") <= last).groupBy("h").agg(F.first(F.substring("html", 1, 10_000)).alias("html"))
            .orderBy("h").collect()) if last is not None else []
    words = [w for r in rows for b in read_blocks(r.html) for w in b.text.split(" ")]
    return words[:SAMPLE_WORDS] or ["text"]


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """``text`` and ``n_chars`` of every page's main text.

    Blocks keep the page's order and are joined by one space.  A NULL or
    empty page, and one without main text, gives an empty text.  Repeated
    rows each give a row; an empty table gives none.
    """
    model = model or train_labeller(page_words(pages))

    @F.arrow_udf(T.StringType())
    def main_text(html: pa.Array) -> pa.Array:
        def texts() -> Iterator[str]:
            for at in range(0, len(html), 256):
                read = [read_blocks(page.as_py()) for page in html[at:at + 256]]
                for blocks, main in zip(read, model.label([block_vectors(b) for b in read])):
                    yield " ".join(b.text for b, m in zip(blocks, main) if m)
        return pa.array(texts(), pa.string())

    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
