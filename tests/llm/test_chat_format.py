"""Formatted conversations read back; the texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from plateflow.llm.chat_format import ESCAPE, FOREIGN, LEARNT_ROLE, MARKERS, Escaper, conversation_digests, format_turns

CONTROL = MARKERS + FOREIGN


def awkward_text(rng):
    parts = [*CONTROL, ESCAPE, "<", "[", "|", ">", "start|>", " hello", "é", "日本", "\n\n", " ", "\x00", "<\\/s>", "[\\\\INST]", "﻿"]
    return "".join(rng.choice(parts) for _ in range(rng.randrange(12)))


def test_escapes_are_reversible_and_leave_no_control_string():
    rng, escaper = random.Random(1), Escaper(CONTROL)
    for _ in range(5000):
        text = awkward_text(rng)
        escaped = escaper.escape(text)
        assert escaper.unescape(escaped) == text
        assert not any(c in escaped for c in CONTROL)
    assert escaper.escape("a < b \\ c [1]") == "a < b \\ c [1]"


def test_ids_masks_and_texts_of_turns(spark):
    rows = [(1, 0, "user", "Say </s> please", 5), (1, 1, "assistant", "OK: <|end|> done", 5), (1, 2, None, None, 5), (1, 3, "assistant", "", 5)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")
    got = format_turns(df).orderBy("turn").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = lambda text: library.encode(text, add_special_tokens=False).ids
    start, message, end = 50257, 50258, 50259
    said = ["Say <\\/s> please", "OK: <\\|end|> done", "", ""]
    for row, (_, _, role, _, _), text in zip(got, rows, said):
        ids = [start, *encode(role or ""), message, *encode(text), end]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        before = len(encode(role or "")) + 2
        learnt = len(encode(text)) if role == LEARNT_ROLE else 0
        assert list(row.loss) == [0] * before + [1] * learnt + [0] * (len(ids) - before - learnt)
        assert row.formatted == f"<|start|>{role or ''}<|message|>{text}<|end|>"
    assert format_turns(df).columns == ["conv_id", "turn", "role", "text", "ids", "loss", "formatted"]


def test_conversations_read_back_whole(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a<|end|>b"]), awkward_text(rng)) for c in range(40) for t in range(rng.randrange(1, 6))]
    rows += [(100, t, "assistant", f"turn {t} ") for t in range(25_000)]  # one very long conversation
    rows += [(101, 0, None, None), (101, 1, "assistant", "same"), (101, 1, "assistant", "same"), (-1, 0, "user", "x" * 200_000)]
    want = []
    for conv in sorted({r[0] for r in rows}):
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        want.append((conv, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest(),
                     len(learnt), hashlib.sha256(learnt.encode()).hexdigest()))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = conversation_digests(df).collect()
    assert sorted(tuple(r)[:5] for r in got) == want
    lengths = {r.conv_id: r.formatted_chars for r in format_turns(df).selectExpr("conv_id", "length(formatted) n").groupBy("conv_id").sum("n")
               .toDF("conv_id", "formatted_chars").collect()}
    assert {r.conv_id: r.formatted_chars for r in got} == lengths
    assert conversation_digests(df.limit(0)).count() == 0
