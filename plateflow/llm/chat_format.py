"""Conversations as token ids with a mask of what a model should learn to say.

Every turn becomes ``<|start|>role<|message|>text<|end|>``.  Role and text are
encoded by themselves and put between reserved ids, so no text, whatever it
holds, can produce a reserved id or merge with one.  Control strings in a text
are escaped all the same, so that the formatted text reads back unchanged too.
The mask covers the texts of one role: each begins with +1 and ends with -1,
and the running sum over a batch is the mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shuffle_partitions
from .packing import TokenIds
from .token_counts import default_vocabulary

START, MESSAGE, END = MARKERS = ("<|start|>", "<|message|>", "<|end|>")
# Control strings of other chat formats, which texts copied from elsewhere hold.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\\"
LEARNT_ROLE = "assistant"

_PARTS = pa.schema([("ids", pa.binary()), ("loss", pa.binary()), ("formatted", pa.string())])
_READ = pa.schema([("role", pa.string()), ("text", pa.string()), ("learnt", pa.string()), ("formatted_chars", pa.int64())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


class Escaper:
    """Puts an escape sign behind the first character of every control string.
    One that has such signs already gets one more, so taking one away from
    each gives back the text."""

    def __init__(self, control: tuple[str, ...]):
        found = lambda signs: re.compile("|".join(
            re.escape(c[0]) + re.escape(ESCAPE) + signs + re.escape(c[1:]) for c in sorted(set(control), key=len, reverse=True)))
        self.any, self.escaped = found("*"), found("+")

    def escape(self, text: str) -> str:
        return self.any.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatFormat:
    """Turns to ids and back, for one vocabulary.  Reserved ids follow its last one."""

    def __init__(self, vocabulary: str):
        self.tokens = TokenIds(vocabulary)
        self.bytes_of = self.tokens.bytes_by_id()
        self.escaper = Escaper((*MARKERS, *FOREIGN, *self.tokens.special))
        first = max(self.bytes_of) + 1
        self.reserved = [np.uint32(first + i).tobytes() for i in range(len(MARKERS))]
        self.first_reserved = first

    def assemble(self, roles: list[str], texts: list[str], learnt: str) -> tuple[list[bytes], np.ndarray, list[int], list[str]]:
        """For some turns: segments of ids (five each), the mask over all of
        them, where each turn ends, and the formatted texts."""
        start, message, end = self.reserved
        segments, formatted = [], []
        for role, text in zip(map(self.escaper.escape, roles), map(self.escaper.escape, texts)):
            segments += [start, self.tokens.encode(role), message, self.tokens.encode(text), end]
            formatted.append(f"{START}{role}{MESSAGE}{text}{END}")
        ends = np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)) // 4)
        steps = np.zeros((ends[-1] if len(ends) else 0) + 1, np.int8)
        said = np.array([role == learnt for role in roles], bool)
        np.add.at(steps, ends[2::5][said], 1)
        np.subtract.at(steps, ends[3::5][said], 1)
        return segments, np.cumsum(steps[:-1], dtype=np.int8), ends[4::5].tolist(), formatted

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids without reserved ones, unescaped."""
        return self.escaper.unescape(b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode())

    def read(self, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str]:
        """Role, text and learnt text of one turn."""
        _, message, end = np.flatnonzero(ids >= self.first_reserved).tolist()
        return self.decode(ids[1:message]), self.decode(ids[message + 1:end]), self.decode(ids[loss > 0])


@lru_cache(maxsize=2)
def _chat_format(vocabulary: str) -> ChatFormat:
    return ChatFormat(vocabulary)


def format_turns(turns: DataFrame, vocabulary: str | None = None, learnt: str = LEARNT_ROLE) -> DataFrame:
    """``turns`` (role, text and other columns) with three columns more.

    ``ids`` holds the turn's token ids as little-endian 32-bit integers,
    ``loss`` one byte for each (1 in texts of the role ``learnt``) and
    ``formatted`` the same as text.  A conversation is its turns one after
    the other; as every turn stands by itself, one of any length is spread
    over many tasks.  A NULL role or text counts as empty; repeated rows are
    formatted each; an empty table gives no rows.  Columns that are named like
    a new one are replaced.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("ids binary, loss binary, formatted string")
    def parts(roles: pa.Array, texts: pa.Array) -> pa.Array:
        segments, mask, ends, formatted = _chat_format(path).assemble(
            [r or "" for r in roles.to_pylist()], [t or "" for t in texts.to_pylist()], learnt)
        ids = [b"".join(segments[i:i + 5]) for i in range(0, len(segments), 5)]
        loss = [mask[a:b].tobytes() for a, b in zip([0, *ends], ends)]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip((ids, loss, formatted), _PARTS)], fields=list(_PARTS))

    kept = [c for c in turns.columns if c not in _PARTS.names]
    return turns.select(*kept, parts("role", "text").alias("_parts")).select(*kept, "_parts.*")


def read_turns(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Role, text, learnt text and formatted length of every turn, read back
    from ``ids`` and ``loss``; conv_id and turn stay."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("role string, text string, learnt string, formatted_chars bigint")
    def read(ids: pa.Array, loss: pa.Array, texts: pa.Array) -> pa.Array:
        chat = _chat_format(path)
        rows = [(*chat.read(np.frombuffer(i.as_py(), "<u4"), np.frombuffer(m.as_py(), np.int8)), len(t.as_py()))
                for i, m, t in zip(ids, loss, texts)]
        columns = list(zip(*rows)) or [()] * len(_READ)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _READ)], fields=list(_READ))

    return formatted.select("conv_id", "turn", read("ids", "loss", "formatted").alias("_read")).select("conv_id", "turn", "_read.*")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows sorted by conversation and turn."""
    current, done = None, []

    def close() -> None:
        conv_id, n, turns, chars, learnt, formatted = current
        done.append((conv_id, n, turns.hexdigest(), chars, learnt.hexdigest(), formatted))

    for batch in chain(batches, [None]):
        for conv_id, role, text, said, size in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
            if current is None or conv_id != current[0]:
                if current:
                    close()
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            current[3] += len(said)
            current[4].update(said.encode())
            current[5] += size
        if batch is None and current:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _DIGEST)], schema=_DIGEST)
            done = []


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What each formatted conversation says when read back: number of turns,
    SHA-256 of all turns and of all learnt text, and lengths in characters.

    Turns count in the order of ``turn``, then role and text; a NULL turn comes
    first.  A digest takes its conversation's turns one at a time, so long
    conversations need no more memory than short ones.
    """
    read = read_turns(format_turns(turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text"), vocabulary), vocabulary)
    return (read.repartition(shuffle_partitions(turns), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text", "learnt", "formatted_chars")
            .mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                  "formatted_chars bigint"))
