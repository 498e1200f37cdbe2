"""Chat formatting with token-exact loss masks.

A conversation is rendered as one text and encoded once. The tokenizer tells which characters each token
covers; a binary search over the sorted spans of the assistant's texts then tells which tokens to train on.

Control strings mark the turns and are single tokens. Inside a text or role they are escaped, so nobody can
fake a turn, and the text can be read back: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from clueflow.llm.columns import slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
FIELDS = "formatted string, ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the spans of what the assistant says in it."""
    parts: list[str] = []
    spans: list[tuple[int, int]] = []
    at = 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    turns = formatted.split(TURN)[1:]
    pairs = (turn.removesuffix(END).split(TEXT, 1) for turn in turns)
    return [(unescape(role), unescape(text)) for role, text in pairs]


@cache
def load(definition: str) -> Tokenizer:
    """The tokenizer with the control strings as tokens, and with offsets that include blanks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    return tokenizer


def loss_mask(offsets: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that overlap one of the sorted, disjoint spans."""
    if not spans:
        return np.zeros(len(offsets), dtype=bool)
    starts, ends = np.array(spans).T
    nearest = np.searchsorted(ends, offsets[:, 0], side="right")
    inside = nearest < len(ends)
    return inside & (starts[np.minimum(nearest, len(ends) - 1)] < offsets[:, 1])


def covered(offsets: np.ndarray, mask: np.ndarray) -> list[tuple[int, int]]:
    """Characters that the masked tokens cover, as merged spans."""
    spans: list[tuple[int, int]] = []
    for start, end in offsets[mask].tolist():
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, its token ``ids``, their ``loss_mask``, and
    ``loss_spans``, the characters under that mask.

    Rows of ``turns`` are ordered by ``turn``, then role and text; repeated rows stay. A null role or text is
    empty; a null ``conv_id`` is a conversation of its own. Further columns are not read. A conversation is
    one text, so one task holds it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = grouped.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "turns", 1 << 20):
                rendered = [render([(t["role"], t["text"]) for t in c]) for c in part.column("turns").to_pylist()]
                rows = []
                for (text, spans), found in zip(rendered, load(definition).encode_batch([t for t, _ in rendered], add_special_tokens=False)):
                    offsets = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
                    mask = loss_mask(offsets, spans)
                    rows.append((text, found.ids, mask.tolist(), [{"start": a, "end": b} for a, b in covered(offsets, mask)]))
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(span)]
                columns = [pa.array(list(x), k) for x, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *columns], ["conv_id", "formatted", "ids", "loss_mask", "loss_spans"])

    return grouped.mapInArrow(run, f"conv_id {kind}, {FIELDS}")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of what can be read back from formatted conversations.

    ``turns_sha256`` is taken over role, line break, text, line break of each turn, ``loss_sha256`` over all
    text under the loss mask, without escapes.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    fields = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(list(x), k) for x, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names)

    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(run, fields)
