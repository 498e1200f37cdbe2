"""Byte-level BPE encoding and decoding of whole corpora over a distinct-word table.

A byte-level tokenizer never merges across its words, so a word has the same ids wherever it stands. The
corpus is split into words, Spark counts them, and each of the commonest is encoded once. The table is then
joined to the texts by position. A corpus has no end of rare words, so the table that every task gets holds
a fixed number of them; a rarer word is encoded once per task and joined in the same way. Decoding joins
ids to their pieces of bytes.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clueflow.llm.columns import released, slices, with_columns
from clueflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# How the tokenizer splits a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for the first 256 characters, whose letters, digits and blanks are few enough to list.
LETTERS, DIGITS, BLANKS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\x09-\x0d\x20\x85\xa0"
LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{BLANKS}{LETTERS}{DIGITS}]+"
    rf"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
)
# Words in the table that every task gets, and further ones that a task keeps before it starts anew.
TABLE_WORDS = 50_000
TASK_WORDS = 100_000


class WordTable(NamedTuple):
    """The tokenizer as JSON, and the ids of the commonest words, as the bytes of 32-bit integers."""

    definition: str
    ids: dict[str, bytes]


@cache
def load(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def marks(definition: str) -> regex.Pattern:
    """Finds the strings that the tokenizer keeps whole, such as its end-of-text mark."""
    whole = [token.content for token in load(definition).get_added_tokens_decoder().values()]
    whole.sort(key=len, reverse=True)
    return regex.compile(f"({'|'.join(map(regex.escape, whole))})" if whole else "((?!))")


@cache
def recent_characters() -> regex.Pattern:
    """Letters and digits of recent Unicode versions, which the tokenizer may not know as such."""
    unknown = "".join(c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Cn")
    recent = np.array([ord(c) for c in regex.findall(r"[\p{L}\p{N}]", unknown)])
    runs = np.split(recent, np.flatnonzero(np.diff(recent) > 1) + 1) if len(recent) else []
    return regex.compile("[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]" if runs else "(?!)")


def is_latin(text: str) -> bool:
    """True if all characters are in the first 256, none of which is recent."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def split_words(text: str, definition: str) -> list[str]:
    """The words of a text, which put together give the text again."""
    words: list[str] = []
    for k, part in enumerate(marks(definition).split(text)):
        if k % 2:
            words.append(part)
        elif is_latin(part):
            words += LATIN_WORDS.findall(part)
        elif recent_characters().search(part):
            spans = load(definition).pre_tokenizer.pre_tokenize_str(part)
            words += [part[start:end] for _, (start, end) in spans]
        else:
            words += WORDS.findall(part)
    return words


def _count_rows(counts: Counter[str]) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n"])


def count_words(docs: DataFrame, definition: str) -> DataFrame:
    """``word`` and ``n``, its number of places in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                for text in part.column("text").to_pylist():
                    counts.update(split_words(text or "", definition))
                if len(counts) > TASK_WORDS:
                    yield _count_rows(counts)
                    counts.clear()
        yield _count_rows(counts)

    return docs.select("text").mapInArrow(released(run), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@cache
def merger(definition: str) -> tiktoken.Encoding | None:
    """The same merges in a form that is quick on single words, if ids follow the order of the merges."""
    model = json.loads(definition)["model"]
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if any(model["vocab"].get(piece) != 256 + k for k, piece in enumerate(joined)):
        return None
    ranks = {piece: k for k, piece in enumerate(pieces(definition)[: 256 + len(joined)])}
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


def encode_words(words: list[str], definition: str) -> dict[str, bytes]:
    """Ids of single words, as ``split_words`` gives them, as the bytes of 32-bit integers."""
    quick = merger(definition)
    kept = {t.content for t in load(definition).get_added_tokens_decoder().values()}
    slow = words if quick is None else list(kept.intersection(words))
    found = load(definition).encode_batch_fast(slow, add_special_tokens=False)
    ids = {word: encoding.ids for word, encoding in zip(slow, found)}
    return {word: array("i", ids[word] if word in ids else quick.encode_ordinary(word)).tobytes() for word in words}


def word_table(docs: DataFrame, path: str, table_words: int = TABLE_WORDS) -> WordTable:
    """Encode each of the ``table_words`` commonest words of ``docs`` with the tokenizer file at ``path``."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    common = count_words(docs, definition).orderBy(F.desc("n"), "word").limit(table_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_words(batch.column("word").to_pylist(), definition)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids.values(), pa.binary())], ["word", "ids"])

    table = common.select("word").mapInArrow(released(run), "word string, ids binary").toArrow()
    return WordTable(definition, dict(zip(table["word"].to_pylist(), table["ids"].to_pylist())))


def encode(docs: DataFrame, table: WordTable) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``; a null or empty text has none.

    The ids are those that the tokenizer gives for the whole text. A column called ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    known: dict[str, bytes] = {}

    def compute(texts: pa.Array) -> list[pa.Array]:
        definition, common = shared.value
        if not known or len(known) > len(common) + TASK_WORDS:
            known.clear()
            known.update(common)
        words = [split_words(text or "", definition) for text in texts.to_pylist()]
        known.update(encode_words(list(set(chain.from_iterable(words)).difference(known)), definition))
        ids = [b"".join(map(known.__getitem__, w)) for w in words]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return with_columns(docs, "text", "ids array<int>", compute)


@cache
def pieces(definition: str) -> list[bytes]:
    """The bytes of each id. The vocabulary writes bytes without a printable sign as other characters."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    signs = {chr(b): b for b in plain}
    signs |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    tokenizer = load(definition)
    found = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for piece, number in tokenizer.get_vocab(with_added_tokens=True).items():
        found[number] = bytes(signs[c] for c in piece) if all(c in signs for c in piece) else piece.encode()
    return found


@cache
def piece_bytes(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all ids in one array, and where each begins, with the end."""
    found = pieces(definition)
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum([0, *map(len, found)])


def decode(docs: DataFrame, definition: str, output: str = "decoded") -> DataFrame:
    """``docs`` with ``output``, the text of ``ids``; null ids give an empty text.

    Bytes that are not UTF-8, which no encoded text gives, become replacement characters.
    """

    def compute(ids: pa.Array) -> list[pa.Array]:
        data, first = piece_bytes(definition)
        used = ids.flatten().to_numpy(zero_copy_only=False)
        size = first[used + 1] - first[used]
        ends = np.concatenate([[0], np.cumsum(size)])
        joined = data[np.repeat(first[used] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        rows = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])]
        return [pa.array([joined[a:b].decode("utf-8", "replace") for a, b in pairwise(rows.tolist())], pa.string())]

    return with_columns(docs, "ids", f"{output} string", compute)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` with the number and a digest of each text's ids, and a digest of the text they decode to."""
    docs = docs.select("doc_id", "text")
    table = word_table(docs, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return decode(encode(docs, table).select("doc_id", "ids"), table.definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, encoded and decoded again."""
    return token_digests(read_table(spark, data_dir, "documents"))
