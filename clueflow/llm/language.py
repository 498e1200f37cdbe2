"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of a fixed public vocabulary. The probability of a word
is the sum over all ways to cut it into pieces, found with a forward algorithm; a text's is the product
over its words. Piece probabilities are trained by expectation-maximisation over the same lattice.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm.columns import released, slices, with_columns
from clueflow.llm.names import unused
from clueflow.llm.words import byte_class, find_spans, mix, span_hashes, text_chunks
from clueflow.sources.tables import read_table

UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Bytes of a-z and of every non-ASCII character.
LETTERS = byte_class([*range(0x61, 0x7B), *range(0x80, 0x100)])
LONGEST_RUN = 32
LONGEST_PIECE = 12
BLOCK_WORDS = 8192


class LanguageModel(NamedTuple):
    """``log_share`` per language, and ``probability[piece, language]``; languages are sorted."""

    languages: list[str]
    log_share: np.ndarray
    pieces: tuple[bytes, ...]
    probability: np.ndarray


def vocabulary_pieces(path: str) -> tuple[bytes, ...]:
    """Distinct lower-case letter pieces of a ``.tiktoken`` rank file, and every single byte."""
    found = {bytes([b]) for b in np.flatnonzero(LETTERS)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).strip().lower()
            if 0 < len(piece) <= LONGEST_PIECE and LETTERS[list(piece)].all():
                found.add(piece)
    return tuple(sorted(found))


class Trie(NamedTuple):
    """Nodes are numbered by depth, then by prefix, so a node's children follow each other.

    ``bits`` marks in four words of 64 bits which bytes lead on, and ``before`` is the number of the child
    before each word's first one. ``piece[node]`` is -1 inside a piece. Every Python worker keeps this, so it is small.
    """

    bits: np.ndarray
    before: np.ndarray
    piece: np.ndarray

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node, 0 if there is none."""
        word, bit = byte >> 6, np.uint64(1) << (byte & 63).astype(np.uint64)
        marks = self.bits[node, word]
        found = self.before[node, word] + np.bitwise_count(marks & (bit - np.uint64(1))) + 1
        return np.where(marks & bit, found, 0)


@cache
def piece_trie(pieces: tuple[bytes, ...]) -> Trie:
    prefixes = sorted({piece[:end] for piece in pieces for end in range(len(piece) + 1)}, key=lambda x: (len(x), x))
    nodes = {prefix: k + 1 for k, prefix in enumerate(prefixes)}
    bits = np.zeros((len(nodes) + 1, 4), dtype=np.uint64)
    before = np.zeros((len(nodes) + 1, 4), dtype=np.int32)
    for prefix, node in nodes.items():
        if prefix:
            parent, (word, bit) = nodes[prefix[:-1]], divmod(prefix[-1], 64)
            if not bits[parent, word]:
                before[parent, word] = node - 1
            bits[parent, word] |= np.uint64(1 << bit)
    ends = np.full(len(nodes) + 1, -1, dtype=np.int32)
    ends[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
    return Trie(bits, before, ends)


def lattice(data: np.ndarray, start: np.ndarray, end: np.ndarray, trie: Trie) -> Iterator[tuple]:
    """Pieces that occur in the words, as (first byte, byte after, words, pieces), by first byte."""
    length = end - start
    for first in range(int(length.max(initial=0))):
        words = np.flatnonzero(length > first)
        node = np.ones(len(words), dtype=np.int64)
        for last in range(first, first + LONGEST_PIECE):
            node = trie.step(node, data[start[words] + last])
            alive = node > 0
            words, node = words[alive], node[alive]
            if not len(words):
                break
            piece = trie.piece[node]
            whole = piece >= 0
            if whole.any():
                yield first, last + 1, words[whole], piece[whole]
            more = length[words] > last + 1
            words, node = words[more], node[more]


def word_likelihoods(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, trie: Trie, probability: np.ndarray
) -> np.ndarray:
    """Log probability of each word in each language, summed over all its segmentations."""
    length = end - start
    total = np.zeros((int(length.max(initial=0)) + 1, len(start), probability.shape[1]))
    total[0] = 1.0
    for first, last, words, piece in lattice(data, start, end, trie):
        total[last, words] += total[first, words] * probability[piece]
    return np.log(total[length, np.arange(len(start))])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters; one over ``LONGEST_RUN`` bytes counts as several words."""
    start, end = find_spans(data, offsets, LETTERS[data])
    parts = -(-(end - start) // LONGEST_RUN)
    begin = np.repeat(start, parts)
    begin += LONGEST_RUN * (np.arange(len(begin)) - np.repeat(np.cumsum(parts) - parts, parts))
    return begin, np.minimum(begin + LONGEST_RUN, np.repeat(end, parts))


def score_texts(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each lower-case text, and its posterior probability."""
    trie = piece_trie(model.pieces)
    probability = model.probability
    scores = np.tile(model.log_share, (len(texts), 1))
    for first, data, offsets in text_chunks(texts):
        start, end = letter_runs(data, offsets)
        _, example, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        # Words of like length in blocks, so that the lattices stay small.
        values = np.zeros((len(example), probability.shape[1]))
        order = np.argsort(end[example] - start[example], kind="stable")
        for block in np.split(order, range(BLOCK_WORDS, len(order), BLOCK_WORDS)):
            values[block] = word_likelihoods(data, start[example[block]], end[example[block]], trie, probability)
        row = np.searchsorted(offsets, start, side="right") - 1
        for k in range(len(model.languages)):
            scores[first : first + len(offsets) - 1, k] += np.bincount(row, values[word, k], len(offsets) - 1)
    best = scores.argmax(axis=1)
    top = scores[np.arange(len(scores)), best]
    return best, 1.0 / np.exp(scores - top[:, None]).sum(axis=1)


def _train(words: pd.Series, counts: np.ndarray, pieces: tuple[bytes, ...], rounds: int) -> np.ndarray:
    """Piece probabilities of one language from its distinct words, by expectation-maximisation."""
    trie = piece_trie(pieces)
    _, data, offsets = next(text_chunks(pa.array(words, pa.binary()), 1 << 40))
    lengths = np.array([len(p) for p in pieces])
    prior = 0.01 ** np.minimum(lengths, 3)
    probability = prior / prior.sum()
    # Words of like length in blocks, so that the lattices stay small.
    order = np.argsort(np.diff(offsets), kind="stable")
    blocks = np.split(order, range(BLOCK_WORDS, len(order), BLOCK_WORDS))
    for _ in range(rounds):
        seen = 0.5 * prior
        for block in blocks:
            start, end = offsets[block], offsets[block + 1]
            length = end - start
            edges = list(lattice(data, start, end, trie))
            ahead = np.zeros((int(length.max()) + 1, len(start)))
            ahead[0] = 1.0
            for first, last, rows, piece in edges:
                ahead[last, rows] += ahead[first, rows] * probability[piece]
            whole = ahead[length, np.arange(len(start))]
            behind = np.zeros_like(ahead)
            behind[length, np.arange(len(start))] = counts[block] / whole
            for first, last, rows, piece in reversed(edges):
                share = probability[piece] * behind[last, rows]
                seen += np.bincount(piece, share * ahead[first, rows], len(pieces))
                behind[first, rows] += share
        probability = seen / seen.sum()
    return np.maximum(probability, 1e-8)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``count`` of the words of ``texts``, cut as they are when a text is scored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                langs = part.column("lang").dictionary_encode()
                code = langs.indices.to_numpy()
                for done, data, offsets in text_chunks(part.column("text")):
                    start, end = letter_runs(data, offsets)
                    lang = code[done + np.searchsorted(offsets, start, side="right") - 1]
                    keys = span_hashes(data, start, end) ^ mix(lang.astype(np.uint64))
                    _, example, times = np.unique(keys, return_index=True, return_counts=True)
                    words = [data[a:b].tobytes() for a, b in zip(start[example], end[example])]
                    yield pa.RecordBatch.from_arrays(
                        [langs.dictionary.take(pa.array(lang[example])), pa.array(words, pa.binary()), pa.array(times.astype(np.int64))],
                        ["lang", "word", "count"],
                    )

    lowered = texts.select("lang", F.lower("text").alias("text"))
    found = lowered.mapInArrow(released(run), "lang string, word binary, count long")
    return found.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def fit_languages(
    labelled: DataFrame, pieces: tuple[bytes, ...], fit_rows: int = 3000, rounds: int = 3
) -> LanguageModel:
    """Train from the columns ``text`` and ``lang`` on at most about ``fit_rows`` texts of each language.

    The sample is drawn by a hash of the text, so it is the same on every run, and every language has at least
    one text in it. Rows without letters or language are left out. Without any other row the model knows no language.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"[A-Za-z\x{80}-\x{10FFFF}]"))
    slot = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("count"), F.min(slot).alias("least")).collect()
    shares = {r["lang"]: r["count"] for r in sizes}
    languages, total = sorted(shares), sum(shares.values())
    if not total:
        return LanguageModel([], np.zeros(0), pieces, np.zeros((len(pieces), 0)))
    limits = {r["lang"]: max(r["least"] + 1, int((1 << 40) * min(1.0, fit_rows / r["count"]))) for r in sizes}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang")]
    sampled = known.where(slot < limit.cast("long"))

    def train(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")
        return pd.DataFrame(
            {"lang": key[0], "probability": [_train(group["word"], group["count"].to_numpy(), pieces, rounds)]}
        )

    rows = word_counts(sampled).groupBy("lang").applyInPandas(train, "lang string, probability array<double>").collect()
    trained = {r["lang"]: np.array(r["probability"]) for r in rows}
    languages = [x for x in languages if x in trained]
    return LanguageModel(
        languages,
        np.log(np.array([shares[x] for x in languages], dtype=np.float64) / total),
        pieces,
        np.stack([trained[x] for x in languages], axis=1) if languages else np.zeros((len(pieces), 0)),
    )


def has_letters(text: Column) -> Column:
    """False for a text in which no language can be found: null, empty or without letters."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, names: Sequence[str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's belief in that language (0 to 1), or columns of other ``names``.

    Only ``text`` is read. A null, empty or letterless text, or a model without languages, gives ``und``
    and 0. Equal scores go to the language that sorts first. Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    if not model.languages:
        return docs.withColumns(dict(zip(names, (F.lit(UNKNOWN), F.lit(0.0)))))
    shared = spark.sparkContext.broadcast(model)
    languages = np.array(model.languages, dtype=object)

    def compute(texts: pa.Array) -> list[pa.Array]:
        best, score = score_texts(texts, shared.value)
        return [pa.array(languages[best], pa.string()), pa.array(score, pa.float64())]

    (lowered,) = unused(docs, "lowered")
    texts = docs.withColumn(lowered, F.when(has_letters(F.col("text")), F.lower("text")))
    found = with_columns(texts, lowered, f"`{names[0]}` string, `{names[1]}` double", compute)
    known = F.col(lowered).isNotNull()
    values = [F.when(known, F.col(name)).otherwise(other) for name, other in zip(names, (UNKNOWN, 0.0))]
    return found.withColumns(dict(zip(names, values))).drop(lowered)


def held_out() -> F.Column:
    """True for the third of the documents that no language model is trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def model_for(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """A model trained on the labelled documents that are not held out."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = vocabulary_pieces(os.path.join(folder, VOCABULARY))
    return fit_languages(docs.where(~F.coalesce(held_out(), F.lit(False))), pieces)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a third of the documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), model_for(docs))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
