"""Quality rules: fixed limits on document statistics, then boosted trees that learn from quality labels.

The trees may only fall with statistics that speak against a text, such as repeated passages, whatever the
labels say. They are scored as flat numpy arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm.columns import with_columns
from clueflow.llm.words import NOT_SPACE, find_spans, mix, span_hashes, text_chunks, window_hashes, words_of
from clueflow.operators.boosting import Trees, fit_trees, log_odds
from clueflow.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_distinct", "n_lines")
# Statistics that the trees see, and whether the score may only fall (-1) with them.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": 0,
    "digit_share": 0,
    "distinct_share": 0,
    "words_per_line": 0,
}
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
LEAST_WORDS = 20
FIT_ROWS = 20_000


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    found = [np.zeros((0, len(COUNTS)), dtype=np.int64)]
    for _, data, offsets in text_chunks(texts):
        words = words_of(data, offsets)
        texts_here = len(offsets) - 1
        own = mix(words.row.astype(np.uint64) + np.uint64(1))
        distinct = np.unique(words.hash ^ own, return_index=True)[1]

        windows = window_hashes(words.hash, WINDOW)
        inside = np.flatnonzero(words.row[: len(windows)] == words.row[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
        _, place, times = np.unique(windows[inside] ^ own[inside], return_inverse=True, return_counts=True)
        again = inside[times[place] > 1]
        change = np.bincount(again, minlength=len(own) + 1) - np.bincount(again + WINDOW, minlength=len(own) + 1)
        repeated = np.cumsum(change)[: len(own)] > 0

        start, end = find_spans(data, offsets, data != 0x0A)
        filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end = start[filled], end[filled]
        row = np.searchsorted(offsets, start, side="right") - 1
        first = np.unique(span_hashes(data, start, end) ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        lines = np.bincount(row, minlength=texts_here)

        found.append(
            np.stack(
                [
                    np.diff(words.bounds),
                    _per_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                    _per_text(SYMBOLS[data], offsets),
                    lines - np.bincount(row[first], minlength=texts_here),
                    np.bincount(words.row[repeated], minlength=texts_here),
                    _per_text((data >= 65) & (data <= 90), offsets),
                    _per_text((data >= 48) & (data <= 57), offsets),
                    np.bincount(words.row[distinct], minlength=texts_here),
                    lines,
                ],
                axis=1,
            )
        )
    return np.concatenate(found)


def statistics(counts: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of texts with the given ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, upper, digits, distinct, lines = np.maximum(counts, 0).astype(np.float64).T
    some, letters, rows = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    columns = (words, chars / some, symbols / letters, dup_lines / rows, repeats / some, upper / letters, digits / letters, distinct / some, words / rows)
    return np.stack(columns, axis=1)


def count_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``COUNTS`` of ``text``; all are 0 for a null or empty text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(column) for column in text_counts(texts).T]

    return with_columns(docs, "text", ", ".join(f"{name} long" for name in COUNTS), compute)


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, trees: int = 150) -> Trees | None:
    """Train on at most about ``fit_rows`` labelled texts, drawn by a hash of their id.

    Rows without a label or text are left out. Without both good and bad examples there is nothing to learn.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    slots = 1 << 20
    share = min(1.0, fit_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) < int(slots * share))
    rows = count_texts(docs.where("text is not null").join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", "text"))
    table = rows.select("doc_id", "quality", *COUNTS).toPandas().sort_values(["doc_id", *COUNTS])
    truth = (table["quality"].to_numpy() > 0).astype(np.float64)
    if not len(truth) or truth.min() == truth.max():
        return None
    rows = statistics(table[list(COUNTS)].to_numpy())
    return fit_trees(rows, truth, max_trees=trees, rate=0.1, monotone=list(FEATURES.values())).trees


def judge(docs: DataFrame, model: Trees | None, least: float = 0.5) -> DataFrame:
    """``docs`` with the ``COUNTS`` of each text, ``base_failed``, ``quality_score`` (0 to 1) and ``kept``.

    A text fails outright with fewer than ``LEAST_WORDS`` words, or if over 30 % of its words stand in a
    passage that it repeats. Others are kept if the trees, given any, score them at ``least`` or more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts = text_counts(texts)
        odds = log_odds(shared.value, statistics(counts)) if shared.value else np.full(len(counts), 50.0)
        return [*[pa.array(column) for column in counts.T], pa.array(1 / (1 + np.exp(-odds)))]

    fields = ", ".join(f"{name} long" for name in COUNTS) + ", quality_score double"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        with_columns(docs, "text", fields, compute)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= least))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality_score")
