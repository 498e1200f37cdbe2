"""License scans: an exact set-similarity join of text blocks with license notices.

A block is a line, or a run of words a quarter longer than the notice, which may go over line breaks. It
matches a notice if it holds at least 80 % of the notice's distinct words. Words are ordered by how often they
occur in the corpus, rarest first. A match must then have one of the notice's first few words (prefix filter);
a line also needs enough words at all (length filter), and enough words left after the first one that it has
(positional filter). Only blocks that pass are compared. Notices are few, so they travel to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm.columns import slices, with_columns
from clueflow.llm.words import ALNUM, Words, text_chunks, words_of
from clueflow.sources.tables import read_table

# Phrases that must stand word for word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices as they are commonly written, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is in the public domain": "public-domain",
    "no rights reserved": "cc0",
}
CONTAINED, WHOLE = 4, 5


class Notice(NamedTuple):
    tokens: tuple[int, ...]  # distinct tokens, rarest in the corpus first
    needed: int
    label: str
    span: int  # words of a run that is compared


def _tokens(texts: list[str]) -> list[np.ndarray]:
    _, data, offsets = next(text_chunks(pa.array(texts), 1 << 40))
    words = words_of(data, offsets, ALNUM, lower=True)
    return [words.hash[words.bounds[k] : words.bounds[k + 1]] for k in range(len(texts))]


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _chunk_words(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of a chunk, and each one's place in the sorted ``vocabulary`` (-1 if it is not there)."""
    words = words_of(_lower(data), offsets, ALNUM, lower=True)
    place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    return words, np.where(vocabulary[place] == words.hash, place, -1)


def token_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each token of the sorted ``vocabulary`` occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, data, offsets in text_chunks(part.column("text")):
                    place = _chunk_words(data, offsets, vocabulary)[1]
                    total += np.bincount(place[place >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["token", "n"])

    counted = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.collect():
        found[row["token"]] = row["n"]
    return found


def _matches(own: np.ndarray, line: np.ndarray, notices: list[Notice]) -> dict[str, float]:
    """Labels of the notices that one of the lines holds, with the largest share of words held."""
    found: dict[str, float] = {}
    for first, last in zip(np.flatnonzero(np.diff(line, prepend=-1)), [*np.flatnonzero(np.diff(line)) + 1, len(line)]):
        held = set(own[first:last].tolist())
        for tokens, needed, label, _ in notices:
            if len(held) < needed:
                continue
            start = next((k for k in range(len(tokens) - needed + 1) if tokens[k] in held), None)
            if start is None:
                continue
            share = sum(t in held for t in tokens[start:]) / len(tokens)
            if share * len(tokens) >= needed:
                found[label] = max(found.get(label, 0.0), share)
    return found


def _runs(words: Words, known_word: np.ndarray, place: np.ndarray, notice: Notice) -> tuple[np.ndarray, np.ndarray]:
    """Texts with runs of ``notice.span`` words that match the notice, and the share of its words that each run holds.

    ``known_word`` are the words of the vocabulary, ``place`` their places in it. A run starts with one of the notice's words.
    """
    at = [known_word[place == token] for token in notice.tokens]
    rare = np.sort(np.concatenate(at[: len(at) - notice.needed + 1]))
    if not len(rare):
        return np.zeros(0, np.int64), np.zeros(0)
    start = np.sort(np.concatenate(at))
    ahead = np.searchsorted(rare, start)
    near = ahead < len(rare)
    start = start[near][rare[ahead[near]] < start[near] + notice.span]
    row = words.row[start]
    end = np.minimum(start + notice.span, words.bounds[row + 1])
    held = sum((np.searchsorted(x, end) > np.searchsorted(x, start)).astype(np.int64) for x in at)
    match = held >= notice.needed
    return row[match], held[match] / len(at)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``docs`` with the license phrases and notices of each ``text``.

    New columns: ``n_words``; ``n_base``, the places where a phrase stands word for word; ``first_word`` and
    ``last_word``, their smallest and largest start (null without any); ``base_labels`` of the phrases and
    ``labels`` of phrases and notices, sorted and comma-joined; ``score``, the largest share of a notice that
    a line or a run of words holds (1 for a phrase, 0 for nothing). A null, empty or wordless text has none of them.
    """
    exact, loose = _tokens(list(phrases)), _tokens(list(notices))
    vocabulary = np.unique(np.concatenate([*exact, *loose]))
    counts = token_counts(docs, vocabulary)
    known = []
    for tokens, label in zip(loose, notices.values()):
        places = sorted({int(x) for x in np.searchsorted(vocabulary, tokens)}, key=lambda k: (counts[k], k))
        known.append(Notice(tuple(places), -(-CONTAINED * len(places) // WHOLE), label, -(-WHOLE * len(tokens) // CONTAINED)))
    sought = [(np.searchsorted(vocabulary, tokens), label) for tokens, label in zip(exact, phrases.values())]
    rare = np.zeros(len(vocabulary), dtype=bool)
    for notice in known:
        rare[list(notice.tokens[: len(notice.tokens) - notice.needed + 1])] = True

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows: list[tuple] = []
        for _, data, offsets in text_chunks(texts):
            words, place = _chunk_words(data, offsets, vocabulary)
            starts: dict[int, list[int]] = {}
            labels: dict[int, dict[str, float]] = {}
            base: dict[int, set[str]] = {}
            for phrase, label in sought:
                # The phrase's rarest word leads to the places where the others are looked for.
                lead = int(np.argmin(counts[phrase]))
                at = np.flatnonzero(place == phrase[lead]) - lead
                at = at[(at >= 0) & (at + len(phrase) <= len(place))]
                at = at[(place[at[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)]
                for k in at[words.row[at] == words.row[at + len(phrase) - 1]].tolist():
                    row = int(words.row[k])
                    starts.setdefault(row, []).append(k - int(words.bounds[row]))
                    base.setdefault(row, set()).add(label)
            known_word = np.flatnonzero(place >= 0)
            runs = [(notice.label, *_runs(words, known_word, place[known_word], notice)) for notice in known]
            breaks = np.concatenate([np.flatnonzero(data == 0x0A), offsets])
            line = np.searchsorted(np.sort(breaks), words.start[known_word], side="right")
            likely = np.isin(line, line[rare[place[known_word]]])
            known_word, line = known_word[likely], line[likely]
            row = words.row[known_word]
            for k in np.unique(row).tolist():
                mine = slice(*np.searchsorted(row, [k, k + 1]))
                labels[k] = _matches(place[known_word[mine]], line[mine], known)
            for label, texts_, shares in runs:
                for k, share in zip(texts_.tolist(), shares.tolist()):
                    held = labels.setdefault(k, {})
                    held[label] = max(held.get(label, 0.0), share)
            for k in range(len(offsets) - 1):
                at, own, more = starts.get(k, []), base.get(k, set()), labels.get(k, {})
                score = 1.0 if own else max(more.values(), default=0.0)
                span = (min(at), max(at)) if at else (None, None)
                rows.append((int(np.diff(words.bounds)[k]), len(at), *span, ",".join(sorted(own)), ",".join(sorted(own | set(more))), score))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*rows) if rows else [()] * len(kinds)
        return [pa.array(list(column), kind) for column, kind in zip(columns, kinds)]

    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return with_columns(docs, "text", fields, compute)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_licenses(docs)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
