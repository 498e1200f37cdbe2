"""Toxicity by a weighted lexicon that also finds disguised spellings.

Texts are folded before they are searched: lookalikes from other alphabets, accented and styled letters, and digits
or signs that stand for letters become plain letters. One pass of an Aho-Corasick automaton then finds all terms.
Terms inside an exception phrase don't count. The weights found, over the length of the text, give the score.

Terms and weights come from labelled texts. A term is judged by the different pairs of neighbours that it has in toxic
and in clean texts, so a text that was copied a thousand times counts like one.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm.columns import slices, stored, with_columns
from clueflow.sources.tables import read_table

# Letters of other alphabets that look like the Latin letters below them.
LOOKALIKES = (
    "абвгеёікмнопрстухцјѕԁԛԝһӏαβγεηικνορτυχω",
    "a6breeikmhonpctyxujsdqwhiabyenikvoptuxw",
)
# Digits and signs that stand for letters; the signs only before a letter or digit.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "|": "i"}
SIGNS = {"@": "a", "$": "s", "!": "i"}
# Insults that count from the start; labels change their weights and add others.
SEEDS = ("idiot", "idiots", "imbecile", "loser", "losers", "moron", "morons", "pathetic", "scum", "scumbag", "stupid", "worthless")
SEED_SIGHTINGS = 5
# Harmless phrases that hold a word which may be an insult elsewhere.
EXCEPTIONS = (
    "class clown", "clown fish", "disgusting smell", "disgusting taste", "garbage can", "garbage collector", "pond scum",
    "sore loser", "stupid question", "stupid questions", "trash bin", "trash can", "white trash bag",
)
FIT_ROWS = 8_000
LARGEST_LEXICON = 5_000
# How many standard errors a term's log ratio must be above zero.
CERTAIN = 3.2
# The least weight of a learned term: seven times as common in toxic texts.
LEAST_WEIGHT = 2.0

_WORD = re.compile(r"[^\W\d_]+")
_SIGN = re.compile(r"[@$!](?=[^\W_])")


class Lexicon(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    base: float  # log-odds of a text without any term
    slope: float


@cache
def _letters() -> dict[int, str]:
    """Every character that becomes another one; each becomes exactly one, so places in a text stay the same."""
    found = {}
    for first, last in ((0xC0, 0x250), (0x1E00, 0x1F00), (0x2460, 0x2500), (0xFF00, 0xFF5F), (0x1D400, 0x1D800)):
        for code in range(first, last):
            plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
            if plain.isascii() and plain != chr(code):
                found[code] = plain
    for strange, plain in zip(*LOOKALIKES):
        found[ord(strange)] = found[ord(strange.upper())] = plain
    found |= {code: chr(code + 32) for code in range(65, 91)} | {ord(x): " " for x in "\t\n\r- ‐‑"}
    return found | {ord(x): plain for x, plain in DIGITS.items()}


def fold(text: str) -> str:
    """``text`` in plain lower-case letters, of the same length."""
    text = text.translate(_letters())
    return _SIGN.sub(lambda m: SIGNS[m.group()], text) if any(x in text for x in SIGNS) else text


def _merged(folded: str) -> str:
    # The digit 1 may stand for either letter.
    return folded.replace("l", "i")


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        found.add_word(_merged(fold(phrase)), (len(phrase), None))
    for term in lexicon.weights:
        if _merged(term) not in found:
            found.add_word(_merged(term), (len(term), term))
    found.make_automaton()
    return found


def find_terms(text: str, terms: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Start, end and term of each place where a term stands as a word of its own and in no exception phrase."""
    if not len(terms):
        return []
    folded = _merged(fold(text))
    hits, harmless = [], []
    for last, (size, term) in terms.iter(folded):
        start, end = last + 1 - size, last + 1
        if (start and folded[start - 1].isalnum()) or (end < len(folded) and folded[end].isalnum()):
            continue
        if term is None:
            harmless.append((start, end))
        elif any(x.isalpha() for x in text[start:end]):
            hits.append((start, end, term))
    if not harmless:
        return hits
    # The longest reach of all phrases that start at or before a place.
    starts = np.array(sorted(harmless))
    reach = np.maximum.accumulate(starts[:, 1])
    before = np.searchsorted(starts[:, 0], [start for start, _, _ in hits], side="right")
    return [hit for hit, k in zip(hits, before) if not k or reach[k - 1] < hit[1]]


def _density(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.log1p(1000 * total / (length + 100))


def _sightings(sample: DataFrame) -> DataFrame:
    """``term``, ``toxic`` and ``clean``: the different pairs of neighbours of each word in texts with either label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                seen = set()
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    words = ["", *_WORD.findall(fold(text)), ""]
                    seen.update((w, f"{a} {b}", toxic) for a, w, b in zip(words, words[1:], words[2:]) if 3 <= len(w) <= 30)
                columns = list(zip(*seen)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.bool_())], ["term", "near", "toxic"])

    pairs = sample.select("text", "toxic").mapInArrow(run, "term string, near string, toxic boolean").distinct()
    return pairs.groupBy("term").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))


def _fit_line(x: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Log-odds of ``truth`` as a line over ``x``, by Newton's method with a small penalty on the slope."""
    rows, line = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    penalty = np.diag([1e-6, 0.1])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        bend = rows.T @ (rows * (guess * (1 - guess))[:, None]) + penalty
        step = np.linalg.solve(bend, rows.T @ (truth - guess) - penalty @ line)
        line = line + np.clip(step, -2, 2)
    return float(line[0]), max(0.0, float(line[1]))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, seeds: tuple[str, ...] = SEEDS, exceptions: tuple[str, ...] = EXCEPTIONS, fit_rows: int = FIT_ROWS
) -> Lexicon:
    """Terms and weights from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``fit_rows`` labelled texts are used, drawn by a hash of their id; of repeated labels the larger one
    counts. Rows without an id, text or label are left out. Without both labels only the seeds count.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    slots = 1 << 20
    share = min(1.0, fit_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) < int(slots * share))
    sample = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled")
    counts = _sightings(sample)
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    all_toxic, all_clean = (int(x or 0) for x in totals)
    toxic = F.col("toxic") + F.when(F.col("term").isin(*seeds), SEED_SIGHTINGS).otherwise(0) if seeds else F.col("toxic")
    weight = F.log((toxic + 0.5) / (all_toxic + 1)) - F.log((F.col("clean") + 0.5) / (all_clean + 1))
    error = F.sqrt(1 / (toxic + 0.5) + 1 / (F.col("clean") + 0.5))
    judged = counts.select("term", weight.alias("weight"), (weight / error).alias("certain"))
    learned = judged.where((F.col("certain") >= CERTAIN) & (F.col("weight") >= LEAST_WEIGHT)).sort(F.desc("certain"), "term").limit(LARGEST_LEXICON)
    weights = {r["term"]: r["weight"] for r in learned.collect()}
    seen = {r["term"]: r["weight"] for r in judged.where(F.col("term").isin(*seeds)).collect()} if seeds else {}
    unseen = math.log((SEED_SIGHTINGS + 0.5) / (all_toxic + 1)) - math.log(0.5 / (all_clean + 1))
    weights |= {term: max(0.0, seen.get(term, unseen)) for term in seeds}

    lexicon = Lexicon(weights, exceptions, -3.0, 2.0)
    rows = score_toxicity(sample.withColumn("truth", F.col("toxic").cast("int")), lexicon).select("truth", "toxic_density").toPandas()
    truth = rows["truth"].to_numpy(dtype=np.float64)
    if len(truth) and truth.min() < truth.max():
        base, slope = _fit_line(rows["toxic_density"].to_numpy(), truth)
        lexicon = lexicon._replace(base=base, slope=slope)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the terms in ``text`` and what they amount to.

    New columns, which replace those of the same names: ``toxic_terms`` (start and end in characters, and the term),
    ``toxic_density`` (logarithm of the weight found per length) and ``toxicity`` (0 to 1). A null or empty text has no terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.string())]))
    built: list[ahocorasick.Automaton] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not built:
            built.append(automaton(shared.value))
        found, total, length = [], np.zeros(len(texts)), np.zeros(len(texts))
        for k, text in enumerate(texts):
            text = text.as_py() or ""
            hits = find_terms(text, built[0])
            found.append([{"start": a, "end": b, "term": term} for a, b, term in hits])
            total[k], length[k] = sum(shared.value.weights[term] for _, _, term in hits), len(text)
        density = _density(total, length)
        score = 1 / (1 + np.exp(-(shared.value.base + shared.value.slope * density)))
        return [pa.array(found, kind), pa.array(density), pa.array(score)]

    fields = "toxic_terms array<struct<start: int, end: int, term: string>>, toxic_density double, toxicity double"
    return with_columns(docs, "text", fields, compute)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of them, chosen by id, is held out: no label of theirs is learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_terms").alias("n_terms"),
    )
