"""Importance resampling: draw the documents whose word sequences look most like those of a target corpus.

Runs of one to three words are hashed into buckets. A bucket's gain is the log ratio of its shares in the target
and in the documents; a document weighs the sum of its gains. Adding Gumbel noise to the weights and taking the
highest scores draws without replacement, in proportion to the exponential of the weights.

The lowest score that is drawn is found by bracketing: a quantile sketch proposes a range, exact counts outside it
confirm or widen it, and only the rows of the range are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.llm.columns import slices, stored, with_columns
from clueflow.llm.names import unused
from clueflow.llm.words import ALNUM, find_spans, text_chunks
from clueflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Rows that are sorted at once: to find the cutoff, and within one part of the drawn rows.
SORTED_ROWS = 50_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SHORT = 64


@cache
def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


@cache
def _shift_tables() -> np.ndarray:
    """What a checksum becomes when up to ``_SHORT`` zero bytes follow, by length, byte of the checksum, and its value."""
    table = _crc_table()
    now = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    found = [now]
    for _ in range(_SHORT):
        now = table[now & 255] ^ (now >> 8)
        found.append(now)
    return np.stack(found)


def _shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    tables, now, left = _shift_tables(), crc, length
    step = np.minimum(left, _SHORT)
    now = tables[step, 0, now & 255] ^ tables[step, 1, (now >> 8) & 255] ^ tables[step, 2, (now >> 16) & 255] ^ tables[step, 3, now >> 24]
    more = np.flatnonzero(left > _SHORT)
    if len(more):
        now[more] = _shifted_far(now[more], left[more] - _SHORT)
    return now


def _shifted_far(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """As ``_shifted`` for long words: squares the shift by one byte instead of repeating it."""
    basis = np.uint32(1) << np.arange(32, dtype=np.uint32)
    apply = lambda columns, x: np.bitwise_xor.reduce(np.where((x[:, None] >> np.arange(32, dtype=np.uint32)) & 1, columns, np.uint32(0)), axis=1)
    columns = _crc_table()[basis & 255] ^ (basis >> 8)
    while length.any():
        odd = (length & 1).astype(bool)
        crc = np.where(odd, apply(columns, crc), crc)
        columns, length = apply(columns, columns), length >> 1
    return crc


def word_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``."""
    table, length = _crc_table(), end - start
    order = np.argsort(-length, kind="stable")
    first, size = start[order], length[order]
    crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    long = int(np.count_nonzero(size > _SHORT))
    for k in range(int(size[long]) if long < len(size) else 0):
        here = slice(long, np.searchsorted(-size, -k, side="left"))
        crc[here] = table[(crc[here] ^ data[first[here] + k]) & 255] ^ (crc[here] >> 8)
    crc = ~crc
    for k in range(long):
        crc[k] = zlib.crc32(data[first[k] : first[k] + size[k]].tobytes())
    found = np.empty_like(crc)
    found[order] = crc
    return found


def run_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each text (and the end), and a bucket per run length and first word; -1 where a text ends before."""
    data = _LOWER[data]
    start, end = find_spans(data, offsets, ALNUM[data])
    bounds = np.searchsorted(start, offsets, side="left")
    found = np.full((LONGEST_RUN, len(start)), -1, dtype=np.int64)
    if not len(start):
        return bounds, found
    row, length = np.searchsorted(offsets, start, side="right"), end - start
    word = word_checksums(data, start, end)
    crc = word
    for n in range(LONGEST_RUN):
        if n:
            spaced = ~(_crc_table()[(~crc[:-1] ^ np.uint32(0x20)) & 255] ^ (~crc[:-1] >> 8))
            crc = _shifted(spaced, length[n:]) ^ word[n:]
        inside = row[: len(crc)] == row[n:]
        found[n, : len(crc)] = np.where(inside, (crc % buckets).astype(np.int64), -1)
    return bounds, found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in the column ``text`` of all rows. Only these ``buckets`` sums reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, data, offsets in text_chunks(part.column("text")):
                    total += np.bincount(run_buckets(data, offsets, buckets)[1].ravel() + 1, minlength=buckets + 1)[1:]
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    found = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in ``target`` and ``source``, rounded down."""
    t_all, s_all, width = int(target.sum()), int(source.sum()), len(target)
    ratio = lambda t, s: ((t + 1) * (s_all + width)) / ((s + 1) * (t_all + width))
    return np.array([math.floor(1000 * math.log(ratio(int(t), int(s)))) for t, s in zip(target, source)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` (runs of words) and ``weight`` (sum of their gains) of ``text``.

    All are 0 for a text that is null or has no word. Columns of these names are replaced.
    """
    padded = np.concatenate([[0], gains])

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [np.zeros((3, 0), dtype=np.int64)]
        for _, data, offsets in text_chunks(texts):
            bounds, runs = run_buckets(data, offsets, len(gains))
            sums = np.concatenate([[0], np.cumsum(padded[runs + 1].sum(axis=0))])
            words = np.diff(bounds)
            features = sum(np.maximum(words - n, 0) for n in range(LONGEST_RUN))
            found.append(np.stack([words, features, sums[bounds[1:]] - sums[bounds[:-1]]]))
        return [pa.array(column) for column in np.concatenate(found, axis=1)]

    return with_columns(docs, "text", "n_words long, n_features long, weight long", compute)


def noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variate, rounded down, that depends only on ``seed`` and ``key`` (null: empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def locate(rows: DataFrame, column: str, place: int, sorted_rows: int = SORTED_ROWS, margin: float = 0.001) -> tuple[int, int]:
    """The value at ``place`` (from 1) of the ascending whole-number ``column``, and how many rows are below it.

    ``rows`` has at least ``place`` rows and no null there. It is read a few times, so it should be stored.
    """
    value = F.col(column)
    low, high, below, inside = None, None, 0, rows.count()
    width = margin
    while True:
        held = rows if low is None else rows.where(value.between(low, high))
        if inside <= sorted_rows:
            near = np.array([r[0] for r in held.select(value).sort(value).limit(sorted_rows).collect()], dtype=np.int64)
            found = near[place - below - 1]
            return int(found), below + int(np.searchsorted(near, found))
        share = (place - below) / inside
        ends = [max(0.0, share - width), min(1.0, share + width)]
        start, end = held.agg(F.percentile_approx(value, ends, 10_000)).first()[0]
        if width >= 1:
            start, end = held.agg(F.min(value), F.max(value)).first()
        before, within = held.agg(F.count_if(value < start), F.count_if(value.between(start, end))).first()
        if not before < place - below <= before + within:
            width *= 8
            continue
        if start == end:
            return int(start), below + before
        # A range that didn't shrink has few distinct values: halve it by value instead.
        if within == inside:
            middle = start + (end - start) // 2
            left = held.where(value <= middle).count()
            start, end, before, within = (start, middle, 0, left) if place - below <= left else (middle + 1, end, left, inside - left)
        low, high, below, inside, width = start, end, below + before, within, margin


def draw(weighed: DataFrame, percent: int = PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS) -> DataFrame:
    """``weighed`` with ``score`` (weight plus noise of ``doc_id``) and ``rank`` (from 1) of the drawn rows, null for others.

    Drawn are the highest scores, ``percent`` of the rows with at least ``least_words`` words, rounded down. Ties
    go to the smaller ``doc_id``, null last; of repeated rows as many are drawn as there is room for. Columns
    called ``score`` and ``rank`` are replaced. All columns are written once, so leave out texts that aren't needed.
    """
    kept = [c for c in weighed.columns if c.lower() not in ("score", "rank")]
    key, order, part, place = unused(weighed, "key", "order", "part", "place")
    scored = stored(
        weighed.select(*[f"`{c}`" for c in kept])
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
        .withColumn(key, -F.col("score"))
        .withColumn(order, F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))),
        "scored",
    )
    long_enough = F.col("n_words") >= least_words
    able = scored.where(long_enough).select(key, order)
    room = able.count() * percent // 100
    result = [*[f"`{c}`" for c in kept], "score"]
    if not room:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    cutoff, before = locate(able, key, room)
    last, _ = locate(able.where(F.col(key) == cutoff), order, room - before)
    inside = long_enough & ((F.col(key) < cutoff) | ((F.col(key) == cutoff) & (F.col(order) <= last)))

    parts = math.ceil(room / SORTED_ROWS)
    drawn = stored(scored.where(inside).repartitionByRange(parts, key, order).withColumn(part, F.spark_partition_id()), "drawn")
    # One row per part: how many rows all parts before it hold.
    sizes = drawn.groupBy(part).agg(F.count(F.lit(1)).alias(place))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, F.coalesce(F.sum(place).over(earlier), F.lit(0)).alias(place))
    position = F.row_number().over(Window.partitionBy(part).orderBy(key, order)) + F.col(place)
    ranked = drawn.join(starts, part).withColumn(place, position.cast("long"))
    rank = F.when(F.col(place) <= room, F.col(place)).alias("rank")
    return ranked.select(*result, rank).unionByName(scored.where(~inside).select(*result, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs``, with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``."""
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    return draw(weigh(docs, gains), percent, seed).where("rank is not null")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn for looking like the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(read_table(spark, data_dir, "benchmark")), bucket_counts(docs))
    return draw(weigh(docs, gains).drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
