"""Importance resampling against a plain Python version, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from clueflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_buckets(text: str | None, buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def texts() -> list[str | None]:
    source = random.Random(5)
    words = ["Red", "green", "été", "漢字", "x" * 70, "y" * 1000, "7", "a"]
    many = [" ".join(source.choices(words, k=source.choice([1, 2, 19, 20, 60]))) for _ in range(200)]
    return [None, "", " ,;\n", "one", "Ends.with,signs!", *many, *many[:20]]


def test_draw_equals_plain_version(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(k, t, "old", "kept") for k, t in rows], "doc_id long, text string, score string, part string")
    target = spark.createDataFrame([("green green été",), (None,)], "text string")
    gains = resampling.bucket_gains(resampling.bucket_counts(target), resampling.bucket_counts(docs))
    found = {r["doc_id"]: r for r in resampling.draw(resampling.weigh(docs, gains), percent=30).collect()}

    width = resampling.BUCKETS
    ours = Counter(b for _, t in rows for b in plain_buckets(t, width)[1])
    theirs = Counter(plain_buckets("green green été", width)[1])
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (sum(ours.values()) + width) / ((ours[b] + 1) * (sum(theirs.values()) + width))))
    wanted = {}
    for k, text in rows:
        words, runs = plain_buckets(text, width)
        share = (int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain(b) for b in runs)
        wanted[k] = (words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(share))))
    able = sorted((k for k in wanted if wanted[k][0] >= 20), key=lambda k: (-wanted[k][3], k))
    rank = {k: n + 1 for n, k in enumerate(able[: len(able) * 30 // 100])}
    assert {k: (r["n_words"], r["n_features"], r["weight"], r["score"]) for k, r in found.items()} == wanted
    assert {k: r["rank"] for k, r in found.items() if r["rank"]} == rank
    assert {r["part"] for r in found.values()} == {"kept"}


@pytest.mark.parametrize("sorted_rows", [1, 7, 50_000])
def test_place_is_located_whatever_the_values(spark, sorted_rows):
    source = random.Random(1)
    for values in ([3] * 40, [source.randrange(-5, 5) for _ in range(300)], [source.randrange(-(10**15), 10**15) for _ in range(200)] + [10**17]):
        rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
        ordered = sorted(values)
        for place in (1, len(values) // 3, len(values)):
            value = ordered[place - 1]
            assert resampling.locate(rows, "v", place, sorted_rows) == (value, ordered.index(value))


def test_repeated_ids_and_ties_fill_exactly_the_room(spark):
    rows = [(1, 30, 5)] * 50 + [(None, 30, 5)] * 50
    weighed = spark.createDataFrame(rows, "doc_id long, n_words long, weight long")
    drawn = resampling.draw(weighed, percent=10).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 11))
    assert len({r["score"] for r in drawn}) == 1


def test_empty_tables_draw_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0
    few = spark.createDataFrame([(1, "only two")], "doc_id long, text string")
    assert resampling.draw(resampling.weigh(few, np.zeros(10, np.int64))).collect()[0]["rank"] is None


def test_documents_like_the_target_come_first(spark):
    source = random.Random(3)
    near = [" ".join(source.choices(["sun", "moon", "star"], k=40)) for _ in range(30)]
    far = [" ".join(source.choices(["tax", "law", "fee"], k=40)) for _ in range(270)]
    docs = spark.createDataFrame(list(enumerate(near + far)), "doc_id long, text string")
    target = spark.createDataFrame([("sun moon star moon sun",)], "text string")
    drawn = resampling.resample(docs, target, percent=10).collect()
    assert {r["doc_id"] for r in drawn} == set(range(30)) and "text" in drawn[0].asDict()
