"""Vector compression against a full comparison in plain numpy, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clueflow.llm import vector_codes


def plain_codes(whole: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Codes, errors and codebooks of rows that are sorted by id."""
    cuts = [whole[:, k * whole.shape[1] // parts : (k + 1) * whole.shape[1] // parts] for k in range(parts)]
    books = [cut[:entries].copy() for cut in cuts]
    for n in range(rounds + 1):
        apart = [((cut[:, None] - book[None]) ** 2).sum(axis=2) for cut, book in zip(cuts, books)]
        codes = np.stack([d.argmin(axis=1) for d in apart], axis=1)
        if n < rounds:
            for k, (cut, book) in enumerate(zip(cuts, books)):
                for entry in np.unique(codes[:, k]):
                    book[entry] = np.floor(cut[codes[:, k] == entry].mean(axis=0))
    return codes, sum(d.min(axis=1) for d in apart), books


@pytest.mark.parametrize("start", ["first", "random", "best"])
def test_nearest_entries_equal_a_full_comparison(start):
    random = np.random.default_rng(1)
    for width, spread in ((1, 3), (4, 4), (4, 200), (0, 1)):
        rows, book = random.integers(-spread, spread + 1, (500, width)), random.integers(-spread, spread + 1, (30, width))
        apart = ((rows[:, None] - book[None]) ** 2).sum(axis=2)
        earlier = {"first": np.zeros(500, np.int64), "random": random.integers(0, 30, 500), "best": apart.argmin(axis=1)}[start]
        code, distance = vector_codes.nearest_entries(rows, book, earlier)
        assert (code == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_equal_plain_k_means(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 10)).astype(np.float32)
    vectors[50:90] = vectors[3]
    # Made up: rows that must take no part, with the smallest ids.
    odd = [(-5, None, "x"), (-4, [], "x"), (-3, [1.0] * 9 + [None], "x"), (-2, [float("nan")] * 10, "x"), (-1, [float("inf")] * 10, "x"), (900, [1.0], "x")]
    rows = [(k, v.tolist(), "kept") for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*odd, *rows], "id long, vector array<float>, codes string")
    coded, books = vector_codes.compress(table.withColumn("other", F.lit(1)), parts=4, entries=20, rounds=2)
    codes, error, wanted = plain_codes(np.floor(256 * vectors.astype(np.float64)).astype(np.int64), 4, 20, 2)
    found = {r["id"]: r for r in coded.collect()}
    assert coded.columns == ["id", "other", "code", "error"] and sorted(found) == list(range(300))
    assert [found[k]["code"] for k in range(300)] == [bytes(c).hex() for c in codes.astype(np.uint8)]
    assert [found[k]["error"] for k in range(300)] == error.tolist()
    assert all((books.part(k) == book).all() for k, book in enumerate(wanted))


def test_restored_vectors_are_near_the_originals(spark):
    random = np.random.default_rng(3)
    vectors = random.choice([-1.0, 0.0, 1.0], size=(400, 8))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<double>")
    coded, books = vector_codes.compress(table, parts=8, entries=64)
    for row in vector_codes.restore(coded, books).collect():
        assert np.abs(np.array(row["vector"]) - vectors[row["id"]]).max() < 1 / 256


def test_empty_and_tiny_tables(spark):
    table = spark.createDataFrame([(None, [0.5, 0.5]), (1, [1.0, 0.0]), (1, [1.0, 0.0])], "id long, vector array<double>")
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.count() == 0 and books is None
    coded, books = vector_codes.compress(table)
    assert coded.count() == 3 and coded.where("error > 0").count() == 0
