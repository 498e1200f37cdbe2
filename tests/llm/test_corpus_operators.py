"""Operators on whole corpora against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from clueflow.llm import jaccard, mixing, neighbours
from clueflow.llm.components import connected_components


def invented(seed: int, words: int) -> list[str]:
    source = random.Random(seed)
    return [f"w{source.randrange(4000)}" for _ in range(words)]


def near_copies() -> list[str | None]:
    """Invented texts: families with more and more changed words, exact copies and texts of a few words."""
    texts: list[str | None] = [None, "", "two words", "Two Words", "one", "a b c d e", "a b c d e"]
    for family in range(6):
        base = invented(family, 80 + 40 * family)
        for change in range(8):
            copy = list(base)
            for k in range(change):
                copy[(17 * k + 5) % len(copy)] = f"new{family}{change}{k}"
            texts.append(" ".join(copy))
    return texts


def brute_links(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {k: (len(s), group[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("block_rows", [512, 3])
def test_jaccard_links_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard.similar_sets, "__defaults__", (block_rows,))
    texts = near_copies()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, set_id int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_documents(docs.repartition(5)).collect()}
    assert found == brute_links(texts)


def test_chained_texts_are_not_compared_as_one_group(spark, monkeypatch):
    """Made-up texts that each share a third with the next one, and no two of which are similar."""
    part = lambda kind, k: [f"{kind}{k}x{n}" for n in range(40)]
    texts = [" ".join(part("link", k) + part("own", k)[:30] + part("link", k + 1)) for k in range(600)]
    compared, compare = [], jaccard.similar_sets
    monkeypatch.setattr(jaccard, "similar_sets", lambda sets, groups: compared.append(groups) or compare(sets, groups))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert all(r["doc_id"] == r["component_id"] for r in jaccard.link_documents(docs).collect())
    assert all(r["count"] <= jaccard.BLOCK_ROWS for r in compared[0].groupBy("component").count().collect())


def test_texts_that_share_parts_only_form_no_groups(spark):
    """Made-up texts that each share a third with the next one: too few for a large group, and none similar."""
    part = lambda kind, k: [f"{kind}{k}x{n}" for n in range(40)]
    texts = [(" ".join(part("link", k) + part("own", k)[:30] + part("link", k + 1)),) for k in range(60)]
    sets = jaccard.shingle_sets(spark.createDataFrame(texts, "text string"))
    assert jaccard._groups(sets).count() == 0


def test_jaccard_links_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.link_documents(docs).count() == 0
    alone = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], docs.schema)
    rows = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard.link_documents(alone).collect())
    assert rows == [(0, None), (3, 3), (3, 3)]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 130)] + [(200, 200), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 21)}, **{k: 100 for k in range(100, 130)}, 200: 200}


def test_neighbours_equal_brute_force(spark):
    source = np.random.default_rng(1)
    vectors = source.normal(size=(900, 8))
    vectors[100:130] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, []), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = neighbours.nearest(table, table.where("id % 50 = 0"), reach=1.0).collect()
    for query in range(0, 900, 50):
        score = neighbours.cosines(vectors, np.broadcast_to(vectors[query], vectors.shape))
        score[query] = -9
        best = np.lexsort((np.arange(900), -score))[:5]
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert mine == [(k + 1, b) for k, b in enumerate(best.tolist())]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    source = random.Random(2)
    rows = [(k, " ".join(["x"] * source.choice([3, 9, 40, 41, 200])), ("a", "b", "c", None)[k % 4 if k % 3 else 0]) for k in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, None, "a"), (5001, "", "d")], "doc_id long, text string, source string")
    sizes = mixing.document_sizes(docs)
    first, again = (sorted(map(tuple, mixing.document_copies(sizes).select("doc_id", "copies").collect())) for _ in range(2))
    assert first == again
    total: dict = {}
    for r in mixing.document_copies(sizes).collect():
        size, target, taken = total.get(r["source"], (0, r["target"], 0))
        assert 0 <= r["copies"] <= 2
        total[r["source"]] = (size + r["size"], target, taken + r["size"] * r["copies"])
    everything = sum(size for size, _, _ in total.values())
    assert sum(target for _, target, _ in total.values()) == pytest.approx(1.5 * everything)
    for size, target, taken in total.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 200
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(c for _, c in first)
    assert mixing.mix_documents(docs.limit(0)).count() == 0
