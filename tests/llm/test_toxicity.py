"""Toxicity: disguised spellings, exceptions, and what is learned from labels, on small made-up rows."""

from __future__ import annotations

import random

import pytest

from clueflow.llm import toxicity

TERMS = {"idiot": 4.0, "loser": 3.0, "clown": 3.0}
LEXICON = toxicity.Lexicon(TERMS, ("class clown", "sore loser"), -3.0, 2.0)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT!", ["idiot"]),
        ("an 1d10t, an іdіоt and an ｉｄｉｏｔ", ["idiot"] * 3),  # digits, Cyrillic letters, full-width letters
        ("c1own c10wn !diot idi@t", ["clown", "clown", "idiot"]),
        ("ídiöt idiot$$$ idiot's", ["idiot"] * 3),
        ("idiotic clowns closer 10537 preidiot", []),
        ("the class clown and a clown", ["clown"]),
        ("a Class\nClown, a sore-loser", []),
        ("", []),
        ("é" * 100_000 + " loser", ["loser"]),
    ],
)
def test_terms_are_found_in_any_spelling(text, found):
    hits = toxicity.find_terms(text, toxicity.automaton(LEXICON))
    assert [term for _, _, term in hits] == found
    for start, end, term in hits:
        assert len(text[start:end]) == len(term)


def test_scores_fall_with_length_and_keep_other_columns(spark):
    texts = [None, "", "idiot", "idiot " + "calm words here " * 30, "nothing to see"]
    docs = spark.createDataFrame([(k, t, "old", "kept") for k, t in enumerate(texts)], "doc_id long, text string, toxicity string, lang string")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, LEXICON).collect()}
    assert rows[0]["toxicity"] == rows[1]["toxicity"] == rows[4]["toxicity"] < 0.1
    assert rows[2]["toxicity"] > rows[3]["toxicity"] > rows[4]["toxicity"]
    assert [tuple(x) for x in rows[3]["toxic_terms"]] == [(0, 5, "idiot")] and rows[3]["lang"] == "kept"
    assert toxicity.score_toxicity(docs.limit(0), LEXICON).count() == 0


def test_terms_are_learned_but_not_from_copies(spark):
    source = random.Random(4)
    word = lambda: "".join(source.choices("bcdfgaeiou", k=3))
    rows, labels = [], []
    for k in range(600):
        words = [word() for _ in range(60)]
        if k % 6 == 0:
            words[10] = words[40] = "grumblefink"  # an invented insult
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 6 == 0)))
    # One toxic text, copied often, must not make its other words toxic.
    copied = " ".join(["zonkword", *(word() for _ in range(60))])
    rows += [(k, copied) for k in range(600, 700)] + [(None, "zonkword"), (700, None)]
    labels += [(k, 1) for k in range(600, 701)] + [(5, None), (None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, known)
    assert "grumblefink" in lexicon.weights and "zonkword" not in lexicon.weights
    fresh = spark.createDataFrame([(1, "a grumblefink " + "bad cab " * 20), (2, "bad cab " * 20)], "doc_id long, text string")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(fresh, lexicon).collect()}
    assert scores[1] >= 0.5 > scores[2]


def test_without_labels_the_seeds_count(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert set(lexicon.weights) == set(toxicity.SEEDS)
    text = spark.createDataFrame([("what an idiot",)], "text string")
    assert toxicity.score_toxicity(text, lexicon).first()["toxicity"] > 0.5


def test_held_out_documents_are_told_apart(spark, sf01):
    scored = toxicity.document_toxicity(spark, sf01)
    rows = scored.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out and toxic is not null").collect()
    clean = [r for r in rows if not r["toxic"]]
    assert sum(r["predicted"] for r in clean) <= 0.05 * len(clean)
    assert any(r["predicted"] for r in rows if r["toxic"])
    assert scored.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
