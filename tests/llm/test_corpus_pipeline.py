"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def text(start: int, words: int = 60) -> str:
    return " ".join(f"word{k}" for k in range(start, start + words))


def test_near_copies_go_by_row_and_not_by_id(spark):
    # Invented texts; a row's last value says if it must stay.
    rows = [
        (None, text(0), "stays"),
        (None, text(100), "stays"),
        (None, None, "stays"),
        (1, text(200), "stays"),
        (2, text(200) + " more", "goes"),
        (2, text(300), "stays"),
        (2, None, "stays"),
        (2, "", "stays"),
        (3, text(400), "stays"),
        (3, text(500), "stays"),
        (4, text(600), "one of two"),
        (4, text(600), "one of two"),
        (5, text(600), "goes"),
        (6, text(700), "stays"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [r for r in rows if r[2] == "stays"] + [(4, text(600), "one of two")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(wanted, key=repr)


def test_unlabelled_texts_with_letters_stay(spark):
    # Invented texts.
    rows = [(1, "the house", None), (2, "12 !?", None), (3, None, None), (4, "", None), (None, "дом", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["text"] for r in kept.collect()} == {"the house", "дом"}


HELPERS = ("lang_pred", "score", "lowered", "set_id", "n_shingles", "wordless", "spans", "_copies", "copies", "place", "copy", "row", "rows")


def test_all_stages_run_on_odd_rows_and_keep_other_columns(spark):
    # Invented texts and data, with columns named like those that the stages use themselves.
    texts = [text(0), text(0) + " more", text(100), text(200) + " write to me@x.org", None, "", "12 !?", text(100), "word7"]
    rows = [(k if k < 7 else None, t, ("en", "de")[k % 2], ("a", None)[k % 3 == 0], *[f"{name}{k}" for name in HELPERS]) for k, t in enumerate(texts)]
    fields = "doc_id long, text string, lang string, source string" + "".join(f", {name} string" for name in HELPERS)
    for docs in (spark.createDataFrame(rows, fields), spark.createDataFrame([], fields)):
        empty = docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "").cache()
            assert out.columns == docs.columns, name
            for row in out.collect():
                values = {row[h].removeprefix(h) for h in HELPERS}
                assert len(values) == 1, name
            docs = out
        left = [r["text"] for r in docs.collect()]
        if not empty:
            assert None not in left and "12 !?" not in left
            assert not any("me@x.org" in x for x in left)
        tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert tokens.columns == ["doc_id", "source", "ids"] and tokens.count() == len(left)
