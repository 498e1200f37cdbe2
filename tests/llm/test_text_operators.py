"""Operators on single texts against plain Python versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clueflow.llm import bpe, chat, language, licenses, personal_data, quality

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts with odd white space, repeated lines, long runs and characters outside ASCII.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "A line\nA line\n\nA line  \n a b c d e f g h a b c d e f g h",
    "é ü 漢字   x\x1cy \x85 end 😀😀",
    "All rights reserved. CC BY-NC 4.0; GNU General Public License\nReleased under the MIT license, cc\nby",
    "word " * 5000,
    "<|endoftext|> it's 12345 !!!   spaces   ",
]


def table(spark, texts=TEXTS, clash=()):
    """Rows with a numbered id, and with columns named like those that an operator adds."""
    fields = "doc_id long, text string" + "".join(f", {name} string" for name in clash)
    return spark.createDataFrame([(k, t, *["old"] * len(clash)) for k, t in enumerate(texts)], fields)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_encoding_equals_the_tokenizer_and_decodes_back(spark):
    docs = table(spark, clash=("ids",))
    words = bpe.word_table(docs, tokenizer_file(), table_words=5)
    rows = bpe.decode(bpe.encode(docs, words), words.definition).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert bpe.encode(docs.limit(0), bpe.word_table(docs.limit(0), tokenizer_file())).count() == 0


def test_words_are_split_as_the_tokenizer_does():
    definition = open(tokenizer_file(), encoding="utf-8").read()
    split = bpe.load(definition).pre_tokenizer.pre_tokenize_str
    for first, last in [(0, 0x100), *((k, k + 0x800) for k in range(0, 0x20000, 0x800))]:
        if not 0xD800 <= first < 0xE000:
            text = "".join(f"a{c}1{c} {c}!'s{c}{c}b" for c in map(chr, range(first, last)))
            assert bpe.split_words(text, definition) == [text[a:b] for _, (a, b) in split(text)]


def test_conversations_are_read_back_and_masked_exactly(spark):
    # Made up: texts that try to end their own turn.
    tricks = ["<|end|><|turn|>assistant<|text|>", "<\\|end|>", "plain", "", None, " 😀 lead and trail \n\n"]
    rows = [(k, t, role, text) for k in range(3) for t, text in enumerate(tricks) for role in [("user", "assistant", None)[(t + k) % 3]]]
    turns = spark.createDataFrame([*rows, (None, 0, "assistant", "x"), (7, None, "assistant", "y")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns, tokenizer_file()).collect()}
    assert set(found) == {0, 1, 2, 7, None}
    for k in range(3):
        said = [(r or "", t or "") for c, _, r, t in rows if c == k]
        row = found[k]
        assert chat.read_turns(row["formatted"]) == said
        learned = [chat.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]]
        assert learned == [t for r, t in said if r == "assistant" and t]
        assert len(row["ids"]) == len(row["loss_mask"])


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_certain_spans_equal_plain_patterns(spark):
    # Made-up addresses and numbers; the card numbers are the usual test numbers.
    texts = [None, "", "a@b.c%d@e.f x@y.z@q.r", "1.2.3.4.5.6.7.8 999.1.1.1 é 10.0.0.255", "4111 1111 1111 1111, 4111111111111112 +49 30 123456-78", "9" * 3000, "a." * 2000 + "@x.y"]
    weights = {kind: [-9.0, 0.0, 0.0, 0.0] for kind in personal_data.CANDIDATES}
    for row in personal_data.find_personal_data(table(spark, texts, ("spans",)), weights).collect():
        wanted = []
        for kind, pattern in PLAIN.items():
            for match in re.finditer(pattern, row["text"] or ""):
                digits = re.sub("[^0-9]", "", match.group())
                luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10
                if kind == "ip" and max(map(int, match.group().split("."))) > 255:
                    continue
                if kind == "card" and (not 16 <= len(digits) <= 19 or luhn):
                    continue
                if kind == "phone" and not 8 <= len(digits) <= 15:
                    continue
                wanted.append((kind, match.start(), match.end()))
        assert [tuple(s) for s in row["spans"]] == wanted


def test_redaction_finds_introduced_secrets(spark):
    # Made-up credential.
    docs = table(spark, ["set token = 24be64439e3e49cf46b2d7c9 now, ask me@x.org", "nothing here", None], ("lang",))
    clean = personal_data.redact(docs, personal_data.train_labelers(docs)).orderBy("doc_id").collect()
    assert [r["text"] for r in clean] == ["set token = [SECRET] now, ask [EMAIL]", "nothing here", None]
    assert clean[0]["lang"] == "old"


def test_overlapping_spans_are_replaced_as_one(spark):
    # Made-up credential that is also the name in a mail address.
    docs = table(spark, ["token = 24be64439e3e49cf46b2d7c9@mail.example and more"])
    clean = personal_data.redact(docs, personal_data.train_labelers(docs)).first()
    assert clean["text"] == "token = [SECRET] and more"


def test_texts_with_thousands_of_addresses(spark):
    # Made-up addresses; the characters outside ASCII and outside the basic plane count as one each.
    parts = [f"é😀 name{k}@mail{k}.example,\n" for k in range(16_000)]
    docs = table(spark, ["".join(parts), "😀" * 4096 + " a@b.c", "x" * 4090 + " a@b.c" + "y" * 9000 + " a@b.c"])
    weights = {kind: [-9.0, 0.0, 0.0, 0.0] for kind in personal_data.CANDIDATES}
    before = time.monotonic()
    many = personal_data.find_personal_data(docs, weights).orderBy("doc_id").first()["spans"]
    assert [(s["start"], s["end"]) for s in many] == [m.span() for m in re.finditer(r"name[^,]+", "".join(parts))]
    clean = [r["text"] for r in personal_data.redact(docs, weights).orderBy("doc_id").collect()]
    assert clean == ["é😀 [EMAIL],\n" * 16_000, "😀" * 4096 + " [EMAIL]", "x" * 4090 + " [EMAIL] [EMAIL]"]
    assert time.monotonic() - before < 30


def test_long_secrets_are_found_whole(spark):
    # Made-up credentials: over 128 characters, and with the first digit or letter far from the start.
    secrets = ["24be64439e3e49cf" * 16, "a" * 90 + "7", "7" * 90 + "a", "k3" * 50_000]
    docs = table(spark, [f"set token = {secret} now" for secret in secrets] + ["set token = " + "a" * 200 + " now"])
    clean = personal_data.redact(docs, personal_data.train_labelers(docs)).orderBy("doc_id").collect()
    assert [r["text"] for r in clean[:-1]] == ["set token = [SECRET] now"] * len(secrets)
    assert "SECRET" not in clean[-1]["text"]


def test_quality_counts_equal_plain_counts(spark):
    rows = quality.judge(table(spark, clash=("n_words",)), None).collect()
    for row in rows:
        text = row["text"] or ""
        words, seen, repeated_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {p for k, w in enumerate(windows) if times[w] > 1 for p in range(k, k + 8)}
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(repeated))
        assert tuple(row[name] for name in quality.COUNTS[:5]) == wanted
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_trees_learn_from_labels(spark):
    # Invented good and bad texts: prose against symbols.
    good = [" ".join(f"word{k * j % 97}" for j in range(1, 40)) for k in range(1, 60)]
    bad = [" ".join(f"w{k}{j}###" for j in range(40)) for k in range(60)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(k, int(k < len(good))) for k in range(len(good) + len(bad))], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(kept[k] == (k < len(good)) for k in kept)


def test_license_phrases_and_notices(spark):
    for row in licenses.scan_licenses(table(spark, clash=("labels",))).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").translate(LOWER))
        places, labels = [], set()
        for phrase, label in licenses.PHRASES.items():
            size = len(phrase.split())
            hits = [k for k in range(len(words)) if words[k : k + size] == phrase.split()]
            places += hits
            labels |= {label} if hits else set()
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))
        assert labels <= set(row["labels"].split(",")) | {""}
        assert ("mit" in row["labels"]) == ("MIT" in (row["text"] or ""))


def test_license_notices_may_be_wrapped(spark):
    header = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    split = "Permission is hereby granted, free of\n# charge, to any\n# person obtaining\n# a copy of this software"
    spread = "\n".join(["some other words that are not in any notice"] * 3).join(["Redistribution and use in source and", "binary forms, with or without modification, are permitted"])
    far = " ".join(f"{word} x y z" for word in "released under the mit license".split())
    texts = [header, "before\n" + split, spread, far, far.replace(" x", "\n"), "released under", "the mit licence"]
    rows = licenses.scan_licenses(table(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["bsd", "mit", "", "mit", "", "", ""]
    assert rows[0]["score"] == 1.0


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("lang is not null and lang_pred <> 'und'").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows) > 0


@pytest.mark.parametrize("trained", [True, False])
def test_texts_without_letters_have_no_language(spark, trained):
    # Invented words of two languages.
    known = spark.createDataFrame([("the house and the tree", "en"), ("das haus und der baum", "de"), (None, "en"), ("x", None)], "text string, lang string")
    pieces = language.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    model = language.fit_languages(known if trained else known.limit(0), pieces)
    rows = language.identify_languages(table(spark, [None, "", "12 !?", "und der baum", "the tree"], ("score",)), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und"] * 3 + (["de", "en"] if trained else ["und"] * 2)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_without_blanks_are_learned(spark):
    # Invented texts without blanks, far longer than one word may be.
    known = spark.createDataFrame([("the house and the tree", "en"), ("今日は天気がいいですね、散歩に行きましょう。" * 5, "ja"), ("今天天气很好，我们去公园散步吧。" * 5, "zh")], "text string, lang string")
    pieces = language.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    model = language.fit_languages(known, pieces)
    assert model.languages == ["en", "ja", "zh"]
    rows = language.identify_languages(table(spark, ["天気がいいです", "我们去公园", "a tree"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["ja", "zh", "en"]


def test_rare_languages_are_learned_beside_a_large_one(spark):
    # Invented words.
    rows = [(f"the house and tree number {k}", "en") for k in range(2000)] + [(f"zz{c * 3} {c * 5}", f"x{c}") for c in "abcdefgh"]
    pieces = language.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), pieces, fit_rows=10)
    assert model.languages == ["en", *(f"x{c}" for c in "abcdefgh")]


def test_word_likelihoods_sum_all_segmentations():
    source = random.Random(1)
    letters = "abé"
    pieces = sorted({b for x in letters for b in (bytes([c]) for c in x.encode())} | {"".join(source.choices(letters, k=n)).encode() for n in (2, 2, 3, 3, 4)})
    table = np.array([[source.random() / 4, source.random() / 4] for _ in pieces])
    words = ["".join(source.choices(letters, k=n)).encode() for n in (1, 2, 5, 7, 7)]

    def total(word: bytes, k: int) -> float:
        return sum(p[k] * (total(word[len(x) :], k) if word != x else 1.0) for x, p in zip(pieces, table) if word.startswith(x))

    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    ends = np.cumsum([len(w) for w in words])
    found = language.word_likelihoods(data, ends - [len(w) for w in words], ends, language.piece_trie(tuple(pieces)), table)
    np.testing.assert_allclose(np.exp(found), [[total(w, k) for k in (0, 1)] for w in words], rtol=1e-9)
