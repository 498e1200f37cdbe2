"""Finding personal data with weakly supervised span labels.

Plain patterns find the certain spans: mail addresses, IP addresses, payment cards, international phone
numbers. For the less certain ones, three labelers vote on each candidate: its shape, a gazetteer of words
that introduce such data, and the characters around it. Nobody labels data by hand: expectation-maximisation
estimates how reliable each labeler is, and its beliefs train a logistic classifier of the final spans.

Everything is built from column expressions. Only counts per combination of votes, a few dozen rows at
any input size, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm.names import unused
from clueflow.sources.tables import read_table

# Certain kinds, in report order. Possessive quantifiers and look-behinds keep the search linear: a match
# starts where a run of its first characters starts, or where the match before it ended. A card number's
# run of digits is taken whole, and only looked at if it has the 16 digits that a card needs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][\x20-]?){16})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Kinds that the labelers decide on: candidates found by a wide pattern, and the shape of a likely one. A secret
# may have any length; it is looked for only where a run of its characters starts, which keeps the search linear.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+",
    "local_phone": r"(?<![0-9+./-])(?<![0-9)]\x20)\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}(?:[\x20-][0-9]{2,4}){1,2}(?![0-9./-])",
}
LIKELY = {
    "secret": r"^(?:[A-Z0-9_]{16,}|[a-z0-9_]{16,})$",
    "local_phone": r"^(?:\(?0[0-9]|\([0-9]{3}\)|[0-9]{3}-)",
}
# A text without these characters has no span of the kind.
HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -]{14}", "phone": "[+][0-9]", "secret": "[0-9]", "local_phone": "[0-9]{3}"}

# Words that introduce a telephone number or a credential, in the languages of common web text.
GAZETTEER = (
    "call", "phone", "tel", "telephone", "mobile", "fax", "contact", "telefon", "anruf", "appelez", "llame",
    "password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "credential", "akia",
)
BEFORE = 16
SPAN = "struct<start:bigint,end:bigint,found:string,lead:string>"
VOTES = 3
# Running totals are taken in parts of so many values, and long texts are cut in blocks of so many characters, so that
# neither is copied or read from its start again for every match.
PART = 128
BLOCK = 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (whole numbers from 0), all those before it combined, 0 for the first.

    ``combine`` adds two numbers or takes the larger one. Each part has its own totals, which then continue the last part's.
    """
    zero = F.array(F.lit(0).cast("long"))
    grow = lambda totals, value: F.concat(totals, F.array(combine(F.element_at(totals, -1), value)))

    def joined(parts: Column) -> Column:
        begins = F.aggregate(parts, zero, lambda totals, part: grow(totals, F.element_at(part, -1)))
        own = lambda part, begin: F.transform(F.slice(part, 1, F.size(part) - 1), lambda total: combine(begin, total))
        return F.flatten(F.zip_with(parts, F.slice(begins, 1, F.size(parts)), own))

    def parted(all_values: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor(F.size(all_values) / PART).cast("int"))
        return F.transform(firsts, lambda k: F.aggregate(F.slice(all_values, k * PART + 1, F.lit(PART)), zero, grow))

    return bound(bound(values, parted), joined)


def text_between(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of a text that is cut into ``blocks``."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    begin, stop = (start % BLOCK + 1).cast("int"), (end % BLOCK).cast("int")
    block = lambda k: F.coalesce(F.get(blocks, k), F.lit(""))
    middle = F.array_join(F.slice(blocks, first + 2, last - first - 1), "")
    apart = F.concat(F.substring(block(first), begin, F.lit(BLOCK)), middle, F.substring(block(last), F.lit(1), stop))
    return F.when(first == last, F.substring(block(first), begin, (end - start).cast("int"))).otherwise(apart)


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """All matches in ``text`` as structs of ``start``, ``end`` (code points), ``found`` and ``lead``.

    The lengths of the pieces between matches and of the matches themselves add up to the positions. ``lead`` holds
    the last ``BEFORE`` characters before a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pieces = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    length = lambda piece: (F.char_length(piece["gap"]) + F.char_length(piece["match"])).cast("long")

    def placed(known: Column) -> Column:
        def span(piece: Column, k: Column) -> Column:
            start = F.get(known["begins"], k) + F.char_length(piece["gap"])
            # Two matches and the text between them are longer than BEFORE.
            one, two = F.get(known["pieces"], k - 1), F.get(known["pieces"], k - 2)
            near = F.concat_ws("", two["match"], one["gap"], one["match"], piece["gap"])
            return F.struct(
                start.alias("start"),
                (start + F.char_length(piece["match"])).alias("end"),
                piece["match"].alias("found"),
                F.right(near, F.lit(BEFORE)).alias("lead"),
            )

        return F.transform(known["pieces"], span)

    begins = lambda them: F.struct(them.alias("pieces"), running(F.transform(them, length), lambda a, b: a + b).alias("begins"))
    return F.when(text.rlike(HINTS[kind]), bound(bound(pieces, begins), placed)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    values = F.transform(F.sequence(F.lit(1), F.char_length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """What a match of a certain kind must satisfy beyond its pattern."""
    if kind == "ip":
        return found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        digits = digits_of(found)
        return F.when(F.char_length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits_of(found)).between(8, 15)
    return F.lit(True)


def votes(kind: str, span: Column) -> Column:
    """The labelers' votes on a candidate as bits: shape 1, gazetteer 2, context 4."""
    lead = span["lead"]
    near = F.lower(F.concat(lead, F.substring(span["found"], 1, 4)))
    shape = span["found"].rlike(LIKELY[kind])
    named = near.rlike(r"(?:^|[^a-z])(?:" + "|".join(GAZETTEER) + ")")
    framed = lead.rlike(r"(?:[=:]|[=:]\x20|^|[.\n]\x20?)$")
    return shape.cast("int") + 2 * named.cast("int") + 4 * framed.cast("int")


def vote_beliefs(counts: Mapping[int, int], rounds: int = 50) -> dict[int, float]:
    """Belief that candidates with the given votes are real, by expectation-maximisation.

    ``counts`` has the number of candidates per combination of votes. Labelers are taken as independent;
    each starts out as right more often than not. Counts are smoothed, so few candidates change little.
    """
    share, hit, slip = 0.5, [0.8] * VOTES, [0.2] * VOTES
    beliefs: dict[int, float] = {}
    for _ in range(rounds):
        for code in counts:
            real, other = share, 1 - share
            for k in range(VOTES):
                cast = code >> k & 1
                real *= hit[k] if cast else 1 - hit[k]
                other *= slip[k] if cast else 1 - slip[k]
            beliefs[code] = real / (real + other)
        total, true = sum(counts.values()), sum(n * beliefs[c] for c, n in counts.items())
        share = (true + 5) / (total + 10)
        for k in range(VOTES):
            cast = {c: n for c, n in counts.items() if c >> k & 1}
            both = sum(n * beliefs[c] for c, n in cast.items())
            hit[k] = max(0.5, (both + 8) / (true + 10))
            slip[k] = min(0.5, (sum(cast.values()) - both + 2) / (total - true + 10))
    return beliefs


def fit_classifier(counts: Mapping[int, int], rounds: int = 300) -> list[float]:
    """Weights of a logistic classifier (bias, then one per labeler), trained on the beliefs."""
    beliefs = vote_beliefs(counts)
    total = sum(counts.values()) or 1
    weights = [-1.0] + [0.5] * VOTES
    for _ in range(rounds):
        slopes = [0.01 * w for w in weights]
        for code, n in counts.items():
            inputs = [1] + [code >> k & 1 for k in range(VOTES)]
            guess = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs))))
            for k, x in enumerate(inputs):
                slopes[k] += n / total * (guess - beliefs[code]) * x
        weights = [w - 2.0 * s for w, s in zip(weights, slopes)]
    return weights


def _vote_rows(text: Column, kind: str) -> Column:
    def row(span: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), votes(kind, span).alias("votes"))

    return F.transform(spans_of(text, kind, CANDIDATES[kind]), row)


def train_labelers(docs: DataFrame) -> dict[str, list[float]]:
    """Classifier weights of each uncertain kind, from the votes on all candidates in ``docs``."""
    text = F.coalesce("text", F.lit(""))
    candidates = F.concat(*[_vote_rows(text, kind) for kind in CANDIDATES])
    rows = docs.select(F.explode(candidates).alias("c")).groupBy("c.kind", "c.votes").count().collect()
    return {kind: fit_classifier({r["votes"]: r["count"] for r in rows if r["kind"] == kind}) for kind in CANDIDATES}


def _certain(text: Column, kind: str) -> Column:
    return F.filter(spans_of(text, kind, PATTERNS[kind]), lambda span: is_valid(kind, span["found"]))


def _decided(text: Column, kind: str, weights: list[float]) -> Column:
    bias, *each = weights

    def is_real(span: Column) -> Column:
        cast = votes(kind, span)
        return sum((w * F.getbit(cast, F.lit(k)) for k, w in enumerate(each)), F.lit(bias)) > 0

    return F.filter(spans_of(text, kind, CANDIDATES[kind]), is_real)


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, weights: dict[str, list[float]], name: str = "spans") -> DataFrame:
    """``docs`` with ``spans`` (or another ``name``): structs of ``kind``, ``start`` and ``end`` in code points, end exclusive.

    They are ordered by kind (certain kinds first) and start. A null or empty text has none. A column
    of that name is replaced. Kinds may overlap, spans of one kind do not.
    """
    text = F.coalesce("text", F.lit(""))
    certain = [_named(kind, _certain(text, kind)) for kind in PATTERNS]
    decided = [_named(kind, _decided(text, kind, weights[kind])) for kind in CANDIDATES]
    return docs.withColumn(name, F.concat(*certain, *decided))


def redact(docs: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced as one, by the kind of the first. ``n_chars``, if there is such a column, follows the
    text. Null and empty texts stay as they are, repeated rows are treated alike, and all other columns are kept.
    """
    text = F.col("text")
    (spans,) = unused(docs, "spans")
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replaced(known: Column) -> Column:
        def piece(span: Column, k: Column) -> Column:
            done = F.get(known["done"], k)
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] < done, "").otherwise(F.concat(text_between(known["blocks"], done, span["start"]), label))

        rest = text_between(known["blocks"], F.array_max(F.transform(known["spans"], lambda s: s["end"])), F.char_length(text).cast("long"))
        return F.concat(F.array_join(F.transform(known["spans"], piece), ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    done = lambda them: running(F.transform(them, lambda s: s["end"]), F.greatest)
    known = bound(by_start, lambda them: F.struct(them.alias("spans"), done(them).alias("done"), blocks.alias("blocks")))
    clean = F.when(F.size(spans) > 0, bound(known, replaced)).otherwise(text)
    marked = find_personal_data(docs, weights, spans).withColumn("text", clean)
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.char_length("text").cast("long"))
    return marked.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per certain kind, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_labelers(docs))
    certain = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
