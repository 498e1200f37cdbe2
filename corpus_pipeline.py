"""A corpus pipeline: from raw documents to token ids.

Texts without a language go, one document of each group of near copies stays, personal data is replaced,
sources are mixed to their target weights, and what is left is encoded. Every stage reads what the one
before it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm import bpe, jaccard, language, mixing, personal_data
from clueflow.llm.columns import stored
from clueflow.llm.names import unused
from clueflow.sources.tables import read_table, reusable


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be found: null, empty or without letters."""
    model = language.model_for(docs)
    if not model.languages:
        # Without labelled documents every language is unknown, which says nothing about a text.
        return docs.where(language.has_letters(F.col("text")))
    names = unused(docs, "lang_pred", "score")
    found = language.identify_languages(docs, model, names)
    return found.where(F.col(names[0]) != language.UNKNOWN).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, with the group's smallest id.

    Every row goes by its own text: rows that only share an id stay, and so do rows without an id or words.
    """
    links = jaccard.link_rows(docs).where("doc_id is not null")
    stays = F.col("set_id").isNull() | (F.col("leads") & (F.col("doc_id") == F.col("component_id")))
    rows = reusable(links.groupBy("doc_id", "set_id").agg(F.count(F.lit(1)).alias("rows"), F.bool_and(stays).alias("stays")))
    whole = F.col("stays") & (F.col("set_id").isNull() | (F.col("rows") == 1))
    ids = rows.groupBy("doc_id").agg(F.bool_and(whole).alias("whole"), F.bool_or("stays").alias("some"))
    touched = reusable(ids.where("not whole"))
    few = touched.count() <= jaccard.BROADCAST_ROWS
    sent = lambda df: F.broadcast(df) if few else df
    kept = docs.join(sent(touched.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    mixed = touched.where("some").select("doc_id")
    if mixed.isEmpty():
        return kept
    # Some rows of these ids go and others stay, so their texts decide.
    packed = docs.join(sent(mixed), "doc_id", "left_semi").select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    own = jaccard.set_ids(packed).join(rows.where("not stays").select("doc_id", "set_id"), ["doc_id", "set_id"], "left_anti")
    wordless = F.when(F.col("set_id").isNull(), F.monotonically_increasing_id())
    return kept.union(own.withColumn("wordless", wordless).dropDuplicates(["doc_id", "set_id", "wordless"]).select("row.*"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of each mail address, number and credential."""
    return personal_data.redact(docs, personal_data.train_labelers(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until every source has its share of the words."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    table = bpe.word_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return bpe.encode(docs, table).select("doc_id", "source", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
