"""Answer keys: parsing and quarantine, question routing, attaching labels to sessions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clueflow.functions.columns import label_key_parts, lookup
from clueflow.schema import QUESTION_CUTS, QUESTIONS, route_question


def parse_labels(raw: DataFrame, key: str = "session_id", target: str = "correct") -> DataFrame:
    """Raw answer rows with parsed (sid, q) and a quarantine ``reason`` (null for usable rows)."""
    valid, sid, q = label_key_parts(key)
    correct = F.col(target)
    reason = (
        F.when(~valid, F.lit("malformed key"))
        .when(correct.isNull(), F.lit("null correct"))
        .when(~correct.isin(0, 1), F.lit("correct not 0 or 1"))
    )
    return raw.select(
        F.col(key).alias("raw_key"),
        correct.cast("int").alias("correct"),
        F.when(valid, sid).alias("sid"),
        F.when(valid, q).alias("q"),
        reason.alias("reason"),
    )


def clean_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, quarantine).

    labels: one row per (session_id, q) whose usable rows all agree, with that answer. Exact repeats
    collapse in the same ``groupBy`` that detects disagreement, with partial aggregation map-side.
    quarantine: raw rows with a reason -- malformed key, null or non-binary answer, or a key whose
    rows disagree (all of its rows).
    """
    parsed = parse_labels(raw)
    usable = parsed.where(F.col("reason").isNull())
    per_key = usable.groupBy("sid", "q").agg(F.min("correct").alias("lo"), F.max("correct").alias("hi"))
    labels = per_key.where(F.col("lo") == F.col("hi")).select(
        F.col("sid").alias("session_id"), F.col("q").cast("int").alias("q"), F.col("lo").cast("int").alias("correct")
    )
    conflicts = per_key.where(F.col("lo") != F.col("hi")).select("sid", "q")
    rejected = parsed.where(F.col("reason").isNotNull()).select("raw_key", "correct", "reason")
    conflicting = usable.join(conflicts, on=["sid", "q"], how="left_semi").select(
        "raw_key", "correct", F.lit("conflicting answers").alias("reason")
    )
    return labels, rejected.unionByName(conflicting)


def routing_from_cuts(cuts: tuple[int, int] = QUESTION_CUTS) -> dict[int, str]:
    return {q: route_question(q, cuts) for q in QUESTIONS}


def routing_table(level_groups: DataFrame) -> DataFrame:
    """(q, level_group) for q in 1-18 covered by a row's [first_q, last_q]."""
    return (
        level_groups.select("level_group", F.explode(F.sequence("first_q", "last_q")).alias("q"))
        .where(F.col("q").between(1, 18))
        .select(F.col("q").cast("int").alias("q"), "level_group")
    )


def collect_routing(level_groups: DataFrame) -> dict[int, str]:
    """The routing as a dict; a question covered by two level groups is an error."""
    rows = routing_table(level_groups).limit(1000).collect()
    out: dict[int, str] = {}
    for r in rows:
        if r["q"] in out and out[r["q"]] != r["level_group"]:
            raise ValueError(f"question {r['q']} is covered by two level groups")
        out[r["q"]] = r["level_group"]
    return out


def attach_labels(sessions: DataFrame, labels: DataFrame, routing: Mapping[int, str]) -> DataFrame:
    """(session_id, q, level_group, correct) for sessions present in the events; labels of other
    sessions are ignored. The routing is an at most 18-entry literal map."""
    return (
        labels.join(sessions, on="session_id", how="left_semi")
        .withColumn("level_group", lookup(dict(routing), F.col("q")))
        .where(F.col("level_group").isNotNull())
        .select("session_id", "q", "level_group", "correct")
    )


def missing_labels(sessions: DataFrame, labels: DataFrame, routing: Mapping[int, str]) -> DataFrame:
    """Every (session_id, q) of an event session without a clean label."""
    grid = sessions.select("session_id", F.explode(F.array(*[F.lit(q) for q in sorted(routing)])).alias("q"))
    return grid.join(labels.select("session_id", "q"), on=["session_id", "q"], how="left_anti")
