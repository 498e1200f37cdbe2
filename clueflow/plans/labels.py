"""Label jobs: ingesting answer keys, routing questions, attaching labels, label summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.operators import labels as L
from clueflow.schema import QUESTIONS
from clueflow.session import work_path
from clueflow.sources.sinks import write_table
from clueflow.sources.tables import game_events, read_table


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean labels (session_id, q, correct) as a lazy plan."""
    return L.clean_labels(read_table(spark, data_dir, "question_labels"))[0]


def ingest_question_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw answer keys; write the clean label table and a quarantine of rejected rows."""
    labels, quarantine = L.clean_labels(read_table(spark, data_dir, "question_labels"))
    base = work_path(spark, "ingest_question_labels")
    write_table(quarantine, f"{base}/quarantine")
    return write_table(labels, f"{base}/labels")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions answering each question correctly and incorrectly; 36 rows, 0 for an empty class."""
    counts = clean_labels(spark, data_dir).groupBy("q", "correct").agg(F.count(F.lit(1)).alias("sessions"))
    grid = spark.range(1, 19).select(F.col("id").cast("int").alias("q")).select(
        "q", F.explode(F.array(F.lit(0), F.lit(1))).alias("correct")
    )
    # Both sides hold at most 36 rows (q in 1-18, correct in 0-1).
    return grid.join(F.broadcast(counts), on=["q", "correct"], how="left").select(
        "q", "correct", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question 1-18 with the level group whose features predict it."""
    level_groups = read_table(spark, data_dir, "level_groups")
    L.collect_routing(level_groups)  # raises when a question is covered twice
    return L.routing_table(level_groups)


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_events(spark, data_dir).select("session_id").distinct()


def attached_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    routing = L.collect_routing(read_table(spark, data_dir, "level_groups"))
    return L.attach_labels(event_sessions(spark, data_dir), clean_labels(spark, data_dir), routing)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event session's labelled questions with their routed level group and answer; the
    (session, question) pairs without a clean label are written as a report."""
    routing = L.collect_routing(read_table(spark, data_dir, "level_groups"))
    sessions = event_sessions(spark, data_dir)
    labels = clean_labels(spark, data_dir)
    write_table(L.missing_labels(sessions, labels, routing), work_path(spark, "attach_labels") + "/missing")
    return L.attach_labels(sessions, labels, routing)


def question_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled session, columns q1..q18 holding its answers (null where unlabelled)."""
    labels = clean_labels(spark, data_dir)
    return labels.groupBy("session_id").agg(
        *[F.max(F.when(F.col("q") == q, F.col("correct"))).cast("int").alias(f"q{q}") for q in QUESTIONS]
    )


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_scores without repeats and without null or NaN probabilities."""
    scores = read_table(spark, data_dir, "model_scores")
    return scores.dropDuplicates(["model", "session_id", "q"]).where(
        F.col("prob").isNotNull() & ~F.isnan("prob")
    )


def prediction_grid(spark: SparkSession, data_dir: str, model: str = "boosted") -> DataFrame:
    """One model's probabilities on the complete labelled-session x question grid, 0 where unscored."""
    sessions = clean_labels(spark, data_dir).select("session_id").distinct()
    grid = sessions.select("session_id", F.explode(F.sequence(F.lit(1), F.lit(18))).alias("q"))
    scores = clean_scores(spark, data_dir).where(F.col("model") == model).select("session_id", "q", "prob")
    return grid.join(scores, on=["session_id", "q"], how="left").select(
        "session_id", F.col("q").cast("int").alias("q"), F.coalesce("prob", F.lit(0.0)).alias("prob")
    )
