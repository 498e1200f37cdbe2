"""Split jobs: which sessions train, validate or fall in which fold, shard or batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clueflow.operators import splits as S
from clueflow.plans.labels import attached_labels, clean_labels, event_sessions


def holdout_split(spark: SparkSession, data_dir: str, test_ratio: float = 0.2) -> DataFrame:
    """The first 80% of sessions by key train, the rest validate (no shuffling)."""
    return S.holdout_split(event_sessions(spark, data_dir), test_ratio)


def shuffled_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded, shuffled, near-equal session folds."""
    return S.shuffled_folds(event_sessions(spark, data_dir), k, seed)


def group_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten size-balanced folds that never split a session (rank by key, modulo k)."""
    return S.group_folds(event_sessions(spark, data_dir), k)


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible permutation of the sessions for the seed."""
    return S.seeded_positions(event_sessions(spark, data_dir), seed)


def class_shards(spark: SparkSession, data_dir: str, max_shards: int = 1) -> DataFrame:
    """Per question, positive slices each paired with all negatives, for balanced sub-models."""
    return S.class_shards(clean_labels(spark, data_dir), max_shards)


def training_batches(spark: SparkSession, data_dir: str, size: int = 32, seed: int = 42) -> DataFrame:
    """Labelled (session, question) rows in shuffled batches of 32."""
    return S.training_batches(attached_labels(spark, data_dir), size, seed)


def tail_sessions(spark: SparkSession, data_dir: str, n: int = 4713) -> DataFrame:
    """The last 4,713 sessions by key: the boosted model's fixed hold-out set."""
    return S.tail_keys(event_sessions(spark, data_dir), n)
