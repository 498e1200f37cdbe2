"""Session splits: hold-out, folds, seeded shuffles, class shards and training batches.

Every split is decided per session key (or per labelled row) from a global position; positions come
from ``global_rank``, which never funnels rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clueflow.operators.ranking import global_rank, seeded_hash


def positions_by_key(sessions: DataFrame, key: str = "session_id") -> DataFrame:
    """(key, position): 0-based rank of each distinct key in ascending order."""
    return global_rank(sessions.select(key).distinct(), [key])


def holdout_split(sessions: DataFrame, test_ratio: float = 0.2, key: str = "session_id") -> DataFrame:
    """The first floor(n * (1 - test_ratio)) keys in ascending order train, the rest validate."""
    ranked = positions_by_key(sessions, key)
    n = ranked.count()
    cut = int(n * (1 - test_ratio))
    return ranked.select(key, F.when(F.col("position") < cut, F.lit("train")).otherwise(F.lit("valid")).alias("split"))


def tail_keys(sessions: DataFrame, n: int, key: str = "session_id") -> DataFrame:
    """The ``n`` largest keys (all keys when there are at most ``n``)."""
    ranked = positions_by_key(sessions, key)
    total = ranked.count()
    return ranked.where(F.col("position") >= total - n).select(key)


def group_folds(sessions: DataFrame, k: int = 10, key: str = "session_id") -> DataFrame:
    """Equal-weight sessions into ``k`` folds by ascending key rank modulo k (sizes differ by <= 1)."""
    ranked = positions_by_key(sessions, key)
    return ranked.select(key, (F.col("position") % k).cast("int").alias("fold"))


def seeded_positions(sessions: DataFrame, seed: int = 42, key: str = "session_id") -> DataFrame:
    """(key, position): a permutation of 0..n-1 that depends only on the seed and the key set."""
    keys = sessions.select(key).distinct().withColumn("_h", seeded_hash(seed, key))
    return global_rank(keys, ["_h", key]).select(key, "position")


def shuffled_folds(sessions: DataFrame, k: int = 5, seed: int = 42, key: str = "session_id") -> DataFrame:
    """Seeded, shuffled folds of near-equal size (differing by at most one)."""
    return seeded_positions(sessions, seed, key).select(key, (F.col("position") % k).cast("int").alias("fold"))


def training_batches(rows: DataFrame, size: int = 32, seed: int = 42, keys=("session_id", "q")) -> DataFrame:
    """Rows in a seeded pseudo-random order, cut into batches of ``size`` (the last holds the rest)."""
    hashed = rows.select(*keys).withColumn("_h", seeded_hash(seed, *keys))
    ranked = global_rank(hashed, ["_h", *keys])
    return ranked.select(*keys, F.floor(F.col("position") / size).cast("long").alias("batch"))


def class_shards(labels: DataFrame, max_shards: int = 1, seed: int = 42) -> DataFrame:
    """Per question: m = max(1, min(n1 div n0, max_shards)) shards (1 when n0 = 0); each holds all
    negatives and one slice of the positives -- n1 div m of them when n1 div n0 exceeds max_shards,
    else n0 -- with the last slice taking the remaining positives.

    Positives are ordered per question by a seeded hash; negatives are repeated once per shard.
    """
    counts = labels.groupBy("q").agg(
        F.count_if(F.col("correct") == 1).alias("n1"), F.count_if(F.col("correct") == 0).alias("n0")
    )
    ratio = F.when(F.col("n0") > 0, F.floor(F.col("n1") / F.col("n0")))
    m = F.when(F.col("n0") == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(ratio, F.lit(max_shards))))
    slice_size = F.when(F.col("n0") == 0, F.greatest(F.col("n1"), F.lit(1))).when(
        ratio > max_shards, F.floor(F.col("n1") / m)
    ).otherwise(F.col("n0"))
    plan = counts.select("q", m.cast("int").alias("m"), slice_size.cast("long").alias("slice"))
    # ``plan`` has one row per question (at most 18).
    planned = labels.join(F.broadcast(plan), on="q")
    positives = global_rank(
        planned.where(F.col("correct") == 1).withColumn("_h", seeded_hash(seed, "q", "session_id")),
        ["_h", "session_id"],
        partition_by=["q"],
    ).select(
        "q",
        F.least(F.floor(F.col("position") / F.col("slice")), F.col("m") - 1).cast("int").alias("shard"),
        "session_id",
        "correct",
    )
    negatives = planned.where(F.col("correct") == 0).select(
        "q", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("shard"), "session_id", "correct"
    )
    return positives.unionByName(negatives.select("q", F.col("shard").cast("int"), "session_id", "correct"))
