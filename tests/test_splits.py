"""Split properties: disjoint, complete, balanced, reproducible; and the hand-worked cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clueflow.operators import splits as S
from clueflow.operators.ranking import global_rank
from clueflow.plans import reference_sql, splits
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["holdout_split", "group_folds", "tail_sessions"])
def test_split_matches_sql(spark, odd, name):
    assert_matches_sql(getattr(splits, name)(spark, odd), odd, reference_sql(name))


def test_holdout_of_seven_sessions(spark):
    sessions = spark.createDataFrame([(i,) for i in [9, 3, 5, 1, 7, 11, 13]], "session_id long")
    rows = {r.session_id: r.split for r in S.holdout_split(sessions, 0.2).collect()}
    assert Counter(rows.values()) == {"train": 5, "valid": 2}
    assert rows[11] == rows[13] == "valid"


def test_global_rank_across_many_buckets(spark):
    # Tiny buckets force the offset arithmetic across hundreds of buckets, with repeated keys.
    df = spark.range(5000).select(((F.col("id") * 7919) % 3001).alias("k"), F.col("id"))
    got = global_rank(df, ["k", "id"], rows_per_bucket=10).orderBy("position").collect()
    assert [r.position for r in got] == list(range(5000))
    keys = [(r.k, r.id) for r in got]
    assert keys == sorted(keys)


def test_shuffled_folds_balanced_and_stable(spark, sf01):
    a = {r.session_id: r.fold for r in splits.shuffled_folds(spark, sf01).collect()}
    b = {r.session_id: r.fold for r in splits.shuffled_folds(spark, sf01).collect()}
    assert a == b
    sizes = Counter(a.values())
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    n = spark.read.parquet(f"{sf01}/game_events.parquet").select("session_id").distinct().count()
    assert len(a) == n


def test_seeded_shuffle_is_permutation_and_ignores_repeats(spark, sf01):
    ev = spark.read.parquet(f"{sf01}/game_events.parquet").select("session_id")
    a = {r.session_id: r.position for r in S.seeded_positions(ev, 42).collect()}
    b = {r.session_id: r.position for r in S.seeded_positions(ev.union(ev).repartition(3), 42).collect()}
    c = {r.session_id: r.position for r in S.seeded_positions(ev, 7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a)))
    assert a != c


def test_class_shard_sizes(spark):
    labels = spark.createDataFrame([(i, 1, 1) for i in range(10)] + [(100 + i, 1, 0) for i in range(3)], "session_id long, q int, correct int")
    for limit, expected in ((5, [3, 3, 4]), (2, [5, 5])):
        rows = S.class_shards(labels, limit).collect()
        pos = Counter(r.shard for r in rows if r.correct == 1)
        neg = Counter(r.shard for r in rows if r.correct == 0)
        assert sorted(pos.values()) == expected
        assert all(neg[s] == 3 for s in pos)
        assert len({r.session_id for r in rows if r.correct == 1}) == 10


def test_training_batches(spark, sf01):
    rows = splits.training_batches(spark, sf01).collect()
    sizes = Counter(r.batch for r in rows)
    last = max(sizes)
    assert all(sizes[b] == 32 for b in range(last))
    assert 1 <= sizes[last] <= 32 and len(rows) == sum(sizes.values())
