"""The bucketed previous-row window against a plain per-session lag."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from clueflow.operators.enrich import with_previous


def _rows():
    rnd = random.Random(7)
    rows = []
    # A session much longer than the bucket, with index gaps that leave whole buckets empty.
    idx = 0
    for _ in range(60):
        idx += rnd.choice([1, 1, 1, 2, 9])
        rows.append((1, idx, rnd.choice([None, rnd.randint(-500, 5000)])))
    # A one-event session, a session whose only value is null, and a session starting past index 0.
    rows.append((2, 0, 10))
    rows.append((3, 0, None))
    rows += [(4, 13, 5), (4, 14, 3), (4, 20, 8)]
    return rows


def test_with_previous_matches_plain_lag_across_buckets(spark):
    df = spark.createDataFrame(_rows(), "session_id long, event_index long, elapsed_time long")
    plain = Window.partitionBy("session_id").orderBy("event_index")
    expected = df.withColumn("_prev", F.lag("elapsed_time").over(plain))
    for bucket_rows in (1, 4, 7, 1 << 16):
        got = with_previous(df, "elapsed_time", bucket_rows=bucket_rows)
        a = sorted(tuple(r) for r in got.select("session_id", "event_index", "elapsed_time", "_prev").collect())
        b = sorted(tuple(r) for r in expected.select("session_id", "event_index", "elapsed_time", "_prev").collect())
        assert a == b, bucket_rows


def test_with_previous_carries_session_statistics(spark):
    df = spark.createDataFrame(_rows(), "session_id long, event_index long, elapsed_time long")
    stats = df.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    got = with_previous(df, "elapsed_time", bucket_rows=4, session_stats=stats)
    counts = {r["session_id"]: r["n"] for r in stats.collect()}
    for r in got.select("session_id", "n").collect():
        assert r["n"] == counts[r["session_id"]]
    assert got.count() == df.count()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sessions=st.lists(
        st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-10**6, 10**9))), max_size=30),
        min_size=1, max_size=4,
    ),
    bucket_rows=st.integers(1, 9),
)
def test_with_previous_property(spark, sessions, bucket_rows):
    rows, seen = [], set()
    for sid, events in enumerate(sessions):
        for idx, value in events:
            if (sid, idx) not in seen:  # (session, index) is a key, as after deduplication
                seen.add((sid, idx))
                rows.append((sid, idx, value))
    df = spark.createDataFrame(rows, "session_id long, event_index long, elapsed_time long")
    plain = Window.partitionBy("session_id").orderBy("event_index")
    cols = ["session_id", "event_index", "elapsed_time", "_prev"]
    expected = sorted(tuple(r) for r in df.withColumn("_prev", F.lag("elapsed_time").over(plain)).select(cols).collect())
    got = sorted(tuple(r) for r in with_previous(df, "elapsed_time", bucket_rows=bucket_rows).select(cols).collect())
    assert got == expected
