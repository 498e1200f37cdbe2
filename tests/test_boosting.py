"""Boosted trees: early stopping, monotonic constraints, saved models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clueflow.operators.boosting import fit_trees, log_loss, log_odds, probability
from clueflow.plans import profiling
from clueflow.operators import clean
from clueflow.functions.columns import label_key_parts


def invented(rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    source = np.random.default_rng(seed)
    x = source.normal(size=(rows, 4))
    return x, (source.random(rows) < probability(2 * x[:, 0] - x[:, 1])).astype(float)


def test_early_stopping_reports_the_plain_log_loss():
    train, held = invented(800, 1), invented(400, 2)
    trees, losses = fit_trees(*train, held, rate=0.1, max_trees=400, patience=20)
    best = int(np.argmin(losses))
    assert len(trees.value) == best + 1 and len(losses) == best + 21
    p = probability(log_odds(trees, held[0]))
    assert np.isclose(losses[best], -np.mean(held[1] * np.log(p) + (1 - held[1]) * np.log(1 - p)))
    assert losses[best] < log_loss(np.zeros(len(p)), held[1]) - 0.1


def test_scores_follow_the_constraints():
    x, y = invented(600, 3)
    trees, _ = fit_trees(x, 1 - y, max_trees=60, rate=0.2, monotone=[1, 0, -1, 0])
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(x[:20], 50, axis=0)
        line[:, feature] = np.tile(np.linspace(-3, 3, 50), 20)
        steps = np.diff(log_odds(trees, line).reshape(20, 50), axis=1)
        assert (sign * steps >= -1e-12).all()


def test_sentinels_leave_nan_alone(spark):
    rows = clean.fill_sentinel(spark.createDataFrame([(None,), (float("nan"),), (2.0,)], "x double"), ["x"]).collect()
    assert rows[0]["x"] == -1.0 and np.isnan(rows[1]["x"]) and rows[2]["x"] == 2.0


def test_answer_keys_lose_all_white_space(spark):
    valid, session, q = label_key_parts("key")
    row = spark.createDataFrame([("\t12_q3 \n",)], "key string").select(valid.alias("v"), session.alias("s"), q.alias("q")).first()
    assert tuple(row) == (True, 12, 3)


def test_histogram_markers_end_at_the_last_edge(spark, tmp_path):
    rows = spark.createDataFrame([("map_hover", 57_000.0)], "event_name string, hover_duration double")
    rows = rows.withColumns({"session_id": F.lit(1).cast("long"), "event_index": F.lit(0).cast("long")})
    rows.write.parquet(str(tmp_path / "game_events.parquet"))
    assert {r["bin"] for r in profiling.hover_histogram_markers(spark, str(tmp_path)).collect()} == {50}
