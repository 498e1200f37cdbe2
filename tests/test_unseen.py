"""Calibration, scores on unseen folds, drift and running sums against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clueflow.operators.calibration import monotone_steps
from clueflow.operators.ranking import running_sums
from clueflow.plans import evaluation


def plain_fit(prob: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different scores, ascending, and the value of the least-squares non-decreasing function at each: a max-min of means."""
    xs = np.unique(prob)
    n = np.array([(prob == x).sum() for x in xs])
    ones = np.array([truth[prob == x].sum() for x in xs])
    sums, counts = np.concatenate([[0], np.cumsum(ones)]), np.concatenate([[0], np.cumsum(n)])
    values = [max(min((sums[j] - sums[i]) / (counts[j] - counts[i]) for j in range(k + 1, len(xs) + 1)) for i in range(k + 1)) for k in range(len(xs))]
    return xs, np.array(values)


def test_monotone_steps_equal_a_plain_fit(spark):
    source = np.random.default_rng(1)
    rows, wanted = [], {}
    for group in range(4):
        prob = np.round(source.random(150), 2)
        truth = (source.random(150) < (0.3, prob, 1 - prob, 1.0)[group]).astype(int)
        wanted[group] = plain_fit(prob, truth)
        rows += [(group, float(x), int((prob == x).sum()), int(truth[prob == x].sum())) for x in wanted[group][0]]
    points = spark.createDataFrame(rows, "g int, prob double, n long, total long")
    found = {r["g"]: r for r in monotone_steps(points, ["g"]).collect()}
    for group, (xs, values) in wanted.items():
        step = np.searchsorted(found[group]["starts"], xs, side="right") - 1
        np.testing.assert_allclose(np.array(found[group]["values"])[step], values, rtol=1e-12)
    assert monotone_steps(points.limit(0), ["g"]).count() == 0


def test_calibration_uses_other_folds_only(spark, odd):
    cells = evaluation.scored_cells(spark, odd).toPandas()
    found = evaluation.calibrated_scores(spark, odd).toPandas()
    assert len(found) == len(cells)
    model, fold = "svm", int(cells[cells["model"] == "svm"]["fold"].iloc[0])
    others = cells[(cells["model"] == model) & (cells["fold"] != fold)]
    blocks: list[list[float]] = []
    for prob, truths in others.groupby("prob")["correct"]:
        blocks.append([prob, len(truths), truths.sum()])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][1] >= blocks[-1][2] / blocks[-1][1]:
            _, n, total = blocks.pop()
            blocks[-1][1] += n
            blocks[-1][2] += total
    starts, values = np.array([b[0] for b in blocks]), np.array([b[2] / b[1] for b in blocks])
    mine = found[(found["model"] == model) & (found["fold"] == fold)]
    place = np.maximum(np.searchsorted(starts, mine["prob"], side="right") - 1, 0)
    np.testing.assert_allclose(mine["calibrated"], values[place], rtol=1e-12)


def test_unseen_scores_equal_separate_searches(spark, odd):
    found = {(None if pd.isna(r.fold) else r.fold, r.contender): r for r in evaluation.blend_unseen_f1(spark, odd).toPandas().itertuples()}
    cells = evaluation.align_predictions(spark, odd).toPandas()
    place = {s: k % 5 for k, s in enumerate(sorted(cells["session_id"].unique()))}
    fold, truth = cells["session_id"].map(place).to_numpy(), cells["correct"].to_numpy() == 1
    units = np.rint(cells[["boosted", "svm", "neural"]].to_numpy() * 10_000).astype(int)
    half = lambda a, t: 2 * (a & t).sum() / max(1, a.sum() + t.sum())
    f1 = lambda a, t: (half(a, t) + half(~a, ~t)) / 2
    grids = {
        "boosted": ([(100, 0)], range(40, 81)),
        "svm": ([(0, 100)], range(40, 80)),
        "neural": ([(0, 0)], range(40, 80)),
        "blend": ([(a, b) for a in range(0, 100, 5) for b in range(100 - a)], range(40, 81)),
    }
    assert len(found) == 4 * 6
    for contender, (pairs, grid) in grids.items():
        said = np.zeros(len(cells), dtype=bool)
        for k in range(5) if contender != "blend" else [2]:
            row, out = found[k, contender], fold != k
            best = (-1.0, None)
            for wb, ws in pairs:
                blend = units @ np.array([wb, ws, 100 - wb - ws])
                for t in grid:
                    score = f1(blend[out] > t * 10_000, truth[out])
                    best = max(best, (score, (wb, ws, t)), key=lambda x: x[0])
            wb, ws, t = best[1]
            assert (row.w_boosted, row.w_svm, row.threshold) == (wb / 100, ws / 100, t / 100)
            said[~out] = (units @ np.array([wb, ws, 100 - wb - ws]) > t * 10_000)[~out]
            assert row.rows == (~out).sum() and row.macro_f1 == pytest.approx(f1(said[~out], truth[~out]))
        if contender != "blend":
            assert found[None, contender].macro_f1 == pytest.approx(f1(said, truth))
        assert found[None, contender].rows == len(cells)


def test_running_sums_equal_a_plain_loop(spark):
    source = random.Random(2)
    rows = [(source.choice(["a", "b", None]), source.choice(["x", "é", "", None]) and f"k{n}", source.randrange(9)) for n in range(500)]
    table = spark.createDataFrame(rows, "g string, k string, v int")
    found = running_sums(table, ["k", "v"], {"upto": F.col("v"), "place": F.lit(1)}, ["g"]).collect()
    assert len(found) == 500
    for group in ("a", "b", None):
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[2]))
        mine = sorted((r for r in found if r["g"] == group), key=lambda r: r["place"])
        assert [r["place"] for r in mine] == list(range(1, len(ordered) + 1))
        assert [tuple(r)[:3] for r in mine] == ordered
        assert [r["upto"] for r in mine] == np.cumsum([r[2] for r in ordered]).tolist()
