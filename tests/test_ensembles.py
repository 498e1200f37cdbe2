"""Model families, blending and the model store."""

from __future__ import annotations

import numpy as np
import pytest
from clueflow.operators import metrics as M


def auc(score: np.ndarray, truth: np.ndarray) -> float:
    ones, zeros = score[truth == 1][:, None], score[truth == 0][None]
    return float(((ones > zeros) + 0.5 * (ones == zeros)).mean())


@pytest.mark.parametrize("decimals", [True, False])
def test_blend_counts_equal_a_plain_search(spark, decimals):
    random = np.random.default_rng(3)
    scores = np.round(random.random((300, 3)), 4 if decimals else 12)
    truth, part = random.integers(0, 2, 300), random.integers(0, 2, 300)
    rows = [(*map(float, s), int(t), int(p)) for s, t, p in zip(scores, truth, part)]
    cells = spark.createDataFrame(rows, "boosted double, svm double, neural double, correct int, part int").repartition(3)
    curve = M.curve_from_counts(M.blend_counts(cells, ["part"], decimals), ["part", "wb", "ws"])
    found = {(r["part"], r["wb"], r["ws"], r["k"]): r["macro_f1"] for r in curve.collect()}
    assert len(found) == 2 * 1050 * 41
    for p, wb, ws, k in [(0, 0, 0, 40), (1, 95, 4, 55), (0, 35, 64, 50), (1, 50, 25, 80)]:
        s = scores[part == p]
        if decimals:
            u = np.rint(s * 10_000).astype(int)
            above = wb * u[:, 0] + ws * u[:, 1] + (100 - wb - ws) * u[:, 2] > k * 10_000
        else:
            above = wb / 100 * s[:, 0] + ws / 100 * s[:, 1] + (1.0 - wb / 100 - ws / 100) * s[:, 2] > k / 100
        f1 = lambda a, t: 2 * (a & t).sum() / max(1, a.sum() + t.sum())
        t = truth[part == p] == 1
        assert found[p, wb, ws, k] == pytest.approx((f1(above, t) + f1(~above, ~t)) / 2)
    best = {r["part"]: r for r in M.best_blend(curve, ["part"]).collect()}
    for p in (0, 1):
        wanted = min((-f, wb, ws, k) for (q, wb, ws, k), f in found.items() if q == p)
        assert (-best[p]["macro_f1"], best[p]["wb"], best[p]["ws"], best[p]["k"]) == wanted
