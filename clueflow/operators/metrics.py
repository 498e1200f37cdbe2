"""Classification metrics, threshold search and model blending over long-form predictions.

Scores are compared as exact integers: a probability with four decimals becomes a count of 1e-4
units, a threshold k/100 becomes 100*k units, a weight in hundredths multiplies units exactly. No
float grid drifts (0.62 is never "above" 0.62).

A threshold curve never rescans the cells per threshold. Each cell is reduced to the index of the
highest grid threshold it exceeds; cells are counted per (group, truth, index), and every point of
the curve is a cumulative sum over that small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROB_SCALE = 10_000  # probabilities carry four decimals
GRID_LO, GRID_HI = 40, 80  # thresholds k/100


def grid_top(model: Column) -> Column:
    """Last grid threshold (in hundredths) of a model: 80 for 'boosted', 79 for the others."""
    return F.when(model == F.lit("boosted"), F.lit(GRID_HI)).otherwise(F.lit(GRID_HI - 1))


def f1_pair(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Macro F1: mean over classes 1 and 0 of 2*TP/(2*TP+FP+FN), 0 when that is 0/0."""
    f1_pos = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    f1_neg = F.coalesce(F.try_divide(2 * tn, 2 * tn + fn + fp), F.lit(0.0))
    return (f1_pos.cast("double") + f1_neg.cast("double")) / 2.0


def confusion_aggs(predicted: Column, truth: Column | None = None) -> list[Column]:
    truth = F.col("correct") if truth is None else truth
    return [
        F.count_if((predicted == 1) & (truth == 1)).alias("tp"),
        F.count_if((predicted == 1) & (truth == 0)).alias("fp"),
        F.count_if((predicted == 0) & (truth == 1)).alias("fn"),
        F.count_if((predicted == 0) & (truth == 0)).alias("tn"),
    ]


def macro_f1_at(cells: DataFrame, group: Sequence[str], threshold_units: float, units_col: str = "pu") -> DataFrame:
    """(group..., rows, macro_f1) with predicted = score > threshold."""
    pred = (F.col(units_col) > F.lit(threshold_units)).cast("int")
    return cells.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), *confusion_aggs(pred)).select(
        *group, "rows", f1_pair(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("macro_f1")
    )


def exceed_index(units: Column, units_per_step: int, lo: int = GRID_LO, hi: int = GRID_HI) -> Column:
    """The largest k in [lo, hi] with units > k*units_per_step, or lo-1 when none (clipped to hi)."""
    k = F.floor((units - F.lit(1)) / F.lit(units_per_step))
    return F.least(F.greatest(k, F.lit(lo - 1)), F.lit(hi)).cast("int")


def bucket_counts(cells: DataFrame, group: Sequence[str], index: Column) -> DataFrame:
    """Cells counted per (group, truth, exceed index): at most groups x 2 x 42 rows."""
    return cells.groupBy(*group, "correct", index.alias("c")).agg(F.count(F.lit(1)).alias("n"))


def curve_from_counts(counts: DataFrame, group: Sequence[str], top: Column | int = GRID_HI, lo: int = GRID_LO) -> DataFrame:
    """(group..., k, threshold, macro_f1, rows) for every grid threshold k/100, lo <= k <= top."""
    top_col = top if isinstance(top, Column) else F.lit(top)
    exploded = counts.withColumn("_top", top_col).select(
        *group, "correct", "c", "n", F.explode(F.sequence(F.lit(lo), F.col("_top"))).alias("k")
    )
    above = F.col("c") >= F.col("k")
    pos = F.col("correct") == 1
    agg = exploded.groupBy(*group, "k").agg(
        F.sum(F.when(above & pos, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(above & ~pos, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above & pos, F.col("n")).otherwise(0)).alias("fn"),
        F.sum(F.when(~above & ~pos, F.col("n")).otherwise(0)).alias("tn"),
    )
    return agg.select(
        *group,
        F.col("k"),
        (F.col("k").cast("double") / 100.0).alias("threshold"),
        f1_pair(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("macro_f1"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("long").alias("rows"),
    )


def best_of_curve(curve: DataFrame, group: Sequence[str], f1_col: str = "macro_f1") -> DataFrame:
    """Per group the threshold with the highest F1; the lowest threshold wins exact ties."""
    best = curve.groupBy(*group).agg(
        F.max(F.struct(F.col(f1_col).alias("f"), (-F.col("k")).alias("nk"), F.col("rows").alias("rows"))).alias("b")
    )
    return best.select(
        *group,
        (-F.col("b.nk")).alias("k"),
        ((-F.col("b.nk")).cast("double") / 100.0).alias("threshold"),
        F.col("b.f").alias(f1_col),
        F.col("b.rows").alias("rows"),
    )


def classification_report(cells: DataFrame, group: Sequence[str], threshold_units: Column) -> DataFrame:
    """Per group and class: precision, recall, F1 and support at predicted = score >= threshold,
    plus 'accuracy', 'macro avg' and 'weighted avg' rows.

    Undefined ratios take the number of the class that occurs in truth but is never predicted, when
    exactly one class is like that; otherwise they are 0.
    """
    pred = (F.col("pu") >= threshold_units).cast("int")
    conf = cells.groupBy(*group).agg(*confusion_aggs(pred))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    missed1 = ((tp + fn) > 0) & ((tp + fp) == 0)
    missed0 = ((tn + fp) > 0) & ((tn + fn) == 0)
    z = F.when(missed1 & ~missed0, F.lit(1.0)).otherwise(F.lit(0.0))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(z)

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1 = F.when((p1 + r1) > 0, 2 * p1 * r1 / (p1 + r1)).otherwise(z)
    f0 = F.when((p0 + r0) > 0, 2 * p0 * r0 / (p0 + r0)).otherwise(z)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1

    def weighted(a, b):
        return F.when(total > 0, (a * s0 + b * s1) / total).otherwise(F.lit(0.0))

    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.when(total > 0, (tp + tn) / total), total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    ]
    items = [
        F.struct(
            F.lit(name).alias("class"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("long").alias("support"),
        )
        for name, p, r, f, s in rows
    ]
    return conf.select(*group, F.inline(F.array(*items)))


# ---- blending ------------------------------------------------------------------------------------


def blend_units(wb: Column, ws: Column) -> Column:
    """Blend in 1e-6 units from weights in hundredths: wb*boosted + ws*svm + (100-wb-ws)*neural.

    A threshold k/100 is k * 10,000 of these units.
    """
    return wb * F.col("ub") + ws * F.col("us") + (F.lit(100) - wb - ws) * F.col("un")


# Weights of the first two models in hundredths: steps of 5 and of 1, and the third keeps at least 1. 1,050 in all.
WEIGHTINGS = [(wb, ws) for wb in range(0, 100, 5) for ws in range(100 - wb)]


def blend_counts(cells: DataFrame, group: Sequence[str] = (), decimals: bool = False) -> DataFrame:
    """Cells counted per (group, weighting ``wb`` and ``ws``, truth, exceed index) of the blended probabilities.

    ``cells`` has the probabilities ``boosted``, ``svm`` and ``neural``, and ``correct``. With ``decimals`` they have four
    decimals and are blended as whole units, so that no rounding error lifts one above a threshold. Each task adds up
    its own cells in arrays, so only about 1,050 x 2 x 42 counts a task and group are shuffled.
    """
    width = GRID_HI - GRID_LO + 2
    thresholds = np.arange(GRID_LO, GRID_HI + 1)
    keys = list(group)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            batch = batch.reset_index(drop=True)
            parts = batch.groupby(keys, dropna=False).indices.items() if keys else [((), slice(None))]
            boosted, svm, neural = (batch[m].to_numpy(dtype=np.float64) for m in ("boosted", "svm", "neural"))
            if decimals:
                boosted, svm, neural = (np.rint(x * PROB_SCALE).astype(np.int64) for x in (boosted, svm, neural))
            truth = batch["correct"].to_numpy(dtype=np.int64) * width
            for key, places in parts:
                sums = total.setdefault(key if isinstance(key, tuple) else (key,), np.zeros((len(WEIGHTINGS), 2 * width), dtype=np.int64))
                b, s, n, own = boosted[places], svm[places], neural[places], truth[places]
                for k, (wb, ws) in enumerate(WEIGHTINGS):
                    if decimals:
                        blend, grid = wb * b + ws * s + (100 - wb - ws) * n, thresholds * PROB_SCALE
                    else:
                        blend, grid = wb / 100 * b + ws / 100 * s + (1.0 - wb / 100 - ws / 100) * n, thresholds / 100
                    sums[k] += np.bincount(own + np.searchsorted(grid, blend, side="left"), minlength=2 * width)
        for key, sums in total.items():
            weighting, place = np.nonzero(sums)
            found = pd.DataFrame({name: [value] * len(place) for name, value in zip(keys, key)})
            pairs = np.array(WEIGHTINGS)[weighting]
            yield found.assign(wb=pairs[:, 0], ws=pairs[:, 1], correct=place // width, c=GRID_LO - 1 + place % width, n=sums[weighting, place])

    own = "".join(f"{name} {dict(cells.dtypes)[name]}, " for name in keys)
    counted = cells.select(*keys, "boosted", "svm", "neural", "correct").mapInPandas(run, own + "wb int, ws int, correct int, c int, n long")
    return counted.groupBy(*keys, "wb", "ws", "correct", "c").agg(F.sum("n").alias("n"))


def best_blend(curve: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., wb, ws, k, macro_f1) of the highest macro F1; ties go to the lowest ``wb``, then ``ws``, then ``k``."""
    order = F.struct(F.col("macro_f1"), (-F.col("wb")).alias("b"), (-F.col("ws")).alias("s"), (-F.col("k")).alias("t"))
    best = curve.groupBy(*group).agg(F.max(order).alias("best")).where("best is not null")
    return best.select(*group, (-F.col("best.b")).alias("wb"), (-F.col("best.s")).alias("ws"), (-F.col("best.t")).alias("k"), "best.macro_f1")


def _macro_f1(above: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Macro F1 from counts of predicted ones and of all cells; the last axis is the truth."""
    fp, tp = above[..., 0], above[..., 1]
    tn, fn = total[..., 0] - fp, total[..., 1] - tp
    wrong = fp + fn
    return (2 * tp / np.maximum(2 * tp + wrong, 1) + 2 * tn / np.maximum(2 * tn + wrong, 1)) / 2


def unseen_scores(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    """One contender's score on each fold with the choice that is best on all others, and over all folds together.

    ``counts`` has the cells per ``fold``, weighting, truth and exceed index. Ties go to the lowest weights, then threshold.
    """
    contender = key[0]
    folds, at_fold = np.unique(counts["fold"], return_inverse=True)
    pairs, at_pair = np.unique(counts[["wb", "ws"]].to_numpy(), axis=0, return_inverse=True)
    cells = np.zeros((len(folds), len(pairs), GRID_HI - GRID_LO + 2, 2), dtype=np.int64)
    np.add.at(cells, (at_fold, at_pair.ravel(), counts["c"] - GRID_LO + 1, counts["correct"]), counts["n"])
    total = cells.sum(axis=2)
    # Cells above each threshold: those whose index is at least its own.
    above = cells[:, :, ::-1].cumsum(axis=2)[:, :, ::-1][:, :, 1:]
    above = above[:, :, : None if contender in ("blend", "boosted") else -1]
    found, right, everything = [], np.zeros(2, np.int64), np.zeros(2, np.int64)
    for k, fold in enumerate(folds if len(folds) > 1 else []):
        outside = _macro_f1(above.sum(axis=0) - above[k], (total.sum(axis=0) - total[k])[:, None])
        pair, step = np.unravel_index(int(outside.argmax()), outside.shape)
        mine, size = above[k, pair, step], total[k, pair]
        found.append((int(fold), contender, pairs[pair, 0] / 100, pairs[pair, 1] / 100, (GRID_LO + step) / 100, int(size.sum()), float(_macro_f1(mine, size))))
        right, everything = right + mine, everything + size
    if found:
        found.append((None, contender, None, None, None, int(everything.sum()), float(_macro_f1(right, everything))))
    return pd.DataFrame(found, columns=["fold", "contender", "w_boosted", "w_svm", "threshold", "rows", "macro_f1"]).astype({"fold": "Int32"})


def blend_search(aligned: DataFrame) -> DataFrame:
    """(w_boosted, w_svm, w_neural, threshold, f1) for every weighting and its best threshold."""
    curve = curve_from_counts(blend_counts(aligned, decimals=True), ["wb", "ws"], GRID_HI)
    best = best_of_curve(curve, ["wb", "ws"])
    return best.select(
        (F.col("wb").cast("double") / 100.0).alias("w_boosted"),
        (F.col("ws").cast("double") / 100.0).alias("w_svm"),
        ((F.lit(100) - F.col("wb") - F.col("ws")).cast("double") / 100.0).alias("w_neural"),
        "threshold",
        F.col("macro_f1").alias("f1"),
    )


def best_rows(results: DataFrame, score: str = "f1") -> DataFrame:
    """All rows whose score equals the maximum exactly (several when several tie)."""
    top = results.agg(F.max(score).alias("_top"))
    # One row: the maximum.
    return results.join(F.broadcast(top), results[score] == F.col("_top")).drop("_top")


def rank_within(df: DataFrame, group: Sequence[str], by: str, tie: str, output: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col(by).desc_nulls_last(), F.col(tie))
    return df.withColumn(output, F.row_number().over(w).cast("int"))
