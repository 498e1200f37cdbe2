"""Gradient-boosted trees for one bounded table of rows, as flat numpy arrays.

Meant to be trained inside a Spark task, one model per group of rows, and to score Arrow batches. Trees are
complete binary trees: node ``k`` has the children ``2k + 1`` (value at most the threshold) and ``2k + 2``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Log-odds are ``base`` plus the reached ``value`` of every tree."""

    base: float
    feature: np.ndarray  # int, trees x inner nodes
    threshold: np.ndarray  # float, trees x inner nodes; infinite where a node is not split
    value: np.ndarray  # float, trees x leaves


class Fit(NamedTuple):
    trees: Trees
    losses: list[float]  # validation log-loss after each tree that was tried


def _leaf(tree_feature: np.ndarray, threshold: np.ndarray, rows: np.ndarray) -> np.ndarray:
    node = np.zeros(len(rows), dtype=np.int64)
    everyone = np.arange(len(rows))
    for _ in range(int(np.log2(len(threshold) + 1))):
        node = 2 * node + 1 + (rows[everyone, tree_feature[node]] > threshold[node])
    return node - len(threshold)


def log_odds(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Score of each row; a missing value counts as smaller than all others."""
    rows = np.where(np.isnan(rows), -np.inf, rows)
    total = np.full(len(rows), trees.base)
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
        total += value[_leaf(feature, threshold, rows)]
    return total


def probability(score: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(score, -500, 500)))


def log_loss(score: np.ndarray, truth: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0.0, score) - truth * score))


def fit_trees(
    rows: np.ndarray,
    truth: np.ndarray,
    validation: tuple[np.ndarray, np.ndarray] | None = None,
    *,
    max_trees: int = 1000,
    patience: int = 50,
    rate: float = 0.02,
    depth: int = 4,
    sample: float = 0.8,
    columns: float = 1.0,
    monotone: Sequence[int] | None = None,
    bins: int = 32,
    penalty: float = 1.0,
    seed: int = 0,
) -> Fit:
    """Boost on 0/1 ``truth`` by logistic loss.

    With ``validation`` rows, training ends ``patience`` trees after the least loss and the trees up to there
    are kept. ``monotone`` has one sign per feature: 1 if the score may only rise with it, -1 if only fall,
    0 for no constraint. Each tree sees the share ``sample`` of the rows and ``columns`` of the features.
    """
    rows = np.where(np.isnan(rows), -np.inf, rows).astype(np.float64)
    count, width = rows.shape
    signs = np.zeros(width) if monotone is None else np.asarray(monotone, dtype=np.float64)
    edges = np.full((width, bins - 1), np.inf)
    binned = np.zeros((count, width), dtype=np.int64)
    for f in range(width):
        values = np.unique(rows[:, f])
        cuts = values[:-1] if len(values) <= bins else np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
        cuts = cuts[: bins - 1]
        edges[f, : len(cuts)] = cuts
        binned[:, f] = np.searchsorted(cuts, rows[:, f], side="left")
    random = np.random.default_rng(seed)
    mean = (truth.sum() + 0.5) / (count + 1.0)
    base = float(np.log(mean / (1 - mean)))
    score = np.full(count, base)
    inner, leaves = 2**depth - 1, 2**depth
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    losses: list[float] = []
    if validation is not None:
        seen = np.where(np.isnan(validation[0]), -np.inf, validation[0])
        ahead = np.full(len(seen), base)
    places = np.arange(width) * bins
    for _ in range(max_trees):
        guess = probability(score)
        picked = np.flatnonzero(random.random(count) < sample)
        slope, bend = (truth - guess)[picked], (guess * (1 - guess))[picked]
        slots = binned[picked] + places
        offered = random.permutation(width) < max(1, round(columns * width))
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        node = np.zeros(len(picked), dtype=np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (width * bins) + slots).ravel()
            shape = (size, width, bins)
            left_slope, left_bend = (
                np.bincount(where, np.repeat(x, width), size * width * bins).reshape(shape).cumsum(axis=2) for x in (slope, bend)
            )
            all_slope, all_bend = left_slope[:, :, -1:], left_bend[:, :, -1:]
            bounds = low[first : first + size, None, None], high[first : first + size, None, None]
            left = np.clip(left_slope / (left_bend + penalty), *bounds)
            right = np.clip((all_slope - left_slope) / (all_bend - left_bend + penalty), *bounds)
            whole = np.clip(all_slope / (all_bend + penalty), *bounds)
            worth = lambda s, b, w: s * w - 0.5 * (b + penalty) * w * w
            gain = worth(left_slope, left_bend, left) + worth(all_slope - left_slope, all_bend - left_bend, right) - worth(all_slope, all_bend, whole)
            allowed = (left_bend > 0.5) & (all_bend - left_bend > 0.5) & ((right - left) * signs[None, :, None] >= 0) & offered[None, :, None]
            gain = np.where(allowed, gain, -1.0).reshape(size, -1)
            best = gain.argmax(axis=1)
            f, b = np.divmod(best, bins)
            here = np.arange(size)
            split = (gain[here, best] > 1e-9) & (b < bins - 1)
            feature[first : first + size] = np.where(split, f, 0)
            threshold[first : first + size] = np.where(split, edges[f, np.minimum(b, bins - 2)], np.inf)
            middle = 0.5 * (left[here, f, b] + right[here, f, b])
            down, up = low[first : first + size], high[first : first + size]
            children = 2 * (here + first) + 1
            rising, falling = split & (signs[f] > 0), split & (signs[f] < 0)
            low[children], high[children] = np.where(falling, middle, down), np.where(rising, middle, up)
            low[children + 1], high[children + 1] = np.where(rising, middle, down), np.where(falling, middle, up)
            at = node - first
            node = 2 * node + 1 + (split[at] & (binned[picked, f[at]] > b[at]))
        slopes, bends = (np.bincount(node - inner, x, leaves) for x in (slope, bend))
        value = rate * np.clip(slopes / (bends + penalty), low[inner:], high[inner:])
        found.append((feature, threshold, value))
        score += value[_leaf(feature, threshold, rows)]
        if validation is not None:
            ahead += value[_leaf(feature, threshold, seen)]
            losses.append(log_loss(ahead, validation[1]))
            if len(losses) - 1 - int(np.argmin(losses)) >= patience:
                break
    kept = found[: int(np.argmin(losses)) + 1] if losses else found
    stack = lambda k, n: np.array([t[k] for t in kept]).reshape(len(kept), n)
    return Fit(Trees(base, stack(0, inner).astype(np.int64), stack(1, inner), stack(2, leaves)), losses)
