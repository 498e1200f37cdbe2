"""Exact and approximate quantiles that never gather a whole column into one task.

``percentile`` (exact) keeps a value -> count map of every distinct value in one buffer, which grows
with the data. Here an exact order statistic is found by bracketing: an approximate quantile narrows
the search to a value range holding few rows, exact counts below the range fix the rank offset, and
a range with at most ``gather_limit`` values is collected and sorted. Values that many rows share are
counted, not collected. Each round shrinks the range by about the sketch's accuracy, so even 10^12 values resolve in three rounds.

Quantiles interpolate linearly between order statistics at position p*(n-1), counted from 0, as
pandas and DuckDB's ``quantile_cont`` do. Only non-null, non-NaN values take part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clueflow.functions.columns import clean_double

GATHER_LIMIT = 10_000
ACCURACY = 10_000


@dataclass
class _Target:
    column: str
    ranks: list[int]
    lo: float | None = None  # inclusive lower bound of the value range, None = -inf
    hi: float | None = None  # inclusive upper bound, None = +inf
    below: int = 0  # number of values strictly below ``lo``
    size: int = 0  # number of values inside [lo, hi]
    accuracy: int = ACCURACY

    def in_range(self, v):
        cond = v.isNotNull()
        if self.lo is not None:
            cond = cond & (v >= F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (v <= F.lit(self.hi))
        return cond


def value_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of non-null, non-NaN values per column."""
    row = df.agg(*[F.count(clean_double(c)).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def order_statistics(
    df: DataFrame,
    ranks: dict[str, Iterable[int]],
    counts: dict[str, int] | None = None,
    gather_limit: int = GATHER_LIMIT,
    accuracy: int = ACCURACY,
) -> dict[str, dict[int, float]]:
    """The k-th smallest value (0-based) of each column for every requested k."""
    columns = [c for c in ranks]
    if counts is None:
        counts = value_counts(df, columns)
    values = df.select(*[clean_double(c).alias(c) for c in columns])
    out: dict[str, dict[int, float]] = {c: {} for c in columns}
    pending = []
    for c in columns:
        ks = sorted({int(k) for k in ranks[c] if 0 <= int(k) < counts[c]})
        if ks:
            pending.append(_Target(c, ks, size=counts[c], accuracy=accuracy))
    if not pending:
        return out
    cached = len(pending) > 0 and max(t.size for t in pending) > gather_limit
    if cached:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(40):
            if not pending:
                break
            pending = _round(values, pending, out, gather_limit)
        if pending:
            raise RuntimeError("order statistics did not converge")
    finally:
        if cached:
            values.unpersist()
    return out


def _round(values: DataFrame, pending: list[_Target], out, gather_limit: int) -> list[_Target]:
    small = [t for t in pending if t.size <= gather_limit or (t.lo is not None and t.lo == t.hi)]
    large = [t for t in pending if t not in small]
    aggs = []
    for i, t in enumerate(small):
        if t.lo is not None and t.lo == t.hi:
            continue
        v = F.col(t.column)
        aggs.append(F.sort_array(F.collect_list(F.when(t.in_range(v), v))).alias(f"g{i}"))
    probe: list[tuple[_Target, list[float]]] = []
    for i, t in enumerate(large):
        v = F.col(t.column)
        margin = 2.0 / t.accuracy
        probs = []
        for k in t.ranks:
            rel = k - t.below
            probs.append(min(1.0, max(0.0, rel / t.size - margin)))
            probs.append(min(1.0, max(0.0, (rel + 1) / t.size + margin)))
        probe.append((t, probs))
        aggs.append(F.percentile_approx(F.when(t.in_range(v), v), probs, t.accuracy).alias(f"a{i}"))
    row = values.agg(*aggs).first() if aggs else None
    for i, t in enumerate(small):
        if t.lo is not None and t.lo == t.hi:
            for k in t.ranks:
                out[t.column][k] = float(t.lo)
            continue
        got = row[f"g{i}"]
        for k in t.ranks:
            out[t.column][k] = float(got[k - t.below])
    if not large:
        return []
    # Split each large target into one bracket per rank (adjacent ranks often share one).
    candidates: list[tuple[_Target, _Target]] = []
    for i, (t, _probs) in enumerate(probe):
        approx = row[f"a{i}"]
        by_bracket: dict[tuple[float, float], list[int]] = {}
        for j, k in enumerate(t.ranks):
            lo, hi = approx[2 * j], approx[2 * j + 1]
            by_bracket.setdefault((lo, hi), []).append(k)
        for (lo, hi), ks in by_bracket.items():
            candidates.append((t, _Target(t.column, ks, lo=lo, hi=hi, accuracy=t.accuracy)))
    # Exact counts place each bracket: values below it, values inside it.
    count_aggs = []
    for j, (parent, c) in enumerate(candidates):
        v = F.col(c.column)
        base = parent.in_range(v)
        count_aggs.append(F.count_if(base & (v < F.lit(c.lo))).alias(f"b{j}"))
        count_aggs.append(F.count_if(base & (v >= F.lit(c.lo)) & (v <= F.lit(c.hi))).alias(f"s{j}"))
    counts = values.agg(*count_aggs).first()
    found: list[_Target] = []
    for j, (parent, c) in enumerate(candidates):
        before, c.size = int(counts[f"b{j}"]), int(counts[f"s{j}"])
        c.below = parent.below + before
        end = c.below + c.size
        # Ranks that the sketch missed are sought on their side of the bracket.
        low, high = [k for k in c.ranks if k < c.below], [k for k in c.ranks if k >= end]
        c.ranks = [k for k in c.ranks if c.below <= k < end]
        found.append(c)
        found.append(_Target(c.column, low, parent.lo, math.nextafter(c.lo, -math.inf), parent.below, before))
        found.append(
            _Target(c.column, high, math.nextafter(c.hi, math.inf), parent.hi, end, parent.size - before - c.size)
        )
    return _without_ends(values, [t for t in found if t.ranks], out, gather_limit)


def _without_ends(values: DataFrame, targets: list[_Target], out, gather_limit: int) -> list[_Target]:
    """Answer the ranks that fall on the lowest or highest value of a large range, and narrow it past them.

    Values shared by many rows end up at the ends of a range, so they are counted and never gathered.
    """
    tied = [t for t in targets if t.size > gather_limit and None not in (t.lo, t.hi) and t.lo < t.hi]
    if not tied:
        return targets
    aggs = []
    for i, t in enumerate(tied):
        aggs += [F.count_if(F.col(t.column) == F.lit(t.lo)).alias(f"l{i}"), F.count_if(F.col(t.column) == F.lit(t.hi)).alias(f"h{i}")]
    row = values.agg(*aggs).first()
    for i, t in enumerate(tied):
        first, last = t.below + row[f"l{i}"], t.below + t.size - row[f"h{i}"]
        out[t.column].update({k: float(t.lo) for k in t.ranks if k < first} | {k: float(t.hi) for k in t.ranks if k >= last})
        t.ranks = [k for k in t.ranks if first <= k < last]
        t.lo, t.hi = math.nextafter(t.lo, math.inf), math.nextafter(t.hi, -math.inf)
        t.below, t.size = first, last - first
    return [t for t in targets if t.ranks]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    counts: dict[str, int] | None = None,
    gather_limit: int = GATHER_LIMIT,
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles at position p*(n-1); None for a column without values."""
    if counts is None:
        counts = value_counts(df, columns)
    wanted: dict[str, set[int]] = {}
    for c in columns:
        n = counts[c]
        ks: set[int] = set()
        for p in probs:
            if n > 0:
                pos = p * (n - 1)
                ks.update({math.floor(pos), math.ceil(pos)})
        wanted[c] = ks
    stats = order_statistics(df, wanted, counts, gather_limit)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = counts[c]
        vals: list[float | None] = []
        for p in probs:
            if n == 0:
                vals.append(None)
                continue
            pos = p * (n - 1)
            lo_k, hi_k = math.floor(pos), math.ceil(pos)
            lo, hi = stats[c][lo_k], stats[c][hi_k]
            vals.append(lo if lo_k == hi_k else lo + (hi - lo) * (pos - lo_k))
        out[c] = vals
    return out


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    return exact_quantiles(df, [column], [p])[column][0]


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = ACCURACY):
    """One pass of Spark's quantile sketch; returns values of each column (rank error <= n/accuracy)."""
    row = df.agg(*[F.percentile_approx(clean_double(c), list(probs), accuracy).alias(c) for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}


def grouped_quantiles(df: DataFrame, groups: Sequence[str], value: str, points: dict[str, float], accuracy: int = ACCURACY) -> DataFrame:
    """Exact interpolated quantiles of each group: the group columns, and a column per name in ``points``.

    One sketch per group brackets each order statistic. A sketch errs by at most one row in ``accuracy``, so three times
    that on both sides holds the wanted rows for sure, and only about one row in 1,500 of a group is sorted. A group of at most ``accuracy``
    rows is taken whole. Null and NaN values take no part; a group with no others gives no row.
    """
    rows = df.select(*groups, clean_double(value).alias("_v")).where("_v is not null")
    margin = 3 / accuracy
    names = list(points)
    ends = [edge for name in names for edge in (max(0.0, points[name] - margin), min(1.0, points[name] + margin))]
    sketched = rows.groupBy(*groups).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.percentile_approx("_v", ends, 2 * accuracy).alias("_ends")
    )
    small = F.col("_n") <= accuracy
    brackets = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                (F.lit(points[name]) * (F.col("_n") - 1)).alias("place"),
                F.when(small, F.col("_lo")).otherwise(F.col("_ends")[2 * k]).alias("lo"),
                F.when(small, F.col("_hi")).otherwise(F.col("_ends")[2 * k + 1]).alias("hi"),
            )
            for k, name in enumerate(names)
        ]
    )
    tested = rows.join(sketched.select(*groups, brackets.alias("_b")), [*groups]).select(*groups, "_v", F.inline("_b"))
    # Rows below a bracket are counted as one value, null; rows above it don't matter.
    counts = (
        tested.where("_v <= hi")
        .groupBy(*groups, "name", "place", F.when(F.col("_v") >= F.col("lo"), F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy(*groups, "name").orderBy(F.col("_v").asc_nulls_first())
    upto = counts.withColumn("_upto", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    at = lambda place: F.min(F.when(F.col("_upto") > place, F.col("_v")))
    low, high = at(F.floor("place")), at(F.ceil("place"))
    share = F.first("place") - F.floor(F.first("place"))
    found = upto.groupBy(*groups, "name").agg((low + (high - low) * share).alias("_q"))
    return found.groupBy(*groups).agg(*[F.max(F.when(F.col("name") == name, F.col("_q"))).alias(name) for name in names])
