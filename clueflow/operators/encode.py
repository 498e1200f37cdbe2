"""Encoders: vocabularies and codes, value frequencies, quantile bins, the Yeo-Johnson transform.

Fitting collects only small statistics (bin edges, one power per column). Vocabularies and frequencies
may have any size, so they are written as tables and joined to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clueflow.functions.columns import clean_double
from clueflow.operators.quantiles import exact_quantiles
from clueflow.operators.ranking import running_sums
from clueflow.session import work_path
from clueflow.sources.sinks import write_table


def unpivot_values(df: DataFrame, cols: Sequence[str], as_text: Mapping[str, Column] | None = None) -> DataFrame:
    """(column_name, value) for every row and column, values as strings; nulls kept."""
    as_text = as_text or {}
    items = [
        F.struct(F.lit(c).alias("column_name"), (as_text.get(c, F.col(c))).cast("string").alias("value"))
        for c in cols
    ]
    return df.select(F.inline(F.array(*items)))


def value_frequencies(df: DataFrame, cols: Sequence[str], as_text=None) -> DataFrame:
    """Rows per non-null value of each column: (column_name, value, count).

    The unpivot and the partial count run in the same stage, so only per-task value counts shuffle.
    """
    return (
        unpivot_values(df, cols, as_text)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def with_share(frequencies: DataFrame) -> DataFrame:
    """Frequencies with ``share``, the value's part of the column's non-null rows."""
    # One row per column.
    totals = F.broadcast(frequencies.groupBy("column_name").agg(F.sum("count").alias("_all")))
    return frequencies.join(totals, "column_name").withColumn("share", F.col("count") / F.col("_all")).drop("_all")


def ranked_frequencies(df: DataFrame, cols: Sequence[str], as_text=None) -> DataFrame:
    """Value frequencies with share of the column's non-null rows and rank (count desc, value asc).

    Ranks are counted in ranges of the sorted values, so a vocabulary of any size is ranked by many tasks.
    """
    freq = value_frequencies(df, cols, as_text).withColumn("_fewer", -F.col("count"))
    ranked = running_sums(freq, ["_fewer", "value"], {"rank": F.lit(1)}, ["column_name"], "ranked_frequencies")
    count, rank = F.col("count").cast("long").alias("count"), F.col("rank").cast("int").alias("rank")
    return with_share(ranked).select("column_name", "value", count, "share", rank)


def fit_top_values(df: DataFrame, cols: Sequence[str], n: int = 10) -> dict[str, list[str]]:
    """The ``n`` commonest non-null values of each column, ties broken by value ascending."""
    # Spark keeps only the first n of a task and column before they are shuffled.
    first = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value")))
    rows = value_frequencies(df, cols).withColumn("rank", first).where(F.col("rank") <= n).collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["rank"])):
        out[r["column_name"]].append(r["value"])
    return out


def vocabulary_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): 0-based byte-order rank of each distinct non-null value, and a
    null row with the next code for columns that have nulls. Works at any vocabulary size."""
    present = unpivot_values(df, cols).groupBy("column_name", "value").agg(F.lit(1).alias("_x"))
    ranked = running_sums(present.withColumn("_last", F.col("value").isNull()), ["_last", "value"], {"code": F.lit(1)}, ["column_name"], "vocabulary")
    return ranked.select("column_name", "value", (F.col("code") - 1).cast("int").alias("code"))


def value_table(df: DataFrame) -> DataFrame:
    """A table of (column_name, value, ...) written once, with a folder per column.

    The size of each folder tells Spark whether that column's part is small enough to broadcast.
    """
    return write_table(df, work_path(df.sparkSession, "value_table", fresh=True), ["column_name"])


def attach_values(
    df: DataFrame, table: DataFrame, cols: Sequence[str], found: str, name: str, null_as: str | None = None
) -> DataFrame:
    """``df`` with what the column ``found`` of a ``value_table`` holds for the row's value of each column.

    ``name`` is the pattern of the new columns' names, such as ``{}_code``. A null value meets the table's
    null row, or that of the string ``null_as``. Values that the table lacks give null.
    """
    for c in cols:
        own = table.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col(found).alias(name.format(c)))
        key = F.col(c).cast("string")
        key = key if null_as is None else F.coalesce(key, F.lit(null_as))
        df = df.join(own, key.eqNullSafe(F.col("_value")), "left").drop("_value")
    return df


def frequency_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_freq") -> DataFrame:
    """``<c>_freq``: the share of the row's value among the column's non-null values (null stays null)."""
    shares = value_table(with_share(value_frequencies(df, cols)).select("column_name", "value", "share"))
    return attach_values(df, shares, cols, "share", "{}" + suffix)


# ---- quantile bins -------------------------------------------------------------------------------


def fit_quartile_edges(df: DataFrame, cols: Sequence[str], q: int = 4) -> dict[str, list[float]]:
    """Edges at 0, 1/q, ..., 1 with repeated edges dropped (right-closed bins)."""
    probs = [i / q for i in range(q + 1)]
    qs = exact_quantiles(df, cols, probs)
    out = {}
    for c in cols:
        vals = [v for v in qs[c] if v is not None]
        out[c] = sorted(set(vals))
    return out


def cut_expr(c: str | Column, edges: Sequence[float]) -> Column:
    """Right-closed bin: number of inner edges strictly below the value (the minimum is in bin 0)."""
    x = clean_double(c)
    inner = edges[1:-1]
    b = F.lit(0)
    for e in inner:
        b = b + (x > F.lit(e)).cast("int")
    return F.when(x.isNotNull(), b).cast("int")


def fit_ordinal_edges(df: DataFrame, cols: Sequence[str], bins: int = 10, min_width: float = 1e-8) -> dict[str, list[float]]:
    """Edges at 0, 1/bins, ..., 1; an edge exceeding its predecessor by at most ``min_width`` is removed."""
    probs = [i / bins for i in range(bins + 1)]
    qs = exact_quantiles(df, cols, probs)
    out = {}
    for c in cols:
        vals = qs[c]
        if vals[0] is None:
            out[c] = []
            continue
        kept = [vals[0]] + [vals[i] for i in range(1, len(vals)) if vals[i] - vals[i - 1] > min_width]
        out[c] = kept
    return out


def ordinal_expr(c: str | Column, edges: Sequence[float]) -> Column:
    """Left-closed ordinal: number of inner edges less than or equal to the value."""
    x = clean_double(c)
    b = F.lit(0)
    for e in edges[1:-1]:
        b = b + (x >= F.lit(e)).cast("int")
    return F.when(x.isNotNull(), b).cast("int")


# ---- Yeo-Johnson ---------------------------------------------------------------------------------

LAMBDA_RANGE = (-5.0, 5.0)


def yeo_johnson_expr(c: str | Column, lam: float) -> Column:
    """psi_lambda(x) for a fixed lambda: ((x+1)^l - 1)/l for x >= 0, -((1-x)^(2-l) - 1)/(2-l) below."""
    x = clean_double(c)
    eps = 1e-12
    pos = F.log1p(x) if abs(lam) < eps else (F.pow(x + F.lit(1.0), F.lit(lam)) - F.lit(1.0)) / F.lit(lam)
    neg = (
        -F.log1p(-x)
        if abs(lam - 2.0) < eps
        else -(F.pow(F.lit(1.0) - x, F.lit(2.0 - lam)) - F.lit(1.0)) / F.lit(2.0 - lam)
    )
    return F.when(x >= 0, pos).when(x < 0, neg)


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], points: int = 41, rounds: int = 5) -> dict[str, dict]:
    """Maximum-likelihood lambda in [-5, 5] per column by successive grid refinement.

    Each round scores ``points`` lambdas in one aggregate (``var_pop`` of each transform), then
    narrows to the best point's neighbourhood; five rounds of 41 points pin lambda to ~1e-6.
    Columns with fewer than two values or no spread get ``None``.
    """
    values = df.select(*[clean_double(c).alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = values.agg(
            *[F.count(c).alias(f"n_{c}") for c in cols],
            *[F.sum(F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))).alias(f"s_{c}") for c in cols],
            *[F.var_pop(F.col(c)).alias(f"v_{c}") for c in cols],
        ).first()
        state = {}
        for c in cols:
            n = base[f"n_{c}"]
            if n < 2 or not base[f"v_{c}"]:
                state[c] = None
            else:
                state[c] = {"n": n, "s": base[f"s_{c}"], "lo": LAMBDA_RANGE[0], "hi": LAMBDA_RANGE[1], "best": None}
        active = [c for c in cols if state[c] is not None]
        for _ in range(rounds):
            if not active:
                break
            grids = {c: _grid(state[c]["lo"], state[c]["hi"], points) for c in active}
            aggs = [
                F.var_pop(yeo_johnson_expr(c, lam)).alias(f"{c}__{i}") for c in active for i, lam in enumerate(grids[c])
            ]
            row = values.agg(*aggs).first()
            for c in active:
                st = state[c]
                scored = []
                for i, lam in enumerate(grids[c]):
                    ll = _loglik(st["n"], row[f"{c}__{i}"], lam, st["s"])
                    if ll is not None:
                        scored.append((ll, -abs(lam), lam, i))
                if not scored:
                    continue
                ll, _, lam, i = max(scored)
                if st["best"] is None or ll >= st["best"][0]:
                    st["best"] = (ll, lam)
                step = grids[c][1] - grids[c][0]
                st["lo"] = max(LAMBDA_RANGE[0], lam - step)
                st["hi"] = min(LAMBDA_RANGE[1], lam + step)
        out = {}
        for c in cols:
            st = state[c]
            if st is None or st["best"] is None:
                out[c] = {"n": base[f"n_{c}"], "lam": None, "loglik": None}
            else:
                out[c] = {"n": st["n"], "lam": st["best"][1], "loglik": st["best"][0]}
        return out
    finally:
        values.unpersist()


def _grid(lo: float, hi: float, points: int) -> list[float]:
    return [lo + (hi - lo) * i / (points - 1) for i in range(points)]


def _loglik(n: int, var: float | None, lam: float, s: float) -> float | None:
    if var is None or not (var > 0) or math.isinf(var) or math.isnan(var):
        return None
    return -(n / 2.0) * math.log(var) + (lam - 1.0) * s
