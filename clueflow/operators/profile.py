"""Profiling: shape, missing values, numeric summaries, histograms, densities, correlations.

Each profile is one or two aggregates over the table; the results are small tables in long form.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clueflow.functions.columns import clean_double
from clueflow.operators.quantiles import approx_quantiles, exact_quantiles


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, and the table's row and column counts."""
    fields = df.schema.fields
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count"),
            F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(F.array(*items)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in float columns) and the row count."""
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f"m{len(aggs)}"))
    stats = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    items = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").cast("long").alias("missing"), F.col("row_count"))
        for i, f in enumerate(df.schema.fields)
    ]
    return stats.select(F.inline(F.array(*items)))


def describe(df: DataFrame, cols: Sequence[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column's non-null, non-NaN values.

    Exact quartiles interpolate at p*(n-1) and are found by the bracketing search of
    ``exact_quantiles``; the approximate ones come from one sketch pass (rank error n/accuracy).
    """
    probs = [0.25, 0.5, 0.75]
    if approximate:
        qs = approx_quantiles(df, cols, probs, accuracy)
    else:
        qs = exact_quantiles(df.select(*cols), cols, probs)
    items = []
    for c in cols:
        x = clean_double(c)
        q = qs[c]
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.lit(q[0]).cast("double").alias("p25"),
                F.lit(q[1]).cast("double").alias("p50"),
                F.lit(q[2]).cast("double").alias("p75"),
                F.max(x).alias("max"),
            )
        )
    return df.agg(F.array(*items).alias("a")).select(F.inline("a"))


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin i covers [lo + i*w, lo + (i+1)*w), w = (hi - lo)/bins; the last bin also holds hi.

    The first guess floor((x - lo)/w) is corrected against the edges themselves, so a value lying
    exactly on a computed edge lands where the edge definition puts it.
    """
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1)).cast("int")
    left = F.lit(lo) + guess.cast("double") * F.lit(w)
    right = F.lit(lo) + (guess + 1).cast("double") * F.lit(w)
    fixed = (
        F.when((x < left) & (guess > 0), guess - 1)
        .when((x >= right) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return F.when(x.isNotNull(), fixed)


def equal_width_histograms(df: DataFrame, specs: Sequence[tuple[str, int]]) -> DataFrame:
    """(column_name, bins, bin, left, right, count) with empty bins, for each (column, bins) spec."""
    cols = sorted({c for c, _ in specs})
    ext = df.agg(*[F.min(clean_double(c)).alias(f"lo_{c}") for c in cols], *[F.max(clean_double(c)).alias(f"hi_{c}") for c in cols]).first()
    parts = []
    grid_rows = []
    for c, k in specs:
        lo, hi = ext[f"lo_{c}"], ext[f"hi_{c}"]
        if lo is None:
            continue
        w = (hi - lo) / k
        for i in range(k):
            grid_rows.append((c, k, i, lo + i * w, lo + (i + 1) * w))
        parts.append(F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("bins"), equal_width_bin(clean_double(c), lo, hi, k).alias("bin")))
    spark = df.sparkSession
    grid = spark.createDataFrame(grid_rows, "column_name string, bins int, bin int, left double, right double")
    if not parts:
        return grid.withColumn("count", F.lit(0).cast("long"))
    counts = (
        df.select(F.inline(F.array(*parts)))
        .where(F.col("bin").isNotNull())
        .groupBy("column_name", "bins", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The grid holds sum(bins) rows, fixed by the specs.
    return F.broadcast(grid).join(counts, on=["column_name", "bins", "bin"], how="left").select(
        "column_name", "bins", "bin", "left", "right", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200, reach: float = 40.0) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, bandwidth s * n^(-1/5).

    Values are first counted per distinct value. Each value then only visits the grid points
    within ``reach`` bandwidths (beyond that exp(-z^2/2) is exactly 0 in double precision), so the
    work is near-linear in the number of distinct values instead of values x grid points.
    """
    stats = df.agg(
        *[F.count(clean_double(c)).alias(f"n_{c}") for c in cols],
        *[F.stddev_samp(clean_double(c)).alias(f"s_{c}") for c in cols],
        *[F.min(clean_double(c)).alias(f"lo_{c}") for c in cols],
        *[F.max(clean_double(c)).alias(f"hi_{c}") for c in cols],
    ).first()
    parts = []
    for c in cols:
        n, s, lo, hi = stats[f"n_{c}"], stats[f"s_{c}"], stats[f"lo_{c}"], stats[f"hi_{c}"]
        if n < 2 or not s:
            continue
        h = s * n ** (-0.2)
        dx = (hi - lo) / (points - 1)
        parts.append((c, n, h, lo, hi, dx))
    spark = df.sparkSession
    schema = "column_name string, point int, x double, density double"
    if not parts:
        return spark.createDataFrame([], schema)
    outs = []
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    for c, n, h, lo, hi, dx in parts:
        v = clean_double(c)
        counted = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("w"))
        j_lo = F.greatest(F.ceil((F.col("v") - F.lit(reach * h) - F.lit(lo)) / F.lit(dx)), F.lit(0)).cast("int")
        j_hi = F.least(F.floor((F.col("v") + F.lit(reach * h) - F.lit(lo)) / F.lit(dx)), F.lit(points - 1)).cast("int")
        near = counted.where(j_lo <= j_hi).select("v", "w", F.explode(F.sequence(j_lo, j_hi)).alias("point"))
        x = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point").cast("double") * F.lit(dx))
        z = (x - F.col("v")) / F.lit(h)
        dens = (
            near.withColumn("x", x)
            .groupBy("point", "x")
            .agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("k"))
            .select(F.lit(c).alias("column_name"), "point", "x", (F.col("k") * F.lit(inv_sqrt_2pi / (n * h))).alias("density"))
        )
        grid = spark.range(points).select(
            F.lit(c).alias("column_name"),
            F.col("id").cast("int").alias("point"),
            F.when(F.col("id") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("id").cast("double") * F.lit(dx)).alias("x"),
        )
        outs.append(
            grid.join(dens.select("point", "density"), on="point", how="left").select(
                "column_name", "point", "x", F.coalesce("density", F.lit(0.0)).alias("density")
            )
        )
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both values are present.

    Each row emits one (pair, x, y) record per pair it has both values of, in the same stage as the
    partial aggregate, so only per-task co-moments of at most len(cols)^2 / 2 pairs are shuffled.
    The co-moments merge as central moments (no catastrophic cancellation), and those merges keep
    the sum of squares of an all-equal column at exactly 0, which marks it constant. The result is
    null when fewer than two rows or either side is constant there; never an error.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    clean = {c: clean_double(c) for c in cols}
    records = F.array(
        *[F.struct(F.lit(k).alias("k"), clean[a].alias("x"), clean[b].alias("y")) for k, (a, b) in enumerate(pairs)]
    )
    present = F.filter(records, lambda r: r["x"].isNotNull() & r["y"].isNotNull())
    stats = (
        df.select(F.inline(present))
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
    )
    names = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)] + [(k, b, a) for k, (a, b) in enumerate(pairs) if a != b],
        "k int, col_a string, col_b string",
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
    # ``names`` lists the len(cols)^2 ordered pairs; ``stats`` has at most one row per pair.
    return F.broadcast(names).join(stats, on="k", how="left").select(
        "col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), corr.alias("corr")
    )


def grid_counts_2d(df: DataFrame, x: str, y: str, bins: int = 30) -> DataFrame:
    """Counts of rows in a bins x bins equal-width grid over the rows where both values are present."""
    xd, yd = clean_double(x), clean_double(y)
    both = df.where(xd.isNotNull() & yd.isNotNull()).select(xd.alias("x"), yd.alias("y"))
    ext = both.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if ext[0] is None:
        return df.sparkSession.createDataFrame([], "bin_x int, bin_y int, count bigint")
    bx = equal_width_bin(F.col("x"), ext[0], ext[1], bins)
    by = equal_width_bin(F.col("y"), ext[2], ext[3], bins)
    return both.groupBy(bx.alias("bin_x"), by.alias("bin_y")).agg(F.count(F.lit(1)).cast("long").alias("count"))
