"""Cleaning: sentinels, median and mode fills, upper-tail caps, infinity handling, type narrowing.

Fitted statistics (medians, modes, caps) are small and computed once with distributed aggregates;
they are applied as literals, so applying them is a projection inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clueflow.functions.columns import clean_double
from clueflow.operators.quantiles import approx_quantiles, exact_quantiles, value_counts


def fill_sentinel(df: DataFrame, cols: Sequence[str], value: float = -1.0) -> DataFrame:
    """Null values of ``cols`` become ``value``; all others, NaN included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(value))) for c in cols})


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Interpolated median of each column's non-null, non-NaN values."""
    q = exact_quantiles(df, cols, [0.5])
    return {c: q[c][0] for c in cols}


def fill_values(df: DataFrame, fills: Mapping[str, object], as_double: bool = True) -> DataFrame:
    """Replace nulls (and NaN for doubles) with the fitted value of each column."""
    out = {}
    for c, v in fills.items():
        base = clean_double(c) if as_double else F.col(c)
        out[c] = base if v is None else F.coalesce(base, F.lit(v))
    return df.withColumns(out)


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Commonest non-null value of each column; the smallest value wins ties.

    ``mode`` keeps a value -> count map per task and merges the maps, so its size is bounded by the
    number of distinct values, not rows.
    """
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_caps(df: DataFrame, cols: Sequence[str], p: float = 0.99) -> dict[str, float | None]:
    q = exact_quantiles(df, cols, [p])
    return {c: q[c][0] for c in cols}


def fit_approx_caps(df: DataFrame, cols: Sequence[str], p: float = 0.99, accuracy: int = 10_000):
    q = approx_quantiles(df, cols, [p], accuracy)
    return {c: q[c][0] for c in cols}


def clip_upper(df: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    """Values above their column's cap become the cap; null and NaN stay null.

    ``least(NULL, cap)`` would return the cap, so the clip is a ``when``.
    """
    out = {}
    for c, cap in caps.items():
        x = clean_double(c)
        out[c] = x if cap is None else F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)
    return df.withColumns(out)


def nullify_infinite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """+-inf and NaN become null."""
    inf = float("inf")
    return df.withColumns(
        {c: F.when(~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) != F.lit(inf)), F.col(c)) for c in cols}
    )


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(clean_double(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


INTEGER_TYPES = (
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
)
FLOAT_MAX = 3.4028234663852886e38


def narrow_type_plan(df: DataFrame) -> DataFrame:
    """For each column: its Spark type and the narrowest type that holds all its non-null values.

    Integers take the first of tinyint, smallint, int, bigint whose limits strictly enclose the
    column's minimum and maximum (127 needs smallint). Doubles become float when both extremes lie
    strictly inside float's range. One aggregate computes every extreme; the plan is a projection.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            aggs += [F.min(f.name).cast("decimal(20,0)").alias(f"lo_{f.name}"), F.max(f.name).cast("decimal(20,0)").alias(f"hi_{f.name}")]
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            aggs += [F.min(clean_double(f.name)).alias(f"lo_{f.name}"), F.max(clean_double(f.name)).alias(f"hi_{f.name}")]
    stats = df.agg(*aggs) if aggs else df.sparkSession.range(1)
    items = []
    for f in fields:
        current = f.dataType.simpleString()
        narrow = F.lit(current)
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            lo, hi = F.col(f"lo_{f.name}"), F.col(f"hi_{f.name}")
            narrow = F.when(lo.isNull(), F.lit(current))
            for name, tmin, tmax in INTEGER_TYPES:
                narrow = narrow.when((lo > F.lit(tmin)) & (hi < F.lit(tmax)), F.lit(name))
            narrow = narrow.otherwise(F.lit("bigint"))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            lo, hi = F.col(f"lo_{f.name}"), F.col(f"hi_{f.name}")
            narrow = (
                F.when(lo.isNull(), F.lit(current))
                .when((lo > F.lit(-FLOAT_MAX)) & (hi < F.lit(FLOAT_MAX)), F.lit("float"))
                .otherwise(F.lit("double"))
            )
        items.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(current).alias("current_type"), narrow.alias("narrow_type")))
    return stats.select(F.inline(F.array(*items)))


def apply_type_plan(df: DataFrame, plan: Mapping[str, str]) -> DataFrame:
    """Cast columns to the types of a plan (``try_cast``, so an out-of-range value becomes null)."""
    return df.withColumns({c: F.expr(f"try_cast(`{c}` AS {t})") for c, t in plan.items() if c in df.columns})


def count_values(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    return value_counts(df, cols)
