"""Event-grain enrichment: session statistics, frequencies, codes and time since the previous event.

Session-wide statistics are aggregated per session (partial aggregation absorbs a session that holds
a large share of all rows) and attached through the (session, index bucket) table, so the events
are shuffled once, by (session, bucket), for the ordered window, the deduplication and the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clueflow.functions.columns import clean_double

INDEX_BUCKET = 1 << 16


def with_previous(
    events: DataFrame,
    value: str,
    key: str = "session_id",
    order: str = "event_index",
    output: str = "_prev",
    bucket_rows: int = INDEX_BUCKET,
    session_stats: DataFrame | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` by ``order`` within ``key`` (null on the first row).

    A plain ``lag`` over ``partitionBy(key)`` would put one huge session in one task. Rows are
    instead windowed by (key, order // bucket_rows); the first row of a bucket takes the last value
    of the session's previous non-empty bucket from a small per-bucket table. Optional per-session
    statistics ride along on that table and arrive without a second shuffle of the events.
    """
    b = F.floor(F.col(order) / F.lit(bucket_rows)).cast("long")
    keyed = events.withColumn("_b", b)
    last = keyed.groupBy(key, "_b").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    carry = last.select(
        key, "_b", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")).alias("_carry")
    )
    if session_stats is not None:
        carry = carry.join(session_stats, on=key, how="left")
    inside = Window.partitionBy(key, "_b").orderBy(order)
    joined = keyed.join(carry, on=[key, "_b"], how="left")
    first = F.row_number().over(inside) == 1
    prev = F.when(first, F.col("_carry")).otherwise(F.lag(value).over(inside))
    return joined.withColumn(output, prev).drop("_b", "_carry")


def session_statistics(events: DataFrame, cols: Sequence[str], key: str = "session_id") -> DataFrame:
    """Per session: mean, sum and sample std of each column (std null below two values)."""
    aggs = []
    for c in cols:
        x = clean_double(c)
        aggs += [F.avg(x).alias(f"{c}_mean"), F.sum(x).alias(f"{c}_sum"), F.stddev_samp(x).alias(f"{c}_std")]
    return events.groupBy(key).agg(*aggs)


def count_where(cond: Column, key: str = "session_id") -> tuple[Column, Column]:
    """An aggregate counting rows meeting ``cond`` and the matching per-row mask."""
    return F.count_if(cond), cond
