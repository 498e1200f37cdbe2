"""Running totals over a session's ordered events, and sequences cut from them.

One session can hold a large share of all events, so no window spans a session. Events are windowed by (key, order
div ``bucket_rows``). Each bucket's totals form a small table; their running sums are carried into the buckets that
follow and added to the totals inside the bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clueflow.operators.enrich import INDEX_BUCKET


def distinct_in_buckets(
    events: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("session_id",),
    order: str = "event_index",
    bucket_rows: int = INDEX_BUCKET,
) -> DataFrame:
    """The distinct events with ``columns``, shuffled once, by the buckets that the functions below work in.

    Rows with equal keys and ``order`` are copies. Deduplication, bucket totals and windows all run on this one
    exchange. Rows without a key or place are no events and are left out.
    """
    needed = list(dict.fromkeys([*keys, order, *columns]))
    known = events.select(*needed)
    for name in (*keys, order):
        known = known.where(F.col(name).isNotNull())
    bucketed = known.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_rows)))
    return bucketed.repartition(*keys, "_bucket").dropDuplicates([*keys, "_bucket", order])


def with_history(
    events: DataFrame,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    keys: Sequence[str] = ("session_id",),
    order: str = "event_index",
    bucket_rows: int = INDEX_BUCKET,
) -> DataFrame:
    """``events`` with ``<name>_before``, the total of the earlier rows of the same keys, and ``<name>_all``, that of all rows.

    ``sums`` hold expressions without nulls and start at 0. ``maxima`` skip nulls and are null while no value came
    before. ``order`` is unique within the keys. Events from
    ``distinct_in_buckets`` keep the buckets that they were shuffled by.
    """
    maxima = maxima or {}
    columns = {**sums, **maxima}
    if "_bucket" not in events.columns:
        events = events.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_rows)))
    bucketed = events.withColumns({f"_{n}": c for n, c in columns.items()})
    combine = {n: F.sum if n in sums else F.max for n in columns}
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[combine[n](f"_{n}").alias(f"_{n}") for n in columns])
    whole = Window.partitionBy(*keys)
    ahead = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys,
        "_bucket",
        *[combine[n](f"_{n}").over(ahead).alias(f"_{n}_carried") for n in columns],
        *[combine[n](f"_{n}").over(whole).alias(f"{n}_all") for n in columns],
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(carried, [*keys, "_bucket"], "left")
    before = {}
    for n in columns:
        here, carry = combine[n](f"_{n}").over(inside), F.col(f"_{n}_carried")
        before[f"{n}_before"] = F.coalesce(here, F.lit(0)) + F.coalesce(carry, F.lit(0)) if n in sums else F.greatest(here, carry)
    helpers = ["_bucket", *[f"_{n}" for n in columns], *[f"_{n}_carried" for n in columns]]
    return joined.withColumns(before).drop(*helpers)


def sequence_windows(
    events: DataFrame,
    step: Column,
    width: int,
    length: int = 100,
    keys: Sequence[str] = ("session_id", "level_group"),
    order: str = "event_index",
    bucket_rows: int = INDEX_BUCKET,
) -> DataFrame:
    """Each group's events in order, cut into windows of ``length`` steps and padded with zero vectors.

    One row per window: the keys, ``window_no`` from 0, ``true_length``, and ``steps``, arrays of ``width`` doubles that ``step`` makes of an event.
    """
    own = ["_bucket"] if "_bucket" in events.columns else []
    placed = with_history(events.select(*keys, order, *own, step.alias("_step")), {"place": F.lit(1)}, None, keys, order, bucket_rows)
    window_no = F.floor(F.col("place_before") / F.lit(length)).cast("int").alias("window_no")
    # At most ``length`` events meet in a group.
    cut = placed.groupBy(*keys, window_no).agg(F.array_sort(F.collect_list(F.struct("place_before", "_step"))).alias("_steps"))
    real = F.transform("_steps", lambda x: x["_step"])
    padding = F.array_repeat(F.array_repeat(F.lit(0.0), width), F.lit(length) - F.size("_steps"))
    return cut.select(*keys, "window_no", F.size("_steps").alias("true_length"), F.concat(real, padding).alias("steps"))
