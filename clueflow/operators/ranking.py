"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead rows are put in
equal-width buckets of their (numeric) leading sort key, bucket sizes are counted, their running sum
gives each bucket's offset, and rows are numbered inside their bucket only. The bucket of a key is a
monotone function of it, so offset + position inside the bucket is the global position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clueflow.session import work_path
from clueflow.sources.sinks import write_table

ROWS_PER_BUCKET = 1 << 20


def global_rank(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    output: str = "position",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``output``: the 0-based position of each row by ``order_by`` within ``partition_by``.

    The first ``order_by`` column must be numeric; later ones break ties. Equal full sort keys get
    distinct, arbitrary positions.
    """
    lead = order_by[0]
    stats = df.agg(
        F.min(F.col(lead).cast("double")).alias("lo"),
        F.max(F.col(lead).cast("double")).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if stats["n"] == 0:
        return df.withColumn(output, F.lit(None).cast("long"))
    buckets = max(1, min(1 << 22, 4 * math.ceil(stats["n"] / rows_per_bucket)))
    width = (stats["hi"] - stats["lo"]) / buckets
    bucket: Column
    if buckets == 1 or width <= 0:
        bucket = F.lit(0).cast("long")
    else:
        raw = F.floor((F.col(lead).cast("double") - F.lit(stats["lo"])) / F.lit(width))
        bucket = F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(*partition_by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *partition_by, "_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset")
    )
    # The join and the window share the (partition_by, bucket) partitioning: one shuffle of ``df``.
    inside = Window.partitionBy(*partition_by, "_bucket").orderBy(*order_by)
    return (
        keyed.join(offsets, on=[*partition_by, "_bucket"])
        .withColumn(output, (F.col("_offset") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def seeded_hash(seed: int, *cols: str) -> Column:
    """A reproducible 64-bit pseudo-random key of the given columns for ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def running_sums(
    df: DataFrame, order_by: Sequence[str], sums: dict[str, Column], partition_by: Sequence[str] = (), job: str = "running_sums"
) -> DataFrame:
    """``df`` with a column per name in ``sums``: the sum over all rows up to and with this one, by ``order_by`` within ``partition_by``.

    Keys may be text, and a group may be of any size. Rows are dealt into ranges of (group, key) and written once, so that
    ranges stay as they are; each range is summed on its own, and the totals of a group's earlier ranges are added.
    Nulls come first. Rows with equal full keys follow each other in any order.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*partition_by, *order_by).withColumn("_range", F.spark_partition_id())
    ranges = write_table(dealt.withColumns({f"_{name}": value for name, value in sums.items()}), work_path(spark, job))
    totals = ranges.groupBy(*partition_by, "_range").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    ahead = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *[F.col(c).alias(f"_of_{c}") for c in partition_by],
        F.col("_range").alias("_before_range"),
        *[F.coalesce(F.sum(f"_{name}").over(ahead), F.lit(0)).alias(f"_before_{name}") for name in sums],
    )
    same = F.col("_range") == F.col("_before_range")
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    inside = Window.partitionBy(*partition_by, "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    found = ranges.join(before, same, "left")
    return found.select(*df.columns, *[(F.sum(f"_{name}").over(inside) + F.col(f"_before_{name}")).alias(name) for name in sums])
