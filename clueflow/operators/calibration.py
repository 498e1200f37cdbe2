"""Monotone calibration: the non-decreasing function of a score with the least squared error."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merged(rows: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Pool neighbours whose means don't rise, within each partition. Rows lie there by ``keys`` and ``score``.

    Only the blocks of one group are held, and a block never has to be split again, so it doesn't matter in which order
    neighbours are pooled.
    """
    names = [*keys, score, "n", "total"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, blocks = None, []
        done = lambda: pd.DataFrame([(*group, *block) for block in blocks], columns=names)
        for batch in batches:
            for row in batch[names].itertuples(index=False, name=None):
                if row[: len(keys)] != group:
                    if blocks:
                        yield done()
                    group, blocks = row[: len(keys)], []
                start, n, total = row[len(keys) :]
                while blocks and blocks[-1][2] * n >= total * blocks[-1][1]:
                    start, before, sum_before = blocks.pop()
                    n, total = n + before, total + sum_before
                blocks.append((start, n, total))
        if blocks:
            yield done()

    return rows.select(*names).mapInPandas(run, rows.select(*names).schema)


def monotone_steps(points: DataFrame, keys: Sequence[str], score: str = "prob") -> DataFrame:
    """``keys``, ``starts`` and ``values``: where each step of a group's function begins, ascending, and its height.

    ``points`` has one row per group and different score, with ``n`` rows behind it and the ``total`` of their
    truths, as whole numbers; no key is null. Ranges of scores are pooled first, by many tasks; only the blocks that are left of a group meet in one.
    """
    ranges = points.repartitionByRange(*keys, score).sortWithinPartitions(*keys, score)
    blocks = _merged(ranges, keys, score).repartition(*keys).sortWithinPartitions(*keys, score)
    steps = _merged(blocks, keys, score).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(score, F.col("total") / F.col("n")))).alias("_steps"))
    return steps.select(*keys, F.transform("_steps", lambda s: s[score]).alias("starts"), F.transform("_steps", lambda s: s["col2"]).alias("values"))
