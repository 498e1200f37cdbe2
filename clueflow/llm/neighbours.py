"""Nearest neighbours by cosine, with a vantage-point tree per shard of the vectors.

On unit vectors the largest cosine is the smallest distance, so the triangle inequality can rule out half of
a tree. ``reach`` scales the radius in which a search still looks into the other half: 1 is exact, less is
faster and may miss a neighbour. Every shard is searched for every query, in blocks of both.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.sources.tables import read_table, reusable

LEAF = 128
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
REACH = 0.9


class Search:
    """Finds the nearest of ``points`` for all ``queries`` at once; both are unit vectors."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, keep: int, reach: float):
        self.points, self.ids, self.queries, self.own, self.reach = points, ids, queries, own, reach
        # Some more than asked for, so that equal distances are not cut by rounding errors.
        self.keep, spare = keep, 2 * keep + 2
        self.distance = np.full((len(queries), spare), np.inf)
        self.found = np.full((len(queries), spare), -1, dtype=np.int64)
        self.random = np.random.default_rng(0)

    def run(self) -> np.ndarray:
        """Rows of ``points`` per query, -1 where there are no more."""
        if len(self.points) and len(self.queries):
            self._visit(self._build(np.arange(len(self.points))), np.arange(len(self.queries)))
        return self.found

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        vantage = self.points[rows[self.random.integers(len(rows))]]
        distance = self._distances(self.points[rows], vantage[None, :])[:, 0]
        radius = float(np.median(distance))
        near = distance <= radius
        if near.all():
            return (rows,)
        return vantage, radius, self._build(rows[near]), self._build(rows[~near])

    @staticmethod
    def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (left @ right.T)))

    def _visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            rows = node[0]
            for first in range(0, len(rows), 4 * LEAF):
                self._compare(rows[first : first + 4 * LEAF], who)
            return
        vantage, radius, near, far = node
        distance = self._distances(self.queries[who], vantage[None, :])[:, 0]
        inside = distance <= radius
        self._visit(near, who[inside])
        self._visit(far, who[~inside])
        still = np.abs(distance - radius) <= self.reach * self.distance[who, self.keep - 1] + 1e-7
        self._visit(far, who[inside & still])
        self._visit(near, who[~inside & still])

    def _compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        distance = self._distances(self.queries[who], self.points[rows])
        distance[self.own[who][:, None] == self.ids[rows][None, :]] = np.inf
        everything = np.concatenate([self.distance[who], distance], axis=1)
        places = np.concatenate([self.found[who], np.broadcast_to(rows, distance.shape)], axis=1)
        best = np.argsort(everything, axis=1, kind="stable")[:, : self.distance.shape[1]]
        self.distance[who] = np.take_along_axis(everything, best, axis=1)
        self.found[who] = np.where(np.isfinite(self.distance[who]), np.take_along_axis(places, best, axis=1), -1)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    dot = (left * right).sum(axis=1)
    return dot / (np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1)))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction: no null, no infinite part, not all zero."""
    part = F.col("vector")
    sound = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where("id is not null and vector is not null").where(sound & F.exists(part, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, keep: int = 5, reach: float = REACH) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``keep`` nearest vectors of each query.

    Both inputs have ``id`` and ``vector``. A query never finds its own id. Equal scores go to the smaller
    id. Vectors without a direction take no part, and vectors of different lengths never meet. Of equal
    vectors only as many as can be reported are searched, those with the smallest ids; repeated rows count once.
    """
    points = usable(vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))).dropDuplicates(["id"])
    equal = Window.partitionBy("vector").orderBy("id")
    points = reusable(points.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= keep + 1).drop("copy"))
    asked = usable(queries.select("id", F.col("vector").cast("array<double>").alias("vector"))).dropDuplicates(["id"])
    asked = reusable(asked)
    shards = max(1, math.ceil(points.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.withColumn("shard", part(shards)).withColumn("block", every(blocks)).withColumn("width", F.size("vector"))
    right = asked.withColumn("block", part(blocks)).withColumn("shard", every(shards)).withColumn("width", F.size("vector"))

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        points, queries = points.sort_values("id"), queries.sort_values("id")
        mine, theirs = _matrix(points["vector"]), _matrix(queries["vector"])
        ids, own = points["id"].to_numpy(), queries["id"].to_numpy()
        unit = lambda m: m / np.sqrt((m * m).sum(axis=1, keepdims=True))
        found = Search(unit(mine), ids, unit(theirs), own, keep, reach).run() if len(ids) and len(own) else np.zeros((0, 1), np.int64)
        query, column = np.nonzero(found >= 0)
        row = found[query, column]
        return pd.DataFrame({"query_id": own[query], "vec_id": ids[row], "score": cosines(theirs[query], mine[row])})

    keys = ("shard", "block", "width")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 50 = 0"))
