"""Vector compression: every vector is cut into parts, and each part becomes the number of its nearest codebook entry.

Codebooks are trained by k-means with balls. An entry and its members form a ball; only entries whose centres lie
within twice the ball's radius can take members from it. A member that is nearer to its own entry than half way to
the next one stays without any comparison, and the others are compared only with the entries of their ring, those
within twice their own distance. Distances are whole numbers, so this finds exactly what a full comparison finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.llm.columns import slices, stored
from clueflow.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Whole numbers beyond this count as this, so that sums of squares fit into 64 bits.
LARGEST = 1 << 26


class Codebooks(NamedTuple):
    """Entries by position within a vector; those of part ``k`` are the columns from ``bounds[k]`` to ``bounds[k + 1]``."""

    entries: np.ndarray  # int64, entries x components
    bounds: np.ndarray

    def part(self, k: int) -> np.ndarray:
        return self.entries[:, self.bounds[k] : self.bounds[k + 1]]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, joined by commas."""
        parts = (self.part(k).ravel().tolist() for k in range(len(self.bounds) - 1))
        return hashlib.sha256(",".join(str(x) for part in parts for x in part).encode()).hexdigest()


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    apart = left - right
    return np.einsum("...k,...k->...", apart, apart)


def nearest_entries(parts: np.ndarray, book: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, ties to the lower one, and its squared distance.

    ``earlier`` are entries to start from; the nearer they are, the less is compared.
    """
    own = _squares(parts, book[earlier])
    between = _squares(book[:, None], book[None])
    order = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    reach, ring = 4 * own, np.zeros(len(parts), dtype=np.int64)
    members = np.argsort(earlier, kind="stable")
    ends = np.searchsorted(earlier[members], np.arange(len(book) + 1))
    for entry in np.flatnonzero(np.diff(ends)).tolist():
        mine = members[ends[entry] : ends[entry + 1]]
        radius = reach[mine].max()
        neighbours = between[entry, : np.searchsorted(between[entry], radius, side="right")]
        ring[mine] = np.searchsorted(neighbours, reach[mine], side="right")
    code, best = earlier.copy(), own.copy()
    open_rows = np.flatnonzero(ring > 1)
    open_rows = open_rows[np.argsort(-ring[open_rows], kind="stable")]
    for k in range(int(ring[open_rows[0]]) if len(open_rows) else 0):
        here = open_rows[: np.searchsorted(-ring[open_rows], -k, side="left")]
        entry = order[earlier[here], k]
        distance = _squares(parts[here], book[entry])
        better = (distance < best[here]) | ((distance == best[here]) & (entry < code[here]))
        code[here[better]], best[here[better]] = entry[better], distance[better]
    return code, best


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``vector`` as whole numbers, the components times ``scale`` rounded down.

    Rows whose vector is null, empty, or holds a null or non-finite component are left out.
    """
    part = F.col("vector").cast("array<double>")
    sound = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return vectors.where("size(vector) > 0").where(sound).withColumn("vector", F.transform(part, whole))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with new ``codes`` (one byte per part) and ``error``; existing codes are the start."""
    count = len(books.bounds) - 1
    names = [c for c in rows.columns if c not in ("codes", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "vector"):
                vectors = _matrix(part.column("vector"))
                if "codes" in part.schema.names:
                    codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), dtype=np.uint8).reshape(-1, count)
                else:
                    codes = np.zeros((len(vectors), count), dtype=np.uint8)
                found, error = np.empty_like(codes), np.zeros(len(vectors), dtype=np.int64)
                for k in range(count):
                    mine = vectors[:, books.bounds[k] : books.bounds[k + 1]]
                    found[:, k], distance = nearest_entries(mine, books.part(k), codes[:, k].astype(np.int64))
                    error += distance
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array([x.tobytes() for x in found], pa.binary()), pa.array(error)],
                    [*names, "codes", "error"],
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in names]
    return rows.mapInArrow(run, ", ".join([*fields, "codes binary", "error long"]))


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with each entry at the mean of its parts, rounded down; entries without parts stay."""
    size, width = books.entries.shape
    bounds = books.bounds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width + len(bounds) - 1), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "vector"):
                vectors = _matrix(part.column("vector"))
                codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), dtype=np.uint8).reshape(len(vectors), -1)
                for k in range(len(bounds) - 1):
                    np.add.at(total[:, bounds[k] : bounds[k + 1]], codes[:, k], vectors[:, bounds[k] : bounds[k + 1]])
                    total[:, width + k] += np.bincount(codes[:, k], minlength=size)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "n"])

    total = np.zeros(size * (width + len(bounds) - 1), dtype=np.int64)
    for row in rows.select("vector", "codes").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total[row["cell"]] = row["n"]
    total = total.reshape(size, -1)
    count = np.repeat(total[:, width:], np.diff(bounds), axis=1)
    return Codebooks(np.where(count > 0, total[:, :width] // np.maximum(count, 1), books.entries), bounds)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, Codebooks | None]:
    """Codes of ``vectors`` (``id``, ``vector`` and any others), and the codebooks they refer to.

    Returned are the columns of ``vectors`` but for ``vector``, with ``code`` (two hexadecimal digits per part) and
    ``error`` (squared distances to the entries, in whole numbers); columns of these names are replaced. Codebooks
    start as the vectors with the ``entries`` smallest ids, null ids last. Left out are vectors that are null, empty,
    or hold a null or non-finite component, and those with another length than the one with the smallest id. Repeated rows count
    as often as they occur. Without any vector there are no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    others = [c for c in vectors.columns if c.lower() not in ("vector", "code", "codes", "error")]
    names = [f"`{c}`" for c in others]
    rows = stored(whole_vectors(vectors.select(*names, "vector"), scale), "vectors")
    order = (F.col("id").asc_nulls_last(), F.col("vector"))
    first = rows.sort(*order).select("vector").limit(1).collect()
    if not first:
        return rows.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    width = len(first[0]["vector"])
    rows = rows.where(F.size("vector") == width)
    start = np.array([r["vector"] for r in rows.sort(*order).select("vector").limit(entries).collect()], dtype=np.int64)
    books = Codebooks(start, np.arange(parts + 1) * width // parts)
    for _ in range(rounds):
        rows = stored(_assigned(rows, books), "codes")
        books = _moved(rows, books)
    coded = _assigned(rows, books).select(*names, F.lower(F.hex("codes")).alias("code"), "error")
    return coded, books


def restore(coded: DataFrame, books: Codebooks, scale: int = SCALE) -> DataFrame:
    """``coded`` with ``vector``: the middle of the range that each entry's components stand for. A null ``code`` gives null."""
    count = len(books.bounds) - 1
    part = np.repeat(np.arange(count), np.diff(books.bounds))
    names = [c for c in coded.columns if c.lower() != "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [None if x is None else np.frombuffer(bytes.fromhex(x), np.uint8) for x in batch.column("code").to_pylist()]
            found = [None if x is None else (books.entries[x[part], np.arange(len(part))] + 0.5) / scale for x in codes]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(found, pa.list_(pa.float64()))], [*names, "vector"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in coded.schema if f.name in names]
    return coded.select(*[f"`{c}`" for c in names]).mapInArrow(run, ", ".join([*fields, "vector array<double>"]))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    coded, books = compress(vectors)
    coded = stored(coded, "coded")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.digest() if books else "").alias("codebooks_sha256")
    )
