"""Adding columns computed from a text column in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clueflow.session import work_path

BATCH_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of ``column``, or one row."""
    rows = max(1, int(batch.num_rows * most / max(1, batch.column(column).nbytes)))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def released(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, giving memory back at the end of a task.

    Python workers are kept between tasks, and allocators keep what was freed: about 100 MB a worker after a task on
    texts, beside executors that need the memory for other stages.
    """

    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return task


def with_columns(
    df: DataFrame, source: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields``, which ``compute`` makes from ``source``.

    A column of ``df`` that has the name of a new one is replaced; all others stay as they are.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken or f.name == source]
    passed = [f.name for f in kept if f.name.lower() not in taken]
    names = passed + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source, BATCH_BYTES // 4):
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in passed] + compute(part.column(source)), names
                )

    schema = StructType([f for f in kept if f.name in passed] + list(new))
    return df.select(*[f"`{f.name}`" for f in kept]).mapInArrow(released(run), schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder, and read from there."""
    path = work_path(df.sparkSession, "llm", job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
