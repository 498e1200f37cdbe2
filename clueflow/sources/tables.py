"""Reading the gameplay tables from a data folder."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.schema import CATEGORICAL, EVENT_KEY, NUMERIC
from clueflow.session import checkpoint_root

# Columns the segment recipes read.
RECIPE_COLUMNS = ("session_id", "event_index", "level_group", *CATEGORICAL, *NUMERIC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop collector retries.

    Rows with equal (session_id, event_index) are exact copies. With ``columns`` (the key is added
    when missing) the projection is deduplicated with a hash ``distinct``: only those columns are read,
    copies collapse in the map-side partial aggregate, and hashing the whole projected row spreads
    one huge session over all partitions. Without ``columns`` every column is kept and rows are
    deduplicated on the key.
    """
    if columns is not None:
        missing = [k for k in EVENT_KEY if k not in columns]
        return events.select(*missing, *columns).distinct()
    return events.dropDuplicates(list(EVENT_KEY))


def distinct_game_events(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return distinct_events(game_events(spark, data_dir), columns)


def reusable(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For jobs that scan the same deduplicated events several times (fits, then features): each later
    pass reads the checkpoint instead of repeating the deduplication shuffle, and a lost executor
    recovers from the files rather than from the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def data_version(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A short text that changes with the files of the given tables: their names, sizes and times of change."""
    version = ""
    for name in names:
        about = [F.col(f"_metadata.{x}") for x in ("file_name", "file_size", "file_modification_time")]
        files = read_table(spark, data_dir, name).select(*about).distinct()
        version += str(files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])
    return hashlib.sha256(version.encode()).hexdigest()[:16]
