"""Structured Streaming over the event log: exactly-once ingestion and a live basic feature table.

Both queries keep the set of seen (session_id, event_index) keys in the state store, so a retried
row is dropped however late it arrives, and nothing is dropped for lateness (there is no watermark:
late rows still update their segment). State and progress live in the checkpoint folder, so a
stopped query resumes where it stopped, without loss or double counting.

At scale the key state grows with the number of distinct events; use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so it spills to local disk and checkpoints
incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clueflow.functions.columns import clean_double, distinct_count
from clueflow.operators.segments import complete_segments
from clueflow.schema import DEFAULT_ROLES, EVENT_KEY, ColumnRoles
from clueflow.sources.sinks import read_parts, write_part


def stream_path(path: str) -> str:
    """A file stream source needs a directory or a glob; a single file becomes a one-file glob."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return path[:-1] + "[t]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event files under ``path`` as a stream, with the schema of the files already there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def start_event_ingest(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new distinct event to a Parquet table (the file sink commits exactly once)."""
    writer = (
        events.dropDuplicates(list(EVENT_KEY))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def segment_aggregates(events: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """The basic feature aggregates of each (session, level group), before completion and -1 fills."""
    aggs = (
        [distinct_count(c).alias(f"{c}_nunique") for c in roles.categorical]
        + [F.avg(clean_double(c)).alias(c) for c in roles.numeric]
        + [F.stddev_samp(clean_double(c)).alias(f"{c}_std") for c in roles.numeric]
    )
    return events.groupBy(roles.session, roles.segment).agg(*aggs)


def start_segment_features(
    events: DataFrame, updates_path: str, checkpoint: str, available_now: bool = True, roles: ColumnRoles = DEFAULT_ROLES
) -> StreamingQuery:
    """Maintain the basic features: each micro-batch writes the segments it changed to
    ``updates_path/batch=N``. A batch replayed after a restart is skipped if it was finished, and
    written anew if it was not, so the update log is idempotent."""
    updates = segment_aggregates(events.dropDuplicates(list(EVENT_KEY)), roles)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        write_part(df.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{updates_path}/batch={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_segment_features(spark: SparkSession, updates_path: str, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """The feature table as of the last committed batch: the latest update of each segment,
    completed to all level groups with the basic recipe's defaults."""
    log = read_parts(spark, f"{updates_path}/batch=*")
    values = [c for c in log.columns if c not in (roles.session, roles.segment, "batch_id")]
    latest = log.groupBy(roles.session, roles.segment).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    ).select(roles.session, roles.segment, *[F.col(f"_v.{c}").alias(c) for c in values])
    defaults = {f"{c}_nunique": 0 for c in roles.categorical}
    defaults.update({c: -1.0 for c in roles.numeric})
    defaults.update({f"{c}_std": -1.0 for c in roles.numeric})
    return complete_segments(latest, roles.session, roles.segment, roles.segments, defaults)
