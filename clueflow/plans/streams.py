"""Streaming jobs over the event log, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clueflow.session import work_path
from clueflow.streaming import events as S


def stream_event_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                        state_dir: str | None = None) -> DataFrame:
    """Ingest game_events as a stream into an event table, dropping retried repeats; rerunning with
    the same ``state_dir`` resumes from its checkpoint. Returns the event table."""
    base = state_dir or work_path(spark, "stream_event_ingest")
    query = S.start_event_ingest(
        S.event_stream(spark, f"{data_dir}/game_events.parquet", max_files_per_trigger),
        f"{base}/events",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/events")


def streaming_segment_features(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                               state_dir: str | None = None) -> DataFrame:
    """Keep the basic feature table current from the event stream; returns the table as of the last
    batch, identical to the batch job on the same events."""
    base = state_dir or work_path(spark, "streaming_segment_features")
    query = S.start_segment_features(
        S.event_stream(spark, f"{data_dir}/game_events.parquet", max_files_per_trigger),
        f"{base}/updates",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return S.current_segment_features(spark, f"{base}/updates")
