"""Ingestion jobs: uploaded CSV event files into the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clueflow.session import work_path
from clueflow.sources.event_lines import parse_event_lines
from clueflow.sources.sinks import write_table
from clueflow.sources.tables import read_table


def parsed_event_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_event_lines(read_table(spark, data_dir, "raw_event_lines"))


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV lines by each file's header into typed events (one row per event key,
    the latest copy winning), write them and a quarantine of bad lines, and return the events.

    The result depends only on the lines, so a re-run over the same files gives the same table.
    """
    events, quarantine = parsed_event_lines(spark, data_dir)
    base = work_path(spark, "ingest_event_lines")
    write_table(quarantine, f"{base}/quarantine")
    return write_table(events, f"{base}/events")
