"""Writing job outputs: Parquet tables, prediction stores and append-only result logs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clueflow.session import finished_folders, path_exists, work_path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading the written table back cuts the lineage, so later steps and retries after a lost
    executor start from durable files instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_job_table(spark: SparkSession, df: DataFrame, job: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write one named output of ``job`` under the shared folder, in a fresh run folder."""
    return write_table(df, work_path(spark, job, fresh=True) + f"/{name}", partition_by)


def write_part(df: DataFrame, folder: str) -> None:
    """Write one part of a table below ``folder``, unless an earlier run finished it.

    Each run writes to a folder of its own. What a stopped run left behind is passed over when the table
    is read, and never in the way of the next run.
    """
    if not finished_folders(df.sparkSession, f"{folder}/*"):
        df.write.parquet(f"{folder}/{uuid.uuid4().hex[:12]}")


def read_parts(spark: SparkSession, pattern: str) -> DataFrame:
    """The finished parts in the folders that match ``pattern``, each once."""
    runs = {run.rsplit("/", 1)[0]: run for run in finished_folders(spark, f"{pattern}/*")}
    return spark.read.parquet(*runs.values())


def append_results_log(df: DataFrame, log_path: str, run_id: str) -> DataFrame:
    """Append rows to a CSV results log with a header, partitioned by ``run_id``.

    A run id that is already in the log is not written again, so reruns do not duplicate rows.
    """
    spark = df.sparkSession
    part = f"{log_path.rstrip('/')}/run_id={run_id}"
    if not path_exists(spark, part):
        df.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").option(
            "header", True
        ).csv(log_path)
    return read_results_log(spark, log_path, df.schema)


def read_results_log(spark: SparkSession, log_path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(log_path)


def prediction_store(preds: DataFrame, path: str) -> DataFrame:
    """Save long-form predictions partitioned by model, and read them back."""
    return write_table(preds, path, partition_by=["model"])
