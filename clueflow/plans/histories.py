"""Jobs over a session's events in order: type counts so far, padded event sequences, and time spent per level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.functions.columns import clean_double
from clueflow.operators import clean, encode
from clueflow.operators.enrich import INDEX_BUCKET, with_previous
from clueflow.operators.histories import distinct_in_buckets, sequence_windows, with_history
from clueflow.operators.quantiles import grouped_quantiles
from clueflow.plans.cleaning import SENTINEL_COLUMNS
from clueflow.schema import CATEGORICAL
from clueflow.sources.tables import distinct_game_events, game_events

STEP_NUMBERS = ("elapsed_time", "level", "page", "room_coor_x", "room_coor_y", "screen_coor_x", "screen_coor_y", "hover_duration")


def events_type_history(spark: SparkSession, data_dir: str, bucket_rows: int = INDEX_BUCKET) -> DataFrame:
    """Every distinct event with its session's count of each event type, and what the session had shown before the event.

    Counts are arrays with one place per event type of the input, types in ascending order. What came before: the same
    counts, the mean elapsed time and the longest hover, null on a session's first event.
    """
    raw = game_events(spark, data_dir)
    events = distinct_in_buckets(raw, ["event_name", "elapsed_time", "hover_duration"], bucket_rows=bucket_rows)
    types = [r[0] for r in raw.select("event_name").distinct().sort("event_name").collect()]
    elapsed = clean_double("elapsed_time")
    sums = {f"type{k}": F.when(F.col("event_name") == name, 1).otherwise(0) for k, name in enumerate(types)}
    sums |= {"elapsed": F.coalesce(elapsed, F.lit(0.0)), "timed": elapsed.isNotNull().cast("int")}
    found = with_history(events, sums, {"hover": clean_double("hover_duration")}, bucket_rows=bucket_rows)
    counts = lambda end: F.array(*[F.col(f"type{k}_{end}").cast("long") for k in range(len(types))])
    return found.select(
        "session_id",
        "event_index",
        counts("all").alias("session_counts"),
        counts("before").alias("earlier_counts"),
        F.when(F.col("timed_before") > 0, F.col("elapsed_before") / F.col("timed_before")).alias("earlier_avg_elapsed_time"),
        F.col("hover_before").alias("earlier_max_hover_duration"),
    )


def event_sequence_windows(spark: SparkSession, data_dir: str, length: int = 100, bucket_rows: int = INDEX_BUCKET) -> DataFrame:
    """Every segment's events in order as sequences of ``length`` steps, zero-padded, so that each event is in one sequence.

    A step has the codes of the five categories and eight numbers; missing numbers are -1, and elapsed time is capped at its 99th percentile.
    """
    raw = game_events(spark, data_dir)
    codes = encode.value_table(encode.vocabulary_table(raw.select(*CATEGORICAL), CATEGORICAL))
    caps = clean.fit_caps(raw.select("elapsed_time"), ["elapsed_time"], 0.99)
    events = distinct_in_buckets(raw, [*CATEGORICAL, *STEP_NUMBERS], ("session_id", "level_group"), bucket_rows=bucket_rows)
    filled = clean.clip_upper(clean.fill_sentinel(events, SENTINEL_COLUMNS, -1.0), caps)
    coded = encode.attach_values(filled, codes, CATEGORICAL, "code", "{}_code")
    parts = [*[f"{c}_code" for c in CATEGORICAL], *STEP_NUMBERS]
    return sequence_windows(coded, F.array(*[F.col(c).cast("double") for c in parts]), len(parts), length, bucket_rows=bucket_rows)


def level_progress_report(spark: SparkSession, data_dir: str, bucket_rows: int = INDEX_BUCKET) -> DataFrame:
    """Per game level: sessions that reached it, sessions that ended there, events, and the median and 90th percentile of the time spent.

    An event lasts until its session's next one, so each gap counts for the level of the event before it.
    """
    events = distinct_game_events(spark, data_dir, ["level", "elapsed_time"])
    here = F.struct(F.col("level"), F.col("elapsed_time"))
    gaps = with_previous(events.withColumn("here", here), "here", bucket_rows=bucket_rows)
    # Two records an event: itself, and the time that the one before it lasted. Partial sums absorb them before the shuffle.
    record = lambda level, ms, n, last: F.struct(level.alias("level"), ms.alias("ms"), n.alias("n"), last.alias("last"))
    own = record(F.col("level"), F.lit(0).cast("long"), F.lit(1), F.col("event_index"))
    before = record(F.col("_prev.level"), F.col("elapsed_time") - F.col("_prev.elapsed_time"), F.lit(0), F.lit(None).cast("long"))
    parts = gaps.select("session_id", F.inline(F.when(F.col("_prev").isNull(), F.array(own)).otherwise(F.array(own, before))))
    # One row per session and level.
    visits = parts.groupBy("session_id", "level").agg(F.sum("ms").alias("ms"), F.sum("n").alias("n"), F.max("last").alias("last"))
    ended = F.col("last") == F.max("last").over(Window.partitionBy("session_id"))
    visits = visits.withColumn("ended", ended)
    counts = visits.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("ended").alias("stopped"), F.sum("n").alias("events")
    )
    times = grouped_quantiles(visits, ["level"], "ms", {"median_ms": 0.5, "p90_ms": 0.9})
    return counts.join(times, "level").select("level", "sessions", "stopped", "events", "median_ms", "p90_ms")
