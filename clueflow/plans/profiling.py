"""Exploratory profiling jobs over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.functions.columns import clean_double, session_start_ms
from clueflow.operators import encode, profile
from clueflow.operators.enrich import with_previous
from clueflow.operators.labels import routing_from_cuts
from clueflow.operators.quantiles import exact_quantiles
from clueflow.plans.labels import clean_labels
from clueflow.schema import CATEGORICAL, FLAGS, HOVER_EVENTS, NUMERIC
from clueflow.sources.tables import distinct_game_events, game_events, reusable

CORRELATION_COLUMNS = NUMERIC + FLAGS
HOVER_EDGE_STEP = 1000
HOVER_BINS = 50


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, and each column's position, name and type."""
    return profile.table_profile(game_events(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column, with the row count."""
    return profile.null_counts(game_events(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    return profile.describe(game_events(spark, data_dir).select(*NUMERIC), NUMERIC)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric, with quartiles from a one-pass quantile sketch (rank error 1e-4 n)."""
    return profile.describe(game_events(spark, data_dir).select(*NUMERIC), NUMERIC, approximate=True)


VALUE_COUNT_COLUMNS = CATEGORICAL + ("level_group", "level")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null value of each categorical column (and level as text) with count, share, rank."""
    events = game_events(spark, data_dir).select(*VALUE_COUNT_COLUMNS)
    return encode.ranked_frequencies(events, VALUE_COUNT_COLUMNS)


def top_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` commonest values of each categorical column (ties by value)."""
    events = game_events(spark, data_dir).select(*CATEGORICAL)
    ranked = encode.ranked_frequencies(events, CATEGORICAL)
    return ranked.where(F.col("rank") <= n).select("column_name", "rank", "value", "count")


def hover_rows(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name").isin(*HOVER_EVENTS))


def hover_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hover rows, hover durations present, and their mean and interpolated median."""
    events = game_events(spark, data_dir)
    hovers = hover_rows(events).select("hover_duration")
    n = hovers.agg(F.count(clean_double("hover_duration"))).first()[0]
    median = exact_quantiles(hovers, ["hover_duration"], [0.5], counts={"hover_duration": n})["hover_duration"][0]
    x = clean_double("hover_duration")
    return hovers.agg(
        F.count(F.lit(1)).alias("hover_rows"),
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.lit(median).cast("double").alias("median"),
    )


def hover_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hover durations in right-closed 1,000 ms bins (lo, hi] from 0 to 50,000; empty bins kept."""
    x = clean_double("hover_duration")
    hovers = hover_rows(game_events(spark, data_dir)).select(x.alias("x"))
    top = HOVER_EDGE_STEP * HOVER_BINS
    binned = hovers.where((F.col("x") > 0) & (F.col("x") <= top)).select(
        (F.ceil(F.col("x") / HOVER_EDGE_STEP) - 1).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(HOVER_BINS).select(F.col("id").cast("int").alias("bin"))
    # At most 50 count rows: one per bin.
    return bins.join(F.broadcast(counts), on="bin", how="left").select(
        "bin",
        (F.col("bin").cast("long") * HOVER_EDGE_STEP).alias("lo"),
        ((F.col("bin").cast("long") + 1) * HOVER_EDGE_STEP).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def hover_histogram_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-closed 1,000 ms bins holding the hover mean and median, labelled ``lo-hi``."""
    stats = hover_mean_median(spark, data_dir)
    items = []
    for name in ("mean", "median"):
        v = F.col(name)
        b = F.when(v.isNotNull(), F.when(v < 0, F.lit(-1)).otherwise(F.least(F.floor(v / HOVER_EDGE_STEP), F.lit(HOVER_BINS))).cast("int"))
        label = F.when(
            b.between(0, HOVER_BINS - 1),
            F.concat_ws("-", (b * HOVER_EDGE_STEP).cast("string"), ((b + 1) * HOVER_EDGE_STEP).cast("string")),
        )
        items.append(F.struct(F.lit(name).alias("statistic"), v.alias("value"), b.alias("bin"), label.alias("label")))
    return stats.select(F.inline(F.array(*items)))


HISTOGRAM_SPECS = (("screen_coor_x", 30), ("screen_coor_y", 30), ("elapsed_time", 30), ("elapsed_time", 100))


def equal_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms from min to max: screen coordinates and elapsed time in 30 bins,
    elapsed time also in 100."""
    events = game_events(spark, data_dir).select("screen_coor_x", "screen_coor_y", "elapsed_time")
    return profile.equal_width_histograms(events, HISTOGRAM_SPECS)


def elapsed_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of elapsed time and screen coordinates on 200 grid points."""
    events = game_events(spark, data_dir).select("elapsed_time", "screen_coor_x", "screen_coor_y")
    return profile.kernel_density(events, ["elapsed_time", "screen_coor_x", "screen_coor_y"])


def click_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where clicks land: counts in a 30 x 30 equal-width screen grid (non-empty cells)."""
    return profile.grid_counts_2d(game_events(spark, data_dir), "screen_coor_x", "screen_coor_y", 30)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric event columns (121 rows)."""
    return profile.correlation_pairs(game_events(spark, data_dir).select(*CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, the correlation of each numeric event column with the answer over the events of
    the question's level group; sessions weigh by their event count.

    Events are first reduced to per-segment count, mean and centred sum of squares (partial
    aggregation, so a huge session costs nothing extra). Because the answer is constant within a
    (session, question), those moments combine exactly into the pooled co-moments.
    """
    events = distinct_game_events(spark, data_dir)
    cols = CORRELATION_COLUMNS
    seg_aggs = []
    for c in cols:
        x = clean_double(c)
        seg_aggs += [
            F.count(x).alias(f"n_{c}"),
            F.avg(x).alias(f"m_{c}"),
            (F.var_pop(x) * F.count(x)).alias(f"q_{c}"),
            F.min(x).alias(f"lo_{c}"),
            F.max(x).alias(f"hi_{c}"),
        ]
    seg = events.groupBy("session_id", "level_group").agg(*seg_aggs)
    routing = routing_from_cuts()
    labels = clean_labels(spark, data_dir).withColumn(
        "level_group", F.element_at(F.create_map(*[v for q, g in routing.items() for v in (F.lit(q), F.lit(g))]), F.col("q"))
    )
    joined = seg.join(labels, on=["session_id", "level_group"])
    long = joined.select(
        "q",
        "correct",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{c}").alias("n"),
                        F.col(f"m_{c}").alias("m"),
                        F.col(f"q_{c}").alias("ss"),
                        F.col(f"lo_{c}").alias("lo"),
                        F.col(f"hi_{c}").alias("hi"),
                    )
                    for c in cols
                ]
            )
        ),
    )
    y = F.col("correct").cast("double")
    totals = long.groupBy("q", "column_name").agg(
        F.sum("n").alias("tn"),
        F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum("n")).alias("mx"),
        F.try_divide(F.sum(F.col("n") * y), F.sum("n")).alias("my"),
        F.min("lo").alias("xlo"),
        F.max("hi").alias("xhi"),
        F.min(y).alias("ylo"),
        F.max(y).alias("yhi"),
    )
    # totals has one row per (question, column): at most 18 x 11.
    pooled = (
        long.join(F.broadcast(totals), on=["q", "column_name"])
        .groupBy("q", "column_name", "tn", "xlo", "xhi", "ylo", "yhi")
        .agg(
            F.sum(F.col("ss") + F.col("n") * (F.col("m") - F.col("mx")) ** 2).alias("sxx"),
            F.sum(F.col("n") * (y - F.col("my")) ** 2).alias("syy"),
            F.sum(F.col("n") * (F.col("m") - F.col("mx")) * (y - F.col("my"))).alias("sxy"),
        )
    )
    defined = (F.col("tn") >= 2) & (F.col("xlo") < F.col("xhi")) & (F.col("ylo") < F.col("yhi"))
    corr = F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
    scored = pooled.select(F.col("q").cast("int").alias("q"), "column_name", F.col("tn").cast("long").alias("n"), corr.alias("corr"))
    rank = Window.partitionBy("q").orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    return scored.withColumn("rank", F.row_number().over(rank).cast("int"))


def approx_segment_distinct(spark: SparkSession, data_dir: str, precision: int = 12) -> DataFrame:
    """Approximate distinct counts of the categorical columns per session and level group.

    A sketch has 2^``precision`` slots at most and stays as small as a set while it holds few values.

    Repeats do not change a distinct count, so the raw table is read without deduplication.
    """
    events = game_events(spark, data_dir)
    return events.groupBy("session_id", "level_group").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, precision)).cast("long").alias(f"{c}_nunique") for c in CATEGORICAL]
    )


def profile_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory run as one long table (section, item, metric, value): shape, missing
    values, numeric summaries before and after capping elapsed time, commonest values, hover
    statistics and histogram, click grid, correlations, outliers and label balance."""
    from clueflow.plans import cleaning, labels

    parts: list[DataFrame] = []

    def add(section: str, df: DataFrame, item: str, metrics: list[str]):
        parts.append(
            df.select(
                F.lit(section).alias("section"),
                F.col(item).cast("string").alias("item"),
                F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])),
            )
        )

    add("shape", table_profile(spark, data_dir).limit(1).withColumn("item", F.lit("game_events")), "item", ["row_count", "column_count"])
    add("missing", null_counts(spark, data_dir), "column_name", ["missing"])
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    add("describe", describe_numeric(spark, data_dir), "column_name", stats)
    capped = cleaning.clean_event_log(spark, data_dir).select(*[c for c in NUMERIC if c != "level"])
    add("describe_capped", profile.describe(capped, [c for c in NUMERIC if c != "level"]), "column_name", stats)
    add(
        "top_values",
        top_values(spark, data_dir).withColumn("item", F.concat_ws("=", "column_name", "value")),
        "item",
        ["count", "rank"],
    )
    add("hover", hover_mean_median(spark, data_dir).withColumn("item", F.lit("hover_duration")), "item", ["hover_rows", "n", "mean", "median"])
    add("hover_histogram", hover_histogram(spark, data_dir), "bin", ["lo", "hi", "count"])
    add(
        "click_grid",
        click_density_grid(spark, data_dir).withColumn("item", F.concat_ws(",", "bin_x", "bin_y")),
        "item",
        ["count"],
    )
    add(
        "correlation",
        correlation_matrix(spark, data_dir).withColumn("item", F.concat_ws("~", "col_a", "col_b")),
        "item",
        ["n", "corr"],
    )
    outliers = cleaning.elapsed_outlier_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.max("cap").alias("cap")
    ).withColumn("item", F.lit("elapsed_time"))
    add("outliers", outliers, "item", ["rows", "cap"])
    add(
        "label_balance",
        labels.label_balance(spark, data_dir).withColumn("item", F.concat_ws(":", "q", "correct")),
        "item",
        ["sessions"],
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LATENESS_BUCKETS = (("on_time", 0.0, 2.0), ("hours", 2.0, 24.0), ("days", 24.0, None))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the collector delivers events, per level group: distinct events whose receipt lags
    their event time by under 2 hours ('on_time'), 2 to 24 hours ('hours') or a day or more ('days'),
    with each bucket's share of the group and its largest lag in hours.

    The event time is the session start, the yyMMddHH prefix of session_id, plus elapsed_time; the
    start is known to the hour, so lags can read up to an hour long. Computed from calendar fields
    and epoch microseconds, so the session time zone does not matter. This sizes the lateness a
    streaming job must absorb (the stream jobs keep every late row).
    """
    events = distinct_game_events(spark, data_dir, ["level_group", "elapsed_time", "received_at"])
    start_ms = session_start_ms()
    lag_h = (F.unix_micros("received_at") / 1000 - (start_ms + F.col("elapsed_time"))) / 3_600_000.0
    bucket = F.when(lag_h < LATENESS_BUCKETS[1][1], F.lit("on_time")).when(
        lag_h < LATENESS_BUCKETS[2][1], F.lit("hours")
    ).otherwise(F.lit("days"))
    counts = events.groupBy("level_group", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"), F.max(lag_h).alias("max_lag_hours")
    )
    by_group = Window.partitionBy("level_group")
    return counts.select(
        "level_group", "bucket", "events",
        (F.col("events") / F.sum("events").over(by_group)).alias("share"),
        "max_lag_hours",
    )


HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def session_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the idle gaps between consecutive distinct events (by event_index): how many
    steps of elapsed_time go backwards, how many pause over an hour, how many resume on a later
    UTC day than the previous event, the largest step and the summed time of the hour-long pauses,
    plus the session's elapsed span. These are the gaps the elapsed-time caps of the features absorb.

    The previous event comes from the bucketed ``with_previous`` window, so a session holding a
    large share of all rows is spread over many tasks; the per-session sums are partial aggregates.
    """
    events = distinct_game_events(spark, data_dir, ["elapsed_time"])
    stepped = with_previous(events, "elapsed_time", output="_prev")
    step = F.col("elapsed_time") - F.col("_prev")
    start = session_start_ms()
    day = F.floor((start + F.col("elapsed_time")) / F.lit(DAY_MS))
    prev_day = F.floor((start + F.col("_prev")) / F.lit(DAY_MS))
    return stepped.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(step < 0).alias("negative_steps"),
        F.count_if(step > HOUR_MS).alias("hour_gaps"),
        F.count_if(day > prev_day).alias("next_day_resumes"),
        F.max(step).alias("largest_step_ms"),
        F.coalesce(F.sum(F.when(step > HOUR_MS, step)), F.lit(0).cast("long")).alias("hour_gap_ms"),
        (F.max("elapsed_time") - F.min("elapsed_time")).alias("span_ms"),
    )


def kiosk_session_report(
    spark: SparkSession, data_dir: str, factor: float = 10.0, span_days: float = 7.0
) -> DataFrame:
    """Sessions far above the rest: more than ``factor`` times the median session's distinct
    events, or an elapsed span over ``span_days`` days (longer than any play resumed the next day).

    Each reported session comes with its share of all distinct events, its ratio to the median,
    its span in hours, the levels and level groups it visits and its first and last receipt, so
    the hot-key handling of the other jobs can be sized against the real data. The median is exact
    (interpolated) over the per-session counts, which are small next to the events.
    """
    events = distinct_game_events(spark, data_dir, ["elapsed_time", "level", "level_group", "received_at"])
    sessions = reusable(
        events.groupBy("session_id").agg(
            F.count(F.lit(1)).alias("events"),
            ((F.max("elapsed_time") - F.min("elapsed_time")) / F.lit(float(HOUR_MS))).alias("span_hours"),
            F.count_distinct("level").alias("levels"),
            F.count_distinct("level_group").alias("level_groups"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    median = exact_quantiles(sessions, ["events"], [0.5])["events"][0]
    total = sessions.agg(F.sum("events")).first()[0]
    if median is None:
        return sessions.where(F.lit(False)).select(
            "session_id", "events",
            F.lit(None).cast("double").alias("share_of_events"),
            F.lit(None).cast("double").alias("events_vs_median"),
            "span_hours", "levels", "level_groups", "first_received", "last_received",
            F.lit(None).cast("string").alias("reason"),
        )
    by_count = F.col("events") > F.lit(factor * median)
    by_span = F.col("span_hours") > F.lit(span_days * 24.0)
    reason = F.when(by_count & by_span, F.lit("events and span")).when(by_count, F.lit("events")).otherwise(
        F.lit("span")
    )
    return sessions.where(by_count | by_span).select(
        "session_id", "events",
        (F.col("events") / F.lit(float(total))).alias("share_of_events"),
        (F.col("events") / F.lit(float(median))).alias("events_vs_median"),
        "span_hours", "levels", "level_groups", "first_received", "last_received",
        reason.alias("reason"),
    )
