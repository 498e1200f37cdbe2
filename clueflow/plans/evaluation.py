"""Evaluation and blending jobs over the exported model scores and the clean labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.operators import metrics as M
from clueflow.operators.calibration import monotone_steps
from clueflow.operators.ranking import global_rank
from clueflow.plans.labels import clean_labels, clean_scores
from clueflow.session import work_path
from clueflow.sources.sinks import append_results_log, write_table
from clueflow.sources.tables import data_version, reusable

MODELS = ("boosted", "svm", "neural")


def scored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, session_id, q, fold, prob, pu, correct): valid scores joined to clean labels.

    ``pu`` is the probability as an exact count of 1e-4 units.
    """
    scores = clean_scores(spark, data_dir)
    return scores.join(clean_labels(spark, data_dir), on=["session_id", "q"]).select(
        "model", "session_id", "q", "fold", "prob",
        F.round(F.col("prob") * M.PROB_SCALE).cast("long").alias("pu"), "correct",
    )


def accuracy_by_question(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy per model and question at prob > 0.5, plus a per-model row (q null) with the
    unweighted mean accuracy and the total cells."""
    cells = scored_cells(spark, data_dir)
    pred = (F.col("pu") > F.lit(threshold * M.PROB_SCALE)).cast("int")
    per_q = cells.groupBy("model", "q").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((pred == F.col("correct")).cast("double")).alias("accuracy")
    )
    overall = per_q.groupBy("model").agg(
        F.lit(None).cast("int").alias("q"), F.sum("rows").alias("rows"), F.avg("accuracy").alias("accuracy")
    )
    return per_q.select("model", "q", F.col("rows").cast("long"), "accuracy").unionByName(
        overall.select("model", "q", F.col("rows").cast("long"), "accuracy")
    )


def macro_f1(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Pooled macro F1 of each model over all its cells at prob > threshold."""
    cells = scored_cells(spark, data_dir)
    return M.macro_f1_at(cells, ["model"], threshold * M.PROB_SCALE).select(
        "model", F.lit(threshold).alias("threshold"), F.col("rows").cast("long"), "macro_f1"
    )


def _curve(cells: DataFrame, group: list[str]) -> DataFrame:
    counts = M.bucket_counts(cells, ["model", *group], M.exceed_index(F.col("pu"), M.PROB_SCALE // 100))
    return M.curve_from_counts(counts, ["model", *group], M.grid_top(F.col("model")))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled macro F1 of each model at every threshold of its grid (0.40-0.80 boosted, to 0.79 others)."""
    return _curve(scored_cells(spark, data_dir), []).select("model", "threshold", "macro_f1")


def best_thresholds(cells: DataFrame) -> DataFrame:
    return M.best_of_curve(_curve(cells, []), ["model"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's grid threshold with the highest pooled macro F1 (lowest on exact ties)."""
    return best_thresholds(scored_cells(spark, data_dir)).select("model", "threshold", "macro_f1")


def macro_f1_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 per model and question at the model's best pooled threshold."""
    cells = scored_cells(spark, data_dir)
    # One row per model.
    best = F.broadcast(best_thresholds(cells).select("model", "k", "threshold"))
    joined = cells.join(best, on="model")
    pred = (F.col("pu") > F.col("k") * (M.PROB_SCALE // 100)).cast("int")
    conf = joined.groupBy("model", "q", "threshold").agg(F.count(F.lit(1)).alias("rows"), *M.confusion_aggs(pred))
    return conf.select(
        "model", "q", "threshold", F.col("rows").cast("long"),
        M.f1_pair(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("macro_f1"),
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, question and class: precision, recall, F1 and support at prob >= best threshold,
    with accuracy, macro and weighted average rows."""
    cells = scored_cells(spark, data_dir)
    best = F.broadcast(best_thresholds(cells).select("model", "k"))
    joined = cells.join(best, on="model")
    report = M.classification_report(joined, ["model", "q", "k"], F.col("k") * (M.PROB_SCALE // 100))
    return report.drop("k")


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best threshold and pooled macro F1 of each model within each validation fold."""
    cells = scored_cells(spark, data_dir)
    best = M.best_of_curve(_curve(cells, ["fold"]), ["model", "fold"])
    return best.select("model", "fold", "rows", "threshold", "macro_f1")


def cumulative_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each fold step s: best threshold and pooled F1 over all of a model's cells, where cells
    of folds after s score 0 (as if not yet predicted)."""
    cells = scored_cells(spark, data_dir)
    counts = M.bucket_counts(cells, ["model", "fold"], M.exceed_index(F.col("pu"), M.PROB_SCALE // 100))
    last = F.max("fold").over(Window.partitionBy("model"))
    stepped = counts.withColumn("_last", last).select(
        "model", "fold", "correct", "c", "n", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("step")
    )
    # A probability of 0 exceeds no grid threshold.
    moved = stepped.select(
        "model", "step", "correct",
        F.when(F.col("fold") <= F.col("step"), F.col("c")).otherwise(F.lit(M.GRID_LO - 1)).alias("c"), "n",
    ).groupBy("model", "step", "correct", "c").agg(F.sum("n").alias("n"))
    curve = M.curve_from_counts(moved, ["model", "step"], M.grid_top(F.col("model")))
    return M.best_of_curve(curve, ["model", "step"]).select(
        "model", F.col("step").cast("int").alias("step"), "threshold", "macro_f1"
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models' probabilities and the answer side by side, for cells all three scored."""
    scores = clean_scores(spark, data_dir)
    wide = scores.groupBy("session_id", "q").agg(
        *[F.max(F.when(F.col("model") == m, F.col("prob"))).alias(m) for m in MODELS]
    )
    return (
        wide.where(F.col("boosted").isNotNull() & F.col("svm").isNotNull() & F.col("neural").isNotNull())
        .join(clean_labels(spark, data_dir), on=["session_id", "q"])
        .select("session_id", "q", *MODELS, "correct")
    )


def blend_predictions(spark: SparkSession, data_dir: str, w_boosted: float = 0.5, w_svm: float = 0.25) -> DataFrame:
    """w_boosted*boosted + w_svm*svm + (1 - w_boosted - w_svm)*neural, computed exactly in integer
    units (weights in hundredths) and stored as the nearest double."""
    wb, ws = round(w_boosted * 100), round(w_svm * 100)
    aligned = align_predictions(spark, data_dir).select(
        "session_id", "q", "correct",
        F.round(F.col("boosted") * M.PROB_SCALE).cast("long").alias("ub"),
        F.round(F.col("svm") * M.PROB_SCALE).cast("long").alias("us"),
        F.round(F.col("neural") * M.PROB_SCALE).cast("long").alias("un"),
    )
    blend = M.blend_units(F.lit(wb), F.lit(ws)).cast("double") / F.lit(100.0 * M.PROB_SCALE)
    return aligned.select("session_id", "q", blend.alias("blend"), "correct")


def blend_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.blend_search(align_predictions(spark, data_dir))


def blend_search(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Best threshold and pooled macro F1 of each of 1,050 weightings; the results are appended to
    a CSV results log (with a header and run id; a rerun of the same run id adds nothing). The
    default run id changes with the files of the input tables: a rerun adds nothing, and new data is logged anew."""
    if run_id is None:
        run_id = "blend-" + data_version(spark, data_dir, ("model_scores", "question_labels"))
    results = reusable(blend_results(spark, data_dir))
    log = work_path(spark, "blend_search", fresh=False) + "/results_log"
    append_results_log(results, log, run_id)
    return results


def best_blend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weighting whose F1 equals the best blended F1."""
    return M.best_rows(blend_results(spark, data_dir), "f1")


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored cell with its probability moved to what cells of the model's other folds with such scores came to.

    Per model and fold, a monotone step function is fitted on all other folds. Below its first step the first one
    counts; without another fold the result is null. Also writes each model's mean squared error before and after.
    """
    cells = reusable(scored_cells(spark, data_dir).select("model", "session_id", "q", "fold", "prob", "correct"))
    own = cells.groupBy("model", "prob", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum("correct").alias("total"))
    every = own.groupBy("model", "prob").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    # A row per model, fold and different score: what the other folds say about the score.
    asked = every.join(own.select("model", "fold").distinct(), "model").join(own, ["model", "prob", "fold"], "left")
    without = lambda name: (F.col(f"all_{name}") - F.coalesce(F.col(name), F.lit(0))).alias(name)
    points = asked.select("model", "fold", "prob", without("n"), without("total")).where("n > 0")
    found = cells.join(monotone_steps(points, ["model", "fold"]), ["model", "fold"], "left")
    place = F.greatest(F.size(F.filter("starts", lambda start: start <= F.col("prob"))), F.lit(1))
    calibrated = F.when(F.col("starts").isNotNull(), F.element_at("values", place)).alias("calibrated")
    base = work_path(spark, "calibrated_scores")
    found = write_table(found.select("model", "session_id", "q", "fold", "prob", calibrated, "correct"), f"{base}/scores")
    error = lambda name: F.avg((F.col(name) - F.col("correct")) ** 2)
    write_table(found.groupBy("model").agg(error("prob").alias("error_before"), error("calibrated").alias("error_after")), f"{base}/errors")
    return found


def blend_unseen_f1(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Macro F1 of the blend and of each model on cells that their weights and threshold weren't chosen on.

    Sessions are dealt into folds by their rank. For each fold, the best choice on all others is applied to it. Counts
    per fold are added and subtracted, so the cells are read once. Rows without a fold pool all folds.
    """
    cells = reusable(align_predictions(spark, data_dir))
    ranked = global_rank(cells.select("session_id").distinct(), ["session_id"])
    cells = cells.join(ranked.select("session_id", (F.col("position") % folds).cast("int").alias("fold")), "session_id")
    counts = M.blend_counts(cells, ["fold"], decimals=True).withColumn("contender", F.lit("blend"))
    weights = {"boosted": (100, 0), "svm": (0, 100), "neural": (0, 0)}
    for model, (wb, ws) in weights.items():
        units = F.round(F.col(model) * M.PROB_SCALE).cast("long")
        alone = M.bucket_counts(cells, ["fold"], M.exceed_index(units, M.PROB_SCALE // 100))
        counts = counts.unionByName(alone.withColumns({"wb": F.lit(wb), "ws": F.lit(ws), "contender": F.lit(model)}))
    fields = "fold int, contender string, w_boosted double, w_svm double, threshold double, rows long, macro_f1 double"
    # A contender has at most folds x 1,050 x 2 x 42 counts, whatever the number of cells.
    return counts.groupBy("contender").applyInPandas(M.unseen_scores, fields)
