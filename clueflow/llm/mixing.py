"""Mixing sources to target weights by entropy balancing.

Each source gets a token target. Document rates are tilted exponentially, ``min(2, exp(tilt * size))``, with
one tilt per source: the rates closest to 1 in relative entropy that meet the target. The tilts solve a
convex dual by Newton steps, whose sums Spark takes over all sizes of all sources at once. Rates then
become whole copies by carrying fractions over from one size to the next, so that a source misses its
target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.llm.names import unused
from clueflow.sources.tables import read_table, reusable

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_COPIES = 2
SALTS = 256
ROWS_PER_PART = 500_000
TOLERANCE = 1e-6
NEWTON_STEPS = 60
TILT_END = 50.0


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (null text: 0) and ``place``, a hash that orders documents."""
    return docs.select(
        "doc_id",
        "source",
        F.concat(F.lit("="), "source").alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place().alias("place"),
    ).fillna("", "key")


def place() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def source_targets(strata: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source from its number of ``rows`` of each ``size``.

    Sources in code point order, null last, take the weights in turn and share ``budget`` times all words.
    None gets over ``MOST_COPIES`` times its size; what is above is shared among the others by weight. That
    fill level is found in one pass over the sources, ordered by the level at which each is full.
    """
    order = Window.orderBy(F.col("key") == "", "key")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sources = (
        strata.groupBy("key")
        .agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("most", MOST_COPIES * F.col("source_size").cast("double"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    fuller = Window.orderBy("full_at", "key").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    left = F.lit(budget) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    leveled = sources.withColumn("level", F.when(left / rest <= F.col("full_at"), left / rest))
    lowest = F.max("level").over(everything)
    return leveled.select(
        "key", "source_size", F.least(F.col("most"), F.coalesce(F.col("weight") * lowest, F.col("most"))).alias("target")
    )


def rate(tilt: Column, size: Column) -> Column:
    """Copies that a document should get on average."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * size, F.lit(TILT_END))))


def source_tilts(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """``key`` and ``tilt`` that solve ``sum(rows * size * rate) = target`` in every source.

    Newton steps on the logarithm of the sum, kept inside a bracket that only shrinks. A source whose target
    is all that it can give takes the upper end of the bracket.
    """
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - TOLERANCE)
    state = reusable(
        targets.where("source_size > 0").select(
            "key",
            "target",
            F.when(full, TILT_END).otherwise(0.0).alias("tilt"),
            F.lit(-TILT_END).alias("low"),
            F.lit(TILT_END).alias("high"),
        )
    )
    words, now = F.col("rows") * F.col("size"), rate(F.col("tilt"), F.col("size"))
    low = F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("taken") < F.col("target"), F.col("high")).otherwise(F.col("tilt"))
    step = F.col("tilt") + F.log(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
    for _ in range(NEWTON_STEPS):
        state = reusable(
            strata.join(state, "key")
            .groupBy("key", "target", "tilt", "low", "high")
            .agg(
                F.sum(words * now).alias("taken"),
                F.sum(F.when(now < MOST_COPIES, words * F.col("size") * now)).alias("slope"),
            )
            .withColumn("miss", F.abs(F.col("taken") / F.col("target") - 1))
            .withColumns({"low": low, "high": high, "step": step})
            .select(
                "key",
                "target",
                F.when(F.col("miss") <= TOLERANCE, F.col("tilt"))
                .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
                "low",
                "high",
                "miss",
            )
        )
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("key", "tilt")


def document_copies(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    A document is taken at most ``MOST_COPIES`` times. One without words has nothing to give and is kept
    once. Documents of one size and source are told apart by a hash, in ``SALTS`` parts, so that no task
    ranks all documents of a common size; equal rows are treated alike. Reruns give the same copies.
    """
    salted = sizes.withColumn("salt", F.pmod("place", F.lit(SALTS)))
    # Small tables in many partitions would cost more files than data in every Newton step.
    tasks = 1 + sizes.count() // ROWS_PER_PART
    parts = reusable(salted.groupBy("key", "size", "salt").agg(F.count(F.lit(1)).alias("part_rows")).coalesce(tasks))
    strata = reusable(parts.groupBy("key", "size").agg(F.sum("part_rows").alias("rows")).coalesce(tasks))
    targets = reusable(source_targets(strata).coalesce(tasks))
    larger = Window.partitionBy("key").orderBy(F.desc("size"))
    whole = F.floor("rate").cast("int")
    due = F.sum(F.col("rows") * (F.col("rate") - whole)).over(larger) + 0.5
    rounded = (
        strata.where("size > 0")
        .join(source_tilts(strata, targets), "key")
        .withColumn("rate", rate(F.col("tilt"), F.col("size")))
        .withColumn("due", F.floor(due))
        .select(
            "key",
            "size",
            whole.alias("whole"),
            (F.col("due") - F.coalesce(F.lag("due").over(larger), F.lit(0))).alias("extra"),
        )
    )
    earlier = Window.partitionBy("key", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        parts.withColumn("before", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)))
        .join(rounded, ["key", "size"], "left")
        .select("key", "size", "salt", F.coalesce("whole", F.lit(1)).alias("whole"), (F.col("extra") - F.col("before")).alias("extra"))
    )
    rank = F.rank().over(Window.partitionBy("key", "size", "salt").orderBy("place"))
    return (
        salted.join(cuts, ["key", "size", "salt"])
        .withColumn("copies", (F.col("whole") + F.coalesce(rank <= F.col("extra"), F.lit(False)).cast("int")).cast("long"))
        .join(targets, "key")
        .drop("salt", "whole", "extra")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; all columns stay as they are.

    Rows with a null or wordless text are kept once. Repeated rows count one by one, and null sources are one source.
    """
    copies, at, copy = unused(docs, "copies", "place", "copy")
    taken = document_copies(reusable(document_sizes(docs))).groupBy(F.col("place").alias(at)).agg(F.max("copies").alias(copies))
    placed = docs.withColumn(at, place()).join(taken, at)
    repeated = placed.where(F.col(copies) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    sizes = reusable(document_sizes(read_table(spark, data_dir, "documents")))
    return document_copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
