"""Exact Jaccard self-join of whole texts on five-word shingles.

Two similar sets share tokens near the front under *every* total order of the tokens. Each filter below
applies that to another order, and only what passes all of them is compared:

1. By one hash order, a text needs enough front tokens that some other text also has in front.
2. By frequency among all tokens of the texts that are left, rarest first, similar texts share a front token.
   Texts chained by such tokens form a group; similar texts are always in one group. As whole texts count, most
   texts that only have a part in common are not chained, so groups don't grow together as the corpus grows.

Groups are then compared exactly in blocks of bounded size. Equal sets are joined once, as one set.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clueflow.llm.columns import released, slices, stored, with_columns
from clueflow.llm.components import connected_components
from clueflow.llm.words import mix, shingle_set, text_chunks, words_of
from clueflow.sources.tables import read_table, reusable

# Similarity is at least PART / WHOLE, in whole numbers so that comparisons are exact.
PART, WHOLE = 4, 5
BLOCK_ROWS = 512
BROADCAST_ROWS = 4_000_000


def least_overlap(size: int) -> int:
    """Shingles that a set of ``size`` has in common with any similar set, at least."""
    return -(-PART * size // WHOLE)


def front(size: int, share: float) -> tuple[int, int]:
    """How many first tokens to look at, and how many of them a similar set has among its own first.

    With L more tokens than the classic prefix, two similar sets share L of them; the partner may be
    smaller and have a smaller L, hence the second value.
    """
    extra = lambda n: max(1, int(share * n))
    return min(size, size - least_overlap(size) + extra(size)), extra(least_overlap(size))


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text, words being split at white space and A-Z lower-cased."""
    for _, data, offsets in text_chunks(texts):
        words = words_of(data, offsets, lower=True)
        for k in range(len(offsets) - 1):
            yield shingle_set(words.hash[words.bounds[k] : words.bounds[k + 1]])


def _id(found: np.ndarray) -> int:
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def set_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with the size of each text's shingle set and an id that equal sets share (null if empty)."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = list(text_sets(texts))
        return [
            pa.array([len(s) for s in found], pa.int64()),
            pa.array([_id(s) if len(s) else None for s in found], pa.int64()),
        ]

    return with_columns(docs, "text", "n_shingles long, set_id long", compute)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of each text that has any."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = list(text_sets(texts))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
        return [
            pa.array([_id(s) if len(s) else None for s in found], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
        ]

    found = with_columns(docs.select("text"), "text", "set_id long, shingles array<long>", compute)
    return found.select("set_id", "shingles").where("set_id is not null")


def _front_tokens(texts: DataFrame, share: float) -> DataFrame:
    """Front tokens by the first hash order, each at most once a batch.

    A token that two sets of a batch have needs no partner elsewhere: it counts for them at once
    (``shared``) and is sent on once without a set. So a token of very many texts stays a few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = {_id(s): s for s in text_sets(part.column("text")) if len(s)}
                if not sets:
                    continue
                sizes = [front(len(s), share) for s in sets.values()]
                keys = np.array(list(sets), dtype=np.int64)
                owner = np.repeat(np.arange(len(keys)), [p for p, _ in sizes])
                tokens = np.concatenate([s[:p] for s, (p, _) in zip(sets.values(), sizes)])
                distinct, example, inverse, times = np.unique(
                    tokens, return_index=True, return_inverse=True, return_counts=True
                )
                here = np.bincount(owner[times[inverse] > 1], minlength=len(keys))
                alone = times == 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([distinct.view(np.int64), mix(keys.view(np.uint64)).view(np.int64)])),
                        pa.array(
                            np.concatenate([keys[owner[example]], keys]),
                            mask=np.concatenate([~alone, np.zeros(len(keys), dtype=bool)]),
                        ),
                        pa.array(np.concatenate([np.zeros(len(distinct), np.int32), here.astype(np.int32)])),
                        pa.array(
                            np.concatenate([np.zeros(len(distinct), np.int32), [r for _, r in sizes]]).astype(np.int32)
                        ),
                    ],
                    ["token", "set_id", "shared", "needed"],
                )

    return texts.select("text").mapInArrow(released(run), "token long, set_id long, shared int, needed int")


def _with_partners(texts: DataFrame, share: float = 0.1) -> DataFrame:
    """``set_id`` of the sets that have enough front tokens in common with other sets."""
    token = Window.partitionBy("token")
    met = (F.min("set_id").over(token) < F.max("set_id").over(token)) | (
        F.count(F.lit(1)).over(token) > F.count("set_id").over(token)
    )
    return (
        _front_tokens(texts, share)
        .withColumn("met", F.when(F.col("needed") > 0, F.col("shared")).otherwise(F.coalesce(met, F.lit(False)).cast("int")))
        .where("set_id is not null and (met > 0 or needed > 0)")
        .groupBy("set_id")
        .agg(F.sum("met").alias("met"), F.max("needed").alias("needed"))
        .where("met >= needed")
        .select("set_id")
    )


def _groups(sets: DataFrame) -> DataFrame:
    """``node`` (a set) and ``component``: similar sets are in one component.

    A similar set has all but a few of the tokens that a set shares with any others, so the two have one among the
    rarest in common. Only sets that both have a token among their rarest are chained by it.
    """
    needed = F.ceil(F.size("shingles") * PART / WHOLE).cast("int").alias("needed")
    tokens = sets.select("set_id", needed, F.explode("shingles").alias("token"))
    token, mine = Window.partitionBy("token"), Window.partitionBy("set_id")
    rarest = (
        tokens.withColumn("times", F.count(F.lit(1)).over(token).cast("int"))
        .where("times > 1")
        .withColumn("met", F.count(F.lit(1)).over(mine))
        .withColumn("place", F.row_number().over(mine.orderBy("times", "token")))
        .where("place <= met - needed + 1")
    )
    chained = rarest.select(F.col("set_id").alias("a"), F.min("set_id").over(token).alias("b"))
    return connected_components(chained.where("a <> b").distinct())


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    tokens, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    is_left = owner < len(left)
    useful = np.bincount(place[is_left], minlength=len(tokens)).astype(bool)
    useful &= np.bincount(place[~is_left], minlength=len(tokens)).astype(bool)
    slot = np.where(useful, np.cumsum(useful) - 1, -1)[place]
    width = 4096
    found = np.zeros((len(left), len(right)), dtype=np.float32)
    order = np.argsort(slot, kind="stable")
    order = order[np.searchsorted(slot[order], 0) :]
    for first in range(0, int(useful.sum()), width):
        lo, hi = np.searchsorted(slot[order], [first, first + width])
        now = order[lo:hi]
        grid = np.zeros((len(left) + len(right), width), dtype=np.float32)
        grid[owner[now], slot[now] - first] = 1.0
        found += grid[: len(left)] @ grid[len(left) :].T
    return found.astype(np.int64)


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Enough of the pairs to connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            kept.append((a, b))
    return np.array(kept, dtype=np.int64).reshape(-1, 2)


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the two sides of a block pair; a block paired with itself has one side."""
    left = block[block["side"] == 0]
    right = block[block["side"] == 1] if (block["side"] == 1).any() else left
    sets = [[np.asarray(s).view(np.uint64) for s in x["shingles"]] for x in (left, right)]
    if not len(left):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    common = overlaps(*sets)
    sizes = [np.array([len(s) for s in x]) for x in sets]
    union = sizes[0][:, None] + sizes[1][None, :] - common
    rows, columns = np.nonzero(WHOLE * common >= PART * union)
    pairs = np.stack([left["set_id"].to_numpy()[rows], right["set_id"].to_numpy()[columns]], axis=1)
    return pd.DataFrame(_forest(pairs[pairs[:, 0] != pairs[:, 1]]), columns=["a", "b"])


def similar_sets(sets: DataFrame, groups: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges ``a``-``b`` that connect all similar sets of each group.

    A group is cut into blocks by a hash and every two blocks meet in a task of their own, so a task never
    holds more than about two blocks, however large the group is.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block_rows).cast("int")
    block = F.pmod(F.xxhash64("set_id", F.lit(7)), F.col("blocks")).cast("int")
    placed = (
        sets.join(groups.join(sizes, "component").withColumnRenamed("node", "set_id"), "set_id")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "set_id",
            "shingles",
        )
    )
    return placed.groupBy("component", "low", "high").applyInPandas(_compare, "a long, b long")


def link_rows(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``link_documents`` with two more columns: ``set_id``, and ``leads``, true for one set of each component.

    That set is one of a row whose ``key`` is the component's smallest. Components of rows that repeat a ``key``
    may have the same ``component_id``, but each has a leading set of its own.
    """
    texts = docs.select(F.col(key).alias("key"), "text")
    keyed = stored(set_ids(texts).select("key", "n_shingles", "set_id"), "jaccard")
    usable = texts.where("key is not null")
    first = keyed.where("key is not null and set_id is not null").groupBy("set_id").agg(F.min("key").alias("first"))
    chosen = reusable(first.join(_with_partners(usable), "set_id", "left_semi").select(F.col("first").alias("key")))
    few = chosen.count() <= BROADCAST_ROWS
    candidates = usable.join(F.broadcast(chosen) if few else chosen, "key", "left_semi")
    sets = stored(shingle_sets(candidates).dropDuplicates(["set_id"]), "jaccard")
    links = connected_components(similar_sets(sets, _groups(sets)))
    members = links.withColumnRenamed("node", "set_id").join(first, "set_id")
    lowest = members.groupBy("component").agg(F.min(F.struct("first", "set_id")).alias("lowest"))
    found = first.join(members.join(lowest, "component").select("set_id", "lowest"), "set_id", "left")
    found = found.select(
        "set_id",
        F.coalesce("lowest.first", "first").alias("component_id"),
        F.coalesce(F.col("lowest.set_id") == F.col("set_id"), F.lit(True)).alias("leads"),
    )
    return keyed.join(found, "set_id", "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"),
        "set_id",
        "leads",
    )


def link_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Columns ``key``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``key`` that can be reached over links between similar texts (80 % of
    the union of both shingle sets or more), the row's own included. A text of fewer than five words is one
    shingle. A null, empty or wordless text has no shingles and no links; a row without ``key`` has no links
    and no component. Rows that repeat a ``key`` each go by their own text.
    """
    return link_rows(docs, key).select(key, "n_shingles", "component_id")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return link_documents(read_table(spark, data_dir, "documents"))
