"""Similar texts among candidates, decided on their full sets of shingles.

Listed pairs are compared by a join. Where many texts of a group may be similar,
pairs are not listed: the texts that are not linked yet meet all others of their
group in blocks of a bounded size, and a task returns only links that span what
it found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch

BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 21


def similar_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that share at least ``percent`` per cent of what they hold together.

    ``segments`` has each text's ``shingles`` in one row or several, told apart
    by ``fragment``. Overlaps are counted in each fragment and added up.
    """
    size = F.sum(F.size("shingles")).cast("long")
    sizes = segments.join(pairs.select(F.explode(F.array("a", "b")).alias("text")).distinct(), "text", "left_semi")
    sizes = sizes.groupBy("text").agg(size.alias("size"))
    left = segments.select(F.col("text").alias("a"), "fragment", F.col("shingles").alias("own"))
    right = segments.select(F.col("text").alias("b"), "fragment", F.col("shingles").alias("other"))
    parts = pairs.select("a", "b").join(left, "a").join(right, ["b", "fragment"])
    common = parts.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("own", "other"))).cast("long").alias("common"))
    for side in ("a", "b"):
        common = common.join(sizes.select(F.col("text").alias(side), F.col("size").alias(f"size_{side}")), side)
    together = F.col("size_a") + F.col("size_b") - F.col("common")
    return common.where(100 * F.col("common") >= percent * together).select("a", "b")


def linked_sets(sets: list[np.ndarray], part: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first one it is linked with, directly or through others.

    Sets of one ``part`` are not compared with each other where there are two parts.
    """
    sizes = np.array([len(s) for s in sets])
    values, which, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = held[which] > 1
    column = (np.cumsum(held > 1) - 1)[which[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    together = sizes[:, None] + sizes - common
    linked = 100 * common >= percent * together
    if part.min() != part.max():
        linked &= part[:, None] != part
    np.fill_diagonal(linked, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels, len(sets)).min(1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _links(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("text")
        ids = rows["text"].to_numpy()
        shingles = rows["shingles"].combine_chunks()
        sets = np.split(shingles.flatten().to_numpy(), np.cumsum(np.diff(shingles.offsets.to_numpy()))[:-1])
        labels = linked_sets(sets, rows["part"].to_numpy(), percent) if len(sets) > 1 else np.zeros(1, np.int64)
        own = np.flatnonzero(labels != np.arange(len(ids)))
        return pa.table({"a": ids[own], "b": ids[labels[own]]})

    return run


def links_apart(texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links between texts of one ``group`` that are not linked yet.

    ``texts`` has ``text``, ``group``, ``label`` (equal for texts already linked)
    and ``shingles``. In each group the texts outside its most frequent label are
    compared with all others. Returns links (``a``, ``b``) that join the same
    texts as all links do.
    """
    held = texts.groupBy("group", "label").agg(F.count("*").alias("texts"), F.sum(F.size("shingles")).alias("total"))
    most = held.groupBy("group").agg(
        F.max_by("label", F.struct("texts", "label")).alias("main"),
        F.max(F.struct("texts", "label", "total")).alias("in_main"),
        F.sum("texts").alias("texts"),
        F.sum("total").alias("total"),
        F.count("*").alias("labels"),
    )
    blocks = lambda texts, total: F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(total / BLOCK_SHINGLES)).cast("int")
    most = most.where("labels > 1").select(
        "group",
        "main",
        blocks(F.col("in_main.texts"), F.col("in_main.total")).alias("main_blocks"),
        blocks(F.col("texts") - F.col("in_main.texts"), F.col("total") - F.col("in_main.total")).alias("rest_blocks"),
    )
    dealt = texts.join(scratch.keep(most), "group").withColumn("rest", F.col("label") != F.col("main"))
    own = F.when(F.col("rest"), F.col("rest_blocks")).otherwise(F.col("main_blocks"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("text"), own).cast("int"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    among = dealt.where("rest").withColumn("other", every("rest_blocks"))
    among = among.select("text", "shingles", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.col("own").alias("part"))
    against = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("rest"), F.col("main_blocks")).otherwise(F.col("rest_blocks")) - 1)))
    against = against.select(
        "text",
        "shingles",
        "group",
        # Blocks of the most frequent label count from -1 downwards.
        F.when(F.col("rest"), -1 - F.col("other")).otherwise(-1 - F.col("own")).alias("low"),
        F.when(F.col("rest"), F.col("own")).otherwise(F.col("other")).alias("high"),
        F.when(F.col("rest"), 1).otherwise(0).alias("part"),
    )
    met = among.unionByName(against)
    return scratch.keep(met.groupBy("group", "low", "high").applyInArrow(_links(percent), "a long, b long"))
