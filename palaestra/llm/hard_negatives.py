"""Vectors of another label that score high, but not too high, against an anchor.

Scores are sorted by a shuffle: each travels with a key of its anchor, its
descending score and its id, is dealt out by the anchor and sorted within the
partition. A task then reads an anchor's scores once, from the best down. Every
row of the anchor's label opens a window of scores for negatives; a row of
another label goes to all windows that hold its score. Only the windows still
open are in memory, never an anchor's scores.

A score reaches that shuffle only if it can matter: the best positives of each
block of rows, and the best negatives of each block for each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch
from palaestra.session import shuffle_partitions

POSITIVES = 5
NEGATIVES = 10
#: A negative's score is from 30 to 90 per cent of the positive's.
LOW_PERCENT, HIGH_PERCENT = 30, 90
SCALE = 256
ROW_BLOCK = 8192
ANCHOR_BLOCK = 1024
_SLICE = 128
_SCORES = "anchor_id long, score long, vec_id long, positive boolean"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(flat) else np.zeros((len(column), 0), np.int64)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors; through floats, which is faster, where those are exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(left.shape[1], 1)
    if largest < 2**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _first(wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best scores among the wanted ones; ties go to the smaller id."""
    at = np.flatnonzero(wanted)
    if len(at) > 4 * count:
        bar = -np.partition(-scores[at], count - 1)[count - 1]
        at = at[scores[at] >= bar]
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _block_scores(positives: int, negatives: int, low: int, high: int, windows: bool):
    """The scores of one block of rows with one block of anchors that can matter."""

    def run(rows: pa.Table) -> pa.Table:
        is_anchor = rows["is_anchor"].to_numpy()
        anchors, others = rows.filter(pa.array(is_anchor)), rows.filter(pa.array(~is_anchor))
        found = []
        if len(anchors) and len(others):
            ids, labels, vectors = others["vec_id"].to_numpy(), others["label"].to_numpy(), _vectors(others["vector"])
            for start in range(0, len(anchors), _SLICE):
                part = anchors.slice(start, _SLICE)
                products = inner_products(_vectors(part["vector"]), vectors)
                own, label = part["vec_id"].to_pylist(), part["label"].to_pylist()
                opened = part["bars"].to_pylist()
                for anchor, kind, bars, scores in zip(own, label, opened, products):
                    same = labels == kind
                    if windows:
                        fits = [
                            _first(~same & (100 * scores >= low * bar) & (100 * scores <= high * bar), scores, ids, negatives)
                            for bar in sorted(set(bars))
                        ]
                        at = np.unique(np.concatenate(fits)) if fits else np.empty(0, np.int64)
                    else:
                        at = _first(same & (ids != anchor), scores, ids, positives)
                    found.append((np.full(len(at), anchor), scores[at], ids[at], np.full(len(at), not windows)))
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.empty(0, np.int64)] * 3 + [np.empty(0, bool)]
        return pa.table(dict(zip(("anchor_id", "score", "vec_id", "positive"), parts)))

    return run


def _mine(positives: int, negatives: int, low: int, high: int):
    """Read scores sorted by anchor and descending score, positives first among equals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened, taken = None, [], 0
        for batch in batches:
            out = []
            for key, score, number, positive in zip(*(column.to_pylist() for column in batch.columns)):
                if key != anchor:
                    anchor, opened, taken = key, [], 0
                if positive:
                    # A positive below zero has no window, as 30 per cent of it are more than 90.
                    if taken < positives and low * score <= high * score:
                        opened.append([number, score, 0])
                    taken += 1
                    continue
                for window in opened:
                    if low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], number, window[1], score))
                opened = [w for w in opened if w[2] < negatives and 100 * score >= low * w[1]]
            columns = list(zip(*out)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | None = None,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window of scores.

    Every component becomes ``floor(256 * x)``, so that inner products are whole
    numbers. ``is_anchor`` marks the anchors, by default rows with an id
    divisible by 100. An anchor's positives are the ``positives`` other rows of
    its label that score highest. The negatives of a positive are the first
    ``negatives`` rows of other labels whose score is from ``low_percent`` to
    ``high_percent`` of the positive's. Ties go to the smaller id.

    Rows without an id, label or vector, or with null, NaN or infinite
    components, take no part. Rows that repeat an id count once. Vectors of
    different lengths do not meet. An anchor without positives, and a positive
    without negatives, have no row.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "negatives")
    is_anchor = F.col(id_column) % 100 == 0 if is_anchor is None else is_anchor
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    rows = rows.dropDuplicates(["vec_id"]).withColumn("size", F.size("vector"))
    rows = scratch.keep(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE))))
    anchors = rows.where("is_anchor")
    row_blocks = -(-rows.count() // ROW_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1

    def scored(anchors: DataFrame, windows: bool) -> DataFrame:
        """The scores that matter between all anchors and all rows, in blocks of both."""
        block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        left = anchors.withColumn("is_anchor", F.lit(True)).withColumn("anchor_block", block(anchor_blocks))
        right = rows.withColumn("is_anchor", F.lit(False)).withColumn("row_block", block(row_blocks))
        right = right.withColumn("bars", F.array().cast("array<long>")).withColumn("anchor_block", every(anchor_blocks))
        both = left.withColumn("row_block", every(row_blocks)).unionByName(right)
        work = _block_scores(positives, negatives, low_percent, high_percent, windows)
        return both.groupBy("size", "row_block", "anchor_block").applyInArrow(work, _SCORES)

    best = scratch.keep(scored(anchors.withColumn("bars", F.array().cast("array<long>")), windows=False))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    bars = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("bars"))
    scores = best.unionByName(scored(anchors.join(bars, "vec_id"), windows=True))

    key = [F.col("anchor_id"), F.col("score").desc(), F.col("positive").desc(), F.col("vec_id")]
    dealt = scores.repartition(shuffle_partitions(spark), "anchor_id").sortWithinPartitions(*key)
    return dealt.mapInArrow(_mine(positives, negatives, low_percent, high_percent), _FOUND)
