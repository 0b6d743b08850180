"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards, and each task builds a KD-tree over one: at
the median of the widest component, down to leaves of a few vectors with tight
bounding boxes. No vector in a box can have a larger inner product with a query
than the box's best corner, so a query visits leaves in the order of this bound
and stops once the bound falls below its k-th best score. That score comes from
a first search in one shard and is passed on to the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch

TOP = 10
SHARD_ROWS = 8192
QUERY_BLOCK = 2048
LEAF_ROWS = 64
SCALE = 1024
_FOUND = "query_id long, vec_id long, score long"
_LOWEST = -(2**63)


class KDTree:
    """Vectors in the order of the tree's leaves, with each leaf's bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.leaves: list[np.ndarray] = []
        open_ = [np.argsort(ids, kind="stable")]
        while open_:
            rows = open_.pop()
            if len(rows) <= leaf_rows or vectors.shape[1] == 0:
                self.leaves.append(rows)
                continue
            own = vectors[rows]
            widest = int((own.max(0).astype(float) - own.min(0)).argmax())
            order = np.argsort(own[:, widest], kind="stable")
            half = len(rows) // 2
            open_ += [rows[order[:half]], rows[order[half:]]]
        self.low = np.array([vectors[r].min(0) for r in self.leaves])
        self.high = np.array([vectors[r].max(0) for r in self.leaves])
        self.ids = [ids[r] for r in self.leaves]
        self.vectors = [vectors[r] for r in self.leaves]

    def search(self, query_id: int, query: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``top`` vectors that score at least ``least``."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        ids, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        for leaf in np.argsort(-bounds, kind="stable").tolist():
            if bounds[leaf] < least:
                break
            own = self.vectors[leaf] @ query
            good = (own >= least) & (self.ids[leaf] != query_id)
            ids, scores = np.append(ids, self.ids[leaf][good]), np.append(scores, own[good])
            if len(ids) >= top:
                best = np.lexsort((ids, -scores))[:top]
                ids, scores = ids[best], scores[best]
                if len(ids) == top:
                    least = max(least, scores[-1])
        return ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows; as floats where their products stay exact, for speed."""
    flat = column.combine_chunks().flatten().to_numpy()
    out = flat.reshape(len(column), -1) if len(flat) else np.zeros((len(column), 0), np.int64)
    largest = float(np.abs(out.astype(float)).max(initial=0))
    return out.astype(float) if largest**2 * max(out.shape[1], 1) < 2**52 else out


def _search(top: int):
    def run(rows: pa.Table) -> pa.Table:
        is_query = rows["is_query"]
        queries, others = rows.filter(is_query), rows.filter(pc.invert(is_query))
        found = []
        if len(queries) and len(others):
            tree = KDTree(others["vec_id"].to_numpy(), _matrix(others["vector"]))
            wanted = _matrix(queries["vector"])
            kind = np.result_type(wanted, tree.low)
            if kind == float and (wanted.dtype != float or tree.low.dtype != float):
                tree = KDTree(others["vec_id"].to_numpy(), _matrix(others["vector"]).astype(np.int64))
                wanted = wanted.astype(np.int64)
            for own, vector, least in zip(queries["vec_id"].to_pylist(), wanted, queries["least"].to_pylist()):
                ids, scores = tree.search(own, vector, top, least)
                found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        parts = [np.concatenate(p) for p in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))

    return run


def nearest_vectors(
    embeddings: DataFrame,
    is_query: Column | None = None,
    top: int = TOP,
    shard_rows: int = SHARD_ROWS,
    query_block: int = QUERY_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each query the ``top`` other rows with the largest inner products.

    Every component becomes ``floor(1024 * x)``, so that scores are whole
    numbers. ``is_query`` marks the rows that are queries, by default those with
    an id divisible by 100. Rows without an id or vector, or with null, NaN or
    infinite components, take no part. Vectors of different lengths do not meet.
    A query repeated under one id counts once; other repeated rows all count,
    except those with the query's own id.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``. A query without any other row has no result.
    """
    scratch = Scratch(embeddings.sparkSession, "nearest")
    is_query = F.col(id_column) % 100 == 0 if is_query is None else is_query
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    )
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
    rows = scratch.keep(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE))).withColumn("size", F.size("vector")))
    queries = rows.where("is_query").dropDuplicates(["vec_id"])
    shards = -(-rows.count() // shard_rows) or 1
    blocks = -(-queries.count() // query_block) or 1

    def of_rows(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")

    queries = queries.select("vec_id", "vector", "size", of_rows(blocks, 1).alias("block"))
    others = rows.select("vec_id", "vector", "size", of_rows(shards, 2).alias("shard"))

    def pass_over(wanted: DataFrame, candidates: DataFrame) -> DataFrame:
        both = wanted.withColumn("is_query", F.lit(True)).unionByName(
            candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("is_query", F.lit(False)).withColumn("least", F.lit(_LOWEST))
        )
        return both.groupBy("size", "shard", "block").applyInArrow(_search(top), _FOUND)

    first = pass_over(
        queries.withColumn("shard", F.lit(0)).withColumn("least", F.lit(_LOWEST)), others.where("shard = 0")
    )
    first = scratch.keep(first)
    bar = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("score"))
    bar = bar.select(F.col("query_id").alias("vec_id"), F.when(F.col("found") >= top, F.col("score")).alias("score"))
    if shards > 1:
        wanted = queries.join(bar, "vec_id", "left").select(
            "vec_id", "vector", "size", "block", F.coalesce("score", F.lit(_LOWEST)).alias("least")
        )
        wanted = wanted.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        first = first.unionByName(pass_over(wanted, others.where("shard > 0")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth row of the ``embeddings`` table in ``folder``."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
