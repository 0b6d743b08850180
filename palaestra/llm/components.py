"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch


def smallest_reachable(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """For every node of the undirected ``edges`` (``a``, ``b``) the smallest node it can reach.

    Each round a node takes the smallest label among its neighbours and then the
    label of its label, which shortens long chains; it ends when no label
    changes. Labels lie on shared storage between rounds. Returns ``node`` and
    ``label``.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
    both = scratch.keep(both.distinct())
    labels = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")))
    before = None
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("label"))
        near = scratch.keep(near.select(F.col("a").alias("node"), "label"))
        further = near.select(F.col("node").alias("over"), F.col("label").alias("reached"))
        labels = scratch.keep(
            near.join(further, F.col("label") == F.col("over")).select("node", F.col("reached").alias("label"))
        )
        # Labels only ever get smaller, so an equal total means that none changed.
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
