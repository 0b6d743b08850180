"""Groups of rows that are linked through any number of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaestra.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """For each ``node`` of the undirected ``links`` (``a``, ``b``) its ``group``: the smallest node it can reach.

    Every node points to a smaller one. In each round, a node and the one it
    points to take the smallest node that a neighbour's pointer leads to in two
    steps, and all pointers are shortened. Chains thus shrink by half or more a
    round. Give a group's links as a star around one node, not as all pairs.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint(eager=True)
    pointers = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")).checkpoint(eager=True)
    before = None
    while True:
        over = pointers.select(F.col("node").alias("group"), F.col("group").alias("next"))
        steps = pointers.join(over, "group").select("node", "group", "next")
        near = both.join(steps.select(F.col("node").alias("b"), "next"), "b").groupBy(F.col("a").alias("node")).agg(F.min("next").alias("next"))
        hooks = near.join(pointers, "node").select(F.col("group").alias("node"), "next").union(near).union(steps.select("node", "next"))
        pointers = hooks.groupBy("node").agg(F.min("next").alias("group")).checkpoint(eager=True)
        # Pointers only ever get smaller, so an equal total means that none changed.
        total = pointers.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return pointers
        before = total
