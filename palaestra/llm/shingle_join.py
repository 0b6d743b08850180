"""Exact groups of texts whose word shingles largely agree, by a join cut along the shingles.

All shingles stand in one global order, which is cut into fragments. What two
texts have in common is counted in each fragment for itself, and the counts of a
pair are added up. Three steps keep the number of pairs small without losing one:

* Texts with equal sets are one class, and one of them stands for it. It can only
  be linked if nearly all its shingles occur in other sets. The first fragment is
  counted for all texts, the others for those that it leaves.
* Two linked texts share one of the rarest shingles of both.
* Of the texts that share such a shingle, all are compared with one that seems
  typical. Most copies are linked by that. Only where texts that share a shingle
  are still apart are they compared with all others, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaestra.llm.comparison import links_apart, similar_pairs
from palaestra.llm.components import smallest_reachable
from palaestra.llm.near_duplicates import shingle_sets
from palaestra.llm.scratch import Scratch
from palaestra.llm.texts import chunks, mix, per_batch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
FRAGMENT_BITS = 2
#: So many shingles are counted by one task at a time.
TASK_SHINGLES = 1 << 21
#: Enough parts that most shingles of a text lie apart at every size, so counts grow with the shingles only.
LEAST_PARTS = 256
#: Bits of the filter that texts pass before they are shuffled: 8 MB at most, whatever the number of texts.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15
_SEVERAL = np.int64(-(2**63))


def _sets(rows: DataFrame, words: int, first_only: bool) -> DataFrame:
    """The shingles of each text as sorted 64-bit hashes, all or those of the first fragment."""
    columns = "doc_id long, n_shingles long, set_sum long, set_mix long, shingles array<long>"

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch.column(1)):
            shingles, offsets = shingle_sets(texts, words)
            sizes = np.diff(offsets)
            filled = sizes > 0
            sums = np.zeros((2, len(texts)), np.uint64)
            if filled.any():
                sums[0, filled] = np.add.reduceat(shingles, offsets[:-1][filled])
                sums[1, filled] = np.add.reduceat(mix(shingles + np.uint64(1)), offsets[:-1][filled])
            if first_only:
                inside = shingles < np.uint64(1 << (64 - FRAGMENT_BITS))
                shingles, offsets = shingles[inside], np.append(0, np.cumsum(inside))[offsets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(sizes),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "shingles"],
            )

    return rows.mapInArrow(per_batch(work), columns)


def _owners(shingles: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle once, with the text that holds it, or a mark if several do."""
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if len(shingles) else np.empty(0, np.int64)
    if not len(starts):
        return shingles, owners
    low, high = np.minimum.reduceat(owners, starts), np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(low == high, low, _SEVERAL)


def _unshared(sets: DataFrame, total: int) -> DataFrame:
    """For each set (``set_mix``) the number of its ``shingles`` that no other set holds.

    Each batch of texts sends a shingle on once, however many of them hold it.
    """
    parts = max(LEAST_PARTS, -(-total // TASK_SHINGLES))

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column(1)
        owners = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        shingles, owners = _owners(lists.flatten().to_numpy(), owners)
        part = mix(shingles.view(np.uint64)) % np.uint64(parts)
        # A text's shingles side by side compress well.
        order = np.lexsort((owners, part))
        shingles, owners = shingles[order], owners[order]
        bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        filled = [(n, a, b) for n, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if a < b]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([n for n, _, _ in filled], pa.int32()),
                pa.array([shingles[a:b].tobytes() for _, a, b in filled], pa.binary()),
                pa.array([owners[a:b].tobytes() for _, a, b in filled], pa.binary()),
            ],
            ["part", "shingles", "owners"],
        )

    def count(rows: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("shingles", "owners")]
        _, owners = _owners(*joined)
        ids, counts = np.unique(owners[owners != _SEVERAL], return_counts=True)
        return pa.table({"set_mix": ids, "unshared": counts})

    dealt = sets.select("set_mix", "shingles").mapInArrow(per_batch(deal), "part int, shingles binary, owners binary")
    counted = dealt.groupBy("part").applyInArrow(count, "set_mix long, unshared long")
    return counted.groupBy("set_mix").agg(F.sum("unshared").alias("unshared"))


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among ``ids``.

    A Bloom filter of the ids drops most other rows where they are read, so
    that their texts are not shuffled. The join after it is exact.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmap, place = F.floor(bit / _BITMAP_BITS), bit % _BITMAP_BITS
    bitmaps = ids.select(bitmap.alias("bitmap"), place.alias("place")).groupBy("bitmap")
    bitmaps = bitmaps.agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("bitmap", bitmap).withColumn("place", place).join(F.broadcast(bitmaps), "bitmap")
    passed = placed.where(byte.bitwiseAND(F.pow(F.lit(2), F.col("place") % 8).cast("int")) > 0)
    return passed.select(rows.columns).join(ids, "doc_id", "left_semi")


def _links(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links between different sets that lead to the same groups as all links do."""
    sets = sets.withColumnRenamed("doc_id", "text")
    inside = lambda i: F.filter("shingles", lambda s: F.shiftrightunsigned(s, 64 - FRAGMENT_BITS) == i)
    cut = [F.struct(F.lit(i).alias("fragment"), inside(i).alias("shingles")) for i in range(1 << FRAGMENT_BITS)]
    segments = scratch.keep(sets.select("text", F.inline(F.array(*cut))).where("size(shingles) > 0"))

    # Shingles of one text alone come first in the order, so a text's rarest shared ones fill the rest of its prefix.
    held = sets.select("text", F.col("n_shingles").cast("int").alias("size"), F.explode("shingles").alias("shingle"))
    often = held.groupBy("shingle").agg(F.count("*").cast("int").alias("texts")).where("texts > 1")
    own = Window.partitionBy("text")
    ranked = held.join(often, "shingle").withColumn("place", F.row_number().over(own.orderBy("texts", "shingle")))
    ranked = ranked.withColumn("alone", F.col("size") - F.count("*").over(own))
    prefix = ranked.where(F.col("place") + F.col("alone") <= F.floor(F.col("size") * (100 - percent) / 100) + 1)
    # The fewer shingles a text has for itself, the likelier it is what others are copies of.
    prefix = prefix.withColumn("rank", F.struct((F.col("alone") / F.col("size")).alias("own"), "text"))
    met = scratch.keep(prefix.select("shingle", "text", "size", "rank"))

    heads = met.groupBy("shingle").agg(F.min_by(F.struct("text", "size"), "rank").alias("head"), F.count("*").alias("texts"))
    heads = scratch.keep(heads.where("texts > 1").select("shingle", F.col("head.text").alias("b"), F.col("head.size").alias("size_b")))
    pairs = met.join(heads, "shingle").where(F.col("text") != F.col("b"))
    edges = scratch.keep(pairs.select(F.col("text").alias("a"), "b", "size", "size_b").distinct())
    close = 100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b")
    links = scratch.keep(similar_pairs(edges.where(close), segments, percent))

    labels = smallest_reachable(links, scratch).withColumnRenamed("node", "text")
    labelled = met.select("shingle", "text").join(labels, "text", "left").withColumn("label", F.coalesce("label", "text"))
    apart = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    left = labelled.join(apart.select("shingle"), "shingle", "left_semi").join(heads, "shingle")
    groups = smallest_reachable(left.select(F.col("text").alias("a"), "b").distinct(), scratch)
    texts = groups.select(F.col("node").alias("text"), F.col("label").alias("group")).join(labels, "text", "left")
    texts = texts.withColumn("label", F.coalesce("label", "text")).join(sets.select("text", "shingles"), "text")
    return links.union(links_apart(texts, percent, scratch))


def shingle_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts that are linked by similar texts, missing no link.

    Two texts are linked if their sets of shingles share at least ``percent``
    per cent of what they hold together. Texts with equal sets are compared once.

    Returns one row per input row with an id: ``doc_id``, ``n_shingles`` and
    ``component_id`` (the smallest id that links lead to, its own included). A
    text with fewer words than a shingle has one shingle of all its words. Null
    texts and texts without words have none and are linked with nothing. Rows
    without an id are left out. Rows that repeat an id and its text are one text;
    an id with several different texts is only grouped with equal texts.
    """
    scratch = Scratch(documents.sparkSession, "shingle-join")
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.where("doc_id is not null")
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100)

    same = ["set_sum", "set_mix", "n_shingles"]

    def linkable(sets: DataFrame, classes: DataFrame) -> DataFrame:
        """The first ids of those classes whose shingles are shared enough with other sets."""
        total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
        left = classes.join(_unshared(sets, total), "set_mix", "left").where(F.coalesce("unshared", F.lit(0)) <= spare)
        return scratch.keep(left.select(F.col("first_id").alias("doc_id")).distinct())

    first = scratch.keep(_sets(rows, shingle_words, first_only=True))
    filled = first.where("n_shingles > 0")
    # Ids with several different texts stand for no class.
    single = filled.groupBy("doc_id").agg(*(F.min(c).alias(c) for c in same), F.max("set_mix").alias("high"))
    classes = scratch.keep(single.where("set_mix = high").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    sets = scratch.keep(_sets(_only(rows, linkable(filled, classes)), shingle_words, first_only=False))
    if not sets.groupBy("doc_id").count().where("count > 1").isEmpty():
        sets = scratch.keep(sets.where("n_shingles > 0").dropDuplicates(["doc_id"]))
    distinct = sets.join(linkable(sets, sets.select(*same, F.col("doc_id").alias("first_id"))), "doc_id", "left_semi")
    distinct = scratch.keep(distinct.select("doc_id", "n_shingles", "shingles"))
    groups = smallest_reachable(_links(distinct, percent, scratch), scratch).withColumnRenamed("node", "first_id")

    known = classes.join(groups, "first_id", "left").select(*same, F.coalesce("label", "first_id").alias("component_id"))
    # Texts without words, and ids with several texts that nothing equals, are in no class.
    return first.drop("shingles").join(known, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table in ``folder`` at 85 per cent, on shingles of four words."""
    return shingle_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, percent=85)
