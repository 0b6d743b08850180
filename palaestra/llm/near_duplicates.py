"""Groups of texts whose word shingles largely agree.

Signatures keep both the smallest and the largest value of every permutation of
a text's shingles. Either agrees between two texts with a chance equal to their
similarity, so a signature needs half as many hash evaluations as one of minima
alone. Texts that agree on a whole band of values become candidates. Candidates
are then compared on their full sets, so the signatures decide only what is
compared, never what is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.comparison import links_apart, similar_pairs
from palaestra.llm.components import smallest_reachable
from palaestra.llm.scratch import Scratch
from palaestra.llm.texts import NOT_SPACE, PrefixHash, Texts, chunks, lower_ascii, mix, word_spans

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 30
BAND_VALUES = 5
_SET_COLUMNS = "text long, shingles array<long>"
_noise = np.random.default_rng(41)
_WORD_FACTORS = _noise.integers(0, 2**63, 64, dtype=np.uint64) * 2 + 1
_PERMUTATIONS = _noise.integers(0, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * 2 + 1


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, end to end, with offsets.

    Words are parted by ASCII white space; case is ignored for A-Z. A text with
    fewer words than a shingle has one shingle of all its words.
    """
    texts = Texts(texts.first, lower_ascii(texts.data), texts.offsets)
    starts, ends, first = word_spans(texts, NOT_SPACE)
    hashes = PrefixHash(texts.data)(starts, ends)
    counts = np.diff(first)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    offsets = np.append(0, np.cumsum(sizes))
    place = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], sizes)
    held = np.repeat(np.minimum(counts, words), sizes)
    shingles = held.astype(np.uint64)
    for word in range(words):
        inside = held > word
        own = hashes[np.where(inside, place + word, 0)] if len(hashes) else hashes
        shingles += np.where(inside, own * _WORD_FACTORS[word], np.uint64(0))
    shingles = mix(shingles)
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[low:high].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[offsets[:-1][sizes > 0]] = True
    return shingles[fresh], np.append(0, np.cumsum(fresh))[offsets]


def band_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each non-empty set one key per band of its signature."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    if not len(starts):
        return np.empty((0, BANDS), np.uint64)
    signature = np.empty((2, len(_PERMUTATIONS), len(starts)), np.uint64)
    for number, factor in enumerate(_PERMUTATIONS):
        values = shingles * factor
        signature[0, number] = np.minimum.reduceat(values, starts)
        signature[1, number] = np.maximum.reduceat(values, starts)
    # A band holds only minima or only maxima, each of another permutation.
    bands = signature.reshape(BANDS, BAND_VALUES, len(starts))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None].repeat(len(starts), 1)
    for value in range(BAND_VALUES):
        keys = mix(keys + bands[:, value] * _WORD_FACTORS[value])
    return keys.T


def _signatures(rows: DataFrame, words: int) -> DataFrame:
    columns = "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                shingles, offsets = shingle_sets(texts, words)
                sizes = np.diff(offsets)
                filled = sizes > 0
                sums = np.zeros((2, len(texts)), np.uint64)
                if filled.any():
                    sums[0, filled] = np.add.reduceat(shingles, offsets[:-1][filled])
                    sums[1, filled] = np.add.reduceat(mix(shingles + np.uint64(1)), offsets[:-1][filled])
                keys = band_keys(shingles, offsets)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(filled * BANDS)), pa.int32()), pa.array(keys.ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(sizes),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        bands,
                    ],
                    ["doc_id", "n_shingles", "set_sum", "set_mix", "bands"],
                )

    return rows.mapInArrow(run, columns)


def _sets(rows: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each text, as 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                shingles, offsets = shingle_sets(texts, words)
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, sets], ["text", "shingles"])

    return rows.mapInArrow(run, _SET_COLUMNS)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts that are linked by similar texts.

    Two texts are linked if their sets of shingles share at least ``percent``
    per cent of what they hold together. Texts with equal sets are compared
    once. A pair at exactly 80 per cent becomes a candidate with a chance of
    0.99999 (all sets that agree fully do); every candidate is compared in full.
    Of candidates that hang together, each is compared with a typical one first,
    and only those still apart with all others, in blocks of a bounded number of
    texts. So no group has to fit one task.

    Returns one row per input row with an id: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is the row itself). Null texts and texts without
    words have no shingles and are linked with nothing. Rows without an id are
    left out; rows that repeat an id are one text with several rows.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.where("doc_id is not null")
    signed = scratch.keep(_signatures(rows, shingle_words))
    same = ["set_sum", "set_mix", "n_shingles"]
    first = scratch.keep(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    members = signed.join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"), "bands"
    )
    members = scratch.keep(members.withColumn("bands", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands"))))

    banded = members.where("bands is not null").select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    buckets = scratch.keep(buckets.where("b < last").select("band", "b"))
    heads = banded.join(buckets, "band").groupBy("doc_id").agg(F.min("b").alias("head"), F.collect_set("b").alias("heads"))
    heads = scratch.keep(heads)

    links = _confirmed(rows, heads, shingle_words, percent, scratch)
    labels = smallest_reachable(links, scratch).withColumnRenamed("node", "first_id")
    return members.join(labels, "first_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("label", "first_id").alias("component_id"),
        (F.coalesce("label", "first_id") == F.col("doc_id")).alias("kept"),
    )


def _confirmed(rows: DataFrame, heads: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links between candidates, compared on their full sets.

    ``heads`` has for each text the smallest texts of its buckets, at most one for
    each band. A text is first compared with the smallest of them. Only in groups
    that this leaves apart are texts compared with all others.
    """
    stars = heads.select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    between = heads.select(F.explode("heads").alias("a"), F.col("head").alias("b"))
    groups = smallest_reachable(stars.union(between).where("a != b").distinct(), scratch)
    groups = groups.select(F.col("node").alias("text"), F.col("label").alias("group"))
    texts = rows.join(groups.select(F.col("text").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = scratch.keep(_sets(texts, words))
    whole = sets.withColumn("fragment", F.lit(0))
    links = scratch.keep(similar_pairs(stars.where("a != b"), whole, percent))
    labels = smallest_reachable(links, scratch).select(F.col("node").alias("text"), "label")
    placed = groups.join(labels, "text", "left").withColumn("label", F.coalesce("label", "text"))
    return links.union(links_apart(placed.join(sets, "text"), percent, scratch))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
