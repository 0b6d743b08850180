"""From raw documents to sampled token sequences for training, in five stages.

Every stage takes the documents that the one before it kept. Between stages they
are written to shared storage, so a stage can start again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.contamination import find_contamination
from palaestra.llm.near_duplicates import near_duplicates
from palaestra.llm.repeats import PASSAGE_WORDS, remove_repeats
from palaestra.llm.scratch import Scratch
from palaestra.llm.segmentations import sample_segmentations
from palaestra.llm.token_counts import read_model
from palaestra.llm.toxicity import train_toxicity, without_toxic

KEY = "row_key"


def with_keys(docs: DataFrame) -> DataFrame:
    """Reduce repeated rows to one and give each row a key of its own.

    The key is the id. Rows without an id, and different rows with the same id,
    have a hash of all their columns, above any usual id.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    if counts.where("doc_id is null or rows > 1").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    repeated = counts.where("doc_id is not null and rows > 1").select("doc_id")
    single = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns)
    others = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))
    content = F.xxhash64(F.to_json(F.struct(*docs.columns)))
    hashed = F.shiftrightunsigned(content, 2) + F.lit(1 << 62)
    return single.withColumn(KEY, F.col("doc_id")).unionByName(others.distinct().withColumn(KEY, hashed))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier, trained on the ``labels`` table, rejects."""
    return without_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keyed = with_keys(docs)
    kept = near_duplicates(keyed, id_column=KEY).where("kept").select(F.col("doc_id").alias(KEY))
    return keyed.join(kept, KEY, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once out of the texts."""
    keyed = with_keys(docs)
    left = remove_repeats(keyed, PASSAGE_WORDS, with_text=True, id_column=KEY, in_words=True)
    cut = keyed.drop("text").join(left.select(F.col("doc_id").alias(KEY), F.col("kept_text").alias("text")), KEY)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a question of the ``benchmark`` table."""
    keyed = with_keys(docs)
    found = find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=KEY)
    return keyed.join(found.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(docs.columns)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw distinct segmentations of every text into vocabulary pieces."""
    return sample_segmentations(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark questions", drop_contaminated),
    ("segmentations", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
