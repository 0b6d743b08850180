"""All stages of the corpus pipeline on rows that repeat or have no id."""

import random

import corpus_pipeline
from palaestra.llm.scratch import Scratch


def test_repeated_rows_and_rows_without_id_keep_their_text(spark):
    # Made-up texts of made-up words; the last two hold the question.
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(3000)]
    text = [" ".join(draw.choices(words, k=80)) for _ in range(8)]
    question = " ".join(draw.choices(words, k=30))
    texts = [
        (1, text[0]),
        (2, text[1]),
        (2, text[1]),
        (None, text[2]),
        (None, text[2]),
        (None, text[3]),
        (3, text[4]),
        (3, text[5]),
        (None, text[0]),
        (4, f"{text[6]} {question}"),
        (None, f"{text[7]} {question}"),
    ]
    folder = Scratch(spark, "test").folder
    rows = [(i, t, "en", "web", len(t)) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    scratch = Scratch(spark, "test")
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name, stage in stages.items():
        docs = scratch.keep(stage(spark, docs, folder))
        kept[name] = docs
    assert kept["toxicity"].count() == len(texts)
    whole = [(1, text[0]), (2, text[1]), (None, text[2]), (None, text[3]), (3, text[4]), (3, text[5])]
    got = [(r.doc_id, r.text) for r in kept["benchmark questions"].collect()]
    assert sorted(got, key=str) == sorted(whole, key=str)
    assert {r.doc_id for r in kept["segmentations"].collect()} == {1, 2, 3, None}
