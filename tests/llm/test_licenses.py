"""Licence phrases against a plain search, and statements up to whole licence texts."""

import random
import re

import pytest

from palaestra.llm.license_texts import PHRASES, STATEMENTS
from palaestra.llm.licenses import find_licenses


def _plain(text):
    """Places and labels of all phrases, by comparing every run of words."""
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    found = []
    for label, phrase in PHRASES:
        key = phrase.encode().split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(key)] == key]
    starts = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(5)
    # Made-up texts of words out of the phrases, so that many places match in part.
    words = ["GNU", "general", "public", "License", "apache", "CC", "by", "mit", "é", "x1"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "\n", "_ "]) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "mit license " * 40_000, "license", "public license", "by cc by cc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:6] for r in find_licenses(rows).collect()}
    assert got == {i: _plain(text) for i, text in enumerate(texts)}


def test_every_statement_is_found_in_its_own_text(spark):
    rows = [(i, f"# {statement.upper()}.") for i, (_, statement, _) in enumerate(STATEMENTS)]
    for row in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert STATEMENTS[row.doc_id][0] in row.labels.split(",")
        assert row.score == 1


def test_whole_licence_texts_can_be_added(spark):
    # A made-up licence of 600 words; files hold it whole, with other words in it, cut short, or without its key phrase.
    words = [f"w{i}" for i in range(600)]
    added = ("own", " ".join(words), "w300 w301 w302")
    changed = ["other" if i % 5 == 0 and not 300 <= i <= 302 else w for i, w in enumerate(words)]
    texts = [words, changed, words[290:310], words[:301] + ["x"] + words[302:], words[250:] * 2]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, round(r.score, 2)) for r in find_licenses(rows, statements=(*STATEMENTS, added)).collect()}
    assert got == {0: ("own", 1.0), 1: ("own", 0.8), 2: ("", 0.03), 3: ("", 0.0), 4: ("", 0.58)}


def test_a_key_phrase_must_be_part_of_its_statement(spark):
    rows = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(rows, statements=(("own", "one two three", "two one"),))
