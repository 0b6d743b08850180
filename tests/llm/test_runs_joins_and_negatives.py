"""Periodic runs, the shingle join and hard negatives against brute force on made-up rows."""

import math
import random
import re

import numpy as np
import pytest
from test_duplicates_and_repeats import _components, _shingles

from palaestra.llm import comparison
from palaestra.llm import hard_negatives as negatives
from palaestra.llm import shingle_join as join
from palaestra.llm.periodic_runs import find_runs, periodic_runs, run_digests


def _runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place < len(words) - period:
            start = place
            while place < len(words) - period and words[place] == words[place + period]:
                place += 1
            if place > start and place + period - start >= max(least, 2 * period):
                found.setdefault((start, place + period), period)
            place += place == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _repetitive(draw, letters):
    words = []
    for _ in range(draw.randrange(8)):
        words += draw.choices(letters, k=draw.randrange(1, 12)) * draw.randrange(1, 6)
        if draw.random() < 0.3:
            words += words[-draw.randrange(1, len(words) + 1) :]
    return words


def test_runs_of_numbers_equal_brute_force():
    draw = random.Random(3)
    for _ in range(1500):
        words = _repetitive(draw, range(1, draw.randrange(2, 6)))
        start, end, period = find_runs(np.array([*words, 0], np.int32))
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == _runs(words)


def test_runs_of_texts_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [" ".join(_repetitive(draw, ["a", "bé", "C", "c"])) for _ in range(80)]
    texts += [None, "", " \t ", "one\ttwo\n" * 9, "x " * 50_000]
    rows = spark.createDataFrame([*enumerate(texts), (None, "y " * 12), (3, texts[3])], "doc_id long, text string")
    rows = rows.selectExpr("*", "0 as runs", "1 as period")
    got = periodic_runs(rows).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = [w for w in re.split("[ \t-\r]+", (texts[row.doc_id] if row.doc_id is not None else "y " * 12) or "") if w]
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words)
        assert runs == (_runs(words) if len(words) < 10_000 else [(0, 50_000, 1)])
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    longest = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(rows).collect()}
    assert longest[83] == (1, 0, 18, 2, 9000)
    assert longest[80] == (0, None, None, None, None)
    assert periodic_runs(rows.limit(0)).count() == 0


@pytest.mark.parametrize("block, percent", [(256, 85), (3, 60)])
def test_shingle_groups_equal_brute_force(spark, monkeypatch, block, percent):
    monkeypatch.setattr(comparison, "BLOCK_TEXTS", block)
    monkeypatch.setattr(join, "TASK_SHINGLES", 500)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    common = draw.choices(words, k=50)
    texts = [None, "", "  ", "one two", "One  TWO", "three", " ".join(common)]
    for _ in range(6):
        base = draw.choices(words, k=60)
        for _ in range(12):
            own = list(base)
            for _ in range(draw.randrange(5)):
                own[draw.randrange(60)] = draw.choice(words)
            texts.append(" ".join(own))
        texts += [" ".join(base[:30] + common), " ".join(common + base[:8])]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = rows.union(rows.where("doc_id in (3, 9)")).union(spark.createDataFrame([(None, "one two")], rows.schema))
    rows = rows.selectExpr("*", "0 as label", "1 as shingle")
    got = join.shingle_groups(rows, 4, percent).collect()
    assert len(got) == len(texts) + 2
    sets = {i: _shingles(t, 4) for i, t in enumerate(texts)}
    label = _components(sets, percent)
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (len(sets[i]), label[i]) for i in sets}


def test_no_rows_have_no_shingle_groups(spark):
    assert join.shingle_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _mined(rows):
    usable = {}
    for number, label, vector in rows:
        if None not in (number, label, vector) and None not in vector and all(map(math.isfinite, vector)):
            usable[number] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 100:
            continue
        scores = sorted(
            (-sum(a * b for a, b in zip(vector, other)), number, kind)
            for number, (kind, other) in usable.items()
            if number != anchor and len(other) == len(vector)
        )
        for below, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(n, -s) for s, n, kind in scores if kind != label and 30 * -below <= 100 * -s <= 90 * -below]
            out += [(anchor, positive, rank, n, -below, s) for rank, (n, s) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROW_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", max(2, block // 20))
    draw = random.Random(5)
    # Coarse values give many equal scores, also of zero and below.
    rows = [(i * 5, draw.randrange(3), [draw.randrange(-1, 3) / 4 for _ in range(3)]) for i in range(400)]
    rows += [(7, None, [1.0, 1.0, 1.0]), (8, 1, None), (9, 1, [1.0, None, 1.0]), (11, 1, [math.nan, 1.0, 1.0])]
    rows += [(2100, 1, [1.0, 1.0]), (2101, 1, [1.0, 0.5]), (2102, 2, [0.5, 0.25]), (2200, 1, [0.0] * 3), (None, 1, [1.0] * 3)]
    table = spark.createDataFrame([*rows, rows[20]], "vec_id long, label int, embedding array<double>")
    table = table.selectExpr("*", "1 as score", "2 as anchor_id")
    got = sorted(tuple(r) for r in negatives.hard_negatives(table).collect())
    assert got == _mined(rows) and len(got) > 100
    assert negatives.hard_negatives(table.limit(0)).count() == 0
