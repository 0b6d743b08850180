"""Near duplicates, repeated passages and benchmark questions against brute force on made-up rows."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from palaestra.llm import comparison
from palaestra.llm import near_duplicates as near
from palaestra.llm import repeats
from palaestra.llm.contamination import find_contamination


def _shingles(text, size):
    words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def _components(sets, percent):
    label = {i: i for i in sets}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block", [4, 256])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(comparison, "BLOCK_TEXTS", block)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one two", "One  TWO", "three"]
    for _ in range(6):
        base = draw.choices(words, k=60)
        for _ in range(12):
            own = list(base)
            for _ in range(draw.randrange(4)):
                own[draw.randrange(60)] = draw.choice(words)
            texts.append(" ".join(own))
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "0 as label", "1 as kept")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(rows, 4).collect()}
    sets = {i: _shingles(t, 4) for i, t in enumerate(texts)}
    label = _components(sets, 80)
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_no_rows_have_no_groups(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(rows).count() == 0
    assert repeats.remove_repeats(rows).count() == 0


def _removed(texts, length):
    count = {}
    for text in texts.values():
        for i in range(len(text) - length + 1):
            count[text[i : i + length]] = count.get(text[i : i + length], 0) + 1
    out = {}
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[key] = (len(text), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("length, core_runs", [(20, 512), (45, 512), (30, 3)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, length, core_runs):
    monkeypatch.setattr(repeats, "CORE_RUNS", core_runs)
    draw = random.Random(length)
    parts = ["".join(draw.choices("abcé", k=draw.randrange(15, 80))) for _ in range(10)]
    texts = ["".join(draw.choice(parts)[draw.randrange(4) :] + draw.choice("xy ") for _ in range(draw.randrange(7))) for _ in range(120)]
    texts += [None, "", "a" * 300, "ab" * 200, "same " * 3, "same " * 3]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "0 as start", "1 as core")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(rows, length).collect()}
    assert got == _removed({i: (t or "").encode() for i, t in enumerate(texts)}, length)


def test_runs_are_compared_in_parts_that_keep_cores_together():
    draw = random.Random(4)
    cores = [draw.choice([*range(30), 7, 7, 7, 7]) for _ in range(400)]
    runs = pa.table({"core": cores, "number": range(400), "piece": [bytes(draw.randint(1, 50)) for _ in cores]})
    parts = [part.to_pylist() for part in repeats.whole_cores(runs, 1000)]
    assert sorted(r["number"] for part in parts for r in part) == list(range(400))
    held = [{r["core"] for r in part} for part in parts]
    assert sum(map(len, held)) == len(set(cores))
    assert all(len(own) == 1 or sum(len(r["piece"]) for r in part) <= 1000 for own, part in zip(held, parts))
    assert len(parts) > 5


def _repeated_words(texts, length):
    """Word numbers that a repeated passage covers, and the text without them."""
    words = {k: [m.span() for m in re.finditer("[\u3000-\u9fff]|[^ \t-\r\u3000-\u9fff]+", t or "")] for k, t in texts.items()}
    passages = {}
    for k, own in words.items():
        for i in range(len(own) - length + 1):
            passages.setdefault(tuple(texts[k][a:b] for a, b in own[i : i + length]), []).append((k, i))
    covered = {k: set() for k in texts}
    for places in passages.values():
        if len(places) > 1:
            for k, i in places:
                covered[k] |= set(range(i, i + length))
    left = {}
    for k, own in words.items():
        gone = set()
        ends = [a for a, _ in own[1:]] + [len(texts[k] or "")]
        for i in covered[k]:
            gone |= set(range(own[i][0], ends[i]))
        left[k] = "".join(c for i, c in enumerate(texts[k] or "") if i not in gone)
    return covered, left


@pytest.mark.parametrize("length", [5, 12])
def test_repeated_words_equal_brute_force(spark, length):
    draw = random.Random(length)
    parts = [" ".join(draw.choices(["a", "bb", "cé", "dog", "文字", "x文y"], k=draw.randrange(4, 20))) for _ in range(12)]
    texts = [draw.choice(["", " ", "q\n"]) + " \t".join(draw.choices(parts, k=draw.randrange(5))) for _ in range(80)]
    texts += [None, "", "a " * 60, "a", "lone words that stand in no other text at all , not even one of them"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "0 as start", "1 as core")
    covered, left = _repeated_words(dict(enumerate(texts)), length)
    got = {k: set() for k in covered}
    for r in repeats.repeated_passages(rows, length).collect():
        got[r.doc_id] |= set(range(r.start, r.stop))
    assert got == covered
    cut = repeats.remove_repeats(rows, length, with_text=True, in_words=True)
    assert {r.doc_id: r.kept_text for r in cut.collect()} == left


def test_repeated_words_take_one_python_worker_a_task(spark, monkeypatch):
    plans = []
    keep = repeats.Scratch.keep

    def noted(self, table):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return keep(self, table)

    monkeypatch.setattr(repeats.Scratch, "keep", noted)
    rows = spark.createDataFrame([(i, "a b c d e f " * 3 + str(i)) for i in range(4)], "doc_id long, text string")
    assert repeats.repeated_passages(rows, 5).count()
    steps = [step for plan in plans for step in plan.split("Repartition")]
    assert max(step.count("MapInArrow") for step in steps) == 1


def test_questions_are_found_with_other_values(spark):
    # Made-up questions; the third text changes one value in only one of its places.
    question = "Tom has 3 apples and buys 4 kg of flour. Then Tom gives 3 apples to Anna, how many apples are left?"
    texts = [
        (1, f"before {question} behind"),
        (2, "so Jim has 5 apples and buys 9 pounds of flour. Then Jim gives 5 apples to Mary, how many apples are left? yes"),
        (3, "so Jim has 5 apples and buys 9 kg of flour. Then Jim gives 7 apples to Mary, how many apples are left? yes"),
        (4, None),
        (5, ""),
        (6, "nothing of the kind stands in this text, though it has 3 apples and some other words"),
        (1, f"before {question} behind"),
        (None, question),
    ]
    rows = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as window")
    items = spark.createDataFrame([(7, question), (7, question), (8, None), (9, "too short"), (None, question)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_values for r in find_contamination(rows, items).collect()}
    assert got == {(1, 7): 0, (2, 7): 5}
    assert find_contamination(rows.limit(0), items).count() == 0
    assert find_contamination(rows, items.limit(0)).count() == 0


# Made-up questions about made-up people.
@pytest.mark.parametrize(
    "question, text, changed",
    [
        (
            "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have?",
            "Anna has 8 apples. Anna buys 6 more apples. How many apples does Anna have?",
            3,
        ),
        (
            "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have?",
            "Anna has 8 apples. Bob buys 6 more apples. How many apples does Mary have?",
            None,
        ),
        (
            "Calculate the area of a garden that is wide and long.",
            "please calculate the area of a garden that is wide and long.",
            0,
        ),
        (
            "A train leaves Paris at noon and reaches the coast after five hours of travel.",
            "A train leaves New York at noon and reaches the coast after five hours of travel.",
            1,
        ),
        (
            "A slow train leaves the old station at noon and reaches the small town on the coast after five hours of quiet travel.",
            "A slow train leaves the old station at noon and reaches the very small town on the coast after five hours of quiet travel.",
            0,
        ),
    ],
)
def test_questions_are_found_with_names_at_starts_and_words_added(spark, question, text, changed):
    rows = spark.createDataFrame([(1, f"Some words. {text} More words.")], "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert [r.changed_values for r in find_contamination(rows, items).collect()] == ([] if changed is None else [changed])
