"""Word finding, token counts and sampled segmentations against plain versions."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from palaestra.llm.segmentations import Lattice, PieceTrie, sample_segmentations, sample_ways, unpack_ids
from palaestra.llm.texts import ALPHANUMERIC, NOT_SPACE, Texts, chunks, word_hash, word_spans
from palaestra.llm.token_counts import count_tokens, read_model
from palaestra.llm.vocabulary import vocabulary

# Made-up texts with spaces in odd places, characters without a piece, and special names.
TEXTS = ["", " ", "a", "a  b ", "the thing the thing", "aaa aaaa", "<s> </s>", "x" + " " * 37 + "y", "\n\n \t", "０🎉 日本語", "▁a▁▁b", "é" * 300]


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.mark.parametrize("kind, pattern", [(NOT_SPACE, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")])
def test_word_spans_equal_a_regular_expression(kind, pattern):
    texts = Texts.of([*TEXTS, None, "last word"])
    starts, ends, first = word_spans(texts, kind)
    words = [texts.data[a:b].tobytes() for a, b in zip(starts, ends)]
    for n, text in enumerate([*TEXTS, "", "last word"]):
        assert words[first[n] : first[n + 1]] == re.findall(pattern, text.encode())


def test_chunks_cover_sliced_columns_and_long_texts():
    column = pa.array(["skipped", "ab", None, "c" * 50, ""]).slice(1)
    parts = list(chunks(column, 10))
    assert b"".join(p.data.tobytes() for p in parts) == b"ab" + b"c" * 50
    assert sum(len(p) for p in parts) == 4
    assert word_hash("ab") != word_hash("ba")


def test_counts_equal_the_library(spark, model):
    texts = [*TEXTS, "word " * 5000]
    rows = spark.createDataFrame([*enumerate(texts), (None, None), (1, " ")], "doc_id long, text string")
    rows = rows.selectExpr("*", "'x' as n_tokens")
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(rows, model).collect())
    library = vocabulary(model).processor
    own = [(i, len(t.encode()), len(library.encode(t))) for i, t in enumerate(texts)]
    want = Counter((*r, r[2] > 4096) for r in [*own, (None, 0, 0), own[1]])
    assert got == want
    assert count_tokens(rows.limit(0), model).count() == 0


def test_segmentations_follow_their_probabilities_without_repeats(model):
    words = vocabulary(model)
    lattice = Lattice(PieceTrie(words, 1.0), words.units("then"))
    runs = 4000
    seen, chances = Counter(), {}
    for ways in sample_ways(lattice, [np.array([0])] * runs, 2, np.arange(runs)):
        first, second = (tuple(edges) for edges, _, _ in ways)
        assert first != second
        seen[first, second] += 1
        chances |= {tuple(edges): np.exp(chance) for edges, chance, _ in ways}
    assert abs(sum(chances.values()) - 1) < 0.01
    for (a, b), count in seen.most_common(4):
        assert abs(count / runs - chances[a] * chances[b] / (1 - chances[a])) < 0.04


def test_segmentations_decode_to_their_texts(spark, model):
    rows = spark.createDataFrame([*enumerate(TEXTS), (None, None), (1, " ")], "doc_id long, text string")
    rows = rows.selectExpr("*", "1 as sample")
    got = sample_segmentations(rows, model, samples=3).collect()
    assert all(r.restored and r.n_pieces == len(unpack_ids(r.piece_ids)) for r in got)
    library = vocabulary(model).processor
    ids = [unpack_ids(r.piece_ids).tolist() for r in got if r.doc_id == 4]
    assert len({*map(tuple, ids)}) == 3
    assert {library.decode(i) for i in ids} == {TEXTS[4]}
    assert [r.n_pieces for r in got if r.doc_id == 0] == [0]
    assert sorted(got, key=str) == sorted(sample_segmentations(rows.repartition(3), model, samples=3).collect(), key=str)
    assert sample_segmentations(rows.limit(0), model).count() == 0
