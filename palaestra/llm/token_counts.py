"""Token counts of whole texts under a BPE vocabulary.

Units (a word with the space in front of it) are counted once for each batch
of texts and then remembered. New units are merged together: their symbols lie
end to end in ragged arrays, and each step applies to every unit the pair that
the vocabulary ranks lowest in it, until no pair is left. What survives are the
tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.texts import CHUNK_BYTES
from palaestra.llm.vocabulary import SPACE, Vocabulary, vocabulary

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
_REMEMBERED = 1_000_000
_NO_PAIR = np.int64(2**62)


class PairMerger:
    """Merges the symbols of many units at once.

    Pieces that are runs of spaces share one score in such vocabularies, lower
    than any other, and so are merged last and from the left. They only depend
    on how many spaces are left, which ``space_runs`` works out.
    """

    def __init__(self, words: Vocabulary):
        self.ids = words.ids
        self.runs = {len(p) for p in words.ids if not p.strip(SPACE)}
        order = sorted(words.scores, key=lambda i: (-words.scores[i], i))
        rank = {piece: place for place, piece in enumerate(order)}
        pairs = {}
        for piece, merged in words.ids.items():
            if not piece.strip(SPACE):
                continue
            for cut in range(1, len(piece)):
                left, right = words.ids.get(piece[:cut]), words.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[merged], merged)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()] + [_NO_PAIR], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()] + [0], np.int64)
        self.keys = np.append(self.keys, _NO_PAIR)

    def space_runs(self, spaces: int) -> int:
        """Tokens that a run of single spaces becomes, merged from the left."""
        longest = max(self.runs)
        tokens, rest = divmod(spaces, longest)
        run = [1] * rest
        at = 0
        while at < len(run) - 1:
            if run[at] + run[at + 1] in self.runs:
                run[at : at + 2] = [run[at] + run[at + 1]]
                at = 0
            else:
                at += 1
        return tokens + len(run)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the tables; the last place stands for no pair."""
        wanted = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        place = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[place] == wanted, place, len(self.keys) - 1)

    def count(self, units: list[str]) -> np.ndarray:
        """Number of tokens of each unit."""
        lengths = np.array([len(u) for u in units], np.int64)
        text = "".join(units)
        points, which = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
        known = np.array([self.ids.get(chr(p), -1) for p in points.tolist()], np.int64)
        size = np.array([1 if i >= 0 else len(chr(p).encode()) for p, i in zip(points.tolist(), known.tolist())])
        unit = np.repeat(np.arange(len(units)), lengths)
        tokens = np.bincount(unit, size[which] - 1, len(units)).astype(np.int64)
        symbols = known[which]
        last = np.ones(len(unit), bool)
        last[:-1] = unit[1:] != unit[:-1]
        place = np.full(len(unit), len(self.keys) - 1)
        inner = np.flatnonzero(~last)
        place[inner] = self._find(symbols[inner], symbols[inner + 1])
        space = self.ids.get(SPACE, -2)
        while len(unit):
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            counts = np.diff(np.append(starts, len(unit)))
            ranks = self.ranks[place]
            best = np.minimum.reduceat(ranks, starts)
            done = best == _NO_PAIR
            if done.any():
                tokens[unit[starts[done]]] += counts[done]
                double = np.flatnonzero(done & (counts > 1))
                double = double[(symbols[starts[double]] == space) & (symbols[starts[double] + 1] == space)]
                for i in double.tolist():
                    own = symbols[starts[i] : starts[i] + counts[i]] != space
                    spaces = int(own.argmax()) if own.any() else len(own)
                    tokens[unit[starts[i]]] += self.space_runs(spaces) - spaces
                open_ = np.repeat(~done, counts)
                unit, symbols, place, ranks = unit[open_], symbols[open_], place[open_], ranks[open_]
                best, counts = best[~done], counts[~done]
                if not len(unit):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(best, counts))
            # Of pairs that overlap, as in "aaa", every other one from the left merges.
            fresh = np.append(True, np.diff(chosen) > 1)
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            symbols[chosen] = self.merged[place[chosen]]
            keep = np.ones(len(unit), bool)
            keep[chosen + 1] = False
            at = chosen - np.arange(len(chosen))
            unit, symbols, place = unit[keep], symbols[keep], place[keep]
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            follows = np.minimum(changed + 1, len(unit) - 1)
            same = (unit[follows] == unit[changed]) & (follows > changed)
            place[changed] = np.where(
                same, self._find(symbols[changed], symbols[follows]), len(self.keys) - 1
            )
        return tokens


@lru_cache(maxsize=2)
def _merger(model: bytes) -> PairMerger:
    return PairMerger(vocabulary(model))


class _Counter:
    """Counts texts, remembering the units it has seen."""

    def __init__(self, model: bytes):
        self.words = vocabulary(model)
        self.merger = _merger(model)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        units = [self.words.units(text) for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = list(set().union(*units) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merger.count(new).tolist()))
        known = self.known.__getitem__
        return [sum(map(known, own)) for own in units]


def text_groups(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """The texts of a column in order, in lists of about ``limit`` characters."""
    group: list[str] = []
    size = 0
    for value in column:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_tokens(
    documents: DataFrame,
    model: bytes,
    token_limit: int = TOKEN_LIMIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the tokens of every whole text.

    ``model`` is the content of a SentencePiece BPE model file. Texts are cut
    into the tokens that the model's own library gives them, without begin and
    end marks; names of special tokens inside a text are ordinary text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``token_limit`` tokens), one row per input row, repeated rows
    included. Null and empty texts have no bytes and no tokens; a null id stays
    null. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(model)
        for batch in batches:
            counts = [n for group in text_groups(batch.column(2)) for n in counter.count(group)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_column).alias("text"),
    )
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def run_count_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table in ``folder``.

    ``model_file`` defaults to the 32,000-piece model in ``$TOKENIZER_DIR``.
    """
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_model(model_file))


def read_model(model_file: str | None = None) -> bytes:
    """Content of a model file, by default the one in ``$TOKENIZER_DIR``."""
    return Path(model_file or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()
