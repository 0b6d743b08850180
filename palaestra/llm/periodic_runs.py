"""Stretches of words that repeat with a period, found from the factors of the text.

The dictionary of basic factors numbers, for each power of two, the factors of
that many words: two places have the same number if the same words follow. It
is built from pairs of numbers of the level below, so numbers are exact, and
only as long as some factor occurs twice.

A stretch with period q repeats each of its factors q words further on. At the
level whose factors are at most q long and more than half of q, the next
occurrences of a factor within twice its length therefore form arithmetic
progressions: steps of the factor's own period inside a progression, wider ones
between them. The distances between neighbouring progressions (from first to
first, from last to last, and from each place to the next progression) hold
every period q. Each distance is then extended to both sides by comparing
factors of shrinking length, and stretches found more than once are reduced to
one with the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaestra.llm.texts import NOT_SPACE, Texts, chunks, per_batch, word_spans

LEAST_WORDS = 12
#: Factors of this power of two show all periods below twice their length, as every run has twelve words.
_LOWEST = 2
_RUNS = "runs array<struct<start:long,length:long,period:long>>"


def word_numbers(texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """A number for every word, equal for equal words, with a 0 behind each text.

    Also returns where each text starts among the numbers, and the words.
    """
    starts, ends, first = word_spans(texts, NOT_SPACE)
    offsets = np.append(0, np.cumsum(ends - starts))
    letters = pa.py_buffer(np.ascontiguousarray(texts.data[NOT_SPACE[texts.data]]))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), letters])
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
    numbers = np.zeros(len(codes) + len(texts), np.int32)
    numbers[np.arange(len(codes)) + np.repeat(np.arange(len(texts)), np.diff(first))] = codes
    return numbers, first + np.arange(len(texts) + 1), words


class Factors:
    """For each power of two a number of the factor that starts at each place.

    A factor that occurs once has number 0, as has one that crosses a text's end.
    """

    def __init__(self, numbers: np.ndarray):
        self.levels = [numbers]
        while True:
            below, width = self.levels[-1], 1 << (len(self.levels) - 1)
            at = np.flatnonzero(below[:-width] * (below[width:] > 0)) if len(below) > width else np.empty(0, np.int64)
            pair = (below[at].astype(np.int64) << 32) | below[at + width]
            order = np.argsort(pair, kind="stable")
            pair, at = pair[order], at[order]
            fresh = np.ones(len(pair) + 1, bool)
            fresh[1:-1] = pair[1:] != pair[:-1]
            repeated = ~(fresh[:-1] & fresh[1:])
            if not repeated.any():
                return
            level = np.zeros(len(numbers), np.int32)
            level[at[repeated]] = np.cumsum(fresh[:-1])[repeated]
            self.levels.append(level)

    def reach(self, left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
        """How many words agree from two places on, or before them."""
        found = np.zeros(len(left), np.int64)
        for power in range(len(self.levels) - 1, -1, -1):
            level, width = self.levels[power], 1 << power
            a, b = (left - found - width, right - found - width) if back else (left + found, right + found)
            inside = (a >= 0) if back else (b < len(level))
            own = level[np.where(inside, a, 0)]
            found += np.where(inside & (own > 0) & (own == level[np.where(inside, b, 0)]), width, 0)
        return found


def _proposals(level: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods that they may repeat with, from the factors of one length."""
    width = 1 << power
    at = np.flatnonzero(level)
    at = at[np.argsort(level[at], kind="stable")]
    if len(at) < 2:
        return at[:0], at[:0]
    step = np.where(level[at[1:]] == level[at[:-1]], np.diff(at), 2 * width)
    # Occurrences at most half a factor apart form one progression.
    opens = np.append(True, step > width // 2)
    group = np.cumsum(opens) - 1
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(at)) - 1
    places, periods = [at[:-1][step < width]], [step[step < width]]
    code = level[at[first]]
    for ahead in (1, 2, 3):
        for ends in (first, last):
            near = code[ahead:] == code[:-ahead]
            here, there = at[ends[:-ahead][near]], at[ends[ahead:][near]]
            places.append(here)
            periods.append(there - here)
    following = np.append(at[first[1:]], 0)[group]
    same = np.append(code[1:] == code[:-1], False)[group]
    places.append(at[same])
    periods.append(following[same] - at[same])
    place, period = np.concatenate(places), np.concatenate(periods)
    wanted = (period < 2 * width) & (period >= (1 if power == _LOWEST else width))
    return place[wanted], period[wanted]


def find_runs(numbers: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run among ``numbers``, by start and period; 0 parts texts.

    ``least`` must be twelve or more for all short periods to be seen.
    """
    factors = Factors(numbers)
    found = [np.empty((3, 0), np.int64)]
    for power in range(_LOWEST, len(factors.levels)):
        place, period = _proposals(factors.levels[power], power)
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        # Neighbouring places with one period lie in one run.
        fresh = np.ones(len(place), bool)
        fresh[1:] = (np.diff(place) > 1) | (np.diff(period) > 0)
        place, period = place[fresh], period[fresh]
        start = place - factors.reach(place, place + period, back=True)
        end = place + period + factors.reach(place, place + period, back=False)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([start, end, period])[:, long], axis=1))
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (np.diff(start) > 0) | (np.diff(end) > 0)
    start, end, period = start[fresh], end[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _kept_words(size: int, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether each place is outside all repetitions, that is runs without their first period."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth)[:size] == 0


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Words are parted by ASCII white space and numbered from 0. A run is a
    stretch of at least twelve words that holds its smallest period twice or
    more and that no neighbouring word extends.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period`` in words, by start and period) and
    ``collapsed_text`` (the words left, parted by one space). Null and empty
    texts have no words, no runs and an empty text; rows that repeat or have a
    null id are treated like any other. A text is worked on whole, in memory of
    a few times its size for each doubling of its longest repeated stretch.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch.column(1)):
            numbers, first, words = word_numbers(texts)
            start, end, period = find_runs(numbers)
            kept = _kept_words(len(numbers), start, end, period)[numbers > 0]
            per_text = np.diff(first) - 1
            words_before = np.append(0, np.cumsum(per_text))
            offsets = np.append(0, np.cumsum(kept))[words_before]
            left = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)).cast(pa.string()))
            run_offsets = np.searchsorted(start, first)
            runs = pa.StructArray.from_arrays(
                [pa.array(start - np.repeat(first[:-1], np.diff(run_offsets))), pa.array(end - start), pa.array(period)],
                ["start", "length", "period"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(per_text),
                    pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
                    pc.binary_join(left, " "),
                ],
                ["doc_id", "n_words", "runs", "collapsed_text"],
            )

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(per_batch(work), f"doc_id long, n_words long, {_RUNS}, collapsed_text string")


def run_digests(documents: DataFrame) -> DataFrame:
    """One short row per text: its number of runs, the longest one, and hashes of all runs and the collapsed text.

    Of several longest runs the first counts, and of those the one with the
    smallest period; a text without runs has nulls there.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"], r["period"])))
    return (
        periodic_runs(documents)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("best.start").alias("start"),
            (-F.col("best.n")).alias("length"),
            F.col("best.period").alias("period"),
            F.expr("-best.n * 1000 div best.period").alias("exponent_milli"),
            F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
