"""Removal of long passages that occur more than once in a corpus.

A passage counts if its ``length`` bytes also start anywhere else. Equal windows
of that length must meet to be compared, though they lie in different texts. So
every window is filed under its smallest shorter piece, its core: equal windows
have equal cores, and neighbouring windows mostly share one. Runs of windows
whose core occurs once are done with, and runs that are equal as a whole are
counted. Only what is left, mostly at the edges of repeated passages, is cut out
and compared window by window.

That comparison is a suffix sort. Prefix hashes tell whether any two spans are
equal, a binary search over them finds how far two suffixes agree, and with it a
merge sort puts the suffixes of a core in order. Equal windows are then
neighbours, and their bytes are compared to rule out hash collisions.

Passages can be measured in words too. Each word then stands in the searched
bytes as a code of fixed width, so the same search finds repeated word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch
from palaestra.llm.texts import CHUNK_BYTES, NOT_SPACE, PrefixHash, Texts, chunks, mix, word_spans

LENGTH = 400
#: The shortest passage that counts as one when passages are measured in words.
PASSAGE_WORDS = 51
CORE_SHARE = 0.36
# Runs that a task compares. A core with more than half as many is spread over tasks and counted by hash.
TASK_RUNS = 8192
CORE_RUNS = TASK_RUNS // 2
# A string column of an Arrow batch holds less than two GiB.
_POSITION_BITS = 31
_CODE_BYTES = 4
_RUN = "doc_id long, start int, windows int, before int, core long, content long"
_SPAN = "doc_id long, start int, stop int, hash long, same int"


def _core_bytes(length: int) -> int:
    return max(1, int(length * CORE_SHARE))


def window_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one core, over all texts.

    Returns for each run its text, the place of its first window, the number of
    windows, how far before the core the first one starts, and hashes of the
    core and of all bytes of the run.
    """
    core = _core_bytes(length)
    width = length - core + 1
    lengths = np.diff(texts.offsets)
    count = len(texts.data) - length + 1
    if count <= 0 or lengths.max() < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    hashes = PrefixHash(texts.data)
    order = hashes.windows(core)
    order *= np.uint64(0xD6E8FEB86659FD93)
    order >>= np.uint64(_POSITION_BITS)
    order <<= np.uint64(_POSITION_BITS)
    order |= np.arange(len(order), dtype=np.uint64)
    # Smallest value of every window: the last of its block, or the first of the next one.
    padded = np.full(-(-len(order) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(order)] = order
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    place = (smallest & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)

    inside = np.zeros(len(texts.data) + 1, np.int8)
    long = np.flatnonzero(lengths >= length)
    inside[texts.offsets[long]] += 1
    inside[texts.offsets[long + 1] - length + 1] -= 1
    inside = np.cumsum(inside[:count], dtype=np.int8) > 0
    turn = np.ones(count, bool)
    turn[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    turn[texts.offsets[texts.offsets < count]] = True
    starts = np.flatnonzero(turn)
    stops = np.append(starts[1:], count)
    kept = inside[starts]
    starts, stops = starts[kept], stops[kept]
    at = place[starts]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    content = hashes(starts, stops + length - 1) + (at - starts).astype(np.uint64)
    return (
        text,
        starts - texts.offsets[text],
        stops - starts,
        at - starts,
        hashes(at, at + core).view(np.int64),
        mix(content).view(np.int64),
    )


class SuffixSorter:
    """Orders suffixes by their first ``length`` bytes, comparing hashes of spans."""

    def __init__(self, data: np.ndarray, length: int):
        self.data = data
        self.length = length
        self.hashes = PrefixHash(data)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes have in common at their start, up to ``length``."""
        low = np.zeros(len(a), np.int64)
        whole = self.hashes.raw(a, a + self.length) == self.hashes.raw(b, b + self.length)
        low[whole] = self.length
        open_ = np.flatnonzero(~whole)
        a, b = a[open_], b[open_]
        least, most = np.zeros(len(a), np.int64), np.full(len(a), self.length - 1)
        for _ in range(int(self.length).bit_length()):
            middle = (least + most + 1) // 2
            same = self.hashes.raw(a, a + middle) == self.hashes.raw(b, b + middle)
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        low[open_] = least
        return low

    def less(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether suffix ``a`` comes before ``b``, and whether they are equal."""
        common = self.agree(a, b)
        equal = common == self.length
        common = np.minimum(common, self.length - 1)
        return self.data[a + common] < self.data[b + common], equal

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Merge sort within groups; ``group`` is sorted, and suffixes of a group lie together."""
        suffixes = suffixes.copy()
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(first, len(group)))
        width = 1
        while True:
            big = size > width
            first, size = first[big], size[big]
            if not len(first):
                return suffixes
            total = np.repeat(size, size)
            base = np.repeat(first, size)
            own = np.arange(len(base)) - np.repeat(np.cumsum(size) - size, size)
            run = own // width
            other = (run ^ 1) * width
            low = np.minimum(other, total)
            high = np.minimum(other + width, total)
            edge = low.copy()
            mine = suffixes[base + own]
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) // 2
                theirs = suffixes[base[active] + middle]
                before, equal = self.less(theirs, mine[active])
                # Equal suffixes of the left run stay in front of those of the right one.
                passed = before & ~equal | equal & (run[active] % 2 == 1)
                low[active] = np.where(passed, middle + 1, low[active])
                high[active] = np.where(passed, high[active], middle)
                active = active[low[active] < high[active]]
            target = run // 2 * (2 * width) + own % width + low - edge
            suffixes[base + target] = mine
            width *= 2

    def same_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether windows are equal byte by byte."""
        out = np.ones(len(a), bool)
        for low in range(0, len(a), 1 << 11):
            part = slice(low, low + (1 << 11))
            span = np.arange(self.length)
            out[part] = (self.data[a[part, None] + span] == self.data[b[part, None] + span]).all(1)
        return out


def repeated_windows(sorter: SuffixSorter, windows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows in suffix order, and for each the first one equal to it, itself included."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    held = np.bincount(group) if len(group) else group
    single = held[group] == 1
    ordered = windows[order]
    many = np.flatnonzero(~single)
    ordered[many] = sorter.sort(ordered[many], group[many])
    a, b = ordered[:-1], ordered[1:]
    near = np.flatnonzero((group[1:] == group[:-1]))
    equal = sorter.hashes.raw(a[near], a[near] + sorter.length) == sorter.hashes.raw(b[near], b[near] + sorter.length)
    near = near[equal]
    # A pair that goes on from the pair one byte before it needs no full comparison of its own.
    partner = np.full(len(sorter.data) + 1, -1)
    partner[b[near]] = a[near]
    fresh = partner[b[near] - 1] != a[near] - 1
    fresh |= b[near] == 0
    ends = sorter.length - 1
    sure = sorter.data[a[near] + ends] == sorter.data[b[near] + ends]
    sure[fresh] = sorter.same_bytes(a[near][fresh], b[near][fresh])
    joined = np.zeros(len(ordered), bool)
    joined[near[sure] + 1] = True
    head = np.maximum.accumulate(np.where(joined, 0, np.arange(len(ordered))))
    return ordered, ordered[head]


def whole_cores(runs: pa.Table, limit: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Cut runs into parts with about ``limit`` bytes of text, in which all runs of a core are together."""
    runs = runs.sort_by("core")
    core = runs["core"].to_numpy()
    ends = np.flatnonzero(np.append(core[1:] != core[:-1], True)) + 1
    sizes = np.cumsum(pc.binary_length(runs["piece"]).to_numpy(), dtype=np.int64)[ends - 1]
    start = done = 0
    while start < len(core):
        last = max(np.searchsorted(sizes, done + limit, "right") - 1, np.searchsorted(ends, start, "right"))
        yield runs.slice(start, ends[last] - start)
        start, done = ends[last], sizes[last]


def _compare(length: int):
    """Compare the cut-out runs of a partition; cores that are spread also report their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            for part in whole_cores(pa.Table.from_batches(filled)):
                yield compared(part)

    def compared(table: pa.Table) -> pa.RecordBatch:
        pieces = table["piece"].combine_chunks().cast(pa.large_binary())
        texts = Texts.of([]) if not len(pieces) else next(iter(chunks(pieces, 1 << 62)))
        doc, start, windows, before, same, spread = (
            table[c].to_numpy() for c in ("doc_id", "start", "windows", "before", "same", "spread")
        )
        _, core = np.unique(table["core"].to_numpy(), return_inverse=True)
        row = np.repeat(np.arange(len(doc)), windows)
        step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = texts.offsets[row] + step
        # Equal windows have their core at the same distance.
        apart = before[row] - step + length
        _, group = np.unique(core[row] * (2 * length + 1) + apart, return_inverse=True)
        sorter = SuffixSorter(texts.data, length)
        ordered, head = repeated_windows(sorter, place, group)
        number = np.searchsorted(place, ordered)
        of_head = np.searchsorted(place, head)
        total = np.bincount(of_head, same[row[number]], len(place)).astype(np.int64)
        repeated = np.zeros(len(place), bool)
        repeated[number] = total[of_head] > 1

        edge = np.ones(len(place), bool)
        edge[1:] = (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
        low = np.flatnonzero(edge)
        high = np.append(low[1:], len(place))
        kept = repeated[low]
        low, high = low[kept], high[kept]
        begin = start[row[low]] + step[low]
        none = np.zeros(len(low), np.int64)
        parts = [(doc[row[low]], begin, begin + high - low + length - 1, none, none)]
        heads = np.flatnonzero((total > 0) & spread[row])
        if len(heads):
            key = sorter.hashes(place[heads], place[heads] + length).view(np.int64)
            begin = start[row[heads]] + step[heads]
            parts.append((doc[row[heads]], begin, begin + length, key, total[heads]))
        columns = [np.concatenate(c) for c in zip(*parts)]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "stop", "hash", "same"]
        )

    return run


def _cut_out(length: int):
    """Cut the wanted runs out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "windows", "before", "core", "same", "salt", "spread"]
        for batch in batches:
            for texts in chunks(batch.column(1)):
                ids = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                wanted = batch.column(2).slice(texts.first, len(texts)).to_pylist()
                rows = []
                for text, (doc_id, runs) in enumerate(zip(ids, wanted)):
                    begin = texts.offsets[text]
                    for own in runs:
                        low = begin + own["start"]
                        piece = texts.data[low : low + own["windows"] + length - 1].tobytes()
                        rows.append((doc_id, *(own[n] for n in names[1:]), piece))
                kinds = [pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [*names, "piece"]
                )

    return run


def passage_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as ``word_spans`` gives them, but each Chinese or Japanese character is one of its own."""
    starts, ends, first = word_spans(texts, NOT_SPACE)
    alone = np.flatnonzero((texts.data >= 0xE3) & (texts.data <= 0xE9))
    if not len(alone):
        return starts, ends, first
    behind = alone + 3
    behind = behind[behind < ends[np.searchsorted(starts, alone, "right") - 1]]
    cuts = np.union1d(starts, np.concatenate([alone, behind]))
    word_end = ends[np.searchsorted(starts, cuts, "right") - 1]
    return cuts, np.minimum(word_end, np.append(cuts[1:], len(texts.data))), np.searchsorted(cuts, texts.offsets)


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the codes of its words."""
    for batch in batches:
        for texts in chunks(batch.column(1)):
            starts, ends, first = passage_words(texts)
            codes = PrefixHash(texts.data)(starts, ends).astype(np.uint32)
            bounds = pa.py_buffer((first * _CODE_BYTES).astype(np.int32))
            coded = pa.Array.from_buffers(pa.binary(), len(texts), [None, bounds, pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), coded], ["doc_id", "text"])


def _remove(columns: str, with_text: bool, in_words: bool):
    """Remove spans from texts, and say what was removed."""
    names = [part.split()[0] for part in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                rows = []
                if in_words:
                    starts, _, first = passage_words(texts)
                ids = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                spans = batch.column(2).slice(texts.first, len(texts)).to_pylist()
                for number, (doc_id, own) in enumerate(zip(ids, spans)):
                    text = texts.data[texts.offsets[number] : texts.offsets[number + 1]].tobytes()
                    kept, at, removed = [], 0, []
                    for span in sorted((s["start"], s["stop"]) for s in own or ()):
                        if removed and span[0] <= removed[-1][1]:
                            removed[-1][1] = max(removed[-1][1], span[1])
                        else:
                            removed.append([*span])
                    if in_words and removed:
                        # A word goes with the space behind it.
                        places = np.append(starts[first[number] : first[number + 1]] - texts.offsets[number], len(text))
                        removed = places[np.array(removed)].tolist()
                    for low, high in removed:
                        kept.append(text[at:low])
                        at = high
                    left = b"".join([*kept, text[at:]])
                    rows.append((doc_id, len(text), len(text) - len(left), len(removed), sha256(left).hexdigest(), left))
                if rows:
                    columns_ = list(zip(*rows))
                    arrays = [pa.array(c, pa.int64()) for c in columns_[:4]] + [pa.array(columns_[4])]
                    if with_text:
                        arrays.append(pa.array([x.decode(errors="ignore") for x in columns_[5]]))
                    yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def _spans(rows: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Repeated spans of every text: ``doc_id``, ``start`` and ``stop``; they may overlap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in chunks(batch.column(1)):
                text, *rest = window_runs(texts, length)
                own = ids.slice(texts.first, len(texts)).take(pa.array(text))
                kinds = [pa.int32()] * 3 + [pa.int64()] * 2
                names = [part.split()[0] for part in _RUN.split(", ")]
                yield pa.RecordBatch.from_arrays([own, *(pa.array(c, k) for c, k in zip(rest, kinds))], names)

    runs = scratch.keep(rows.mapInArrow(find, _RUN))
    again = runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    runs = scratch.keep(runs.join(scratch.keep(again), "core"))
    kinds = runs.groupBy("core", "content").agg(
        F.count("*").cast("int").alias("same"), F.min(F.struct("doc_id", "start", "windows", "before")).alias("one")
    )
    kinds = scratch.keep(kinds)
    whole = runs.join(kinds.where("same > 1").select("core", "content"), ["core", "content"]).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")
    )

    # Where a core has several contents, one run of each is cut out and compared.
    cores = kinds.groupBy("core").agg(F.count("*").alias("contents"), F.min("same").alias("least"))
    cores = scratch.keep(cores.where("contents > 1 and least = 1").select("core", "contents"))
    wanted = kinds.join(cores, "core").select("core", "same", "one.*", "contents")
    salts = F.ceil(F.col("contents") / CORE_RUNS).cast("int")
    wanted = wanted.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), salts).cast("int"))
    wanted = wanted.withColumn("spread", salts > 1).drop("contents")
    wanted = scratch.keep(wanted)
    parts = max(wanted.count() // TASK_RUNS, 1)
    by_text = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "doc_id"])).alias("runs"))
    cut = rows.join(by_text, "doc_id").mapInArrow(
        _cut_out(length),
        "doc_id long, start int, windows int, before int, core long, same int, salt int, spread boolean, piece binary",
    )
    found = scratch.keep(cut.repartition(parts, "core", "salt").mapInArrow(_compare(length), _SPAN))
    # Windows of spread cores meet by hash; one that stood alone in its task may have equals in others.
    loose = found.where("same > 0")
    shared = loose.groupBy("hash").agg(F.sum("same").alias("n"), F.count("*").alias("tasks")).where("n > 1 and tasks > 1")
    late = loose.where("same = 1").join(scratch.keep(shared.select("hash")), "hash")
    columns = ("doc_id", "start", "stop")
    return whole.select(*columns).union(found.where("same = 0").select(*columns)).union(late.select(*columns))


def _word_spans(rows: DataFrame, words: int, scratch: Scratch) -> DataFrame:
    """Repeated spans as ``_spans`` returns them, with places and lengths in words."""
    # The codes are read twice. Made on the way, they would take a second Python worker in every task.
    codes = scratch.keep(rows.mapInArrow(_encode_words, "doc_id long, text binary"))
    found = _spans(codes, words * _CODE_BYTES, scratch)
    # Spans may start or end inside a code, whose other bytes then differ.
    start = F.ceil(F.col("start") / _CODE_BYTES).cast("int")
    stop = F.floor(F.col("stop") / _CODE_BYTES).cast("int")
    return found.select("doc_id", start.alias("start"), stop.alias("stop")).where(F.col("stop") - F.col("start") >= words)


def _keyed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.where("doc_id is not null")


def repeated_passages(
    documents: DataFrame, words: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages of at least ``words`` words that also start elsewhere, in another text or in the same.

    Returns ``doc_id``, ``start`` and ``stop`` (word numbers from 0, the last one
    excluded); spans of a text may overlap. Words are divided by white space, and
    each Chinese or Japanese character is one. They are compared by codes of 32
    bits, so a passage with one changed word passes for equal once in four billion.
    """
    rows = _keyed_texts(documents, id_column, text_column)
    return _word_spans(rows, words, Scratch(documents.sparkSession, "passages"))


def remove_repeats(
    documents: DataFrame,
    length: int = LENGTH,
    with_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    in_words: bool = False,
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    With ``in_words``, ``length`` counts words, and whole words are removed, each
    with the white space behind it (see ``repeated_passages``).

    Texts are UTF-8 bytes; a string never reaches from one text into the next,
    but may repeat within a text and overlap itself. All strings are judged on
    the texts as they came.

    Returns one row per text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` (of the bytes left, joined) and, if
    ``with_text``, ``kept_text``, without characters that lost some of their
    bytes. Null and empty texts lose nothing. Ids must be unique; rows without
    an id are left out.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    rows = _keyed_texts(documents, id_column, text_column)
    find = _word_spans if in_words else _spans
    spans = find(rows, length, scratch).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    columns += ", kept_text string" * with_text
    return rows.join(spans, "doc_id", "left").mapInArrow(_remove(columns, with_text, in_words), columns)


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages of 400 bytes the ``documents`` table in ``folder`` would lose.

    ``repeats_passage`` says whether a text holds a passage of more than 50 words
    that occurs elsewhere, which may be shorter than 400 bytes.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    holders = repeated_passages(documents).select("doc_id", F.lit(True).alias("repeats_passage")).distinct()
    return remove_repeats(documents).join(holders, "doc_id", "left").fillna(False, "repeats_passage")
