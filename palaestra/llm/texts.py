"""Vectorised work on the bytes and words of many texts at once.

Texts arrive from Spark as Arrow batches. The functions here view a batch as
one byte array with offsets, so that finding words and hashing them costs a
few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A worker holds several arrays of eight times this size at once.
CHUNK_BYTES = 1 << 19

# Byte classes of the two kinds of words that the operators use.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64)


class Texts:
    """Some whole texts of a batch: their bytes end to end, and where each starts."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first = first
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, values: list[str | bytes | None]) -> Texts:
        raw = [b"" if v is None else v.encode() if isinstance(v, str) else v for v in values]
        offsets = np.concatenate([[0], np.cumsum([len(v) for v in raw], dtype=np.int64)]).astype(np.int64)
        return cls(0, np.frombuffer(b"".join(raw), np.uint8), offsets)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    A longer text makes a run of its own. Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        low, high = offsets[start], offsets[stop]
        yield Texts(start, data[low:high], offsets[start : stop + 1] - low)
        start = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(texts: Texts, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word.

    ``kind`` says for each byte value whether it belongs to words. The last
    array has one more entry than there are texts, like offsets.
    """
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = kind[texts.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[texts.offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    bounds = texts.offsets[texts.offsets > 0] - 1
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    return _powers(max(19, int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class PrefixHash:
    """Polynomial hashes of any spans of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal bytes, wherever they stand; low bits are weak."""
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def windows(self, length: int) -> np.ndarray:
        """``raw`` of every window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._down[: len(self._sums) - length]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64))


def word_hash(word: str) -> int:
    """The hash that ``PrefixHash`` gives a word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(PrefixHash(data)(np.array([0]), np.array([len(data)]))[0])


def per_batch(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """Turn a function of one Arrow batch into one that ``mapInArrow`` takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return run
