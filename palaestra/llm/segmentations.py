"""Sampled segmentations of texts into vocabulary pieces, each text's all distinct.

A text can be cut into pieces in very many ways. Each way has a probability: a
piece weighs ``1 / (merge order + 2) ** sharpness``, and the weights of a way's
pieces are multiplied and normalised over all ways. ``sample_segmentations``
draws from this distribution without replacement.

It perturbs the log-probability of every way with Gumbel noise and takes the
largest, without listing the ways: the largest value below any point of the
lattice follows from the probability that remains there. The search is best
first. It takes the open branch with the largest perturbed value, completes it
along the way that holds this value, and opens the branches that leave it, whose
values are Gumbel noise below that of the completed way. Each completed way is
the next sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.texts import mix
from palaestra.llm.token_counts import read_model, text_groups
from palaestra.llm.vocabulary import SPACE, Vocabulary, vocabulary

SAMPLES = 2
SHARPNESS = 1.0
SEED = 17
# Texts that share one lattice: more of them repeat more words, but need more memory.
GROUP_CHARACTERS = 1 << 19
_NOTHING = 1e-12
_SCHEMA = (
    "doc_id long, sample int, n_pieces long, log_probability double, "
    "log_inclusion double, restored boolean, piece_ids binary"
)


class PieceTrie:
    """The vocabulary as a trie in flat arrays, to match pieces at many places at once."""

    def __init__(self, words: Vocabulary, sharpness: float):
        self.size = words.size
        nodes = {"": 0}
        steps = {}
        for piece in words.ids:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    steps[nodes[piece[: end - 1]] << 21 | ord(piece[end - 1])] = nodes[piece[:end]]
        self.keys = np.array([*sorted(steps), 2**62], np.int64)
        self.next = np.array([*(steps[k] for k in self.keys[:-1].tolist()), -1], np.int64)
        self.piece = np.full(len(nodes), -1, np.int32)
        for piece, i in words.ids.items():
            self.piece[nodes[piece]] = i
        order = np.full(words.size, words.size, float)
        for i, score in words.scores.items():
            order[i] = min(max(-score, 0), words.size)
        self.weight = -sharpness * np.log(order + 2)
        self.byte_weight = -sharpness * np.log(words.size + 2)
        self.bytes = np.array(words.byte_ids[:128])
        self.root = self._find(np.arange(1 << 16))
        # Steps by ASCII characters, the most common ones, need no search.
        common = np.flatnonzero((self.keys[:-1] & ((1 << 21) - 1)) < 128)
        self.ascii = np.full(len(nodes) << 7, -1, np.int32)
        self.ascii[(self.keys[common] >> 21 << 7) | (self.keys[common] & 127)] = self.next[common]

    def _find(self, key: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, key)
        return np.where(self.keys[place] == key, self.next[place], -1)

    def begin(self, points: np.ndarray) -> np.ndarray:
        """The node of each single character, -1 if no piece starts with it."""
        state = self.root[np.minimum(points, (1 << 16) - 1)]
        rare = np.flatnonzero(points >= 1 << 16)
        state[rare] = self._find(points[rare])
        return state

    def step(self, state: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The node one character further, -1 if no piece goes on that way."""
        rare = np.flatnonzero(points >= 128)
        after = self.ascii[state << 7 | points & 127]
        after[rare] = self._find(state[rare].astype(np.int64) << 21 | points[rare])
        return after


class Lattice:
    """Every way to cut some units into pieces, with the chance of each next piece.

    Points of the lattice are numbered by their distance to the end of their
    unit, so that the total weight behind each can be summed level by level.
    A character without a piece is an edge of its own: the piece of its byte or,
    beyond ASCII, a number from the size of the vocabulary on that later becomes
    its bytes.
    """

    def __init__(self, trie: PieceTrie, units: list[str]):
        lengths = np.array([len(u) for u in units], np.int64)
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.repeat(np.cumsum(lengths), lengths)
        count = len(points)
        distance = ends - np.arange(count)
        narrow = np.int16 if lengths.max(initial=0) < 1 << 15 else np.int64
        order = np.argsort(distance.astype(narrow), kind="stable")
        number = np.empty(count + 1, np.int32)
        number[order] = np.arange(count)
        number[count] = -1
        self.start = number[np.cumsum(lengths) - lengths]

        source, target, piece = ([np.empty(0, np.int64)] for _ in range(3))
        weight = [np.empty(0)]
        at = np.arange(count)
        state = at
        length = 0
        while len(at):
            state = trie.step(state, points[at + length]) if length else trie.begin(points)
            length += 1
            found = state >= 0
            if length == 1:
                alone = np.append(trie.piece, -1)[state] < 0
                own = at[alone]
                size = 1 + (points[own] > 0x7F) + (points[own] > 0x7FF) + (points[own] > 0xFFFF)
                source.append(own)
                target.append(own + 1)
                piece.append(np.where(points[own] < 128, trie.bytes[points[own] % 128], trie.size + points[own]))
                weight.append(size * trie.byte_weight)
            at, state = at[found], state[found]
            whole = trie.piece[state] >= 0
            source.append(at[whole])
            target.append(at[whole] + length)
            piece.append(trie.piece[state[whole]])
            weight.append(trie.weight[piece[-1]])
            more = at + length < ends[at]
            at, state = at[more], state[more]
        # Edges of a point lie together: each list has one edge for a point at most.
        target = [np.where(to < ends[own], to, count) if count else to for own, to in zip(source, target)]
        source = [number[s] for s in source]
        held = np.zeros(count + 1, np.int64)
        for own in source:
            held[own] += 1
        self.first = np.cumsum(held) - held
        free = self.first.copy()
        total = int(held.sum())
        self.source, self.target, self.piece = (np.empty(total, np.int32) for _ in range(3))
        weights = weight
        weight = np.empty(total)
        for own, to, what, much in zip(source, target, piece, weights):
            place = free[own]
            free[own] += 1
            self.source[place], self.piece[place], weight[place] = own, what, much
            self.target[place] = number[to]

        levels = np.cumsum(np.bincount(distance, minlength=1))
        behind = np.zeros(count + 1)
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            edges = slice(self.first[low], self.first[high])
            weight[edges] += behind[self.target[edges]]
            behind[low:high] = np.logaddexp.reduceat(weight[edges], self.first[low:high] - self.first[low])
        self.log_chance = np.minimum(weight - behind[self.source], 0.0)
        total = np.cumsum(np.exp(self.log_chance))
        before = np.append(0.0, total)[self.first[:-1]]
        self.up_to = total - before[self.source]
        self.up_to[self.first[1:] - 1] = 2.0

    def walk(self, points: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way from each of ``points`` to its unit's end: edges in order, and their counts.

        ``noise`` seeds the draws of each point.
        """
        counts = np.zeros(len(points), np.int64)
        steps = []
        who = np.arange(len(points))
        while len(who):
            chance = _uniform(noise[who] + np.uint64(len(steps)))
            edge = self.first[points]
            beyond = np.flatnonzero(chance > self.up_to[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[chance[beyond] > self.up_to[edge[beyond]]]
            steps.append((who, edge))
            counts[who] += 1
            points = self.target[edge]
            going = np.flatnonzero(points >= 0)
            who, points = who[going], points[going]
        place = np.cumsum(counts) - counts
        edges = np.empty(int(counts.sum()), np.int64)
        for taken, (who, edge) in enumerate(steps):
            edges[place[who] + taken] = edge
        return edges, counts


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """A number above 0 and below 1 for each seed."""
    return ((mix(seeds * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def _gumbel_below(value: np.ndarray, log_chance: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``log_chance``, given that it is below ``value``."""
    return -np.logaddexp(-value, np.log(-np.log(_uniform(seeds))) - log_chance)


class Ways:
    """One completed way for each of several texts, their edges end to end."""

    def __init__(self, lattice: Lattice, edges: np.ndarray, units: np.ndarray, bounds: np.ndarray):
        self.edges, self.units, self.bounds = edges, units, bounds
        self.log_chance = lattice.log_chance[edges]
        self.total = np.append(0.0, np.cumsum(self.log_chance))

    def before(self, text: int, place: int) -> float:
        return self.total[place] - self.total[self.bounds[text]]

    def probability(self, text: int) -> float:
        return float(self.before(text, self.bounds[text + 1]))


def sample_ways(
    lattice: Lattice, texts: list[np.ndarray], samples: int, seeds: np.ndarray
) -> list[list[tuple[np.ndarray, float, float]]]:
    """Distinct ways to cut each text, in the order of their perturbed values.

    A text is an array of unit numbers. Each way comes as ``(edges,
    log_probability, log_inclusion)``. All texts advance together: a round
    completes the best open branch of every text.
    """
    seeds = mix(seeds.astype(np.uint64))
    found: list[list[tuple]] = [[] for _ in texts]
    open_: list[list[tuple]] = [[] for _ in texts]
    starts = [lattice.start[units] for units in texts]
    # A branch: the text, its value, edges before it, their units, and the points to go on from.
    none = np.empty(0, np.int64)
    values = -np.log(-np.log(_uniform(seeds)))
    branches = [(t, values[t], none, none, own, np.arange(len(own))) for t, own in enumerate(starts)]
    rounds = 0
    while branches:
        rounds += 1
        size = np.array([len(b[4]) for b in branches])
        round_seed = np.array([seeds[b[0]] for b in branches]) + np.uint64(rounds << 40)
        points, units = (np.concatenate([b[i] for b in branches]) for i in (4, 5))
        tails, counts = lattice.walk(points, np.repeat(round_seed, size) + (units.astype(np.uint64) << np.uint64(16)))
        tail_units = np.repeat(units, counts)
        tail_ends = np.append(0, np.cumsum(counts))[np.cumsum(size)]
        parts, own_units, low = [], [], 0
        for branch, high in zip(branches, tail_ends.tolist()):
            parts += [branch[2], tails[low:high]]
            own_units += [branch[3], tail_units[low:high]]
            low = high
        sizes = np.array([len(p) for p in parts]).reshape(-1, 2)
        bounds = np.append(0, np.cumsum(sizes.sum(1)))
        ways = Ways(lattice, np.concatenate(parts), np.concatenate(own_units), bounds)

        value = np.array([b[1] for b in branches])
        place = np.arange(len(ways.edges))
        text = np.repeat(np.arange(len(branches)), sizes.sum(1))
        fresh = place - bounds[text] >= sizes[text, 0]
        rest = -np.expm1(ways.log_chance)
        leaves = np.flatnonzero(fresh & (rest > _NOTHING))
        text = text[leaves]
        left = ways.total[leaves] - ways.total[bounds[text]] + np.log(rest[leaves])
        own = _gumbel_below(value[text], left, round_seed[text] + (place[leaves] - bounds[text]).astype(np.uint64) + np.uint64(1 << 39))
        edges_of = np.searchsorted(text, np.arange(len(branches) + 1))
        for number, branch in enumerate(branches):
            t = branch[0]
            low, high = bounds[number], bounds[number + 1]
            found[t].append((ways.edges[low:high], ways.probability(number)))
            wanted = samples + 1 - len(found[t])
            mine = own[edges_of[number] : edges_of[number + 1]]
            best = np.argpartition(mine, -wanted)[-wanted:] if len(mine) > wanted else range(len(mine))
            for i in best:
                at = int(leaves[edges_of[number] + i])
                heapq.heappush(open_[t], (-float(mine[i]), rounds, at, (int(ways.edges[at]),), number, ways))
        branches = [
            _branch(lattice, t, heapq.heappop(own), starts[t], own, seeds[t] + np.uint64((rounds << 40) + (3 << 38)))
            for t, own in enumerate(open_)
            if own and len(found[t]) < samples
        ]
    out = []
    for ways, own in zip(found, open_):
        bar = -own[0][0] if own else -np.inf
        out.append([(edges, p, _log_inclusion(p - bar)) for edges, p in ways])
    return out


def _branch(lattice: Lattice, text: int, best: tuple, starts: np.ndarray, open_: list, seed: np.uint64) -> tuple:
    """Leave a completed way at its best open place, by an edge not yet taken there."""
    value, rounds, place, taken, number, ways = best
    point = lattice.source[ways.edges[place]]
    choices = [e for e in range(lattice.first[point], lattice.first[point + 1]) if e not in taken]
    chances = np.exp(lattice.log_chance[choices])
    draw, spread = _uniform(seed + np.arange(2, dtype=np.uint64) + np.uint64(2 * len(taken)))
    pick = min(int(np.searchsorted(np.cumsum(chances), draw * chances.sum())), len(choices) - 1)
    rest = chances.sum() - chances[pick]
    if len(choices) > 1 and rest > _NOTHING:
        left = ways.before(number, place) + np.log(rest)
        own = -np.logaddexp(value, np.log(-np.log(spread)) - left)
        heapq.heappush(open_, (-float(own), rounds, place, (*taken, choices[pick]), number, ways))
    unit, inner = int(ways.units[place]), lattice.target[choices[pick]]
    low = ways.bounds[number]
    points, units = starts[unit + 1 :], np.arange(unit + 1, len(starts))
    if inner >= 0:
        points, units = np.append(inner, points), np.append(unit, units)
    before = np.append(ways.edges[low:place], choices[pick])
    return text, -value, before, ways.units[low : place + 1], points, units


def _log_inclusion(above: float) -> float:
    """Log of the chance that a way's Gumbel value exceeds the first one left out."""
    return float(above) if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))


@lru_cache(maxsize=2)
def _trie(model: bytes, sharpness: float) -> PieceTrie:
    return PieceTrie(vocabulary(model), sharpness)


def _as_bytes(pieces: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Replace characters that have no piece by the pieces of their bytes."""
    alone = np.flatnonzero(pieces >= words.size)
    if not len(alone):
        return pieces
    points, which = np.unique(pieces[alone] - words.size, return_inverse=True)
    content = [[words.byte_ids[b] for b in chr(p).encode()] for p in points.tolist()]
    sizes = np.ones(len(pieces), np.int64)
    sizes[alone] = np.array([len(c) for c in content])[which]
    out = np.repeat(pieces, sizes)
    at = (np.cumsum(sizes) - sizes)[alone]
    for byte in range(4):
        has = np.flatnonzero(sizes[alone] > byte)
        out[at[has] + byte] = np.array([c[byte] if len(c) > byte else 0 for c in content])[which[has]]
    return out


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, words: Vocabulary):
        content = [b""] * words.size
        for piece, i in words.ids.items():
            content[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(words.byte_ids):
            content[i] = bytes([value])
        self.sizes = np.array([len(c) for c in content])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.content = np.frombuffer(b"".join(content), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of some pieces, without the space that the model puts in front."""
        sizes = self.sizes[ids]
        place = np.cumsum(sizes) - sizes
        return self.content[np.repeat(self.starts[ids] - place, sizes) + np.arange(sizes.sum())].tobytes()[1:]


def pack_ids(ids: np.ndarray) -> bytes:
    """Piece ids as little-endian 16-bit numbers."""
    return ids.astype("<u2").tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u2").astype(np.int64)


def sample_segmentations(
    documents: DataFrame,
    model: bytes,
    samples: int = SAMPLES,
    sharpness: float = SHARPNESS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw up to ``samples`` distinct segmentations of every whole text.

    ``model`` is the content of a SentencePiece BPE model file. The noise of a
    row depends on ``seed`` and the row's id alone, so results repeat however
    the rows are spread; rows with equal id and text get equal samples.

    Returns one row per sample: ``doc_id``, ``sample`` (from 1), ``n_pieces``,
    ``log_probability`` of the segmentation, ``log_inclusion`` (log of the
    chance to be among the samples, given the first value left out; 0 where a
    text has no further segmentation), ``restored`` (whether decoding gives the
    text again) and ``piece_ids`` (see ``unpack_ids``). A null or empty text has
    one segmentation, without pieces. Null ids stay null and share one seed.
    """
    if vocabulary(model).size > 1 << 16:
        raise ValueError("piece ids are packed into 16 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trie = vocabulary(model), _trie(model, sharpness)
        decoder = Decoder(words)
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for group in text_groups(batch.column(1), GROUP_CHARACTERS):
                cut = [words.units(text) for text in group]
                numbers = {unit: n for n, unit in enumerate(dict.fromkeys(chain.from_iterable(cut)))}
                lattice = Lattice(trie, list(numbers))
                texts = [np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)) for own in cut]
                keys = [next(ids) for _ in group]
                seeds = np.array([((key or 0) + (seed << 32)) & (2**64 - 1) for key in keys], np.uint64)
                rows = []
                for key, text, ways in zip(keys, group, sample_ways(lattice, texts, samples, seeds)):
                    plain = text.replace(SPACE, " ").encode()
                    for place, (edges, chance, inclusion) in enumerate(ways, 1):
                        pieces = _as_bytes(lattice.piece[edges], words)
                        restored = decoder.decode(pieces) == plain
                        # Rounded, so that sums do not show in which order they were made.
                        chances = round(chance, 6) + 0.0, round(inclusion, 6) + 0.0
                        rows.append((key, place, len(pieces), *chances, restored, pack_ids(pieces)))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.binary()]
                names = [part.split()[0] for part in _SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, _SCHEMA)


def run_sample_segmentations(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Sampled segmentations of the ``documents`` table in ``folder``."""
    return sample_segmentations(spark.read.parquet(f"{folder}/documents.parquet"), read_model(model_file))
