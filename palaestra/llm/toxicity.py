"""A convolutional classifier for toxic texts.

Words become small vectors through a hashed table, which also holds the
beginnings of words, so that inflected and unseen forms are known by their stem.
Filters of several widths
run over each text, the largest answer of every filter is kept, and a logistic
layer turns these into a score. The network learns from every labelled text: in
each pass, all tasks train their own copy on the texts they hold, and the mean of
the copies goes into the next pass. It then scores every whole text where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch
from palaestra.llm.texts import ALPHANUMERIC, PrefixHash, Texts, chunks, lower_ascii, word_spans

BUCKETS = 1 << 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
STEM_BYTES = (4, 5, 6, 7)
PASSES = 5
THRESHOLD = 0.7
_SEED = 5
_TEXTS_AT_ONCE = 256
#: Weights that are averaged in one group.
_BLOCK = 4096
#: Raw scores are counted in steps of one part in so many.
_STEPS = 256


class WordIds:
    """Hashed numbers of the words of some texts and of their beginnings, with the first word of each text."""

    def __init__(self, texts: Texts):
        data = lower_ascii(texts.data)
        starts, ends, self.first = word_spans(Texts(texts.first, data, texts.offsets), ALPHANUMERIC)
        hashes = PrefixHash(data)
        parts = [hashes(starts, ends)]
        parts += [hashes(starts, np.minimum(starts + size, ends)) + np.uint64(size) for size in STEM_BYTES]
        self.words = np.stack([(p % np.uint64(BUCKETS)).astype(np.int32) for p in parts], 1)


    def part(self, low: int, high: int) -> WordIds:
        """The same for some of the texts."""
        own = object.__new__(WordIds)
        own.first = self.first[low : high + 1] - self.first[low]
        own.words = self.words[self.first[low] : self.first[min(high, len(self.first) - 1)]]
        return own

    def parts(self) -> Iterator[tuple[int, WordIds]]:
        """Runs of texts small enough to work on at once, each with the number of its first text."""
        for low in range(0, len(self.first) - 1, _TEXTS_AT_ONCE):
            yield low, self.part(low, low + _TEXTS_AT_ONCE)


class ToxicityModel:
    """Word vectors, filters and the output layer, with thresholds by language."""

    def __init__(self) -> None:
        noise = np.random.default_rng(_SEED)
        self.vectors = noise.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [
            (noise.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) / w).astype(np.float32) for w in WIDTHS
        ]
        for taps in self.filters:
            taps[:, 0] = np.abs(taps[:, 0]) + 0.3
        self.bias = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.output = np.full(FILTERS * len(WIDTHS), 0.2, np.float32)
        self.level = np.float32(-1.0)
        self.shift = 0.0
        self.thresholds: dict[str, float] = {}

    def start_from(self, held: np.ndarray, texts: np.ndarray) -> None:
        """Let the first part of each word's vector be how much likelier toxic texts hold it.

        ``held`` has the number of clean and of toxic texts with each word, ``texts`` the number of all.
        """
        clean, toxic = [(h + 1) / (max(n, 1) + 2) for h, n in zip(held, texts)]
        self.vectors[:, 0] = np.clip(np.log(toxic / clean) * np.minimum(held.sum(0) / 10, 1), -3, 3)

    def _parts(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, *self.bias, self.output]

    def weights(self) -> np.ndarray:
        """All trained numbers in one row."""
        return np.concatenate([*(p.ravel() for p in self._parts()), [self.level]]).astype(np.float32)

    def add(self, change: np.ndarray) -> None:
        """Change all trained numbers, which are in the order of ``weights``."""
        low = 0
        for part in self._parts():
            part += change[low : low + part.size].reshape(part.shape)
            low += part.size
        self.level = np.float32(self.level + change[low])

    def _word_vectors(self, words: np.ndarray) -> np.ndarray:
        """The mean vector of each word and its beginnings."""
        total = self.vectors[words[:, 0]]
        for part in range(1, words.shape[1]):
            total += self.vectors[words[:, part]]
        return total / words.shape[1]

    def _answers(self, vectors: np.ndarray, first: np.ndarray) -> tuple[list, np.ndarray]:
        """For each width the filter answers at every word, and their largest per text."""
        count = len(first) - 1
        pooled = np.zeros((count, FILTERS * len(WIDTHS)), np.float32)
        answers = []
        filled = np.flatnonzero(np.diff(first) > 0)
        for k, width in enumerate(WIDTHS):
            own = vectors @ self.filters[k][0]
            for tap in range(1, width):
                own[:-tap] += vectors[tap:] @ self.filters[k][tap]
                # Windows that would reach into the next text must not win.
                own[first[1:][np.diff(first) >= tap] - tap] = -np.inf
            if len(filled):
                best = np.maximum.reduceat(own, first[filled], axis=0) + self.bias[k]
                pooled[filled, k * FILTERS : (k + 1) * FILTERS] = np.maximum(best, 0)
            answers.append(own)
        return answers, pooled

    def raw_scores(self, ids: WordIds) -> np.ndarray:
        pooled = [self._answers(self._word_vectors(part.words), part.first)[1] for _, part in ids.parts()]
        return np.concatenate(pooled) @ self.output + self.level

    def scores(self, ids: WordIds) -> np.ndarray:
        """Scores from 0 to 1, calibrated so that ``THRESHOLD`` divides the classes best."""
        raw = self.raw_scores(ids).astype(float) + self.shift
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def fit(self, texts: Iterator[tuple[WordIds, np.ndarray]], toxic_share: float, rate: float = 0.02, batch: int = 32) -> int:
        """Train on some texts and their labels by Adam-scaled gradient steps; only winning words pass a gradient on.

        Both classes weigh the same, given the share of toxic texts. Returns the number of texts.
        """
        noise = np.random.default_rng(_SEED + 1)
        count = 0
        shares = [self.output, *self.filters, *self.bias]
        moments = [(np.zeros_like(s), np.zeros_like(s)) for s in shares]
        steps = 0
        for ids, labels in texts:
            count += len(labels)
            weight = np.where(labels == 1, 0.5 / max(toxic_share, 1e-3), 0.5 / max(1 - toxic_share, 1e-3))
            order = noise.permutation(len(labels))
            for low in range(0, len(order), batch):
                rows = order[low : low + batch]
                parts = [ids.words[ids.first[r] : ids.first[r + 1]] for r in rows]
                first = np.append(0, np.cumsum([len(p) for p in parts]))
                words = np.concatenate(parts)
                vectors = self._word_vectors(words)
                answers, pooled = self._answers(vectors, first)
                chance = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.level, -30, 30)))
                error = ((chance - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
                slopes = [pooled.T @ error + 1e-4 * self.output]
                of_filters = [np.zeros_like(f) for f in self.filters]
                of_bias = [np.zeros_like(b) for b in self.bias]
                back = np.outer(error, self.output) * (pooled > 0)
                for k, width in enumerate(WIDTHS):
                    for text in np.flatnonzero(np.diff(first) >= width).tolist():
                        slope = back[text, k * FILTERS : (k + 1) * FILTERS]
                        if not slope.any():
                            continue
                        won = first[text] + answers[k][first[text] : first[text + 1]].argmax(0)
                        of_bias[k] += slope
                        for tap in range(width):
                            of_filters[k][tap] += vectors[won + tap].T * slope
                            change = rate * 10 * (self.filters[k][tap] * slope).T
                            np.subtract.at(self.vectors, words[won + tap], change[:, None] / words.shape[1])
                slopes += of_filters + of_bias
                steps += 1
                self.level -= np.float32(rate * error.sum() * 10)
                for share, slope, (mean, square) in zip(shares, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    share -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-6)
        return count

    def calibrate(self, counts: pd.DataFrame) -> None:
        """Shift the scores so that ``THRESHOLD`` has the best F1, and find each language's own threshold.

        ``counts`` has the number of ``toxic`` and of ``clean`` texts for each
        ``lang`` and ``raw`` score. A language keeps the common threshold unless
        its own is clearly better.
        """
        common = _best_cut(counts)
        self.shift = np.log(THRESHOLD / (1 - THRESHOLD)) - common
        for language, own in counts.groupby("lang"):
            if own.toxic.sum() >= 50 and own.clean.sum() >= 50:
                cut = _best_cut(own)
                if _f1(own, cut) > _f1(own, common) + 0.02:
                    self.thresholds[language] = float(1 / (1 + np.exp(-cut - self.shift)))


def _f1(counts: pd.DataFrame, cut: float) -> float:
    said = counts[counts.raw >= cut]
    return 2 * said.toxic.sum() / max(said.toxic.sum() + said.clean.sum() + counts.toxic.sum(), 1)


def _best_cut(counts: pd.DataFrame) -> float:
    """The middle of the widest gap in scores among cuts with the best F1."""
    ranked = counts.groupby("raw")[["toxic", "clean"]].sum().sort_index(ascending=False)
    right = ranked.toxic.cumsum().to_numpy()
    f1 = 2 * right / (right + ranked.clean.cumsum().to_numpy() + right[-1])
    raw = ranked.index.to_numpy()
    below = np.append(raw[1:], raw[-1] - 1)
    good = np.flatnonzero(f1 >= f1.max() - 0.003)
    at = good[np.argmax((raw - below)[good])]
    return float((raw[at] + below[at]) / 2)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WordIds, np.ndarray]]:
    """The words and labels of ``text`` and ``toxic``, some texts at a time."""
    for batch in batches:
        labels = batch.column("toxic").to_numpy()
        for texts in chunks(batch.column("text")):
            yield WordIds(texts), labels[texts.first : texts.first + len(texts)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each word stands; word -1 stands for the texts themselves."""
    held = np.zeros((2, BUCKETS + 1), np.int64)
    for ids, labels in _labelled(batches):
        held[:, -1] += np.bincount(labels, minlength=2)
        for low, part in ids.parts():
            text = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
            pairs = np.unique(text[:, None] * BUCKETS + part.words)
            of = labels[low + pairs // BUCKETS]
            for kind in (0, 1):
                held[kind, :-1] += np.bincount(pairs[of == kind] % BUCKETS, minlength=BUCKETS)
    found = np.flatnonzero(held.any(0))
    words = np.where(found == BUCKETS, -1, found)
    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(held[0, found]), pa.array(held[1, found])], ["word", "clean", "toxic"])


def _own_training(model: ToxicityModel, toxic_share: float) -> Callable:
    """Train a copy of the model on the texts of a task; gives what changed, in blocks, times the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(model)
        count = own.fit(_labelled(batches), toxic_share)
        if count:
            change = (own.weights() - model.weights()) * np.float32(count)
            blocks = [change[low : low + _BLOCK].tobytes() for low in range(0, len(change), _BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "change"]
            )

    return run


def _add_changes(changes: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(c.as_buffer(), np.float32) for c in changes["change"]], axis=0, dtype=np.float64)
    return pa.table({"block": changes["block"][:1], "change": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> ToxicityModel:
    """Train on every labelled text.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with nulls or
    without a text are left out. The labelled texts are written once and read in
    each pass. Only counts and weights, whose number does not depend on the
    texts, come to the driver. Without rows of both classes, the model keeps its
    starting weights.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
        F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("lang"),
    )
    # Sorted by id whatever their number, so that the same texts train the same model.
    found = texts.join(known.hint("merge"), "doc_id").select("text", "lang", "toxic")
    found = Scratch(documents.sparkSession, "toxicity").keep(found)
    model = ToxicityModel()
    words = found.select("text", "toxic").mapInArrow(_count_words, "word long, clean long, toxic long")
    words = words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    held = np.zeros((2, BUCKETS + 1), np.int64)
    held[:, words.word] = words[["clean", "toxic"]].to_numpy().T
    count = held[:, -1]
    if not count.all():
        return model
    model.start_from(held[:, :-1], count)
    for _ in range(PASSES):
        changes = found.select("text", "toxic").mapInArrow(_own_training(model, count[1] / count.sum()), "block int, change binary")
        total = changes.groupBy("block").applyInArrow(_add_changes, "block int, change binary").toArrow().sort_by("block")
        model.add(np.frombuffer(b"".join(total["change"].to_pylist()), np.float32) / np.float32(count.sum()))
    model.calibrate(_count_scores(found, model).toPandas())
    return model


def _count_scores(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    """The number of clean and toxic texts for each language and raw score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [model.raw_scores(WordIds(texts)) for texts in chunks(batch.column("text"))]
            if raw:
                steps = np.round(np.clip(np.concatenate(raw).astype(float), -30, 30) * _STEPS) / _STEPS
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(steps), batch.column("toxic")], ["lang", "raw", "toxic"])

    scored = labelled.mapInArrow(run, "lang string, raw double, toxic int")
    return scored.groupBy("lang", "raw").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Score every whole text.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1; from the text
    alone), ``predicted`` (1 from the common threshold on) and ``rejected``
    (whether the score reaches the threshold of the row's language; languages
    unknown to the model have the common one). Null and empty texts get the
    score of a text without words.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.scores(WordIds(texts)) for texts in chunks(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(scores))], ["doc_id", "lang", "score"]
            )

    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(language_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    threshold = F.lit(THRESHOLD)
    for language, own in model.thresholds.items():
        threshold = F.when(F.col("lang") == language, own).otherwise(threshold)
    return (
        rows.mapInArrow(run, "doc_id long, lang string, score double")
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
        .withColumn("rejected", F.col("score") >= threshold)
        .drop("lang")
    )


def without_toxic(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """The rows whose texts stay below their language's threshold, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    # Only the answers come back from Python; the texts stay where they are.
    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array, languages: pa.Array) -> pa.Array:
        model = shared.value
        scores = [model.scores(WordIds(some)) for some in chunks(texts)]
        limits = np.array([model.thresholds.get(x or "", THRESHOLD) for x in languages.to_pylist()])
        return pa.array(np.concatenate([*scores, []]) < limits)

    return documents.where(accepted(F.col(text_column), F.col(language_column).cast("string")))


def held_out(id_column: str = "doc_id"):
    """Whether a row belongs to the third of ids that never train a model."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table in ``folder``, learnt from its ``labels`` table.

    A third of the ids is held out of training, so that the scores there show
    how well the model does on new texts.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(documents, labels.where(~held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "rejected")
