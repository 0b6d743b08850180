"""Licence statements in files, found through an index of their rarest words.

The index leads from a word to the statements that have it, and to its position
there. It holds the two words of each key phrase with the highest inverse
document frequency, counted over all files. A file's words are looked up in it;
where both words of a phrase are the right number of words apart, the key phrase
is compared word by word. Of the whole statement a share is enough. Common words
are never looked up, so the work hardly grows with the number of statements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.license_texts import PHRASES, STATEMENTS
from palaestra.llm.texts import ALPHANUMERIC, PrefixHash, Texts, chunks, lower_ascii, word_spans

COVERAGE = 0.6
#: Score of a text that has a phrase but no statement.
PHRASE_SCORE = 0.1
RARE_WORDS = 2
#: So many template words are compared at once.
BLOCK_WORDS = 1 << 20
_COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts as hashes, and the first word of each text."""
    texts = Texts(texts.first, lower_ascii(texts.data), texts.offsets)
    starts, ends, first = word_spans(texts, ALPHANUMERIC)
    return PrefixHash(texts.data)(starts, ends), first


def _ranges(first: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges end to end, each with the number of its range."""
    which = np.repeat(np.arange(len(lengths)), lengths)
    return which, np.arange(len(which)) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


class Template:
    """The word hashes of a statement, and where its key phrase lies in it."""

    def __init__(self, label: str, statement: str, phrase: str, is_base: bool = False):
        self.label, self.is_base = label, is_base
        self.words, key = _words(Texts.of([statement]))[0], _words(Texts.of([phrase]))[0]
        places = [i for i in range(len(self.words) - len(key) + 1) if (self.words[i : i + len(key)] == key).all()]
        if not len(key) or not places:
            raise ValueError(f"the statement for {label!r} must hold its key phrase {phrase!r}")
        self.low = places[0]
        self.high = self.low + len(key)


class TemplateIndex:
    """Postings from the rarest words of key phrases to templates and positions."""

    def __init__(self, templates: list[Template], holders: dict[int, int]):
        self._words = np.concatenate([t.words for t in templates])
        self.sizes = np.array([len(t.words) for t in templates])
        self._begins = np.cumsum(self.sizes) - self.sizes
        self.low = np.array([t.low for t in templates])
        self.high = np.array([t.high for t in templates])
        postings = []
        for number, template in enumerate(templates):
            # The fewer files hold a word, the higher its inverse document frequency.
            key = range(template.low, template.high)
            rarest = sorted(key, key=lambda i: (holders.get(int(template.words[i]), 0), i))[:RARE_WORDS]
            postings += [(int(template.words[i]), number, i) for i in rarest]
        postings.sort()
        self._rare, begins = np.unique(np.array([p[0] for p in postings], np.uint64), return_index=True)
        self._bounds = np.append(begins, len(postings))
        self._template = np.array([p[1] for p in postings])
        self._position = np.array([p[2] for p in postings])
        self._needed = np.bincount(self._template, minlength=len(templates))

    def _meet(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Templates, and where they would start, for which all looked-up words stand at their relative positions."""
        word = np.minimum(np.searchsorted(self._rare, hashes), len(self._rare) - 1)
        places = np.flatnonzero(self._rare[word] == hashes)
        begins = self._bounds[word[places]]
        which, posting = _ranges(begins, self._bounds[word[places] + 1] - begins)
        # A start may lie before the first word, where the text has only the rest of a statement.
        shift, count = int(self.sizes.max()), len(self.sizes)
        starts = places[which] - self._position[posting] + shift
        met, words = np.unique(starts * count + self._template[posting], return_counts=True)
        met = met[words == self._needed[met % count]]
        return met % count, met // count - shift

    def _agreeing(self, hashes, template, start, span, within) -> np.ndarray:
        """How many words of each template's ``span`` stand at their places, inside the words ``within``."""
        counts = np.zeros(len(template), np.int64)
        step = max(1, BLOCK_WORDS // int(self.sizes.max()))
        for a in range(0, len(template), step):
            part = slice(a, a + step)
            which, position = _ranges(span[0][part], (span[1] - span[0])[part])
            at = start[part][which] + position
            inside = (at >= within[0][part][which]) & (at < within[1][part][which])
            same = hashes[np.where(inside, at, 0)] == self._words[self._begins[template[part]][which] + position]
            counts[part] = np.bincount(which[inside & same], minlength=len(template[part]))
        return counts

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, template, word number of the key phrase and share of the statement, wherever a key phrase stands."""
        template, start = self._meet(hashes)
        low, high = self.low[template], self.high[template]
        text = np.searchsorted(first, start + low, "right") - 1
        fits = (text >= 0) & (start + high <= first[text + 1])
        template, start, text, low, high = (x[fits] for x in (template, start, text, low, high))
        within = first[text], first[text + 1]
        whole = self._agreeing(hashes, template, start, (low, high), within) == high - low
        template, start, text, low = (x[whole] for x in (template, start, text, low))
        within = first[text], first[text + 1]
        sizes = self.sizes[template]
        share = self._agreeing(hashes, template, start, (np.zeros_like(sizes), sizes), within) / sizes
        return text, template, start + low - within[0], share


def _holders(rows: DataFrame, templates: list[Template]) -> dict[int, int]:
    """For each word of the templates' key phrases, how many texts hold it."""
    wanted = np.unique(np.concatenate([t.words[t.low : t.high] for t in templates]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for texts in chunks(batch.column(1)):
                hashes, first = _words(texts)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = np.flatnonzero(wanted[place] == hashes)
                text = np.searchsorted(first, hit, "right") - 1
                pairs = np.unique(text * len(wanted) + place[hit])
                total += np.bincount(pairs % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(wanted)), pa.int32()), pa.array(total)], ["word", "texts"])

    counted = rows.mapInArrow(run, "word int, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {int(wanted[r.word]): r.texts for r in counted.collect()}


def find_licenses(
    documents: DataFrame,
    phrases: tuple = PHRASES,
    statements: tuple = STATEMENTS,
    coverage: float = COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find licence phrases and statements in every whole text.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; case is ignored for A-Z. They are compared by 64-bit hashes.
    ``phrases`` are pairs of a label and a phrase. ``statements`` have a label, a
    statement of any length, up to a whole licence text, and a key phrase out of
    it that must stand word by word; several may have the same label.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of all ``phrases``), ``first_word`` and ``last_word`` (smallest and largest
    word number where one starts, from 0; null without any), ``base_labels``
    (of the phrases), ``labels`` (also those of ``statements`` found with at
    least ``coverage`` of their words in place; both sorted, joined by commas)
    and ``score`` (the largest share of a statement found, at least 0.1 with a
    phrase, 0 without any). Null and empty texts have no words and no labels.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    templates = [Template(label, phrase, phrase, is_base=True) for label, phrase in phrases]
    templates += [Template(*parts) for parts in statements]
    index = TemplateIndex(templates, _holders(rows, templates))
    base = np.array([t.is_base for t in templates])

    def scan(texts: Texts) -> list[pa.Array]:
        hashes, first_words = _words(texts)
        text, template, start, share = index.find(hashes, first_words)
        count = len(texts)
        is_base = base[template]
        places = np.bincount(text[is_base], minlength=count)
        first, last = np.full(count, 2**62), np.full(count, -1)
        np.minimum.at(first, text[is_base], start[is_base])
        np.maximum.at(last, text[is_base], start[is_base])
        score = np.where(places > 0, PHRASE_SCORE, 0.0)
        np.maximum.at(score, text[~is_base], share[~is_base])
        named: dict[int, tuple[set, set]] = {}
        held = is_base | (share >= coverage)
        for pair in np.unique(text[held] * len(templates) + template[held]).tolist():
            found = templates[pair % len(templates)]
            base_labels, all_labels = named.setdefault(pair // len(templates), (set(), set()))
            all_labels.add(found.label)
            if found.is_base:
                base_labels.add(found.label)
        joined = [tuple(",".join(sorted(x)) for x in named.get(t, ((), ()))) for t in range(count)]
        return [
            pa.array(np.diff(first_words)),
            pa.array(places),
            pa.array(first, mask=places == 0),
            pa.array(last, mask=places == 0),
            pa.array([j[0] for j in joined]),
            pa.array([j[1] for j in joined]),
            pa.array(score),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _COLUMNS.split(", ")]
        for batch in batches:
            for texts in chunks(batch.column(1)):
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *scan(texts)], names)

    return rows.mapInArrow(run, _COLUMNS)


def run_find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in the ``documents`` table in ``folder``."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
