"""Texts that hold questions of a benchmark, also with other numbers, names or units.

Texts and questions are reduced to templates: a number, a name (capitalised words
in a row) or a unit behind a number becomes a placeholder of its kind. At the start
of a sentence any word is capitalised, so there only words that are no common ones
pass for names, and questions are also searched with these words as they are.
Windows of templates are joined by hash. Where most of a question's windows stand
near each other in a text, the values behind the placeholders are compared: a
re-parameterised question puts the same new value wherever the old one stood.

All of this is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.llm.scratch import Scratch

WINDOW = 8
COVERAGE = 0.5
# Rows up to which a table of ids or hashes is sent to every task: a few megabytes.
SENT_ROWS = 200_000
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons "
    "pound pounds ounce ounces ml l liter liters litre litres gallon gallons s sec second seconds min minute "
    "minutes h hour hours day days week weeks month months year years meter meters metre metres kilometer "
    "kilometers kilometre kilometres percent degree degrees dollar dollars cent cents euro euros"
).split()
# Words that are no names where they start a sentence.
COMMON = (
    "a about after all also although an and another any are as at because before both but by can could did do does "
    "during each either every few for from had has have he her here his how i if in is it its many most much my "
    "neither no not now of on once one only or our she should since so some such than that the their then there these "
    "they this those though through to under until was we were what when where whether which while who whom whose why "
    "with without would yet you your"
).split()
_NAME = rf"(?=\p{{Lu}})(?!(?:{'|'.join(w.capitalize() for w in COMMON)})(?![\p{{L}}\p{{M}}]))\p{{Lu}}[\p{{L}}\p{{M}}]*+"
_JOINT = "[ '’-]"
# The possessive repetition keeps long rows of capitalised words off the stack.
# Words in lower case come first, as most tokens are such.
_TOKEN = (
    r"\p{Ll}[\p{L}\p{M}]*+|\d+(?:[.,]\d+)*|"
    rf"{_NAME}(?:{_JOINT}{_NAME})*+|\p{{L}}[\p{{L}}\p{{M}}]*+|[.!?]+"
)


def _tokens(rows: DataFrame) -> DataFrame:
    """Put ``raw`` (numbers, names, words and sentence ends) in the place of ``text``."""
    raw = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TOKEN), F.lit(0))
    return rows.withColumn("raw", raw).drop("text")


def _template(names_at_starts: bool = True) -> Column:
    """The template of ``raw``, with or without names where sentences start."""

    def placeholder(token: Column, place: Column) -> Column:
        before = F.get("raw", place - 1)
        lower = F.lower(token)
        inside = before >= ":"
        # Among tokens, marks and digits sort before ":" and letters behind it.
        return (
            F.when(token < "0", ".")
            .when(token < ":", "#number")
            .when((before >= "0") & (before < ":") & lower.isin(UNITS), "#unit")
            .when((token != lower) & (inside | ~lower.isin(COMMON) if names_at_starts else inside), "#name")
            .otherwise(lower)
        )

    return F.transform("raw", placeholder)


def _windows(template: str) -> Column:
    """Hash of each window of the template; none for shorter templates."""
    places = F.sequence(F.lit(1), F.size(template) - WINDOW + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(template, i, WINDOW)))
    return F.when(F.size(template) >= WINDOW, hashes)


def _readings(items: DataFrame) -> DataFrame:
    """Each window of the questions with the hashes under which texts may hold it.

    A word that starts a sentence in the question may stand inside one in the
    text, and the first word of a window may start a sentence there.
    """
    plain = F.size(F.filter(F.slice("literal", F.col("place") + 1, WINDOW), lambda t: ~t.startswith("#") & (t != ".")))
    places = F.when(F.size("raw") >= WINDOW, F.sequence(F.lit(0), F.size("raw") - WINDOW))
    rows = items.withColumn("literal", _template(names_at_starts=False)).withColumn("place", F.explode(places))
    rows = rows.where(plain >= WINDOW // 2)
    hashes = []
    for template in ("template", "literal"):
        window = F.slice(template, F.col("place") + 1, WINDOW)
        first = F.get(window, F.lit(0))
        may_start = (first >= ":") & ~first.isin(COMMON)
        hashes += [
            F.xxhash64(window),
            F.xxhash64(F.when(may_start, F.concat(F.array(F.lit("#name")), F.slice(window, 2, WINDOW))).otherwise(window)),
        ]
    return rows.select("item_id", "place", F.explode(F.array_distinct(F.array(*hashes))).alias("window"))


def _small(rows: DataFrame) -> DataFrame:
    """Have a stored table sent to every task if a count shows that it is small."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    coverage: float = COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the benchmark questions that each whole text holds.

    ``benchmark`` has ``item_id`` and ``text``. A question is found where at
    least ``coverage`` of its windows of eight tokens stand near each other in a
    text, also with words added or left out between them, and its values are
    replaced consistently. Only windows with at
    least four plain words count; a question without any cannot be told from
    other texts and is not searched.

    Returns one row per text and question found: ``doc_id``, ``item_id``,
    ``coverage`` (share of the windows found) and ``changed_values`` (how many
    distinct values differ; 0 for a literal copy). Null and empty texts hold
    nothing; rows with null ids are left out, and repeated rows count once.
    """
    scratch = Scratch(documents.sparkSession, "contamination")
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.where("doc_id is not null")
    items = _tokens(benchmark.select("item_id", "text").where("item_id is not null").distinct())
    items = items.withColumn("template", _template())
    windows = scratch.keep(_readings(items))
    totals = windows.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    totals = totals.join(items.select("item_id", F.size("raw").alias("reach")), "item_id")

    asked = _tokens(rows).withColumn("template", _template())
    asked = asked.select("doc_id", F.posexplode(_windows("template")).alias("at", "window"))
    runs = asked.join(_small(windows), "window").groupBy("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift"))
    runs = runs.agg(F.collect_set("place").alias("places")).join(totals, "item_id")
    # Distances up to a question's length apart share at least one of these overlapping ranges.
    span = F.floor(F.col("shift") / F.col("reach"))
    near = runs.withColumn("span", F.explode(F.array(span, span + 1))).groupBy("doc_id", "item_id", "windows", "span")
    near = near.agg(F.sort_array(F.collect_list(F.struct(F.size("places").alias("found"), "shift", "places")), False).alias("runs"))
    found = F.size(F.array_distinct(F.flatten("runs.places")))
    near = near.withColumn("coverage", found / F.col("windows")).where(F.col("coverage") >= coverage)
    near = scratch.keep(near.select("doc_id", "item_id", "coverage", "runs"))

    item = items.select("item_id", F.col("raw").alias("asked"), F.col("template").alias("asked_template"))
    pairs = _tokens(rows.join(_small(near), "doc_id")).join(item, "item_id")

    def value(i: Column) -> Column:
        """What stands at a place of the question and, by the longest run over it, in the text."""
        over = F.filter("runs", lambda run: F.exists(run["places"], lambda p: (p <= i) & (i < p + WINDOW)))
        words = lambda token: F.split(F.lower(token), _JOINT)
        starts = F.coalesce(F.get("asked", i - 1) < ":", F.lit(True)) & (F.get("asked", i) >= ":")
        new = F.get("raw", i + F.get(over, F.lit(0))["shift"])
        return F.struct(words(F.get("asked", i)).alias("old"), words(new).alias("new"), starts.alias("starts"))

    places = F.filter(F.sequence(F.lit(0), F.size("asked") - 1), lambda i: F.get("asked_template", i).startswith("#"))
    values = F.filter(F.transform(places, value), lambda v: v["new"].isNotNull())
    pairs = pairs.select("doc_id", "item_id", "coverage", F.array_distinct(values).alias("values"))
    differs = lambda v: F.size(F.array_except(v["old"], v["new"])) > 0
    # A word that starts a sentence may be no name: left as it is, it says nothing about the others.
    telling = F.filter("values", lambda v: differs(v) | ~v["starts"])
    clash = F.exists(
        telling,
        lambda v: F.exists(telling, lambda w: (v["old"] == w["old"]) & ~F.arrays_overlap(v["new"], w["new"])),
    )
    changed = F.size(F.array_distinct(F.transform(F.filter("values", differs), lambda v: v["old"]))).alias("changed_values")
    found = pairs.where(~clash).select("doc_id", "item_id", "coverage", changed)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.min("changed_values").alias("changed_values")
    )


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Questions of the ``benchmark`` table that the ``documents`` table in ``folder`` holds."""
    return find_contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
