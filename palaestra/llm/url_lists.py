"""Captures checked against URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The host of a URL as it is found in pages: with characters that no strict parser
# takes, or without a scheme. User names and ports are left out; addresses of other
# kinds, such as "mailto:", have no host.
_SCHEME = "[a-z][a-z0-9+.-]*:"
_HOST = (
    rf"(?i)^\s*(?:https?:[/\\]*|(?:{_SCHEME})?//|(?!{_SCHEME}(?!\d)))"
    r"(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^/?#:\\\s]*)"
)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list entries into the intervals during which they hold.

    ``changes`` has one row per change: ``list_name``, ``domain``, ``changed_on``
    (date) and ``listed`` (true: added, false: removed). An entry holds from the
    day it is added up to the day before it is removed. Of several changes of an
    entry on one day, adding wins. Rows with nulls are left out.

    Returns ``list_name``, ``domain``, ``since`` and ``until`` (exclusive; null
    while the entry still holds); intervals of one entry never overlap.
    """
    entry = ("list_name", "domain")
    days = (
        changes.select(
            "list_name",
            _plain_host(F.col("domain")).alias("domain"),
            F.col("changed_on").cast("date").alias("since"),
            F.col("listed").cast("boolean").alias("listed"),
        )
        .dropna()
        .groupBy(*entry, "since")
        .agg(F.max("listed").alias("listed"))
    )
    # One row per entry and day at most, so no window holds more than the calendar.
    order = Window.partitionBy(*entry).orderBy("since")
    turns = days.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return turns.withColumn("until", F.lead("since").over(order)).where("listed").select(*entry, "since", "until")


def _plain_host(host: Column) -> Column:
    return F.lower(F.rtrim(F.regexp_replace(host, r"^\*?\.|\.$", "")))


def check_captures(
    captures: DataFrame,
    changes: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Judge every capture by the list entries that held on the day of its fetch.

    An entry for a domain also covers the hosts below it. A capture meets only
    the intervals of its own domains and month, so neither a busy host nor a
    long list brings all pairs together.

    Returns one row per distinct capture: ``page_id``, ``url``, ``fetched_at``,
    ``host``, ``lists`` (names of the lists that hold it, sorted, joined by
    commas), ``domain`` (the longest listed domain, null without any) and
    ``allowed``. Captures without a readable host or a time are on no list, and
    are allowed. Repeated rows count once.
    """
    key = ("page_id", "url", "fetched_at")
    pages = captures.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(time_column).alias("fetched_at")
    ).distinct()
    pages = pages.withColumn("host", F.nullif(_plain_host(F.regexp_extract("url", _HOST, 1)), F.lit("")))
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    asked = pages.where("host is not null and fetched_at is not null").select(
        *key,
        F.to_date("fetched_at").alias("day"),
        F.trunc("fetched_at", "month").alias("month"),
        F.explode(above).alias("domain"),
    )
    intervals = validity_intervals(changes)
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    ended = intervals.where("until is not null").withColumn("month", F.explode(months))
    # An entry has one interval at most that has not ended, so these need no month.
    lasting = intervals.where("until is null").drop("until")
    held = (
        asked.join(ended, ["domain", "month"])
        .where("day >= since and day < until")
        .select(*key, "domain", "list_name")
        .unionByName(asked.join(lasting, "domain").where("day >= since").select(*key, "domain", "list_name"))
    )
    found = held.groupBy(*key).agg(
        F.array_join(F.sort_array(F.collect_set("list_name")), ",").alias("lists"),
        F.max(F.struct(F.length("domain").alias("size"), "domain")).alias("longest"),
    )
    found = found.select(*(F.col(c).alias(f"found_{c}") for c in key), "lists", "longest")
    same = [F.col(c).eqNullSafe(F.col(f"found_{c}")) for c in key]
    return pages.join(found, same, "left").select(
        *key,
        "host",
        F.coalesce("lists", F.lit("")).alias("lists"),
        F.col("longest.domain").alias("domain"),
        F.col("lists").isNull().alias("allowed"),
    )
