"""Merging of half-open intervals per key, in two levels to bound task size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merge_level(df: DataFrame, keys: list[str], extra_sum: str | None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0)
    )
    grouped = flagged.withColumn(
        "_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    if extra_sum:
        aggs.append(F.sum(extra_sum).alias(extra_sum))
    return grouped.groupBy(*keys, "_grp").agg(*aggs).drop("_grp")


def merge_intervals(
    df: DataFrame, key: str, bucket: Column, count_col: str | None = None
) -> DataFrame:
    """Merge overlapping or touching ``[start, end)`` intervals per ``key``.

    First within (key, bucket), typically the day or month of ``start``, and
    then across buckets on the already-merged spans. A key with a large share
    of the rows is thus spread over its buckets; the second level only sees
    a few spans per bucket. ``count_col``, if given, is summed over the
    merged intervals.
    """
    first = _merge_level(df.withColumn("_bucket", bucket), [key, "_bucket"], count_col)
    return _merge_level(first.drop("_bucket"), [key], count_col)
