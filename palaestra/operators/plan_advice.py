"""The cheapest plans that would have covered a member's visits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaestra.schemas import SUM_MONEY
from palaestra.sources.tables import club_tables

_BOUGHT = "member_id long, visit_days long, cents long, purchases array<struct<start_date: date, subscription_type_id: long>>"


def useful_plans(subscription_types: DataFrame) -> list[tuple[int, int, int]]:
    """Plans worth buying, as (days covered after the first, price in cents, id).

    A plan is left out if another lasts as long or longer and costs no more. What
    is left has one plan for each term at most, so it is small for any number of plans.
    """
    offers = (
        subscription_types.where("price > 0 and duration_days >= 0")
        .groupBy("duration_days")
        .agg(F.min(F.struct("price", "subscription_type_id")).alias("plan"))
        .select("duration_days", (F.col("plan.price") * 100).cast("long"), "plan.subscription_type_id")
    )
    kept: list[tuple[int, int, int]] = []
    for offer in sorted((tuple(r) for r in offers.collect()), reverse=True):
        if not kept or offer[1] < kept[-1][1]:
            kept.append(offer)
    return kept


def _cheapest(plans: list[tuple[int, int, int]]):
    """Choose plans for many members at once, from each one's last visit day to the first.

    Whoever has to cover a day buys a plan that starts on it, then has to cover
    the first visit day after that plan ends, whose lowest cost is known by then.
    """
    terms, prices, ids = (np.array(c, np.int64) for c in zip(*plans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy().astype(np.int64)
            days = lists.flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            first = ends - sizes
            # Days of different members lie further apart than any plan reaches.
            apart = days.max() - days.min() + terms.max() + 2
            places = days + np.repeat(np.arange(len(sizes)), sizes) * apart
            cost = np.zeros(len(days) + 1, np.int64)
            choice = np.zeros(len(days), np.int64)
            following = np.zeros(len(days), np.int64)
            for back in range(1, sizes.max() + 1):
                own = np.flatnonzero(sizes >= back)
                at = ends[own] - back
                reach = np.searchsorted(places, places[at][:, None] + terms, "right")
                total = prices + np.where(reach < ends[own][:, None], cost[reach], 0)
                best = total.argmin(axis=1)
                line = np.arange(len(own))
                cost[at], choice[at], following[at] = total[line, best], best, reach[line, best]
            owners, bought = [], []
            own, at = np.arange(len(sizes)), first
            while len(own):
                owners.append(own)
                bought.append(at)
                at = following[at]
                open_ = at < ends[own]
                own, at = own[open_], at[open_]
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            at = np.concatenate(bought)[order]
            purchases = pa.StructArray.from_arrays(
                [pa.array(days[at].astype(np.int32)).cast(pa.date32()), pa.array(ids[choice[at]])],
                ["start_date", "subscription_type_id"],
            )
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(cost[first]), pa.ListArray.from_arrays(pa.array(offsets), purchases)],
                ["member_id", "visit_days", "cents", "purchases"],
            )

    return run


def cheapest_plans(visits: DataFrame, subscription_types: DataFrame) -> DataFrame:
    """Per member with a visit, the lowest list price that covers every visit day, and what to buy for it.

    A plan bought for a day covers it and the ``duration_days`` days after it. Plans
    without a price are not on offer; if none is, cost and purchases are null.
    Visits are reduced to distinct days before they are shuffled, so even a busy
    shared pass brings no more rows than the calendar has days.
    """
    day = F.datediff(F.to_date("check_in_time"), F.lit("1970-01-01").cast(T.DateType()))
    days = (
        visits.where("member_id is not null and check_in_time is not null")
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_set(day)).alias("days"))
    )
    plans = useful_plans(subscription_types)
    if plans:
        found = days.mapInArrow(_cheapest(plans), _BOUGHT)
    else:
        found = days.select("member_id", F.size("days").cast("long").alias("visit_days"))
        found = found.withColumn("cents", F.lit(None).cast("long")).withColumn(
            "purchases", F.lit(None).cast("array<struct<start_date: date, subscription_type_id: bigint>>")
        )
    cost = (F.col("cents").cast(T.DecimalType(18, 0)) / 100).cast(SUM_MONEY)
    return found.select("member_id", "visit_days", cost.alias("cost"), "purchases")


def run_cheapest_plans(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return cheapest_plans(t.visits, t.subscription_types)
