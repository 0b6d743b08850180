"""Contract lifecycle: expiry, renewals, membership spells and cohort retention."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import DEFAULT_AS_OF, date_literal, is_value, month_of, ts_literal
from palaestra.functions.intervals import merge_intervals
from palaestra.plans.keys import global_rank
from palaestra.sources.tables import club_tables


def expiring_contracts(
    contracts: DataFrame, members: DataFrame, day: str | _dt.date = "2025-06-20"
) -> DataFrame:
    """Active contracts of live members ending within 14 days of ``day``.

    ``renewed``: the member holds another non-Terminated contract ending
    later. That is the same as the member's latest non-Terminated end date
    being later, so it is one aggregate per member rather than a self-join.
    """
    d = date_literal(day)
    latest = (
        contracts.where(~is_value("status", "Terminated"))
        .groupBy("member_id")
        .agg(F.max("end_date").alias("_latest_end"))
    )
    live_ids = members.where(F.col("deleted_at").isNull()).select("member_id")
    return (
        contracts.where(
            is_value("status", "Active")
            & (F.col("end_date") >= d)
            & (F.col("end_date") <= F.date_add(d, 14))
        )
        .join(live_ids, "member_id", "left_semi")
        .join(latest, "member_id", "left")
        .select(
            "contract_id",
            "member_id",
            "end_date",
            F.datediff("end_date", d).alias("days_left"),
            F.coalesce(F.col("_latest_end") > F.col("end_date"), F.lit(False)).alias("renewed"),
        )
    )


def contract_renewals(contracts: DataFrame) -> DataFrame:
    """Each contract with the member's next one in (start_date, contract_id) order.

    The successor is found without a per-member window: contracts are ranked
    globally by (member, start, id) with range partitioning, and row r is
    joined to row r + 1 on the rank, a uniformly distributed key, keeping the
    pair when both rows belong to the same member.
    """
    ranked = global_rank(
        contracts.select("contract_id", "member_id", "start_date", "end_date"),
        ["member_id", "start_date", "contract_id"],
        out="_r",
    )
    following = ranked.select(
        (F.col("_r") - 1).alias("_r"),
        F.col("member_id").alias("_next_member"),
        F.col("contract_id").alias("next_contract_id"),
        F.col("start_date").alias("_next_start"),
    )
    joined = ranked.join(following, "_r", "left")
    same = F.col("_next_member").eqNullSafe(F.col("member_id"))
    next_id = F.when(same, F.col("next_contract_id"))
    gap = F.when(same, F.datediff("_next_start", "end_date"))
    return joined.select(
        "contract_id",
        "member_id",
        "end_date",
        next_id.alias("next_contract_id"),
        gap.alias("gap_days"),
        F.coalesce(gap <= 30, F.lit(False)).alias("renewed"),
    )


def plan_churn(contracts: DataFrame, subscription_types: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per plan and month of end date: contracts ended, renewed within 30 days, churn share.

    Only contracts that ended more than 30 days before ``as_of`` count, so the
    30 days after each end are observed in full. ``renewed`` is the member's
    next contract (by start date, then id) starting at most 30 days after the
    end, as in :func:`contract_renewals`.
    """
    ended = contract_renewals(contracts).where(F.date_add("end_date", 30) < F.to_date(ts_literal(as_of)))
    plans = subscription_types.select("subscription_type_id", "title")
    return (
        ended.join(contracts.select("contract_id", "subscription_type_id"), "contract_id")
        .groupBy("subscription_type_id", month_of("end_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("ended"),
            F.count(F.when(F.col("renewed"), 1)).alias("renewed"),
        )
        .join(plans, "subscription_type_id", "left")
        .select(
            "subscription_type_id",
            "title",
            "month",
            "ended",
            "renewed",
            (1.0 - F.col("renewed") / F.col("ended")).alias("churn_share"),
        )
    )


def membership_spells(contracts: DataFrame) -> DataFrame:
    """Continuous runs of covered days per member; touching contracts merge."""
    covered = contracts.where(F.col("end_date") >= F.col("start_date")).select(
        "member_id",
        F.col("start_date").alias("start"),
        F.date_add("end_date", 1).alias("end"),
        F.lit(1).cast("bigint").alias("contracts"),
    )
    spells = merge_intervals(covered, "member_id", month_of("start"), count_col="contracts")
    return spells.select(
        "member_id",
        F.col("start").alias("spell_start"),
        F.date_sub("end", 1).alias("spell_end"),
        F.col("contracts").cast("bigint").alias("contracts"),
        F.datediff("end", "start").alias("days"),
    )


def cohort_retention(contracts: DataFrame, last_month: str | _dt.date = "2025-06-01") -> DataFrame:
    """Share of each joining cohort holding a contract in each later month.

    A contract covers each calendar month from its start month to its end
    month; that expansion is bounded by the plan length. Cohort and month
    grids are bounded by the calendar, not by the data.
    """
    valid = contracts.where(F.col("end_date") >= F.col("start_date"))
    last = date_literal(last_month)
    cohort = valid.groupBy("member_id").agg(month_of(F.min("start_date")).alias("cohort_month"))
    months = (
        valid.where(month_of("start_date") <= last)
        .select(
            "member_id",
            F.explode(
                F.sequence(
                    month_of("start_date"),
                    F.least(month_of("end_date"), last),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("month"),
        )
        .where(F.col("month") <= last)
        .distinct()
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        months.join(cohort, "member_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = sizes.where(F.col("cohort_month") <= last).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return grid.join(retained, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).cast("double").alias("share"),
    )


def run_expiring_contracts(spark: SparkSession, base: str, day="2025-06-20") -> DataFrame:
    t = club_tables(spark, base)
    return expiring_contracts(t.contracts, t.members, day)


def run_contract_renewals(spark: SparkSession, base: str) -> DataFrame:
    return contract_renewals(club_tables(spark, base).contracts)


def run_plan_churn(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return plan_churn(t.contracts, t.subscription_types)


def run_membership_spells(spark: SparkSession, base: str) -> DataFrame:
    return membership_spells(club_tables(spark, base).contracts)


def run_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(club_tables(spark, base).contracts)
