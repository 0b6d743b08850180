"""Merging of member records that describe one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import DEFAULT_AS_OF, key_text, ts_literal
from palaestra.plans.graph import linked_groups
from palaestra.plans.outputs import publish
from palaestra.sources.tables import club_tables


def _shared_keys(members: DataFrame) -> DataFrame:
    """Each member once for each key it may share: its phone, its passport, and its name with the birth date."""
    filled = lambda c: F.when(c != "", c)
    name = F.struct(
        filled(F.lower(F.trim("last_name"))).alias("a"),
        filled(F.lower(F.trim("first_name"))).alias("b"),
        F.col("birth_date").cast("string").alias("c"),
    )
    key = lambda kind, a, b=F.lit(""), c=F.lit(""): F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), c.alias("c"))
    keys = F.array(
        key("phone", filled(key_text("phone"))),
        key("passport", filled(key_text("passport_data"))),
        key("name", name["a"], name["b"], name["c"]),
    )
    return members.select("member_id", F.inline(keys)).where("a is not null and b is not null and c is not null")


def member_survivors(members: DataFrame) -> DataFrame:
    """For every member the record that stands for the same person, and how many records that person has.

    Records are linked by an equal phone or passport (ignoring case and trailing
    spaces), or by equal last name, first name (trimmed, ignoring case) and birth
    date. Links chain. The survivor is the lowest id among a person's live
    records, or among all if none is live.
    """
    keys = _shared_keys(members)
    shared = ["kind", "a", "b", "c"]
    heads = keys.groupBy(*shared).agg(F.min("member_id").alias("head"), F.max("member_id").alias("last")).where("head < last")
    links = keys.join(heads, shared).select(F.col("member_id").alias("a"), F.col("head").alias("b"))
    people = linked_groups(links).withColumnRenamed("node", "member_id")
    placed = members.select("member_id", "deleted_at").join(people, "member_id")
    live = F.when(F.col("deleted_at").isNull(), F.col("member_id"))
    survivors = placed.groupBy("group").agg(
        F.coalesce(F.min(live), F.min("member_id")).alias("survivor_id"), F.count("*").alias("group_size")
    )
    found = people.join(survivors, "group").select("member_id", "survivor_id", "group_size")
    return members.select("member_id").join(found, "member_id", "left").select(
        "member_id", F.coalesce("survivor_id", "member_id").alias("survivor_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )


def merge_duplicate_members(
    survivors: DataFrame, members: DataFrame, histories: dict[str, DataFrame], merged_at: str = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """The tables after merging: members, and each history table with its rows moved to the survivor.

    Merged records stay in the members table, soft-deleted at ``merged_at`` unless
    they already were.
    """
    moved = survivors.where("member_id != survivor_id").select("member_id", "survivor_id")
    gone = F.when(F.col("survivor_id").isNotNull(), ts_literal(merged_at))
    joined = members.join(moved, "member_id", "left")
    tables = {"members": joined.withColumn("deleted_at", F.coalesce("deleted_at", gone)).select(members.columns)}
    for name, rows in histories.items():
        joined = rows.join(moved, "member_id", "left")
        tables[name] = joined.withColumn("member_id", F.coalesce("survivor_id", "member_id")).select(rows.columns)
    return tables


def run_merge_duplicate_members(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    survivors = member_survivors(t.members).checkpoint(eager=True)
    histories = {"contracts": t.contracts, "training_schedule": t.training_schedule, "visits": t.visits}
    return publish(base, "merge_duplicate_members", survivors, None, merge_duplicate_members(survivors, t.members, histories))
