"""Checks of the stored audit trail against the tables that it describes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import is_one_of, is_value, key_text
from palaestra.sources.tables import club_tables

OPERATIONS = ("INSERT", "UPDATE", "DELETE", "SELECT", "LOGIN", "LOGOUT")
LIMITS = {"operation_type": 50, "table_name": 100, "description": 500}


def validate_audit_log(
    system_log: DataFrame, employees: DataFrame, members: DataFrame, contracts: DataFrame, training_schedule: DataFrame
) -> DataFrame:
    """Broken rules of the audit trail: one row for each row and rule (``table_name``, ``record_id``, ``rule``).

    Rows of the trail are checked for an unknown actor, an actor deleted before
    the time of the row, an unknown operation, texts over their limits, and
    records that do not exist; contracts may be gone if their deletion is logged.
    Members, contracts and sessions are checked for the rows that log their
    creation: two for a contract, which also logs the seller, one for the others.
    """
    # Names in the trail, the table meant, its key, and the rows that log a creation (none are asked for staff).
    described = [
        ("clients", "members", members, "member_id", 1),
        ("contracts", "contracts", contracts, "contract_id", 2),
        ("trainingschedule", "training_schedule", training_schedule, "training_id", 1),
        ("employees", "employees", employees, "employee_id", 0),
    ]
    log = system_log.withColumn("about", key_text("table_name"))
    actors = employees.select("employee_id", "deleted_at", F.lit(True).alias("known"))
    acted = log.join(actors, "employee_id", "left")
    broken = {
        "fk:employee_id": F.col("employee_id").isNotNull() & F.col("known").isNull(),
        "actor_deleted": F.col("operation_time") > F.col("deleted_at"),
        "operation_type_allowed": ~is_one_of("operation_type", OPERATIONS),
        **{f"too_long:{c}": F.char_length(c) > n for c, n in LIMITS.items()},
    }
    rules = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for rule, failed in broken.items()]))
    found = [acted.select(F.lit("system_log").alias("table_name"), F.col("log_id").alias("record_id"), F.explode(rules).alias("rule"))]

    records = reduce(
        DataFrame.union,
        [
            rows.select(F.lit(name).alias("about"), F.col(key).alias("record_id"), F.lit(table).alias("stored_in"), F.lit(needed).alias("needed"))
            for name, table, rows, key, needed in described
        ],
    )
    logged = log.where(F.col("about").isin([name for name, *_ in described]) & F.col("record_id").isNotNull())
    named = logged.groupBy("about", "record_id").agg(
        F.count_if(is_value("operation_type", "INSERT")).alias("inserts"), F.count_if(is_value("operation_type", "DELETE")).alias("deletes")
    )
    compared = named.join(records, ["about", "record_id"], "full")
    unlogged = compared.where(F.coalesce("inserts", F.lit(0)) < F.col("needed"))
    found.append(unlogged.select(F.col("stored_in").alias("table_name"), "record_id", F.lit("unlogged").alias("rule")))
    missing = compared.where(F.col("stored_in").isNull() & ~((F.col("about") == "contracts") & (F.col("deletes") > 0)))
    lost = logged.join(missing.select("about", "record_id"), ["about", "record_id"], "left_semi")
    found.append(lost.select(F.lit("system_log").alias("table_name"), F.col("log_id").alias("record_id"), F.lit("fk:record_id").alias("rule")))
    return reduce(DataFrame.union, found)


def run_validate_audit_log(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return validate_audit_log(t.system_log, t.employees, t.members, t.contracts, t.training_schedule)
