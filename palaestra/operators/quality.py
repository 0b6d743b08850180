"""Data-quality jobs: the club's integrity rules checked over whole tables.

Parquet stores neither CHECK constraints nor enforced keys, so each rule is a
job returning ``violations(table_name, record_id, rule)``. Column and check
rules are evaluated in one scan per table (an array of failed rule names,
exploded); key rules are partial aggregates joined back, so a value shared by
many rows costs one aggregate row, and the join back is split by AQE when
skewed.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaestra.functions import DEFAULT_AS_OF, is_one_of, key_text, ts_literal
from palaestra.functions.payload import is_object, parse
from palaestra.plans.outputs import publish
from palaestra.schemas import (
    CONTRACT_STATUSES,
    EQUIPMENT_STATUSES,
    EQUIPMENT_TYPES,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NULLABLE_COLUMNS,
    PAYMENT_STATUSES,
    PAYMENT_TYPES,
    SCHEMAS,
    SERVICE_METHODS,
    STORED_TABLES,
    TRAINING_STATUSES,
    UNIQUE_KEYS,
    primary_key,
)
from palaestra.sources.tables import ClubTables, club_tables

VIOLATION_COLUMNS = ("table_name", "record_id", "rule")


def _violations(df: DataFrame, table: str, flags: list[Column]) -> DataFrame:
    """Explode an array of failed rule names into one row per violation."""
    if not flags:
        return _empty(df.sparkSession)
    failed = F.array_compact(F.array(*flags))
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(primary_key(table)).cast("bigint").alias("record_id"),
        F.explode(failed).alias("rule"),
    )


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, record_id bigint, rule string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------------------------
# Column rules


def column_rules(table: str) -> list[Column]:
    """Flags for required columns and length limits of one table."""
    flags = []
    for field in SCHEMAS[table].fields:
        name = field.name
        if name not in NULLABLE_COLUMNS:
            flags.append(F.when(F.col(name).isNull(), F.lit(f"missing:{name}")))
        limit = LENGTH_LIMITS.get(name)
        if limit is not None:
            size = (
                F.octet_length(name)
                if isinstance(field.dataType, T.BinaryType)
                else F.char_length(name)
            )
            flags.append(F.when(size > limit, F.lit(f"too_long:{name}")))
    return flags


def validate_columns(tables: ClubTables) -> DataFrame:
    """Nulls in required columns and values over their length limits, one scan per table."""
    return _union([_violations(tables.table(t), t, column_rules(t)) for t in STORED_TABLES])


# --------------------------------------------------------------------------
# Key rules


def _shared_values(df: DataFrame, table: str, column: str) -> DataFrame:
    pk = primary_key(table)
    is_text = isinstance(SCHEMAS[table][column].dataType, T.StringType)
    value = key_text(column) if is_text else F.col(column)
    keyed = df.select(F.col(pk).cast("bigint").alias("record_id"), value.alias("_v")).where(
        F.col("_v").isNotNull()
    )
    shared = keyed.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(shared.select("_v"), "_v", "left_semi").select(
        F.lit(table).alias("table_name"), "record_id", F.lit(f"unique:{column}").alias("rule")
    )


def validate_unique(tables: ClubTables) -> DataFrame:
    """Rows sharing a primary or unique key value with another row, every holder listed."""
    frames = []
    for t in STORED_TABLES:
        df = tables.table(t)
        for column in (primary_key(t), *UNIQUE_KEYS.get(t, ())):
            frames.append(_shared_values(df, t, column))
    return _union(frames)


def validate_references(tables: ClubTables) -> DataFrame:
    """Child rows whose non-null foreign key names no parent row."""
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = tables.table(parent).select(F.col(primary_key(parent)).alias(column))
        frames.append(
            tables.table(child)
            .where(F.col(column).isNotNull())
            .join(parent_keys, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.col(primary_key(child)).cast("bigint").alias("record_id"),
                F.lit(f"fk:{column}").alias("rule"),
            )
        )
    return _union(frames)


# --------------------------------------------------------------------------
# Check rules


def check_rules(as_of: str | _dt.datetime = DEFAULT_AS_OF) -> dict[str, list[tuple[str, Column]]]:
    """Named predicates per table; a row violates a rule when it is false.

    A predicate that evaluates to null (unknown inputs) passes.
    """
    now = ts_literal(as_of)
    return {
        "positions": [("access_level_range", F.col("access_level").between(1, 5))],
        "members": [("birth_date_past", F.col("birth_date").cast(T.TimestampNTZType()) < now)],
        "subscription_types": [
            ("duration_positive", F.col("duration_days") > 0),
            ("price_non_negative", F.col("price") >= 0),
        ],
        "payments": [
            ("amount_non_negative", F.col("amount") >= 0),
            ("payment_type_allowed", is_one_of("payment_type", PAYMENT_TYPES)),
            ("payment_status_allowed", is_one_of("status", PAYMENT_STATUSES)),
        ],
        "halls": [("capacity_positive", F.col("capacity") > 0)],
        "contracts": [
            ("contract_dates", F.col("end_date") >= F.col("start_date")),
            ("contract_status_allowed", is_one_of("status", CONTRACT_STATUSES)),
        ],
        "training_schedule": [
            (
                "training_overdue",
                (F.col("training_date_time") > now)
                | is_one_of("status", ("Completed", "Cancelled")),
            ),
            ("training_status_allowed", is_one_of("status", TRAINING_STATUSES)),
        ],
        "equipment": [
            ("equipment_type_allowed", is_one_of("type", EQUIPMENT_TYPES)),
            ("equipment_status_allowed", is_one_of("status", EQUIPMENT_STATUSES)),
        ],
    }


def validate_checks(tables: ClubTables, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows failing a range, domain or cross-column rule; unknown results pass."""
    frames = []
    for table, rules in check_rules(as_of).items():
        flags = [F.when(~F.coalesce(pred, F.lit(True)), F.lit(name)) for name, pred in rules]
        frames.append(_violations(tables.table(table), table, flags))
    return _union(frames)


def data_quality_report(
    tables: ClubTables, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Violation counts per table and rule, with the table's row count.

    Column and check rules of a table are evaluated together in one scan.
    """
    checks = check_rules(as_of)
    per_row = []
    for t in STORED_TABLES:
        flags = column_rules(t) + [
            F.when(~F.coalesce(pred, F.lit(True)), F.lit(name)) for name, pred in checks.get(t, [])
        ]
        per_row.append(_violations(tables.table(t), t, flags))
    violations = _union(per_row + [validate_unique(tables), validate_references(tables)])
    counts = violations.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations")
    )
    # One row per stored table: ten rows, safe to broadcast.
    sizes = _union(
        [
            tables.table(t).agg(F.count(F.lit(1)).alias("table_rows")).select(
                F.lit(t).alias("table_name"), "table_rows"
            )
            for t in STORED_TABLES
        ]
    )
    return counts.join(F.broadcast(sizes), "table_name").select(
        "table_name", "rule", "violations", "table_rows"
    )


# --------------------------------------------------------------------------
# Delete guards and reconciliation


def delete_contract_requests(service_requests: DataFrame) -> DataFrame:
    """delete_contract calls with an object payload and an integer contract_id."""
    raw = F.trim(F.from_json("payload", "contract_id string").getField("contract_id"))
    return (
        service_requests.where(F.lower(F.trim("method")) == "delete_contract")
        .dropDuplicates(["seq"])
        .where(is_object())
        .select("seq", "received_at", raw.alias("_raw"))
        .where(F.col("_raw").rlike(r"^[+-]?[0-9]+$"))
        .select("seq", "received_at", F.expr("try_cast(_raw AS BIGINT)").alias("contract_id"))
        .where(F.col("contract_id").isNotNull())
    )


def blocked_deletes(
    service_requests: DataFrame, contracts: DataFrame, visits: DataFrame
) -> DataFrame:
    """Contract delete calls whose contract is still named by visits, with the count."""
    children = visits.groupBy("contract_id").agg(F.count(F.lit(1)).alias("children"))
    return (
        delete_contract_requests(service_requests)
        .join(contracts.select("contract_id"), "contract_id", "left_semi")
        .join(children, "contract_id")
        .select("seq", "contract_id", F.lit("visits").alias("blocking_table"), "children")
    )


def payment_reconciliation(
    payments: DataFrame, contracts: DataFrame, training_schedule: DataFrame
) -> DataFrame:
    """Payments named by no contract or session, or by more than one."""
    refs = (
        contracts.select("payment_id")
        .unionByName(training_schedule.select("payment_id"))
        .where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("_refs"))
    )
    n = F.coalesce("_refs", F.lit(0)).cast("bigint")
    return (
        payments.select("payment_id")
        .join(refs, "payment_id", "left")
        .select("payment_id", n.alias("references"))
        .where(F.col("references") != 1)
        .select(
            "payment_id",
            F.when(F.col("references") == 0, F.lit("unreferenced"))
            .otherwise(F.lit("shared"))
            .alias("issue"),
            "references",
        )
    )


def duplicate_member_groups(members: DataFrame) -> DataFrame:
    """Members that probably describe the same person, as groups.

    Members match on trimmed, case-folded last and first name plus birth
    date (none null). Each member of a group of two or more gets a row with
    the group's lowest member_id as ``group_id`` and the group size; the
    output is linear in the members, however large a group is.
    """
    keys = [F.lower(F.trim("last_name")), F.lower(F.trim("first_name")), F.col("birth_date")]
    keyed = members.select(
        "member_id",
        keys[0].alias("_l"),
        keys[1].alias("_f"),
        keys[2].alias("_b"),
    ).where(F.col("_l").isNotNull() & F.col("_f").isNotNull() & F.col("_b").isNotNull())
    groups = (
        keyed.groupBy("_l", "_f", "_b")
        .agg(F.min("member_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, ["_l", "_f", "_b"]).select("member_id", "group_id", "group_size")


# --------------------------------------------------------------------------
# Quarantine of the incoming feeds


def quarantine_service_requests(service_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (accepted, quarantined).

    Quarantined: payload not a JSON object (``malformed_payload``), else a
    method that is no known service (``unknown_method``).
    """
    once = service_requests.dropDuplicates(["seq"])
    method = F.lower(F.trim("method"))
    reason = F.when(~is_object(), F.lit("malformed_payload")).when(
        F.coalesce(~method.isin(*SERVICE_METHODS), F.lit(True)), F.lit("unknown_method")
    )
    judged = once.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select(
        "seq", "received_at", method.alias("method"), "payload"
    )
    quarantined = judged.where(F.col("reason").isNotNull()).select("seq", "method", "reason")
    return accepted, quarantined


# Payload keys of each service; ``set`` is an object of columns and their new values.
REQUEST_FIELDS = {
    "register_member": "last_name first_name middle_name birth_date phone email passport_data employee_id",
    "create_contract": "member_id subscription_type_id employee_id amount payment_type start_date",
    "book_training": "member_id trainer_id hall_id training_name training_date_time amount log_employee_id",
    "set_equipment_status": "equipment_id new_status",
    "update_member": "member_id",
    "delete_member": "member_id",
    "delete_employee": "employee_id",
    "set_contract_status": "contract_id status",
    "delete_contract": "contract_id",
    "login": "login",
}


def parsed_requests(accepted: DataFrame, method: str) -> DataFrame:
    """Accepted calls of one service with their payload's values as text columns."""
    maps = ("set",) if method == "update_member" else ()
    values = parse("payload", REQUEST_FIELDS[method].split(), maps)
    return accepted.where(F.col("method") == method).select("seq", "received_at", values.alias("v")).select(
        "seq", "received_at", "v.*"
    )


def quarantine_gate_events(
    gate_events: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the turnstile feed into (usable, quarantined) with the first failed reason."""
    known = members.select("member_id").withColumn("_known", F.lit(True))
    kind = F.lower(F.trim("kind"))
    judged = (
        gate_events.dropDuplicates(["seq"])
        .join(known, "member_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("member_id").isNull(), F.lit("missing_member"))
            .when(F.col("ts").isNull(), F.lit("missing_time"))
            .when(F.coalesce(~kind.isin("in", "out"), F.lit(True)), F.lit("bad_kind"))
            .when(F.col("_known").isNull(), F.lit("unknown_member")),
        )
    )
    usable = judged.where(F.col("reason").isNull()).select(
        "seq", "member_id", kind.alias("kind"), "ts", "gate", "received_at"
    )
    quarantined = judged.where(F.col("reason").isNotNull()).select("seq", "reason")
    return usable, quarantined


# --------------------------------------------------------------------------
# Entry points taking a folder of tables


def run_validate_columns(spark: SparkSession, base: str) -> DataFrame:
    return validate_columns(club_tables(spark, base))


def run_validate_unique(spark: SparkSession, base: str) -> DataFrame:
    return validate_unique(club_tables(spark, base))


def run_validate_references(spark: SparkSession, base: str) -> DataFrame:
    return validate_references(club_tables(spark, base))


def run_validate_checks(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return validate_checks(club_tables(spark, base), as_of)


def run_data_quality_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return data_quality_report(club_tables(spark, base), as_of)


def run_blocked_deletes(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return blocked_deletes(t.service_requests, t.contracts, t.visits)


def run_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return payment_reconciliation(t.payments, t.contracts, t.training_schedule)


def run_duplicate_member_groups(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_member_groups(club_tables(spark, base).members)


def run_quarantine_service_requests(spark: SparkSession, base: str) -> DataFrame:
    accepted, quarantined = quarantine_service_requests(club_tables(spark, base).service_requests)
    services = {f"requests/{method}": parsed_requests(accepted, method) for method in SERVICE_METHODS}
    return publish(base, "quarantine_service_requests", quarantined, services)


def run_quarantine_gate_events(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    usable, quarantined = quarantine_gate_events(t.gate_events, t.members)
    return publish(base, "quarantine_gate_events", quarantined, {"gate_events": usable}, by_day=("gate_events",))
