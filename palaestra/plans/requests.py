"""The whole service request queue, run as the club's write back end would.

The queue is first quarantined (payloads that are not JSON objects, unknown
methods). The ten services then run as stages:

1. registrations, member updates and member deletions, which share phones and
passports and are decided together, 2. staff deletions, 3. sales, 4. bookings,
5. equipment status, 6. contract status changes and deletions, 7. logins.

Within a stage, calls apply in ``seq`` order exactly. Across stages, rows carry
the ``seq`` of the call that created them (new members, new contracts) and of
the call that deleted them (member and staff soft deletes), and a call only sees
rows that exist at its own ``seq``: a sale to a member deleted later in the
queue is accepted, a sale to a member registered later is refused, a login by
staff deleted earlier fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.operators import changes, intake, quality, reports
from palaestra.operators.intake import CREATED_SEQ, DELETED_SEQ, present, presence
from palaestra.operators.member_calls import apply_member_calls
from palaestra.plans.keys import assign_keys, current_max
from palaestra.plans.outputs import publish
from palaestra.schemas import SYSTEM_LOG
from palaestra.sources.tables import ClubTables, club_tables

OUTCOME_COLUMNS = ("seq", "method", "ok", "record_id", "reason")
_DELETED_AT = "_deleted_now"


@dataclass
class QueueResult:
    """Outcomes of every call, the tables after the queue, and all audit rows."""
    outcomes: DataFrame
    tables: dict[str, DataFrame]
    audit: DataFrame


def _outcome(df: DataFrame, method: str, record: str | None) -> DataFrame:
    rec = F.col(record).cast("bigint") if record else F.lit(None).cast("bigint")
    return df.select(
        "seq", F.lit(method).alias("method"), "ok", rec.alias("record_id"), "reason"
    )


def _tracked(table: DataFrame) -> DataFrame:
    """A table as it stood before the queue: created and deleted by no call."""
    return (
        table.withColumn(CREATED_SEQ, F.lit(None).cast("bigint"))
        .withColumn(DELETED_SEQ, F.lit(None).cast("bigint"))
        .withColumn(_DELETED_AT, F.lit(None).cast("timestamp_ntz"))
    )


def _created(rows: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """New rows tagged with the seq of the call that created them."""
    made = outcomes.where("ok").select(F.col("seq").alias(CREATED_SEQ), key)
    return (
        rows.join(made, key)
        .withColumn(DELETED_SEQ, F.lit(None).cast("bigint"))
        .withColumn(_DELETED_AT, F.lit(None).cast("timestamp_ntz"))
    )


def _soft_deletions(accepted: DataFrame, table: DataFrame, method: str, key: str):
    """Apply soft deletes as tracked deletions; return (table, outcomes).

    A call matches when its row exists at the call's seq. The first matching
    call of a row that is still live stamps it (seq and time); repeats match
    but change nothing.
    """
    calls = changes.target_calls(accepted, method, key)
    matched = (
        calls.join(presence(table, key, key), key)
        .where(present(key))
        .select("seq", "now", key)
    )
    first = matched.groupBy(key).agg(F.min(F.struct("seq", "now")).alias("_first"))
    still_live = F.col("deleted_at").isNull() & F.col(DELETED_SEQ).isNull()
    updated = (
        table.join(first, key, "left")
        .withColumn(_DELETED_AT, F.when(still_live, F.col("_first.now")).otherwise(F.col(_DELETED_AT)))
        .withColumn(DELETED_SEQ, F.when(still_live, F.col("_first.seq")).otherwise(F.col(DELETED_SEQ)))
        .drop("_first")
    )
    all_calls = accepted.where(F.col("method") == method).select("seq")
    outcome = _outcome(
        all_calls.join(matched.select("seq", key, F.lit(True).alias("ok")), "seq", "left")
        .join(calls.select("seq", F.col(key).alias("_asked")), "seq", "left")
        .select(
            "seq",
            F.coalesce("ok", F.lit(False)).alias("ok"),
            F.coalesce(key, "_asked").alias(key),
            F.when(F.col("ok").isNull(), F.lit("not_found")).alias("reason"),
        ),
        method,
        key,
    )
    return updated, outcome


def _final(table: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the queue's bookkeeping, stamping tracked soft deletes."""
    if _DELETED_AT in table.columns and "deleted_at" in columns:
        table = table.withColumn("deleted_at", F.coalesce("deleted_at", _DELETED_AT))
    return table.select(*columns)


def process_service_requests(tables: ClubTables) -> QueueResult:
    """Run the whole request queue; one outcome per distinct seq (see the module docstring)."""
    accepted, quarantined = quality.quarantine_service_requests(tables.service_requests)
    accepted = accepted.checkpoint(eager=True)
    outcomes = [
        quarantined.select(
            "seq",
            F.col("method"),
            F.lit(False).alias("ok"),
            F.lit(None).cast("bigint").alias("record_id"),
            "reason",
        )
    ]
    audit = []

    joined = apply_member_calls(accepted, tables.members, tables.employees)
    outcomes.append(joined.outcomes)
    members = joined.tracked_members(_DELETED_AT).checkpoint(eager=True)
    audit.append(joined.audit)

    audit.append(changes.soft_delete_employees(accepted, tables.employees).audit)
    employees, deleted = _soft_deletions(
        accepted, _tracked(tables.employees), "delete_employee", "employee_id"
    )
    employees = employees.checkpoint(eager=True)
    outcomes.append(deleted)

    sales = intake.create_contracts(
        accepted, members, tables.subscription_types, employees, tables.payments, tables.contracts
    )
    outcomes.append(_outcome(sales.outcomes, "create_contract", "contract_id"))
    payments = tables.payments.unionByName(sales.rows["payments"]).checkpoint(eager=True)
    contracts = (
        _tracked(tables.contracts)
        .unionByName(_created(sales.rows["contracts"], sales.outcomes, "contract_id"))
        .checkpoint(eager=True)
    )
    audit.append(sales.audit)

    bookings = intake.book_trainings(
        accepted, members, tables.halls, employees, payments, tables.training_schedule
    )
    outcomes.append(_outcome(bookings.outcomes, "book_training", "training_id"))
    payments = payments.unionByName(bookings.rows["payments"]).checkpoint(eager=True)
    sessions = tables.training_schedule.unionByName(
        bookings.rows["training_schedule"]
    ).checkpoint(eager=True)
    audit.append(bookings.audit)

    equipment = intake.update_equipment_status(accepted, tables.equipment)
    outcomes.append(_outcome(equipment.outcomes, "set_equipment_status", None))

    contract_calls = changes.contract_change_calls(accepted, contracts, tables.visits).checkpoint(
        eager=True
    )
    changed = changes.apply_contract_changes(accepted, contracts, tables.visits)
    for method, op in (("set_contract_status", "UPDATE"), ("delete_contract", "DELETE")):
        done = contract_calls.where(F.col("operation_type") == op).select(
            "seq", "contract_id", F.lit(True).alias("ok")
        )
        outcomes.append(
            _outcome(
                accepted.where(F.col("method") == method)
                .select("seq")
                .join(done, "seq", "left")
                .select(
                    "seq",
                    F.coalesce("ok", F.lit(False)).alias("ok"),
                    "contract_id",
                    F.when(F.col("ok").isNull(), F.lit("not_applied")).alias("reason"),
                ),
                method,
                "contract_id",
            )
        )
    audit.append(changed.audit)

    logins = reports.login_requests(accepted)
    resolved = reports.staff_access(logins, employees, tables.positions).select(
        "seq", "employee_id", F.lit(True).alias("ok")
    )
    outcomes.append(
        _outcome(
            accepted.where(F.col("method") == "login")
            .select("seq")
            .join(resolved.dropDuplicates(["seq"]), "seq", "left")
            .select(
                "seq",
                F.coalesce("ok", F.lit(False)).alias("ok"),
                "employee_id",
                F.when(F.col("ok").isNull(), F.lit("unknown_login")).alias("reason"),
            ),
            "login",
            "employee_id",
        )
    )

    result_tables = {
        "members": _final(members, tables.members.columns),
        "employees": _final(employees, tables.employees.columns),
        "payments": payments,
        "contracts": _final(changed.table, tables.contracts.columns),
        "training_schedule": sessions,
        "equipment": equipment.tables["equipment"],
    }
    return QueueResult(
        reduce(DataFrame.unionByName, outcomes),
        result_tables,
        reduce(DataFrame.unionByName, [a for a in audit if a is not None]),
    )


def append_audit_log(tables: ClubTables) -> DataFrame:
    """Audit rows for everything that the request queue changes, in call order.

    Rows are numbered above those stored, by the ``seq`` of their call
    and then in the order in which the call writes them.
    """
    audit = process_service_requests(tables).audit
    numbered = assign_keys(audit, ["seq", "ordinal"], "log_id", current_max(tables.system_log, "log_id"))
    log = [f.name for f in SYSTEM_LOG.fields if f.name != "log_id"]
    return numbered.select("log_id", "seq", *[F.col(c).cast(SYSTEM_LOG[c].dataType) for c in log])


def run_process_service_requests(spark: SparkSession, base: str) -> DataFrame:
    result = process_service_requests(club_tables(spark, base))
    return publish(base, "process_service_requests", result.outcomes, None, result.tables, result.audit)


def run_append_audit_log(spark: SparkSession, base: str) -> DataFrame:
    """Number the queue's audit rows and write the stored log with them appended."""
    tables = club_tables(spark, base)
    stored = tables.system_log
    rows = append_audit_log(tables).checkpoint(eager=True)
    log = stored.unionByName(rows.select(stored.columns))
    return publish(base, "append_audit_log", rows, None, {"system_log": log})
