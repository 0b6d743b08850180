"""Bulk validated writes: registrations, sales, bookings and equipment status.

Each job takes the queue of calls to one service and gives the same result as
making the calls one by one in ``seq`` order: an outcome per call (``ok`` and
the first failing ``reason``), the new rows for each table, and audit rows. A
rejected call adds nothing anywhere.

Checks that do not depend on other calls in the batch are plain column
expressions and key-set joins. Only registration has checks that depend on
earlier calls (two unique keys claimed by accepted calls); it is solved with
conflict rounds over the calls that share keys. New keys are dense, above the
table's current maximum, in ``seq`` order, assigned without a single-task
window.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaestra.functions import canonical, is_one_of, key_text
from palaestra.functions.payload import (
    as_amount,
    as_date,
    as_integer,
    as_timestamp,
    first_reason,
    is_object,
    parse,
    requests_of,
    too_long,
)
from palaestra.plans.keys import assign_keys, current_max
from palaestra.plans.outputs import publish
from palaestra.schemas import EQUIPMENT_STATUSES, PAYMENT_TYPES
from palaestra.session import checkpoint_dir
from palaestra.sources.tables import club_tables

log = logging.getLogger(__name__)

AUDIT_COLUMNS = (
    "seq",
    "ordinal",
    "employee_id",
    "operation_time",
    "operation_type",
    "table_name",
    "record_id",
    "description",
)


@dataclass
class WriteResult:
    """What a bulk write produces.

    ``outcomes``: one row per call. ``rows``: new rows per table, to append.
    ``audit``: audit rows. ``tables``: whole tables with updated rows, to
    write to a new location.
    """

    outcomes: DataFrame
    rows: dict[str, DataFrame] = field(default_factory=dict)
    audit: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)


def audit_rows(
    df: DataFrame,
    employee_id,
    operation_type: str,
    table_name: str,
    record_id: str,
    description,
    ordinal: int = 0,
) -> DataFrame:
    """Audit rows for calls in ``df`` (which has ``seq`` and ``now``)."""
    if isinstance(employee_id, str):
        emp = F.col(employee_id)
    elif isinstance(employee_id, int):
        emp = F.lit(employee_id)
    else:
        emp = employee_id
    desc = description if not isinstance(description, str) else F.lit(description)
    return df.select(
        "seq",
        F.lit(ordinal).alias("ordinal"),
        emp.cast("bigint").alias("employee_id"),
        F.col("now").alias("operation_time"),
        F.lit(operation_type).alias("operation_type"),
        F.lit(table_name).alias("table_name"),
        F.col(record_id).cast("bigint").alias("record_id"),
        desc.alias("description"),
    )


def _key_flags(members: DataFrame) -> DataFrame:
    """Per normalised phone or passport: held by a live member, by a deleted one."""
    deleted = F.col("deleted_at").isNotNull()
    held = members.select(
        F.lit("phone").alias("_kind"), key_text("phone").alias("_key"), deleted.alias("_deleted")
    ).unionByName(
        members.select(
            F.lit("passport").alias("_kind"),
            key_text("passport_data").alias("_key"),
            deleted.alias("_deleted"),
        )
    )
    return (
        held.where(F.col("_key").isNotNull())
        .groupBy("_kind", "_key")
        .agg(
            F.max(F.when(~F.col("_deleted"), 1).otherwise(0)).alias("_live"),
            F.max(F.when(F.col("_deleted"), 1).otherwise(0)).alias("_dead"),
        )
    )


def _field(name: str):
    """A field of the parsed payload struct ``p``."""
    return F.col(f"p.{name}")


# Optional columns a table carries while one queue of calls is applied stage
# by stage: the seq of the call that created the row, and of the call that
# deleted it. Rows without them existed before the queue and stay.
CREATED_SEQ = "_created_seq"
DELETED_SEQ = "_deleted_seq"
_NEVER = 2**62


def presence(rows: DataFrame, key: str, alias: str, live_only: bool = False) -> DataFrame:
    """Per ``key`` of ``rows``: the seq range in which the row exists.

    Returns ``alias``, ``_from_<alias>`` and ``_until_<alias>``; a call with
    ``seq`` strictly inside the range sees the row. ``live_only`` drops rows
    soft-deleted before the queue (a non-null ``deleted_at``).
    """
    src = rows.where(F.col("deleted_at").isNull()) if live_only else rows
    created = F.col(CREATED_SEQ) if CREATED_SEQ in rows.columns else F.lit(None)
    deleted = F.col(DELETED_SEQ) if DELETED_SEQ in rows.columns else F.lit(None)
    return src.groupBy(F.col(key).alias(alias)).agg(
        F.min(F.coalesce(created.cast("bigint"), F.lit(-1).cast("bigint"))).alias(f"_from_{alias}"),
        F.max(F.coalesce(deleted.cast("bigint"), F.lit(_NEVER).cast("bigint"))).alias(f"_until_{alias}"),
    )


def present(alias: str, seq: str = "seq"):
    """The row joined by :func:`presence` exists at the call's ``seq``."""
    return (F.col(f"_from_{alias}") < F.col(seq)) & (F.col(f"_until_{alias}") > F.col(seq))


def _ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).distinct().withColumn(f"{alias}_found", F.lit(True))


# --------------------------------------------------------------------------
# Registration: two unique keys claimed in call order


def claim_keys(candidates: DataFrame) -> DataFrame:
    """Calls accepted when each call, in ``seq`` order, claims keys ``k1`` and ``k2``.

    A call is accepted iff no earlier accepted call holds either of its keys;
    rejected calls claim nothing. Calls whose keys no other call shares are
    accepted at once. The rest go through rounds: accept every call that is
    the earliest remaining call on both its keys, then drop the remaining
    calls that share a key with one accepted. Each round is checkpointed
    and settles the earliest remaining call at least; the number of rounds is
    the longest chain of key conflicts.
    Returns the accepted ``seq`` values.
    """
    checkpoint_dir(candidates.sparkSession)
    first_key_counts = candidates.groupBy("k1").agg(F.count(F.lit(1)).alias("_n1"))
    second_key_counts = candidates.groupBy("k2").agg(F.count(F.lit(1)).alias("_n2"))
    counted = candidates.join(first_key_counts, "k1").join(second_key_counts, "k2")
    free = counted.where((F.col("_n1") == 1) & (F.col("_n2") == 1)).select("seq")
    pending = (
        counted.where((F.col("_n1") > 1) | (F.col("_n2") > 1))
        .select("seq", "k1", "k2")
        .checkpoint(eager=True)
    )
    accepted = [free]
    while not pending.isEmpty():
        earliest_on_first = pending.groupBy("k1").agg(F.min("seq").alias("_m1"))
        earliest_on_second = pending.groupBy("k2").agg(F.min("seq").alias("_m2"))
        winners = (
            pending.join(earliest_on_first, "k1")
            .join(earliest_on_second, "k2")
            .where((F.col("seq") == F.col("_m1")) & (F.col("seq") == F.col("_m2")))
            .select("seq", "k1", "k2")
            .checkpoint(eager=True)
        )
        accepted.append(winners.select("seq"))
        pending = (
            pending.join(winners.select("k1"), "k1", "left_anti")
            .join(winners.select("k2"), "k2", "left_anti")
            .checkpoint(eager=True)
        )
    log.info("key claims decided in %d rounds", len(accepted) - 1)
    out = accepted[0]
    for part in accepted[1:]:
        out = out.unionByName(part)
    return out


REGISTER_FIELDS = [
    "last_name",
    "first_name",
    "middle_name",
    "birth_date",
    "phone",
    "email",
    "passport_data",
    "employee_id",
]


def registration_calls(service_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Parsed registration calls with every check that needs no member and no other call.

    ``k1`` and ``k2`` are the phone and passport as they compare with others.
    """
    req = requests_of(service_requests, "register_member")
    p = parse("payload", REGISTER_FIELDS)
    parsed = req.select("seq", "now", is_object().alias("_obj"), p.alias("p"))
    birth, bad_birth = as_date(_field("birth_date"))
    emp, bad_emp = as_integer(_field("employee_id"))
    bad_value = (
        ~F.col("_obj")
        | bad_birth
        | bad_emp
        | too_long(_field("last_name"), 100)
        | too_long(_field("first_name"), 100)
        | too_long(_field("middle_name"), 100)
        | too_long(_field("email"), 100)
        | too_long(_field("phone"), 20)
        | too_long(_field("passport_data"), 50)
    )
    calls = parsed.select(
        "seq",
        "now",
        *[_field(f).alias(f) for f in REGISTER_FIELDS if f not in ("birth_date", "employee_id")],
        birth.alias("birth_date"),
        emp.alias("employee_id"),
        bad_value.alias("_bad"),
        key_text(_field("phone")).alias("k1"),
        key_text(_field("passport_data")).alias("k2"),
    )
    birth_ts = F.col("birth_date").cast(T.TimestampNTZType())
    invalid_birth = (birth_ts >= F.col("now")) | (
        birth_ts < F.col("now") - F.expr("INTERVAL 120 YEARS")
    )
    missing = (
        F.col("last_name").isNull()
        | F.col("first_name").isNull()
        | F.col("birth_date").isNull()
        | F.col("phone").isNull()
        | F.col("passport_data").isNull()
        | F.col("employee_id").isNull()
    )
    return calls.join(_ids(employees, "employee_id", "employee_id"), "employee_id", "left").select(
        "*",
        F.coalesce(invalid_birth, F.lit(False)).alias("_invalid_birth"),
        missing.alias("_missing"),
        F.col("employee_id_found").isNull().alias("_unknown_emp"),
    )


def register_members(
    service_requests: DataFrame, members: DataFrame, employees: DataFrame
) -> WriteResult:
    """Register members in call order: outcomes, new member rows and their audit rows.

    Phones and passports compare ignoring case and trailing spaces; a call is
    refused when a live member or an earlier accepted call holds either key
    (decided by :func:`claim_keys`). All other checks depend on the call alone.
    """
    calls = registration_calls(service_requests, employees)
    flags = _key_flags(members)
    phone_flags = flags.where(F.col("_kind") == "phone").select(
        F.col("_key").alias("k1"), F.col("_live").alias("_p_live"), F.col("_dead").alias("_p_dead")
    )
    passport_flags = flags.where(F.col("_kind") == "passport").select(
        F.col("_key").alias("k2"), F.col("_live").alias("_s_live"), F.col("_dead").alias("_s_dead")
    )
    judged = (
        calls.join(phone_flags, "k1", "left")
        .join(passport_flags, "k2", "left")
        .select(
            "*",
            (F.coalesce("_p_live", F.lit(0)) == 1).alias("_live_phone"),
            (F.coalesce("_s_live", F.lit(0)) == 1).alias("_live_passport"),
            ((F.coalesce("_p_dead", F.lit(0)) + F.coalesce("_s_dead", F.lit(0))) > 0).alias(
                "_dead_key"
            ),
        )
        .checkpoint(eager=True)
    )
    static_fail = (
        F.col("_bad")
        | F.col("_live_phone")
        | F.col("_live_passport")
        | F.col("_invalid_birth")
        | F.col("_missing")
        | F.col("_dead_key")
        | F.col("_unknown_emp")
    )
    accepted = claim_keys(judged.where(~static_fail).select("seq", "k1", "k2"))
    accepted_keys = judged.join(accepted, "seq", "left_semi").select("seq", "k1", "k2")
    first_phone = accepted_keys.groupBy("k1").agg(F.min("seq").alias("_first_phone"))
    first_passport = accepted_keys.groupBy("k2").agg(F.min("seq").alias("_first_passport"))
    reason = first_reason(
        ("bad_value", F.col("_bad")),
        ("duplicate_phone", F.col("_live_phone") | (F.col("_first_phone") < F.col("seq"))),
        ("duplicate_passport", F.col("_live_passport") | (F.col("_first_passport") < F.col("seq"))),
        ("invalid_birth_date", F.col("_invalid_birth")),
        ("missing_value", F.col("_missing")),
        ("key_held_by_deleted_client", F.col("_dead_key")),
        ("unknown_employee", F.col("_unknown_emp")),
    )
    decided = (
        judged.join(first_phone, "k1", "left")
        .join(first_passport, "k2", "left")
        .withColumn("reason", reason)
    )
    new = assign_keys(
        decided.where(F.col("reason").isNull()),
        ["seq"],
        "member_id",
        current_max(members, "member_id"),
    )
    outcomes = decided.where(F.col("reason").isNotNull()).select(
        "seq", F.lit(False).alias("ok"), F.lit(None).cast("bigint").alias("member_id"), "reason"
    ).unionByName(
        new.select(
            "seq", F.lit(True).alias("ok"), "member_id", F.lit(None).cast("string").alias("reason")
        )
    )
    new_members = new.select(
        "member_id",
        "last_name",
        "first_name",
        "middle_name",
        "birth_date",
        "phone",
        "email",
        "passport_data",
        F.lit(None).cast(T.TimestampNTZType()).alias("deleted_at"),
    )
    audit = audit_rows(new, "employee_id", "INSERT", "Clients", "member_id", "New client registered")
    return WriteResult(outcomes, {"members": new_members}, audit)


# --------------------------------------------------------------------------
# Sales: a payment, a contract and two audit rows per accepted call


CONTRACT_FIELDS = [
    "member_id",
    "subscription_type_id",
    "employee_id",
    "amount",
    "payment_type",
    "start_date",
]


def create_contracts(
    service_requests: DataFrame,
    members: DataFrame,
    subscription_types: DataFrame,
    employees: DataFrame,
    payments: DataFrame,
    contracts: DataFrame,
    system_employee_id: int = 1,
) -> WriteResult:
    """Sell plans in bulk: outcomes, new payments and contracts, and two audit rows each.

    Every check depends on the call alone, so calls are judged in one pass;
    the new contract and payment ids follow the accepted calls in seq order.
    """
    req = requests_of(service_requests, "create_contract")
    p = parse("payload", CONTRACT_FIELDS)
    parsed = req.select("seq", "now", is_object().alias("_obj"), p.alias("p"))
    member, bad_member = as_integer(_field("member_id"))
    plan, bad_plan = as_integer(_field("subscription_type_id"))
    emp, bad_emp = as_integer(_field("employee_id"))
    amount, bad_amount = as_amount(_field("amount"))
    start, bad_start = as_date(_field("start_date"))
    bad = (
        ~F.col("_obj")
        | bad_member
        | bad_plan
        | bad_emp
        | bad_amount
        | bad_start
        | too_long(_field("payment_type"), 50)
    )
    calls = parsed.select(
        "seq",
        "now",
        member.alias("member_id"),
        plan.alias("subscription_type_id"),
        emp.alias("employee_id"),
        amount.alias("amount"),
        _field("payment_type").alias("_raw_type"),
        F.coalesce(start, F.to_date("now")).alias("start_date"),
        bad.alias("_bad"),
    )
    live_members = presence(members, "member_id", "member_id", live_only=True)
    plans = subscription_types.select("subscription_type_id", "duration_days").dropDuplicates(
        ["subscription_type_id"]
    )
    typed = F.coalesce(F.col("_raw_type"), F.lit("Cash"))
    end = F.date_add("start_date", F.col("duration_days"))
    judged = (
        calls.join(live_members, "member_id", "left")
        .join(plans, "subscription_type_id", "left")
        .join(_ids(employees, "employee_id", "employee_id"), "employee_id", "left")
        .withColumn("end_date", end)
        .withColumn(
            "reason",
            first_reason(
                ("bad_value", F.col("_bad") | (F.year("end_date") > 9999)),
                ("member_not_found", ~F.coalesce(present("member_id"), F.lit(False))),
                ("negative_amount", F.col("amount") < 0),
                ("subscription_type_not_found", F.col("duration_days").isNull()),
                (
                    "missing_value",
                    F.col("employee_id").isNull() | F.col("amount").isNull(),
                ),
                ("invalid_payment_type", ~is_one_of(typed, PAYMENT_TYPES)),
                ("unknown_employee", F.col("employee_id_found").isNull()),
            ),
        )
        .withColumn("payment_type", canonical(typed, PAYMENT_TYPES))
    )
    ok = judged.where(F.col("reason").isNull())
    base_contract = current_max(contracts, "contract_id")
    base_payment = current_max(payments, "payment_id")
    new = assign_keys(ok, ["seq"], "contract_id", base_contract)
    new = new.withColumn(
        "payment_id", F.lit(base_payment) + (F.col("contract_id") - F.lit(base_contract))
    )
    outcomes = judged.where(F.col("reason").isNotNull()).select(
        "seq",
        F.lit(False).alias("ok"),
        F.lit(None).cast("bigint").alias("contract_id"),
        F.lit(None).cast("bigint").alias("payment_id"),
        "reason",
    ).unionByName(
        new.select(
            "seq",
            F.lit(True).alias("ok"),
            "contract_id",
            "payment_id",
            F.lit(None).cast("string").alias("reason"),
        )
    )
    new_payments = new.select(
        "payment_id",
        "amount",
        F.col("now").alias("payment_date"),
        "payment_type",
        F.lit("Completed").alias("status"),
    )
    new_contracts = new.select(
        "contract_id",
        "member_id",
        "subscription_type_id",
        "employee_id",
        "payment_id",
        "start_date",
        "end_date",
        F.lit("Active").alias("status"),
    )
    audit = audit_rows(
        new, system_employee_id, "INSERT", "Contracts", "contract_id", "New contract created", 0
    ).unionByName(
        audit_rows(new, "employee_id", "INSERT", "Contracts", "contract_id", "New contract created", 1)
    )
    return WriteResult(outcomes, {"payments": new_payments, "contracts": new_contracts}, audit)


# --------------------------------------------------------------------------
# Bookings: a payment, a session and an audit row per accepted call


BOOKING_FIELDS = [
    "member_id",
    "trainer_id",
    "hall_id",
    "training_name",
    "training_date_time",
    "amount",
    "log_employee_id",
]


def book_trainings(
    service_requests: DataFrame,
    members: DataFrame,
    halls: DataFrame,
    employees: DataFrame,
    payments: DataFrame,
    training_schedule: DataFrame,
    system_employee_id: int = 1,
) -> WriteResult:
    """Book sessions in bulk: outcomes, new payments and sessions, and one audit row each."""
    req = requests_of(service_requests, "book_training")
    p = parse("payload", BOOKING_FIELDS)
    parsed = req.select("seq", "now", is_object().alias("_obj"), p.alias("p"))
    member, bad_member = as_integer(_field("member_id"))
    trainer, bad_trainer = as_integer(_field("trainer_id"))
    hall, bad_hall = as_integer(_field("hall_id"))
    logger, bad_logger = as_integer(_field("log_employee_id"))
    amount, bad_amount = as_amount(_field("amount"))
    when_, bad_when = as_timestamp(_field("training_date_time"))
    bad = (
        ~F.col("_obj")
        | bad_member
        | bad_trainer
        | bad_hall
        | bad_logger
        | bad_amount
        | bad_when
        | too_long(_field("training_name"), 100)
    )
    calls = parsed.select(
        "seq",
        "now",
        member.alias("member_id"),
        trainer.alias("trainer_id"),
        hall.alias("hall_id"),
        _field("training_name").alias("training_name"),
        when_.alias("training_date_time"),
        F.coalesce(amount, F.lit(0).cast(T.DecimalType(10, 2))).alias("amount"),
        F.coalesce(logger, F.lit(system_employee_id).cast("bigint")).alias("log_employee_id"),
        bad.alias("_bad"),
    )
    live_members = presence(members, "member_id", "member_id", live_only=True)
    staff = employees.select("employee_id").distinct()
    judged = (
        calls.join(live_members, "member_id", "left")
        .join(_ids(halls, "hall_id", "hall_id"), "hall_id", "left")
        .join(
            staff.select(F.col("employee_id").alias("trainer_id"), F.lit(True).alias("_trainer_found")),
            "trainer_id",
            "left",
        )
        .join(
            staff.select(
                F.col("employee_id").alias("log_employee_id"), F.lit(True).alias("_logger_found")
            ),
            "log_employee_id",
            "left",
        )
        .withColumn(
            "reason",
            first_reason(
                ("bad_value", F.col("_bad")),
                ("member_not_found", ~F.coalesce(present("member_id"), F.lit(False))),
                ("hall_not_found", F.col("hall_id_found").isNull()),
                ("negative_amount", F.col("amount") < 0),
                (
                    "missing_value",
                    F.col("trainer_id").isNull()
                    | F.col("training_name").isNull()
                    | F.col("training_date_time").isNull(),
                ),
                ("not_in_future", F.col("training_date_time") <= F.col("now")),
                ("unknown_trainer", F.col("_trainer_found").isNull()),
                ("unknown_employee", F.col("_logger_found").isNull()),
            ),
        )
    )
    ok = judged.where(F.col("reason").isNull())
    base_training = current_max(training_schedule, "training_id")
    base_payment = current_max(payments, "payment_id")
    new = assign_keys(ok, ["seq"], "training_id", base_training)
    new = new.withColumn("payment_id", F.lit(base_payment) + (F.col("training_id") - F.lit(base_training)))
    outcomes = judged.where(F.col("reason").isNotNull()).select(
        "seq",
        F.lit(False).alias("ok"),
        F.lit(None).cast("bigint").alias("training_id"),
        F.lit(None).cast("bigint").alias("payment_id"),
        "reason",
    ).unionByName(
        new.select(
            "seq",
            F.lit(True).alias("ok"),
            "training_id",
            "payment_id",
            F.lit(None).cast("string").alias("reason"),
        )
    )
    new_payments = new.select(
        "payment_id",
        "amount",
        F.col("now").alias("payment_date"),
        F.lit("Cash").alias("payment_type"),
        F.lit("Completed").alias("status"),
    )
    new_sessions = new.select(
        "training_id",
        "member_id",
        F.col("trainer_id").alias("employee_id"),
        "hall_id",
        "payment_id",
        "training_date_time",
        "training_name",
        F.lit("Scheduled").alias("status"),
    )
    audit = audit_rows(
        new,
        "log_employee_id",
        "INSERT",
        "TrainingSchedule",
        "training_id",
        "Client scheduled for training",
    )
    return WriteResult(
        outcomes, {"payments": new_payments, "training_schedule": new_sessions}, audit
    )


# --------------------------------------------------------------------------
# Equipment status


def update_equipment_status(service_requests: DataFrame, equipment: DataFrame) -> WriteResult:
    """Status changes: each call judged alone; the last accepted call per item wins."""
    req = requests_of(service_requests, "set_equipment_status")
    p = parse("payload", ["equipment_id", "new_status"])
    parsed = req.select("seq", "now", is_object().alias("_obj"), p.alias("p"))
    item, bad_item = as_integer(F.col("p.equipment_id"))
    status = F.col("p.new_status")
    calls = parsed.select(
        "seq",
        item.alias("equipment_id"),
        status.alias("new_status"),
        (~F.col("_obj") | bad_item | too_long(status, 20)).alias("_bad"),
    )
    judged = calls.join(_ids(equipment, "equipment_id", "equipment_id"), "equipment_id", "left").withColumn(
        "reason",
        first_reason(
            ("bad_value", F.col("_bad")),
            ("equipment_not_found", F.col("equipment_id_found").isNull()),
            ("missing_value", F.col("new_status").isNull()),
            ("invalid_status", ~is_one_of("new_status", EQUIPMENT_STATUSES)),
        ),
    )
    outcomes = judged.select("seq", F.col("reason").isNull().alias("ok"), "reason")
    last = (
        judged.where(F.col("reason").isNull())
        .groupBy("equipment_id")
        .agg(F.max_by(canonical("new_status", EQUIPMENT_STATUSES), "seq").alias("_new"))
    )
    updated = (
        equipment.join(last, "equipment_id", "left")
        .withColumn("status", F.coalesce("_new", "status"))
        .select(*equipment.columns)
    )
    return WriteResult(outcomes, tables={"equipment": updated})


def intake_outcome_summary(tables) -> DataFrame:
    """Accepted and rejected counts by service and reason, each job run alone."""
    t = tables
    runs = {
        "register_member": register_members(t.service_requests, t.members, t.employees),
        "create_contract": create_contracts(
            t.service_requests, t.members, t.subscription_types, t.employees, t.payments, t.contracts
        ),
        "book_training": book_trainings(
            t.service_requests, t.members, t.halls, t.employees, t.payments, t.training_schedule
        ),
        "set_equipment_status": update_equipment_status(t.service_requests, t.equipment),
    }
    frames = [
        r.outcomes.select(
            F.lit(method).alias("method"), F.coalesce("reason", F.lit("accepted")).alias("reason")
        )
        for method, r in runs.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("method", "reason").agg(F.count(F.lit(1)).alias("requests"))


# --------------------------------------------------------------------------
# Entry points taking a folder of tables


def _published(base: str, job: str, result: WriteResult) -> DataFrame:
    """Write a job's new rows, tables, audit rows and outcomes; return the outcomes."""
    return publish(base, job, result.outcomes, result.rows, result.tables, result.audit)


def run_register_members(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return _published(base, "register_members", register_members(t.service_requests, t.members, t.employees))


def run_create_contracts(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    result = create_contracts(
        t.service_requests, t.members, t.subscription_types, t.employees, t.payments, t.contracts
    )
    return _published(base, "create_contracts", result)


def run_book_trainings(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    result = book_trainings(
        t.service_requests, t.members, t.halls, t.employees, t.payments, t.training_schedule
    )
    return _published(base, "book_trainings", result)


def run_update_equipment_status(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return _published(base, "update_equipment_status", update_equipment_status(t.service_requests, t.equipment))


def run_intake_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return intake_outcome_summary(club_tables(spark, base))
