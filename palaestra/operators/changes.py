"""Change handling: soft deletes, member updates and contract changes, with audits.

Each job applies a queue of calls in ``seq`` order and returns the updated
table (or its changed columns) and the audit rows the change causes. Calls
that touch one row independently of other rows reduce to grouped aggregates
per key (the first applicable call, the last accepted value). Member updates
are the exception: a new phone or passport must not equal another member's
current one, so acceptance depends on earlier accepted calls of other
members. That is decided in passes, described at :func:`decide_member_updates`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaestra.functions import canonical, is_one_of, key_text, name2
from palaestra.functions.payload import DATE_PATTERN, as_integer, is_object, parse, requests_of
from palaestra.operators.intake import audit_rows, present, presence
from palaestra.plans.outputs import publish
from palaestra.schemas import CONTRACT_STATUSES, LENGTH_LIMITS
from palaestra.session import checkpoint_dir
from palaestra.sources.tables import club_tables

log = logging.getLogger(__name__)


@dataclass
class ChangeResult:
    """An updated table and the audit rows the change causes."""
    table: DataFrame
    audit: DataFrame | None = None


def target_calls(service_requests: DataFrame, method: str, key: str) -> DataFrame:
    """Calls to ``method`` with an object payload and an integer ``key``, once per seq."""
    req = requests_of(service_requests, method)
    raw = parse("payload", [key]).getField(key)
    value, _ = as_integer(raw)
    return req.where(is_object()).select("seq", "now", value.alias(key)).where(
        F.col(key).isNotNull()
    )


# --------------------------------------------------------------------------
# Soft deletes


def _soft_delete(table: DataFrame, calls: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Stamp live rows with the time of their first matching call.

    Returns the updated table and the matched calls (every call whose key
    names a row, repeats included).
    """
    matched = (
        calls.join(presence(table, key, key), key)
        .where(present(key))
        .select(*calls.columns)
    )
    first = matched.groupBy(key).agg(F.min(F.struct("seq", "now")).alias("_first"))
    updated = (
        table.join(first.select(key, F.col("_first.now").alias("_stamp")), key, "left")
        .withColumn("deleted_at", F.coalesce("deleted_at", "_stamp"))
        .select(*table.columns)
    )
    return updated, matched


def soft_delete_employees(
    service_requests: DataFrame, employees: DataFrame, system_employee_id: int = 1
) -> ChangeResult:
    """Stamp live staff named by delete calls; log every matched call."""
    calls = target_calls(service_requests, "delete_employee", "employee_id")
    updated, matched = _soft_delete(employees, calls, "employee_id")
    names = employees.select(
        "employee_id", name2("last_name", "first_name").alias("_name")
    ).dropDuplicates(["employee_id"])
    logged = matched.join(names, "employee_id")
    audit = audit_rows(
        logged,
        system_employee_id,
        "DELETE",
        "Employees",
        "employee_id",
        F.concat(F.lit("Soft delete employee: "), F.col("_name")),
    )
    return ChangeResult(updated, audit)


def soft_delete_members(service_requests: DataFrame, members: DataFrame) -> ChangeResult:
    """Stamp live members named by delete calls; no audit row, no cascade."""
    calls = target_calls(service_requests, "delete_member", "member_id")
    updated, _ = _soft_delete(members, calls, "member_id")
    return ChangeResult(updated)


# --------------------------------------------------------------------------
# Contract status changes and deletions


def contract_change_calls(
    service_requests: DataFrame, contracts: DataFrame, visits: DataFrame
) -> DataFrame:
    """The status changes and deletions that apply, with what each does.

    Per contract, the first applicable deletion (the contract exists and no
    visit names it) removes the row; status changes apply before it and
    nothing applies after it.
    """
    status_calls = requests_of(service_requests, "set_contract_status").where(is_object())
    p = parse("payload", ["contract_id", "status"])
    cid, _ = as_integer(p.getField("contract_id"))
    status = p.getField("status")
    changes = status_calls.select(
        "seq",
        "now",
        cid.alias("contract_id"),
        F.lit("UPDATE").alias("operation_type"),
        canonical(status, CONTRACT_STATUSES).alias("status"),
        F.coalesce(is_one_of(status, CONTRACT_STATUSES), F.lit(False)).alias("_valid"),
    ).where(F.col("_valid") & F.col("contract_id").isNotNull())
    delete_calls = requests_of(service_requests, "delete_contract").where(is_object())
    did, _ = as_integer(parse("payload", ["contract_id"]).getField("contract_id"))
    referenced = visits.select("contract_id").distinct()
    deletions = (
        delete_calls.select(
            "seq",
            "now",
            did.alias("contract_id"),
            F.lit("DELETE").alias("operation_type"),
            F.lit(None).cast("string").alias("status"),
            F.lit(True).alias("_valid"),
        )
        .where(F.col("contract_id").isNotNull())
        .join(referenced, "contract_id", "left_anti")
    )
    calls = (
        changes.unionByName(deletions)
        .join(presence(contracts, "contract_id", "contract_id"), "contract_id")
        .where(present("contract_id"))
        .drop("_from_contract_id", "_until_contract_id")
    )
    removal = (
        calls.where(F.col("operation_type") == "DELETE")
        .groupBy("contract_id")
        .agg(F.min("seq").alias("_deleted_by"))
    )
    return (
        calls.join(removal, "contract_id", "left")
        .where(F.col("_deleted_by").isNull() | (F.col("seq") <= F.col("_deleted_by")))
        .drop("_valid", "_deleted_by")
    )


def apply_contract_changes(
    service_requests: DataFrame,
    contracts: DataFrame,
    visits: DataFrame,
    system_employee_id: int = 1,
) -> ChangeResult:
    """The contracts after status changes and deletions, and one audit row per applied call."""
    applied = contract_change_calls(service_requests, contracts, visits).checkpoint(eager=True)
    removed = applied.where(F.col("operation_type") == "DELETE").select("contract_id")
    last_status = (
        applied.where(F.col("operation_type") == "UPDATE")
        .groupBy("contract_id")
        .agg(F.max_by("status", "seq").alias("_status"))
    )
    table = (
        contracts.join(removed, "contract_id", "left_anti")
        .join(last_status, "contract_id", "left")
        .withColumn("status", F.coalesce("_status", "status"))
        .select(*contracts.columns)
    )
    audit = audit_rows(
        applied,
        system_employee_id,
        "UPDATE",
        "Contracts",
        "contract_id",
        F.when(F.col("operation_type") == "DELETE", F.lit("Contract deleted")).otherwise(
            F.lit("Contract updated")
        ),
    ).withColumn(
        "operation_type",
        F.when(F.col("description") == "Contract deleted", F.lit("DELETE")).otherwise(
            F.lit("UPDATE")
        ),
    )
    return ChangeResult(table, audit)


def audit_row_images(
    before: DataFrame,
    after: DataFrame,
    key: str,
    table_name: str,
    descriptions: dict[str, str],
    when,
    system_employee_id: int = 1,
) -> DataFrame:
    """Audit rows from the before and after images of the rows a statement touched.

    A key only in ``after`` was inserted, only in ``before`` deleted, in both
    updated (even when no value changed). ``descriptions`` maps INSERT,
    UPDATE and DELETE to the logged text; ``when`` is the time of the change.
    """
    b = before.select(F.col(key).alias("_k"), F.lit(True).alias("_before"))
    a = after.select(F.col(key).alias("_k"), F.lit(True).alias("_after"))
    kind = (
        F.when(F.col("_before").isNull(), F.lit("INSERT"))
        .when(F.col("_after").isNull(), F.lit("DELETE"))
        .otherwise(F.lit("UPDATE"))
    )
    text = F.create_map(*[x for k, v in descriptions.items() for x in (F.lit(k), F.lit(v))])
    return (
        b.join(a, "_k", "full")
        .select(
            F.lit(system_employee_id).cast("bigint").alias("employee_id"),
            (when if not isinstance(when, str) else F.lit(when).cast("timestamp_ntz")).alias(
                "operation_time"
            ),
            kind.alias("operation_type"),
            F.lit(table_name).alias("table_name"),
            F.col("_k").cast("bigint").alias("record_id"),
        )
        .withColumn("description", text[F.col("operation_type")])
    )


CONTRACT_AUDIT_TEXT = {
    "INSERT": "New contract created",
    "UPDATE": "Contract updated",
    "DELETE": "Contract deleted",
}


# --------------------------------------------------------------------------
# Member updates


MEMBER_TEXT = ("last_name", "first_name", "middle_name", "phone", "email", "passport_data")
MEMBER_COLUMNS = MEMBER_TEXT + ("birth_date",)
REQUIRED_ON_UPDATE = ("last_name", "first_name", "phone", "passport_data")
AUDITED_ON_UPDATE = ("last_name", "first_name", "middle_name", "phone", "email")
# The position of what was stored before the first call.
_STORED = -(2**62)


def member_update_calls(service_requests: DataFrame, members: DataFrame) -> DataFrame:
    """Parse update calls and apply every check that needs no other call.

    Returns one row per call with ``_static_ok`` (``_well_formed``, and the member
    exists), the assigned values,
    ``_sets_<column>`` flags and the normalised new keys ``_new_phone`` and
    ``_new_passport`` (null when not assigned).
    """
    req = requests_of(service_requests, "update_member")
    p = parse("payload", ["member_id"], maps=("set",))
    calls = req.select("seq", "now", is_object().alias("_obj"), p.alias("p"))
    mid, _ = as_integer(F.col("p.member_id"))
    assigned = F.col("p.set")
    cols = []
    for c in MEMBER_COLUMNS:
        cols.append(F.coalesce(F.map_contains_key(assigned, F.lit(c)), F.lit(False)).alias(f"_sets_{c}"))
        cols.append(assigned.getItem(c).alias(f"_v_{c}"))
    parsed = calls.select(
        "seq", "now", "_obj", mid.alias("member_id"), assigned.isNotNull().alias("_set_ok"), *cols
    )
    birth_text = F.trim(F.col("_v_birth_date"))
    birth = F.when(birth_text.rlike(DATE_PATTERN), F.try_to_date(birth_text, "yyyy-MM-dd"))
    broken = [~F.col("_obj"), F.col("member_id").isNull(), ~F.col("_set_ok")]
    for c in MEMBER_TEXT:
        broken.append(F.col(f"_sets_{c}") & F.coalesce(F.char_length(f"_v_{c}") > LENGTH_LIMITS[c], F.lit(False)))
    for c in REQUIRED_ON_UPDATE:
        broken.append(F.col(f"_sets_{c}") & F.col(f"_v_{c}").isNull())
    broken.append(F.col("_sets_birth_date") & birth.isNull())
    broken.append(
        F.col("_sets_birth_date")
        & F.coalesce(birth.cast(T.TimestampNTZType()) >= F.col("now"), F.lit(False))
    )
    any_broken = broken[0]
    for b in broken[1:]:
        any_broken = any_broken | F.coalesce(b, F.lit(True))
    return (
        parsed.withColumn("_birth", birth)
        .join(presence(members, "member_id", "member_id"), "member_id", "left")
        .withColumn("_well_formed", ~any_broken)
        .withColumn("_static_ok", F.col("_well_formed") & F.coalesce(present("member_id"), F.lit(False)))
        .withColumn("_new_phone", F.when(F.col("_sets_phone"), key_text("_v_phone")))
        .withColumn("_new_passport", F.when(F.col("_sets_passport_data"), key_text("_v_passport_data")))
    )


def holders_before(slots: DataFrame, stored: int) -> DataFrame:
    """For each wanted key how many members held it just before the call, and how many of them were live.

    ``slots`` has what each call (or stored row) of an ``owner`` does to its phone
    or passport (``kind``): the ``key`` it wants, whether it is accepted, and
    whether it deletes the owner. The owner itself does not count as a holder.
    Stored rows have ``stored`` as their ``seq``, below that of every call.
    """
    own = Window.partitionBy("owner", "kind").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.when(F.col("ok"), F.col("key"))
    slots = slots.withColumn("held", F.last(taken, ignorenulls=True).over(own))
    live = F.when(F.col("live"), 1).otherwise(0)
    takes = slots.where("key is not null").select(
        "kind",
        "key",
        "seq",
        F.when(F.col("ok"), 1).otherwise(0).alias("all"),
        F.when(F.col("ok"), live).otherwise(0).alias("alive"),
        F.when(F.col("held") == F.col("key"), 1).otherwise(0).alias("own"),
        F.lit(True).alias("asks"),
    )
    # An accepted change gives up the key held so far; a deletion keeps it, but no longer for a live member.
    leaves = slots.where("ok and held is not null").select(
        "kind",
        F.col("held").alias("key"),
        "seq",
        F.when(F.col("deletes"), 0).otherwise(-1).alias("all"),
        (-live).alias("alive"),
        F.lit(0).alias("own"),
        F.lit(False).alias("asks"),
    )
    before = Window.partitionBy("kind", "key").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    count = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    counted = takes.unionByName(leaves).select(
        "seq", "kind", "asks", (count("all") - F.col("own")).alias("holders"), count("alive").alias("live_holders")
    )
    of = lambda kind, c: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col(c))), F.lit(0))
    return counted.where(F.col("asks") & (F.col("seq") > stored)).groupBy("seq").agg(
        of("phone", "holders").alias("phone_holders"),
        of("phone", "live_holders").alias("live_phone_holders"),
        of("passport", "holders").alias("passport_holders"),
        of("passport", "live_holders").alias("live_passport_holders"),
    )


def decide_member_updates(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Accepted update calls (``seq``), applying the uniqueness rule in call order.

    Calls that assign neither phone nor passport need no other call and are
    accepted when their own checks pass. The others are judged all at once, again
    and again: each by who would hold its keys just before it if the judgements
    of the last pass were right. A call depends on earlier ones only, so every
    pass settles at least the first call that was still wrong; it ends when no
    judgement changes. The number of passes is that of calls which decide about
    each other in a row, however often a member changes its keys.
    """
    checkpoint_dir(calls.sparkSession)
    valid = calls.where("_static_ok")
    keyless = F.col("_new_phone").isNull() & F.col("_new_passport").isNull()
    plain = valid.where(keyless).select("seq")
    wanted = valid.where(~keyless).select(
        "seq", "member_id", F.col("_new_phone").alias("phone"), F.col("_new_passport").alias("passport")
    ).checkpoint(eager=True)
    keys = members.select(
        "member_id", key_text("phone").alias("phone"), key_text("passport_data").alias("passport")
    )
    involved = keys.join(wanted.select("member_id").distinct(), "member_id", "left_semi")
    for kind in ("phone", "passport"):
        holders = keys.join(wanted.where(F.col(kind).isNotNull()).select(kind).distinct(), kind, "left_semi")
        involved = involved.unionByName(holders)
    stored = _key_slots(
        involved.dropDuplicates(["member_id"]).select("*", F.lit(_STORED).alias("seq"), F.lit(True).alias("ok"))
    ).checkpoint(eager=True)
    judged = wanted.withColumn("ok", F.lit(True))
    passes = 0
    while True:
        passes += 1
        slots = _key_slots(judged).where(F.col("key").isNotNull()).unionByName(stored)
        free = (F.col("phone_holders") <= 0) & (F.col("passport_holders") <= 0)
        found = holders_before(slots, _STORED).select("seq", free.alias("_free"))
        now = (
            judged.withColumnRenamed("ok", "_was")
            .join(found, "seq")
            .select(*wanted.columns, "_was", F.col("_free").alias("ok"))
            .checkpoint(eager=True)
        )
        judged = now.drop("_was")
        if now.where("ok != _was").isEmpty():
            break
    log.info("member updates settled in %d passes", passes)
    return plain.unionByName(judged.where("ok").select("seq"))


def _key_slots(rows: DataFrame) -> DataFrame:
    """A row for the phone and one for the passport of each call or stored member, as :func:`holders_before` takes them."""
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("key")) for kind in ("phone", "passport")]
    return rows.select(
        F.col("member_id").alias("owner"),
        "seq",
        "ok",
        F.lit(False).alias("deletes"),
        F.lit(True).alias("live"),
        F.inline(F.array(*kinds)),
    )


def apply_member_updates(service_requests: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The member table after all accepted updates, and the accepted calls."""
    calls = member_update_calls(service_requests, members).checkpoint(eager=True)
    accepted = calls.join(decide_member_updates(calls, members), "seq", "left_semi")
    latest = accepted.groupBy("member_id").agg(
        *[
            F.max_by(
                F.struct(F.col(f"_v_{c}").alias("v")) if c != "birth_date" else F.struct(F.col("_birth").alias("v")),
                F.when(F.col(f"_sets_{c}"), F.col("seq")),
            ).alias(f"_last_{c}")
            for c in MEMBER_COLUMNS
        ]
    )
    out = members.join(latest, "member_id", "left")
    for c in MEMBER_COLUMNS:
        out = out.withColumn(
            c, F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.v")).otherwise(F.col(c))
        )
    return out.select(*members.columns), accepted


def audit_member_updates(accepted: DataFrame, system_employee_id: int = 1) -> DataFrame:
    """One audit row per accepted update that assigns a name, phone or email."""
    watched = F.lit(False)
    for c in AUDITED_ON_UPDATE:
        watched = watched | F.col(f"_sets_{c}")
    return audit_rows(
        accepted.where(watched),
        system_employee_id,
        "UPDATE",
        "Clients",
        "member_id",
        "Client data updated",
    )


# --------------------------------------------------------------------------
# Entry points taking a folder of tables


def run_soft_delete_employees(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    result = soft_delete_employees(t.service_requests, t.employees)
    stamps = result.table.select("employee_id", "deleted_at")
    return publish(base, "soft_delete_employees", stamps, None, {"employees": result.table}, result.audit)


def run_soft_delete_members(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    table = soft_delete_members(t.service_requests, t.members).table
    return publish(base, "soft_delete_members", table.select("member_id", "deleted_at"), None, {"members": table})


def run_apply_contract_changes(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    table = apply_contract_changes(t.service_requests, t.contracts, t.visits).table
    return publish(base, "apply_contract_changes", table, None, {"contracts": table})


def run_audit_contract_changes(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    audit = apply_contract_changes(t.service_requests, t.contracts, t.visits).audit
    return publish(base, "audit_contract_changes", audit.drop("ordinal"), audit=audit)


def run_apply_member_updates(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    table = apply_member_updates(t.service_requests, t.members)[0]
    return publish(base, "apply_member_updates", table, None, {"members": table})


def run_audit_member_updates(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    _, accepted = apply_member_updates(t.service_requests, t.members)
    audit = audit_member_updates(accepted)
    return publish(base, "audit_member_updates", audit.drop("ordinal"), audit=audit)
