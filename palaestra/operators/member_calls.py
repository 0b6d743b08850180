"""Registrations, member updates and member deletions in one call order.

The three services meet in the members' phones and passports: a registration or
an update is refused while another member holds a key that it wants, and a key
is free again once its holder has taken another. Whether a call is accepted thus
depends on earlier calls of all three services.

All calls are judged at once, again and again. A pass takes the calls accepted
by the one before and lays out who held which key from which call to which. Each
call is then judged by the holders just before it. As a call depends on earlier
ones only, every pass settles at least the first call that was still wrong, and
in practice nearly all; it ends when no judgement changes. A member that changes
its phone a thousand times needs no more passes than one that does so once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaestra.functions import key_text
from palaestra.functions.payload import as_integer, first_reason, parse, requests_of
from palaestra.operators import changes
from palaestra.operators.intake import CREATED_SEQ, DELETED_SEQ, audit_rows, registration_calls
from palaestra.plans.keys import assign_keys, current_max, global_rank
from palaestra.plans.outputs import publish
from palaestra.session import checkpoint_dir
from palaestra.sources.tables import club_tables

log = logging.getLogger(__name__)

#: The position of what was stored before the first call.
STORED = -1
DATA_COLUMNS = (*changes.MEMBER_COLUMNS, "deleted_at")
HISTORY_COLUMNS = (
    "last_name",
    "first_name",
    "middle_name",
    "birth_date",
    "phone",
    "email",
    "passport_data",
    "deleted_at",
)
#: Calls so far apart in the queue are carried forward by different tasks.
CALLS_PER_STRETCH = 4096


@dataclass
class MemberCalls:
    """What the queue does to the members.

    ``outcomes``: ``seq``, ``method``, ``ok``, ``record_id`` and ``reason`` of each call.
    ``versions``: every state of every member, see :func:`member_history`.
    ``audit``: the audit rows of accepted registrations and updates.
    ``deletions``: the call (``seq``, ``now``) that deleted a live ``member_id``.
    ``registrations``: the call that made a new ``member_id``.
    """

    outcomes: DataFrame
    versions: DataFrame
    audit: DataFrame
    deletions: DataFrame
    registrations: DataFrame

    def members(self) -> DataFrame:
        """The members table after the queue."""
        return self.versions.where("valid_to is null").drop("version", "valid_from", "valid_to")

    def tracked_members(self, deleted_at: str) -> DataFrame:
        """The table after the queue, with the calls that created and deleted its rows.

        Members that the queue deleted have the time in ``deleted_at`` instead of
        in their own column, so that earlier calls still see them as live.
        """
        deaths = self.deletions.select("member_id", F.col("seq").alias(DELETED_SEQ), F.col("now").alias(deleted_at))
        births = self.registrations.select("member_id", F.col("seq").alias(CREATED_SEQ))
        tracked = self.members().join(births, "member_id", "left").join(deaths, "member_id", "left")
        return tracked.withColumn("deleted_at", F.when(F.col(DELETED_SEQ).isNull(), F.col("deleted_at")))


def _judge(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Decide all calls: adds ``ok``, ``owner`` and the numbers of holders of the wanted keys.

    ``calls`` has ``seq``, ``method``, ``target`` (the named member), ``fine``
    (whether the call passes its own checks), ``phone`` and ``passport``. An
    owner is a stored member's id, or for a member registered in the queue a
    negative number made from the call.
    """
    top = current_max(members, "member_id")
    born = lambda seq: -F.col(seq) - 2
    keys = members.select(
        "member_id",
        key_text("phone").alias("phone"),
        key_text("passport_data").alias("passport"),
        F.col("deleted_at").isNotNull().alias("gone"),
    )
    known = keys.select(F.col("member_id").alias("target"), F.lit(True).alias("known"))
    calls = calls.join(known, "target", "left").withColumn("known", F.col("known").isNotNull()).checkpoint(eager=True)
    touched = keys.join(calls.select(F.col("target").alias("member_id")).distinct(), "member_id", "left_semi")
    for kind in ("phone", "passport"):
        touched = touched.union(keys.join(calls.where(F.col(kind).isNotNull()).select(kind).distinct(), kind, "left_semi").select(keys.columns))
    stored = touched.distinct().checkpoint(eager=True)
    # Only these depend on the ids that registrations of the queue get.
    names_new = not calls.where(~F.col("known") & (F.col("target") > top)).isEmpty()

    judged = calls.withColumn("ok", F.col("fine"))
    passes = 0
    while True:
        passes += 1
        owner = F.when(F.col("method") == "register_member", born("seq")).when(F.col("known"), F.col("target"))
        if names_new:
            new = assign_keys(judged.where("method = 'register_member' and ok").select("seq"), ["seq"], "target", top)
            judged = judged.join(new.select("target", F.col("seq").alias("born")), "target", "left")
            owner = owner.when(F.col("born") < F.col("seq"), born("born"))
        judged = judged.withColumn("owner", owner).withColumn("ok", F.col("ok") & F.col("owner").isNotNull())
        ends = judged.where("method = 'delete_member' and owner is not null").select("owner", "seq")
        ends = ends.union(stored.where("gone").select("member_id", F.lit(STORED))).groupBy("owner").agg(F.min("seq").alias("end"))
        both = lambda phone, passport: F.inline(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("key")) for k, c in (("phone", phone), ("passport", passport))])
        )
        made = judged.select("owner", "seq", "ok", (F.col("method") == "delete_member").alias("deletes"), both("phone", "passport"))
        made = made.where("owner is not null and (deletes or key is not null)")
        held = stored.select(
            F.col("member_id").alias("owner"), F.lit(STORED).cast("long").alias("seq"), F.lit(True).alias("ok"), F.lit(False).alias("deletes"), both("phone", "passport")
        )
        slots = made.unionByName(held).join(ends, "owner", "left")
        # Only the first deletion turns a live holder into a deleted one.
        live = F.col("end").isNull() | (F.col("seq") < F.col("end")) | ((F.col("seq") == F.col("end")) & F.col("deletes"))
        holders = changes.holders_before(slots.withColumn("live", live), STORED)
        free = F.coalesce((F.col("phone_holders") <= 0) & (F.col("passport_holders") <= 0), F.lit(True))
        now = judged.select(*calls.columns, "owner", F.col("ok").alias("was")).join(holders, "seq", "left")
        now = now.withColumn("ok", F.col("fine") & F.col("owner").isNotNull() & free).checkpoint(eager=True)
        if now.where("ok != was").isEmpty():
            log.info("member calls settled in %d passes", passes)
            return now
        judged = now.select(*calls.columns, "ok")


def _carried(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """For each row and column the last value set before it (``<column>_before``) and up to it.

    Values are structs of one field, null where a row sets nothing. A member's
    rows are worked on in stretches of the queue, each of which knows what the
    ones before it set last.
    """
    rows = rows.withColumn("stretch", F.floor((F.col("seq") + 1) / CALLS_PER_STRETCH))
    last = rows.groupBy("owner", "stretch").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"{c}_last") for c in columns]
    )
    past = Window.partitionBy("owner").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("owner", "stretch", *[F.last(f"{c}_last", ignorenulls=True).over(past).alias(f"{c}_past") for c in columns])
    inside = Window.partitionBy("owner", "stretch").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    own = rows.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"{c}_own") for c in columns])
    own = own.join(last, ["owner", "stretch"])
    kept = [c for c in rows.columns if c not in columns and c != "stretch"]
    before = [F.coalesce(f"{c}_own", f"{c}_past").alias(f"{c}_before") for c in columns]
    return own.select(*kept, *before, *[F.coalesce(c, f"{c}_own", f"{c}_past").alias(c) for c in columns])


def _versions(changed: DataFrame, members: DataFrame) -> DataFrame:
    """Number the states of the changed members and add the members that no call changed."""
    carried = _carried(changed, DATA_COLUMNS)
    differs = F.lit(False)
    for c in DATA_COLUMNS:
        differs = differs | ~F.col(f"{c}.v").eqNullSafe(F.col(f"{c}_before.v"))
    states = carried.where(F.col("first") | differs).select(
        "member_id", "seq", "valid_from", *[F.col(f"{c}.v").alias(c) for c in HISTORY_COLUMNS]
    )
    # Ranks over all states, so that a member with very many of them is spread over tasks.
    ranked = global_rank(states, ["member_id", "seq"], "place").checkpoint(eager=True)
    first = ranked.groupBy("member_id").agg(F.min("place").alias("first_place"))
    following = ranked.select("member_id", (F.col("place") - 1).alias("place"), F.col("valid_from").alias("valid_to"))
    numbered = ranked.join(following, ["member_id", "place"], "left").join(first, "member_id")
    version = (F.col("place") - F.col("first_place") + 1).cast("int")
    columns = ["member_id", version.alias("version"), "valid_from", "valid_to", *HISTORY_COLUMNS]
    never = F.lit(None).cast("timestamp_ntz")
    rest = members.join(first.select("member_id"), "member_id", "left_anti").select(
        "member_id", F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to"), *HISTORY_COLUMNS
    )
    return numbered.select(*columns).unionByName(rest)


def apply_member_calls(service_requests: DataFrame, members: DataFrame, employees: DataFrame) -> MemberCalls:
    """Apply registrations, updates and deletions of members one after the other in ``seq`` order.

    Each keeps its service's own rules (:func:`~palaestra.operators.intake.register_members`,
    :func:`~palaestra.operators.changes.apply_member_updates`,
    :func:`~palaestra.operators.changes.soft_delete_members`), but sees what earlier
    calls of all three did. Later calls may name members registered in the queue.
    """
    checkpoint_dir(service_requests.sparkSession)
    joins = registration_calls(service_requests, employees).checkpoint(eager=True)
    updates = changes.member_update_calls(service_requests, members).checkpoint(eager=True)
    target, _ = as_integer(parse("payload", ["member_id"]).getField("member_id"))
    ends = requests_of(service_requests, "delete_member").select("seq", "now", target.alias("member_id"))
    nothing = F.lit(None).cast("string")

    def calls_of(rows: DataFrame, method: str, target: Column, fine: Column, phone: Column, passport: Column) -> DataFrame:
        return rows.select(
            "seq", "now", F.lit(method).alias("method"), target.cast("long").alias("target"), fine.alias("fine"), phone.alias("phone"), passport.alias("passport")
        )

    unfit = F.col("_bad") | F.col("_invalid_birth") | F.col("_missing") | F.col("_unknown_emp")
    calls = (
        calls_of(joins, "register_member", F.lit(None), ~unfit, F.col("k1"), F.col("k2"))
        .unionByName(calls_of(updates, "update_member", F.col("member_id"), F.col("_well_formed"), F.col("_new_phone"), F.col("_new_passport")))
        .unionByName(calls_of(ends, "delete_member", F.col("member_id"), F.lit(True), nothing, nothing))
    )
    judged = _judge(calls, members)

    new = assign_keys(
        judged.where("method = 'register_member' and ok").select("seq", "now", "owner"), ["seq"], "member_id", current_max(members, "member_id")
    ).checkpoint(eager=True)
    ids = judged.join(new.select("owner", F.col("member_id").alias("new_id")), "owner", "left")
    ids = ids.select("seq", "now", "method", "ok", "owner", F.when(F.col("owner") < 0, F.col("new_id")).otherwise(F.col("owner")).alias("member_id"))
    ids = ids.checkpoint(eager=True)
    accepted = ids.where("ok")

    held = judged.where("method = 'register_member'").drop("now", "phone", "passport")
    reason = first_reason(
        ("bad_value", F.col("_bad")),
        ("duplicate_phone", F.col("live_phone_holders") > 0),
        ("duplicate_passport", F.col("live_passport_holders") > 0),
        ("invalid_birth_date", F.col("_invalid_birth")),
        ("missing_value", F.col("_missing")),
        ("key_held_by_deleted_client", (F.col("phone_holders") > 0) | (F.col("passport_holders") > 0)),
        ("unknown_employee", F.col("_unknown_emp")),
    )
    refused = joins.join(held, "seq").select("seq", reason.alias("reason"))
    asked = updates.select("seq", "member_id").unionByName(ends.select("seq", "member_id")).withColumnRenamed("member_id", "asked")
    outcomes = ids.join(refused, "seq", "left").join(asked, "seq", "left").select(
        "seq",
        "method",
        "ok",
        F.coalesce("member_id", "asked").alias("record_id"),
        F.when(F.col("ok"), None)
        .when(F.col("method") == "register_member", F.col("reason"))
        .when(F.col("method") == "update_member", "update_refused")
        .otherwise("not_found")
        .alias("reason"),
    )

    registered = joins.join(new.select("seq", "member_id", "owner"), "seq")
    applied = updates.drop("member_id").join(accepted.select("seq", "member_id", "owner"), "seq")
    was_live = members.where("deleted_at is not null").select("member_id")
    deaths = accepted.where("method = 'delete_member'").groupBy("member_id", "owner").agg(F.min(F.struct("seq", "now")).alias("call"))
    deaths = deaths.join(was_live, "member_id", "left_anti").select("member_id", "owner", "call.*").checkpoint(eager=True)
    types = {f.name: f.dataType for f in members.schema.fields}
    unset = {c: F.lit(None).cast(f"struct<v:{types[c].simpleString()}>") for c in DATA_COLUMNS}

    def states(rows: DataFrame, first: bool, values: dict[str, Column], valid_from: Column) -> DataFrame:
        columns = [values.get(c, unset[c]).cast(f"struct<v:{types[c].simpleString()}>").alias(c) for c in DATA_COLUMNS]
        return rows.select("member_id", "owner", "seq", F.lit(first).alias("first"), valid_from.cast("timestamp_ntz").alias("valid_from"), *columns)

    value = lambda c: F.struct((F.col("_birth") if c == "birth_date" else F.col(f"_v_{c}")).alias("v"))
    stored_values = {c: F.struct(F.col(c).alias("v")) for c in DATA_COLUMNS}
    fresh = registered.withColumn("deleted_at", F.lit(None).cast("timestamp_ntz"))
    touched = applied.select("owner").union(deaths.select("owner")).where("owner >= 0").distinct()
    base = members.join(touched.withColumnRenamed("owner", "member_id"), "member_id", "left_semi")
    base = base.withColumn("owner", F.col("member_id")).withColumn("seq", F.lit(STORED).cast("long"))
    changed = (
        states(base, True, stored_values, F.lit(None))
        .unionByName(states(fresh, True, stored_values, F.col("now")))
        .unionByName(states(applied, False, {c: F.when(F.col(f"_sets_{c}"), value(c)) for c in changes.MEMBER_COLUMNS}, F.col("now")))
        .unionByName(states(deaths, False, {"deleted_at": F.struct(F.col("now").alias("v"))}, F.col("now")))
    )
    audit = audit_rows(registered, "employee_id", "INSERT", "Clients", "member_id", "New client registered")
    audit = audit.unionByName(changes.audit_member_updates(applied))
    return MemberCalls(outcomes, _versions(changed, members), audit, deaths, new.select("member_id", "seq", "now"))


def member_history(service_requests: DataFrame, members: DataFrame, employees: DataFrame) -> DataFrame:
    """Every state of every member: as stored, as registered, and after each call that changed it.

    ``version`` counts a member's states from 1. A state holds from ``valid_from``
    (null if it was stored before the queue) to ``valid_to`` (null for the last).
    A call that leaves all values as they are makes no new state.
    """
    versions = apply_member_calls(service_requests, members, employees).versions
    return versions.select("member_id", "version", "valid_from", "valid_to", *HISTORY_COLUMNS)


def run_member_history(spark: SparkSession, base: str) -> DataFrame:
    """Member states under the requests that parse and name a known service."""
    from palaestra.operators.quality import quarantine_service_requests

    t = club_tables(spark, base)
    requests = quarantine_service_requests(t.service_requests)[0]
    return publish(base, "member_history", member_history(requests, t.members, t.employees))
