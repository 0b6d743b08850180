"""Turnstile processing and visit analytics.

Entries are judged against one snapshot of contracts: an entry on day ``d``
is admitted under the member's lowest Active contract whose end date is on or
after ``d`` (start dates and member deletion are not checked). Eligibility is
decided once per (member, day) and joined back, so a card used thousands of
times a day costs one decision per day, and the hot key of the join is a
member-day rather than a member.

Windows over a member's events are bucketed by hour: the heavy per-event work
is partitioned by (member, hour), and only one summary row per member-hour
crosses hours. A shared pass holding a large share of the feed is therefore
spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaestra.functions import (
    DEFAULT_AS_OF,
    date_literal,
    elapsed_hours,
    elapsed_minutes,
    epoch_micros,
    is_value,
    month_of,
    ts_literal,
)
from palaestra.plans.keys import assign_keys_above, global_rank
from palaestra.plans.outputs import publish
from palaestra.session import checkpoint_dir
from palaestra.sources.tables import club_tables

_MICROS_PER_HOUR = 3_600_000_000


# --------------------------------------------------------------------------
# The turnstile feed


HOUR = "_hour"


def hour_index(ts) -> Column:
    """Number of whole hours since 1970-01-01 of a zone-less timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def once_by_member_hour(events: DataFrame, order: str) -> DataFrame:
    """Events hash-partitioned by (member, hour of ``ts``), of equal ones the first by ``order``."""
    ev = events.withColumn(HOUR, hour_index("ts")).repartition("member_id", HOUR)
    copy = F.row_number().over(Window.partitionBy("member_id", HOUR, "seq").orderBy(order))
    return ev.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def feed_by_member_hour(gate_events: DataFrame) -> DataFrame:
    """Usable events once each, hash-partitioned by (member, hour of ``ts``).

    Usable: member and time present, kind ``in`` or ``out`` (trimmed, any
    case). Resent copies are identical rows, so they share member and hour
    and are removed inside that partitioning; the windows and joins of the
    turnstile jobs then reuse it, and the feed is shuffled once.
    """
    kind = F.lower(F.trim(F.col("kind")))
    usable = F.col("member_id").isNotNull() & F.col("ts").isNotNull() & kind.isin("in", "out")
    events = gate_events.where(usable).select("seq", "member_id", kind.alias("kind"), "ts", "gate", "received_at")
    return once_by_member_hour(events, "received_at")


def valid_gate_events(gate_events: DataFrame) -> DataFrame:
    """Usable events once each: member and time present, kind ``in`` or ``out``."""
    return feed_by_member_hour(gate_events).drop(HOUR)


def lowest_contracts(days: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each distinct ``member_id, _day``, the lowest Active contract ending on that day or later, or null.

    Days and end dates of a member are read from the latest to the earliest, and
    the lowest contract id seen so far is the answer. No day meets the member's
    contracts one by one, and both sides are reduced to one row per date first.
    """
    ends = (
        contracts.where(is_value("status", "Active") & F.col("end_date").isNotNull())
        .groupBy("member_id", F.col("end_date").alias("_day"))
        .agg(F.min("contract_id").alias("_lowest"))
        .withColumn("_asked", F.lit(False))
    )
    asked = days.where("member_id is not null and _day is not null").select(
        "member_id", "_day", F.lit(None).cast("long").alias("_lowest"), F.lit(True).alias("_asked")
    )
    later = Window.partitionBy("member_id").orderBy(F.desc("_day"))
    seen = later.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        asked.unionByName(ends)
        .withColumn("contract_id", F.min("_lowest").over(seen))
        .where("_asked")
        .select("member_id", "_day", "contract_id")
    )


def entry_decisions(entries: DataFrame, contracts: DataFrame) -> DataFrame:
    """Judge entries (``seq, member_id, ts``) against the contracts.

    Adds ``ok``, ``contract_id`` and ``reason``. Work is done per distinct
    (member, day); the per-day decisions are then joined back to the entries.
    Entries that carry the hour bucket of :func:`feed_by_member_hour` are
    joined back on (member, hour), which keeps their partitioning.
    """
    keyed = entries.withColumn("_day", F.to_date("ts"))
    decided = lowest_contracts(keyed.select("member_id", "_day").distinct(), contracts)
    if HOUR in entries.columns:
        per_hour = (
            keyed.select("member_id", HOUR, "_day")
            .distinct()
            .join(decided, ["member_id", "_day"], "left")
            .select("member_id", HOUR, "contract_id")
        )
        joined = keyed.join(per_hour, ["member_id", HOUR], "left")
    else:
        joined = keyed.join(decided, ["member_id", "_day"], "left")
    ok = F.col("contract_id").isNotNull()
    return (
        joined.withColumn("ok", ok)
        .withColumn("reason", F.when(~ok, F.lit("no_eligible_contract")))
        .drop("_day")
    )


def check_in(gate_events: DataFrame, contracts: DataFrame) -> DataFrame:
    """One decision per valid entry event.

    The de-duplicated, partitioned entries are read by several branches of
    the plan (distinct member-days, member-hours, the join back), so they are
    checkpointed once; the checkpoint keeps their partitioning.
    """
    checkpoint_dir(gate_events.sparkSession)
    entries = (
        feed_by_member_hour(gate_events)
        .where(F.col("kind") == "in")
        .select("seq", "member_id", "ts", HOUR)
        .checkpoint(eager=True)
    )
    return entry_decisions(entries, contracts).select(
        "seq",
        "member_id",
        F.col("ts").alias("check_in_time"),
        "ok",
        "contract_id",
        "reason",
    )


def admitted_visits(decisions: DataFrame, visits: DataFrame) -> DataFrame:
    """Open visit rows for the admitted entries, ids above the current maximum."""
    admitted = decisions.where("ok").select("seq", "contract_id", "member_id", "check_in_time")
    return assign_keys_above(admitted, ["seq"], "visit_id", visits, "visit_id").select(
        "visit_id",
        "contract_id",
        "member_id",
        "check_in_time",
        F.lit(None).cast(T.TimestampNTZType()).alias("check_out_time"),
    )


def check_out(gate_events: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply exits to stored visits.

    A member's first exit, in (ts, seq) order, closes every open visit of the
    member at its time; later exits close nothing. Returns the per-exit
    outcomes and the updated visits. Both sides reduce to one row per member
    (partial aggregates) before any join.
    """
    exits = valid_gate_events(gate_events).where(F.col("kind") == "out")
    first = exits.groupBy("member_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    first = first.select(
        "member_id", F.col("_first.ts").alias("_first_ts"), F.col("_first.seq").alias("_first_seq")
    )
    open_counts = (
        visits.where(F.col("check_out_time").isNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("_open"))
    )
    # Joined by event, not by member, so a card with very many exits is spread.
    closing = first.join(open_counts, "member_id").select(F.col("_first_seq").alias("seq"), "_open")
    outcomes = (
        exits.select("seq", "member_id")
        .join(closing, "seq", "left")
        .select("seq", "member_id", F.coalesce("_open", F.lit(0)).cast("bigint").alias("closed"))
        .select(
            "seq",
            "member_id",
            (F.col("closed") > 0).alias("ok"),
            "closed",
            F.when(F.col("closed") == 0, F.lit("no_open_visit")).alias("reason"),
        )
    )
    columns = ("visit_id", "contract_id", "member_id", "check_in_time", "check_out_time")
    still_open = (
        visits.where(F.col("check_out_time").isNull())
        .join(first.select("member_id", "_first_ts"), "member_id", "left")
        .withColumn("check_out_time", F.col("_first_ts"))
    )
    updated = visits.where(F.col("check_out_time").isNotNull()).select(*columns).union(still_open.select(*columns))
    return outcomes, updated


def next_exit_times(events: DataFrame) -> DataFrame:
    """For each event (``seq, member_id, kind, ts``), the time of the member's
    next exit strictly after it in (ts, seq) order, as ``next_out``.

    Per-event windows run within (member, hour) partitions. Exits in later
    hours come from one summary row per member-hour: the earliest exit of
    that hour, carried backwards over the member's hours. Events from
    :func:`feed_by_member_hour` keep their partitioning throughout.
    """
    ev = events if HOUR in events.columns else events.withColumn(HOUR, hour_index("ts"))
    within = Window.partitionBy("member_id", HOUR).orderBy("ts", "seq").rowsBetween(
        1, Window.unboundedFollowing
    )
    exit_ts = F.when(F.col("kind") == "out", F.col("ts"))
    ev = ev.withColumn("_next_same", F.first(exit_ts, ignorenulls=True).over(within))
    hours = ev.groupBy("member_id", HOUR).agg(F.min(exit_ts).alias("_first_out"))
    later = Window.partitionBy("member_id").orderBy(HOUR).rowsBetween(
        1, Window.unboundedFollowing
    )
    hours = hours.select(
        "member_id", HOUR, F.min("_first_out").over(later).alias("_next_later")
    )
    return (
        ev.join(hours, ["member_id", HOUR])
        .withColumn("next_out", F.coalesce("_next_same", "_next_later"))
        .drop("_next_same", "_next_later")
    )


def pair_visits(gate_events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rebuild visits: each admitted entry ends at the member's next exit.

    An exit closes every admitted entry still open, so an entry's end is the
    first exit after it whether or not that exit closed anything else.
    Denied entries leave no row; arrival order plays no part. The
    de-duplicated feed is checkpointed once (keeping its partitioning by
    member and hour) because the exit windows and the decisions both read it.
    """
    checkpoint_dir(gate_events.sparkSession)
    events = (
        feed_by_member_hour(gate_events)
        .select("seq", "member_id", "kind", "ts", HOUR)
        .checkpoint(eager=True)
    )
    with_next = next_exit_times(events).where(F.col("kind") == "in")
    decided = entry_decisions(with_next, contracts).where("ok")
    return decided.select(
        F.col("seq").alias("visit_seq"),
        "member_id",
        "contract_id",
        F.col("ts").alias("check_in_time"),
        F.col("next_out").alias("check_out_time"),
    )


# --------------------------------------------------------------------------
# Stored-visit analytics


def daily_attendance(visits: DataFrame) -> DataFrame:
    """Visits, distinct members and open visits per entry day."""
    return visits.groupBy(F.to_date("check_in_time").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("member_id").alias("members"),
        F.count(F.when(F.col("check_out_time").isNull(), F.lit(1))).alias("open_visits"),
    )


def member_visit_frequency(visits: DataFrame) -> DataFrame:
    """Visits and distinct visit days per member and calendar month."""
    return visits.groupBy("member_id", month_of("check_in_time").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct(F.to_date("check_in_time")).alias("days"),
    )


def inactive_members(
    members: DataFrame,
    contracts: DataFrame,
    visits: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Live members with a running Active contract and no visit in the last 30 days."""
    now = ts_literal(as_of)
    today = F.to_date(now)
    running = (
        contracts.where(
            is_value("status", "Active")
            & (F.col("start_date") <= today)
            & (F.col("end_date") >= today)
        )
        .select("member_id")
        .distinct()
    )
    last = (
        visits.where(F.col("check_in_time") < now)
        .groupBy("member_id")
        .agg(F.max("check_in_time").alias("last_visit_at"))
    )
    return (
        members.where(F.col("deleted_at").isNull())
        .select("member_id")
        .join(running, "member_id", "left_semi")
        .join(last, "member_id", "left")
        .where(F.coalesce(F.col("last_visit_at") < now - F.expr("INTERVAL 30 DAYS"), F.lit(True)))
    )


def closed_visit_lengths(visits: DataFrame) -> DataFrame:
    """Closed visits (exit present, not before entry) with exact length in minutes."""
    return visits.where(
        F.col("check_out_time").isNotNull() & (F.col("check_out_time") >= F.col("check_in_time"))
    ).select(
        "visit_id",
        "member_id",
        "check_in_time",
        elapsed_minutes("check_in_time", "check_out_time").alias("minutes"),
    )


def visit_duration_stats(visits: DataFrame) -> DataFrame:
    """Per member: count, mean, exact median and longest closed visit.

    The median is exact without gathering a member's visits in one task: all
    lengths are ranked globally by (member, length) with range partitioning,
    and each member's middle rows are picked by position.
    """
    lengths = closed_visit_lengths(visits)
    stats = lengths.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.min("minutes").alias("_min"),
    )
    ranked = global_rank(lengths, ["member_id", "minutes", "visit_id"], out="_r")
    first = ranked.groupBy("member_id").agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    # One or two middle ranks per member, joined by rank, so a member with very many visits is spread.
    middle = first.select(F.explode(F.array_distinct(F.array(lo, hi))).alias("_at"), "_first").select(
        (F.col("_first") + F.col("_at") - 1).alias("_r")
    )
    medians = (
        ranked.join(middle, "_r")
        .groupBy("member_id")
        .agg(F.avg("minutes").alias("median_minutes"))
    )
    return stats.join(medians, "member_id").select(
        "member_id", "visits", "mean_minutes", "median_minutes", "max_minutes"
    )


def overdue_open_visits(
    visits: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, hours: float = 12
) -> DataFrame:
    """Open visits entered at least ``hours`` before ``as_of``, with hours open."""
    now = ts_literal(as_of)
    bound = now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600))
    return visits.where(
        F.col("check_out_time").isNull() & (F.col("check_in_time") <= bound)
    ).select(
        "visit_id",
        "member_id",
        "check_in_time",
        elapsed_hours("check_in_time", now).alias("hours_open"),
    )


def top_visitors(visits: DataFrame, k: int = 10) -> DataFrame:
    """The k members with most visits; ties by member_id. The limit is the report."""
    counts = visits.groupBy("member_id").agg(F.count(F.lit(1)).alias("visits"))
    top = counts.orderBy(F.col("visits").desc(), F.col("member_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("member_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "member_id", "visits")


def training_attendance_check(training_schedule: DataFrame, visits: DataFrame) -> DataFrame:
    """Completed sessions whose member has no stored visit on the session's day."""
    visited = visits.select("member_id", F.to_date("check_in_time").alias("_day"))
    return (
        training_schedule.where(is_value("status", "Completed"))
        .select(
            "training_id",
            "member_id",
            "training_date_time",
            F.to_date("training_date_time").alias("_day"),
        )
        .join(visited, ["member_id", "_day"], "left_anti")
        .select("training_id", "member_id", "training_date_time")
    )


def visits_outside_contract(visits: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each visit and issue with the contract it names: missing, another member's, or outside its term."""
    c = contracts.select(
        "contract_id",
        F.col("member_id").alias("_owner"),
        "start_date",
        "end_date",
        F.lit(True).alias("_found"),
    )
    day = F.to_date("check_in_time")
    issues = F.when(F.col("_found").isNull(), F.array(F.lit("missing_contract"))).otherwise(
        F.array_compact(
            F.array(
                F.when(~F.col("_owner").eqNullSafe(F.col("member_id")), F.lit("other_member")),
                F.when(day < F.col("start_date"), F.lit("before_start")),
                F.when(day > F.col("end_date"), F.lit("after_end")),
            )
        )
    )
    return (
        visits.join(c, "contract_id", "left")
        .select("visit_id", F.explode(issues).alias("issue"))
    )


def deleted_member_activity(
    members: DataFrame, visits: DataFrame, gate_events: DataFrame
) -> DataFrame:
    """Entries by soft-deleted members at or after their deletion, from visits and the feed."""
    deleted = members.where(F.col("deleted_at").isNotNull()).select("member_id", "deleted_at")
    from_visits = (
        visits.join(deleted, "member_id")
        .where(F.col("check_in_time") >= F.col("deleted_at"))
        .select(
            F.lit("visits").alias("source"),
            F.col("visit_id").alias("record_id"),
            "member_id",
            F.col("check_in_time").alias("at"),
            "deleted_at",
        )
    )
    entries = (
        gate_events.where(
            F.col("ts").isNotNull()
            & F.col("member_id").isNotNull()
            & (F.lower(F.trim("kind")) == "in")
        )
        .dropDuplicates(["seq"])
        .select("seq", "member_id", "ts")
    )
    from_gates = (
        entries.join(deleted, "member_id")
        .where(F.col("ts") >= F.col("deleted_at"))
        .select(
            F.lit("gate_events").alias("source"),
            F.col("seq").alias("record_id"),
            "member_id",
            F.col("ts").alias("at"),
            "deleted_at",
        )
    )
    return from_visits.unionByName(from_gates)


# --------------------------------------------------------------------------
# Occupancy


def _visit_intervals(visits: DataFrame, as_of) -> DataFrame:
    """Visits as half-open intervals [check_in_time, end); empty ones dropped."""
    end = F.coalesce(F.col("check_out_time"), ts_literal(as_of))
    return visits.select(
        "visit_id", "member_id", F.col("check_in_time").alias("start"), end.alias("end")
    ).where(F.col("end") > F.col("start"))


def member_presence(hours: DataFrame) -> DataFrame:
    """Union of each member's spans of whole hours (``start``, ``end``), as disjoint spans.

    Of the spans that start in one hour only the longest matters. So a member
    has at most one row per hour of the period, however many visits.
    """
    longest = hours.groupBy("member_id", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("member_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    uncovered = F.greatest("start", F.max("end").over(earlier))
    return longest.select("member_id", uncovered.alias("start"), "end").where(F.col("start") < F.col("end"))


def _first_hour_at_or_after(ts) -> Column:
    """Index of the first hour boundary at or after ``ts``."""
    micros = epoch_micros(ts)
    return F.ceil(micros / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def _hours_covered(intervals: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """The hour boundaries in [first_hour, last_hour] that each interval contains, as [start, end) of hour numbers."""
    start = F.greatest(_first_hour_at_or_after("start"), F.lit(first_hour))
    end = F.least(_first_hour_at_or_after("end"), F.lit(last_hour + 1))
    return intervals.select("member_id", start.alias("start"), end.alias("end")).where(F.col("start") < F.col("end"))


def _present_per_hour(hours: DataFrame) -> DataFrame:
    """Changes in the number of spans that contain an hour boundary.

    Each span adds +1 at its first covered hour and -1 after its last;
    the running sum over hours (one row per hour of the grid) gives the count.
    """
    return (
        hours.select(F.col("start").alias("_h"), F.lit(1).alias("_d"))
        .unionByName(hours.select(F.col("end").alias("_h"), F.lit(-1).alias("_d")))
        .groupBy("_h")
        .agg(F.sum("_d").alias("_d"))
    )


def hourly_occupancy(
    visits: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    first: str = "2025-01-01 00:00:00",
    last: str = "2025-06-30 23:00:00",
) -> DataFrame:
    """Visits and distinct members inside at each hour start, zeros included.

    Open visits count until ``as_of``. The work is a sweep: interval ends
    become +1/-1 deltas aggregated per hour, then summed along the hour grid,
    whose size is fixed by the reporting period, not by the data.
    """
    spark = visits.sparkSession
    first_dt = _dt.datetime.fromisoformat(first)
    last_dt = _dt.datetime.fromisoformat(last)
    epoch = _dt.datetime(1970, 1, 1)
    h0 = int((first_dt - epoch).total_seconds() // 3600)
    h1 = int((last_dt - epoch).total_seconds() // 3600)
    grid = spark.range(h0, h1 + 1).withColumnRenamed("id", "_h")
    hours = _hours_covered(_visit_intervals(visits, as_of), h0, h1)
    v = _present_per_hour(hours).withColumnRenamed("_d", "_dv")
    m = _present_per_hour(member_presence(hours)).withColumnRenamed("_d", "_dm")
    running = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(F.broadcast(v), "_h", "left")
        .join(F.broadcast(m), "_h", "left")
        .select(
            F.timestamp_add("HOUR", F.col("_h"), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).alias(
                "hour_start"
            ),
            F.sum(F.coalesce("_dv", F.lit(0))).over(running).cast("bigint").alias("present_visits"),
            F.sum(F.coalesce("_dm", F.lit(0))).over(running).cast("bigint").alias("present_members"),
        )
    )


def peak_occupancy_by_day(
    visits: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    first_day: str = "2025-01-01",
    last_day: str = "2025-06-30",
) -> DataFrame:
    """Largest number of visits open at one instant of each day, and when first reached.

    Occupancy changes only at entries and ends. Deltas are summed per
    instant; the running count is computed inside hour partitions and
    offset by the totals of all earlier hours (one row per hour). The
    candidates for a day's peak are its midnight and its entry instants.
    """
    spark = visits.sparkSession
    intervals = _visit_intervals(visits, as_of)
    d0 = _dt.date.fromisoformat(first_day)
    d1 = _dt.date.fromisoformat(last_day)
    days = spark.range((d1 - d0).days + 1).select(
        F.date_add(date_literal(d0), F.col("id").cast("int")).alias("day")
    )
    midnights = days.select(F.col("day").cast(T.TimestampNTZType()).alias("t"), F.lit(0).alias("d"), F.lit(1).alias("cand"))
    deltas = (
        intervals.select(F.col("start").alias("t"), F.lit(1).alias("d"), F.lit(1).alias("cand"))
        .unionByName(intervals.select(F.col("end").alias("t"), F.lit(-1).alias("d"), F.lit(0).alias("cand")))
        .unionByName(midnights)
        .groupBy("t")
        .agg(F.sum("d").alias("d"), F.max("cand").alias("cand"))
        .withColumn("_h", F.floor(epoch_micros("t") / F.lit(_MICROS_PER_HOUR)).cast("bigint"))
    )
    per_hour = deltas.groupBy("_h").agg(F.sum("d").alias("_hd"))
    before = per_hour.select(
        "_h",
        F.coalesce(
            F.sum("_hd").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_base"),
    )
    within = Window.partitionBy("_h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        deltas.join(before, "_h")
        .withColumn("open", F.col("_base") + F.sum("d").over(within))
        .where(F.col("cand") == 1)
        .withColumn("day", F.to_date("t"))
        .join(F.broadcast(days), "day", "left_semi")
    )
    peaks = counts.groupBy("day").agg(F.max("open").alias("peak"))
    return (
        counts.join(F.broadcast(peaks), "day")
        .where(F.col("open") == F.col("peak"))
        .groupBy("day")
        .agg(F.max("peak").cast("bigint").alias("peak"), F.min("t").alias("peak_at"))
    )


# --------------------------------------------------------------------------
# Entry points taking a folder of tables


def run_check_in(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    decisions = check_in(t.gate_events, t.contracts)
    return publish(base, "check_in", decisions, {"visits": admitted_visits(decisions, t.visits)})


def run_check_out(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    outcomes, visits = check_out(t.gate_events, t.visits)
    return publish(base, "check_out", outcomes, None, {"visits": visits})


def run_pair_visits(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return pair_visits(t.gate_events, t.contracts)


def run_daily_attendance(spark: SparkSession, base: str) -> DataFrame:
    return daily_attendance(club_tables(spark, base).visits)


def run_member_visit_frequency(spark: SparkSession, base: str) -> DataFrame:
    return member_visit_frequency(club_tables(spark, base).visits)


def run_inactive_members(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = club_tables(spark, base)
    return inactive_members(t.members, t.contracts, t.visits, as_of)


def run_visit_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    return visit_duration_stats(club_tables(spark, base).visits)


def run_overdue_open_visits(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, hours=12):
    return overdue_open_visits(club_tables(spark, base).visits, as_of, hours)


def run_top_visitors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_visitors(club_tables(spark, base).visits, k)


def run_training_attendance_check(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return training_attendance_check(t.training_schedule, t.visits)


def run_visits_outside_contract(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return visits_outside_contract(t.visits, t.contracts)


def run_deleted_member_activity(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return deleted_member_activity(t.members, t.visits, t.gate_events)


def run_hourly_occupancy(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hourly_occupancy(club_tables(spark, base).visits, as_of)


def run_peak_occupancy_by_day(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return peak_occupancy_by_day(club_tables(spark, base).visits, as_of)
