"""Personal training sessions: trainer workload, hall use and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaestra.functions import DEFAULT_AS_OF, is_value, ts_literal
from palaestra.plans.keys import global_rank
from palaestra.sources.tables import club_tables


def week_start(ts) -> "F.Column":
    """Monday of the week of a timestamp's day."""
    day = F.to_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def trainer_workload(training_schedule: DataFrame) -> DataFrame:
    """Sessions held, cancellations and distinct clients per trainer per Monday-started week."""
    cancelled = is_value("status", "Cancelled")
    held = F.coalesce(~cancelled, F.lit(True))
    return training_schedule.groupBy(
        "employee_id", week_start("training_date_time").alias("week_start")
    ).agg(
        F.count(F.when(held, F.lit(1))).alias("sessions"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled"),
        F.countDistinct(F.when(held, F.col("member_id"))).alias("members"),
    )


def _held_sessions(training_schedule: DataFrame) -> DataFrame:
    return training_schedule.where(F.coalesce(~is_value("status", "Cancelled"), F.lit(True)))


def hall_utilization(training_schedule: DataFrame, halls: DataFrame) -> DataFrame:
    """Per hall and day: sessions, the busiest exact slot, and whether it overflowed.

    Two partial aggregations (per slot, then per day); halls are a
    small table, which Spark broadcasts by its size.
    """
    h = halls.select("hall_id", "capacity")
    slots = (
        _held_sessions(training_schedule)
        .join(h.select("hall_id"), "hall_id", "left_semi")
        .groupBy("hall_id", "training_date_time")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        slots.groupBy("hall_id", F.to_date("training_date_time").alias("day"))
        .agg(F.sum("_n").alias("sessions"), F.max("_n").alias("busiest_slot"))
        .join(h, "hall_id")
        .select(
            "hall_id",
            "day",
            F.col("sessions").cast("bigint").alias("sessions"),
            F.col("busiest_slot").cast("bigint").alias("busiest_slot"),
            (F.col("busiest_slot") > F.col("capacity")).alias("over_capacity"),
        )
    )


def hall_peak_hours(training_schedule: DataFrame, halls: DataFrame) -> DataFrame:
    """Per hall and weekday (1 = Sunday), the hour of day with most sessions held.

    Sessions that are not cancelled, in halls that exist; ties go to the
    earliest hour. Two partial aggregations; halls are a small table.
    """
    per_hour = (
        _held_sessions(training_schedule)
        .join(halls.select("hall_id"), "hall_id", "left_semi")
        .groupBy(
            "hall_id",
            F.dayofweek("training_date_time").alias("weekday"),
            F.hour("training_date_time").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    best = per_hour.groupBy("hall_id", "weekday").agg(
        F.max(F.struct("sessions", (-F.col("hour")).alias("_neg_hour"))).alias("_best")
    )
    return best.select(
        "hall_id",
        "weekday",
        (-F.col("_best._neg_hour")).alias("hour"),
        F.col("_best.sessions").alias("sessions"),
    )


def trainer_double_booked_slots(training_schedule: DataFrame) -> DataFrame:
    """Trainer time slots holding two or more sessions that are not cancelled.

    One row per slot with the number of sessions and the lowest and highest
    session id; the sessions themselves are listed by joining back on
    (employee_id, training_date_time). The output grows with the slots, not
    with the square of the sessions in a slot.
    """
    return (
        _held_sessions(training_schedule)
        .groupBy("employee_id", "training_date_time")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("training_id").alias("first_training_id"),
            F.max("training_id").alias("last_training_id"),
        )
        .where(F.col("sessions") >= 2)
    )


def trainer_substitutes(
    training_schedule: DataFrame, employees: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """A free trainer for every coming session whose trainer has left or is already booked at that time.

    Of sessions that share a trainer and a time, the one with the lowest id keeps
    the trainer. Substitutes are live employees whom the schedule names anywhere
    and who have no session at that time. Any of them can take any session, so
    the n-th session in need at a time gets the n-th free trainer, and as many
    sessions as possible are covered. To find n free trainers among those with b
    busy, the first n + b are looked at, never all for every time.
    """
    slot = ["employee_id", "training_date_time"]
    coming = (
        _held_sessions(training_schedule)
        .where(F.col("training_date_time") > ts_literal(as_of))
        .select("training_id", *slot)
    )
    live = employees.where("deleted_at is null").select("employee_id").distinct()
    slots = (
        coming.groupBy(*slot)
        .agg(F.min("training_id").alias("_first"))
        .join(live.withColumn("_live", F.lit(True)), "employee_id", "left")
    )
    needy = (
        coming.join(slots, slot)
        .where("_live is null or training_id > _first")
        .select("training_id", *slot)
    )
    ranked = global_rank(needy, ["training_date_time", "training_id"], "_rank")
    times = ranked.groupBy("training_date_time").agg(
        F.min("_rank").alias("_start"), F.count("*").alias("_sessions")
    )
    ranked = ranked.join(times.select("training_date_time", "_start"), "training_date_time")
    ranked = ranked.withColumn("_place", F.col("_rank") - F.col("_start") + 1)

    trainers = training_schedule.select("employee_id").distinct().join(live, "employee_id")
    trainers = global_rank(trainers, ["employee_id"], "_number")
    busy = slots.where("_live").join(trainers.select("employee_id"), "employee_id", "left_semi").select(*slot)
    looked_at = (
        times.join(busy.groupBy("training_date_time").agg(F.count("*").alias("_busy")), "training_date_time", "left")
        .withColumn("_last", F.least(F.lit(trainers.count()), F.col("_sessions") + F.coalesce("_busy", F.lit(0))))
        .where("_last > 0")
        .select("training_date_time", F.explode(F.sequence(F.lit(1).cast("long"), "_last")).alias("_number"))
    )
    free = looked_at.join(trainers, "_number").join(busy, slot, "left_anti")
    order = Window.partitionBy("training_date_time").orderBy("employee_id")
    free = free.select(
        "training_date_time",
        F.col("employee_id").alias("substitute_id"),
        F.row_number().over(order).cast("long").alias("_place"),
    )
    return ranked.join(free, ["training_date_time", "_place"], "left").select(
        "training_id", "training_date_time", "employee_id", "substitute_id"
    )


def run_trainer_workload(spark: SparkSession, base: str) -> DataFrame:
    return trainer_workload(club_tables(spark, base).training_schedule)


def run_hall_utilization(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return hall_utilization(t.training_schedule, t.halls)


def run_hall_peak_hours(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return hall_peak_hours(t.training_schedule, t.halls)


def run_trainer_double_booked_slots(spark: SparkSession, base: str) -> DataFrame:
    return trainer_double_booked_slots(club_tables(spark, base).training_schedule)


def run_trainer_substitutes(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return trainer_substitutes(t.training_schedule, t.employees)
