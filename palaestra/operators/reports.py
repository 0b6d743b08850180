"""Reports over the stored club tables.

Each report is a lazy DataFrame built from joins to primary keys. Spark
broadcasts small tables (plans, halls, positions) by their size and joins the
others by shuffle, so the plan holds at any table size, with AQE splitting
skewed keys such as the shared guest pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaestra.functions import (
    DEFAULT_AS_OF,
    canonical,
    date_literal,
    is_value,
    key_text,
    minute_boundaries,
    month_of,
    name2,
    name3,
    ts_literal,
)
from palaestra.functions.payload import is_object
from palaestra.schemas import EQUIPMENT_STATUSES, EQUIPMENT_TYPES, PAYMENT_TYPES, SUM_MONEY
from palaestra.sources.tables import club_tables


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


# --------------------------------------------------------------------------
# Members, plans and inventory


def live_members(members: DataFrame) -> DataFrame:
    """Members that are not soft-deleted, with their stored columns."""
    return live(members).select(
        "member_id",
        "last_name",
        "first_name",
        "middle_name",
        "birth_date",
        "phone",
        "email",
        "passport_data",
    )


def subscription_catalog(subscription_types: DataFrame) -> DataFrame:
    """Every plan with its length and list price."""
    return subscription_types.select("subscription_type_id", "title", "duration_days", "price")


def equipment_list(equipment: DataFrame, status: str | None = None) -> DataFrame:
    """All items, or those whose status matches ``status``; '' means all."""
    out = equipment.select(
        "equipment_id", "title", "type", "status", "purchase_date", "description"
    )
    if status:
        out = out.where(key_text("status") == F.lit(status.rstrip(" ").lower()))
    return out


def equipment_status_summary(equipment: DataFrame) -> DataFrame:
    """Item counts by canonical type and status, with dated items and the oldest purchase."""
    invalid = F.lit("invalid")
    return (
        equipment.select(
            canonical("type", EQUIPMENT_TYPES, otherwise=invalid).alias("type"),
            canonical("status", EQUIPMENT_STATUSES, otherwise=invalid).alias("status"),
            "purchase_date",
        )
        .groupBy("type", "status")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count("purchase_date").alias("dated"),
            F.min("purchase_date").alias("oldest_purchase"),
        )
    )


# --------------------------------------------------------------------------
# Contracts


def active_contracts(
    contracts: DataFrame,
    members: DataFrame,
    subscription_types: DataFrame,
    payments: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Contracts marked Active of live members, with plan, amount and seller.

    Dates, payment status and seller deletion are not judged, so expired
    contracts still marked Active are listed.
    """
    c = contracts.where(is_value("status", "Active")).select(
        "contract_id",
        "member_id",
        "subscription_type_id",
        "employee_id",
        "payment_id",
        "start_date",
        "end_date",
        F.col("status").alias("contract_status"),
    )
    m = live(members).select(
        "member_id",
        name3("last_name", "first_name", "middle_name").alias("client_full_name"),
        F.col("phone").alias("client_phone"),
    )
    plans = subscription_types.select(
        "subscription_type_id", F.col("title").alias("subscription_type")
    )
    p = payments.select("payment_id", "amount")
    e = employees.select(
        "employee_id", name2("last_name", "first_name").alias("employee_full_name")
    )
    return (
        c.join(m, "member_id")
        .join(plans, "subscription_type_id")
        .join(p, "payment_id")
        .join(e, "employee_id")
        .select(
            "contract_id",
            "client_full_name",
            "client_phone",
            "subscription_type",
            "start_date",
            "end_date",
            "contract_status",
            "amount",
            "employee_full_name",
        )
    )


def active_members(*tables: DataFrame) -> DataFrame:
    """One row per listed active contract, repeats kept."""
    return active_contracts(*tables).select(
        "client_full_name",
        "client_phone",
        "subscription_type",
        "start_date",
        "end_date",
        "contract_status",
    )


def eligible_contracts(
    members: DataFrame, contracts: DataFrame, day: str | _dt.date = "2025-07-01"
) -> DataFrame:
    """Per member, the lowest Active contract ending on or after ``day``, or null.

    The contracts are reduced to one row per member before the join, so the
    join never multiplies rows and a member with many contracts costs one
    partial aggregate.
    """
    eligible = (
        contracts.where(is_value("status", "Active") & (F.col("end_date") >= date_literal(day)))
        .groupBy("member_id")
        .agg(F.min("contract_id").alias("contract_id"))
    )
    return members.select("member_id").join(eligible, "member_id", "left")


def plan_mix(
    contracts: DataFrame, subscription_types: DataFrame, day: str | _dt.date = "2025-06-30"
) -> DataFrame:
    """Running Active contracts and distinct members per plan on ``day``, plans without any included."""
    d = date_literal(day)
    running = (
        contracts.where(
            is_value("status", "Active") & (F.col("start_date") <= d) & (F.col("end_date") >= d)
        )
        .groupBy("subscription_type_id")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.countDistinct("member_id").alias("members"),
        )
    )
    return (
        subscription_types.select("subscription_type_id", "title")
        .join(running, "subscription_type_id", "left")
        .select(
            "subscription_type_id",
            "title",
            F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        )
    )


def price_deviation(
    contracts: DataFrame, subscription_types: DataFrame, payments: DataFrame
) -> DataFrame:
    """Each contract's paid amount against its plan's list price."""
    plans = subscription_types.select("subscription_type_id", F.col("price").alias("list_price"))
    discount = (F.col("list_price") - F.col("amount")).cast(T.DecimalType(11, 2))
    return (
        contracts.select("contract_id", "subscription_type_id", "payment_id")
        .join(plans, "subscription_type_id")
        .join(payments.select("payment_id", "amount"), "payment_id")
        .select(
            "contract_id",
            "subscription_type_id",
            "list_price",
            "amount",
            discount.alias("discount"),
            F.when(
                F.col("list_price") != 0,
                discount.cast("double") / F.col("list_price").cast("double"),
            ).alias("discount_share"),
        )
    )


def payment_mix_by_plan(
    contracts: DataFrame, subscription_types: DataFrame, payments: DataFrame
) -> DataFrame:
    """Per plan, payment month and payment type: the share of the plan's contract money.

    Only contracts whose payment is Completed count. Each contract counts its
    own payment, so a payment named by two contracts counts for both
    (payment_reconciliation lists such payments). ``share`` is the type's
    money over all completed contract money of that plan and month; null
    when that total is zero.

    The contract-payment join shuffles both sides on payment_id; the result
    is aggregated before the per (plan, month) total, so the window runs
    over at most plans x months x payment types rows.
    """
    paid = completed_payments(payments).select(
        "payment_id",
        "amount",
        month_of("payment_date").alias("month"),
        canonical("payment_type", PAYMENT_TYPES).alias("payment_type"),
    )
    mix = (
        contracts.select("subscription_type_id", "payment_id")
        .join(paid, "payment_id")
        .groupBy("subscription_type_id", "month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("amount").cast(SUM_MONEY).alias("amount"),
        )
    )
    total = F.sum("amount").over(Window.partitionBy("subscription_type_id", "month"))
    shares = mix.withColumn(
        "share", F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
    )
    plans = subscription_types.select("subscription_type_id", "title")
    return shares.join(plans, "subscription_type_id", "left").select(
        "subscription_type_id",
        "title",
        "month",
        "payment_type",
        "contracts",
        "amount",
        "share",
    )


def sales_by_employee(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Contracts sold, money taken and completed money per seller and start month."""
    p = payments.select(
        "payment_id",
        "amount",
        F.when(is_value("status", "Completed"), F.col("amount")).alias("completed"),
    )
    zero = F.lit(0).cast(SUM_MONEY)
    return (
        contracts.select(
            "employee_id", month_of("start_date").alias("month"), "payment_id"
        )
        .join(p, "payment_id", "left")
        .groupBy("employee_id", "month")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("amount").alias("amount"),
            F.sum("completed").alias("completed_amount"),
        )
        .select(
            "employee_id",
            "month",
            "contracts",
            F.coalesce("amount", zero).cast(SUM_MONEY).alias("amount"),
            F.coalesce("completed_amount", zero).cast(SUM_MONEY).alias("completed_amount"),
        )
    )


def member_value_summary(
    members: DataFrame,
    contracts: DataFrame,
    training_schedule: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Per member: contracts, sessions, completed money paid and contract span.

    Each side is aggregated to one row per member before joining, so the
    joins stay one-to-one. Paid money counts each distinct payment once per
    member: the (member, payment) pairs are de-duplicated by a shuffle on
    the pair, not collected per member.
    """
    per_contract = contracts.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
    )
    per_session = training_schedule.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    named = (
        contracts.select("member_id", "payment_id")
        .unionByName(training_schedule.select("member_id", "payment_id"))
        .where(F.col("member_id").isNotNull() & F.col("payment_id").isNotNull())
        .distinct()
    )
    completed = payments.where(is_value("status", "Completed")).select("payment_id", "amount")
    paid = named.join(completed, "payment_id").groupBy("member_id").agg(
        F.sum("amount").alias("paid")
    )
    return (
        members.select("member_id")
        .join(per_contract, "member_id", "left")
        .join(per_session, "member_id", "left")
        .join(paid, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
            F.coalesce("paid", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("paid"),
            "first_start",
            "last_end",
        )
    )


# --------------------------------------------------------------------------
# Training sessions


def training_schedule_report(
    training_schedule: DataFrame,
    members: DataFrame,
    halls: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Sessions of live members with hall and trainer names, any status."""
    m = live(members).select(
        "member_id",
        name2("last_name", "first_name").alias("client_full_name"),
        F.col("phone").alias("client_phone"),
    )
    h = halls.select("hall_id", F.col("title").alias("hall"))
    e = employees.select(
        "employee_id", name2("last_name", "first_name").alias("trainer_full_name")
    )
    return (
        training_schedule.join(m, "member_id")
        .join(h, "hall_id")
        .join(e, "employee_id")
        .select(
            "training_id",
            "client_full_name",
            "client_phone",
            "training_name",
            "training_date_time",
            "hall",
            "trainer_full_name",
            "status",
        )
    )


def schedule_lookup(
    training_schedule: DataFrame,
    members: DataFrame,
    halls: DataFrame,
    employees: DataFrame,
    trainer_id: int | None = None,
    day: str | _dt.date | None = None,
) -> DataFrame:
    """Sessions for an optional trainer and day, oldest first.

    A null or 0 trainer and a null day mean no filter. The filters apply to
    the session table before the joins, so they reach the scan.
    """
    sessions = training_schedule
    if trainer_id:
        sessions = sessions.where(F.col("employee_id") == F.lit(int(trainer_id)))
    if day is not None:
        sessions = sessions.where(F.to_date("training_date_time") == date_literal(day))
    return training_schedule_report(sessions, members, halls, employees).orderBy(
        "training_date_time", "training_id"
    )


# --------------------------------------------------------------------------
# Visits


def visit_log(
    visits: DataFrame,
    members: DataFrame,
    contracts: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Visits of live members whose contract exists, with length in minutes.

    The contract is only tested for existence (a semi join), so it adds no
    columns and never multiplies rows. Open visits are measured to ``as_of``.
    """
    m = live(members).select(
        "member_id", name2("last_name", "first_name").alias("client_full_name")
    )
    existing = contracts.select("contract_id")
    end = F.coalesce(F.col("check_out_time"), ts_literal(as_of))
    return (
        visits.join(existing, "contract_id", "left_semi")
        .join(m, "member_id")
        .select(
            "visit_id",
            "client_full_name",
            "check_in_time",
            "check_out_time",
            minute_boundaries("check_in_time", end).alias("duration_minutes"),
            "contract_id",
        )
    )


def visits_between(
    visits: DataFrame,
    members: DataFrame,
    contracts: DataFrame,
    start_date: str | _dt.date,
    end_date: str | _dt.date,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Visit log rows entered on days in [start_date, end_date], newest first.

    The day filter is written as a half-open timestamp range on the visit
    table itself, so it is pushed to the Parquet scan ahead of both joins.
    """
    lo = date_literal(start_date).cast(T.TimestampNTZType())
    hi = F.date_add(date_literal(end_date), 1).cast(T.TimestampNTZType())
    in_range = visits.where((F.col("check_in_time") >= lo) & (F.col("check_in_time") < hi))
    return visit_log(in_range, members, contracts, as_of).orderBy(
        F.col("check_in_time").desc(), F.col("visit_id").asc()
    )


def daily_visits(
    visits: DataFrame,
    members: DataFrame,
    contracts: DataFrame,
    day: str | _dt.date,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The visit log for one entry day, newest first."""
    return visits_between(visits, members, contracts, day, day, as_of)


# --------------------------------------------------------------------------
# Money


def completed_payments(payments: DataFrame) -> DataFrame:
    """Payments whose status is Completed (any case, trailing spaces ignored)."""
    return payments.where(is_value("status", "Completed"))


def revenue(payments: DataFrame, start_date: str | _dt.date, end_date: str | _dt.date) -> DataFrame:
    """Sum of completed payments on days in [start_date, end_date]; 0.00 if none."""
    lo = date_literal(start_date).cast(T.TimestampNTZType())
    hi = F.date_add(date_literal(end_date), 1).cast(T.TimestampNTZType())
    return (
        completed_payments(payments)
        .where((F.col("payment_date") >= lo) & (F.col("payment_date") < hi))
        .agg(F.sum("amount").alias("revenue"))
        .select(F.coalesce("revenue", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("revenue"))
    )


def revenue_for_periods(payments: DataFrame, periods: DataFrame) -> DataFrame:
    """Completed revenue for many inclusive day ranges at once.

    ``periods`` has ``period_id, start_date, end_date``. Payments are summed
    per day, the daily sums are accumulated along the calendar (one row per
    day between the first and last payment, a size set by the calendar), and
    each period takes the difference of two running totals, found by
    equi-joins on dates. The payment table is read once however many
    periods are asked for, and no period is compared with every day.
    """
    spark = payments.sparkSession
    daily = (
        completed_payments(payments)
        .groupBy(F.to_date("payment_date").alias("_day"))
        .agg(F.sum("amount").alias("_amount"))
    )
    bounds = daily.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    zero = F.lit(0).cast(SUM_MONEY)
    if bounds["lo"] is None:
        return periods.select("period_id", "start_date", "end_date", zero.alias("revenue"))
    lo, hi = bounds["lo"], bounds["hi"]
    span = (hi - lo).days + 1
    calendar = spark.range(-1, span).select(
        F.date_add(date_literal(lo), F.col("id").cast("int")).alias("_day")
    )
    running = calendar.join(daily, "_day", "left").select(
        "_day",
        F.coalesce(
            F.sum(F.coalesce("_amount", zero)).over(
                Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
            ),
            zero,
        ).alias("_total"),
    )

    def clamp(c):
        return F.least(F.greatest(c, F.date_sub(date_literal(lo), 1)), date_literal(hi))

    upto_end = running.select(F.col("_day").alias("_e"), F.col("_total").alias("_te"))
    before_start = running.select(F.col("_day").alias("_s"), F.col("_total").alias("_ts"))
    keyed = periods.withColumn("_e", clamp(F.col("end_date"))).withColumn(
        "_s", clamp(F.date_sub("start_date", 1))
    )
    return (
        keyed.join(upto_end, "_e", "left")
        .join(before_start, "_s", "left")
        .select(
            "period_id",
            "start_date",
            "end_date",
            F.when(
                F.col("start_date") <= F.col("end_date"), F.col("_te") - F.col("_ts")
            ).otherwise(zero).cast(SUM_MONEY).alias("revenue"),
        )
    )


def quarterly_revenue(payments: DataFrame) -> DataFrame:
    """Completed revenue per calendar quarter that has any payment.

    The quarters are derived from the payment dates and summed with
    :func:`revenue_for_periods`, so the payments are read once for all of them.
    """
    quarters = (
        payments.select(F.trunc(F.to_date("payment_date"), "quarter").alias("start_date"))
        .where(F.col("start_date").isNotNull())
        .distinct()
        .select(
            F.col("start_date").alias("period_id"),
            "start_date",
            F.date_sub(F.add_months("start_date", 3), 1).alias("end_date"),
        )
    )
    return revenue_for_periods(payments, quarters).select(
        F.col("start_date").alias("quarter_start"), "end_date", "revenue"
    ).withColumnRenamed("end_date", "quarter_end")


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Completed revenue and count for every month with any payment."""
    done = is_value("status", "Completed")
    return (
        payments.groupBy(month_of("payment_date").alias("month"))
        .agg(
            F.sum(F.when(done, F.col("amount"))).alias("revenue"),
            F.count(F.when(done, F.lit(1))).alias("completed_payments"),
        )
        .select(
            "month",
            F.coalesce("revenue", F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY).alias("revenue"),
            "completed_payments",
        )
    )


def revenue_by_day_and_type(payments: DataFrame) -> DataFrame:
    """Completed revenue and count per day and canonical payment type."""
    return (
        completed_payments(payments)
        .groupBy(
            F.to_date("payment_date").alias("day"),
            canonical("payment_type", PAYMENT_TYPES).alias("payment_type"),
        )
        .agg(
            F.sum("amount").cast(SUM_MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("payments"),
        )
    )


# --------------------------------------------------------------------------
# Staff


def login_requests(service_requests: DataFrame) -> DataFrame:
    """Login calls with an object payload, one row per distinct seq."""
    return (
        service_requests.where(F.lower(F.trim("method")) == "login")
        .dropDuplicates(["seq"])
        .where(is_object())
        .select(
            "seq",
            F.from_json("payload", "login string").getField("login").alias("login"),
        )
    )


def staff_access(
    logins: DataFrame, employees: DataFrame, positions: DataFrame
) -> DataFrame:
    """Resolve logins to live staff with access level and title.

    Logins match ignoring case and trailing spaces. The stored credential is
    only checked for shape (exactly 64 bytes); it is never output. Staff
    deleted by an earlier call of the same queue (``_deleted_seq``) no longer
    match later calls.
    """
    deleted_seq = (
        F.col("_deleted_seq") if "_deleted_seq" in employees.columns else F.lit(None).cast("bigint")
    )
    staff = live(employees).select(
        deleted_seq.alias("_gone_after"),
        key_text("login").alias("_login_key"),
        "employee_id",
        "position_id",
        name2("first_name", "last_name").alias("name"),
        (F.octet_length("password_hash") == 64).alias("credential_well_formed"),
    )
    pos = positions.select("position_id", "access_level", F.col("title").alias("position"))
    return (
        logins.where(F.col("login").isNotNull())
        .withColumn("_login_key", key_text("login"))
        .join(staff, "_login_key")
        .where(F.col("_gone_after").isNull() | (F.col("_gone_after") > F.col("seq")))
        .join(pos, "position_id")
        .select(
            "seq",
            "login",
            "employee_id",
            "name",
            "access_level",
            "position",
            F.coalesce("credential_well_formed", F.lit(False)).alias("credential_well_formed"),
        )
    )


# --------------------------------------------------------------------------
# Entry points taking a folder of tables


def run_live_members(spark: SparkSession, base: str) -> DataFrame:
    return live_members(club_tables(spark, base).members)


def run_subscription_catalog(spark: SparkSession, base: str) -> DataFrame:
    return subscription_catalog(club_tables(spark, base).subscription_types)


def run_equipment_list(spark: SparkSession, base: str, status: str | None = None) -> DataFrame:
    return equipment_list(club_tables(spark, base).equipment, status)


def run_equipment_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return equipment_status_summary(club_tables(spark, base).equipment)


def _contract_tables(t):
    return (t.contracts, t.members, t.subscription_types, t.payments, t.employees)


def run_active_contracts(spark: SparkSession, base: str) -> DataFrame:
    return active_contracts(*_contract_tables(club_tables(spark, base)))


def run_active_members(spark: SparkSession, base: str) -> DataFrame:
    return active_members(*_contract_tables(club_tables(spark, base)))


def run_eligible_contracts(spark: SparkSession, base: str, day="2025-07-01") -> DataFrame:
    t = club_tables(spark, base)
    return eligible_contracts(t.members, t.contracts, day)


def run_plan_mix(spark: SparkSession, base: str, day="2025-06-30") -> DataFrame:
    t = club_tables(spark, base)
    return plan_mix(t.contracts, t.subscription_types, day)


def run_price_deviation(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return price_deviation(t.contracts, t.subscription_types, t.payments)


def run_payment_mix_by_plan(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return payment_mix_by_plan(t.contracts, t.subscription_types, t.payments)


def run_sales_by_employee(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return sales_by_employee(t.contracts, t.payments)


def run_member_value_summary(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return member_value_summary(t.members, t.contracts, t.training_schedule, t.payments)


def run_training_schedule_report(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return training_schedule_report(t.training_schedule, t.members, t.halls, t.employees)


def run_schedule_lookup(
    spark: SparkSession, base: str, trainer_id: int | None = 4, day="2025-03-12"
) -> DataFrame:
    t = club_tables(spark, base)
    return schedule_lookup(
        t.training_schedule, t.members, t.halls, t.employees, trainer_id, day
    )


def run_visit_log(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = club_tables(spark, base)
    return visit_log(t.visits, t.members, t.contracts, as_of)


def run_visits_between(
    spark: SparkSession,
    base: str,
    start_date="2025-03-01",
    end_date="2025-03-31",
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    t = club_tables(spark, base)
    return visits_between(t.visits, t.members, t.contracts, start_date, end_date, as_of)


def run_daily_visits(spark: SparkSession, base: str, day="2025-06-30", as_of=DEFAULT_AS_OF):
    t = club_tables(spark, base)
    return daily_visits(t.visits, t.members, t.contracts, day, as_of)


def run_revenue(
    spark: SparkSession, base: str, start_date="2025-01-01", end_date="2025-06-30"
) -> DataFrame:
    return revenue(club_tables(spark, base).payments, start_date, end_date)


def run_quarterly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return quarterly_revenue(club_tables(spark, base).payments)


def run_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue(club_tables(spark, base).payments)


def run_revenue_by_day_and_type(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_day_and_type(club_tables(spark, base).payments)


def run_staff_access(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return staff_access(login_requests(t.service_requests), t.employees, t.positions)
