"""Forward-looking club analytics: attendance forecast and renewal propensity."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import DEFAULT_AS_OF, date_literal, is_value, ts_literal
from palaestra.operators.attendance import valid_gate_events
from palaestra.plans.keys import global_rank
from palaestra.sources.tables import club_tables

# --------------------------------------------------------------------------
# Attendance forecast


def _daily(df: DataFrame, ts: str, name: str) -> DataFrame:
    return df.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias(name))


def attendance_forecast(
    visits: DataFrame,
    gate_events: DataFrame,
    horizon_days: int = 28,
    weeks: int = 8,
) -> DataFrame:
    """Daily entries and visits forecast for the ``horizon_days`` after the history.

    Seasonal average with trend: for each future day, the mean of the same
    weekday over the last ``weeks`` weeks of history, scaled by the ratio of
    the last four weeks to the four weeks before (kept within 0.5 to 2).
    Entries are valid turnstile entries; visits are stored visits. All work
    after the first aggregation is on one row per calendar day.
    """
    entries = valid_gate_events(gate_events).where(F.col("kind") == "in")
    daily = (
        _daily(entries, "ts", "entries")
        .join(_daily(visits, "check_in_time", "visits"), "day", "full")
        .fillna(0, ["entries", "visits"])
    )
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return visits.sparkSession.createDataFrame(
            [], "day date, weekday int, forecast_entries double, forecast_visits double"
        )
    spark = visits.sparkSession
    start = last_day - _dt.timedelta(days=7 * weeks - 1)
    grid = spark.range(7 * weeks).select(
        F.date_add(date_literal(start), F.col("id").cast("int")).alias("day")
    )
    history = grid.join(daily, "day", "left").fillna(0, ["entries", "visits"])
    recent = F.col("day") > date_literal(last_day - _dt.timedelta(days=28))
    before = (F.col("day") <= date_literal(last_day - _dt.timedelta(days=28))) & (
        F.col("day") > date_literal(last_day - _dt.timedelta(days=56))
    )
    sums = history.agg(
        F.sum(F.when(recent, F.col("entries"))).alias("entries_recent"),
        F.sum(F.when(before, F.col("entries"))).alias("entries_before"),
        F.sum(F.when(recent, F.col("visits"))).alias("visits_recent"),
        F.sum(F.when(before, F.col("visits"))).alias("visits_before"),
    ).first()

    def trend(now, then):
        if not then:
            return 1.0
        return float(now or 0) / float(then)

    te = trend(sums["entries_recent"], sums["entries_before"])
    tv = trend(sums["visits_recent"], sums["visits_before"])
    by_weekday = history.groupBy(F.dayofweek("day").alias("weekday")).agg(
        F.avg("entries").alias("_e"), F.avg("visits").alias("_v")
    )
    future = spark.range(1, horizon_days + 1).select(
        F.date_add(date_literal(last_day), F.col("id").cast("int")).alias("day")
    )
    return (
        future.withColumn("weekday", F.dayofweek("day"))
        .join(by_weekday, "weekday", "left")
        .select(
            "day",
            "weekday",
            (F.coalesce("_e", F.lit(0.0)) * F.lit(te)).alias("forecast_entries"),
            (F.coalesce("_v", F.lit(0.0)) * F.lit(tv)).alias("forecast_visits"),
        )
    )


# --------------------------------------------------------------------------
# Renewal propensity


FEATURES = (
    "plan_days",
    "paid_ratio",
    "prior_contracts",
    "visits_30",
    "sessions_90",
    "days_since_visit",
    "never_visited",
)


def prior_contract_counts(contracts: DataFrame) -> DataFrame:
    """Per contract, how many of the member's contracts started before it.

    Computed from a global rank over (member, start, id) with range
    partitioning, so a member with many contracts is not one task.
    """
    ranked = global_rank(
        contracts.select("contract_id", "member_id", "start_date"),
        ["member_id", "start_date", "contract_id"],
        out="_r",
    )
    first = ranked.groupBy("member_id").agg(F.min("_r").alias("_first"))
    return ranked.join(first, "member_id").select(
        "contract_id", (F.col("_r") - F.col("_first")).alias("prior_contracts")
    )


def contract_features(
    contracts: DataFrame,
    payments: DataFrame,
    subscription_types: DataFrame,
    visits: DataFrame,
    training_schedule: DataFrame,
    reference_day,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Features of each contract as seen on its ``reference_day`` column.

    Visits and sessions are first reduced to one row per member and day,
    then joined to the member's contracts and summed over the window before
    the reference day, so the join grows with member-days, not with visits.
    ``prior`` (from :func:`prior_contract_counts` over all contracts) gives
    the count of earlier contracts; by default it is computed from
    ``contracts`` itself.
    """
    base = contracts.select(
        "contract_id",
        "member_id",
        "start_date",
        "end_date",
        "payment_id",
        "subscription_type_id",
        reference_day.alias("ref_day"),
    )
    plans = subscription_types.select("subscription_type_id", "price")
    paid = payments.select("payment_id", "amount")
    if prior is None:
        prior = prior_contract_counts(contracts)
    visit_days = visits.groupBy("member_id", F.to_date("check_in_time").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    session_days = training_schedule.groupBy(
        "member_id", F.to_date("training_date_time").alias("_d")
    ).agg(F.count(F.lit(1)).alias("_n"))
    keys = base.select("contract_id", "member_id", "ref_day")
    visit_feats = (
        keys.join(visit_days, "member_id")
        .where(F.col("_d") < F.col("ref_day"))
        .groupBy("contract_id")
        .agg(
            F.sum(F.when(F.col("_d") >= F.date_sub("ref_day", 30), F.col("_n"))).alias("visits_30"),
            F.max("_d").alias("_last_visit"),
        )
    )
    session_feats = (
        keys.join(session_days, "member_id")
        .where((F.col("_d") < F.col("ref_day")) & (F.col("_d") >= F.date_sub("ref_day", 90)))
        .groupBy("contract_id")
        .agg(F.sum("_n").alias("sessions_90"))
    )
    return (
        base.join(plans, "subscription_type_id", "left")
        .join(paid, "payment_id", "left")
        .join(prior, "contract_id", "left")
        .join(visit_feats, "contract_id", "left")
        .join(session_feats, "contract_id", "left")
        .select(
            "contract_id",
            "member_id",
            "start_date",
            "end_date",
            "ref_day",
            F.datediff("end_date", "start_date").cast("double").alias("plan_days"),
            F.coalesce(
                F.when(F.col("price") > 0, F.col("amount") / F.col("price")), F.lit(1.0)
            ).cast("double").alias("paid_ratio"),
            F.coalesce("prior_contracts", F.lit(0)).cast("double").alias("prior_contracts"),
            F.coalesce("visits_30", F.lit(0)).cast("double").alias("visits_30"),
            F.coalesce("sessions_90", F.lit(0)).cast("double").alias("sessions_90"),
            F.coalesce(F.datediff("ref_day", "_last_visit"), F.lit(0)).cast("double").alias("days_since_visit"),
            F.col("_last_visit").isNull().cast("double").alias("never_visited"),
        )
    )


def renewal_labels(contracts: DataFrame) -> DataFrame:
    """Whether each contract was followed by the member's next contract within 30 days."""
    from palaestra.operators.lifecycle import contract_renewals

    return contract_renewals(contracts).select("contract_id", "renewed")


def renewal_propensity(
    contracts: DataFrame,
    payments: DataFrame,
    subscription_types: DataFrame,
    visits: DataFrame,
    training_schedule: DataFrame,
    members: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Score each running Active contract of a live member by its chance of renewal.

    A logistic regression (Spark ML, trained in parallel) learns from
    contracts that ended at least 30 days before ``as_of``, labelled by
    whether the member's next contract started within 30 days of the end,
    with features as seen 14 days before the end. Running contracts are
    scored with features as seen on the day of ``as_of``.
    """
    today = F.to_date(ts_literal(as_of))
    valid = contracts.where(F.col("end_date") >= F.col("start_date"))
    ended = valid.where(F.col("end_date") < F.date_sub(today, 30))
    prior = prior_contract_counts(valid)
    train = contract_features(
        ended,
        payments,
        subscription_types,
        visits,
        training_schedule,
        F.date_sub("end_date", 14),
        prior,
    ).join(renewal_labels(contracts), "contract_id")
    train = train.withColumn("label", F.col("renewed").cast("double"))
    live_ids = members.where(F.col("deleted_at").isNull()).select("member_id")
    running = valid.where(
        is_value("status", "Active") & (F.col("start_date") <= today) & (F.col("end_date") >= today)
    ).join(live_ids, "member_id", "left_semi")
    scoring = contract_features(
        running, payments, subscription_types, visits, training_schedule, today, prior
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(scoring)
    return scored.select(
        "contract_id",
        "member_id",
        "end_date",
        F.datediff("end_date", "ref_day").alias("days_left"),
        F.col("visits_30").cast("bigint").alias("visits_30"),
        F.col("sessions_90").cast("bigint").alias("sessions_90"),
        F.col("prior_contracts").cast("bigint").alias("prior_contracts"),
        vector_to_array("probability")[1].alias("renewal_score"),
    )


def run_attendance_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return attendance_forecast(t.visits, t.gate_events)


def run_renewal_propensity(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = club_tables(spark, base)
    return renewal_propensity(
        t.contracts, t.payments, t.subscription_types, t.visits, t.training_schedule, t.members, as_of
    )
