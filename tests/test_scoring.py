"""Forecast and renewal scoring, judged on held-out data."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from palaestra.operators import scoring
from palaestra.schemas import SCHEMAS
from palaestra.sources.tables import club_tables


def test_forecast_backtest(spark, sf001):
    t = club_tables(spark, sf001)
    cutoff = dt.datetime(2025, 6, 3)
    history_visits = t.visits.where(F.col("check_in_time") < F.lit(cutoff))
    history_events = t.gate_events.where(F.col("ts") < F.lit(cutoff))
    fc = scoring.attendance_forecast(history_visits, history_events, horizon_days=28)
    actual = (
        t.visits.where(F.col("check_in_time") >= F.lit(cutoff))
        .groupBy(F.to_date("check_in_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    joined = fc.join(actual, "day").collect()
    assert len(joined) >= 20
    errors = [abs(r["forecast_visits"] - r["actual"]) / r["actual"] for r in joined if r["actual"]]
    assert sum(errors) / len(errors) < 0.35


def test_renewal_model_beats_chance_on_held_out_contracts(spark, sf001):
    t = club_tables(spark, sf001)
    labels = scoring.renewal_labels(t.contracts)
    feats = scoring.contract_features(
        t.contracts.where("end_date >= start_date"),
        t.payments,
        t.subscription_types,
        t.visits,
        t.training_schedule,
        F.date_sub("end_date", 14),
    ).join(labels, "contract_id").withColumn("label", F.col("renewed").cast("double"))
    train = feats.where(F.col("end_date") < F.lit(dt.date(2024, 10, 1)))
    test = feats.where(
        (F.col("end_date") >= F.lit(dt.date(2024, 10, 1)))
        & (F.col("end_date") < F.lit(dt.date(2025, 5, 1)))
    )
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(scoring.FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    assert auc > 0.55


def test_renewal_scores_running_contracts_only(spark, sf001):
    t = club_tables(spark, sf001)
    out = scoring.run_renewal_propensity(spark, sf001)
    rows = out.collect()
    assert rows
    assert all(0.0 <= r["renewal_score"] <= 1.0 for r in rows)
    assert all(r["days_left"] >= 0 for r in rows)
    assert len({r["contract_id"] for r in rows}) == len(rows)


def test_attendance_that_triples_is_forecast_tripled(spark, sf0001):
    # Made-up visits: one a day for four weeks, then three a day.
    start = dt.datetime(2025, 3, 3, 9)
    days = [start + dt.timedelta(days=d) for d in range(56)]
    rows = [(i, 1, 1, day, None) for i, day in enumerate(day for n, day in enumerate(days) for _ in range(1 if n < 28 else 3))]
    visits = spark.createDataFrame(rows, SCHEMAS["visits"])
    events = club_tables(spark, sf0001).gate_events.limit(0)
    got = {r["forecast_visits"] for r in scoring.attendance_forecast(visits, events).collect()}
    assert got == {6.0}
