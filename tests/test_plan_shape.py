"""Physical plans: no Python in batch jobs, filters reach the scan, day folders prune."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from palaestra.operators import attendance, quality, reports
from palaestra.plans import load
from palaestra.sources import jdbc
from palaestra.sources.tables import club_tables, typed_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_reports_run_without_python_workers(spark, sf0001):
    t = club_tables(spark, sf0001)
    frames = [
        reports.active_contracts(t.contracts, t.members, t.subscription_types, t.payments, t.employees),
        reports.visit_log(t.visits, t.members, t.contracts),
        attendance.pair_visits(t.gate_events, t.contracts),
        attendance.hourly_occupancy(t.visits),
        quality.validate_checks(t),
    ]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_visit_day_filter_reaches_the_scan(spark, sf0001):
    t = club_tables(spark, sf0001)
    plan = _plan(reports.visits_between(t.visits, t.members, t.contracts, "2025-03-01", "2025-03-31"))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("check_in_time" in p for p in pushed)
    assert "ReadSchema: struct<visit_id" in plan


def test_no_unpartitioned_window_over_the_feed(spark, sf0001):
    t = club_tables(spark, sf0001)
    plan = _plan(attendance.pair_visits(t.gate_events, t.contracts))
    for window in re.findall(r"Window \[[^\n]*", plan):
        assert "member_id" in window


def test_day_partitioned_copy_prunes_folders(spark, sf0001):
    out = tempfile.mkdtemp(prefix="palaestra-prune-")
    source = typed_scan(spark, sf0001, "visits")
    load.write_table(source, "visits", out)
    copy = spark.read.parquet(f"{out}/visits.parquet").where(F.col("day") == "2025-03-05")
    plan = _plan(copy)
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)
    assert copy.count() == source.where(F.to_date("check_in_time") == "2025-03-05").count()


def test_jdbc_columns_are_cast_to_the_declared_schema(spark):
    # a made-up payment row, shaped as a database would return it
    raw = spark.createDataFrame(
        [(1, "3.5", "Cash", "Completed", "2025-01-01 10:00:00")],
        "PAYMENT_ID int, AMOUNT string, PAYMENT_TYPE string, STATUS string, PAYMENT_DATE string",
    )
    out = jdbc._conform(raw, "payments")
    assert out.schema == typed_scan(spark, "/nonexistent", "payments").schema
    row = out.first()
    assert row["payment_id"] == 1 and str(row["amount"]) == "3.50"


@pytest.mark.parametrize("name", ["positions", "members"])
def test_missing_table_reads_empty_with_schema(spark, name):
    df = typed_scan(spark, "/nonexistent", name)
    assert df.count() == 0 and df.columns
