"""What the bulk jobs write can be read back, and their input stays as it was."""

import os

from palaestra.functions.payload import is_object
from palaestra.operators import attendance, changes, intake, quality
from palaestra.session import checkpoint_dir


def _runs(spark, job):
    folder = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "runs")
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith(f"{job}-")]


def test_registrations_are_written(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/system_log.parquet")
    last, rows = log.agg({"log_id": "max"}).first()[0], log.count()
    accepted = intake.run_register_members(spark, sf0001).where("ok").count()
    (run,) = _runs(spark, "register_members")
    assert spark.read.parquet(f"{run}/new/members.parquet").count() == accepted > 0
    audit = spark.read.parquet(f"{run}/new/system_log.parquet")
    assert sorted(r.log_id for r in audit.collect()) == list(range(last + 1, last + 1 + accepted))
    assert spark.read.parquet(f"{sf0001}/system_log.parquet").count() == rows


def test_tables_with_changes_are_written(spark, sf0001):
    stamps = changes.run_soft_delete_employees(spark, sf0001)
    (run,) = _runs(spark, "soft_delete_employees")
    assert spark.read.parquet(f"{run}/tables/employees.parquet").count() == stamps.count()
    assert spark.read.parquet(f"{run}/new/system_log.parquet").count() > 0
    admitted = attendance.run_check_in(spark, sf0001).where("ok").count()
    (run,) = _runs(spark, "check_in")
    assert spark.read.parquet(f"{run}/new/visits.parquet").count() == admitted


def test_accepted_requests_are_written_by_service(spark, sf0001):
    bad = quality.run_quarantine_service_requests(spark, sf0001).count()
    (run,) = _runs(spark, "quarantine_service_requests")
    good = sum(spark.read.parquet(f"{run}/new/requests/{m}.parquet").count() for m in quality.REQUEST_FIELDS)
    assert good + bad == spark.read.parquet(f"{sf0001}/service_requests.parquet").select("seq").distinct().count()


def test_usable_gate_events_are_written_by_day(spark, sf0001):
    bad = quality.run_quarantine_gate_events(spark, sf0001).count()
    (run,) = _runs(spark, "quarantine_gate_events")
    good = spark.read.parquet(f"{run}/new/gate_events.parquet")
    assert good.count() + bad == spark.read.parquet(f"{sf0001}/gate_events.parquet").select("seq").distinct().count()
    assert good.where("day != to_date(ts)").isEmpty() and good.inputFiles()[0].count("/day=") == 1


def test_only_whole_json_objects_count(spark):
    # Made-up payloads; only the first two are JSON objects.
    payloads = ['{"a":1}', ' {"a":{"b":[]}} ', '{"a":1} xyz', "{'a':1}", '{"a":1}]', "[1]", '{"a":', None]
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert [r[0] for r in rows.select(is_object()).collect()] == [True, True] + [False] * 6
