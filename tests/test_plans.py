"""Loader, seeding, dense keys and the whole request queue."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from palaestra.plans import keys, load, requests
from palaestra.schemas import SCHEMAS
from palaestra.sources.tables import club_tables, typed_scan


def test_load_keeps_every_row_and_canonicalises(spark, odd):
    out = tempfile.mkdtemp(prefix="palaestra-load-")
    counts = {r["table_name"]: r["row_count"] for r in load.load_club_tables(spark, odd, f"{out}/t").collect()}
    for table in SCHEMAS:
        n = duckdb.sql(f"SELECT count(*) FROM '{odd}/{table}.parquet'").fetchall()[0][0]
        assert counts[table] == n, table
    statuses = {r[0] for r in typed_scan(spark, f"{out}/t", "contracts").select("status").distinct().collect()}
    assert statuses <= {"Active", "Completed", "Terminated", "Suspended"} | {
        s for s in statuses if s.rstrip(" ").lower() not in ("active", "completed", "terminated", "suspended")
    }
    assert "ACTIVE" not in statuses and "active" not in statuses
    assert os.path.isdir(f"{out}/t/visits.parquet")
    assert any(d.startswith("day=") for d in os.listdir(f"{out}/t/visits.parquet"))


def test_seed_only_empty_tables(spark, sf0001):
    empty = tempfile.mkdtemp(prefix="palaestra-seed-")
    got = {r["table_name"]: r["row_count"] for r in load.seed_reference_tables(spark, empty).collect()}
    assert got == {"positions": 5, "subscription_types": 5, "halls": 5, "equipment": 8}
    kept = {r["table_name"]: r["row_count"] for r in load.seed_reference_tables(spark, sf0001).collect()}
    assert kept["positions"] == 7 and kept["halls"] == 9 and kept["subscription_types"] == 8


def test_seed_keeps_a_single_unrelated_row(spark):
    # a made-up hall row
    target = spark.createDataFrame([(42, "Sauna", 3, None)], SCHEMAS["halls"])
    assert load.seed_if_empty(spark, target, "halls").collect() == target.collect()


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    a = keys.assign_keys(df.repartition(13), ["seq"], "k", 100).orderBy("seq").collect()
    b = keys.assign_keys(df.repartition(3), ["seq"], "k", 100, partitions=5).orderBy("seq").collect()
    assert [r["k"] for r in a] == list(range(101, 5101))
    assert a == b


def test_queue_gives_one_outcome_per_request(spark, sf001):
    result = requests.process_service_requests(club_tables(spark, sf001))
    rows = result.outcomes.collect()
    seqs = [r["seq"] for r in rows]
    distinct = duckdb.sql(f"SELECT count(DISTINCT seq) FROM '{sf001}/service_requests.parquet'").fetchall()[0][0]
    assert len(seqs) == len(set(seqs)) == distinct
    assert all((r["ok"] and r["reason"] is None) or (not r["ok"] and r["reason"]) for r in rows)


def test_write_result_appends_rows_audit_and_outcomes(spark, sf001):
    import shutil

    from palaestra.operators import intake
    from palaestra.plans.outputs import write_result

    base = tempfile.mkdtemp(prefix="palaestra-write-")
    for table in ("members", "employees", "subscription_types", "payments", "contracts", "service_requests"):
        shutil.copyfile(f"{sf001}/{table}.parquet", f"{base}/{table}.parquet.src")
        os.makedirs(f"{base}/{table}.parquet")
        os.replace(f"{base}/{table}.parquet.src", f"{base}/{table}.parquet/part-0.parquet")
    t = club_tables(spark, base)
    result = intake.create_contracts(
        t.service_requests, t.members, t.subscription_types, t.employees, t.payments, t.contracts
    )
    accepted = result.outcomes.where("ok").count()
    before = t.contracts.count()
    write_result(result, base, f"{base}/outcomes.parquet")
    after = club_tables(spark, base)
    assert after.contracts.count() == before + accepted
    log = spark.read.parquet(f"{base}/system_log.parquet")
    assert log.count() == 2 * accepted
    assert log.select("log_id").distinct().count() == 2 * accepted
    assert spark.read.parquet(f"{base}/outcomes.parquet").count() == result.outcomes.count()


def test_seed_rows_are_the_defaults_with_keys_from_one(spark):
    plans = {r["subscription_type_id"]: (r["title"], r["duration_days"], str(r["price"])) for r in load.seed_rows(spark, "subscription_types").collect()}
    assert plans[1] == ("1 Month", 30, "3500.00") and plans[5] == ("Unlimited (Year)", 365, "45000.00")
    items = load.seed_rows(spark, "equipment").collect()
    assert len(items) == 8 and [r["status"] for r in items].count("UnderRepair") == 1
    assert [r["equipment_id"] for r in items] == list(range(1, 9))


def test_canonicalise_keeps_unknown_values(spark):
    # made-up rows with enumerated text in odd spellings
    df = spark.createDataFrame(
        [(1, "Bike", "MACHINE ", "inuse", None, None), (2, "Cone", "gadget", "Lost", None, None)],
        SCHEMAS["equipment"],
    )
    rows = {r["equipment_id"]: (r["type"], r["status"]) for r in load.canonicalise(df, "equipment").collect()}
    assert rows == {1: ("Machine", "InUse"), 2: ("gadget", "Lost")}
