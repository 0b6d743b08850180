"""Bulk write jobs against a one-call-at-a-time replay of the same calls."""

import pytest

from palaestra.operators import changes, intake
from palaestra.sources.tables import club_tables
from tests import model


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_register_members(spark, base):
    t = club_tables(spark, base)
    got = _rows(intake.register_members(t.service_requests, t.members, t.employees).outcomes)
    assert got == sorted(model.register_members(base))


def test_create_contracts(spark, base):
    t = club_tables(spark, base)
    res = intake.create_contracts(
        t.service_requests, t.members, t.subscription_types, t.employees, t.payments, t.contracts
    )
    got = [(s, ok, c, p, r) for s, ok, c, p, r in _rows(res.outcomes)]
    assert got == sorted(model.create_contracts(base))


def test_book_trainings(spark, base):
    t = club_tables(spark, base)
    res = intake.book_trainings(
        t.service_requests, t.members, t.halls, t.employees, t.payments, t.training_schedule
    )
    assert _rows(res.outcomes) == sorted(model.book_trainings(base))


def test_update_equipment_status(spark, base):
    t = club_tables(spark, base)
    res = intake.update_equipment_status(t.service_requests, t.equipment)
    want_outcomes, want_items = model.update_equipment_status(base)
    assert _rows(res.outcomes) == sorted(want_outcomes)
    got_items = {r["equipment_id"]: r["status"] for r in res.tables["equipment"].collect()}
    assert got_items == {k: v["status"] for k, v in want_items.items()}


def test_soft_delete_employees(spark, base):
    t = club_tables(spark, base)
    res = changes.soft_delete_employees(t.service_requests, t.employees)
    want, logged = model.soft_delete(base, "employees", "delete_employee", "employee_id")
    assert _rows(res.table.select("employee_id", "deleted_at")) == sorted(want)
    assert _rows(res.audit.select("seq", "record_id")) == sorted(logged)


def test_soft_delete_members(spark, base):
    t = club_tables(spark, base)
    res = changes.soft_delete_members(t.service_requests, t.members)
    want, _ = model.soft_delete(base, "members", "delete_member", "member_id")
    assert _rows(res.table.select("member_id", "deleted_at")) == sorted(want)


def test_contract_changes(spark, base):
    t = club_tables(spark, base)
    res = changes.apply_contract_changes(t.service_requests, t.contracts, t.visits)
    want_table, want_audit = model.contract_changes(base)
    got = {r["contract_id"]: r["status"] for r in res.table.collect()}
    assert got == {k: v["status"] for k, v in want_table.items()}
    assert _rows(res.audit.drop("ordinal")) == sorted(want_audit)


def test_member_updates(spark, base):
    t = club_tables(spark, base)
    table, accepted = changes.apply_member_updates(t.service_requests, t.members)
    want_members, want_audit = model.member_updates(base)
    got = {r["member_id"]: r.asDict() for r in table.collect()}
    assert got == want_members
    audit = changes.audit_member_updates(accepted).drop("ordinal")
    assert _rows(audit) == sorted(want_audit)


def test_splitting_a_registration_batch_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    t = club_tables(spark, sf001)
    calls = t.service_requests
    whole = _rows(intake.register_members(calls, t.members, t.employees).outcomes)
    cut = sorted(r[0] for r in whole)[len(whole) // 2]
    first = intake.register_members(calls.where(F.col("seq") < cut), t.members, t.employees)
    members = t.members.unionByName(first.rows["members"])
    second = intake.register_members(calls.where(F.col("seq") >= cut), members, t.employees)
    assert sorted(_rows(first.outcomes) + _rows(second.outcomes)) == whole


def test_splitting_a_sales_batch_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    t = club_tables(spark, sf001)
    calls = t.service_requests
    args = (t.members, t.subscription_types, t.employees)
    whole = _rows(intake.create_contracts(calls, *args, t.payments, t.contracts).outcomes)
    cut = sorted(r[0] for r in whole)[len(whole) // 3]
    first = intake.create_contracts(calls.where(F.col("seq") < cut), *args, t.payments, t.contracts)
    payments = t.payments.unionByName(first.rows["payments"])
    contracts = t.contracts.unionByName(first.rows["contracts"])
    second = intake.create_contracts(calls.where(F.col("seq") >= cut), *args, payments, contracts)
    assert sorted(_rows(first.outcomes) + _rows(second.outcomes)) == whole


def test_intake_outcome_summary_counts_the_replayed_outcomes(spark, base):
    from collections import Counter

    got = {
        (r["method"], r["reason"]): r["requests"]
        for r in intake.intake_outcome_summary(club_tables(spark, base)).collect()
    }
    want = Counter()
    for seq, ok, _, reason in model.register_members(base):
        want[("register_member", reason or "accepted")] += 1
    for seq, ok, _, _, reason in model.create_contracts(base):
        want[("create_contract", reason or "accepted")] += 1
    for seq, ok, _, _, reason in model.book_trainings(base):
        want[("book_training", reason or "accepted")] += 1
    for seq, ok, reason in model.update_equipment_status(base)[0]:
        want[("set_equipment_status", reason or "accepted")] += 1
    assert got == dict(want)
