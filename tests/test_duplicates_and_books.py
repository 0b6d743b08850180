"""Merged members, earned revenue and the checks of the audit trail on rows made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from palaestra.operators import accounting, audit_trail, duplicates
from palaestra.schemas import SCHEMAS, SYSTEM_LOG
from palaestra.sources.tables import club_tables
from tests import model

WHEN = dt.datetime(2025, 3, 1, 12, 0)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, {**SCHEMAS, "system_log": SYSTEM_LOG}[table])


def _member(i, phone, passport, last, first, deleted=None, birth=dt.date(1990, 1, 1)):
    return (i, last, first, None, birth, phone, None, passport, deleted)


def _survivors(members):
    """Follow shared keys one member at a time."""
    holders = {}
    for m in members:
        names = [(m[c] or "").strip(" ").lower() for c in ("last_name", "first_name")]
        keys = [("phone", model.key(m["phone"])), ("passport", model.key(m["passport_data"]))]
        m["keys"] = [k for k in keys if k[1]] + ([(*names, m["birth_date"])] if all(names) and m["birth_date"] else [])
        for k in m["keys"]:
            holders.setdefault(k, []).append(m)
    out, seen = {}, set()
    for m in members:
        if m["member_id"] in seen:
            continue
        person, todo, used = [], [m], set()
        seen.add(m["member_id"])
        while todo:
            person.append(todo.pop())
            for k in set(person[-1]["keys"]) - used:
                used.add(k)
                for other in holders[k]:
                    if other["member_id"] not in seen:
                        seen.add(other["member_id"])
                        todo.append(other)
        ids = [p["member_id"] for p in person]
        live = [p["member_id"] for p in person if p["deleted_at"] is None]
        out |= {i: (min(live or ids), len(ids)) for i in ids}
    return out


def _as_dict(df):
    return {r.member_id: (r.survivor_id, r.group_size) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survivors_of_stored_members(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = duplicates.member_survivors(club_tables(spark, base).members)
    assert _as_dict(got) == _survivors(model.load(base, "members"))


def test_long_chains_and_keys_shared_by_many_have_one_survivor(spark):
    draw = random.Random(1)
    ids = draw.sample(range(1, 10_000), 1500)
    # Each shares a phone with the one before it and a passport with the one behind it.
    rows = [_member(i, f"p{(n + 1) // 2}", f"q{n // 2}", f"L{i}", "F") for n, i in enumerate(ids[:1000])]
    rows += [_member(i, "SAME " if i % 2 else "same", f"own{i}", f"L{i}", "F", WHEN if i % 3 else None) for i in ids[1000:]]
    rows += [_member(20_000, " ", "", "Ш", "Я "), _member(20_001, "", " ", " ш", "я", WHEN), _member(20_002, "", "", "ш", None)]
    members = frame(spark, "members", rows)
    got = _as_dict(duplicates.member_survivors(members))
    want = _survivors([dict(zip(SCHEMAS["members"].fieldNames(), r)) for r in rows])
    assert got == want
    assert got[ids[0]] == (min(ids[:1000]), 1000)
    assert got[20_001] == (20_000, 2) and got[20_002] == (20_002, 1)


def test_merging_moves_history_and_keeps_records(spark):
    members = frame(
        spark,
        "members",
        [_member(1, "a", "x", "A", "B", WHEN), _member(2, "A ", "y", "C", "D"), _member(3, "c", "Y", "E", "F"), _member(4, "d", "z", "G", "H")],
    )
    visits = frame(spark, "visits", [(1, 1, 1, WHEN, None), (2, 1, 3, WHEN, None), (3, 1, 4, WHEN, None), (4, 1, 99, WHEN, None)])
    survivors = duplicates.member_survivors(members)
    tables = duplicates.merge_duplicate_members(survivors, members, {"visits": visits}, "2025-07-01 00:00:00")
    deleted = {r.member_id: r.deleted_at for r in tables["members"].collect()}
    assert deleted == {1: WHEN, 2: None, 3: dt.datetime(2025, 7, 1), 4: None}
    assert sorted((r.visit_id, r.member_id) for r in tables["visits"].collect()) == [(1, 2), (2, 2), (3, 4), (4, 99)]


def test_revenue_is_earned_over_the_term(spark):
    day = dt.date
    contract = lambda i, payment, start, end: (i, 1, 1, 1, payment, start, end, "Active")
    contracts = frame(
        spark,
        "contracts",
        [
            contract(1, 1, day(2025, 1, 31), day(2025, 3, 1)),
            contract(2, 1, day(2024, 1, 1), day(2024, 1, 1)),
            contract(3, 2, day(2025, 5, 10), day(2025, 5, 1)),
            contract(4, 3, day(2025, 5, 1), day(2025, 5, 2)),
            contract(5, 4, day(2025, 2, 1), day(2025, 2, 2)),
        ],
    )
    payment = lambda i, amount, when, status="completed ": (i, Decimal(amount), when, "Cash", status)
    payments = frame(
        spark,
        "payments",
        [
            payment(1, "1.00", dt.datetime(2025, 2, 3)),
            payment(2, "7.00", dt.datetime(2025, 5, 3)),
            payment(3, "9.00", dt.datetime(2025, 5, 3), "Pending"),
            payment(4, "-0.01", dt.datetime(2025, 2, 3)),
            payment(5, "5.00", dt.datetime(2025, 2, 3)),
        ],
    )
    got = [(r.month.month, str(r.received), str(r.earned), str(r.deferred)) for r in accounting.earned_revenue(contracts, payments).orderBy("month").collect()]
    assert got == [
        (1, "0.00", "0.03", "-0.03"),
        (2, "0.99", "0.93", "0.03"),
        (3, "0.00", "0.03", "0.00"),
        (4, "0.00", "0.00", "0.00"),
        (5, "7.00", "7.00", "0.00"),
    ]
    assert accounting.earned_revenue(contracts, payments.limit(0)).count() == 0


def test_each_fault_of_the_audit_trail_is_found(spark):
    staff = lambda i, deleted: (i, 1, "S", "T", None, f"l{i}", b"x" * 64, "9", deleted)
    employees = frame(spark, "employees", [staff(1, None), staff(2, WHEN)])
    members = frame(spark, "members", [_member(1, "a", "x", "A", "B"), _member(2, "b", "y", "C", "D")])
    contracts = frame(spark, "contracts", [(i, 1, 1, 1, i, WHEN.date(), WHEN.date(), "Active") for i in (1, 2)])
    sessions = frame(spark, "training_schedule", [])
    later = WHEN + dt.timedelta(days=1)
    log = frame(
        spark,
        "system_log",
        [
            (1, 1, WHEN, "insert ", "clients", 1, None),
            (2, 1, WHEN, "INSERT", "Contracts", 1, "x" * 500),
            (3, 2, WHEN, "INSERT", "Contracts", 1, "x" * 501),
            (4, 2, later, "INSERT", "Contracts", 2, None),
            (5, 9, WHEN, "MERGE", "Clients", 2, None),
            (6, 1, WHEN, "UPDATE", "Contracts", 7, None),
            (7, 1, WHEN, "delete", "Contracts", 8, None),
            (8, 1, WHEN, "UPDATE", "Contracts", 8, None),
            (9, 1, WHEN, "DELETE", "Clients", 8, None),
            (10, 1, WHEN, "UPDATE", "TrainingSchedule ", 1, None),
            (11, 1, WHEN, "UPDATE", "Employees", 3, None),
            (12, 1, WHEN, "SELECT", "x" * 101, 3, None),
        ],
    )
    got = audit_trail.validate_audit_log(log, employees, members, contracts, sessions).collect()
    assert sorted(tuple(r) for r in got) == [
        ("contracts", 2, "unlogged"),
        ("members", 2, "unlogged"),
        ("system_log", 3, "too_long:description"),
        ("system_log", 4, "actor_deleted"),
        ("system_log", 5, "fk:employee_id"),
        ("system_log", 5, "operation_type_allowed"),
        ("system_log", 6, "fk:record_id"),
        ("system_log", 9, "fk:record_id"),
        ("system_log", 10, "fk:record_id"),
        ("system_log", 11, "fk:record_id"),
        ("system_log", 12, "too_long:table_name"),
    ]
