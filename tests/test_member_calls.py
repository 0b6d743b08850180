"""Registrations, updates and deletions of members against a replay that makes one call at a time.

All members and calls here are made up for the tests.
"""

import datetime as dt
import json
import os
import random

import pytest

from palaestra.operators import member_calls, quality
from palaestra.schemas import SCHEMAS
from palaestra.sources.tables import club_tables
from tests import model

START = dt.datetime(2025, 2, 1, 10, 0)


def _calls(calls):
    return [
        {"seq": i + 1, "received_at": START + dt.timedelta(minutes=i), "method": m, "payload": json.dumps(p)}
        for i, (m, p) in enumerate(calls)
    ]


def _frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS[table])


def _member(i, phone, passport, deleted=None):
    return {
        "member_id": i,
        "last_name": "Doe",
        "first_name": "Jo",
        "middle_name": None,
        "birth_date": dt.date(1990, 1, 1),
        "phone": phone,
        "email": None,
        "passport_data": passport,
        "deleted_at": deleted,
    }


def _join(phone, passport, **more):
    return "register_member", {
        "last_name": "N", "first_name": "M", "birth_date": "1990-01-01", "phone": phone, "passport_data": passport, "employee_id": 1, **more
    }


def _agrees(result, members, employees, requests):
    outcomes, versions, audit = model.member_calls(members, employees, requests)
    got = {r.seq: (r.ok, r.record_id, r.reason) for r in result.outcomes.collect()}
    assert got == outcomes
    states = {}
    for r in result.versions.orderBy("member_id", "version").collect():
        states.setdefault(r.member_id, []).append(r)
    assert set(states) == set(versions)
    for i, rows in states.items():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert [(r.valid_from, {c: r[c] for c in versions[i][0][1]}) for r in rows] == versions[i]
    last = {r.member_id: r.asDict() for r in result.members().collect()}
    assert last == {i: {"member_id": i, **v[-1][1]} for i, v in versions.items()}
    assert sorted((r.seq, r.record_id) for r in result.audit.collect()) == audit
    return got


def _apply(spark, members, requests):
    employees = _frame(spark, "employees", []).select("employee_id").union(spark.createDataFrame([(1,)], "employee_id bigint"))
    return member_calls.apply_member_calls(_frame(spark, "service_requests", requests), _frame(spark, "members", members), employees)


def test_keys_pass_from_member_to_member_in_call_order(spark):
    members = [_member(1, "PH-1", "PP-1"), _member(2, "PH-2", "PP-2"), _member(3, "PH-3", "PP-3")]
    change = lambda i, **new: ("update_member", {"member_id": i, "set": new})
    requests = _calls(
        [
            change(1, phone="PH-9"),
            _join("ph-1 ", "PP-4"),
            change(2, phone="PH-7"),
            _join("PH-7", "PP-5"),
            ("delete_member", {"member_id": 3}),
            _join("PH-3", "PP-6"),
            change(4, email="new@example.org"),
            change(5, email="nobody@example.org"),
        ]
    )
    got = _agrees(_apply(spark, members, requests), members, {1}, requests)
    assert [got[i][2] for i in range(1, 9)] == [
        None, None, None, "duplicate_phone", None, "key_held_by_deleted_client", None, "update_refused"
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_queues(spark, monkeypatch, seed):
    monkeypatch.setattr(member_calls, "CALLS_PER_STRETCH", 50)
    draw = random.Random(seed)
    phone = lambda: draw.choice(["A", "b", "C ", "c", "D", "e", "F", "G", "h", "I", None][: 11 - (draw.random() < 0.9)])
    members = [_member(i, phone() or "Z", phone() or "Z", START if i % 4 == 0 else None) for i in range(1, 8)]
    calls = []
    for _ in range(300):
        who = draw.randrange(1, 25)
        kind = draw.random()
        if kind < 0.35:
            calls.append(_join(phone(), phone(), birth_date=draw.choice(["1990-01-01"] * 6 + ["2030-01-01", "x"])))
        elif kind < 0.9:
            new = {c: phone() for c in ("phone", "passport_data", "email") if draw.random() < 0.5}
            calls.append(("update_member", {"member_id": who, "set": new}))
        else:
            calls.append(("delete_member", {"member_id": draw.choice([who, "x"])}))
    requests = _calls(calls)
    _agrees(_apply(spark, members, requests), members, {1}, requests)


def test_many_changes_of_one_member_need_few_passes(spark, caplog):
    members = [_member(1, "P-0", "PP-1"), _member(2, "Q", "PP-2")]
    requests = _calls([("update_member", {"member_id": 1, "set": {"phone": f"P-{i}"}}) for i in range(1, 1001)] + [_join("P-5", "PP-9")])
    with caplog.at_level("INFO", logger=member_calls.__name__):
        _agrees(_apply(spark, members, requests), members, {1}, requests)
    passes = [r.args[0] for r in caplog.records if "passes" in r.message]
    assert passes and max(passes) <= 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_queue(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = club_tables(spark, base)
    accepted, _ = quality.quarantine_service_requests(t.service_requests)
    requests = [r for r in model.load(base, "service_requests") if model.payload(r["payload"]) is not None]
    employees = {e["employee_id"] for e in model.load(base, "employees")}
    _agrees(member_calls.apply_member_calls(accepted, t.members, t.employees), model.load(base, "members"), employees, requests)
