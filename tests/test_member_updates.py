"""Member updates whose phones and passports meet, against a replay that makes one call at a time.

All members and calls here are made up for the tests.
"""

import datetime as dt
import json
import random

from palaestra.operators import changes
from palaestra.schemas import SCHEMAS

START = dt.datetime(2025, 2, 1, 10, 0)


def _members(spark, keys):
    rows = [(i, "Doe", "Jo", None, dt.date(1990, 1, 1), phone, None, passport, None) for i, (phone, passport) in keys.items()]
    return spark.createDataFrame(rows, SCHEMAS["members"])


def _requests(spark, calls):
    columns = ("seq", "received_at", "method", "payload")
    rows = [
        dict(zip(columns, (i + 1, START + dt.timedelta(minutes=i), "update_member", json.dumps({"member_id": m, "set": new}))))
        for i, (m, new) in enumerate(calls)
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in SCHEMAS["service_requests"].fieldNames()) for r in rows], SCHEMAS["service_requests"])


def _replayed(keys, calls):
    state, accepted = dict(keys), []
    for seq, (m, new) in enumerate(calls, 1):
        phone, passport = new.get("phone"), new.get("passport_data")
        others = [k for i, k in state.items() if i != m]
        if any((phone and phone == p) or (passport and passport == q) for p, q in others):
            continue
        state[m] = (phone or state[m][0], passport or state[m][1])
        accepted.append(seq)
    return state, accepted


def test_members_that_take_each_others_keys(spark):
    chance = random.Random(3)
    for _ in range(3):
        keys = {i: (f"p{i % 7}", f"q{i}") for i in range(1, 9)}
        calls = []
        for _ in range(60):
            new = {"phone": f"p{chance.randrange(14)}"} if chance.random() < 0.7 else {}
            if not new or chance.random() < 0.3:
                new["passport_data"] = f"q{chance.randrange(14)}"
            calls.append((chance.randrange(1, 9), new))
        table, accepted = changes.apply_member_updates(_requests(spark, calls), _members(spark, keys))
        state, seqs = _replayed(keys, calls)
        assert sorted(r.seq for r in accepted.select("seq").collect()) == seqs
        assert {r.member_id: (r.phone, r.passport_data) for r in table.collect()} == state


def test_many_changes_of_one_member_take_no_more_jobs_than_few(spark):
    context = spark.sparkContext

    def jobs(count):
        keys = {1: ("p0", "q1"), 2: ("x", "q2")}
        calls = [(1, {"phone": f"p{i + 1}"}) for i in range(count)] + [(2, {"phone": "p0"})]
        group = f"member-updates-{count}"
        context.setJobGroup(group, group)
        try:
            _, accepted = changes.apply_member_updates(_requests(spark, calls), _members(spark, keys))
            assert accepted.count() == count + 1
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(group))

    assert jobs(30) <= jobs(3) + 5


def test_every_change_of_a_busy_member_is_audited_once(spark):
    calls = [(1, {"phone": f"p{i % 4}"}) for i in range(12)] + [(2, {"phone": "p3"}), (2, {"passport_data": "q3"})]
    members = _members(spark, {1: ("p0", "q1"), 2: ("x", "q2")})
    _, accepted = changes.apply_member_updates(_requests(spark, calls), members)
    audit = changes.audit_member_updates(accepted).select("seq", "record_id").collect()
    assert sorted(tuple(r) for r in audit) == [(seq, 1) for seq in range(1, 13)]
