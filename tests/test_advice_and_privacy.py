"""Cheapest plans, substitutes and erased data against brute force, on stored rows and rows made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from palaestra.functions import DEFAULT_AS_OF
from palaestra.operators import plan_advice, privacy, training
from palaestra.operators.attendance import lowest_contracts
from palaestra.schemas import SCHEMAS
from palaestra.sources.tables import club_tables

DAY = dt.timedelta(days=1)


def _lowest_cost(days, plans):
    cost = {len(days): 0}
    for i in reversed(range(len(days))):
        cost[i] = min(
            price + cost[sum(d <= days[i] + term * DAY for d in days)] for _, _, term, price in plans
        )
    return cost[0]


def _check_plans(visits, plans, got):
    days = {}
    for v in visits:
        days.setdefault(v.member_id, set()).add(v.check_in_time.date())
    offered = {p[0]: p for p in plans if p[3] > 0}
    assert {r.member_id for r in got} == set(days) and len(got) == len(days)
    for r in got:
        own = sorted(days[r.member_id])
        assert r.visit_days == len(own)
        assert r.cost == _lowest_cost(own, offered.values())
        assert r.cost == sum(offered[p.subscription_type_id][3] for p in r.purchases)
        covers = [(p.start_date, p.start_date + offered[p.subscription_type_id][2] * DAY) for p in r.purchases]
        assert all(any(a <= d <= b for a, b in covers) for d in own)


def test_cheapest_plans_of_stored_visits(spark, odd):
    t = club_tables(spark, odd)
    got = plan_advice.cheapest_plans(t.visits, t.subscription_types).collect()
    _check_plans(t.visits.collect(), [tuple(r) for r in t.subscription_types.collect()], got)


def test_cheapest_plans_of_made_up_visits(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 2, 20, 9)
    rows = [(i, 1, draw.randrange(40), start + draw.randrange(90) * DAY, None) for i in range(900)]
    visits = spark.createDataFrame(rows, SCHEMAS["visits"])
    # A free plan, one that lasts longer for less, and one for a single day.
    plans = [(1, "a", 0, 3), (2, "b", 6, 11), (3, "c", 7, 10), (4, "d", 30, 0), (5, "e", 40, 35), (6, "f", 40, 50)]
    plans = [(*p[:3], Decimal(p[3])) for p in plans]
    offers = spark.createDataFrame(plans, SCHEMAS["subscription_types"])
    _check_plans(visits.collect(), plans, plan_advice.cheapest_plans(visits, offers).collect())
    free = plan_advice.cheapest_plans(visits, offers.where("price = 0")).collect()
    assert len(free) == len({r[2] for r in rows}) and {(r.cost, r.purchases) for r in free} == {(None, None)}
    assert plan_advice.cheapest_plans(visits.limit(0), offers).count() == 0


def _check_substitutes(sessions, employees, got):
    live = {e.employee_id for e in employees if e.deleted_at is None}
    trainers = live & {s.employee_id for s in sessions}
    as_of = dt.datetime.fromisoformat(DEFAULT_AS_OF)
    coming = [s for s in sessions if s.training_date_time > as_of and s.status.rstrip().lower() != "cancelled"]
    first, busy = {}, {}
    for s in coming:
        slot = (s.employee_id, s.training_date_time)
        first[slot] = min(first.get(slot, s.training_id), s.training_id)
        busy.setdefault(s.training_date_time, set()).add(s.employee_id)
    need = {
        s.training_id: s
        for s in coming
        if s.employee_id not in live or first[s.employee_id, s.training_date_time] < s.training_id
    }
    assert sorted(r.training_id for r in got) == sorted(need)
    taken = {}
    for r in got:
        assert (r.employee_id, r.training_date_time) == (need[r.training_id].employee_id, need[r.training_id].training_date_time)
        taken.setdefault(r.training_date_time, []).append(r.substitute_id)
    for time, chosen in taken.items():
        found = [c for c in chosen if c is not None]
        free = trainers - busy[time]
        assert len(set(found)) == len(found) == min(len(free), len(chosen)) and set(found) <= free


def test_substitutes_for_stored_sessions(spark, sf001):
    t = club_tables(spark, sf001)
    got = training.trainer_substitutes(t.training_schedule, t.employees).collect()
    assert got
    _check_substitutes(t.training_schedule.collect(), t.employees.collect(), got)


def test_substitutes_for_crowded_times(spark):
    draw = random.Random(8)
    times = [dt.datetime(2025, 8, 1, h) for h in range(8)] + [dt.datetime(2025, 6, 1, 9)]
    rows = [
        (i, 1, draw.randrange(12), 1, 1, draw.choice(times[: 1 + i % 9]), "x", draw.choice(["Scheduled", "cancelled ", "Completed"]))
        for i in range(150)
    ]
    people = [(i, 1, "a", "b", None, f"l{i}", b"", f"{i}", times[0] if i % 4 == 0 else None) for i in range(1, 15)]
    sessions = spark.createDataFrame(rows, SCHEMAS["training_schedule"])
    employees = spark.createDataFrame(people, SCHEMAS["employees"])
    _check_substitutes(sessions.collect(), employees.collect(), training.trainer_substitutes(sessions, employees).collect())
    nobody = training.trainer_substitutes(sessions, employees.limit(0)).collect()
    assert nobody and all(r.substitute_id is None for r in nobody)
    assert training.trainer_substitutes(sessions.limit(0), employees).count() == 0


def test_lowest_contracts_equal_brute_force(spark):
    draw = random.Random(4)
    start = dt.date(2025, 1, 1)
    contracts = [
        (draw.randrange(6), i, start + draw.randrange(30) * DAY if i % 9 else None, draw.choice(["Active", "active ", "Suspended"]))
        for i in range(90)
    ]
    days = {(draw.randrange(8), start + draw.randrange(40) * DAY) for _ in range(150)}
    got = lowest_contracts(
        spark.createDataFrame(sorted(days), "member_id long, _day date"),
        spark.createDataFrame(contracts, "member_id long, contract_id long, end_date date, status string"),
    )
    want = {
        (m, d): min((c[1] for c in contracts if c[0] == m and c[2] and c[2] >= d and c[3].strip().lower() == "active"), default=None)
        for m, d in days
    }
    assert {(r.member_id, r["_day"]): r.contract_id for r in got.collect()} == want


# Made-up people and requests.
GONE, STAYED = dt.datetime(2025, 3, 31, 23), dt.datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def club(spark):
    person = lambda i, phone, passport, left: (i, "Doe", "Jo", "M", dt.date(1990, 1, 1), phone, "jo@mail.example", passport, left)
    members = spark.createDataFrame(
        [person(1, "+1 A", "P1 ", GONE), person(2, "+2", "P2", STAYED), person(3, "+3", "P3", None)], SCHEMAS["members"]
    )
    calls = [
        (1, "register_member", {"last_name": "Doe", "phone": "+1 a ", "passport_data": "new", "employee_id": "7"}),
        (2, " Register_Member", {"phone": "+9", "passport_data": "p1", "employee_id": 7}),
        (3, "register_member", {"phone": "+2", "passport_data": "P3"}),
        (4, "update_member", {"member_id": " 1 ", "set": {"email": "a@mail.example", "note": "kept"}}),
        (5, "update_member", {"member_id": 2, "set": {"email": "b@mail.example"}}),
        (6, "delete_member", {"member_id": 1}),
        (7, "login", '{"login": "st'),
        (8, "login", "[1]"),
        (4, "update_member", {"member_id": " 1 ", "set": {"email": "a@mail.example", "note": "kept"}}),
    ]
    rows = [(s, GONE, m, p if isinstance(p, str) else json.dumps(p)) for s, m, p in calls]
    return members, spark.createDataFrame(rows, SCHEMAS["service_requests"])


def test_requests_of_members_who_left_are_cleaned(club):
    members, requests = club
    to_clean = privacy.requests_to_clean(members, requests)
    assert sorted(r.seq for r in to_clean.collect()) == [1, 2, 4, 7, 8]
    before = {(r.seq, r.method): json.loads(r.payload) for r in requests.where("seq not in (7, 8)").collect()}
    after = privacy.erased_requests(requests, to_clean)
    assert after.count() == requests.count() and after.columns == requests.columns
    got = {(r.seq, r.method): json.loads(r.payload) for r in after.collect()}
    assert got == before | {
        (1, "register_member"): {"employee_id": "7"},
        (2, " Register_Member"): {"employee_id": 7},
        (4, "update_member"): {"member_id": " 1 ", "set": {"note": "kept"}},
        (7, "login"): {},
        (8, "login"): {},
    }


def test_members_who_left_lose_their_data(club):
    members, _ = club
    got = {r.member_id: r for r in privacy.erased_members(members).collect()}
    assert {i: tuple(got[i]) for i in (2, 3)} == {r.member_id: tuple(r) for r in members.where("member_id > 1").collect()}
    assert tuple(got[1]) == (1, "erased", "erased", None, dt.date(1900, 1, 1), "x1", None, "x1", GONE)


def test_erasure_writes_both_tables(spark, odd):
    got = privacy.run_erase_member_data(spark, odd)
    folder = got.inputFiles()[0].rsplit("/result.parquet", 1)[0]
    cleaned = {name: {r.record_id for r in got.where(F.col("table_name") == name).collect()} for name in ("members", "service_requests")}
    assert got.count() == sum(map(len, cleaned.values())) and all(cleaned.values())
    t = club_tables(spark, odd)
    for name, ids in cleaned.items():
        key = SCHEMAS[name].fieldNames()[0]
        written = spark.read.parquet(f"{folder}/tables/{name}.parquet")
        stored = t.table(name)
        assert written.count() == stored.count()
        others = ~F.col(key).isin(sorted(ids))
        assert written.where(others).exceptAll(stored.where(others)).isEmpty()
        words = written.where(~others).drop("received_at").collect()
        assert not any("mail.example" in str(r) for r in words)
