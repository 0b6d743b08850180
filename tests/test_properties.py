"""Random conflict-heavy batches: the round-based jobs equal a one-by-one replay.

Members, phones and passports are drawn from tiny alphabets so that calls
collide often and form chains. All rows are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from palaestra.operators import changes, intake
from palaestra.sources.tables import club_tables
from tests import model

PHONES = ["ph1", "PH1 ", "ph2", "ph3", "ph4"]
PASSPORTS = ["x1", "x2", "X2", "x3"]
NOW = dt.datetime(2025, 3, 1, 12, 0)

MEMBERS = pa.schema(
    [
        ("member_id", pa.int64()),
        ("last_name", pa.string()),
        ("first_name", pa.string()),
        ("middle_name", pa.string()),
        ("birth_date", pa.date32()),
        ("phone", pa.string()),
        ("email", pa.string()),
        ("passport_data", pa.string()),
        ("deleted_at", pa.timestamp("us")),
    ]
)
EMPLOYEES = pa.schema(
    [
        ("employee_id", pa.int64()),
        ("position_id", pa.int64()),
        ("last_name", pa.string()),
        ("first_name", pa.string()),
        ("middle_name", pa.string()),
        ("login", pa.string()),
        ("password_hash", pa.binary()),
        ("phone", pa.string()),
        ("deleted_at", pa.timestamp("us")),
    ]
)
REQUESTS = pa.schema(
    [
        ("seq", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("method", pa.string()),
        ("payload", pa.string()),
    ]
)

member_rows = st.lists(
    st.tuples(st.sampled_from(PHONES), st.sampled_from(PASSPORTS), st.booleans()),
    min_size=1,
    max_size=5,
)
register_calls = st.lists(
    st.tuples(st.sampled_from(PHONES), st.sampled_from(PASSPORTS)), min_size=1, max_size=8
)
update_calls = st.lists(
    st.tuples(
        st.integers(1, 5),
        st.one_of(st.none(), st.sampled_from(PHONES)),
        st.one_of(st.none(), st.sampled_from(PASSPORTS)),
    ),
    min_size=1,
    max_size=10,
)


def _write(members, calls) -> str:
    base = tempfile.mkdtemp(prefix="palaestra-prop-")
    rows = [
        (i + 1, "L", "F", None, dt.date(1990, 1, 1), ph, None, pp, dt.datetime(2025, 1, 1) if dead else None)
        for i, (ph, pp, dead) in enumerate(members)
    ]
    pq.write_table(pa.Table.from_pylist([dict(zip(MEMBERS.names, r)) for r in rows], MEMBERS), f"{base}/members.parquet")
    staff = [(1, 1, "S", "T", None, "s", b"x" * 64, "9", None)]
    pq.write_table(pa.Table.from_pylist([dict(zip(EMPLOYEES.names, r)) for r in staff], EMPLOYEES), f"{base}/employees.parquet")
    reqs = [(i + 1, NOW, method, json.dumps(p)) for i, (method, p) in enumerate(calls)]
    pq.write_table(pa.Table.from_pylist([dict(zip(REQUESTS.names, r)) for r in reqs], REQUESTS), f"{base}/service_requests.parquet")
    return base


SETTINGS = settings(
    max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")),
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


@SETTINGS
@given(members=member_rows, regs=register_calls)
def test_registration_rounds_equal_replay(spark, members, regs):
    calls = [
        (
            "register_member",
            {"last_name": "N", "first_name": "M", "birth_date": "1990-01-01", "phone": ph,
             "passport_data": pp, "employee_id": 1},
        )
        for ph, pp in regs
    ]
    base = _write(members, calls)
    t = club_tables(spark, base)
    got = sorted(tuple(r) for r in intake.register_members(t.service_requests, t.members, t.employees).outcomes.collect())
    assert got == sorted(model.register_members(base))


@SETTINGS
@given(members=member_rows, updates=update_calls)
def test_member_update_rounds_equal_replay(spark, members, updates):
    calls = []
    for mid, ph, pp in updates:
        assigned = {}
        if ph is not None:
            assigned["phone"] = ph
        if pp is not None:
            assigned["passport_data"] = pp
        if not assigned:
            assigned["email"] = "e@example.org"
        calls.append(("update_member", {"member_id": mid, "set": assigned}))
    base = _write(members, calls)
    t = club_tables(spark, base)
    table, accepted = changes.apply_member_updates(t.service_requests, t.members)
    want, audit = model.member_updates(base)
    assert {r["member_id"]: r.asDict() for r in table.collect()} == want
    got_audit = sorted(tuple(r) for r in changes.audit_member_updates(accepted).drop("ordinal").collect())
    assert got_audit == sorted(audit)
