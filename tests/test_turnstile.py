"""Turnstile jobs against an event-by-event replay."""

import os

import pytest

from palaestra.operators import attendance
from palaestra.sources.tables import club_tables
from tests import model


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_check_in_and_pair_visits(spark, base):
    t = club_tables(spark, base)
    decisions, visits = model.turnstile(base)
    got = sorted(tuple(r) for r in attendance.check_in(t.gate_events, t.contracts).collect())
    assert got == sorted(decisions)
    paired = sorted(tuple(r) for r in attendance.pair_visits(t.gate_events, t.contracts).collect())
    assert paired == sorted(visits)


def test_check_out(spark, base):
    t = club_tables(spark, base)
    outcomes, updated = attendance.check_out(t.gate_events, t.visits)
    assert sorted(tuple(r) for r in outcomes.collect()) == sorted(model.check_out(base))
    still_open = updated.where("check_out_time IS NULL").select("member_id").distinct()
    closers = outcomes.where("ok").select("member_id")
    assert still_open.join(closers, "member_id").count() == 0


def test_pair_visits_hand_made(spark):
    # made-up events: in 09:00, in 09:05, out 10:00, out 10:05 for one card
    import datetime as dt

    ev = spark.createDataFrame(
        [
            (1, 7, "in", dt.datetime(2025, 3, 1, 9, 0), "A", dt.datetime(2025, 3, 1, 9, 0)),
            (2, 7, " IN ", dt.datetime(2025, 3, 1, 9, 5), "A", dt.datetime(2025, 3, 1, 9, 5)),
            (3, 7, "out", dt.datetime(2025, 3, 1, 10, 0), "A", dt.datetime(2025, 3, 1, 10, 0)),
            (4, 7, "Out", dt.datetime(2025, 3, 1, 10, 5), "A", dt.datetime(2025, 3, 1, 10, 5)),
            (4, 7, "Out", dt.datetime(2025, 3, 1, 10, 5), "A", dt.datetime(2025, 3, 1, 10, 5)),
            (5, 7, "in", dt.datetime(2025, 3, 2, 23, 30), "A", dt.datetime(2025, 3, 2, 23, 30)),
            (6, 7, "out", dt.datetime(2025, 3, 3, 1, 15), "A", dt.datetime(2025, 3, 4, 0, 0)),
            (7, 8, "in", dt.datetime(2025, 3, 1, 9, 0), "A", dt.datetime(2025, 3, 1, 9, 0)),
            (8, None, "in", dt.datetime(2025, 3, 1, 9, 0), "A", dt.datetime(2025, 3, 1, 9, 0)),
            (9, 7, "service", dt.datetime(2025, 3, 1, 9, 0), "A", dt.datetime(2025, 3, 1, 9, 0)),
        ],
        "seq long, member_id long, kind string, ts timestamp_ntz, gate string, received_at timestamp_ntz",
    )
    contracts = spark.createDataFrame(
        [(3, 7, 1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 3, 2), "ACTIVE "),
         (9, 7, 1, 1, 1, dt.date(2025, 6, 1), dt.date(2025, 12, 1), "Active")],
        "contract_id long, member_id long, subscription_type_id long, employee_id long, "
        "payment_id long, start_date date, end_date date, status string",
    )
    rows = sorted(tuple(r) for r in attendance.pair_visits(ev, contracts).collect())
    assert rows == [
        (1, 7, 3, dt.datetime(2025, 3, 1, 9, 0), dt.datetime(2025, 3, 1, 10, 0)),
        (2, 7, 3, dt.datetime(2025, 3, 1, 9, 5), dt.datetime(2025, 3, 1, 10, 0)),
        (5, 7, 3, dt.datetime(2025, 3, 2, 23, 30), dt.datetime(2025, 3, 3, 1, 15)),
    ]
