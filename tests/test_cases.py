"""Hand-made cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from palaestra.functions import minute_boundaries
from palaestra.operators import attendance, intake, quality, reports
from palaestra.schemas import SCHEMAS, SYSTEM_LOG
from palaestra.sources.tables import ClubTables

NOW = dt.datetime(2025, 7, 1, 0, 0)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def requests_frame(spark, method, payloads, now=NOW):
    rows = [
        (i + 1, now, method, p if isinstance(p, str) else json.dumps(p))
        for i, p in enumerate(payloads)
    ]
    return frame(spark, "service_requests", rows)


def member(i, phone, passport, deleted=None, last="Doe", first="Jo", middle=None):
    return (i, last, first, middle, dt.date(1990, 1, 1), phone, None, passport, deleted)


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1, 0)),
            (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 0, 59)),
            (dt.datetime(2025, 1, 1, 10, 5, 0), dt.datetime(2025, 1, 1, 10, 0, 30)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(minute_boundaries("a", "b")).collect()]
    assert got == [1, 0, -5]


def test_open_visit_measured_to_report_time(spark):
    visits = frame(spark, "visits", [(1, 10, 5, dt.datetime(2025, 6, 30, 23, 30, 45), None)])
    members = frame(spark, "members", [member(5, "1", "PA1")])
    contracts = frame(
        spark, "contracts", [(10, 5, 1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 12, 1), "Active")]
    )
    row = reports.visit_log(visits, members, contracts).first()
    assert row["duration_minutes"] == 30
    assert row["client_full_name"] == "Doe Jo"


def test_three_part_name_keeps_trailing_space(spark):
    members = frame(spark, "members", [member(5, "1", "PA1", last="A", first="B")])
    contracts = frame(
        spark, "contracts", [(10, 5, 1, 2, 3, dt.date(2024, 1, 1), dt.date(2024, 2, 1), "ACTIVE  ")]
    )
    plans = frame(spark, "subscription_types", [(1, "Month", 30, Decimal("10.00"))])
    payments = frame(spark, "payments", [(3, Decimal("10.00"), NOW, "Cash", "Completed")])
    staff = frame(spark, "employees", [(2, 1, "S", "T", None, "s", b"x" * 64, "9", None)])
    row = reports.active_contracts(contracts, members, plans, payments, staff).first()
    assert row["client_full_name"] == "A B "


def _tables(spark, **tables):
    t = ClubTables(spark, "/nonexistent")
    for name, df in tables.items():
        t.replace(name, df)
    return t


def test_registration_keys_claimed_in_call_order(spark):
    staff = frame(spark, "employees", [(1, 1, "S", "T", None, "s", b"x" * 64, "9", None)])
    members = frame(
        spark,
        "members",
        [member(1, "LIVE", "LP"), member(2, "DEAD", "DP", deleted=dt.datetime(2025, 1, 1))],
    )
    base = {"last_name": "N", "first_name": "M", "birth_date": "1990-05-05", "employee_id": 1}
    payloads = [
        dict(base, phone="A", passport_data="X"),
        dict(base, phone="a ", passport_data="Y"),
        dict(base, phone="B", passport_data="Y"),
        dict(base, phone="live", passport_data="Z1"),
        dict(base, phone="dead", passport_data="Z2"),
        dict(base, phone="C", passport_data="Z3", birth_date="2025-07-01"),
        dict(base, phone="D", passport_data="Z4", birth_date="1905-07-01"),
        dict(base, phone="E", passport_data="Z5", birth_date="1905-06-30"),
        dict(base, phone="F" * 21, passport_data="Z6"),
        dict(base, phone="G", passport_data="Z7", employee_id=" 77 "),
        dict(base, phone="H", passport_data="Z8", last_name=None),
        "{not json",
    ]
    res = intake.register_members(requests_frame(spark, "register_member", payloads), members, staff)
    got = {r["seq"]: (r["ok"], r["member_id"], r["reason"]) for r in res.outcomes.collect()}
    assert got[1] == (True, 3, None)
    assert got[2] == (False, None, "duplicate_phone")
    assert got[3] == (True, 4, None)
    assert got[4][2] == "duplicate_phone"
    assert got[5][2] == "key_held_by_deleted_client"
    assert got[6][2] == "invalid_birth_date"
    assert got[7] == (True, 5, None)
    assert got[8][2] == "invalid_birth_date"
    assert got[9][2] == "bad_value"
    assert got[10][2] == "unknown_employee"
    assert got[11][2] == "missing_value"
    assert got[12][2] == "bad_value"
    audit = res.audit.collect()
    assert {r["record_id"] for r in audit} == {3, 4, 5}
    assert all(r["description"] == "New client registered" for r in audit)


def test_sale_amounts_and_defaults(spark):
    members = frame(spark, "members", [member(1, "1", "P")])
    plans = frame(spark, "subscription_types", [(1, "Month", 30, Decimal("10.00"))])
    staff = frame(spark, "employees", [(4, 1, "S", "T", None, "s", b"x" * 64, "9", None)])
    payments = frame(spark, "payments", [(9, Decimal("1.00"), NOW, "Cash", "Completed")])
    contracts = frame(
        spark, "contracts", [(20, 1, 1, 4, 9, dt.date(2025, 1, 1), dt.date(2025, 1, 31), "Active")]
    )
    base = {"member_id": 1, "subscription_type_id": 1, "employee_id": 4}
    payloads = [
        dict(base, amount="-0.004"),
        dict(base, amount="100000000"),
        dict(base, amount="12,50"),
        dict(base, amount="5", payment_type=None),
        dict(base, amount="5", payment_type="crypto"),
        dict(base, amount="-1"),
        dict(base, member_id=99, amount="-1"),
        dict(base, amount="0.005", payment_type="CARD  ", start_date="2025-08-01"),
    ]
    res = intake.create_contracts(
        requests_frame(spark, "create_contract", payloads, dt.datetime(2025, 1, 31, 12, 0)),
        members,
        plans,
        staff,
        payments,
        contracts,
    )
    got = {r["seq"]: (r["ok"], r["contract_id"], r["payment_id"], r["reason"]) for r in res.outcomes.collect()}
    assert got[1] == (True, 21, 10, None)
    assert got[2][3] == "bad_value"
    assert got[3][3] == "bad_value"
    assert got[4] == (True, 22, 11, None)
    assert got[5][3] == "invalid_payment_type"
    assert got[6][3] == "negative_amount"
    assert got[7][3] == "member_not_found"
    assert got[8][:3] == (True, 23, 12)
    new = {r["contract_id"]: r for r in res.rows["contracts"].collect()}
    assert new[21]["start_date"] == dt.date(2025, 1, 31)
    assert new[21]["end_date"] == dt.date(2025, 3, 2)
    pays = {r["payment_id"]: r for r in res.rows["payments"].collect()}
    assert pays[10]["amount"] == Decimal("0.00")
    assert pays[12]["amount"] == Decimal("0.01") and pays[12]["payment_type"] == "Card"
    audit = sorted((r["seq"], r["ordinal"], r["employee_id"]) for r in res.audit.collect())
    assert audit[:2] == [(1, 0, 1), (1, 1, 4)]


def test_equipment_last_accepted_status_wins(spark):
    equipment = frame(spark, "equipment", [(1, "Bike", "Machine", "InUse", None, None)])
    payloads = [
        {"equipment_id": 1, "new_status": "underrepair"},
        {"equipment_id": 1, "new_status": "Broken"},
        {"equipment_id": 2, "new_status": "Broken"},
        {"equipment_id": "1", "new_status": ""},
    ]
    res = intake.update_equipment_status(
        requests_frame(spark, "set_equipment_status", payloads), equipment
    )
    got = {r["seq"]: (r["ok"], r["reason"]) for r in res.outcomes.collect()}
    assert got == {
        1: (True, None),
        2: (False, "invalid_status"),
        3: (False, "equipment_not_found"),
        4: (False, "invalid_status"),
    }
    assert res.tables["equipment"].first()["status"] == "UnderRepair"


def test_quality_finds_planted_faults(spark):
    t = _tables(
        spark,
        positions=frame(spark, "positions", [(1, "Boss", 9), (2, "boss ", 1)]),
        subscription_types=frame(spark, "subscription_types", [(1, "M", 0, Decimal("-1.00"))]),
        halls=frame(spark, "halls", [(1, "Hall", 0, "x" * 501)]),
        employees=frame(spark, "employees", [(1, 7, "S", "T", None, "s", b"x" * 65, "9", None)]),
        members=frame(spark, "members", [member(1, "1", "P"), member(1, "2", "Q")]),
        payments=frame(spark, "payments", [(1, Decimal("-5.00"), NOW, "Gold", "done")]),
        contracts=frame(
            spark, "contracts", [(1, 3, 1, 1, 1, dt.date(2025, 2, 1), dt.date(2025, 1, 1), "Frozen")]
        ),
        training_schedule=frame(
            spark, "training_schedule", [(1, 1, 1, 1, 1, dt.datetime(2025, 1, 1), "Run", "Scheduled")]
        ),
        equipment=frame(spark, "equipment", [(1, None, "Rocket", "Lost", None, None)]),
        visits=frame(spark, "visits", [(1, 5, 1, NOW, None)]),
    )
    found = {
        (r["table_name"], r["rule"])
        for df in (
            quality.validate_columns(t),
            quality.validate_unique(t),
            quality.validate_references(t),
            quality.validate_checks(t),
        )
        for r in df.collect()
    }
    expected = {
        ("positions", "access_level_range"),
        ("positions", "unique:title"),
        ("subscription_types", "duration_positive"),
        ("subscription_types", "price_non_negative"),
        ("halls", "capacity_positive"),
        ("halls", "too_long:description"),
        ("employees", "too_long:password_hash"),
        ("employees", "fk:position_id"),
        ("members", "unique:member_id"),
        ("payments", "amount_non_negative"),
        ("payments", "payment_type_allowed"),
        ("payments", "payment_status_allowed"),
        ("contracts", "contract_dates"),
        ("contracts", "contract_status_allowed"),
        ("contracts", "fk:member_id"),
        ("training_schedule", "training_overdue"),
        ("equipment", "missing:title"),
        ("equipment", "equipment_type_allowed"),
        ("equipment", "equipment_status_allowed"),
        ("visits", "fk:contract_id"),
    }
    assert expected <= found
    report = {(r["table_name"], r["rule"]): r["table_rows"] for r in quality.data_quality_report(t).collect()}
    assert report[("members", "unique:member_id")] == 2


def test_admitted_entries_become_open_visits_above_current_ids(spark):
    visits = frame(spark, "visits", [(40, 10, 5, dt.datetime(2025, 1, 1, 9), None)])
    decisions = spark.createDataFrame(
        [
            (7, 5, dt.datetime(2025, 2, 1, 9), True, 10, None),
            (3, 5, dt.datetime(2025, 2, 1, 8), True, 10, None),
            (5, 6, dt.datetime(2025, 2, 1, 8), False, None, "no_eligible_contract"),
        ],
        "seq bigint, member_id bigint, check_in_time timestamp_ntz, ok boolean, "
        "contract_id bigint, reason string",
    )
    rows = sorted(tuple(r) for r in attendance.admitted_visits(decisions, visits).collect())
    assert rows == [
        (41, 10, 5, dt.datetime(2025, 2, 1, 8), None),
        (42, 10, 5, dt.datetime(2025, 2, 1, 9), None),
    ]


def test_login_matching_ignores_case_and_trailing_spaces_only(spark):
    staff = frame(
        spark,
        "employees",
        [
            (1, 1, "Last", "First", None, "Staff01", b"x" * 64, "9", None),
            (2, 1, "Gone", "Away", None, "staff02", b"x" * 10, "8", dt.datetime(2025, 1, 1)),
            (3, 9, "No", "Post", None, "staff03", b"x" * 64, "7", None),
        ],
    )
    positions = frame(spark, "positions", [(1, "Coach", 3)])
    calls = requests_frame(
        spark,
        "login",
        [{"login": "STAFF01  "}, {"login": " staff01"}, {"login": "staff02"}, {"login": "staff03"}],
    )
    rows = reports.staff_access(reports.login_requests(calls), staff, positions).collect()
    assert [(r["seq"], r["employee_id"], r["name"], r["position"]) for r in rows] == [
        (1, 1, "First Last", "Coach")
    ]


def test_append_rows_fills_defaults_and_keys(spark):
    from palaestra.plans.keys import append_rows

    target = frame(spark, "payments", [(5, Decimal("1.00"), NOW, "Card", "Pending")])
    rows = spark.createDataFrame(
        [(2, Decimal("9.99"), None), (1, Decimal("0.00"), "Online")],
        "seq bigint, amount decimal(10,2), payment_type string",
    )
    new, table = append_rows(target, rows.drop("seq").withColumn("seq", F.lit(1)), "payments", ["amount"], F.lit(NOW))
    got = sorted(tuple(r) for r in new.collect())
    assert got == [
        (6, Decimal("0.00"), NOW, "Online", "Completed"),
        (7, Decimal("9.99"), NOW, None, "Completed"),
    ]
    assert table.count() == 3
    left_out, _ = append_rows(target, rows.select("amount"), "payments", ["amount"], F.lit(NOW))
    assert {r["payment_type"] for r in left_out.collect()} == {"Cash"}


def test_revenue_for_periods_sums_days_once(spark):
    payments = frame(
        spark,
        "payments",
        [
            (1, Decimal("10.00"), dt.datetime(2024, 1, 31, 23, 59, 59), "Cash", "Completed"),
            (2, Decimal("5.00"), dt.datetime(2024, 1, 31, 10, 0), "Cash", "Pending"),
            (3, Decimal("2.50"), dt.datetime(2024, 2, 1, 0, 0), "Card", "completed "),
        ],
    )
    periods = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 1), dt.date(2024, 1, 1))],
        "period_id int, start_date date, end_date date",
    )
    got = {r["period_id"]: r["revenue"] for r in reports.revenue_for_periods(payments, periods).collect()}
    assert got == {1: Decimal("10.00"), 2: Decimal("0.00")}


def test_audit_from_row_images(spark):
    from palaestra.operators.changes import CONTRACT_AUDIT_TEXT, audit_row_images

    before = spark.createDataFrame([(1,), (2,)], "contract_id bigint")
    after = spark.createDataFrame([(2,), (3,)], "contract_id bigint")
    rows = audit_row_images(before, after, "contract_id", "Contracts", CONTRACT_AUDIT_TEXT, "2025-01-01 00:00:00")
    got = sorted((r["record_id"], r["operation_type"], r["description"]) for r in rows.collect())
    assert got == [
        (1, "DELETE", "Contract deleted"),
        (2, "UPDATE", "Contract updated"),
        (3, "INSERT", "New contract created"),
    ]


def test_revenue_for_periods_equals_single_range_revenue(spark, sf001):
    t = ClubTables(spark, sf001)
    ranges = [
        (1, dt.date(2025, 1, 1), dt.date(2025, 6, 30)),
        (2, dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
        (3, dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
        (4, dt.date(2026, 1, 1), dt.date(2026, 2, 1)),
        (5, dt.date(2025, 3, 1), dt.date(2025, 2, 1)),
    ]
    periods = spark.createDataFrame(ranges, "period_id int, start_date date, end_date date")
    got = {r["period_id"]: r["revenue"] for r in reports.revenue_for_periods(t.payments, periods).collect()}
    for pid, start, end in ranges:
        assert got[pid] == reports.revenue(t.payments, start, end).first()["revenue"]


def test_queue_calls_see_rows_as_of_their_own_seq(spark):
    from palaestra.plans.requests import append_audit_log, process_service_requests

    when = dt.datetime(2025, 2, 1, 10, 0)
    t = _tables(
        spark,
        positions=frame(spark, "positions", [(1, "Coach", 3)]),
        subscription_types=frame(spark, "subscription_types", [(1, "Month", 30, Decimal("10.00"))]),
        halls=frame(spark, "halls", [(1, "Hall", 10, None)]),
        employees=frame(
            spark,
            "employees",
            [
                (1, 1, "S", "T", None, "boss", b"x" * 64, "9", None),
                (2, 1, "U", "V", None, "coach", b"x" * 64, "8", None),
            ],
        ),
        members=frame(spark, "members", [member(1, "PH-1", "PP-1")]),
        payments=frame(spark, "payments", [(1, Decimal("1.00"), when, "Cash", "Completed")]),
        contracts=frame(
            spark, "contracts", [(1, 1, 1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 12, 1), "Active")]
        ),
        training_schedule=frame(spark, "training_schedule", []),
        equipment=frame(spark, "equipment", []),
        visits=frame(spark, "visits", []),
    )
    sale = {"subscription_type_id": 1, "employee_id": 1, "amount": "10"}
    calls = [
        ("login", {"login": "coach"}),
        ("register_member", {"last_name": "N", "first_name": "M", "birth_date": "1990-01-01",
                             "phone": "PH-2", "passport_data": "PP-2", "employee_id": 1}),
        ("create_contract", dict(sale, member_id=2)),
        ("create_contract", dict(sale, member_id=1)),
        ("delete_member", {"member_id": 1}),
        ("create_contract", dict(sale, member_id=1)),
        ("delete_employee", {"employee_id": 2}),
        ("login", {"login": "coach"}),
        ("set_contract_status", {"contract_id": 2, "status": "suspended"}),
        ("set_contract_status", {"contract_id": 4, "status": "Completed"}),
        ("create_contract", dict(sale, member_id=2)),
    ]
    rows = [(i + 1, when + dt.timedelta(minutes=i), m, json.dumps(p)) for i, (m, p) in enumerate(calls)]
    t.replace("service_requests", frame(spark, "service_requests", rows))
    result = process_service_requests(t)
    got = {r["seq"]: (r["ok"], r["record_id"], r["reason"]) for r in result.outcomes.collect()}
    assert got[1] == (True, 2, None)
    assert got[2] == (True, 2, None)
    assert got[3] == (True, 2, None)
    assert got[4] == (True, 3, None)
    assert got[5][0] is True
    assert got[6] == (False, None, "member_not_found")
    assert got[8] == (False, None, "unknown_login")
    assert got[9][0] is True
    assert got[10] == (False, None, "not_applied")
    assert got[11] == (True, 4, None)
    statuses = {r["contract_id"]: r["status"] for r in result.tables["contracts"].collect()}
    assert statuses[2] == "Suspended" and statuses[4] == "Active"
    deleted = {r["member_id"]: r["deleted_at"] for r in result.tables["members"].collect()}
    assert deleted[1] == when + dt.timedelta(minutes=4) and deleted[2] is None

    stored = [(40, 1, when, "INSERT", "Clients", 1, "New client registered")]
    t.replace("system_log", spark.createDataFrame(stored, SYSTEM_LOG))
    rows = append_audit_log(t).orderBy("log_id").collect()
    assert [r["log_id"] for r in rows] == list(range(41, 41 + len(rows)))
    assert [(r["seq"], r["operation_type"], r["table_name"], r["record_id"]) for r in rows] == [
        (2, "INSERT", "Clients", 2),
        (3, "INSERT", "Contracts", 2),
        (3, "INSERT", "Contracts", 2),
        (4, "INSERT", "Contracts", 3),
        (4, "INSERT", "Contracts", 3),
        (7, "DELETE", "Employees", 2),
        (9, "UPDATE", "Contracts", 2),
        (11, "INSERT", "Contracts", 4),
        (11, "INSERT", "Contracts", 4),
    ]


def test_optional_filters_treat_empty_and_zero_as_absent(spark, sf001):
    t = ClubTables(spark, sf001)
    every = t.equipment.count()
    assert reports.equipment_list(t.equipment, "").count() == every
    assert reports.equipment_list(t.equipment, None).count() == every
    in_use = reports.equipment_list(t.equipment, "INUSE  ").collect()
    assert in_use and all(r["status"].rstrip(" ").lower() == "inuse" for r in in_use)
    args = (t.training_schedule, t.members, t.halls, t.employees)
    assert reports.schedule_lookup(*args, trainer_id=0).count() == reports.training_schedule_report(*args).count()
    one_day = reports.schedule_lookup(*args, trainer_id=None, day="2025-03-12").collect()
    times = [r["training_date_time"] for r in one_day]
    assert times == sorted(times) and all(x.date() == dt.date(2025, 3, 12) for x in times)


def test_payment_mix_counts_each_contract_and_skips_unpaid(spark):
    plans = frame(
        spark,
        "subscription_types",
        [(1, "Month", 30, Decimal("10.00")), (2, "Year", 365, Decimal("90.00"))],
    )
    jan = dt.datetime(2025, 1, 15, 9, 0)
    feb = dt.datetime(2025, 2, 1, 0, 0)
    payments = frame(
        spark,
        "payments",
        [
            (1, Decimal("30.00"), jan, "Cash", "Completed"),
            (2, Decimal("10.00"), jan, "card  ", "completed "),
            (3, Decimal("50.00"), jan, "Card", "Pending"),
            (4, Decimal("0.00"), feb, "Online", "Completed"),
            (5, Decimal("5.00"), feb, "Card", "Completed"),
        ],
    )
    day = dt.date(2025, 1, 1)
    contracts = frame(
        spark,
        "contracts",
        [
            # Payment 1 is named by two contracts; each counts it.
            (10, 1, 1, 4, 1, day, day, "Active"),
            (11, 2, 1, 4, 1, day, day, "Active"),
            (12, 3, 1, 4, 2, day, day, "Active"),
            (13, 4, 1, 4, 3, day, day, "Active"),
            (14, 5, 2, 4, 4, day, day, "Active"),
            (15, 6, 3, 4, 5, day, day, "Active"),
        ],
    )
    got = {
        (r["subscription_type_id"], r["month"], r["payment_type"]): (
            r["title"],
            r["contracts"],
            r["amount"],
            r["share"],
        )
        for r in reports.payment_mix_by_plan(contracts, plans, payments).collect()
    }
    jan1, feb1 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert got == {
        (1, jan1, "Cash"): ("Month", 2, Decimal("60.00"), pytest.approx(60 / 70)),
        (1, jan1, "Card"): ("Month", 1, Decimal("10.00"), pytest.approx(10 / 70)),
        (2, feb1, "Online"): ("Year", 1, Decimal("0.00"), None),
        (3, feb1, "Card"): (None, 1, Decimal("5.00"), 1.0),
    }
