"""Membership reports on hand-made contracts, with the expected rows worked out by hand."""

import datetime as dt

from palaestra.operators import lifecycle
from palaestra.schemas import SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def contracts_frame(spark, rows):
    """Made-up contracts from ``(contract_id, member_id, start, end, status)``."""
    full = [(c, m, 1, 1, c, day(start), day(end), status) for c, m, start, end, status in rows]
    return spark.createDataFrame(full, SCHEMAS["contracts"])


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_spells_merge_touching_and_nested_contracts(spark):
    contracts = contracts_frame(
        spark,
        [
            (1, 1, "2025-01-01", "2025-01-31", "Expired"),
            (2, 1, "2025-02-01", "2025-04-30", "Terminated"),
            (3, 1, "2025-02-10", "2025-02-20", "Active"),
            (4, 1, "2025-05-02", "2025-05-02", "Active"),
            (5, 1, "2025-05-01", "2025-04-01", "Active"),
            (6, 2, "2024-12-15", "2025-12-14", "Active"),
            (7, 2, "2025-06-01", "2025-06-30", "Active"),
        ],
    )
    assert rows_of(lifecycle.membership_spells(contracts)) == [
        (1, day("2025-01-01"), day("2025-04-30"), 3, 120),
        (1, day("2025-05-02"), day("2025-05-02"), 1, 1),
        (2, day("2024-12-15"), day("2025-12-14"), 2, 365),
    ]


def test_retention_counts_a_member_in_every_month_touched(spark):
    contracts = contracts_frame(
        spark,
        [
            (1, 1, "2025-03-31", "2025-04-01", "Expired"),
            (2, 2, "2025-03-01", "2025-03-31", "Active"),
            (3, 2, "2025-06-30", "2025-09-30", "Active"),
            (4, 3, "2025-05-10", "2025-05-01", "Active"),
            (5, 4, "2025-07-01", "2025-08-01", "Active"),
        ],
    )
    march = day("2025-03-01")
    assert rows_of(lifecycle.cohort_retention(contracts)) == [
        (march, 0, 2, 2, 1.0),
        (march, 1, 2, 1, 0.5),
        (march, 2, 2, 0, 0.0),
        (march, 3, 2, 1, 0.5),
    ]


def test_renewals_follow_start_then_id(spark):
    contracts = contracts_frame(
        spark,
        [
            (4, 1, "2025-01-01", "2025-01-31", "Expired"),
            (2, 1, "2025-03-02", "2025-03-31", "Expired"),
            (3, 1, "2025-03-02", "2025-04-30", "Terminated"),
            (1, 1, "2025-06-01", "2025-06-30", "Active"),
            (5, 2, "2025-06-15", "2025-07-15", "Active"),
        ],
    )
    assert rows_of(lifecycle.contract_renewals(contracts)) == [
        (1, 1, day("2025-06-30"), None, None, False),
        (2, 1, day("2025-03-31"), 3, -29, True),
        (3, 1, day("2025-04-30"), 1, 32, False),
        (4, 1, day("2025-01-31"), 2, 30, True),
        (5, 2, day("2025-07-15"), None, None, False),
    ]


def test_expiring_contracts_include_both_ends_of_the_fortnight(spark):
    contracts = contracts_frame(
        spark,
        [
            (1, 1, "2025-01-01", "2025-06-20", "active "),
            (2, 1, "2025-06-21", "2025-07-04", "Active"),
            (3, 2, "2025-01-01", "2025-07-05", "Active"),
            (4, 3, "2025-01-01", "2025-06-25", "Active"),
            (5, 3, "2025-06-26", "2025-12-31", "TERMINATED"),
            (6, 4, "2025-01-01", "2025-06-25", "Active"),
            (7, 5, "2025-01-01", "2025-06-19", "Active"),
        ],
    )
    gone = dt.datetime(2025, 6, 1)
    members = spark.createDataFrame(
        [(i, "Doe", "Jo", None, day("1990-01-01"), str(i), None, f"P{i}", gone if i == 4 else None) for i in range(1, 6)],
        SCHEMAS["members"],
    )
    assert rows_of(lifecycle.expiring_contracts(contracts, members, "2025-06-20")) == [
        (1, 1, day("2025-06-20"), 0, True),
        (2, 1, day("2025-07-04"), 14, False),
        (4, 3, day("2025-06-25"), 5, False),
    ]
