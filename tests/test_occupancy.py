"""Hourly occupancy against brute force on made-up visits."""

import datetime as dt
import random

from pyspark.sql import functions as F

from palaestra.operators.attendance import hourly_occupancy, member_presence

VISITS = "visit_id long, member_id long, check_in_time timestamp_ntz, check_out_time timestamp_ntz"


def test_hours_equal_brute_force(spark):
    draw = random.Random(3)
    begin = dt.datetime(2025, 1, 1)
    rows = []
    for number in range(300):
        start = begin + dt.timedelta(minutes=draw.choice([draw.randint(-90, 1500), 60, 61]))
        end = draw.choice([None, start + dt.timedelta(minutes=draw.choice([-5, 0, 1, 59, 60, 150, 700]))])
        rows.append((number, draw.choice([1, 1, 1, 2, 3, None]), start, end))
    as_of = dt.datetime(2025, 1, 2, 6, 30)
    got = hourly_occupancy(spark.createDataFrame(rows, VISITS), as_of, "2025-01-01 00:00:00", "2025-01-02 09:00:00")
    hours = [begin + dt.timedelta(hours=h) for h in range(34)]
    inside = {h: [m for _, m, start, end in rows if start <= h < (end or as_of)] for h in hours}
    assert {tuple(r) for r in got.collect()} == {(h, len(own), len(set(own))) for h, own in inside.items()}


def test_presence_sorts_one_row_for_each_hour_of_a_busy_member(spark):
    hours = spark.range(5000).select(
        F.lit(1).alias("member_id"), (F.col("id") % 10).alias("start"), (F.col("id") % 10 + 1 + F.col("id") % 3).alias("end")
    )
    spans = member_presence(hours).collect()
    assert len(spans) <= 10
    assert sorted(h for r in spans for h in range(r.start, r.end)) == list(range(12))
