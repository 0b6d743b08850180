"""Revenue by the time in which it is earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaestra.functions import is_value
from palaestra.sources.tables import club_tables

MONEY = "decimal(20,2)"


def earned_revenue(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Money received and earned for contracts in each month, and what is received but not earned by its end.

    A completed payment counts for the lowest contract that names it and is
    earned evenly over that contract's days, first and last included; a contract
    that ends before it starts has one day. What is earned by the end of a month
    is rounded to cents, and the month gets the increase, so that a contract's
    months add up to its payment.

    Returns a row for every month (``month``, ``received``, ``earned``,
    ``deferred``) from the first payment or day of a term to the last.
    """
    terms = contracts.where("payment_id is not null").groupBy("payment_id").agg(
        F.min_by(F.struct("start_date", F.greatest("start_date", "end_date").alias("end_date")), "contract_id").alias("term")
    )
    paid = payments.where(is_value("status", "Completed")).join(terms, "payment_id")
    paid = paid.select(
        (F.col("amount") * 100).cast("long").alias("cents"), F.trunc("payment_date", "month").alias("paid_in"), "term.start_date", "term.end_date"
    )
    received = paid.groupBy(F.col("paid_in").alias("month")).agg(F.sum("cents").alias("received"))
    # Equal amounts over equal terms earn the same, so months are laid out once for all of them.
    equal = paid.groupBy("start_date", "end_date", "cents").agg(F.count("*").alias("payments"))
    first, last = F.trunc("start_date", "month"), F.trunc("end_date", "month")
    by_month = equal.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    days = F.datediff("end_date", "start_date") + 1

    def earned_before(day):
        """Cents earned before ``day``, rounded half away from zero."""
        passed = F.greatest(F.lit(0), F.least(days, F.datediff(day, F.col("start_date"))))
        twice = F.abs("cents") * 2 * passed + days
        return F.signum("cents").cast("long") * ((twice - F.pmod(twice, 2 * days)) / (2 * days)).cast("long")

    gain = earned_before(F.add_months("month", 1)) - earned_before(F.col("month"))
    earned = by_month.groupBy("month").agg(F.sum(gain * F.col("payments")).alias("earned"))

    both = received.join(earned, "month", "full")
    span = both.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    grid = span.select(F.explode(F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    # One row a month: a running sum over the calendar.
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(both, "month", "left").na.fill(0, ["received", "earned"])
    money = lambda cents: (cents.cast("decimal(20,0)") / 100).cast(MONEY)
    return filled.select(
        "month",
        money(F.col("received")).alias("received"),
        money(F.col("earned")).alias("earned"),
        money(F.sum(F.col("received") - F.col("earned")).over(until)).alias("deferred"),
    )


def run_earned_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = club_tables(spark, base)
    return earned_revenue(t.contracts, t.payments)
