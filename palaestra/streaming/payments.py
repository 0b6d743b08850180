"""Daily completed revenue kept up to date as payments arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import is_value
from palaestra.schemas import SUM_MONEY
from palaestra.streaming.engine import VersionedTable, new_run_dir, read_stream, run_available

REVENUE = "day date, revenue decimal(20,2), payments bigint"


def stream_revenue_by_day(
    spark: SparkSession,
    base: str,
    run_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-day sum and count of Completed payments, maintained by a streaming aggregation.

    The aggregation state lives in the query checkpoint; every micro-batch
    writes the complete table as a new version, so the latest version is
    the running result.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_revenue_by_day")
    result = VersionedTable(spark, f"{run_dir}/revenue", REVENUE)
    daily = (
        read_stream(spark, base, "payments", files_per_trigger)
        .where(is_value("status", "Completed"))
        .groupBy(F.to_date("payment_date").alias("day"))
        .agg(
            F.sum("amount").cast(SUM_MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("payments"),
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        result.write(batch_id, batch)

    run_available(daily, f"{run_dir}/checkpoint", process, output_mode="complete")
    return result.latest()


def run_stream_revenue_by_day(spark: SparkSession, base: str) -> DataFrame:
    return stream_revenue_by_day(spark, base)
