"""Global ranks and dense keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering columns (Spark samples
the data to balance the ranges, so a hot value of a leading column is spread
over several partitions), sorted within each partition, and numbered there.
The per-partition row counts, one small row per partition, are summed into
offsets and broadcast back. The numbered rows are checkpointed first so that
a lost executor recomputes nothing that could renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaestra.session import checkpoint_dir, shuffle_partitions

_INDEX_BITS = 33


def global_rank(
    df: DataFrame,
    order: list[str | Column],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` (ties broken arbitrarily).

    Give a total order (for example ending in a unique key) for a stable result.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn(
        "_rank_part", F.shiftright("_rank_mid", _INDEX_BITS)
    ).withColumn("_rank_idx", F.col("_rank_mid") - F.shiftleft("_rank_part", _INDEX_BITS))
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = counts.select(
        "_rank_part",
        F.coalesce(
            F.sum("_rank_n").over(
                Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rank_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_rank_part")
        .withColumn(out, F.col("_rank_offset") + F.col("_rank_idx") + 1)
        .drop("_rank_mid", "_rank_part", "_rank_idx", "_rank_offset")
    )


def assign_keys(
    df: DataFrame,
    order: list[str | Column],
    key: str,
    start_after: Column | int,
    partitions: int | None = None,
) -> DataFrame:
    """Add dense keys ``start_after + 1, start_after + 2, ...`` in ``order``.

    ``start_after`` is usually the current maximum key of the target table,
    passed as a one-row aggregate column or a number.
    """
    ranked = global_rank(df, order, out="_key_rank", partitions=partitions)
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return ranked.withColumn(key, base + F.col("_key_rank")).drop("_key_rank")


def current_max(table: DataFrame, column: str) -> int:
    """The table's maximum ``column``, 0 when the table is empty (one small action)."""
    row = table.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_keys_above(
    df: DataFrame,
    order: list[str | Column],
    key: str,
    table: DataFrame,
    table_key: str,
    partitions: int | None = None,
) -> DataFrame:
    """Dense keys above the maximum ``table_key`` of ``table``, in ``order``."""
    return assign_keys(df, order, key, current_max(table, table_key), partitions)


# Values a new row receives when the writer leaves a column out, by table.
# ``None`` marks "the time of the write" (the call's received_at, or as_of).
ROW_DEFAULTS: dict[str, dict[str, object]] = {
    "positions": {"access_level": 1},
    "payments": {"payment_date": None, "payment_type": "Cash", "status": "Completed"},
    "contracts": {"status": "Active"},
    "training_schedule": {"status": "Scheduled"},
    "equipment": {"status": "InUse"},
    "visits": {"check_in_time": None},
}


def append_rows(
    target: DataFrame,
    rows: DataFrame,
    table: str,
    order: list[str | Column],
    written_at: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``target`` with defaults filled and new dense keys.

    Columns of the table missing from ``rows`` take the table's default, while
    a null given there stays; "time of the write" defaults take ``written_at``. Keys
    continue above the target's current maximum, in ``order``. Returns the
    new rows (with their keys) and the target with them appended; writing
    the result is left to the caller, since a Parquet table cannot be
    appended to in place while it is being read.
    """
    from palaestra.schemas import SCHEMAS, primary_key

    schema = SCHEMAS[table]
    key = primary_key(table)
    filled = rows
    for column, default in ROW_DEFAULTS.get(table, {}).items():
        value = written_at if default is None else F.lit(default)
        if value is not None and column not in rows.columns:
            filled = filled.withColumn(column, value)
    for field in schema.fields:
        if field.name not in filled.columns and field.name != key:
            filled = filled.withColumn(field.name, F.lit(None))
    keyed = assign_keys(filled, order, key, current_max(target, key))
    new_rows = keyed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return new_rows, target.unionByName(new_rows)
