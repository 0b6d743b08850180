"""Loading the club tables into typed, canonical, day-partitioned copies, and seeding.

The loader reads every raw table with its declared schema, replaces
enumerated text (statuses, types, payment types, gate kinds, service
methods) by its canonical spelling where it matches one ignoring case and
trailing spaces, and writes facts partitioned by day so that day filters
prune whole folders. Rows are never dropped or merged.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.functions import canonical
from palaestra.schemas import DAY_PARTITION_SOURCE, ENUMERATED_COLUMNS, SCHEMAS
from palaestra.session import checkpoint_dir, configure, shuffle_partitions
from palaestra.sources.tables import table_path, typed_scan

DAY_COLUMN = "day"


def canonicalise(df: DataFrame, table: str) -> DataFrame:
    """Enumerated columns in canonical spelling; unknown values kept as stored."""
    for column, values in ENUMERATED_COLUMNS.get(table, {}).items():
        df = df.withColumn(column, canonical(column, values))
    return df


def write_table(df: DataFrame, table: str, out: str) -> None:
    """Write one table; facts are partitioned by the day of their event time."""
    source = DAY_PARTITION_SOURCE.get(table)
    path = table_path(out, table)
    if source is None:
        df.write.mode("errorifexists").parquet(path)
        return
    # Range partitioning on (day, time) splits a busy day over several tasks
    # and writes few, time-sorted files per day folder. The partition count
    # is the session's shuffle partition count, sized for the cluster.
    (
        df.withColumn(DAY_COLUMN, F.to_date(source))
        .repartitionByRange(shuffle_partitions(df.sparkSession), DAY_COLUMN, source)
        .sortWithinPartitions(DAY_COLUMN, source)
        .write.mode("errorifexists")
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def load_club_tables(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load all twelve tables from ``base`` into ``out``; one row per table with its row count.

    The count is that of the written copy, which Parquet answers from file
    metadata.
    """
    configure(spark)
    counts = []
    for table in SCHEMAS:
        write_table(canonicalise(typed_scan(spark, base, table), table), table, out)
        counts.append((table, spark.read.parquet(table_path(out, table)).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Default rows of the reference tables, loaded only into a wholly empty table.
SEED_POSITIONS = [
    ("Administrator", 5),
    ("Manager", 4),
    ("Trainer", 3),
    ("Receptionist", 2),
    ("Cleaner", 1),
]
SEED_PLANS = [
    ("1 Month", 30, "3500.00"),
    ("3 Months", 90, "9000.00"),
    ("6 Months", 180, "16000.00"),
    ("1 Year", 365, "28000.00"),
    ("Unlimited (Year)", 365, "45000.00"),
]
SEED_HALLS = [
    ("Gym Hall", 50, "Main hall with exercise machines"),
    ("Cardio Zone", 30, "Area with cardio equipment"),
    ("Group Programs Hall", 40, "Hall for group classes"),
    ("Swimming Pool", 20, "25-meter pool"),
    ("SPA Zone", 15, "Relaxation and recovery area"),
]
SEED_EQUIPMENT = [
    ("Treadmill #1", "Machine", "InUse"),
    ("Treadmill #2", "Machine", "InUse"),
    ("Elliptical #1", "Machine", "InUse"),
    ("Exercise Bike #1", "Machine", "UnderRepair"),
    ("Dumbbells 5kg", "SportsEquipment", "InUse"),
    ("Dumbbells 10kg", "SportsEquipment", "InUse"),
    ("Barbell", "SportsEquipment", "InUse"),
    ("Bench Press", "SportsEquipment", "InUse"),
]


def seed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The default rows of one reference table, keys from 1."""
    schema = SCHEMAS[table]
    if table == "positions":
        rows = [(i, t, lvl) for i, (t, lvl) in enumerate(SEED_POSITIONS, 1)]
    elif table == "subscription_types":
        rows = [(i, t, d, Decimal(p)) for i, (t, d, p) in enumerate(SEED_PLANS, 1)]
    elif table == "halls":
        rows = [(i, t, c, d) for i, (t, c, d) in enumerate(SEED_HALLS, 1)]
    elif table == "equipment":
        rows = [(i, t, k, s, None, None) for i, (t, k, s) in enumerate(SEED_EQUIPMENT, 1)]
    else:
        raise KeyError(table)
    return spark.createDataFrame(rows, schema)


SEEDED_TABLES = ("positions", "subscription_types", "halls", "equipment")


def seed_if_empty(spark: SparkSession, target: DataFrame, table: str) -> DataFrame:
    """``target`` unchanged if it has any row, else the default rows.

    Emptiness is decided by a one-row probe (``limit(1)``), so a large table
    is not scanned to decide it.
    """
    empty = target.limit(1).count() == 0
    return seed_rows(spark, table) if empty else target


def seed_reference_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Seed the four reference tables where empty; one row per table with its row count.

    With ``out``, the seeded tables are written there.
    """
    configure(spark)
    counts = []
    for table in SEEDED_TABLES:
        seeded = seed_if_empty(spark, typed_scan(spark, base, table), table)
        if out is not None:
            seeded.write.mode("errorifexists").parquet(table_path(out, table))
            seeded = spark.read.schema(SCHEMAS[table]).parquet(table_path(out, table))
        counts.append(
            seeded.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def _output_dir(spark: SparkSession, job: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{checkpoint_dir(spark).rstrip('/')}/palaestra-output/{job}-{stamp}"


def run_load_club_tables(spark: SparkSession, base: str) -> DataFrame:
    return load_club_tables(spark, base, _output_dir(spark, "load_club_tables"))


def run_seed_reference_tables(spark: SparkSession, base: str) -> DataFrame:
    return seed_reference_tables(spark, base, _output_dir(spark, "seed_reference_tables"))
