"""Typed scans of the club tables.

Tables are Parquet, read with the declared schemas of :mod:`palaestra.schemas`.
A table is either a single file ``<base>/<name>.parquet`` or a folder of the
same name (for example the day-partitioned copies written by the loader).
A table that does not exist yet reads as empty with its declared schema.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession

from palaestra.schemas import SCHEMAS, SYSTEM_LOG


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def typed_scan(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one club table with its declared schema; a missing table is empty."""
    schema = SYSTEM_LOG if name == "system_log" else SCHEMAS[name]
    path = table_path(base, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class ClubTables:
    """Lazily scanned club tables under one folder.

    Each attribute is a DataFrame over the table of that name; scans are only
    planned, never run, until an action on a derived DataFrame. A table can
    be replaced by another DataFrame (for example one updated by an earlier
    job) with :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = typed_scan(self.spark, self.base, name)
        return self._frames[name]

    def replace(self, name: str, df: DataFrame) -> "ClubTables":
        self._frames[name] = df
        return self

    @property
    def positions(self) -> DataFrame:
        return self.table("positions")

    @property
    def subscription_types(self) -> DataFrame:
        return self.table("subscription_types")

    @property
    def halls(self) -> DataFrame:
        return self.table("halls")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def training_schedule(self) -> DataFrame:
        return self.table("training_schedule")

    @property
    def equipment(self) -> DataFrame:
        return self.table("equipment")

    @property
    def visits(self) -> DataFrame:
        return self.table("visits")

    @property
    def gate_events(self) -> DataFrame:
        return self.table("gate_events")

    @property
    def system_log(self) -> DataFrame:
        return self.table("system_log")

    @property
    def service_requests(self) -> DataFrame:
        return self.table("service_requests")


def club_tables(spark: SparkSession, base: str) -> ClubTables:
    """Open the club tables under ``base`` after applying the session settings."""
    from palaestra.session import configure

    configure(spark)
    return ClubTables(spark, base)
