"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from palaestra.session import checkpoint_dir


class Scratch:
    """A fresh folder under ``spark.checkpoint.dir`` for one run's tables.

    A table written here can be read again after executors are lost, and cuts
    the lineage of iterative jobs.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"
        self._tables = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write ``table`` once and return it as read back from Parquet."""
        self._tables += 1
        path = f"{self.folder}/{self._tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
