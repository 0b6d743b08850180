"""Reading the club tables from, and writing them to, a relational database.

Reads are split into parallel range queries on the table's key: the key's
bounds are fetched first with one small aggregate query, then
``numPartitions`` tasks each read one slice, so no single connection pulls
the whole table. Writes go out from every partition in batches. Tables are
read with the declared schema of :mod:`palaestra.schemas` (the database's
column types are cast to it), so the result is the same as a Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaestra.schemas import SCHEMAS, primary_key


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """(min, max) of ``key`` in the database table, read with one aggregate query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row[0], row[1]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int = 64,
    properties: dict | None = None,
    db_table: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read club table ``table`` (stored as ``db_table``) in ``num_partitions`` slices."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    source = db_table or table
    key = primary_key(table)
    lo, hi = key_bounds(spark, url, source, key, props)
    if lo is None:
        return spark.createDataFrame([], SCHEMAS[table])
    df = spark.read.jdbc(
        url,
        source,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
        properties=props,
    )
    return _conform(df, table)


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Cast database columns (matched case-insensitively) to the declared schema."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in SCHEMAS[table].fields:
        source = by_lower.get(field.name.lower())
        value = F.col(source) if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(
    df: DataFrame,
    url: str,
    db_table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``db_table``; each partition inserts in batches of ``batch_size``.

    ``num_partitions`` caps the number of concurrent connections.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, db_table, mode=mode, properties=props)


def sync_tables(
    spark: SparkSession,
    url: str,
    tables: dict[str, DataFrame],
    mode: str = "overwrite",
    properties: dict | None = None,
) -> dict[str, DataFrame]:
    """Write each DataFrame to the table of the same name, then read it back in parallel."""
    out = {}
    for name, df in tables.items():
        write_table(df, url, name, mode=mode, properties=properties)
        out[name] = read_table(spark, url, name, properties=properties)
    return out
