"""Compare a Spark result with the reference SQL run on an embedded database."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from palaestra.schemas import SCHEMAS


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    """A connection with every club table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*SCHEMAS, "system_log"):
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')"
        )
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, ordered=False, float_tol=1e-6):
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    names = spark_df.columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        for name, a, b in zip(names, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (i, name, a, b, g, w)
            else:
                assert a == b, (i, name, a, b, g, w)
