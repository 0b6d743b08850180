"""Parsing of service-request payloads.

Payloads are JSON objects whose values arrive as JSON numbers or as text.
They are parsed with a declared schema of string fields (Spark renders JSON
numbers as their text), trimmed, and converted with ``try_cast`` and
patterns, so one malformed value rejects one request instead of failing the
job. Each converter returns a pair: the typed value, and a flag that is true
when a value was given but cannot be converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"
MAX_MONEY = "99999999.99"


def is_object(payload: str | Column = "payload") -> Column:
    """True when the payload is one well-formed JSON object and nothing else.

    The key listing accepts single quotes and text behind the object; parsing
    the payload as the only element of an array does not.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.coalesce(
        text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & F.json_object_keys(text).isNotNull() & alone, F.lit(False)
    )


def parse(payload: str | Column, fields: list[str], maps: tuple[str, ...] = ()) -> Column:
    """Parse into a struct of string fields (and map-of-string fields for ``maps``)."""
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField(m, T.MapType(T.StringType(), T.StringType())) for m in maps]
    )
    return F.from_json(payload, schema)


def text(raw: Column) -> Column:
    """A payload value trimmed of surrounding spaces."""
    return F.trim(raw)


def as_integer(raw: Column) -> tuple[Column, Column]:
    """An integer (optional sign, digits only), and whether a given value is not one."""
    t = F.trim(raw)
    value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    return value, raw.isNotNull() & value.isNull()


def as_amount(raw: Column) -> tuple[Column, Column]:
    """Money rounded half away from zero to cents; bad when not a number or too large."""
    t = F.trim(raw)
    exact = t.try_cast(T.DecimalType(38, 18))
    rounded = F.round(exact, 2)
    fits = F.abs(rounded) <= F.lit(MAX_MONEY).cast(T.DecimalType(38, 2))
    value = F.when(fits, rounded.cast(T.DecimalType(10, 2)))
    return value, raw.isNotNull() & value.isNull()


def as_date(raw: Column) -> tuple[Column, Column]:
    """A ``YYYY-MM-DD`` calendar date, and whether a given value is not one."""
    t = F.trim(raw)
    value = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    return value, raw.isNotNull() & value.isNull()


def as_timestamp(raw: Column) -> tuple[Column, Column]:
    """An ISO ``YYYY-MM-DDTHH:MM[:SS[.ffffff]]`` time, and whether a given value is not one."""
    t = F.trim(raw)
    value = F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast(T.TimestampNTZType()))
    return value, raw.isNotNull() & value.isNull()


def too_long(raw: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters."""
    return F.coalesce(F.char_length(raw) > limit, F.lit(False))


def requests_of(service_requests: DataFrame, method: str) -> DataFrame:
    """Calls to one service, once per seq, with ``now`` (its received_at)."""
    return (
        service_requests.where(F.lower(F.trim("method")) == method)
        .dropDuplicates(["seq"])
        .select("seq", F.col("received_at").alias("now"), "payload")
    )


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The name of the first check that holds, else null."""
    expr = None
    for name, cond in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr
