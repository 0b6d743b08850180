"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The data set's report time: the default for every as_of parameter.
DEFAULT_AS_OF = "2025-07-01 00:00:00"

_MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal (constant-folded by the optimizer)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast(T.TimestampNTZType())


def date_literal(value: str | _dt.date) -> Column:
    """A date literal (constant-folded by the optimizer)."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast(T.DateType())


def key_text(c: str | Column) -> Column:
    """Text compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def is_value(c: str | Column, canonical: str) -> Column:
    """``c`` equals ``canonical`` ignoring case and trailing spaces."""
    return key_text(c) == canonical.lower()


def is_one_of(c: str | Column, canonical: Iterable[str]) -> Column:
    """``c`` equals one of ``canonical`` ignoring case and trailing spaces."""
    return key_text(c).isin([v.lower() for v in canonical])


def canonical(c: str | Column, values: Iterable[str], otherwise: Column | None = None) -> Column:
    """The canonical spelling of an enumerated value; others kept as stored.

    ``otherwise`` replaces values outside the enumeration when given.
    """
    normalized = key_text(c)
    expr = None
    for v in values:
        branch_cond = normalized == v.lower()
        expr = F.when(branch_cond, F.lit(v)) if expr is None else expr.when(branch_cond, F.lit(v))
    return expr.otherwise(col(c) if otherwise is None else otherwise)


def name2(a: str | Column, b: str | Column) -> Column:
    """Two name parts joined by a space; null if either part is null."""
    return F.concat(col(a), F.lit(" "), col(b))


def name3(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """Three name parts; a missing third part leaves a trailing space."""
    return F.concat(col(a), F.lit(" "), col(b), F.lit(" "), F.coalesce(col(c), F.lit("")))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    Built from the calendar fields of the wall-clock value, so no session
    time zone takes part and daylight-saving changes cannot shift it.
    """
    c = col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast(T.DateType())).cast(T.LongType())
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(c).cast(T.LongType()) * F.lit(3_600_000_000)
        + F.minute(c).cast(T.LongType()) * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast(T.LongType())
    )


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Whole-minute boundaries crossed between two timestamps.

    Both ends are cut to their minute first, so 10:00:59 to 10:01:00 is 1
    and the result is negative when ``end`` precedes ``start``.
    """
    return _floor_div(epoch_micros(end), _MICROS_PER_MINUTE) - _floor_div(
        epoch_micros(start), _MICROS_PER_MINUTE
    )


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed minutes, fractions included."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000.0)


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed hours, fractions included."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000.0)


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast(T.LongType())


def day_of(ts: str | Column) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(col(ts))


def month_of(d: str | Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(col(d)), "month")
