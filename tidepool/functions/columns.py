"""Normalising and time-arithmetic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space at both ends (not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def empty_as_null(c) -> Column:
    c = col(c)
    return F.when(c != "", c)


def norm_email(c) -> Column:
    """E-mail trimmed and lower-cased; empty becomes null."""
    return empty_as_null(F.lower(strip_ws(c)))


def norm_event_name(c) -> Column:
    return F.lower(strip_ws(c))


def norm_code(c) -> Column:
    """Codes such as coupons: trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def norm_country(c) -> Column:
    return F.upper(strip_ws(c))


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the
    session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {_sql(c)})")


def as_instant(c) -> Column:
    """A TIMESTAMP_NTZ as a TIMESTAMP at the same UTC wall-clock time, for APIs
    that need TIMESTAMP (stream watermarks), whatever the session time zone."""
    return F.timestamp_micros(epoch_micros(c))


def instant_as_ntz(c) -> Column:
    """Inverse of :func:`as_instant`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({_sql(c)}), {EPOCH_NTZ})")


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (TIMESTAMP_NTZ inputs)."""
    return F.expr(f"timestampdiff(MICROSECOND, {_sql(start)}, {_sql(end)})")


def floor_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


def epoch_day(c) -> Column:
    """Days since 1970-01-01 of a TIMESTAMP_NTZ (a partition number)."""
    return F.floor(epoch_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")


def day_of(c) -> Column:
    return F.to_date(col(c))


def monday_of(c) -> Column:
    """The Monday of the ISO week holding a date or timestamp."""
    return F.date_trunc("week", col(c)).cast("date")


def money(c, precision: int = 18, scale: int = 2) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass column names to time helpers")
