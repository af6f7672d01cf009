"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.  Time
expressions work on epoch microseconds and therefore give UTC results whatever the session time
zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DELIVERED, NOT_DELIVERED

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MAX_LONG = 9_223_372_036_854_775_807


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- repeatable randomness

def uniform(seed, *keys) -> Column:
    """A repeatable uniform value in [0, 1) for a row.

    The first 8 hex digits of the lower-case md5 of the text ``'<seed>:<key>[:<key>...]'``, read as
    an unsigned 32-bit integer and divided by 2^32.  It depends only on the row's values, never on
    partitioning or on re-execution, which makes samples reproducible on any cluster.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(k).cast("string") for k in keys])
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return top.cast("double") / F.lit(4294967296.0)


def random_between(lo, hi, u) -> Column:
    """``floor(u * (hi - lo + 1) + lo)`` as int: an integer drawn between lo and hi, both inclusive."""
    lo, hi, u = [x if isinstance(x, Column) else F.lit(x) for x in (lo, hi, u)]
    return F.floor(u * (hi - lo + 1) + lo).cast("int")


# ---------------------------------------------------------------- statuses and names

def status_label(status="delivery_status") -> Column:
    """'pending' for null, the two exact labels as they are, 'invalid' for anything else."""
    s = col(status)
    return (
        F.when(s.isNull(), F.lit("pending"))
        .when(s == F.lit(DELIVERED), F.lit(DELIVERED))
        .when(s == F.lit(NOT_DELIVERED), F.lit(NOT_DELIVERED))
        .otherwise(F.lit("invalid"))
    )


def is_valid_status(status="delivery_status") -> Column:
    """True for null or one of the two labels (exact match: case, blanks and Unicode matter)."""
    s = col(status)
    return s.isNull() | s.isin(DELIVERED, NOT_DELIVERED)


def full_name(name="name", surname="surname") -> Column:
    """trim(name) + ' ' + trim(surname), or trim(name) alone when the surname is null."""
    n, s = F.trim(col(name)), F.trim(col(surname))
    return F.when(col(surname).isNull(), n).otherwise(F.concat(n, F.lit(" "), s))


def email_key(email="email") -> Column:
    """Email trimmed and lower-cased; null when null, empty or blank."""
    e = F.lower(F.trim(col(email)))
    return F.when(e == F.lit(""), F.lit(None).cast("string")).otherwise(e)


# ---------------------------------------------------------------- UTC calendar arithmetic

def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts) -> Column:
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(date) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.pmod(F.dayofweek(col(date)) + 5, F.lit(7)) + 1).cast("int")


def iso_week_start(date) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(col(date), iso_weekday(date) - 1)


def seconds_between(start, end) -> Column:
    """end - start in seconds, with microsecond fraction, negative when end is earlier."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(1e6)


def serve_key(created_at="created_at") -> Column:
    """Sort key of the serving order: creation time in microseconds, null last."""
    return F.coalesce(F.unix_micros(col(created_at)), F.lit(MAX_LONG))


def sorted_array(c) -> Column:
    return F.sort_array(col(c))
