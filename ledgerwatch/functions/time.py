"""Time helpers that do not depend on the session time zone.

All business dates in this library are UTC calendar dates. Spark's
``to_date``, ``hour`` and ``dayofweek`` follow ``spark.sql.session.timeZone``,
so these helpers derive the UTC fields from epoch microseconds instead. They
are plain arithmetic expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

#: Default reference time of the batch jobs.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def as_utc(value: datetime | str | None) -> datetime:
    """Normalise a reference time to an aware UTC datetime.

    Naive datetimes and ISO strings without an offset are read as UTC.
    """
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: datetime | str | None) -> int:
    value = as_utc(value)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value: datetime | str | None) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def minus_days(value: datetime | str | None, days: int) -> datetime:
    """``value`` minus whole 24-hour days."""
    return as_utc(value) - timedelta(days=days)


def minus_years(value: datetime | str | None, years: int) -> datetime:
    """``value`` minus calendar years; 29 February falls back to the 28th."""
    value = as_utc(value)
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


def _epoch_days(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_epoch_days(ts).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """UTC weekday with Sunday = 1 through Saturday = 7 (1970-01-01 was a Thursday)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.pmod(_epoch_days(ts) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))
