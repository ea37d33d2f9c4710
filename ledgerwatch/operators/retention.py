"""Retention policies: keep rows younger than a layer's limit.

Cutoffs are computed once from ``as_of`` and applied as plain filters, so the
predicate reaches the Parquet scan (row groups entirely older than the cutoff
are skipped) and rows with no age are kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.time import minus_days, minus_years, ts_lit

#: Retention limits: bronze and silver in 24-hour days, audit in calendar years.
BRONZE_DAYS = 365
SILVER_DAYS = 730
AUDIT_YEARS = 7


def keep_since(df: DataFrame, age: Column, cutoff: datetime) -> DataFrame:
    """Rows whose age column is at or after ``cutoff``, or NULL."""
    return df.filter(age.isNull() | (age >= ts_lit(cutoff)))


def keep_days(df: DataFrame, column: str, days: int, as_of: datetime | str | None = None) -> DataFrame:
    """Rows with ``column`` no older than ``days`` 24-hour days before ``as_of`` (NULL kept)."""
    return keep_since(df, F.col(column), minus_days(as_of, days))


def keep_history(history: DataFrame, days: int = SILVER_DAYS, as_of: datetime | str | None = None) -> DataFrame:
    """History versions that are current or closed no earlier than the cutoff."""
    return keep_since(history, F.col("effective_to"), minus_days(as_of, days))


def keep_audit(events: DataFrame, years: int = AUDIT_YEARS, as_of: datetime | str | None = None) -> DataFrame:
    """Run-log rows whose event time (start, else end) is within ``years`` calendar years."""
    event_time = F.coalesce(F.col("started_at"), F.col("completed_at"))
    return keep_since(events, event_time, minus_years(as_of, years))
