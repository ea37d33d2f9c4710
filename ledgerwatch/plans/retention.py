"""Retention jobs: the kept rows of each table under its layer's policy, and the run that enforces all of them."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import epoch_micros, minus_days, minus_years, ts_lit, utc_date
from ledgerwatch.operators import retention
from ledgerwatch.plans.counterparties import counterparty_history_job
from ledgerwatch.plans.erasure import gdpr_erasure_job
from ledgerwatch.plans.fx import fx_silver_job
from ledgerwatch.plans.payments import silver_rows
from ledgerwatch.session import work_folder
from ledgerwatch.sources import sinks, tables
from ledgerwatch.sources.sinks import Warehouse


def retention_bronze_payments(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Raw payments kept under the 365-day bronze policy."""
    return retention.keep_days(tables.payment_events(spark, data_dir), "ingested_at", retention.BRONZE_DAYS, as_of)


def retention_bronze_counterparties(spark: SparkSession, data_dir: str,
                                    as_of: datetime | str | None = None) -> DataFrame:
    """Raw counterparty loads kept under the 365-day bronze policy."""
    return retention.keep_days(tables.counterparty_batches(spark, data_dir), "ingested_at", retention.BRONZE_DAYS, as_of)


def retention_silver_payments(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Silver payments kept under the 730-day silver policy."""
    return retention.keep_days(silver_rows(spark, data_dir, as_of), "ingested_at", retention.SILVER_DAYS, as_of)


def retention_counterparty_history(spark: SparkSession, data_dir: str,
                                   as_of: datetime | str | None = None) -> DataFrame:
    """Counterparty history without versions closed before the 730-day cutoff."""
    return retention.keep_history(counterparty_history_job(spark, data_dir), retention.SILVER_DAYS, as_of)


def retention_run_events(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The run log kept under the seven-year audit policy."""
    return retention.keep_audit(tables.run_events(spark, data_dir), retention.AUDIT_YEARS, as_of)


def apply_retention(spark: SparkSession, path: str, kept: DataFrame) -> int:
    """Rewrite the table at ``path`` with only ``kept`` rows; returns rows removed.

    The counts are taken before the table is replaced; the old
    files, and with them the expired rows, are gone afterwards.
    """
    before = spark.read.parquet(path).count()
    sinks.overwrite(kept, path)
    after = spark.read.parquet(path).count()
    return before - after


#: Tables under a retention policy, with the SQL for the time that their rows' age counts from.
AGES = {
    ("bronze", "raw_payments"): "ingested_at",
    ("bronze", "counterparties"): "ingested_at",
    ("bronze", "fx_rates"): "ingested_at",
    ("silver", "payments_clean"): "ingested_at",
    ("silver", "counterparties"): "effective_to",
    ("silver", "fx_rates"): "ingested_at",
    ("audit", "pipeline_runs"): "coalesce(started_at, completed_at)",
    ("audit", "erasure_audit"): "completed_at",
}


def cutoffs(as_of: datetime | str | None = None) -> dict[str, datetime]:
    """Per layer, the time before which rows expire."""
    return {
        "bronze": minus_days(as_of, retention.BRONZE_DAYS),
        "silver": minus_days(as_of, retention.SILVER_DAYS),
        "audit": minus_years(as_of, retention.AUDIT_YEARS),
    }


def enforce_retention(spark: SparkSession, warehouse: Warehouse, as_of: datetime | str | None = None) -> DataFrame:
    """Delete the expired rows of every table in ``AGES``; returns what expired per table.

    A table partitioned by the period of its age loses whole periods, and only that
    of the cutoff is written again. Rows at the cutoff or without an age stay.
    """
    report = []
    for (layer, table), age in AGES.items():
        path, cutoff = warehouse.path(layer, table), cutoffs(as_of)[layer]
        before = spark.read.parquet(path).count()
        expired = sinks.delete_rows(
            spark, path, lambda rows, age=age, cutoff=cutoff: rows.withColumn("doomed", F.coalesce(F.expr(age) < ts_lit(cutoff), F.lit(False))),
            periods=F.col(sinks.PERIOD_COLUMN) <= utc_date(ts_lit(cutoff)),
        )
        report.append((f"{layer}.{table}", epoch_micros(cutoff), before, expired, before - expired))
    rows = spark.createDataFrame(report, "table_name string, cutoff long, rows_before long, rows_expired long, rows_kept long")
    return rows.withColumn("cutoff", F.timestamp_micros("cutoff"))


def retention_policy_job(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None,
                         warehouse_root: str | None = None, period: str = "month") -> DataFrame:
    """Enforce all retention policies on a warehouse; tables that it lacks are first built from the landed data.

    The tables built here are partitioned by the ``period`` (month, week or day) that their rows' age counts from.
    """
    wh = Warehouse(warehouse_root or os.path.join(work_folder(spark, "retention"), "warehouse"))
    built = {
        ("bronze", "raw_payments"): lambda: tables.payment_events(spark, data_dir),
        ("bronze", "counterparties"): lambda: tables.counterparty_batches(spark, data_dir),
        ("bronze", "fx_rates"): lambda: tables.fx_rate_feed(spark, data_dir),
        ("silver", "payments_clean"): lambda: silver_rows(spark, data_dir, as_of),
        ("silver", "counterparties"): lambda: counterparty_history_job(spark, data_dir),
        ("silver", "fx_rates"): lambda: fx_silver_job(spark, data_dir),
        ("audit", "pipeline_runs"): lambda: tables.run_events(spark, data_dir),
        ("audit", "erasure_audit"): lambda: gdpr_erasure_job(spark, data_dir, as_of),
    }
    for place, build in built.items():
        if not wh.exists(spark, *place):
            sinks.write_by_period(build(), wh.path(*place), F.expr(AGES[place]), period)
    return enforce_retention(spark, wh, as_of)


# DuckDB statements stating the bronze payment and run-log retention results.
RETENTION_BRONZE_PAYMENTS_SQL = """
SELECT * FROM payment_events
WHERE ingested_at IS NULL OR ingested_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 365 DAY
"""

RETENTION_RUN_EVENTS_SQL = """
SELECT * FROM run_events
WHERE coalesce(started_at, completed_at) IS NULL
   OR coalesce(started_at, completed_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 YEAR
"""
