"""Removing requested IBANs from the places that payment erasure does not reach."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import ts_lit
from ledgerwatch.operators import erasure, quality
from ledgerwatch.plans.loads import append_new
from ledgerwatch.plans.payments import labelled_payments
from ledgerwatch.session import checkpoint_root, work_folder
from ledgerwatch.sources import sinks, tables
from ledgerwatch.sources.sinks import Warehouse

#: Tables purged, with the name that reports give them.
PLACES = {"quarantine_payments": ("bronze", "quarantine_payments"), "counterparty_batches": ("bronze", "counterparties")}


def purge_residuals(spark: SparkSession, warehouse: Warehouse, requests: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Delete quarantined payments and counterparty rows that hold a requested IBAN.

    A row goes whole and counts for the first request, in order of time and id,
    that matches it. Counts are taken and added to the purge log before any
    table changes; only periods that hold such rows are written again. Returns
    request_id, place and rows_deleted of this run.
    """
    checkpoint_root(spark)
    handled = erasure.handled_requests(requests).checkpoint()

    def owned(place: str, rows: DataFrame) -> DataFrame:
        if place == "quarantine_payments":
            return erasure.assign_owner(rows, handled, "debtor_iban", "creditor_iban")
        return erasure.counterparty_owner(rows, handled)

    counts = None
    for place, table in PLACES.items():
        found = owned(place, warehouse.read(spark, *table)).where("_owner_id IS NOT NULL")
        per_request = found.groupBy(F.col("_owner_id").alias("request_id"), F.lit(place).alias("place")).agg(F.count("*").alias("rows_deleted"))
        counts = per_request if counts is None else counts.union(per_request)
    counts = counts.checkpoint()
    append_new(counts.withColumn("purged_at", ts_lit(as_of)), warehouse.path("audit", "residual_purges"), ["request_id", "place", "purged_at"])
    for place, table in PLACES.items():
        sinks.delete_rows(
            spark, warehouse.path(*table),
            lambda rows, place=place: owned(place, rows).withColumn("doomed", F.col("_owner_id").isNotNull()).drop("_owner_id"),
        )
    return counts


def erasure_residual_purge(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None,
                           warehouse_root: str | None = None) -> DataFrame:
    """Purge a warehouse's quarantine and counterparty loads; tables that it lacks are first built from the landed data."""
    wh = Warehouse(warehouse_root or os.path.join(work_folder(spark, "residual-purge"), "warehouse"))
    built = {
        "quarantine_payments": lambda: quality.quarantine_rows(labelled_payments(spark, data_dir, as_of), as_of),
        "counterparty_batches": lambda: tables.counterparty_batches(spark, data_dir),
    }
    for place, table in PLACES.items():
        if not wh.exists(spark, *table):
            sinks.write_by_period(built[place](), wh.path(*table), "ingested_at")
    return purge_residuals(spark, wh, tables.erasure_requests(spark, data_dir), as_of)
