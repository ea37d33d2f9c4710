"""The evidence files that an audit asks for, with a manifest of what they hold."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.masking import pseudonymize
from ledgerwatch.plans import erasure, models, operations, payments
from ledgerwatch.session import work_folder


def _requests(spark: SparkSession, data_dir: str, as_of: datetime | str | None) -> DataFrame:
    """The request mart with the requested IBANs hashed: evidence names no account in plain text."""
    mart = erasure.gdpr_requests_mart_job(spark, data_dir, as_of)
    return mart.withColumn("entity_id", pseudonymize("entity_id")).withColumnRenamed("entity_id", "entity_id_hash")


#: Product, table, column of its newest-first order, and the job that gives its rows.
PACK: list[tuple[str, str, str, Callable[..., DataFrame]]] = [
    ("dora", "gold.mart_dora_incidents", "classified_at", lambda spark, data, as_of: operations.dora_incidents_job(spark, data)),
    ("dora", "gold.mart_aml_alerts", "alert_created_at", payments.aml_alerts_job),
    ("gdpr", "audit.erasure_audit", "completed_at", erasure.gdpr_erasure_job),
    ("gdpr", "gold.mart_gdpr_requests", "requested_at", _requests),
    ("eu_ai_act", "gold.mart_model_registry", "scored_at", models.inference_evidence),
]


def write_newest_first(rows: DataFrame, time_column: str, path: str) -> tuple[int, int | None]:
    """Write ``rows`` as JSON lines; returns their number and greatest time in microseconds, as seen by the writing tasks.

    The part files, read in name order, are one document, newest rows first.
    """
    written = Observation()
    newest = F.max(F.unix_micros(time_column)).alias("newest")
    ordered = rows.orderBy(F.desc_nulls_last(time_column)).observe(written, F.count("*").alias("rows"), newest)
    ordered.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return written.get["rows"], written.get["newest"]


def regulatory_evidence_pack(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None, folder: str | None = None) -> DataFrame:
    """Write every evidence table into its product's folder, and the manifest beside them; returns the manifest.

    The manifest counts the rows while they are written, so that it describes the files.
    """
    folder = folder or work_folder(spark, "evidence-pack")
    held = []
    for product, table, time_column, job in PACK:
        held.append((product, table, *write_newest_first(job(spark, data_dir, as_of), time_column, f"{folder}/{product}/{table}.jsonl")))
    manifest = spark.createDataFrame(held, "product string, table_name string, rows long, newest_at long").withColumn(
        "newest_at", F.timestamp_micros("newest_at")
    )
    manifest.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{folder}/manifest.jsonl")
    return manifest
