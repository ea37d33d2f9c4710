"""Jobs that add to the warehouse: bronze loads, the history upsert, lineage and evidence files.

Each may be run again over the same input without adding a row twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import history
from ledgerwatch.plans import erasure, fx, models, operations
from ledgerwatch.sources import counterparty_csv, sinks
from ledgerwatch.sources.sinks import Warehouse


def append_new(rows: DataFrame, path: str, key: list[str]) -> int:
    """Append the rows whose ``key`` the table does not hold yet; returns how many. NULL keys are equal."""
    spark = rows.sparkSession
    if sinks.table_exists(spark, path):
        held = spark.read.parquet(path).select(*(F.col(c).alias(f"_{c}") for c in key)).distinct()
        same = F.lit(True)
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        rows = rows.join(held, same, "left_anti")
    rows = rows.persist()
    try:
        added = rows.count()
        if added:
            sinks.append(rows, path)
    finally:
        rows.unpersist()
    return added


def load_counterparties(spark: SparkSession, exports: str, warehouse: Warehouse, as_of: datetime | str | None = None) -> int:
    """Append counterparty exports to bronze and merge them into the silver history; returns the rows appended.

    A file counts as loaded once for each load time.
    """
    loaded = counterparty_csv.load_exports(spark, exports, as_of)
    added = append_new(loaded, warehouse.path("bronze", "counterparties"), ["source_file", "ingested_at"])
    path = warehouse.path("silver", "counterparties")
    if sinks.table_exists(spark, path):
        sinks.overwrite(history.merge_batch(spark.read.parquet(path), loaded), path)
    else:
        sinks.overwrite(history.build_history(warehouse.read(spark, "bronze", "counterparties")), path)
    return added


def load_fx_rates(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> int:
    """Append the rates in the service's answers to bronze; returns the rows appended."""
    return append_new(fx.fx_ingest_job(spark, data_dir), warehouse.path("bronze", "fx_rates"), ["rate_id"])


def record_lineage(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> int:
    """Append the run log's table lineage to the audit layer; returns the edges appended."""
    edges = operations.lineage_edges(spark, data_dir)
    return append_new(edges, warehouse.path("audit", "lineage_edges"), edges.columns)


def record_inferences(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> int:
    """Append the scoring runs' transparency records to the model registry mart; returns the records appended."""
    return append_new(models.inference_evidence(spark, data_dir), warehouse.path("gold", "mart_model_registry"), ["inference_id"])


def write_evidence(spark: SparkSession, data_dir: str, folder: str, as_of: datetime | str | None = None) -> None:
    """Write the incident, erasure and model evidence as text documents, each in a folder of its own."""
    sinks.write_lines(operations.incident_evidence_markdown(spark, data_dir), f"{folder}/incidents.md", single_file=True)
    sinks.write_lines(erasure.evidence_markdown_export(spark, data_dir, as_of), f"{folder}/erasures.md", single_file=True)
    sinks.write_lines(models.evidence_json_export(spark, data_dir), f"{folder}/models.jsonl", ["model_name", "model_version"], single_file=True)
