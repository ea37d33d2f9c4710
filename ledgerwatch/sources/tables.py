"""Reading the landed input tables.

Each input is a Parquet table named after its content under one data folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so a
query that needs two columns of the payment table reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: The workload's input tables.
INPUT_TABLES = (
    "payment_events", "payment_messages", "counterparty_batches", "fx_rate_feed",
    "fx_responses", "erasure_requests", "run_events", "incident_impacts", "table_probes",
    "model_catalog", "scoring_runs", "catalog_columns",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table: ``<data_dir>/<name>.parquet``, else ``<data_dir>/<name>``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_events")


def payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_messages")


def counterparty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counterparty_batches")


def fx_rate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_rate_feed")


def fx_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_responses")


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "erasure_requests")


def run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def incident_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_impacts")


def table_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_probes")


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_catalog")


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_runs")


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_columns")
