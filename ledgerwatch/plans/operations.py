"""Operational jobs over the task run log, incident impacts and table probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import evidence, incidents, monitoring, runs
from ledgerwatch.sources import tables


def run_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit run log rebuilt from run outcomes: STARTED, then COMPLETED or FAILED."""
    return runs.audit_events(runs.run_outcomes(tables.run_events(spark, data_dir)))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch run: tasks passed, failed and open, total seconds and the report line."""
    return runs.run_summary(tables.run_events(spark, data_dir))


def incident_trigger(spark: SparkSession, data_dir: str, critical_tasks=None) -> DataFrame:
    """Per batch run: whether failures require opening an operational incident."""
    events = tables.run_events(spark, data_dir)
    if critical_tasks is None:
        return runs.incident_trigger(events)
    return runs.incident_trigger(events, critical_tasks)


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table lineage edges declared by each run's start metadata."""
    return runs.lineage_edges(tables.run_events(spark, data_dir))


def dora_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DORA incident register: one classified incident per failed run."""
    return incidents.incident_register(
        tables.run_events(spark, data_dir), tables.incident_impacts(spark, data_dir)
    )


def evidence_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident register, newest first, with positions."""
    return evidence.newest_first(dora_incidents_job(spark, data_dir), "classified_at", ["run_id"])


def incident_severity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each incident's severity and report duty moved from one impact estimate to the next."""
    return incidents.severity_changes(tables.run_events(spark, data_dir), tables.incident_impacts(spark, data_dir))


def incident_evidence_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident register as the DORA Markdown evidence document."""
    register = dora_incidents_job(spark, data_dir)
    bullet = F.format_string("- `%s` severity=%s", "run_id", "severity")
    return evidence.markdown_document(register, "DORA Incident Evidence", bullet, "classified_at", ["run_id"])


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readability, message and availability per probed table."""
    return monitoring.table_health(tables.table_probes(spark, data_dir))


# DuckDB statements stating the incident trigger and table health reports.
INCIDENT_TRIGGER_SQL = """
WITH log AS (SELECT DISTINCT * FROM run_events WHERE batch_id IS NOT NULL),
f AS (SELECT batch_id, run_id, bool_or(task_name IN ('silver_payments')) AS critical
      FROM log WHERE status = 'FAILED' GROUP BY ALL),
b AS (SELECT DISTINCT batch_id FROM log)
SELECT b.batch_id, count(f.run_id) AS failed_tasks, count(f.run_id) FILTER (WHERE f.critical) AS critical_failures,
       count(f.run_id) FILTER (WHERE f.critical) > 0 OR count(f.run_id) >= 3 AS open_incident
FROM b LEFT JOIN f USING (batch_id) GROUP BY b.batch_id
"""

TABLE_HEALTH_SQL = """
SELECT table_name, max(probed_at) AS last_probed_at,
  coalesce(arg_max_null(readable, (probed_at, probe_id)), false) AS healthy,
  CASE WHEN coalesce(arg_max_null(readable, (probed_at, probe_id)), false) THEN 'ok' ELSE 'unreadable' END AS message,
  count(*) AS probes,
  100.0 * count(*) FILTER (WHERE readable) / nullif(count(readable), 0) AS availability_pct,
  coalesce(100.0 * count(*) FILTER (WHERE readable) / nullif(count(readable), 0) >= 99.9, false) AS meets_target
FROM table_probes GROUP BY table_name
"""
