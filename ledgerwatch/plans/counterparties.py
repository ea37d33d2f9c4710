"""Counterparty jobs and reports over the landed counterparty loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.masking import register_sql_masks
from ledgerwatch.session import checkpoint_root
from ledgerwatch.operators import aml, history, privacy, quality
from ledgerwatch.plans.payments import SILVER_SPLIT_SQL, silver_rows
from ledgerwatch.sources import tables


def counterparty_dq_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw counterparty row labelled with its first failing quality rule."""
    labelled = quality.label_counterparties(tables.counterparty_batches(spark, data_dir))
    return labelled.select("counterparty_id", "source_file", "ingested_at", "risk_tier", quality.REASON)


def counterparty_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 counterparty history built from every load."""
    return history.build_history(tables.counterparty_batches(spark, data_dir))


def counterparty_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after merging the newest load into the history of all earlier loads.

    The newest load is the one with the greatest ``ingested_at``; it is found
    with a scalar subquery, so nothing is collected. The earlier history is
    checkpointed to the shared work folder, as the stored history table would
    be, so the merge reads it instead of rebuilding it per reference.
    """
    batches = tables.counterparty_batches(spark, data_dir)
    newest = batches.agg(F.max("ingested_at")).scalar()
    checkpoint_root(spark)
    earlier = history.build_history(batches.filter(F.col("ingested_at") < newest)).checkpoint()
    incoming = batches.filter(F.col("ingested_at") == newest)
    return history.merge_batch(earlier, incoming)


def dim_counterparty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold counterparty dimension: current version of every counterparty."""
    return history.current_versions(counterparty_history_job(spark, data_dir))


def counterparty_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counterparty load: rows, NULL ids, and new, changed and unchanged keys."""
    batches = tables.counterparty_batches(spark, data_dir)
    return history.batch_changes(batches, history.build_history(batches))


def payment_counterparty_as_of(spark: SparkSession, data_dir: str,
                               as_of: datetime | str | None = None) -> DataFrame:
    """Valid payments with the debtor counterparty version valid at booking time."""
    return history.payment_counterparty_as_of(
        silver_rows(spark, data_dir, as_of), counterparty_history_job(spark, data_dir)
    )


def counterparty_exposure(spark: SparkSession, data_dir: str,
                          as_of: datetime | str | None = None) -> DataFrame:
    """Payments, amounts and flagged payments per current counterparty."""
    scored = aml.score_payments(
        silver_rows(spark, data_dir, as_of).select("debtor_iban", "creditor_iban", "amount", "country_code")
    )
    return history.counterparty_exposure(dim_counterparty_job(spark, data_dir), scored)


def pii_masked_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counterparty dimension with iban, legal_name and email masked."""
    return privacy.masked_view(dim_counterparty_job(spark, data_dir))


#: The SQL query over raw counterparty loads that uses the registered masks.
MASKED_COUNTERPARTY_SQL = """
SELECT counterparty_id, source_file, ingested_at,
       mask_iban(iban) AS iban_masked,
       mask_email(email) AS email_masked,
       mask_name(legal_name) AS name_masked
FROM counterparty_batches
"""


def sql_mask_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL mask functions and query raw counterparty loads with them."""
    register_sql_masks(spark)
    tables.counterparty_batches(spark, data_dir).createOrReplaceTempView("counterparty_batches")
    return spark.sql(MASKED_COUNTERPARTY_SQL)


# DuckDB statement stating the type-2 history built from every load.
COUNTERPARTY_HISTORY_SQL = """
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY counterparty_id, ingested_at, source_file
      ORDER BY legal_name DESC NULLS LAST, country_code DESC NULLS LAST, email DESC NULLS LAST,
               risk_tier DESC NULLS LAST, iban DESC NULLS LAST, onboarded_at DESC NULLS LAST) AS rn
    FROM counterparty_batches WHERE counterparty_id IS NOT NULL
  ) WHERE rn = 1
),
l AS (
  SELECT *, lag(legal_name) OVER w AS p1, lag(country_code) OVER w AS p2, lag(risk_tier) OVER w AS p3,
         lag(email) OVER w AS p4, row_number() OVER w AS k
  FROM c WINDOW w AS (PARTITION BY counterparty_id ORDER BY ingested_at, source_file)
),
v AS (
  SELECT * FROM l
  WHERE k = 1 OR legal_name IS DISTINCT FROM p1 OR country_code IS DISTINCT FROM p2
        OR risk_tier IS DISTINCT FROM p3 OR email IS DISTINCT FROM p4
)
SELECT counterparty_id, legal_name, country_code, iban, email, risk_tier, onboarded_at, ingested_at, source_file,
       ingested_at AS effective_from,
       lead(ingested_at) OVER (PARTITION BY counterparty_id ORDER BY ingested_at, source_file) AS effective_to,
       lead(ingested_at) OVER (PARTITION BY counterparty_id ORDER BY ingested_at, source_file) IS NULL AS is_current
FROM v
"""

DIM_COUNTERPARTY_SQL = f"SELECT * FROM ({COUNTERPARTY_HISTORY_SQL}) WHERE is_current"

COUNTERPARTY_DQ_SQL = """
SELECT counterparty_id, source_file, ingested_at, risk_tier,
       CASE WHEN counterparty_id IS NULL THEN 'counterparty_id_not_null'
            WHEN NOT (risk_tier IN ('LOW', 'MEDIUM', 'HIGH')) THEN 'risk_tier_valid' END AS dq_failure_reason
FROM counterparty_batches
"""

COUNTERPARTY_EXPOSURE_SQL = f"""
WITH s AS (
  SELECT debtor_iban, creditor_iban, amount,
         coalesce(amount > 100000, false)
         OR coalesce(country_code IN ('RU', 'BY', 'IR', 'KP', 'SY') AND amount > 1000, false)
         OR coalesce(NOT isnan(amount) AND amount % 10000 = 0 AND amount >= 10000, false) AS flagged
  FROM ({SILVER_SPLIT_SQL}) WHERE dq_failure_reason IS NULL
),
d AS ({DIM_COUNTERPARTY_SQL})
SELECT d.counterparty_id, d.legal_name, d.risk_tier, d.iban,
       (SELECT count(*) FROM s WHERE s.debtor_iban = d.iban) AS debtor_payments,
       coalesce((SELECT sum(amount) FROM s WHERE s.debtor_iban = d.iban), 0.0) AS debtor_amount,
       (SELECT count(*) FROM s WHERE s.creditor_iban = d.iban) AS creditor_payments,
       coalesce((SELECT sum(amount) FROM s WHERE s.creditor_iban = d.iban), 0.0) AS creditor_amount,
       (SELECT count(*) FROM s WHERE s.flagged AND (s.debtor_iban = d.iban OR s.creditor_iban = d.iban))
         AS flagged_payments
FROM d
"""
