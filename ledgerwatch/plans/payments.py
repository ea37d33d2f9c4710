"""Payment jobs and reports over the landed bronze payment table.

Every function takes ``(spark, data_dir)`` plus keyword parameters and returns
a lazy DataFrame. Silver rows are derived from bronze with one projection
(normalise, label, filter), so every report here is a single scan of the
payment table plus at most one aggregate shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import aml, evidence, monitoring, privacy, quality
from ledgerwatch.operators.models import payment_features as _payment_features
from ledgerwatch.sources import tables


def labelled_payments(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every bronze payment, normalised, with its first failing quality rule (NULL when good)."""
    return quality.label_payments(tables.payment_events(spark, data_dir), as_of)


def silver_rows(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Silver payments: the normalised bronze rows that pass every quality rule."""
    return quality.good_rows(labelled_payments(spark, data_dir, as_of))


def payments_silver_job(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The quality split of all bronze payments: normalised rows plus ``dq_failure_reason``."""
    return labelled_payments(spark, data_dir, as_of)


def dq_summary(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Rows in, good, quarantined and quarantine rate of one quality run."""
    return quality.dq_summary(labelled_payments(spark, data_dir, as_of))


def quarantine_daily_trend(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Quarantined payments per UTC ingest day and failure reason."""
    labelled = labelled_payments(spark, data_dir, as_of)
    return quality.quarantine_daily_trend(labelled.filter(F.col(quality.REASON).isNotNull()))


def aml_scored_payments(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None,
                        rules=None) -> DataFrame:
    """Every valid payment with its AML flags, top score and flagged state."""
    silver = silver_rows(spark, data_dir, as_of)
    return aml.scored_payments(silver) if rules is None else aml.scored_payments(silver, rules)


def payments_current(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The newest valid delivery of each payment, so that re-delivered payments count once."""
    return quality.current_payments(silver_rows(spark, data_dir, as_of))


def aml_alerts_job(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The AML alert mart: flagged valid payments with flags, top score and creation time."""
    return aml.build_alerts(silver_rows(spark, data_dir, as_of), as_of)


def aml_alert_reasons(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None,
                      min_score: float = 0.0) -> DataFrame:
    """One explained row per alert and matched rule scoring at least ``min_score``."""
    return aml.alert_reasons(aml_alerts_job(spark, data_dir, as_of), min_score)


def aml_daily_summary(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Alerts and alerted amounts per UTC booking day and flag."""
    return aml.daily_summary(aml_alerts_job(spark, data_dir, as_of))


def repeated_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids delivered more than once to bronze."""
    return monitoring.repeated_payment_ids(tables.payment_events(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delay per source system and month, with late and future-dated counts."""
    return monitoring.ingest_lag_report(tables.payment_events(spark, data_dir))


def approx_daily_distinct_ibans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct debtor and creditor IBANs per booking day."""
    return monitoring.approx_daily_distinct_ibans(tables.payment_events(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 of positive valid amounts per currency."""
    return monitoring.approx_amount_quantiles(silver_rows(spark, data_dir, as_of))


def fact_payments_job(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """The gold payment fact with hashed IBANs and no names or emails."""
    return privacy.fact_payments(silver_rows(spark, data_dir, as_of))


def pii_masked_payments(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Silver payments with every PII-tagged column masked."""
    return privacy.masked_view(silver_rows(spark, data_dir, as_of))


def payment_features(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Anomaly-model features of valid payments."""
    return _payment_features(silver_rows(spark, data_dir, as_of))


def freshness_sla(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Freshness of the bronze, silver and gold payment tables against ``as_of``."""
    bronze = tables.payment_events(spark, data_dir)
    silver = silver_rows(spark, data_dir, as_of)
    return monitoring.freshness(
        {
            "bronze.raw_payments": bronze,
            "silver.payments_clean": silver,
            "gold.fact_payments": privacy.fact_payments(silver),
        },
        as_of,
    )


def metric_points(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Daily ingest metric points per source system."""
    return monitoring.metric_points(labelled_payments(spark, data_dir, as_of))


def evidence_aml_alerts(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Flagged alerts, newest first, with positions."""
    alerts = aml_alerts_job(spark, data_dir, as_of).filter(F.col("is_flagged"))
    return evidence.newest_first(alerts, "alert_created_at", ["payment_id", "transaction_reference"])


# DuckDB statements over the landed tables (as views named after them) that
# state what the quality split, its summary and the AML scoring return.
SILVER_SPLIT_SQL = """
WITH n AS (
  SELECT payment_id, transaction_reference, debtor_iban, creditor_iban, debtor_name, creditor_name,
         debtor_email, creditor_email, amount,
         upper(trim(currency, ' ')) AS currency, upper(trim(country_code, ' ')) AS country_code,
         booked_at, ingested_at, source_system
  FROM payment_events
)
SELECT *,
  CASE
    WHEN payment_id IS NULL THEN 'Missing payment_id'
    WHEN NOT (amount > 0) THEN 'Non-positive payment amount'
    WHEN NOT (currency IN ('EUR', 'USD', 'GBP', 'CHF', 'SEK', 'DKK', 'PLN', 'CZK')) THEN 'Unrecognised currency code'
    WHEN debtor_iban IS NULL THEN 'Missing debtor IBAN — PII gap'
    WHEN NOT (booked_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00') THEN 'booked_at timestamp is in the future'
  END AS dq_failure_reason
FROM n
"""

DQ_SUMMARY_SQL = f"""
WITH s AS ({SILVER_SPLIT_SQL})
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE dq_failure_reason IS NULL) AS rows_good,
       count(*) FILTER (WHERE dq_failure_reason IS NOT NULL) AS rows_quarantined,
       coalesce(count(*) FILTER (WHERE dq_failure_reason IS NOT NULL)::DOUBLE / nullif(count(*), 0), 0.0) AS dq_rate
FROM s
"""

AML_SCORED_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_SPLIT_SQL}) WHERE dq_failure_reason IS NULL),
m AS (
  SELECT *, amount > 100000 AS r1,
         country_code IN ('RU', 'BY', 'IR', 'KP', 'SY') AND amount > 1000 AS r2,
         NOT isnan(amount) AND amount % 10000 = 0 AND amount >= 10000 AS r3
  FROM s
)
SELECT payment_id, transaction_reference, amount, currency, country_code, booked_at,
       list_filter([CASE WHEN r1 THEN 'HIGH_VALUE_SINGLE_TXN' END,
                    CASE WHEN r2 THEN 'HIGH_RISK_JURISDICTION' END,
                    CASE WHEN r3 THEN 'ROUND_AMOUNT' END], lambda x: x IS NOT NULL) AS aml_flags,
       coalesce(greatest(CASE WHEN r1 THEN 0.6 END, CASE WHEN r2 THEN 0.9 END, CASE WHEN r3 THEN 0.3 END), 0.0)::DOUBLE
         AS max_risk_score,
       coalesce(r1, false) OR coalesce(r2, false) OR coalesce(r3, false) AS is_flagged
FROM m
"""

AML_ALERTS_SQL = f"""
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS alert_created_at FROM ({AML_SCORED_SQL}) WHERE is_flagged
"""

QUARANTINE_TREND_SQL = f"""
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, dq_failure_reason, count(*) AS rows
FROM ({SILVER_SPLIT_SQL}) WHERE dq_failure_reason IS NOT NULL GROUP BY ALL
"""

REPEATED_IDS_SQL = """
SELECT payment_id, count(*) AS deliveries,
       count(DISTINCT (transaction_reference, debtor_iban, creditor_iban, debtor_name, creditor_name, debtor_email,
                       creditor_email, amount, currency, country_code, booked_at, source_system)) AS distinct_contents,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM payment_events WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
"""

FACT_PAYMENTS_SQL = f"""
SELECT payment_id, transaction_reference, amount, currency, country_code, booked_at, ingested_at, source_system,
       sha256(debtor_iban) AS debtor_iban_hash, sha256(creditor_iban) AS creditor_iban_hash
FROM ({SILVER_SPLIT_SQL}) WHERE dq_failure_reason IS NULL
"""

AML_DAILY_SUMMARY_SQL = f"""
SELECT booked_date, flag, count(*) AS alerts, sum(amount) AS total_amount FROM (
  SELECT CAST(booked_at AT TIME ZONE 'UTC' AS DATE) AS booked_date, unnest(aml_flags) AS flag, amount
  FROM ({AML_ALERTS_SQL})
) GROUP BY ALL
"""

INGEST_LAG_SQL = """
SELECT source_system, CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE) AS ingest_month,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(booked_at) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE booked_at > ingested_at) AS future_rows,
       max(CASE WHEN epoch_us(ingested_at) - epoch_us(booked_at) >= 0
                THEN (epoch_us(ingested_at) - epoch_us(booked_at)) // 1000000 END) AS max_lag_seconds
FROM payment_events GROUP BY ALL
"""
