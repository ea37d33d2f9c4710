"""Exchange-rate jobs: flatten rate-service answers, select silver rates, convert payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import aml, fx
from ledgerwatch.plans.payments import SILVER_SPLIT_SQL, payments_current, silver_rows
from ledgerwatch.sources import tables


def fx_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze FX rows flattened from the SDMX-JSON answers of the rate service."""
    return fx.flatten_sdmx(tables.fx_responses(spark, data_dir))


def fx_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver FX rates: the latest valid EUR-based rate per currency and date."""
    return fx.latest_rates(tables.fx_rate_feed(spark, data_dir))


def payments_in_eur(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Valid payments converted to EUR with the rate in force on the booking date."""
    return fx.convert_to_eur(silver_rows(spark, data_dir, as_of), fx_silver_job(spark, data_dir))


def aml_structuring_alerts(spark: SparkSession, data_dir: str, as_of: datetime | str | None = None,
                           limit: int = aml.STRUCTURING_LIMIT, days: int = aml.STRUCTURING_DAYS) -> DataFrame:
    """Debtors who stay within the single-payment limit each time but exceed it within a week."""
    current = payments_current(spark, data_dir, as_of)
    return aml.structuring_alerts(fx.convert_to_eur(current, fx_silver_job(spark, data_dir), keep=["debtor_iban"]), limit, days)


# DuckDB statements stating the silver rate choice and the as-of conversion.
FX_SILVER_SQL = """
SELECT rate_id, base_currency, target_currency, rate, rate_date, ingested_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY target_currency, rate_date
                               ORDER BY ingested_at DESC, rate_id DESC NULLS LAST, rate DESC) AS rn
  FROM fx_rate_feed WHERE base_currency = 'EUR' AND rate IS NOT NULL AND rate > 0
) WHERE rn = 1
"""

PAYMENTS_IN_EUR_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_SPLIT_SQL}) WHERE dq_failure_reason IS NULL),
r AS ({FX_SILVER_SQL})
SELECT s.payment_id, s.currency, s.amount, s.booked_at,
       CASE WHEN s.currency = 'EUR' THEN NULL ELSE r.rate_date END AS rate_date,
       CASE WHEN s.currency = 'EUR' THEN NULL ELSE r.rate END AS rate,
       CASE WHEN s.currency = 'EUR' THEN s.amount ELSE s.amount / r.rate END AS amount_eur
FROM s ASOF LEFT JOIN r
  ON s.currency = r.target_currency AND CAST(s.booked_at AT TIME ZONE 'UTC' AS DATE) >= r.rate_date
"""

# DuckDB statement stating the structuring alerts: each debtor's day with the payments of the week that ends on it.
STRUCTURING_SQL = f"""
WITH s AS (
  SELECT * FROM ({SILVER_SPLIT_SQL}) WHERE dq_failure_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC, transaction_reference DESC NULLS LAST,
    debtor_iban DESC NULLS LAST, creditor_iban DESC NULLS LAST, debtor_name DESC NULLS LAST, creditor_name DESC NULLS LAST,
    debtor_email DESC NULLS LAST, creditor_email DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
    country_code DESC NULLS LAST, booked_at DESC NULLS LAST) = 1
),
r AS ({FX_SILVER_SQL}),
e AS (
  SELECT upper(replace(s.debtor_iban, ' ', '')) AS debtor_iban, CAST(s.booked_at AT TIME ZONE 'UTC' AS DATE) AS day,
         round(CASE WHEN s.currency = 'EUR' THEN s.amount ELSE s.amount / r.rate END, 2) AS eur
  FROM s ASOF LEFT JOIN r
    ON s.currency = r.target_currency AND CAST(s.booked_at AT TIME ZONE 'UTC' AS DATE) >= r.rate_date
),
k AS (SELECT debtor_iban, day, CAST(eur AS DECIMAL(20, 2)) AS eur FROM e WHERE day IS NOT NULL AND NOT isnan(eur) AND eur <= 100000)
SELECT d.debtor_iban, d.day AS booked_date, count(*) AS payments, CAST(sum(k.eur) AS DOUBLE) AS amount_eur
FROM (SELECT DISTINCT debtor_iban, day FROM k) d
JOIN k ON k.debtor_iban = d.debtor_iban AND k.day BETWEEN d.day - 6 AND d.day
GROUP BY d.debtor_iban, d.day HAVING sum(k.eur) > 100000
"""
