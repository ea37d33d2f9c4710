"""Catalog governance reports over the column inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import governance
from ledgerwatch.sources import tables


def pii_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog column with its PII tag and personal-data and restricted flags."""
    return governance.pii_column_tags(tables.catalog_columns(spark, data_dir))


def policy_plaintext_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restricted plaintext PII columns found in gold tables."""
    return governance.policy_plaintext_pii(tables.catalog_columns(spark, data_dir))


def policy_evidence_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required gold evidence tables missing from each catalog."""
    return governance.policy_evidence_tables(tables.catalog_columns(spark, data_dir))


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables checked against their column contracts."""
    return governance.contract_check(tables.catalog_columns(spark, data_dir))


# DuckDB statements stating the tag list and the two policy checks.
PII_TAGS_SQL = """
SELECT DISTINCT catalog_name, layer, table_name, column_name,
  CASE WHEN column_name IN ('debtor_iban', 'creditor_iban', 'iban') THEN 'class.iban'
       WHEN column_name IN ('debtor_name', 'creditor_name', 'legal_name') THEN 'class.name'
       WHEN column_name IN ('debtor_email', 'creditor_email', 'email') THEN 'class.email_address' END AS tag,
  column_name IN ('debtor_iban', 'creditor_iban', 'iban', 'debtor_name', 'creditor_name', 'legal_name',
                  'debtor_email', 'creditor_email', 'email', 'entity_id') AS is_pii,
  column_name IN ('debtor_iban', 'creditor_iban', 'debtor_email', 'creditor_email') AS is_restricted
FROM catalog_columns
"""

PLAINTEXT_PII_SQL = """
SELECT DISTINCT catalog_name, table_name, column_name,
       'plaintext PII column ' || column_name || ' is not allowed in gold' AS message
FROM catalog_columns
WHERE layer = 'gold' AND column_name IN ('debtor_iban', 'creditor_iban', 'debtor_email', 'creditor_email')
"""

MISSING_EVIDENCE_TABLES_SQL = """
WITH req(missing_table) AS (VALUES ('gold.mart_aml_alerts'), ('gold.mart_dora_incidents'),
                                   ('gold.mart_gdpr_requests'), ('gold.mart_model_registry')),
cat AS (SELECT DISTINCT catalog_name FROM catalog_columns)
SELECT cat.catalog_name, req.missing_table, 'missing evidence table ' || req.missing_table AS message
FROM cat, req
WHERE NOT EXISTS (SELECT 1 FROM catalog_columns c
                  WHERE c.catalog_name = cat.catalog_name AND c.layer || '.' || c.table_name = req.missing_table)
"""
