"""Catalog governance: PII column tags, policy checks and column contracts.

All checks run over a column inventory table (catalog, layer, table, column),
so one job covers every table of every catalog. The fixed lists (tags,
contracts, required tables) are a few dozen literals; they are turned into
small DataFrames and joined, and Spark broadcasts them because their size is
bounded by the code, not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerwatch.operators.privacy import COLUMN_TAGS, PII_COLUMNS, RESTRICTED_COLUMNS
from ledgerwatch.schemas import MODEL_REGISTRY_COLUMNS

#: Column contracts: name, tables it covers, required columns.
CONTRACTS = {
    "payments": (
        ["bronze.raw_payments", "silver.payments_clean"],
        ["payment_id", "transaction_reference", "debtor_iban", "creditor_iban", "amount",
         "currency", "country_code", "booked_at"],
    ),
    "counterparty": (
        ["bronze.counterparties", "silver.counterparties"],
        ["counterparty_id", "legal_name", "country_code", "iban", "email", "risk_tier"],
    ),
    "fx_rates": (
        ["bronze.fx_rates", "silver.fx_rates"],
        ["rate_id", "base_currency", "target_currency", "rate", "rate_date"],
    ),
    "model_evidence": (
        ["gold.mart_model_registry"],
        list(MODEL_REGISTRY_COLUMNS),
    ),
}

#: Evidence tables every catalog must hold.
REQUIRED_EVIDENCE_TABLES = [
    "gold.mart_aml_alerts", "gold.mart_dora_incidents", "gold.mart_gdpr_requests",
    "gold.mart_model_registry",
]

INVENTORY_KEY = ["catalog_name", "layer", "table_name", "column_name"]


def _tag_table(spark: SparkSession, tags: Mapping[str, str], pii: Sequence[str],
               restricted: Sequence[str]) -> DataFrame:
    names = sorted(set(tags) | set(pii) | set(restricted))
    schema = "column_name string, tag string, is_pii boolean, is_restricted boolean"
    return spark.createDataFrame(
        [(n, tags.get(n), n in pii, n in restricted) for n in names], schema
    )


def pii_column_tags(
    inventory: DataFrame,
    tags: Mapping[str, str] = COLUMN_TAGS,
    pii: Sequence[str] = PII_COLUMNS,
    restricted: Sequence[str] = RESTRICTED_COLUMNS,
) -> DataFrame:
    """Every distinct catalog column with its tag, PII flag and restricted flag."""
    lookup = F.broadcast(_tag_table(inventory.sparkSession, tags, pii, restricted))
    return (
        inventory.select(*INVENTORY_KEY).distinct()
        .join(lookup, "column_name", "left")
        .select(
            *INVENTORY_KEY, "tag",
            F.coalesce("is_pii", F.lit(False)).alias("is_pii"),
            F.coalesce("is_restricted", F.lit(False)).alias("is_restricted"),
        )
    )


def policy_plaintext_pii(inventory: DataFrame, restricted: Sequence[str] = RESTRICTED_COLUMNS,
                         layer: str = "gold") -> DataFrame:
    """One violation per restricted plaintext column found in a table of ``layer``."""
    return (
        inventory.filter((F.col("layer") == F.lit(layer)) & F.col("column_name").isin(list(restricted)))
        .select("catalog_name", "table_name", "column_name")
        .distinct()
        .withColumn(
            "message",
            F.format_string(f"plaintext PII column %s is not allowed in {layer}", F.col("column_name")),
        )
    )


def policy_evidence_tables(inventory: DataFrame,
                           required: Sequence[str] = REQUIRED_EVIDENCE_TABLES) -> DataFrame:
    """One row per catalog and required evidence table it lacks."""
    present = inventory.select(
        "catalog_name", F.concat_ws(".", "layer", "table_name").alias("missing_table")
    ).distinct()
    expected = inventory.select("catalog_name").distinct().select(
        "catalog_name", F.explode(F.array(*[F.lit(t) for t in required])).alias("missing_table")
    )
    return (
        expected.join(present, ["catalog_name", "missing_table"], "left_anti")
        .withColumn("message", F.format_string("missing evidence table %s", F.col("missing_table")))
    )


def _contracts_frame(spark: SparkSession, contracts: Mapping[str, tuple[list[str], list[str]]]) -> DataFrame:
    schema = StructType([
        StructField("layer", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("contract_name", StringType(), False),
        StructField("required", ArrayType(StringType()), False),
    ])
    rows = []
    for name, (tables, required) in contracts.items():
        for full in tables:
            layer, table = full.split(".", 1)
            rows.append((layer, table, name, list(required)))
    return spark.createDataFrame(rows, schema)


def contract_check(inventory: DataFrame,
                   contracts: Mapping[str, tuple[list[str], list[str]]] = CONTRACTS) -> DataFrame:
    """Required-minus-present columns for every catalog table a contract covers."""
    spark = inventory.sparkSession
    wanted = F.broadcast(_contracts_frame(spark, contracts))
    per_table = (
        inventory.groupBy("catalog_name", "layer", "table_name")
        .agg(
            F.array_sort(F.collect_set(F.struct("ordinal", "column_name"))).alias("cols"),
        )
    )
    checked = per_table.join(wanted, ["layer", "table_name"], "inner")
    present = F.array_distinct(F.transform("cols", lambda s: s["column_name"]))
    missing = F.array_sort(F.array_except("required", present))
    out = checked.select(
        "catalog_name", "layer", "table_name", "contract_name",
        missing.alias("missing_columns"),
        present.alias("present_columns"),
    )
    listed = F.concat(
        F.lit("["),
        F.array_join(F.transform("missing_columns", lambda c: F.concat(F.lit("'"), c, F.lit("'"))), ", "),
        F.lit("]"),
    )
    return out.select(
        "catalog_name", "layer", "table_name", "contract_name",
        (F.size("missing_columns") == 0).alias("passed"),
        "missing_columns", "present_columns",
        F.when(F.size("missing_columns") == 0, F.lit("OK")).otherwise(F.concat(F.lit("Missing: "), listed)).alias("message"),
    )
