"""Declared schemas of the workload's tables.

Every input schema is fixed and all-nullable: readers never infer or merge
schemas, so a drifting source cannot silently change a table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, B, L, I = StringType(), DoubleType(), TimestampType(), BooleanType(), LongType(), IntegerType()

#: The 13 payment fields a producer sends (everything but ingested_at).
PAYLOAD_FIELDS = [
    "payment_id", "transaction_reference", "debtor_iban", "creditor_iban",
    "debtor_name", "creditor_name", "debtor_email", "creditor_email",
    "amount", "currency", "country_code", "booked_at", "source_system",
]

RAW_PAYMENTS = _schema(
    ("payment_id", S), ("transaction_reference", S), ("debtor_iban", S), ("creditor_iban", S),
    ("debtor_name", S), ("creditor_name", S), ("debtor_email", S), ("creditor_email", S),
    ("amount", D), ("currency", S), ("country_code", S), ("booked_at", TS),
    ("ingested_at", TS), ("source_system", S),
)
PAYMENT_COLUMNS = RAW_PAYMENTS.fieldNames()

PAYMENT_PAYLOAD = StructType([f for f in RAW_PAYMENTS.fields if f.name != "ingested_at"])

COUNTERPARTIES = _schema(
    ("counterparty_id", S), ("legal_name", S), ("country_code", S), ("iban", S), ("email", S),
    ("risk_tier", S), ("onboarded_at", TS), ("ingested_at", TS), ("source_file", S),
)
COUNTERPARTY_COLUMNS = COUNTERPARTIES.fieldNames()

COUNTERPARTY_HISTORY = StructType(
    COUNTERPARTIES.fields
    + [StructField("effective_from", TS, True), StructField("effective_to", TS, True),
       StructField("is_current", B, True)]
)
HISTORY_COLUMNS = COUNTERPARTY_HISTORY.fieldNames()

FX_RATES = _schema(
    ("rate_id", S), ("base_currency", S), ("target_currency", S), ("rate", D),
    ("rate_date", DateType()), ("ingested_at", TS), ("source", S),
)
FX_COLUMNS = FX_RATES.fieldNames()

MESSAGE_ENVELOPE = _schema(
    ("msg_key", BinaryType()), ("msg_value", BinaryType()), ("topic", S),
    ("kafka_partition", I), ("kafka_offset", L), ("kafka_timestamp", TS), ("timestamp_type", I),
)

RUN_EVENTS = _schema(
    ("run_id", S), ("batch_id", L), ("task_name", S), ("status", S), ("started_at", TS),
    ("completed_at", TS), ("error_message", S), ("metadata", S),
)
RUN_EVENT_COLUMNS = RUN_EVENTS.fieldNames()

ERASURE_REQUESTS = _schema(
    ("request_id", S), ("entity_type", S), ("entity_id", S), ("requested_at", TS), ("status", S),
)

ERASURE_AUDIT = _schema(
    ("audit_id", S), ("request_id", S), ("completed_at", TS), ("bronze_rows_deleted", L),
    ("silver_rows_deleted", L), ("gold_rows_deleted", L), ("operator", S),
)

AML_ALERTS = _schema(
    ("payment_id", S), ("transaction_reference", S), ("amount", D), ("currency", S),
    ("country_code", S), ("booked_at", TS), ("aml_flags", ArrayType(S)),
    ("max_risk_score", D), ("is_flagged", B), ("alert_created_at", TS),
)

DORA_INCIDENTS = _schema(
    ("run_id", S), ("task_name", S), ("severity", S), ("affected_clients_estimate", L),
    ("transaction_value_eur", D), ("duration_minutes", L), ("is_cross_border", B),
    ("classification_rationale", S), ("eba_report_required", B), ("classified_at", TS),
)

MODEL_REGISTRY = _schema(
    ("inference_id", S), ("model_name", S), ("model_version", S), ("mlflow_run_id", S),
    ("training_data_version", L), ("input_data_version", L), ("scored_at", TS),
    ("input_row_count", L), ("output_schema_hash", S), ("explainability_sample", S),
)
MODEL_REGISTRY_COLUMNS = MODEL_REGISTRY.fieldNames()

LINEAGE_EDGES = _schema(
    ("run_id", S), ("task_name", S), ("input_table", S), ("output_table", S), ("event_time", TS),
)
