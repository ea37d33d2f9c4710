from pyspark.sql import functions as F
from ledgerwatch.plans import payments


def brute_force_counts(requests, bronze_rows):
    """Apply pending requests one at a time in (requested_at, request_id) order, deleting as they go."""
    pending = sorted([r for r in requests if r["status"] == "PENDING"], key=lambda r: (r["requested_at"], r["request_id"]))
    remaining = list(bronze_rows)
    counts = {}
    for r in pending:
        col = "debtor_iban" if r["entity_type"] == "DEBTOR_IBAN" else "creditor_iban"
        hit = [p for p in remaining if r["entity_id"] is not None and p[col] == r["entity_id"]]
        counts[r["request_id"]] = len(hit)
        remaining = [p for p in remaining if not (r["entity_id"] is not None and p[col] == r["entity_id"])]
    return counts


def frozen(rows):
    return [dict(r.asDict()) for r in rows]


def test_silver_and_bronze_share_rules(spark, sf_tiny):
    labelled = payments.payments_silver_job(spark, sf_tiny)
    assert labelled.filter(F.col("dq_failure_reason").isNull()).count() == payments.silver_rows(spark, sf_tiny).count()
