import json
import os

from pyspark.sql import functions as F
from ledgerwatch.plans import payments


def _payload(**fields):
    return json.dumps(fields)


def test_approximate_counts_within_bounds(spark, sf_small):
    approx = {r.booked_date: r for r in payments.approx_daily_distinct_ibans(spark, sf_small).collect()}
    raw = spark.read.parquet(f"{sf_small}/payment_events.parquet").filter("booked_at IS NOT NULL")
    from ledgerwatch.functions.time import utc_date

    exact = raw.groupBy(utc_date("booked_at").alias("d")).agg(
        F.count_distinct("debtor_iban").alias("dx"), F.count_distinct("creditor_iban").alias("cx")).collect()
    for e in exact:
        a = approx[e.d]
        for got, want in ((a.debtors, e.dx), (a.creditors, e.cx)):
            assert abs(got - want) <= max(0.05 * want, 0) if want > 1 else got == want


def test_quantiles_hold_ranks(spark, sf_small):
    q = payments.approx_amount_quantiles(spark, sf_small).collect()
    silver = payments.silver_rows(spark, sf_small).filter("amount > 0 AND NOT isnan(amount)")
    for r in q:
        amounts = sorted(x.amount for x in silver.filter(F.col("currency").eqNullSafe(F.lit(r.currency))).collect())
        assert len(amounts) == r.rows
        for target, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and any(abs(k / r.rows - target) <= 0.01 for k in ranks) or r.rows < 100
