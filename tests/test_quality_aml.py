import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ledgerwatch.plans import payments

SCHEMA = "payment_id string, amount double, currency string, country_code string, debtor_iban string, booked_at timestamp"
T = datetime(2024, 1, 15, 14, 30)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_alert_reasons_follow_flags(spark, sf_tiny):
    alerts = payments.aml_alerts_job(spark, sf_tiny)
    reasons = payments.aml_alert_reasons(spark, sf_tiny)
    assert reasons.count() == alerts.select(F.explode("aml_flags")).count()
    high = payments.aml_alert_reasons(spark, sf_tiny, min_score=0.6)
    assert high.filter(F.col("risk_score") < 0.6).count() == 0
    assert high.filter(F.col("flag") == "ROUND_AMOUNT").count() == 0


def test_alert_plan_reads_no_names(spark, sf_small):
    plan = payments.aml_alerts_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "debtor_name" not in plan and "creditor_email" not in plan
