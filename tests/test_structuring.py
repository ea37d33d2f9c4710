from datetime import datetime, timezone

from conftest import assert_same, duck_connection
from ledgerwatch.plans import fx

SCHEMA = "debtor_iban string, booked_at timestamp, amount_eur double"


def at(day):
    return datetime(2024, 3, day, 12, tzinfo=timezone.utc)


def test_equals_the_statement_over_whole_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        con = duck_connection(folder, ["payment_events", "fx_rate_feed"])
        found = fx.aml_structuring_alerts(spark, folder)
        assert found.count() > 0
        assert_same(found, con, fx.STRUCTURING_SQL)


def test_delivering_payments_again_changes_nothing(spark, sf_tiny, tmp_path):
    from pyspark.sql import functions as F

    payments = spark.read.parquet(f"{sf_tiny}/payment_events.parquet")
    later = payments.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 HOUR"))
    payments.union(later).write.parquet(f"{tmp_path}/payment_events.parquet")
    spark.read.parquet(f"{sf_tiny}/fx_rate_feed.parquet").write.parquet(f"{tmp_path}/fx_rate_feed.parquet")
    rows = lambda folder: sorted(map(tuple, fx.aml_structuring_alerts(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(sf_tiny)
