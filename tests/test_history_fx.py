import json
from datetime import date, datetime

from pyspark.sql import functions as F
from ledgerwatch.plans import counterparties
from ledgerwatch.schemas import COUNTERPARTIES, HISTORY_COLUMNS

D1, D2, D3 = datetime(2024, 1, 1), datetime(2024, 1, 15), datetime(2024, 2, 1)


def loads(spark, rows):
    return spark.createDataFrame(rows, COUNTERPARTIES)


def row(cid, name, tier, iban, email, at, f="f1", country="NL"):
    return (cid, name, country, iban, email, tier, None, at, f)


def test_history_invariants(spark, sf_small):
    h = counterparties.counterparty_history_job(spark, sf_small)
    assert h.groupBy("counterparty_id").agg(F.count_if("is_current").alias("c")).filter("c != 1").count() == 0
    from pyspark.sql.window import Window

    w = Window.partitionBy("counterparty_id").orderBy("effective_from")
    gaps = h.withColumn("nxt", F.lead("effective_from").over(w)).filter(
        F.col("nxt").isNotNull() & (F.col("effective_to") != F.col("nxt"))
    )
    assert gaps.count() == 0


def test_merge_equals_full_rebuild(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        merged = counterparties.counterparty_history_merge(spark, data_dir).select(*HISTORY_COLUMNS)
        full = counterparties.counterparty_history_job(spark, data_dir).select(*HISTORY_COLUMNS)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_batch_changes_add_up(spark, sf_small):
    out = counterparties.counterparty_batch_changes(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/counterparty_batches.parquet")
    keys = raw.groupBy("source_file", "ingested_at").agg(F.count_distinct("counterparty_id").alias("k"))
    bad = out.join(keys, ["source_file", "ingested_at"]).filter(
        F.col("new_keys") + F.col("changed_keys") + F.col("unchanged_keys") != F.col("k")
    )
    assert bad.count() == 0
    assert out.agg(F.sum("rows")).collect()[0][0] == raw.count()


FX = "rate_id string, base_currency string, target_currency string, rate double, rate_date date, ingested_at timestamp, source string"
