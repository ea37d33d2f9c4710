"""Jobs that delete from, replay into or report on whole warehouses."""

import glob
import json
import math
import os
import re
from datetime import datetime, timezone

import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from ledgerwatch.plans import regulatory, retention
from ledgerwatch.sources import sinks
from ledgerwatch.sources.sinks import Warehouse


def test_tables_store_hashes_in_little_more_than_their_bits(spark, tmp_path):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("debtor_iban_hash"))
    sinks.overwrite(rows, f"{tmp_path}/replaced")
    sinks.append(rows, f"{tmp_path}/appended")
    for table in ("replaced", "appended"):
        assert sum(map(os.path.getsize, glob.glob(f"{tmp_path}/{table}/*.parquet"))) < 45 * 20_000
        assert spark.read.parquet(f"{tmp_path}/{table}").exceptAll(rows).isEmpty()


def test_an_interrupted_replacement_leaves_the_old_or_the_new_table(spark, tmp_path):
    table = f"{tmp_path}/layer/table"
    sinks.overwrite(spark.range(3), table)

    @F.udf("long")
    def fails(value):
        raise OSError("lost")

    with pytest.raises(Exception, match="lost"):
        sinks.overwrite(spark.read.parquet(table).select(fails("id").alias("id")), table)
    assert sinks.table_exists(spark, table) and spark.read.parquet(table).count() == 3
    sinks.overwrite(spark.read.parquet(table).where("id > 0"), table)
    assert spark.read.parquet(table).count() == 2 and os.listdir(f"{tmp_path}/layer") == ["table"]
    # As it is between the two renames: the old table has moved away, the new one is complete.
    spark.range(5).write.parquet(f"{table}.new")
    os.rename(table, f"{table}.old")
    assert sinks.table_exists(spark, table) and spark.read.parquet(table).count() == 5
    assert os.listdir(f"{tmp_path}/layer") == ["table"]


def test_deleting_rows_touches_only_their_periods(spark, tmp_path):
    table = f"{tmp_path}/table"
    rows = [(i, datetime(2024, 1, 1 + i // 4, 12, tzinfo=timezone.utc)) for i in range(16)] + [(16, None), (17, None)]
    sinks.write_by_period(spark.createDataFrame(rows, "id int, at timestamp"), table, "at", "day")
    files = lambda: {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith(sinks.PERIOD_COLUMN)}
    before = files()
    gone = [0, 1, 2, 3, 5, 16]
    assert sinks.delete_rows(spark, table, lambda r: r.withColumn("doomed", F.col("id").isin(gone))) == 6
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [i for i in range(18) if i not in gone]
    same = {d for d, held in files().items() if held == before[d]}
    assert same == {f"{sinks.PERIOD_COLUMN}=2024-01-03", f"{sinks.PERIOD_COLUMN}=2024-01-04"}


def test_retention_expires_rows_once(spark, sf_tiny, tmp_path):
    run = lambda: {r.table_name: r for r in retention.retention_policy_job(spark, sf_tiny, warehouse_root=str(tmp_path)).collect()}
    first, second = run(), run()
    assert len(first) == 8 and first["bronze.raw_payments"].rows_expired > 0
    kept = {
        "bronze.raw_payments": retention.retention_bronze_payments, "bronze.counterparties": retention.retention_bronze_counterparties,
        "silver.payments_clean": retention.retention_silver_payments, "silver.counterparties": retention.retention_counterparty_history,
        "audit.pipeline_runs": retention.retention_run_events,
    }
    for name, job in kept.items():
        want = job(spark, sf_tiny)
        held = Warehouse(str(tmp_path)).read(spark, *name.split("."))
        assert first[name].rows_kept == want.count() == held.count()
        assert rows_of(held.select(want.columns)) == rows_of(want)
    for name, r in first.items():
        assert r.rows_before == r.rows_expired + r.rows_kept
        assert (second[name].rows_before, second[name].rows_expired) == (r.rows_kept, 0)


def test_evidence_files_hold_what_the_manifest_says(spark, sf_tiny, tmp_path):
    manifest = regulatory.regulatory_evidence_pack(spark, sf_tiny, folder=str(tmp_path)).collect()
    assert [(r["product"], r.table_name) for r in manifest] == [(p, t) for p, t, *_ in regulatory.PACK]
    ibans = {i for r in spark.read.parquet(f"{sf_tiny}/payment_events.parquet").select("debtor_iban", "creditor_iban").collect() for i in r if i}
    for r, (product, table, column, _) in zip(manifest, regulatory.PACK):
        parts = sorted(glob.glob(f"{tmp_path}/{product}/{table}.jsonl/part-*"))
        lines = [line for part in parts for line in open(part, encoding="utf-8")]
        times = [json.loads(line).get(column) for line in lines]
        assert len(lines) == r.rows > 0
        known = [t for t in times if t is not None]
        assert known == sorted(known, reverse=True) and times[: len(known)] == known and (r.newest_at is None) == (not known)
        assert not ibans & {word for line in lines for word in re.findall("[A-Z0-9]{12,}", line)}
    assert len(open(glob.glob(f"{tmp_path}/manifest.jsonl/part-*")[0]).readlines()) == 5
