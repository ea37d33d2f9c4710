"""Jobs that write: streams into one table, erasure that lasts, retries and failures."""

import json
import os

import pytest
from ledgerwatch.sources import sinks
from ledgerwatch.streaming import payments as stream


def land(folder, *ids):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{ids[0]}.json", "w") as f:
        f.writelines(json.dumps({"payment_id": i}) + "\n" for i in ids)


def test_streams_share_a_table_with_rewrites(spark, tmp_path):
    bronze = f"{tmp_path}/bronze"
    run = lambda source, checkpoint: stream.ingest_landing_to_bronze(
        spark, f"{tmp_path}/{source}", bronze, f"{tmp_path}/{checkpoint}", available_now=True
    ).awaitTermination()
    held = lambda: sorted(r.payment_id for r in spark.read.parquet(bronze).collect())
    land(f"{tmp_path}/a", "a1", "a2", "a3")
    land(f"{tmp_path}/b", "b1")
    run("a", "check-a")
    run("b", "check-b")
    assert held() == ["a1", "a2", "a3", "b1"]
    sinks.overwrite(spark.read.parquet(bronze).where("payment_id != 'a2'"), bronze)
    land(f"{tmp_path}/a", "a4")
    run("a", "check-a")
    run("a", "check-a")
    assert held() == ["a1", "a3", "a4", "b1"]
    sinks.append(spark.read.parquet(bronze).drop(sinks.LOAD_COLUMN).where("payment_id = 'a4'"), bronze)
    assert held() == ["a1", "a3", "a4", "a4", "b1"]


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    os.makedirs(f"{tmp_path}/check")
    with open(f"{tmp_path}/check/metadata", "w") as f:
        f.write('{"id":"one"}')
    write = stream.load_folder_writer(f"{tmp_path}/check", (f"{tmp_path}/out", lambda rows: rows))
    for batch_id in (0, 1, 1):
        write(spark.range(3), batch_id)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6
