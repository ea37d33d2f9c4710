import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.operators import evidence, isolation_forest
from ledgerwatch.plans import operations, payments
from ledgerwatch.schemas import RUN_EVENTS


def test_audit_events_law(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/run_events.parquet")
    out = operations.run_audit_events(spark, sf_small)
    started_runs = events.filter("status = 'STARTED'").select("run_id").distinct()
    want = events.distinct().join(started_runs, "run_id", "left_semi").select(*RUN_EVENTS.fieldNames())
    want = want.withColumn("error_message", F.substring("error_message", 1, 2000))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_lineage_edges(spark, sf_small):
    edges = operations.lineage_edges(spark, sf_small)
    assert edges.groupBy("run_id", "input_table", "output_table").count().filter("count > 1").count() == 0


def test_each_row_joins_each_tree_with_the_same_chance(spark):
    rows = spark.range(40_000).select(F.col("id").cast("double").alias("a"))
    sampled = isolation_forest.sample_trees(rows, ["a"], trees=20, share=0.05, seed=1).toPandas()
    sizes = sampled.groupby("tree_id").size()
    assert len(sizes) == 20 and sizes.between(1780, 2220).all() and not sampled.duplicated(["a", "tree_id"]).any()
    # Rows in exactly one, two and three trees, as a binomial distribution has them.
    joined = sampled.groupby("a").size().value_counts()
    for k, want in ((1, 15_094), (2, 7_547), (3, 2_383)):
        assert abs(joined[k] - want) < 5 * want**0.5
    assert abs(sampled.groupby("tree_id")["_u"].mean() - 0.5).max() < 0.04
    assert isolation_forest.sample_trees(rows.limit(50), ["a"], trees=3, share=1.0, seed=1).count() == 150


def test_positions_match_sorted_order(spark, sf_small):
    alerts = payments.aml_alerts_job(spark, sf_small).repartition(5)
    ranked = evidence.with_positions(alerts, [F.col("amount").desc(), F.col("payment_id"), F.col("transaction_reference")])
    got = [r.position for r in ranked.orderBy("position").collect()]
    assert got == list(range(1, alerts.count() + 1))
    by_pos = [(r.amount, r.payment_id) for r in ranked.orderBy("position").collect()]
    want = sorted(by_pos, key=lambda t: (-t[0], t[1]))
    assert by_pos == want


def test_markdown_document(spark, sf_small):
    lines = operations.incident_evidence_markdown(spark, sf_small).orderBy("line_no").collect()
    assert lines[0].line == "# DORA Incident Evidence" and lines[1].line == ""
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert all(r.line.startswith("- `") for r in lines[2:])
