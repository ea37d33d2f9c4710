from datetime import date, datetime, timezone

from ledgerwatch.operators import monitoring


def at(day, hour=0, minute=0):
    return datetime(2024, 12, day, hour, minute, tzinfo=timezone.utc)


def test_freshness_at_and_after_the_limit(spark):
    table = lambda *times: spark.createDataFrame([(t,) for t in times], "ingested_at timestamp")
    tables = {"new": table(at(30), at(31, 23, 45)), "old": table(at(31, 23, 44)), "empty": table()}
    got = {r.table_name: (r.age_minutes, r.freshness_minutes, r.is_fresh) for r in monitoring.freshness(tables).collect()}
    assert got == {"new": (15.0, 15, True), "old": (16.0, 15, False), "empty": (None, 15, False)}


def test_metric_points_of_a_day(spark):
    rows = [("A", at(3), at(3, 1), None), ("A", at(1), at(3, 1), None), ("A", None, at(3, 2), "bad"), (None, at(4), at(4), None)]
    labelled = spark.createDataFrame(rows, "source_system string, booked_at timestamp, ingested_at timestamp, dq_failure_reason string")
    points = monitoring.metric_points(labelled).collect()
    got = {(r.metric_date, r.source, r.metric_name): r.value for r in points}
    third, fourth = date(2024, 12, 3), date(2024, 12, 4)
    assert got == {
        (third, "A", "rows_ingested"): 3, (third, "A", "late_rows"): 1, (third, "A", "quarantined_rows"): 1,
        (fourth, "UNKNOWN", "rows_ingested"): 1, (fourth, "UNKNOWN", "late_rows"): 0, (fourth, "UNKNOWN", "quarantined_rows"): 0,
    }
    assert all(r.tags == {"date": str(r.metric_date), "source_system": r.source} for r in points)
