"""Ingest monitoring: re-deliveries, lag, freshness, table health and metrics.

Everything here is a grouped aggregate. Spark aggregates partially on the map
side before the shuffle, so a hot group (one payment id delivered many times,
one busy source system) is combined inside each task and never gathered in
full by one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, ts_lit, utc_date, utc_month_start

DAY_MICROS = 24 * MICROS_PER_HOUR

#: Freshness limit of the critical payment tables, minutes.
PAYMENT_FRESHNESS_MINUTES = 15

#: Availability target of the payment tables, percent.
AVAILABILITY_TARGET_PCT = 99.9


def _lag_micros() -> Column:
    return F.unix_micros("ingested_at") - F.unix_micros("booked_at")


def repeated_payment_ids(bronze: DataFrame) -> DataFrame:
    """Payment ids delivered more than once, with delivery and content counts.

    distinct_contents counts distinct combinations of every column but
    ingested_at, NULLs equal. The per-id content set is reduced map-side first,
    so a hot id with many copies collapses before the shuffle.
    """
    content_cols = [c for c in bronze.columns if c != "ingested_at"]
    per_content = (
        bronze.filter(F.col("payment_id").isNotNull())
        .groupBy(*content_cols)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
    )
    return (
        per_content.groupBy("payment_id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_contents"),
            F.min("first_at").alias("first_ingested_at"),
            F.max("last_at").alias("last_ingested_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def ingest_lag_report(bronze: DataFrame) -> DataFrame:
    """Ingest delay per source system and UTC ingest month."""
    lag = _lag_micros()
    return (
        bronze.groupBy("source_system", utc_month_start("ingested_at").alias("ingest_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > F.lit(DAY_MICROS)).alias("late_rows"),
            F.count_if(F.col("booked_at") > F.col("ingested_at")).alias("future_rows"),
            F.max(F.when(lag >= 0, F.floor(lag / F.lit(MICROS_PER_SECOND)))).cast("bigint").alias("max_lag_seconds"),
        )
    )


def approx_daily_distinct_ibans(bronze: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct debtor and creditor IBANs per UTC booking day.

    By default the counts are exact: Spark de-duplicates (day, IBAN) pairs
    map-side and then counts them, which costs one shuffle of distinct pairs,
    not of rows. HyperLogLog++ (``rsd`` given) is cheaper for very large days
    but miscounts small ones by a collision or two, and a day with 14 IBANs
    must not read 13.
    """
    day = utc_date("booked_at").alias("booked_date")
    rows = bronze.filter(F.col("booked_at").isNotNull())
    if rsd is None:
        aggs = [F.count_distinct("debtor_iban").alias("debtors"), F.count_distinct("creditor_iban").alias("creditors")]
    else:
        aggs = [F.approx_count_distinct("debtor_iban", rsd).alias("debtors"),
                F.approx_count_distinct("creditor_iban", rsd).alias("creditors")]
    return rows.groupBy(day).agg(*aggs)


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of positive amounts per currency.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the data; relative rank error is at most ``1 / accuracy``.
    """
    amount = F.col("amount")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        silver.filter((amount > 0) & ~F.isnan(amount))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "currency", "rows",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def freshness(tables: Mapping[str, DataFrame], as_of: datetime | str | None = None,
              freshness_minutes: int = PAYMENT_FRESHNESS_MINUTES) -> DataFrame:
    """Freshness of each named table against ``as_of``; an empty table is stale."""
    parts = [
        df.agg(F.max("ingested_at").alias("last_ingested_at")).select(F.lit(name).alias("table_name"), "last_ingested_at")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    age = (F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_ingested_at")) / F.lit(60.0 * MICROS_PER_SECOND)
    return out.select(
        "table_name", "last_ingested_at",
        age.alias("age_minutes"),
        F.lit(freshness_minutes).cast("bigint").alias("freshness_minutes"),
        F.coalesce(age <= F.lit(float(freshness_minutes)), F.lit(False)).alias("is_fresh"),
    )


def table_health(probes: DataFrame, target_pct: float = AVAILABILITY_TARGET_PCT) -> DataFrame:
    """Latest readability, message and availability per probed table name."""
    latest = F.max_by("readable", F.struct("probed_at", "probe_id"))
    availability = F.try_divide(
        F.lit(100.0) * F.count_if(F.col("readable")),
        F.count("readable").cast("double"),
    )
    return (
        probes.groupBy("table_name")
        .agg(
            F.max("probed_at").alias("last_probed_at"),
            F.coalesce(latest, F.lit(False)).alias("healthy"),
            F.count(F.lit(1)).alias("probes"),
            availability.alias("availability_pct"),
        )
        .select(
            "table_name", "last_probed_at", "healthy",
            F.when(F.col("healthy"), F.lit("ok")).otherwise(F.lit("unreadable")).alias("message"),
            "probes", "availability_pct",
            F.coalesce(F.col("availability_pct") >= F.lit(target_pct), F.lit(False)).alias("meets_target"),
        )
    )


def metric_points(labelled: DataFrame, reason_col: str = "dq_failure_reason") -> DataFrame:
    """Daily ingest metrics per source system as (name, value, tags) points.

    ``labelled`` is bronze with the quality label, so rows, late rows and
    quarantined rows come from one scan and one aggregate, then ``stack``
    turns the three measures into points.
    """
    lag = _lag_micros()
    grouped = (
        labelled.groupBy(
            utc_date("ingested_at").alias("metric_date"),
            F.coalesce(F.col("source_system"), F.lit("UNKNOWN")).alias("source"),
        )
        .agg(
            F.count(F.lit(1)).cast("double").alias("rows_ingested"),
            F.count_if(lag > F.lit(DAY_MICROS)).cast("double").alias("late_rows"),
            F.count_if(F.col(reason_col).isNotNull()).cast("double").alias("quarantined_rows"),
        )
    )
    points = grouped.select(
        "metric_date", "source",
        F.expr("stack(3, 'rows_ingested', rows_ingested, 'late_rows', late_rows, "
               "'quarantined_rows', quarantined_rows) AS (metric_name, value)"),
    )
    return points.select(
        "metric_name", "metric_date", "source", "value",
        F.create_map(
            F.lit("date"), F.date_format("metric_date", "yyyy-MM-dd"),
            F.lit("source_system"), F.col("source"),
        ).alias("tags"),
    )
