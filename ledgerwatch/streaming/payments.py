"""Structured Streaming ingest and per-row quality and AML checks.

Every stream here is stateless: each row is decoded, labelled or scored on
its own, so micro-batch boundaries cannot change a result and no watermark or
state store is needed. Sinks use ``foreachBatch`` and give each batch of each
stream a folder of its own: a batch replayed after a failure rewrites its folder
instead of appending twice, and several streams can feed one table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.time import ts_lit
from ledgerwatch.operators import aml, erasure, payloads, quality
from ledgerwatch.schemas import PAYMENT_COLUMNS, RAW_PAYMENTS
from ledgerwatch.sources.sinks import LOAD_COLUMN

BATCH_COLUMN = LOAD_COLUMN


def read_landing_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """New JSON-lines files of a landing folder, one row per line (no schema inference)."""
    return spark.readStream.format("text").load(landing_dir)


def decode_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Payment payload fields decoded from JSON text; a line that is not an object gives NULLs."""
    doc = payloads.payload_document(F.col(value_col))
    return lines.select(*payloads.decode_fields(doc))


def stamp(df: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Set ``ingested_at`` to the load time and default a missing source system to UNKNOWN."""
    return df.withColumns({
        "ingested_at": ts_lit(as_of),
        "source_system": F.coalesce(F.col("source_system"), F.lit("UNKNOWN")),
    }).select(*PAYMENT_COLUMNS)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint: the same after a restart, another for each checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def load_folder_writer(checkpoint: str, *outputs: tuple[str, Callable[[DataFrame], DataFrame]]):
    """A ``foreachBatch`` function that writes each batch to a load folder of its own in every output table.

    An output is a path and a function that prepares its rows. The folder is
    named for the stream and the batch, so a replay replaces that batch only and
    other streams into the same table keep their rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        load = f"{BATCH_COLUMN}={stream_name(batch.sparkSession, checkpoint)}-{batch_id}"
        if len(outputs) > 1:
            batch.persist()
        for path, prepare in outputs:
            prepare(batch).write.mode("overwrite").parquet(f"{path}/{load}")
        batch.unpersist()

    return write


def start_sink(df: DataFrame, writer, checkpoint: str, available_now: bool = False,
               processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` stream and return its handle."""
    w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def ingest_landing_to_bronze(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str,
                             as_of: datetime | str | None = None, available_now: bool = False) -> StreamingQuery:
    """Stream payment JSON lines from a landing folder into bronze; returns the running query."""
    decoded = stamp(decode_lines(read_landing_json(spark, landing_dir)), as_of)
    return start_sink(decoded, load_folder_writer(checkpoint, (bronze_path, lambda rows: rows)), checkpoint, available_now)


def ingest_topic_to_bronze(records: DataFrame, bronze_path: str, checkpoint: str, as_of: datetime | str | None = None,
                           available_now: bool = False, requests_path: str | None = None) -> StreamingQuery:
    """Stream topic records (envelope columns) into bronze; NULL values are dropped.

    With ``requests_path``, payments of IBANs that an erasure request there names
    are left out. The requests are read for each batch, so that a running stream
    respects new ones.
    """
    def allowed(rows: DataFrame) -> DataFrame:
        if requests_path is None:
            return rows
        return erasure.without_requested(rows, rows.sparkSession.read.parquet(requests_path))

    decoded = stamp(payloads.decode_payloads(records, keep=()), as_of)
    return start_sink(decoded, load_folder_writer(checkpoint, (bronze_path, allowed)), checkpoint, available_now)


def silver_split_stream(bronze: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str,
                        as_of: datetime | str | None = None, available_now: bool = False) -> StreamingQuery:
    """Label each streamed bronze row; good rows go to silver, failing rows to quarantine."""
    labelled = quality.label_payments(bronze.select(*PAYMENT_COLUMNS), as_of)

    writer = load_folder_writer(
        checkpoint, (silver_path, quality.good_rows), (quarantine_path, lambda rows: quality.quarantine_rows(rows, as_of))
    )
    return start_sink(labelled, writer, checkpoint, available_now)


def alert_stream(bronze: DataFrame, alerts_path: str, checkpoint: str, as_of: datetime | str | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Emit AML alerts for streamed bronze rows that pass the quality rules."""
    alerts = aml.build_alerts(quality.good_rows(quality.label_payments(bronze.select(*PAYMENT_COLUMNS), as_of)), as_of)
    return start_sink(alerts, load_folder_writer(checkpoint, (alerts_path, lambda rows: rows)), checkpoint, available_now)


def bronze_stream(spark: SparkSession, path: str) -> DataFrame:
    """A bronze payment table read as a stream with the fixed payment schema."""
    return spark.readStream.schema(RAW_PAYMENTS).parquet(path)
