"""Counterparty master exports landed as CSV files.

Columns are taken by position with the fixed nine-column schema (header names
are ignored, nothing is inferred); exports carry only the first seven columns,
so the two load columns are filled by ``stamp_load``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.time import ts_lit
from ledgerwatch.schemas import COUNTERPARTIES, COUNTERPARTY_COLUMNS

#: Text layout of timestamps in the exports (ISO-8601, UTC).
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_exports(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV exports under ``path`` (a file, folder or glob) by column position."""
    return (
        spark.read.schema(COUNTERPARTIES)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("multiLine", multi_line)
        .csv(path)
    )


def stamp_load(df: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Set ``ingested_at`` to the load time and ``source_file`` to each row's file path."""
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    return df.withColumns({"ingested_at": ts_lit(as_of), "source_file": path}).select(*COUNTERPARTY_COLUMNS)


def load_exports(spark: SparkSession, path: str, as_of: datetime | str | None = None) -> DataFrame:
    """Exports read by position and stamped with load time and source file."""
    return stamp_load(read_exports(spark, path), as_of)
