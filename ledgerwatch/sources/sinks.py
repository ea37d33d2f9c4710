"""Table writers for a layered Parquet warehouse.

Tables live at ``<root>/<layer>/<table>``. Appends check the target schema
first (an extra or missing column is rejected instead of silently evolving
the table). A replaced table is written beside the old one and then takes its
place by a rename, so that an interrupted job leaves the old table or the new
one. Tables partitioned by period can lose rows without being replaced: only
periods that hold such rows are written again. Both need a file system whose folder
renames are atomic.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.functions.time import utc_date

#: Tables that streams append to are partitioned by load, so that a replayed batch replaces its own rows only.
LOAD_COLUMN = "stream_batch"

#: Hashes in hexadecimal, which fill most of the payment fact, take half the space of Snappy's, Spark's default.
COMPRESSION = "zstd"

#: Partition column of tables that lose rows by age or on request: the first day of a period.
PERIOD_COLUMN = "stored_from"


@dataclass(frozen=True)
class Warehouse:
    """A folder holding one sub-folder per layer and one Parquet table per name."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return table_exists(spark, self.path(layer, table))

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, table))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run, with all that is in it."""
    fs, found = _fs_path(spark, path)
    fs.delete(found, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one file rather than a folder."""
    fs, found = _fs_path(spark, path)
    return bool(fs.exists(found) and fs.getFileStatus(found).isFile())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table; first finishes a replacement that was interrupted."""
    fs, table = _fs_path(spark, path)
    if not fs.exists(table) and fs.exists(_fs_path(spark, f"{path}.new/_SUCCESS")[1]):
        fs.rename(_fs_path(spark, f"{path}.new")[1], table)
    _discard_old(spark, path)
    return bool(fs.exists(table))


def _discard_old(spark: SparkSession, path: str) -> None:
    """Overwrite what a replaced table held with an empty file, then remove that file and its folder."""
    fs, old = _fs_path(spark, f"{path}.old")
    if fs.exists(old):
        empty(spark, f"{path}.old", spark.read.parquet(f"{path}.old").schema)
        fs.delete(old, True)


def empty(spark: SparkSession, path: str, schema: StructType) -> None:
    """Overwrite a table, or one partition of it, with no rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, rejecting a schema that differs from the existing table's."""
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).schema
        if LOAD_COLUMN in existing.fieldNames() and LOAD_COLUMN not in df.columns:
            df = df.withColumn(LOAD_COLUMN, F.lit(f"load-{uuid.uuid4().hex}"))
        want = [(f.name, f.dataType) for f in existing.fields]
        got = [(f.name, f.dataType) for f in df.schema.fields]
        if sorted(map(str, want)) != sorted(map(str, got)):
            raise ValueError(f"schema of rows does not match table {path}: {got} != {want}")
        df = df.select(*existing.fieldNames())
    writer = df.write.mode("append").option("compression", COMPRESSION)
    partition_by = partition_by or [LOAD_COLUMN] * (LOAD_COLUMN in df.columns)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True when created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table (schema included) with ``df``, which may be computed from the very table it replaces.

    The old files are gone afterwards. Rows of a table that streams append to
    stay in the folders of their loads.
    """
    spark = df.sparkSession
    table_exists(spark, path)
    partition_by = partition_by or [LOAD_COLUMN] * (LOAD_COLUMN in df.columns)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}.new")
    fs, table = _fs_path(spark, path)
    if fs.exists(table):
        fs.rename(table, _fs_path(spark, f"{path}.old")[1])
    fs.rename(_fs_path(spark, f"{path}.new")[1], table)
    _discard_old(spark, path)
    spark.catalog.refreshByPath(path)


def write_by_period(df: DataFrame, path: str, time: Column | str, period: str = "month") -> None:
    """Write a new table partitioned by the UTC month, or another ``period`` (day, week), of ``time``.

    Rows without a time share a partition. Rows are dealt by period first, so that
    each gets few files; adaptive execution splits one that is too large for a
    task. Choose days for tables of which a month takes long to write.
    """
    start = F.date_trunc(period, utc_date(time)).cast("date")
    df.withColumn(PERIOD_COLUMN, start).hint("rebalance", PERIOD_COLUMN).write.partitionBy(PERIOD_COLUMN).parquet(path)


def delete_rows(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame], periods: Column | None = None) -> int:
    """Delete rows of a table; returns how many.

    ``mark`` adds a column ``doomed``, true for the rows to delete. In a table
    partitioned by period, periods without such rows keep their files, periods
    with nothing else are emptied, and the others are written beside the old
    files, which the commit then replaces; ``periods`` narrows the partitions
    looked at. Any other table is replaced if it has such rows.
    """
    if PERIOD_COLUMN not in spark.read.parquet(path).columns:
        marked_rows = mark(spark.read.parquet(path))
        doomed = marked_rows.where("doomed").count()
        if doomed:
            overwrite(marked_rows.where("NOT coalesce(doomed, false)").drop("doomed"), path)
        return doomed

    def marked(only: Column | None) -> DataFrame:
        table = spark.read.parquet(path)
        return mark(table if only is None else table.where(only))

    found = marked(periods).groupBy(PERIOD_COLUMN).agg(F.count("*").alias("n"), F.count_if("doomed").alias("doomed"))
    counts = found.where("doomed > 0").collect()
    partly = [r[PERIOD_COLUMN] for r in counts if r.doomed < r.n]
    if partly:
        chosen = F.col(PERIOD_COLUMN).isin([d for d in partly if d is not None])
        kept = marked(chosen | F.col(PERIOD_COLUMN).isNull() if None in partly else chosen).where("NOT coalesce(doomed, false)")
        writer = kept.drop("doomed").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PERIOD_COLUMN).parquet(path)
    whole = [f"{path}/{PERIOD_COLUMN}={r[PERIOD_COLUMN] or '__HIVE_DEFAULT_PARTITION__'}" for r in counts if r.doomed == r.n]
    schema = spark.read.parquet(path).drop(PERIOD_COLUMN).schema
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda part: empty(spark, part, schema), whole))
    return sum(r.doomed for r in counts)


def write_lines(lines: DataFrame, path: str, order_col: str | list[str] = "line_no", line_col: str = "line",
                single_file: bool = False) -> None:
    """Write an ordered text document as UTF-8 lines.

    The rows are range-partitioned on ``order_col`` and written in parallel:
    the part files, read in name order, are the document. ``single_file``
    funnels everything through one task to produce one file and is meant for
    small evidence documents only.
    """
    if single_file:
        ordered = lines.repartition(1).sortWithinPartitions(order_col)
    else:
        ordered = lines.orderBy(order_col)
    ordered.select(line_col).write.mode("overwrite").text(path)

