"""Helpers shared by the corpus operators: cutting lineage and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_root, work_folder
from ledgerwatch.sources.sinks import remove_folder

#: The columns of a document table, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Words as most operators see them: runs without ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    The files survive a lost executor, and later plans start from them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_packed(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``cut``, for large tables of numbers: compressed columns take a fraction of a checkpoint's disk."""
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made inside drop their shuffle files when they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class StepTables:
    """Tables between the steps of one run, in a new folder under the shared work folder that goes when the run ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, work_folder(spark, purpose)

    def __enter__(self) -> StepTables:
        return self

    def __exit__(self, *_: object) -> None:
        remove_folder(self.spark, self.folder)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it from there."""
        df.write.parquet(f"{self.folder}/{name}", compression="zstd")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that no later step reads."""
        remove_folder(self.spark, f"{self.folder}/{name}")


def in_fold(id_column: str, folds: int, fold: int) -> F.Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def lower_ascii(text: F.Column) -> F.Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), component being its smallest node.

    ``edges`` has two long columns, ``a`` and ``b``, in any direction, repeated
    or not. Alternates the large-star and small-star steps of Kiveris et al.
    (2014): each step only takes minima per node, so a hub with very many
    neighbours is reduced inside the tasks before it is shuffled. An empty
    input gives an empty result.
    """
    links = cut(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lower, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
            .union(lower.select("u", F.col("m").alias("v")))
            .distinct()
        )
        links = cut(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now


#: A key with more than one in this many rows is hot; there can't be more hot keys than this.
HOT_SHARE = 1000


def look_up(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which has one row for each value of ``key``; null keys find nothing.

    Rows with hot keys meet their lookup rows, at most ``HOT_SHARE``, by
    broadcast, so that no task gathers them. ``rows`` is read three times.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    total = rows.count()
    hot = F.broadcast(cut(counts.where(F.col("count") * HOT_SHARE > total).select(key)))
    found = rows.join(F.broadcast(lookup.join(hot, key, "left_semi")), key)
    return found.unionByName(rows.join(hot, key, "left_anti").join(lookup, key, "left"))
