"""Evidence listings and documents: ordered registers, Markdown and JSON exports.

Positions in a newest-first listing are assigned without a global window
(which would pull every row into one task): the rows are range-sorted, each
row gets its partition's offset (a prefix sum over one count per partition)
plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.session import checkpoint_root

_ROW_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (a total order gives a stable result).

    The sorted rows and their partition-local ids are checkpointed to the
    shared work folder first, so the partition sizes and the rows are read
    from the same files even if a task is retried or partitions are coalesced.
    """
    checkpoint_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("_mid", _ROW_BITS)
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum is over a table bounded by the
    # partition count, not by the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ranked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part", "left")
        .withColumn(name, (F.coalesce("_off", F.lit(0)) + local + 1).cast("int"))
        .drop("_mid", "_part", "_off")
    )


def newest_first(df: DataFrame, time_col: str, tie_cols: Sequence[str], nulls_last: bool = True) -> DataFrame:
    """The rows with a 1-based ``position``: ``time_col`` descending, then ``tie_cols`` ascending."""
    t = F.col(time_col).desc_nulls_last() if nulls_last else F.col(time_col).desc()
    order = [t] + [F.col(c).asc() for c in tie_cols]
    out = with_positions(df, order)
    return out.select("position", *df.columns)


def markdown_document(items: DataFrame, title: str, bullet: Column, time_col: str,
                      tie_cols: Sequence[str]) -> DataFrame:
    """A Markdown document as (line_no, line): ``# title``, a blank line, one bullet per row."""
    body = newest_first(items.select(bullet.alias("_bullet"), time_col, *tie_cols), time_col, tie_cols)
    spark = items.sparkSession
    header = spark.createDataFrame([(1, f"# {title}"), (2, "")], "line_no int, line string")
    return header.unionByName(
        body.select((F.col("position") + 2).cast("int").alias("line_no"), F.col("_bullet").alias("line"))
    )


def sorted_json_line(columns: Sequence[str]) -> Column:
    """A JSON object of ``columns`` with keys in ascending order, NULLs kept as null.

    Separators are ``,`` and ``:`` without spaces; non-ASCII text is written
    unescaped.
    """
    fields = sorted(columns)
    return F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
