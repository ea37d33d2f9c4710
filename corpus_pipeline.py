"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of the document table; the last returns packed pieces. ``run`` applies
them to the document table of a folder and keeps each stage's result in the
shared checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from ledgerwatch.llm.common import cut
from ledgerwatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    model = toxicity.fit_toxicity(toxicity.drawn_rows(docs, read_table(spark, data_dir, "labels")))
    return toxicity.score_texts(docs, model).where("not is_toxic").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing else go, and n_chars follows the text."""
    edited = line_dedup.without_repeats(docs)
    changed = F.col("n_deleted") > 0
    length = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return edited.where(~changed | F.col("text").rlike(r"\S")).withColumn("n_chars", length).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return ngram_join.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return packing.packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("ngram_join", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
