"""Finding benchmark items inside training documents.

MinHash containment search over items partitioned by size: an item's signature
is its smallest shingle hashes, as many as its size class can miss plus one. A
document that holds the asked share of an item's shingles therefore always hits
the signature, however long the document is; exact shingle containment then
decides. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut
from ledgerwatch.sources.tables import read_table

#: Words per shingle, and the share of an item's shingles that a document must hold.
SHINGLE_WORDS = 5
CONTAINMENT = 0.8

#: An index of up to this many rows (32 MB) is broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 2_000_000


def with_shingles(df: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``shingles``: hashes of every ``size`` successive words, lower-cased and without punctuation.

    A text with fewer words has one shingle, its whole sequence; one without
    words, or a null, has none.
    """
    text_words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - size)
        return (
            F.when(F.size(words) >= size, F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))))
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    # As the only element of an array, the words are split once and not again for every shingle.
    return df.withColumn("shingles", F.get(F.transform(F.array(text_words), hashes), F.lit(0)))


def item_shingles(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per item and distinct shingle: item_id, shingle, item_size, in_signature.

    Sizes are grouped by powers of two; a group's signature length follows from
    the largest size it may hold.
    """
    sets = with_shingles(items.select("item_id", F.col("text").cast("string").alias("text"))).select(
        "item_id", F.array_sort(F.array_distinct("shingles")).alias("shingles")
    ).where("size(shingles) > 0").withColumn("item_size", F.size("shingles"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("item_size")))
    signature = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    return sets.select("item_id", "item_size", signature.alias("signature"), F.posexplode("shingles").alias("rank", "shingle")).select(
        "item_id", "shingle", "item_size", (F.col("rank") < F.col("signature")).alias("in_signature")
    )


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item it contains: doc_id, item_id, n_shared, item_size, containment.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Repeated ids count as one document whose texts are taken together.
    Rows with a null id or text match nothing. An item of fewer than five words
    matches only documents that consist of it.
    """
    index = cut(item_shingles(items.where("item_id is not null").dropDuplicates(["item_id", "text"]), containment))
    small = index.count() <= BROADCAST_ROWS
    sized = F.broadcast if small else lambda df: df
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    # explode_outer: for explode, Spark would compute the shingles a second time to skip empty ones.
    hits = lambda part: with_shingles(part).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    signature = index.where("in_signature").select("shingle", "item_id")
    candidates = cut(hits(texts).join(sized(signature), "shingle").select("doc_id", "item_id").distinct())
    shared = (
        hits(texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"))
        .join(sized(index.drop("in_signature")), "shingle")
        .groupBy("doc_id", "item_id", "item_size", "shingle").agg(F.lit(1).alias("one"))
        .groupBy("doc_id", "item_id", "item_size").agg(F.count("*").alias("n_shared"))
    )
    return shared.join(candidates, ["doc_id", "item_id"], "left_semi").select(
        "doc_id", "item_id", "n_shared", "item_size", (F.col("n_shared") / F.col("item_size")).alias("containment")
    ).where(F.col("containment") >= containment)


def without_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item."""
    return docs.join(contained_items(docs, items, containment).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the document table."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
