"""Phrases whose words belong together, mined per language from all texts.

After Savasere, Omiecinski and Navathe (1995): the tasks form a few shards. A
phrase with ``min_count`` occurrences has its share of them in at least one
shard, so each shard is first mined completely at that lowered support, one
phrase length after the other. A last pass counts the phrases that any shard
found, exactly and over all texts. Between the passes the found phrases travel
as a bitmap of fixed size: a bit set by chance only lets a rare phrase be
counted, which its exact count then rules out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut, look_up
from ledgerwatch.sources.tables import read_table

#: Longest phrase in words, and least occurrences of a candidate.
MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if a longer one holds it in at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
#: Phrases reported per language.
TOP = 2000
#: Shards mined on their own; each needs ceil(MIN_COUNT / SHARDS) occurrences.
SHARDS = 3
#: Bits of the bitmap (32 MB), at every size of the corpus.
BITS = 1 << 28
#: Text handled at once within a task.
SLICE_BYTES = 8 << 20

_BREAK = "\n"
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Texts by language, about SLICE_BYTES at a time; a longer text comes alone."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        starts = np.flatnonzero(np.append(True, sizes[1:] != sizes[:-1])) if sizes.size else []
        for start, end in zip(starts, [*starts[1:], sizes.size]):
            part = batch.slice(start, end - start)
            for lang in pc.unique(part["lang"]).to_pylist():
                yield lang, part["text"].filter(pc.equal(part["lang"], lang))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and the texts as positions in them; -1 stands between pieces and texts."""
    broken = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+", f" {_BREAK} ")
    ended = pc.binary_join_element_wise(broken, _BREAK, " ")
    coded = pc.split_pattern_regex(ended, r"[ \t]+").flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    codes = codes[(words != "")[codes]]
    return words, np.where((words == _BREAK)[codes], -1, codes).astype("int64")


def phrase_starts(codes: np.ndarray, size: int) -> np.ndarray:
    """Positions where ``size`` words follow one another within a piece."""
    count = max(codes.size - size + 1, 0)
    whole = np.ones(count, bool)
    for k in range(size):
        whole &= codes[k : k + count] >= 0
    return np.flatnonzero(whole)


def phrase_hashes(lang: str, hashed: np.ndarray, codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words at ``starts``, equal in all tasks; ``hashed`` has those of the words."""
    total = np.full(starts.size, pd.util.hash_array(np.array([f"{size} {lang}"], object))[0])
    for k in range(size):
        total = (total ^ hashed[codes[starts + k]]) * _MIX[0]
        total ^= total >> np.uint64(29)
    return total * _MIX[1]


def is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in the bitmap."""
    place = hashes & np.uint64(table.size * 8 - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("uint8")) & 1 == 1


def _mine(size: int, shards: int, bits: Broadcast | None):
    """Phrases of ``size`` words and their counts in this task's shard, as hashes.

    A phrase is left out if one of its two shorter phrases has no bit, since it can't be more frequent than these.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for lang, texts in _slices(batches):
            words, codes = words_of(texts)
            hashed = pd.util.hash_array(words, categorize=False)
            starts = phrase_starts(codes, size)
            if bits is not None:
                table = np.frombuffer(bits.value, "uint8")
                for k in (0, 1):
                    starts = starts[is_set(table, phrase_hashes(lang, hashed, codes, starts + k, size - 1))]
            found, counts = np.unique(phrase_hashes(lang, hashed, codes, starts, size), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(found.size, shard, "int32")), pa.array(found.view("int64")), pa.array(counts.astype("int64"))],
                names=["shard", "phrase", "n"],
            )

    return run


def _count(max_words: int, bits: Broadcast):
    """Exact counts of single words and of phrases whose bit is set, as text, for each slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(bits.value, "uint8")
        for lang, texts in _slices(batches):
            words, codes = words_of(texts)
            hashed = pd.util.hash_array(words, categorize=False)
            for size in range(1, max_words + 1):
                starts = phrase_starts(codes, size)
                if size > 1:
                    starts = starts[is_set(table, phrase_hashes(lang, hashed, codes, starts, size))]
                # Number the phrases exactly, one more word at a time.
                number = codes[starts]
                for k in range(1, size):
                    number = np.unique(number, return_inverse=True)[1] * words.size + codes[starts + k]
                _, first, counts = np.unique(number, return_index=True, return_counts=True)
                columns = [pa.array(words[codes[starts[first] + k]], pa.string()) for k in range(size)]
                phrases = pc.binary_join_element_wise(*columns, " ") if size > 1 else columns[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * first.size, pa.string()), pa.array(np.full(first.size, size, "int32")), phrases,
                     pa.array(counts.astype("int64"))],
                    names=["lang", "size", "phrase", "n"],
                )

    return run


def _set_bits(table: bytearray, found: DataFrame) -> None:
    """Set the bit of each hash in ``found``; only blocks of 4 KB reach the driver, as many as ``table`` has."""
    place = F.expr(f"pmod(phrase, {8 * len(table)})")  # the length is a power of two, so this equals the unsigned remainder
    blocks = found.select(F.floor(place / 32768).alias("block"), F.pmod(place, F.lit(32768)).alias("bit"))
    for block, content in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        held = np.frombuffer(table, "uint8", 4096, 4096 * block)
        held |= np.frombuffer(content, "uint8")


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Every word, and every longer phrase with at least ``min_count`` occurrences, per language: lang, size, phrase, n.

    Words are runs without spaces and tabs in the pieces between ``.,;:!?`` and
    line ends, with A-Z in lower case; phrases stay within a piece.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    table, known = bytearray(bits // 8), None
    for size in range(2, max_words + 1):
        local = (
            texts.mapInArrow(_mine(size, shards, known), "shard int, phrase long, n long")
            .groupBy("shard", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= -(-min_count // shards))
        )
        _set_bits(table, local)
        known = spark.sparkContext.broadcast(bytes(table))
    counted = (
        texts.mapInArrow(_count(max_words, known), "lang string, size int, phrase string, n long")
        .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
        .where((F.col("size") == 1) | (F.col("n") >= min_count))
    )
    return cut(counted)


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
    **counting: int,
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most, for their frequency.

    ``docs`` has text and lang; other columns are ignored. Returns lang, rank
    (from 1), phrase, a (its occurrences), l and r (those of its two parts), n
    (all words of the language) and score, floor(1,000,000 * a * a / (l * r)) at
    the cut between two words where it is lowest, the earliest of equal ones.
    Phrases that mostly occur within one longer phrase are left out. Higher
    scores come first, then higher counts, then the phrase's bytes.

    A null language is ``und``, a null text an empty one; repeated rows count
    each; an empty table gives no rows.
    """
    counted = count_phrases(docs, max_words, min_count, **counting)
    totals = counted.where("size = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    words = F.split("phrase", " ")
    phrases = counted.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), words.alias("words"))

    part = F.struct("lang", "phrase").alias("part")
    counts = counted.where(F.col("n") >= min_count).select(part, F.col("n").alias("part_n"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left = F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")
    right = F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ")
    for name, text in (("l", left), ("r", right)):
        keyed = cut(cuts.withColumn("part", F.struct("lang", text.alias("phrase"))))
        cuts = look_up(keyed, counts, "part").drop("part").withColumnRenamed("part_n", name)
    wide = {c: f"CAST({c} AS DECIMAL(19,0))" for c in ("a", "l", "r")}
    score = F.expr(f"(1000000 * {wide['a']} * {wide['a']}) DIV ({wide['l']} * {wide['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")
    )

    inner = phrases.where("size > 2").select("lang", "words", "size", F.col("a").alias("longer_a")).withColumn(
        "length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    ).withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longest = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(
        F.max("longer_a").alias("longer_a")
    )
    absorbed = F.coalesce(100 * F.col("longer_a") >= absorbed_percent * F.col("cut.a"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return (
        scored.join(longest, ["lang", "phrase"], "left").where(~absorbed)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )


def mine_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of the whole document table."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
