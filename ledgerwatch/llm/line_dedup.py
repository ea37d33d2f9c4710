"""Removing passages that repeat across documents, by aligning overlapping pairs line by line.

Documents that share a line, or a run of lines long enough to be deleted, are
paired through the earliest document that has it, so a line in very many
documents gives as many pairs and not their square.
Patience diff aligns each pair, and every common block that is long enough,
aligned or among the lines left over, is deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut
from ledgerwatch.sources.tables import read_table

#: Words that an aligned common block must have to be deleted.
BLOCK_WORDS = 50

#: The factor between neighbouring lines in the hash of a run (odd, so that it has an inverse).
HASH_STEP = 0x9E3779B97F4A7C15


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal items in ``a`` and ``b``, rising in both: a patience diff.

    Items that occur once on either side anchor the alignment; it grows from the
    anchors over equal neighbours and goes on between them.
    """
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 >= a1 or b0 >= b1:
            continue
        once_a, once_b = ({}, {})
        for items, low, high, once in ((a, a0, a1, once_a), (b, b0, b1, once_b)):
            for i in range(low, high):
                once[items[i]] = -1 if items[i] in once else i
        anchors = [(i, once_b[x]) for x, i in once_a.items() if i >= 0 and once_b.get(x, -1) >= 0]
        if not anchors:
            continue
        # The longest rising run of the anchors' places in b.
        tails, ends, before = [], [], []
        for k, (_, j) in enumerate(anchors):
            at = bisect_left(tails, j)
            before.append(ends[at - 1] if at else -1)
            tails[at:at + 1], ends[at:at + 1] = [j], [k]
        k, chain = ends[-1], []
        while k >= 0:
            chain.append(anchors[k])
            k = before[k]
        # From each anchor to the next: its equal neighbours are taken when that part is worked on.
        chain.reverse()
        if (a0, b0) != chain[0]:
            todo.append((a0, chain[0][0], b0, chain[0][1]))
        for (i, j), (i1, j1) in zip(chain, [*chain[1:], (a1, b1)]):
            todo.append((i, i1, j, j1))
    return sorted(found)


def runs_of(hashes: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From each line the shortest run of lines that has ``least`` words: its first place, the place after it and its hash.

    Equal runs have equal hashes wherever they stand; the hash of a single line is its own.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    end = np.maximum(np.searchsorted(total, total[:-1] + least), np.arange(len(words)) + 1)
    start = np.flatnonzero(end < len(total))
    end = end[start]
    powers, inverse = (np.cumprod(np.full(len(words) + 1, x, np.uint64)) for x in (HASH_STEP, pow(HASH_STEP, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.asarray(hashes, np.int64).view(np.uint64) * powers[:-1])])
    return start, end, ((sums[end] - sums[start]) * inverse[start]).view(np.int64)


def repeated_places(earlier: list[int], later: list[int], words: list[int], least: int) -> list[int]:
    """Places of ``later`` within blocks common to both of at least ``least`` words. Lines without words carry blocks on.

    An alignment rises in both documents and needs lines that occur once, so
    moved passages and those that either side holds twice can escape it. Blocks
    among the lines that it leaves are found by their runs of lines.
    """
    out: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(earlier, later), (-2, -2)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[k] for k in block) >= least:
                out += block
            block = []
        block.append(j)
        last = (i, j)
    gone = np.zeros(len(later), bool)
    gone[out] = True
    b, b_words = np.array(later, np.int64), np.array(words, np.int64)
    if b_words[~gone].sum() < least:
        return out
    # Lines that only the earlier document has are in no common run, whatever their words.
    known = dict(zip(later, words))
    a, a_words = np.array(earlier, np.int64), np.array([known.get(x, least) for x in earlier], np.int64)
    before = np.concatenate([[0], np.cumsum(gone)])
    covered = np.zeros(len(later) + 1, np.int64)
    # Runs that begin at a line and, read backwards, runs that end at one: together they cover each block to its ends.
    for step in (1, -1):
        start, end, run = runs_of(b[::step], b_words[::step], least)
        if step < 0:
            start, end = len(later) - end, len(later) - start
        common = np.isin(run, runs_of(a[::step], a_words[::step], least)[2]) & (before[start] == before[end])
        np.add.at(covered, start[common], 1)
        np.add.at(covered, end[common], -1)
    return sorted({*out, *np.flatnonzero(np.cumsum(covered[:-1]) > 0).tolist()})


def repeated_lines(docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """Lines to delete: (doc_id, version, places), places counted from 0 among the lines of the document.

    ``docs`` needs doc_id and text. Lines are compared without white space around
    them. Rows with a null id or text have nothing to delete; for repeated ids
    with different texts only one, named by its hash in ``version``, takes part.
    """
    trimmed = F.transform(F.split("text", "\n"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    lines = cut(
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), trimmed.alias("line"))
        .select(
            "doc_id", "version", F.transform("line", lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform("line", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, r"[\x20\x09-\x0D]+")))).alias("words"),
        )
        .groupBy("doc_id").agg(F.min(F.struct("version", "hashes", "words")).alias("x")).select("doc_id", "x.*")
    )

    @F.pandas_udf("array<long>")
    def shared_keys(hashes: pd.Series, words: pd.Series) -> pd.Series:
        """Hashes of the lines with words and of the runs that begin at them."""
        keys = []
        for h, w in zip(hashes, words, strict=True):
            start, _, run = runs_of(h, w, least_words)
            keys.append(np.unique(np.concatenate([h[w > 0], run[w[start] > 0]])))
        return pd.Series(keys, dtype=object)

    # A run's earliest document has all of it, while those of its lines may each have too little.
    places = lines.select("doc_id", F.explode(shared_keys("hashes", "words")).alias("line"))
    first = places.groupBy("line").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where("earlier < last")
    pairs = places.join(first.select("line", "earlier"), "line").where("earlier < doc_id").select("doc_id", "earlier").distinct()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                repeated_places(a.tolist(), b.tolist(), w.tolist(), least_words)
                for a, b, w in zip(batch["earlier_hashes"], batch["hashes"], batch["words"], strict=True)
            ]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "places": [np.array(p, np.int32) for p in found]})
            yield out[out["places"].str.len() > 0]

    aligned = (
        pairs.join(lines, "doc_id")
        .where(F.aggregate("words", F.lit(0), lambda n, w: n + w) >= least_words)
        .join(lines.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("earlier_hashes")), "earlier")
        .select("doc_id", "version", "hashes", "words", "earlier_hashes")
    )
    deleted = aligned.mapInPandas(run, "doc_id long, version long, places array<int>")
    return deleted.select("doc_id", "version", F.explode("places").alias("place")).groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))


def without_repeats(docs: DataFrame, least_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted from the later documents, and n_deleted, the lines deleted from each.

    The earliest document (smallest doc_id) keeps a passage. Other columns stay
    as they are; a null text stays null; a document all of whose lines are
    repeats is left with an empty text. A column named n_deleted is replaced.
    """
    places = cut(repeated_lines(docs, least_words))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_places", i))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    marked = places.select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("places").alias("_places"))
    joined = docs.join(marked, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    deleted = F.when(F.col("_places").isNull(), 0).otherwise(F.size("_places"))
    return joined.withColumns({"text": text, "n_deleted": deleted}).drop("_doc_id", "_version", "_places")


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table without repeated passages: doc_id, text and the number of deleted lines."""
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
