"""Joining documents whose sets of five-word shingles are alike.

Every set is kept in one global order, rare shingles first. Two sets with a
Jaccard similarity of 0.8 or more share a shingle near the start of both, which
finds the pairs to compare. Their sets are compared along a prefix tree: sets
with the same start share the overlap counted so far, and a branch is left as
soon as the shingles that remain can't reach the similarity.

Only links between components matter, so shingles that very many documents
share are first resolved against one document each, which gives as many pairs
as documents; what is still apart after that is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import connected_components, cut
from ledgerwatch.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 80

#: Slots of the table of shingle frequencies (4 MB). It only orders the shingles, so shared slots do no harm.
SLOTS = 1 << 20
#: Words whose hashes a task remembers (about 150 bytes each).
REMEMBERED_WORDS = 100_000
#: Shingles compared between two looks at the bound.
STRIDE = 64


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Distinct shingle hashes of a text, ascending. Words: A-Z lower-cased, split at ASCII white space."""
    words = (text or "").encode().lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
    size = min(n, SHINGLE_WORDS)
    mixed = np.full(n - size + 1, size, np.uint64)  # a short text's only shingle differs from any longer one
    for k in range(size):
        mixed = (mixed ^ codes[k : n - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def shingle_classes(texts: DataFrame) -> np.ndarray:
    """Frequency class of each slot: 0 up to four times the mean count, then one more for each doubling."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = WordHashes(), np.zeros(SLOTS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                counts[shingle_set(text, hashes) & (SLOTS - 1)] += 1
        used = np.flatnonzero(counts.reshape(-1, 1024).any(axis=1))
        if len(used):
            yield pd.DataFrame({"part": used, "counts": list(counts.reshape(-1, 1024)[used])})

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": frame["part"][:1], "counts": [np.sum(frame["counts"].to_list(), axis=0)]})

    rows = texts.select("text").mapInPandas(run, "part long, counts array<int>").groupBy("part").applyInPandas(added, "part long, counts array<int>")
    counts = np.zeros((SLOTS // 1024, 1024))
    for row in rows.toLocalIterator():
        counts[row.part] = row.counts
    return np.maximum(0, np.log2(np.maximum(counts.ravel(), 1) / max(counts.mean(), 1)) - 1).astype(np.int8)


def in_order(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A set in the global order: by frequency class, then by hash."""
    return shingles[np.argsort(classes[shingles & (SLOTS - 1)], kind="stable")]


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Least common shingles with which sets of ``a`` and ``b`` are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n: int, percent: int) -> int:
    """So many first shingles hold one that every similar set has among its own first ones."""
    return n - -(-percent * n // 100) + 1


def probe(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets ``others`` are similar to ``own``; all are in the global order.

    The sets are visited as leaves of their prefix tree: ``counts`` holds the
    overlap along the current path, and a set goes on from where it leaves the one
    before, or from where the bound cut that one.
    """
    found = np.zeros(len(others), bool)
    member = np.sort(own)
    order = sorted(range(len(others)), key=lambda i: others[i][:8].tolist())
    path, counts = np.empty(0, np.int64), np.zeros(1, np.int64)
    for i in order:
        other = others[i]
        needed = needed_overlap(len(own), len(other), percent)
        if min(len(own), len(other)) < needed:
            continue
        m = min(len(path), len(other))
        differs = path[:m] != other[:m]
        depth = int(differs.argmax()) if differs.any() else m
        steps = [counts[: depth + 1]]
        overlap = int(counts[depth])
        while depth < len(other) and overlap + len(other) - depth >= needed:
            part = other[depth : depth + STRIDE]
            at = np.minimum(np.searchsorted(member, part), len(member) - 1)
            steps.append(overlap + np.cumsum(member[at] == part))
            overlap = int(steps[-1][-1])
            depth += len(part)
        found[i] = depth == len(other) and overlap >= needed
        path, counts = other[:depth], np.concatenate(steps)
    return found


def with_sets(docs: DataFrame, classes: np.ndarray, make: Callable[[np.ndarray], np.ndarray], schema: str) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set, and ``make`` of the ordered set, for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch[low : low + 1000]
                sets = [shingle_set(t, hashes) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "name": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "shingles": [make(in_order(s, shared.value)) for s in sets],
                })

    return docs.mapInPandas(run, schema)


def may_be_similar(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int, classes: np.ndarray, percent: int) -> bool:
    """Whether sets of ``n_a`` and ``n_b`` shingles that start with ``a`` and ``b`` can be similar.

    Up to the smaller of the two last shingles both sets are known whole, so their
    overlap is what they share there and at most all that remains of either.
    """
    rank = lambda x: (classes[x[-1] & (SLOTS - 1)], x[-1])
    cut_class, cut_hash = min(rank(a), rank(b))
    parts = []
    for x in (a, b):
        own = classes[x & (SLOTS - 1)]
        parts.append(x[(own < cut_class) | ((own == cut_class) & (x <= cut_hash))])
    shared = len(np.intersect1d(*parts, assume_unique=True))
    return shared + min(n_a - len(parts[0]), n_b - len(parts[1])) >= needed_overlap(n_a, n_b, percent)


def possible_pairs(pairs: DataFrame, starts: DataFrame, classes: np.ndarray, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose starts (doc_id, n_shingles, shingles) already rule them out."""
    side = lambda k: starts.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"{k}_n"), F.col("shingles").alias(f"{k}_start"))
    shared = pairs.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("a_start", "a_n", "b_start", "b_n"))
            found = [may_be_similar(*x, shared.value, percent) for x in zip(*columns, strict=True)]
            yield batch.loc[np.array(found, bool), ["a", "b"]]

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(run, "a long, b long")


def similar_pairs(pairs: DataFrame, docs: DataFrame, classes: np.ndarray, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""
    used = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    schema = "doc_id long, n_shingles long, name binary, shingles array<long>"
    sets = cut(with_sets(docs.join(used, "doc_id", "left_semi"), classes, lambda s: s, schema).select("doc_id", "shingles"))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("a", sort=False):
                found = probe(same["a_set"].iloc[0], same["b_set"].to_list(), percent)
                yield same.loc[found, ["a", "b"]]

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(run, "a long, b long")


def share_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) out of one row for each shared early shingle (a, a_n, b, b_n), without those that share too few.

    The early shingles of one of the two sets all come before what is unknown of
    the other, so the overlap is at most what they share and the rest of that set.
    """
    up = lambda x, y: F.floor((x + (y - 1)) / y)  # x / y, rounded up
    rest = lambda n: up(n * percent, 100) - 1
    needed = up((F.col("a_n") + F.col("b_n")) * percent, 100 + percent)
    counted = pairs.groupBy("a", "b").agg(F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n"), F.count("*").alias("shared"))
    return counted.where(F.col("shared") + F.greatest(rest(F.col("a_n")), rest(F.col("b_n"))) >= needed).select("a", "b")


def similar_groups(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Component of each document under links of at least ``percent`` Jaccard similarity: doc_id, n_shingles, component_id.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. The
    component is its smallest doc_id. A text without words, or a null, has no
    shingles and stays alone. Rows with a null doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    classes = shingle_classes(texts)
    first = lambda s: s[: prefix_length(len(s), percent)] if len(s) else s
    sets = cut(with_sets(texts, classes, first, "doc_id long, n_shingles long, name binary, shingles array<long>"))
    # Equal sets are one class; its smallest document stands for all.
    named = sets.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("a"))
    copies = sets.where("n_shingles > 0").select("name", F.col("doc_id").alias("b")).join(named, "name").where("a < b").select("a", "b")
    alone = sets.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    def shared_only(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # sorted by shingle; the first and last of a batch may go on in the next
            x = batch["shingle"].to_numpy()
            same = x[1:] == x[:-1]
            yield batch[np.r_[True, same] | np.r_[same, True]] if len(batch) else batch

    postings = alone.select(F.explode("shingles").alias("shingle"), "doc_id", F.col("n_shingles").alias("n"))
    postings = cut(
        postings.repartition("shingle").sortWithinPartitions("shingle").mapInPandas(shared_only, "shingle long, doc_id long, n long")
    )
    pivots = postings.groupBy("shingle").agg(F.min(F.struct("doc_id", "n")).alias("p"))
    fits = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    starts = sets.select("doc_id", "n_shingles", "shingles")
    by_pivot = (
        postings.join(pivots, "shingle").where((F.col("p.doc_id") < F.col("doc_id")) & fits(F.col("p.n"), F.col("n")))
        .select(F.col("p.doc_id").alias("a"), F.col("p.n").alias("a_n"), F.col("doc_id").alias("b"), F.col("n").alias("b_n"))
    )
    tried = cut(share_enough(by_pivot, percent))  # not all that similar pairs share is counted here; the others come later
    possible = cut(possible_pairs(tried, starts, classes, percent))
    links = cut(similar_pairs(possible, texts, classes, percent).union(copies))
    groups = connected_components(links)
    # Documents that share a shingle but are still apart.
    placed = cut(
        postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = placed.join(mixed.select("shingle"), "shingle", "left_semi")
    left = open_.select("shingle", F.col("doc_id").alias("a"), F.col("n").alias("a_n"), F.col("component").alias("a_component"))
    apart = (
        left.join(open_, "shingle")
        .where((F.col("a") < F.col("doc_id")) & (F.col("a_component") != F.col("component")) & fits(F.col("a_n"), F.col("n")))
        .select("a", "a_n", F.col("doc_id").alias("b"), F.col("n").alias("b_n"))
    )
    rest = share_enough(apart, percent).join(tried, ["a", "b"], "left_anti")
    rest = cut(possible_pairs(rest, starts, classes, percent))
    if not rest.isEmpty():
        groups = connected_components(links.union(similar_pairs(rest, texts, classes, percent)))
    return sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` with only the first document of each group of similar ones."""
    gone = similar_groups(docs, percent).where("component_id < doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def group_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in the document table."""
    return similar_groups(read_table(spark, data_dir, "documents"))
