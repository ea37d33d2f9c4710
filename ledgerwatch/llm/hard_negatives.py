"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

Vectors are cut into blocks that hold one array per dimension. An anchor reads
the dimensions in descending order of its own magnitudes. After each few of
them, the least and the most that the unread dimensions can still add bound
every row's score; rows that can no longer be among the wanted ones leave the
candidate set, and only the last few are scored in full (BOND, de Vries et al.,
2002). Anchors visit every block, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import cut
from ledgerwatch.sources.tables import read_table

#: Components are scored as whole numbers, floor(SCALE * x).
SCALE = 256
#: Every row whose id this divides is an anchor.
ANCHOR_EVERY = 100
#: Positives of an anchor, and negatives of each of them.
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive, and no more than the positive.
LEAST_PERCENT = 80
#: Rows of a block (about 64 MB at 64 dimensions) and dimensions read between two looks at the bounds.
BLOCK_ROWS = 131_072
STEP = 8
#: Below this squared length every partial sum of a score is exact in a double.
EXACT = float(1 << 53)

_FOUND = "anchor_id long, wanted int, vec_id long, score long"
_FOUND_FIELDS = pa.schema([("anchor_id", pa.int64()), ("wanted", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Block:
    """Rows of one length, stored by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T, dtype="float64")
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def first(self, query: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int):
        """For each score range, positions and scores of its first ``k`` allowed rows: higher scores, then smaller ids."""
        order = np.argsort(-np.abs(query), kind="stable")
        weights = query[order]
        ends = np.sort([weights * self.least[order], weights * self.most[order]], axis=0)
        unread_least, unread_most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in ends)
        rows = np.flatnonzero(allowed)
        score = np.zeros(rows.size)
        for start in range(0, order.size, STEP):
            end = min(start + STEP, order.size)
            read = self.columns[order[start:end]]
            score += weights[start:end] @ (read if rows.size == self.ids.size else read[:, rows])
            if 2 * end >= order.size:
                keep = within_reach(score + unread_least[end], score + unread_most[end], lows, highs, k)
                rows, score = rows[keep], score[keep]
        best = np.lexsort((self.ids[rows], -score))
        rows, score = rows[best], score[best]
        for low, high in zip(lows, highs):
            start = np.searchsorted(-score, -high, "left")
            end = min(np.searchsorted(-score, -low, "right"), start + k)
            yield rows[start:end], score[start:end]


def within_reach(least: np.ndarray, most: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> np.ndarray:
    """Which rows, with final scores between ``least`` and ``most``, may be among the first ``k`` of any range."""
    reach = np.zeros(least.size, bool)
    for low, high in zip(lows, highs):
        may = (most >= low) & (least <= high)
        sure = least[may & (least >= low) & (most <= high)]
        if sure.size >= k:
            may &= most >= np.partition(sure, -k)[-k]
        reach |= may
    return reach


def _blocks(ids: list, labels: list, vectors: list) -> dict[int, Block]:
    """Blocks by vector length; of rows that share an id, which follow one another, the first counts."""
    ids, labels = np.concatenate(ids), np.concatenate(labels)
    new = np.append(True, ids[1:] != ids[:-1])
    lengths = np.concatenate([np.diff(v.offsets.to_numpy()) for v in vectors])
    flat = np.concatenate([v.flatten().to_numpy() for v in vectors])
    starts = np.append(0, np.cumsum(lengths))[:-1]
    found = {}
    for length in np.unique(lengths[new]):
        rows = np.flatnonzero(new & (lengths == length))
        found[int(length)] = Block(ids[rows], labels[rows], flat[starts[rows][:, None] + np.arange(length)])
    return found


def _scan(same_label: bool, k: int):
    """A task function: each block's rows arrive first, then all anchors, which are looked up one by one."""

    def look_up(blocks: dict[int, Block], anchors: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for a in range(anchors.num_rows):
            query = anchors["components"][a].values.to_numpy().astype("float64")
            block = blocks.get(query.size)
            if block is None:
                continue
            anchor, label = anchors["vec_id"][a].as_py(), anchors["label"][a].as_py()
            allowed = (block.ids != anchor) & ((block.labels == label) == same_label)
            lows, highs = (anchors[c][a].values.to_numpy().astype("float64") for c in ("lows", "highs"))
            for wanted, (rows, scores) in enumerate(block.first(query, allowed, lows, highs, k)):
                found += [(anchor, wanted, i, s) for i, s in zip(block.ids[rows].tolist(), scores.astype("int64").tolist())]
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND_FIELDS)], schema=_FOUND_FIELDS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, blocks = None, ([], [], []), {}
        for batch in batches:
            keys = batch["block"].to_numpy() * 2 + batch["is_anchor"].to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if keys.size else []
            for start, end in zip(starts, [*starts[1:], keys.size]):
                part, key = batch.slice(start, end - start), int(keys[start])
                if key // 2 != number:
                    number, parts, blocks = key // 2, ([], [], []), {}
                if key % 2 == 0:
                    for held, column in zip(parts, ("vec_id", "label", "components")):
                        held.append(part[column] if column == "components" else part[column].to_numpy())
                    continue
                if parts[0]:
                    blocks, parts = _blocks(*parts), ([], [], [])
                yield look_up(blocks, part)

    return run


def _first_in_all_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each of the anchors' score ranges, ranked over all blocks."""
    none = F.lit(None).cast("array<long>")
    held = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("is_anchor"),
        "vec_id", "label", "components", none.alias("lows"), none.alias("highs"),
    )
    visiting = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("is_anchor"),
        "vec_id", "label", "components", "lows", "highs",
    )
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return (
        held.union(visiting)
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("block", "is_anchor", "vec_id", "label", "components")
        .mapInArrow(_scan(same_label, k), _FOUND)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_every: int = ANCHOR_EVERY,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's positives.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. A score is the inner product of the vectors' whole
    numbers, floor(scale * x). The positives of an anchor are its first rows of
    the same label; the negatives of a positive are the first rows of another
    label that score between ``least_percent`` percent of it and all of it.
    First means higher scores, then smaller ids.

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part, nor do vectors too long for exact scores (``EXACT``,
    components of about 46,000 at 64 dimensions). Of rows that share an id, the
    one with the smallest label and vector counts. Vectors of different lengths
    have no score. An empty table gives no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squared = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = (
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
        .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
        .select("vec_id", "label", whole.alias("components"))
        .where(squared < EXACT)
    )
    spark = vectors.sparkSession
    blocks = max(-(-rows.count() // block_rows), spark.sparkContext.defaultParallelism)
    anchors = (
        rows.where(F.col("vec_id") % anchor_every == 0)
        .groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row"))
        .select("vec_id", "row.*")
    )
    everything = F.array(F.lit(int(EXACT)))
    nearest = _first_in_all_blocks(
        rows, anchors.withColumns({"lows": F.transform(everything, lambda x: -x), "highs": everything}), blocks, True, positives
    )
    # One short list per anchor; "at" is the position of a positive's score range in it.
    pairs = cut(
        nearest.groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), "score"))).alias("nearest"))
    )
    lowest = F.transform("nearest", lambda p: F.ceil(p["score"] * F.lit(least_percent).cast("decimal(5,0)") / 100).cast("long"))
    ranged = anchors.join(pairs, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "components", lowest.alias("lows"), F.col("nearest.score").alias("highs")
    )
    found = _first_in_all_blocks(rows, ranged, blocks, False, negatives)
    positive = pairs.select("anchor_id", F.posexplode("nearest").alias("wanted", "p"))
    return found.join(positive, ["anchor_id", "wanted"]).select(
        "anchor_id", F.col("p.positive_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def mine_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of the whole embedding table."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"))
