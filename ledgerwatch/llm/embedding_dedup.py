"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Vectors of one label are dealt into shards of bounded size. Each shard gets a
hierarchical graph, and every vector queries every shard of its label. A query
only has to reach a shard's group of near-duplicates: the links to all members
of the group are then counted by exact cosines, so no pairs leave the task. Each
batch of queries is audited against a full comparison of some of them, and runs
again with a wider beam until the audit finds every link.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.common import connected_components, cut
from ledgerwatch.sources.tables import read_table

COSINE = 0.93

#: Vectors in a shard, neighbours of a node, width of the first beam, queries in a batch, and those audited of it.
SHARD_VECTORS = 16_384
NEIGHBOURS = 12
BEAM = 24
BATCH = 1024
AUDITED = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def beam_search(data: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes that each query reaches from its ``start`` nodes, and their cosines; -1 and -inf pad."""
    ids = np.full((len(queries), width), -1)
    ids[:, : min(width, start.shape[1])] = start[:, :width]
    near = np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, data[ids]), -np.inf)
    opened = ids < 0
    rows = np.arange(len(queries))
    while len(rows):
        # Open the best two unopened nodes of each query that has any.
        waiting = np.where(opened[rows], -np.inf, near[rows])
        best = np.argpartition(-waiting, 1, axis=1)[:, :2] if width > 2 else np.argmax(waiting, axis=1)[:, None]
        useful = np.take_along_axis(waiting, best, 1) > -np.inf
        going = useful.any(axis=1)
        rows, best, useful = rows[going], best[going], useful[going]
        if not len(rows):
            break
        opened[rows[:, None], best] = True
        new = np.where(useful[:, :, None], links[ids[rows[:, None], best]], -1).reshape(len(rows), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == ids[rows][:, None, :]).any(axis=2)] = -1
        found = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[rows], data[new]), -np.inf)
        both, cos = np.concatenate([ids[rows], new], 1), np.concatenate([near[rows], found], 1)
        done = np.concatenate([opened[rows], new < 0], 1)
        top = np.argpartition(-cos, width - 1, axis=1)[:, :width]
        ids[rows], near[rows], opened[rows] = (np.take_along_axis(x, top, 1) for x in (both, cos, done))
    return ids, near


def spread_neighbours(data: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours of each node: near ones, but none nearer to a chosen one than to the node; then the nearest."""
    cos = np.where((candidates >= 0) & (candidates != nodes[:, None]), np.einsum("nd,nkd->nk", data[nodes], data[candidates]), -np.inf)
    order = np.argsort(-cos, axis=1)
    candidates, cos = np.take_along_axis(candidates, order, 1), np.take_along_axis(cos, order, 1)
    among = np.einsum("nkd,njd->nkj", data[candidates], data[candidates])
    chosen = np.zeros(cos.shape, bool)
    for k in range(cos.shape[1]):
        covered = (chosen & (among[:, k] > cos[:, k, None])).any(axis=1)
        chosen[:, k] = ~covered & (cos[:, k] > -np.inf) & (chosen.sum(axis=1) < most)
    rank = np.argsort(np.where(chosen, 0, 1) + (cos == -np.inf), axis=1, kind="stable")[:, :most]
    picked = np.take_along_axis(candidates, rank, 1)
    picked = np.where(np.take_along_axis(cos, rank, 1) > -np.inf, picked, -1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


class Graph:
    """Layers of neighbour lists over ``data`` (unit vectors); layer k holds the first ``sizes[k]`` nodes."""

    def __init__(self, data: np.ndarray, layers: list[np.ndarray]):
        self.data, self.layers = data, layers

    @classmethod
    def build(cls, data: np.ndarray) -> Graph:
        """Nodes join in rising batches; the first nodes make up the upper layers, each a sixteenth of the one below."""
        graph = cls(data, [np.full((len(data), 2 * NEIGHBOURS), -1)])
        while len(graph.layers[-1]) > 16 * NEIGHBOURS:
            graph.layers.append(np.full((len(graph.layers[-1]) // 16, 2 * NEIGHBOURS), -1))
        size = 0
        while size < len(data):
            new = np.arange(size, min(len(data), size + max(64, min(BATCH, size))))
            for level in range(len(graph.layers) - 1, -1, -1):
                part = new[new < len(graph.layers[level])]
                if len(part):
                    graph.join(level, part, size)
            size = int(new[-1]) + 1
        return graph

    def join(self, level: int, new: np.ndarray, size: int) -> None:
        links, width = self.layers[level], 2 * NEIGHBOURS
        within = self.data[new] @ self.data[new].T
        np.fill_diagonal(within, -np.inf)
        k = min(width, len(new))
        candidates = new[np.argpartition(-within, k - 1, axis=1)[:, :k]]
        if size:
            candidates = np.concatenate([self.search(self.data[new], width, level, size)[0], candidates], axis=1)
        links[new, :NEIGHBOURS] = chosen = spread_neighbours(self.data, new, candidates, NEIGHBOURS)
        # The chosen nodes link back; each keeps its best neighbours.
        to, back = chosen.ravel(), np.repeat(new, NEIGHBOURS)
        to, back = to[to >= 0], back[to >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.data[to], self.data[back]), to))
        to, back = to[order], back[order]
        nodes, first, n = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, n)
        added = np.full((len(nodes), width), -1)
        added[np.repeat(np.arange(len(nodes)), n)[place < width], place[place < width]] = back[place < width]
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // 512 + 1):
            merged = np.concatenate([links[nodes[part]], added[part]], axis=1)
            merged.sort(axis=1)
            merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = -1
            links[nodes[part]] = spread_neighbours(self.data, nodes[part], merged, width)

    def search(self, queries: np.ndarray, width: int, level: int = 0, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Beam search on ``level`` from what a narrow search on the layers above finds; only the first ``size`` nodes are there yet."""
        start = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.layers) - 1, level, -1):
            start = beam_search(self.data, self.layers[upper], queries, start, 4)[0]
        return beam_search(self.data, self.layers[level], queries, start, width)


def merged_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each of ``n`` nodes reaches by the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        now = label.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        np.minimum.at(now, label[a], low)
        np.minimum.at(now, label[b], low)
        now = now[now]
        if (now == label).all():
            return label
        label = now


def count_links(graph: Graph, group: np.ndarray, weight: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact number of links of each query into the shard, and pairs (query, group) that are linked.

    ``group`` is each node's group of near-duplicates and ``weight`` the number of vectors that it stands for.
    """
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(len(group) + 1))
    total, linked = np.zeros(len(queries), np.int64), []
    width = BEAM
    draw = np.random.default_rng(len(queries))
    for low in range(0, len(queries), BATCH):
        part = queries[low : low + BATCH]
        audited = draw.permutation(len(part))[:AUDITED]
        want = (part[audited] @ graph.data.T >= least) @ weight
        while True:
            if width >= len(group):  # as wide as the shard: compare with all of it
                ids = np.broadcast_to(np.flatnonzero(group == np.arange(len(group))), (len(part), len(np.unique(group))))
                near = np.ones(ids.shape)
            else:
                ids, near = graph.search(part, width)
            q, k = np.nonzero(near >= least)
            pairs = np.unique(q * len(group) + group[ids[q, k]])
            q, met = pairs // len(group), pairs % len(group)
            by_group = np.argsort(met, kind="stable")
            counts, edges = np.zeros(len(part), np.int64), []
            for one in np.split(by_group, np.flatnonzero(np.diff(met[by_group])) + 1) if len(met) else []:
                members = order[bounds[met[one[0]]] : bounds[met[one[0]] + 1]]
                own = (part[q[one]] @ graph.data[members].T >= least) @ weight[members]
                counts[q[one]] += own
                edges.append(np.stack([q[one][own > 0] + low, met[one][own > 0]]))
            if (counts[audited] == want).all():
                break
            width *= 2
        total[low : low + BATCH] = counts
        linked += edges
    return total, *(np.concatenate(linked, axis=1) if linked else np.empty((2, 0), np.int64))


def packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Links of at least ``cosine`` between vectors of one label: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id (unique), embedding and label; other columns are
    ignored. A null label, or a vector that is null, zero, or holds null or
    non-finite components, links with nothing; so do vectors of different length.
    Equal vectors are searched once and counted each. ``component_id`` is the
    smallest vec_id of a component, and the vector with it is ``kept``.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn("size", F.size("embedding"))
    distinct = cut(distinct)
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("first_id")
        raw = np.stack(frame["embedding"].to_list())
        ids, weight = frame["first_id"].to_numpy(np.int64), frame["copies"].to_numpy(np.int64)
        graph = Graph.build(unit(raw))
        found = [graph.search(graph.data[low : low + BATCH], BEAM) for low in range(0, len(raw), BATCH)]
        near_ids, near = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        a, k = np.nonzero(near >= cosine)
        out = frame[["label", "size", "shard"]].head(1).copy()
        out["nodes"] = [packed(ids=ids, weight=weight, raw=raw)]
        out["graph"] = [packed(group=merged_labels(len(raw), a, near_ids[a, k]), **{f"layer{i}": x for i, x in enumerate(graph.layers)})]
        return out

    kind = dict(distinct.dtypes)["label"]
    graphs = cut(
        distinct.join(shards, ["label", "size"])
        .withColumn("shard", F.pmod(F.xxhash64("first_id"), "shards"))
        .groupBy("label", "size", "shard").applyInPandas(build, f"label {kind}, size int, shard long, nodes binary, graph binary")
    )

    def query(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asking, nodes, layers in zip(batch["asking"], batch["nodes"], batch["graph"], strict=True):
                own, there, built = (np.load(io.BytesIO(x)) for x in (asking, nodes, layers))
                graph = Graph(unit(there["raw"]), [built[f"layer{i}"] for i in range(len(built.files) - 1)])
                ids, others = own["ids"], there["ids"]
                total, q, met = count_links(graph, built["group"], there["weight"], unit(own["raw"]), cosine)
                yield pd.DataFrame({"a": np.r_[ids, ids[q]], "b": np.r_[ids, others[met]], "n": np.r_[total, np.zeros(len(q), np.int64)]})

    found = cut(
        graphs.select("label", "size", F.col("nodes").alias("asking"), F.col("shard").alias("by"))
        .join(graphs, ["label", "size"])
        .repartition("label", "size", "by", "shard")
        .select("asking", "nodes", "graph")
        .mapInPandas(query, "a long, b long, n long")
    )
    counts = found.groupBy(F.col("a").alias("first_id")).agg((F.sum("n") - 1).alias("n_links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    placed = (
        usable.join(distinct, ["label", "embedding"]).select("vec_id", "first_id")
        .join(counts, "first_id").join(groups, "first_id", "left")
        .select("vec_id", "n_links", F.coalesce("component", "first_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(placed, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
