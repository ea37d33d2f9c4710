"""Isolation-forest anomaly model (Liu, Ting and Zhou, ICDM 2008) trained on Spark.

Training never gathers the data: a row joins, independently per tree, the
subsample of tree ``t`` when a seeded hash of its columns and ``t`` falls under
``oversample * psi / n``, so that the trees do not depend on the partitioning. Each tree's
subsample (bounded by ``psi`` rows, whatever the table size) is built into one
isolation tree by ``groupBy(tree_id).applyInPandas``, so trees are grown in
parallel. The forest is a small node table (at most ``trees * (2 psi - 1)``
rows) that is broadcast for scoring.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_SCHEMA = (
    "tree_id int, node_id int, feature int, threshold double, left_child int, right_child int, leaf_size int"
)

EULER_GAMMA = 0.5772156649015329


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Nodes of one isolation tree over the rows of ``x`` as (feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        rows, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([-1, 0.0, -1, -1, int(len(rows))])
        if parent is not None:
            nodes[parent][2 if side == "L" else 3] = node_id
        if depth >= height_limit or len(rows) <= 1:
            continue
        part = x[rows]
        lo, hi = part.min(axis=0), part.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if splittable.size == 0:
            continue
        f = int(rng.choice(splittable))
        t = float(rng.uniform(lo[f], hi[f]))
        left = rows[part[:, f] < t]
        right = rows[part[:, f] >= t]
        nodes[node_id][0], nodes[node_id][1] = f, t
        stack.append((right, depth + 1, node_id, "R"))
        stack.append((left, depth + 1, node_id, "L"))
    return [tuple(n) for n in nodes]


def _tree_builder(features: Sequence[str], psi: int, seed: int):
    names = list(features)
    height_limit = max(1, math.ceil(math.log2(max(psi, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        sample = pdf.sort_values("_u", kind="mergesort").head(psi)
        x = sample[names].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree_id])
        nodes = _grow_tree(x, rng, height_limit)
        out = pd.DataFrame(nodes, columns=["feature", "threshold", "left_child", "right_child", "leaf_size"])
        out.insert(0, "node_id", np.arange(len(out), dtype="int32"))
        out.insert(0, "tree_id", np.int32(tree_id))
        return out.astype({"feature": "int32", "left_child": "int32", "right_child": "int32", "leaf_size": "int32"})

    return build


def sample_trees(features: DataFrame, feature_columns: Sequence[str], trees: int, share: float, seed: int) -> DataFrame:
    """The rows that join each tree: features, tree_id and ``_u``, a random order within the tree.

    A row joins each tree with chance ``share``. One hash gives the first tree
    that it joins, which for most rows of a large table is none; only the few
    rows left draw a number for each later tree.
    """
    def uniform(*of):
        return F.shiftrightunsigned(F.xxhash64(F.col("_r"), *of), 11).cast("double") / F.lit(float(2**53))

    # The number of trees missed before the first one joined follows a geometric distribution.
    first = F.floor(F.log1p(-uniform(F.lit("first"))) / F.lit(math.log1p(-share))) if share < 1 else F.lit(0)
    later = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: (t > F.col("_first")) & (uniform(t) < F.lit(share)))
    return (
        features.select(*[F.col(c).cast("double").alias(c) for c in feature_columns], F.xxhash64(*features.columns, F.lit(seed)).alias("_r"))
        .withColumn("_first", first.cast("double"))
        .where(F.col("_first") < trees)
        .select(*feature_columns, "_r", F.explode(F.concat(F.array(F.col("_first").cast("int")), later)).alias("tree_id"))
        .withColumn("_u", uniform(F.lit("order"), F.col("tree_id")))
        .drop("_r")
    )


def tree_nodes(features: DataFrame, feature_columns: Sequence[str], rows: int, trees: int = 100,
               psi: int = 256, seed: int = 17, oversample: float = 1.5) -> DataFrame:
    """Grow ``trees`` isolation trees over hash-picked subsamples; returns the node table."""
    psi = max(1, min(psi, rows))
    sampled = sample_trees(features, feature_columns, trees, min(1.0, oversample * psi / max(rows, 1)), seed)
    return sampled.groupBy("tree_id").applyInPandas(_tree_builder(feature_columns, psi, seed), NODE_SCHEMA)


@dataclass
class IsolationForestModel:
    """A trained forest; ``decision_function`` is 0.5 - s(x), so anomalies score below 0."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_size: np.ndarray
    roots: np.ndarray
    psi: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int) -> IsolationForestModel:
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        starts = nodes.index[nodes["node_id"] == 0].to_numpy()
        tree_start = np.repeat(starts, np.diff(np.append(starts, len(nodes))))

        def global_ids(col: str) -> np.ndarray:
            local = nodes[col].to_numpy()
            return np.where(local >= 0, local + tree_start, -1)

        return cls(
            feature=nodes["feature"].to_numpy(),
            threshold=nodes["threshold"].to_numpy(),
            left=global_ids("left_child"),
            right=global_ids("right_child"),
            leaf_size=nodes["leaf_size"].to_numpy(),
            roots=starts,
            psi=psi,
        )

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype="float64")
        total = np.zeros(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            depth = np.zeros(len(x))
            active = self.feature[node] >= 0
            while active.any():
                idx = np.flatnonzero(active)
                cur = node[idx]
                go_left = x[idx, self.feature[cur]] < self.threshold[cur]
                node[idx] = np.where(go_left, self.left[cur], self.right[cur])
                depth[idx] += 1
                active = self.feature[node] >= 0
            total += depth + average_path_length(self.leaf_size[node])
        return total / max(len(self.roots), 1)

    def decision_function(self, x) -> np.ndarray:
        c = float(average_path_length(np.array([self.psi]))[0]) or 1.0
        return 0.5 - np.power(2.0, -self.path_lengths(x) / c)


@dataclass
class TrainingResult:
    model: IsolationForestModel
    model_version: str
    training_rows: int
    nodes: DataFrame


def train(features: DataFrame, feature_columns: Sequence[str], trees: int = 100, psi: int = 256,
          seed: int = 17) -> TrainingResult:
    """Train on rows whose features are all present and finite.

    Only two small things reach the driver: the row count and the node table,
    whose size is bounded by ``trees * (2 * psi - 1)``.
    """
    usable = features
    for c in feature_columns:
        usable = usable.filter(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    rows = usable.count()
    if rows == 0:
        raise ValueError("no complete feature rows to train on")
    nodes = tree_nodes(usable, feature_columns, rows, trees, psi, seed)
    local = nodes.toPandas()
    eff_psi = max(1, min(psi, rows))
    model = IsolationForestModel.from_nodes(local, eff_psi)
    fingerprint = int(pd.util.hash_pandas_object(local.sort_values(["tree_id", "node_id"]), index=False).sum())
    digest = hashlib.sha256(
        f"{list(feature_columns)}|{trees}|{eff_psi}|{seed}|{rows}|{fingerprint}".encode()
    ).hexdigest()[:12]
    return TrainingResult(model, f"iforest-{digest}", rows, features.sparkSession.createDataFrame(local, NODE_SCHEMA))
