"""Cluster duplicates by finding connected components in the graph of duplicate pairs.

Each task computes components for a bounded partition of the edges in memory, and every node is then
merged into the root of one of its local components. The large stars and cliques typical of
duplicates contract in one or two iterations, and any graph shrinks by a constant factor in each.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.common.arrays import distinct, mix64
from playtally.llm.common.batches import Batches
from playtally.llm.common.staging import materialize, temp_workspace
from playtally.operators.skew import salted_join

LINKS_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` connected to another with its smallest reachable node as `component_id`.

    `edges` has bigint columns `a` and `b`. It is repartitioned evenly, so the edges of a
    high-degree node are also split across tasks.
    """
    with temp_workspace(edges.sparkSession) as workspace:
        merges = []
        edges = materialize(edges.select("a", "b").filter("a <> b"), workspace)
        while n_tasks := math.ceil(edges.count() / edges_per_task):
            merges.append(
                materialize(
                    _compute_merges(edges.repartition(n_tasks), seed=len(merges)),
                    workspace,
                )
            )
            if n_tasks == 1:
                break
            relabeled = _relabel_nodes(
                _relabel_nodes(edges, "a", merges[-1]), "b", merges[-1]
            )
            edges = materialize(
                relabeled.select("a", "b").filter("a <> b").distinct(), workspace
            )

        components = merges.pop() if merges else edges.toDF("node", "root")
        for merge in reversed(merges):
            components = materialize(
                _relabel_nodes(merge, "root", components), workspace
            )
        labels = components.groupBy("root").agg(F.min("node").alias("component_id"))
        return materialize(
            salted_join(components, labels, ["root"]).select("node", "component_id")
        )


def find_local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given undirected edges `src`-`dst`."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.mapInArrow(
        partial(_propose_roots, seed), "node long, root long, rank long"
    )
    return candidates.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _propose_roots(seed: int, batches: Batches) -> Batches:
    """Yield each node's candidate root: the local component member with the lowest seeded hash."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes = np.hstack(endpoints).ravel()
        ranks, unique_idx, inverse = distinct(mix64(mix64(nodes) + np.uint64(seed)))
        roots = find_local_components(len(ranks), *inverse.reshape(2, -1))
        nodes = nodes[unique_idx]
        ranks = (ranks >> np.uint64(1)).astype(np.int64)
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    new_labels = merges.select(
        F.col("node").alias(column), F.col("root").alias("new_name")
    )
    joined = salted_join(df, new_labels, [column], "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
