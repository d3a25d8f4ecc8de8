"""Connected components by iterative graph contraction.

Uses randomised contraction, based on Boegeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.skew import ROWS_PER_TASK, Join, choose_join
from playtally.storage.scratch import shared_folder, stage


def connected_components(
    edges: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Map each non-isolated `node` to its `component`, identified by a representative node.

    `edges` has the bigint columns `a` and `b`. In each iteration, every node merges into the member
    of its neighbourhood with the lowest hash. The graph shrinks by a constant factor regardless of
    topology, so a chain of n nodes takes about log n iterations. Fully contracted components are
    excluded from later iterations.

    Every iteration is materialized. Joins on nodes with more than `rows_per_task` edges are split
    across tasks.
    """
    with shared_folder(edges.sparkSession).temporary_folder() as temp_dir:
        mappings = []
        edges = stage(_deduplicate_edges(edges), temp_dir)
        while edge_count := edges.count():
            join = choose_join(2 * edge_count, rows_per_task)
            mapping = stage(_choose_merges(edges, seed=len(mappings)), temp_dir)
            mappings.append((mapping, join))
            edges = stage(
                _deduplicate_edges(_relabel_nodes(edges, mapping, join, "a", "b")),
                temp_dir,
            )

        components = edges.toDF("node", "component").limit(0)
        for mapping, join in reversed(mappings):
            components = _relabel_nodes(mapping, components, join, "component")
        return stage(components)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    candidate = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), candidate.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min_by("candidate", hash_node("candidate")).alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, join: Join, *columns: str
) -> DataFrame:
    """Replace the node ids in `columns` using `mapping`, leaving unmapped ids unchanged."""
    for column in columns:
        df = (
            join(df, mapping.toDF(column, "merged_into"), [column], "left")
            .withColumn(column, F.coalesce("merged_into", column))
            .select(*df.columns)
        )
    return df
