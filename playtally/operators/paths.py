"""Multi-source shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.skew import ROWS_PER_TASK, Join, choose_join
from playtally.session import run_concurrently
from playtally.storage.scratch import shared_folder, stage


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the nearest `origin` and its `distance` in hops for each reachable `node`.

    `edges` contains each undirected edge (a, b) once. `origins` contains (node, origin) pairs, where
    `origin` is the label to propagate from that node. Distance ties resolve to the smallest label.

    Improved labels propagate to their neighbours until convergence, which alone would take one
    iteration per edge of the longest path. Path doubling speeds this up: every edge also starts a
    walk, whose start node receives labels from its end node. A walk doubles whenever it has exactly
    one continuation and is dropped at a dead end. This prunes side branches and lets walks along
    the main chain keep doubling, so a tree of n nodes takes O(log n) iterations.

    Joins on nodes with more than `rows_per_task` edges are split across tasks.
    """
    spark = edges.sparkSession
    with shared_folder(spark).temporary_folder() as temp_dir:
        edges = stage(edges, temp_dir)
        edge_count = edges.count()
        join = choose_join(2 * edge_count, rows_per_task)
        steps = edges.selectExpr("stack(2, a, b, b, a) AS (node, far)", "1L AS length")
        walks = steps.selectExpr(
            "*", "far AS second", "node AS next_to_last", "false AS grown"
        )
        labels = origins.selectExpr(
            "node", "0L AS distance", "origin", "true AS improved"
        )
        labels = stage(labels, temp_dir)
        while not labels.filter("improved").isEmpty():
            next_dfs = _spread(labels, steps, walks, join), _extend_walks(
                walks, edge_count, join
            )
            labels, walks = run_concurrently(
                spark, lambda df: stage(df, temp_dir), next_dfs
            )
        return stage(labels.drop("improved"))


def _spread(
    labels: DataFrame, steps: DataFrame, walks: DataFrame, join: Join
) -> DataFrame:
    """Propagate improved or newly reachable labels, keeping the nearest origin per node."""
    routes = walks.filter("length > 1").select("node", "far", "length", "grown")
    routes = routes.unionByName(steps.withColumn("grown", F.lit(False)))
    endpoint_labels = labels.withColumnRenamed("node", "far")
    candidates = (
        join(routes, endpoint_labels, ["far"], "inner")
        .filter("improved OR grown")
        .selectExpr(
            "node", "distance + length AS distance", "origin", "true AS improved"
        )
    )
    return (
        labels.withColumn("improved", F.lit(False))
        .unionByName(candidates)
        .groupBy("node")
        .agg(F.min(F.struct("distance", "origin", "improved")).alias("best"))
        .select("node", "best.*")
    )


def _extend_walks(walks: DataFrame, longest: int, join: Join) -> DataFrame:
    """Return the walks (node, second, ..., next_to_last, far) for the next iteration.

    A continuation is a walk that starts at `far` and does not backtrack. Tracking two per node is
    enough, since more than two always means a fork. `longest` is an upper bound on path length and
    stops walks from growing indefinitely around cycles.
    """
    continuation = F.struct("second", "far", "next_to_last", "length")
    outgoing_walks = walks.groupBy(F.col("node").alias("far")).agg(
        (F.count("*") > 2).alias("forks"),
        F.array_distinct(F.array(F.min(continuation), F.max(continuation))).alias(
            "ways"
        ),
    )
    return (
        join(walks, outgoing_walks, ["far"], "inner")
        .withColumn("ways", F.expr("filter(ways, way -> way.second <> next_to_last)"))
        .filter("size(ways) > 0")
        .withColumn(
            "grown", F.expr(f"NOT forks AND size(ways) = 1 AND length < {longest}")
        )
        .selectExpr(
            "node",
            "if(grown, ways[0].far, far) AS far",
            "length + if(grown, ways[0].length, 0) AS length",
            "second",
            "if(grown, ways[0].next_to_last, next_to_last) AS next_to_last",
            "grown",
        )
    )
