import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtally.operators import paths, skew
from playtally.operators.components import connected_components
from tests.support.comparing import sorted_rows
from tests.support.graphs import reference_components, search

_rng = random.Random(0)
CHAIN = list(pairwise(range(600)))
RING = list(pairwise([*range(1000, 1021), 1000]))
STAR = [(2000, leaf) for leaf in range(2001, 2300)]
RANDOM_GRAPH = sorted({tuple(sorted(_rng.sample(range(-60, 0), 2))) for _ in range(75)})
EDGES = CHAIN + RING + STAR + RANDOM_GRAPH


def test_connected_components_of_chains_rings_and_stars(frame):
    edges_df = frame(
        "a bigint, b bigint", [*EDGES, (5, 5), (9000, 9000), (1, 0), (None, 3)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, reference_components(EDGES))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_distances_are_exact_and_long_chain_converges_in_few_iterations(frame):
    origins = {
        20: "b",
        60: "a",
        1000: "c",
        2001: "e",
        2002: "d",
        -1: "g",
        -2: "f",
        9000: "alone",
    }
    with patch.object(paths, "stage", wraps=paths.stage) as stage_spy:
        labels_df = paths.find_nearest_origins(
            frame("a bigint, b bigint", EDGES),
            frame("node bigint, origin string", list(origins.items())),
        )
    assert sorted_rows(labels_df) == sorted(
        (n, *label) for n, label in search(EDGES, origins).items()
    )
    assert stage_spy.call_count < 35


def test_side_branches_do_not_slow_chain_convergence(frame):
    edges = list(pairwise(range(401)))
    for node in range(0, 401, 2):
        edges += pairwise([node, *range(1000 + 10 * node, 1002 + 10 * node + node % 3)])
    origins = {1001: "tip of the first branch"}
    with patch.object(paths, "_spread", wraps=paths._spread) as spread_spy:
        labels_df = paths.find_nearest_origins(
            frame("a bigint, b bigint", edges),
            frame("node bigint, origin string", list(origins.items())),
        )
    assert sorted_rows(labels_df) == sorted(
        (n, *label) for n, label in search(edges, origins).items()
    )
    assert spread_spy.call_count <= 14


@pytest.mark.parametrize("operator", ["components", "distances"])
def test_joins_on_high_degree_node_are_salted(spark, monkeypatch, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    max_partition_sizes = []
    original_join = skew.salted_join

    def join_and_record_max_partition_size(*args):
        joined_df = original_join(*args)
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
        max_partition_sizes.append(
            max((size for _, size in partition_sizes), default=0)
        )
        return joined_df

    monkeypatch.setattr(skew, "salted_join", join_and_record_max_partition_size)
    star_df = session.range(1, 2001).selectExpr("0L AS a", "id AS b")
    if operator == "components":
        result_df = connected_components(star_df, rows_per_task=100)
    else:
        origin_df = session.range(1).selectExpr("id AS node", "'hub' AS origin")
        result_df = paths.find_nearest_origins(star_df, origin_df, rows_per_task=100)
    assert result_df.count() == 2001
    assert 0 < max(max_partition_sizes) < 1000
