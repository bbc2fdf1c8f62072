"""Test large-graph search optimizations: bucketed arcs, tree pruning, distance labels and stitched random walks."""

import itertools
import math
import random

import pytest

from insightmill.operators.graph import distances, frontiers
from insightmill.operators.graph.arc_table import ArcTable
from insightmill.operators.graph.closeness import closeness
from insightmill.plans import graphs
from insightmill.session import create_local_dataframe
from insightmill.storage.runs import get_latest_run
from insightmill.storage.scratch import materialize
from tests.brute_force import build_adjacency
from tests.support import (
    assert_same_rows,
    detect_shuffled_scans,
    read_input_rows,
    collect_tuples,
)
from tests.test_graphs import expected_closeness, make_graph, generate_sparse_edges

PAIRS_SCHEMA = "id bigint, other_id bigint"


@pytest.mark.parametrize(
    "arcs_per_piece", [1000, 20], ids=["no hubs", "a hub in pieces"]
)
def test_next_frontier_shuffles_frontier_but_not_arcs(
    spark, as_if_large, arcs_per_piece
):
    edges = [(0, leaf) for leaf in range(1, 200)] + generate_sparse_edges(
        range(1, 200), 300, 0
    )
    arc_table = ArcTable(make_graph(spark, edges).arcs, arcs_per_piece)
    graph = build_adjacency(edges)
    source_rows = [(0, 0, 0, 1, 0), (0, 0, 5, 2, 0)]
    frontier_df = materialize(
        create_local_dataframe(
            spark, source_rows, "tag int, word long, id long, bits long, distance long"
        )
    )
    next_frontier_df = frontiers.next_frontier(arc_table, frontier_df, frontier_df)
    assert detect_shuffled_scans(next_frontier_df) == {"plain": True, "bucketed": False}
    expected = [
        (vertex, (vertex in graph[0]) + 2 * (vertex in graph[5]))
        for vertex in graph[0] | graph[5]
    ]
    assert_same_rows(next_frontier_df.select("id", "bits"), expected)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_closeness_searches_only_core_vertices(spark, monkeypatch):
    rng = random.Random(0)
    source_counts = []
    original_distance_totals = distances.distance_totals
    cycles = [
        (100 * cycle + i, 100 * cycle + (i + 1) % 5)
        for cycle in range(6)
        for i in range(5)
    ]
    triangles = [(0, 600), (600, 601), (601, 0), (601, 602), (602, 603), (603, 601)]
    trees = [
        (rng.choice([0, 102, 203, 602, *range(1000, leaf)]), leaf)
        for leaf in range(1000, 1300)
    ]
    edges = cycles + triangles + trees + [(1, 100), (101, 200), (1299, 300), (-1, 402)]
    edges += [(2000, 2001), (2001, 2002), (9, 9)]

    def spy_distance_totals(arcs, sources, split):
        source_counts.append(sources.select("id").distinct().count())
        return original_distance_totals(arcs, sources, split)

    monkeypatch.setattr(distances, "distance_totals", spy_distance_totals)
    assert_same_rows(closeness(make_graph(spark, edges)), expected_closeness(edges))
    assert source_counts == [6 * 5 + 2 * 3]


def test_long_pendant_path_adds_no_hops_in_large_component(spark, monkeypatch):
    calls = []
    original_next_frontier = frontiers.next_frontier
    monkeypatch.setattr(
        frontiers,
        "next_frontier",
        lambda *args: calls.append(1) or original_next_frontier(*args),
    )
    edges = generate_sparse_edges(range(20), 150, 1) + list(
        itertools.pairwise(range(19, 140))
    )
    assert_same_rows(
        closeness(make_graph(spark, edges), arcs_per_task=10), expected_closeness(edges)
    )
    assert 0 < len(calls) <= 4


def test_stitched_walks_preserve_transitions_and_restart_rate_with_fewer_joins(
    spark, sample, tmp_path
):
    graph = build_adjacency(read_input_rows(sample, "friend_edges"))
    walks = collect_tuples(graphs.graph_stitched_walks(spark, sample, str(tmp_path)))
    assert sorted(walk[:2] for walk in walks) == sorted(
        itertools.product(graph, range(10))
    )
    actual_returns = expected_returns = 0
    for start, _, path in walks:
        assert path[0] == start and len(path) == (40 if graph[start] else 1)
        for src, dst in itertools.pairwise(path):
            assert dst == start or dst in graph[src]
            actual_returns += dst == start
            expected_returns += 0.15 + 0.85 * (start in graph[src]) / len(graph[src])
    assert abs(actual_returns - expected_returns) < 5 * math.sqrt(expected_returns)
    assert get_latest_run(spark, str(tmp_path)).figures["joins"] <= 16
