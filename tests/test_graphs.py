"""Test graph jobs against brute-force references, covering both the in-task and join-based implementations."""

import csv
import itertools
import math
import random

import pytest

from insightmill.operators.graph import distances, frontiers, structure
from insightmill.operators.graph.articulation import articulation_points
from insightmill.operators.graph.closeness import closeness
from insightmill.operators.graph.components import connected_components
from insightmill.operators.graph.random_graphs import (
    generate_gnm_edges,
    generate_gnp_edges,
)
from insightmill.operators.graph.structure import build_simple_graph
from insightmill.plans import graphs
from insightmill.sources.graphs import EDGES_SCHEMA, read_contacts
from insightmill.storage.runs import get_latest_run
from tests.brute_force import bfs_distances, build_adjacency, component_sizes
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_tuples,
    write_files,
    read_output_lines,
)


def make_graph(spark, edges):
    return build_simple_graph(spark.createDataFrame(edges, EDGES_SCHEMA))


def generate_sparse_edges(vertices, num_edges, seed):
    rng = random.Random(seed)
    return [(rng.choice(vertices), rng.choice(vertices)) for _ in range(num_edges)]


def expected_articulation(edges):
    graph = build_adjacency(edges)
    return [
        (vertex, int(len(component_sizes(graph, graph[vertex], vertex)) > 1))
        for vertex in graph
    ]


def expected_closeness(edges):
    graph = build_adjacency(edges)
    path_lengths = {
        vertex: list(bfs_distances(graph, vertex).values()) for vertex in graph
    }
    return [
        (vertex, len(d) - 1, sum(d), 1 / sum(d) if sum(d) else None)
        for vertex, d in path_lengths.items()
    ]


def expected_damage(edges, targets):
    graph = build_adjacency(edges)
    num_components = len(component_sizes(graph, graph))
    rows = []
    for target in targets:
        sizes = component_sizes(graph, graph[target], target)
        largest = max(sizes, default=0)
        rows.append(
            (
                target,
                len(graph[target]),
                num_components,
                num_components - 1 + len(sizes),
                largest,
                sum(sizes) - largest,
            )
        )
    return rows


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(3000), 3000)
    edges = [*itertools.pairwise(chain), *((9000, leaf) for leaf in range(5000, 7000))]
    actual_df = connected_components(
        make_graph(spark, edges), remainder_arcs=100
    ).select("id", "component", "component_size")
    assert_same_rows(
        actual_df,
        [(v, 0, 3000) for v in chain]
        + [(v, 5000, 2001) for v in [9000, *range(5000, 7000)]],
    )


def test_articulation_points_of_components_too_large_for_a_task(spark):
    edges = [
        edge
        for i in range(30)
        for edge in generate_sparse_edges(range(100 * i, 100 * i + 30), 25 + i, i)
    ]
    edges += [
        *itertools.pairwise(range(5000, 5200)),
        (5050, 5150),
        (7000, 7001),
        (7001, 7002),
    ]
    assert_same_rows(
        articulation_points(make_graph(spark, edges), arcs_per_task=4),
        expected_articulation(edges),
    )


def test_closeness_of_krackhardt_kite(spark, tmp_path):
    # Krackhardt's kite, the textbook centrality example. Each line lists a vertex and neighbours that sort after it.
    kite = "A B C D\nB D E\nC D F H\nD E F G\nE F G\nF G H\nH I\nI J\nB C\n"
    path = f"{write_files(tmp_path, {'kite.txt': kite})}/kite.txt"
    scores_df = graphs.graph_closeness(
        spark, path, f"{tmp_path}/out", edge_format="adjacency", id_type="string"
    )
    distance_sums = {
        "A": 18,
        "B": 17,
        "C": 14,
        "D": 15,
        "E": 17,
        "F": 14,
        "G": 18,
        "H": 15,
        "I": 21,
        "J": 29,
    }
    assert_same_rows(
        scores_df,
        [(vertex, 9, total, 1 / total) for vertex, total in distance_sums.items()],
    )
    lines = read_output_lines(
        get_latest_run(spark, f"{tmp_path}/out").path("closeness.csv")
    )
    assert "".join(line[0] for line in lines if line != "id,closeness") == "CFDHBEAGIJ"


def test_closeness_with_sources_split_across_tasks(spark):
    edges = generate_sparse_edges(range(1500), 3000, 1) + list(
        itertools.pairwise(range(1499, 1700))
    )
    assert_same_rows(closeness(make_graph(spark, edges)), expected_closeness(edges))


def test_closeness_of_components_too_large_for_a_task(spark, monkeypatch):
    monkeypatch.setattr(distances, "WORDS_PER_WAVE", 2)
    monkeypatch.setattr(distances, "WAVE_ROWS_PER_CORE", 0)
    edges = (
        generate_sparse_edges(range(150), 900, 2)
        + generate_sparse_edges(range(200, 220), 60, 3)
        + [(300, 301), (302, 302)]
    )
    assert_same_rows(
        closeness(make_graph(spark, edges), arcs_per_task=10), expected_closeness(edges)
    )


def test_landmark_distances_in_components_too_large_for_a_task(spark):
    edges = generate_sparse_edges(range(60), 200, 4) + [(100, 101)]
    landmarks = [0, 1, 101]
    reversed_graph = {
        vertex: {src for src, dst in edges if dst == vertex}
        for vertex in build_adjacency(edges)
    }
    landmarks_df = spark.createDataFrame(
        [(landmark,) for landmark in landmarks], "id bigint"
    )
    actual_df = distances.compute_landmark_distances(
        spark.createDataFrame(edges, EDGES_SCHEMA), landmarks_df, arcs_per_task=10
    )
    assert_same_rows(
        actual_df,
        [
            (landmark, *pair)
            for landmark in landmarks
            for pair in bfs_distances(reversed_graph, landmark).items()
        ],
    )


def test_long_chains_in_large_components_are_traversed_with_shortcuts(
    spark, monkeypatch
):
    monkeypatch.setattr(frontiers, "PLAIN_HOPS", 2)
    edges = (
        generate_sparse_edges(range(20), 150, 6)
        + list(itertools.pairwise(range(19, 700)))
        + [(699, 0), (300, 5), (7, 500)]
    )
    reversed_graph = {
        vertex: {src for src, dst in edges if dst == vertex} for vertex in range(700)
    }
    landmarks_df = spark.createDataFrame([(3,), (450,)], "id bigint")
    actual_df = distances.compute_landmark_distances(
        spark.createDataFrame(edges, EDGES_SCHEMA), landmarks_df, arcs_per_task=10
    )
    assert_same_rows(
        actual_df,
        [
            (landmark, *pair)
            for landmark in (3, 450)
            for pair in bfs_distances(reversed_graph, landmark).items()
        ],
    )
    edges_with_cycle = edges[:200] + [(30, 50)]
    assert_same_rows(
        closeness(make_graph(spark, edges_with_cycle), arcs_per_task=10),
        expected_closeness(edges_with_cycle),
    )


def test_hub_adjacency_list_can_be_chunked(spark):
    chunks_df = structure.build_adjacency_lists(
        make_graph(spark, [(0, leaf) for leaf in range(1, 501)]).pairs, piece_size=50
    )
    assert max(len(neighbours) for _, neighbours in collect_tuples(chunks_df)) < 100
    assert dict(collect_tuples(structure.merge_adjacency_chunks(chunks_df)))[0] == list(
        range(1, 501)
    )


def test_subgraph_and_edge_lookup(spark):
    graph = make_graph(spark, [(1, 2), (2, 3), (3, 4), (4, 4)])
    subgraph = structure.build_induced_subgraph(
        graph, spark.createDataFrame([(1,), (2,), (4,), (9,)], "id bigint")
    )
    assert_same_rows(subgraph.degrees, [(1, 1), (2, 1), (4, 0)])
    flagged_df = structure.with_edge_flag(
        graph, spark.createDataFrame([(2, 1), (1, 3), (4, 4)], EDGES_SCHEMA)
    )
    assert_same_rows(flagged_df, [(2, 1, True), (1, 3, False), (4, 4, False)])


def test_vertex_names_are_compared_and_written_verbatim(spark, tmp_path):
    # Synthetic contacts: a four-vertex chain with easily conflated names, an isolated vertex and two malformed lines.
    csv_text = 'Ann, Ann\n Ann,"Bo, ""B"""\n"Bo, ""B""",007\n007,"Bo, ""B"""\n7,7\n,Cy\n"",Cy\n'
    data_dir = write_files(tmp_path / "in", {"contacts.csv": csv_text})
    actual_df = graphs.graph_named_vertices(
        spark, data_dir, f"{tmp_path}/out", edge_list=f"{data_dir}/contacts.csv"
    )
    endpoint_rows = [(name, 0, 3, 6, 1 / 6) for name in ("Ann", "007")]
    cut_vertices = [" Ann", 'Bo, "B"']
    assert_same_rows(
        actual_df,
        [
            *endpoint_rows,
            *((name, 1, 3, 4, 0.25) for name in cut_vertices),
            ("7", 0, 0, 0, None),
        ],
    )
    run = get_latest_run(spark, f"{tmp_path}/out")
    for name, expected in (
        ("articulation_points.csv", cut_vertices),
        ("closeness.csv", [*cut_vertices, "007", "Ann", "7"]),
    ):
        assert [
            row[0]
            for row in csv.reader(read_output_lines(run.path(name)))
            if row[0] != "name"
        ] == expected
    graph = build_simple_graph(
        read_contacts(spark, data_dir, f"{data_dir}/contacts.csv")
    )
    join_based_df = articulation_points(graph, arcs_per_task=2)
    assert (
        sorted(name for name, flag in collect_tuples(join_based_df) if flag)
        == cut_vertices
    )


def test_named_vertices_match_reference_on_sample_data(spark, sample):
    graph = build_adjacency(
        (src or None, dst or None)
        for _, src, dst in read_input_rows(sample, "contact_edges")
    )
    expected = []
    for name, neighbours in graph.items():
        path_lengths = bfs_distances(graph, name)
        is_cut_vertex = len(component_sizes(graph, neighbours, name)) > 1
        total = sum(path_lengths.values())
        expected.append(
            (
                name,
                int(is_cut_vertex),
                len(path_lengths) - 1,
                total,
                1 / total if total else None,
            )
        )
    assert_same_rows(graphs.graph_named_vertices(spark, sample), expected)


def test_random_graphs_with_extreme_parameters(spark):
    complete_edges = [(b, a) for a, b in itertools.combinations(range(7), 2)]
    assert_same_rows(generate_gnp_edges(spark, 7, 1.0), complete_edges)
    assert_same_rows(generate_gnm_edges(spark, 7, 21), complete_edges)
    assert generate_gnp_edges(spark, 7, 0.0).count() == 0
    assert (
        abs(generate_gnp_edges(spark, 10**6, 10**-6).distinct().count() - 500_000)
        < 4000
    )
    with pytest.raises(ValueError, match="cannot have"):
        generate_gnm_edges(spark, 7, 22)
