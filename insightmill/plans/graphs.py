"""Graph jobs: size, degrees, connected components, articulation points, centrality, random walks and random baselines.

If ``edge_format`` is set (see ``sources.graphs``), ``data`` is the path to an edge file instead of a data directory,
and ``id_type`` may be ``string`` for named vertices.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, get, size

from insightmill.operators.graph import distances, structure
from insightmill.operators.graph.articulation import articulation_points
from insightmill.operators.graph.closeness import closeness
from insightmill.operators.graph.components import connected_components
from insightmill.operators.graph.labels import DistanceLabels
from insightmill.operators.graph.power_law import fit_power_laws
from insightmill.operators.graph.random_graphs import (
    RandomGraph,
    compute_degree_histograms,
    generate_graphs,
    count_possible_edges,
)
from insightmill.operators.graph.removal import compute_removal_impact
from insightmill.operators.graph.structure import (
    compute_degree_distribution,
    build_simple_graph,
)
from insightmill.operators.graph.walks import WalkSampler
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_row_number
from insightmill.session import run_concurrently
from insightmill.sources.graphs import (
    read_adjacency_lines,
    read_contacts,
    read_edges,
    write_adjacency_lines,
)
from insightmill.sources.members import read_members
from insightmill.storage.files import base_name, literal
from insightmill.storage.runs import get_latest_run, job_run
from insightmill.storage.scratch import materialize

# Baseline graphs whose size does not depend on the input graph.
FIXED_BASELINES = (
    RandomGraph("gnp1", 100, p=0.05),
    RandomGraph("gnp2", 2000, p=0.01),
    RandomGraph("gnm1", 100, m=1000),
    RandomGraph("gnm2", 1000, m=100_000),
)


def graph_size_report(
    spark: SparkSession,
    data: str,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Profile an edge list: count its rows, malformed rows, self-loops, and distinct vertices and edges."""
    return structure.build_size_report(read_edges(spark, data, edge_format, id_type))


def graph_simple_edges(
    spark: SparkSession,
    data: str,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops, with occurrence counts per direction."""
    return structure.count_edge_occurrences(
        read_edges(spark, data, edge_format, id_type)
    )


def _with_degree(adjacency_lists: DataFrame) -> DataFrame:
    return adjacency_lists.withColumn("degree", size("neighbours").cast("bigint"))


def graph_adjacency_lists(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
    piece_size: int | None = None,
) -> DataFrame:
    """Convert edges or sparse matrix entries to ``adjacency`` files and read back each vertex's neighbours.

    Writes one line per vertex, unless ``piece_size`` is set to split high-degree vertices across several lines.
    """
    graph = build_simple_graph(
        read_edges(spark, data, edge_format, id_type), stored=piece_size is not None
    )
    with job_run(spark, output) as run:
        write_adjacency_lines(
            structure.build_adjacency_lists(graph.pairs, piece_size),
            run.path("adjacency"),
        )
        lines = read_adjacency_lines(spark, run.path("adjacency"), graph.id_type)
        return _with_degree(
            lines if piece_size is None else structure.merge_adjacency_chunks(lines)
        )


def graph_induced_subgraph(
    spark: SparkSession, data: str, *, vertices: str | None = None
) -> DataFrame:
    """Return the adjacency lists of the subgraph induced by a set of vertices.

    ``vertices`` is the path to a Parquet table with an ``id`` column. Defaults to the members with the first trait.
    """
    if vertices:
        selected_vertices = spark.read.parquet(literal(vertices))
    else:
        selected_vertices = (
            read_members(spark, data)
            .filter(get("traits", 0) == 1)
            .selectExpr("member_id AS id")
        )
    subgraph = structure.build_induced_subgraph(
        build_simple_graph(read_edges(spark, data), stored=False), selected_vertices
    )
    return _with_degree(structure.build_adjacency_lists(subgraph.pairs))


def graph_edge_lookup(
    spark: SparkSession, data: str, *, pairs: str | None = None
) -> DataFrame:
    """Return whether each pair of vertices is adjacent, along with the degree of both vertices.

    ``pairs`` is the path to a Parquet table with ``id`` and ``other_id`` columns. By default, each member with a
    district is paired with the lowest member id in that district.
    """
    if pairs:
        query_pairs = spark.read.parquet(literal(pairs))
    else:
        members = (
            read_members(spark, data)
            .filter("district_id IS NOT NULL")
            .withColumnRenamed("member_id", "id")
        )
        query_pairs = join_aggregate(
            members,
            members.groupBy("district_id").agg(F.min("id").alias("other_id")),
            "district_id",
        )
    graph = build_simple_graph(read_edges(spark, data))
    return structure.with_edge_flag_and_degrees(
        graph, query_pairs.selectExpr("id AS src", "other_id AS dst")
    ).selectExpr(
        "src AS id",
        "dst AS other_id",
        "has_edge",
        "src_degree AS degree",
        "dst_degree AS other_degree",
    )


def graph_district_subgraphs(spark: SparkSession, data: str) -> DataFrame:
    """Split the graph by district: list each member's neighbours in the same district and count those outside it."""
    districts = (
        read_members(spark, data)
        .filter("district_id IS NOT NULL")
        .selectExpr("member_id AS id", "district_id")
    )
    return structure.build_group_subgraphs(
        build_simple_graph(read_edges(spark, data), stored=False),
        districts,
        "district_id",
    )


def graph_degree_distribution(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Count the vertices of each degree.

    Writes the counts to a CSV named after the input, quarantines ``broken_lines`` and reports the graph's size.
    """
    edges = read_edges(spark, data, edge_format, id_type)
    input_name = (
        re.sub(r"\W+", "_", base_name(data).partition(".")[0])
        if edge_format
        else "friend_edges"
    )
    degrees = build_simple_graph(edges, stored=False).degrees
    with job_run(spark, output) as run:
        distribution, size_report, _ = run_concurrently(
            spark,
            lambda: materialize(compute_degree_distribution(degrees)),
            structure.build_size_report(edges).first,
            lambda: run.set_aside(
                "broken_lines", edges.filter(~structure.has_both_endpoints())
            ),
        )
        run.note(
            listed_edges=size_report.listed_rows,
            vertices=size_report.vertices,
            undirected_edges=size_report.undirected_edges,
        )
        run.write_csv(f"{input_name}.csv", distribution.orderBy("degree"))
        return distribution


def graph_power_law_fit(
    spark: SparkSession,
    data: str,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Test for a scale-free network: fit power laws to the vertex degrees and to the vertex counts per degree."""
    graph = build_simple_graph(
        read_edges(spark, data, edge_format, id_type), stored=False
    )
    unpivot_expr = "stack(2, 'degree', degree, vertices, 'count', vertices, 1L) AS (series, value, times)"
    unpivoted = compute_degree_distribution(graph.degrees).selectExpr(unpivot_expr)
    return fit_power_laws(
        unpivoted.groupBy("series", "value").agg(F.sum("times").alias("frequency"))
    )


def graph_components(
    spark: SparkSession,
    data: str,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Return each vertex's connected component, labelled by its lowest vertex id, and the component's size."""
    graph = build_simple_graph(read_edges(spark, data, edge_format, id_type))
    return connected_components(graph).select("id", "component", "component_size")


def graph_articulation_points(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Flag the vertices that alone hold the network together, and write them to ``articulation_points.csv``."""
    flags = materialize(
        articulation_points(
            build_simple_graph(read_edges(spark, data, edge_format, id_type))
        )
    )
    with job_run(spark, output) as run:
        run.write_csv("articulation_points.csv", flags.filter("articulation = 1"))
        return flags


def _id_is_in(vertex_ids: Sequence[str]) -> Column:
    return col("id").cast("string").isin(*map(str, vertex_ids))


def graph_hub_removal(
    spark: SparkSession,
    data: str,
    *,
    vertices: Sequence[str] = (),
    hubs: int = 10,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Measure the connectivity impact of removing each of ``vertices``, by default the top ``hubs`` by degree."""
    graph = build_simple_graph(read_edges(spark, data, edge_format, id_type))
    if vertices:
        return compute_removal_impact(
            graph, graph.degrees.filter(_id_is_in(vertices)).collect()
        )
    return compute_removal_impact(
        graph, graph.degrees.orderBy(desc("degree"), "id").take(hubs)
    )


def graph_landmark_distances(
    spark: SparkSession,
    data: str,
    *,
    landmarks: Sequence[str] = (),
    most_linked: int = 10,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Compute directed hop distances to ``landmarks``, by default the top ``most_linked`` vertices by in-degree."""
    edges = read_edges(spark, data, edge_format, id_type)
    if landmarks:
        endpoints = edges.select(explode(array("src", "dst")).alias("id"))
        landmark_ids = endpoints.filter(_id_is_in(landmarks)).distinct()
    else:
        in_degrees = (
            edges.filter("src != dst")
            .distinct()
            .groupBy(col("dst").alias("id"))
            .count()
        )
        landmark_ids = (
            in_degrees.orderBy(desc("count"), "id").limit(most_linked).select("id")
        )
    return distances.compute_landmark_distances(edges, materialize(landmark_ids))


def _build_district_ring_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with the next one by id in their district, wrapping around. Null districts form one group."""
    members = members.selectExpr("member_id AS id", "struct(district_id) AS district")
    numbered = with_row_number(members, "place", ["district", "id"])
    successors = numbered.selectExpr("district", "place - 1 AS place", "id AS next")
    first_members = members.groupBy("district").agg(F.min("id").alias("first"))
    joined = join_aggregate(
        numbered.join(successors, ["district", "place"], "left"),
        first_members,
        "district",
    )
    return joined.selectExpr("id", "coalesce(next, first) AS other_id")


def graph_pair_distances(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    pairs: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Return the exact shortest-path distance in hops for each vertex pair, or null if no path exists.

    ``pairs`` is the path to a Parquet table with ``id`` and ``other_id`` columns. By default, each member is paired
    with the next one in their district. Writes the distance ``labels`` and reports their sizes, unless ``labels``
    points to the output of a previous run, in which case the graph is not read.
    """
    query_pairs = (
        spark.read.parquet(literal(pairs))
        if pairs
        else _build_district_ring_pairs(read_members(spark, data))
    )
    if labels:
        return DistanceLabels(
            get_latest_run(spark, labels).read_table("labels")
        ).distances(query_pairs)
    computed_labels = DistanceLabels.of(build_simple_graph(read_edges(spark, data)))
    with job_run(spark, output) as run:
        saved_labels = DistanceLabels(
            run.write_table("labels", computed_labels.entries)
        )
        run.note(passes=computed_labels.passes, **saved_labels.sizes())
    return saved_labels.distances(query_pairs)


def graph_closeness(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Compute every vertex's exact closeness and write them, most central first, to ``closeness.csv``."""
    scores = materialize(
        closeness(build_simple_graph(read_edges(spark, data, edge_format, id_type)))
    )
    with job_run(spark, output) as run:
        run.write_csv(
            "closeness.csv",
            scores.select("id", "closeness").orderBy(desc("closeness"), "id"),
        )
        return scores


def graph_named_vertices(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    edge_list: str | None = None,
) -> DataFrame:
    """Compute articulation points and exact closeness centrality for a contact graph keyed by person name.

    Reads contacts from the CSV file ``edge_list`` if given, otherwise from the data directory. Writes
    ``articulation_points.csv`` and ``closeness.csv``, the latter sorted by descending closeness.
    """
    graph = build_simple_graph(read_contacts(spark, data, edge_list))
    flags, scores = run_concurrently(
        spark, partial(articulation_points, graph), partial(closeness, graph)
    )
    people = materialize(flags.join(scores, "id").withColumnRenamed("id", "name"))
    with job_run(spark, output) as run:
        run.write_csv(
            "articulation_points.csv",
            people.filter("articulation = 1").select("name").orderBy("name"),
        )
        run.write_csv(
            "closeness.csv",
            people.select("name", "closeness").orderBy(desc("closeness"), "name"),
        )
        return people


def graph_closeness_approx(
    spark: SparkSession,
    data: str,
    *,
    pivots: int = distances.PIVOTS,
    seed: int = 0,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Estimate closeness centrality from a fixed number of ``pivots`` per component, for very large graphs."""
    return distances.estimate_closeness(
        build_simple_graph(read_edges(spark, data, edge_format, id_type)), pivots, seed
    )


def graph_restart_walks(
    spark: SparkSession,
    data: str,
    *,
    walks: int = 10,
    length: int = 40,
    restart: float = 0.15,
    seed: int = 0,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Sample random walks with restart from every vertex."""
    graph = build_simple_graph(read_edges(spark, data, edge_format, id_type))
    return WalkSampler(graph, length, restart, seed).walks(range(walks))


def graph_stitched_walks(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    walks: int = 10,
    length: int = 40,
    restart: float = 0.15,
    seed: int = 0,
    segment_length: int | None = None,
) -> DataFrame:
    """Sample walks like ``graph_restart_walks`` without broadcasting the graph, for very large graphs.

    Writes the ``walks`` table and reports the number of sequential joins required.
    """
    sampler = WalkSampler(
        build_simple_graph(read_edges(spark, data)),
        length,
        restart,
        seed,
        0,
        segment_length,
    )
    with job_run(spark, output) as run:
        walk_paths = run.write_table(
            "walks", sampler.walks(range(walks)), walks=count("*")
        )
        run.note(joins=sampler.joins)
        return walk_paths


def _build_baseline_graphs(spark: SparkSession, data: str) -> list[RandomGraph]:
    size_report = structure.build_size_report(read_edges(spark, data)).first()
    n = size_report.vertices - size_report.lone_vertices
    m = size_report.undirected_edges
    density = m / max(count_possible_edges(n), 1)
    return [
        *FIXED_BASELINES,
        RandomGraph("gnp_matched", n, p=density),
        RandomGraph("gnm_matched", n, m=m),
    ]


def random_graph_edges(
    spark: SparkSession,
    data: str,
    *,
    n: int | None = None,
    p: float | None = None,
    m: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate random graphs as adjacency lists: two matching the input graph's size and four of fixed size.

    Given ``n``, generate one graph with that many vertices and edge probability ``p`` or exactly ``m`` edges instead.
    """
    pairs = generate_graphs(
        spark,
        (
            _build_baseline_graphs(spark, data)
            if n is None
            else [RandomGraph("custom", n, p, m)]
        ),
        seed,
    )
    return pairs.groupBy("graph_name", col("src").alias("id")).agg(
        structure.collect_neighbours()
    )


def random_graph_degree_study(
    spark: SparkSession, data: str, output: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Compute degree distributions of random baselines: two matching the input graph's size and four of fixed size.

    Writes each distribution to a CSV named after its graph and reports its power-law exponent.
    """
    baselines = _build_baseline_graphs(spark, data)
    graph_names = [graph.name for graph in baselines]
    directed_edges = generate_graphs(spark, baselines, seed).filter("src != dst")
    degrees = directed_edges.groupBy("graph_name", "src").agg(
        count("*").alias("degree")
    )
    distributions = materialize(compute_degree_distribution(degrees, "graph_name"))
    with job_run(spark, output) as run:

        def write_distribution(name: str) -> None:
            distribution = distributions.filter(col("graph_name") == name).select(
                "degree", "vertices"
            )
            run.write_csv(f"{name}.csv", distribution.orderBy("degree"))

        fits_df = fit_power_laws(distributions.toDF("series", "value", "frequency"))
        fit_rows, *_ = run_concurrently(
            spark,
            fits_df.collect,
            *(partial(write_distribution, name) for name in graph_names),
        )
        run.note(
            power_law_exponents=dict.fromkeys(graph_names)
            | {row.series: row.alpha for row in fit_rows}
        )
        return compute_degree_histograms(distributions, baselines)
