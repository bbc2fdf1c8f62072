"""Build a simple undirected graph from a raw edge list and run basic structural queries on it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lit,
    nullif,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from insightmill.operators.joins import join_aggregate
from insightmill.storage.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A simple undirected graph.

    ``pairs`` holds every edge once in each direction. Self-loops are not edges; they only mark that a vertex exists.
    """

    pairs: DataFrame

    @property
    def id_type(self) -> str:
        """The SQL type of the vertex ids."""
        return self.pairs.schema["src"].dataType.simpleString()

    @property
    def arcs(self) -> DataFrame:
        """``src`` and ``dst`` of every edge, in both directions."""
        return self.pairs.filter("src != dst")

    @property
    def degrees(self) -> DataFrame:
        """``id`` and ``degree`` of every vertex."""
        return self.pairs.groupBy(col("src").alias("id")).agg(
            count_if(expr("src != dst")).alias("degree")
        )


def has_both_endpoints() -> Column:
    """Return a predicate that is true when both ``src`` and ``dst`` are non-null."""
    return col("src").isNotNull() & col("dst").isNotNull()


def add_reverse_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit every edge and its reverse in one pass, with ``forward`` marking the original direction."""
    both_directions_expr = "inline(array(struct(src, dst, true AS forward), struct(dst AS src, src AS dst, false AS forward)))"
    return edges.selectExpr(both_directions_expr, *extra_columns)


def build_self_loops(vertices: DataFrame) -> DataFrame:
    """Return a self-loop for every ``id``."""
    return vertices.selectExpr("id AS src", "id AS dst")


def build_simple_graph(
    edges: DataFrame, vertices: DataFrame | None = None, stored: bool = True
) -> Graph:
    """Build a graph from an edge list: drop rows with a null endpoint, add reverse edges and deduplicate.

    ``vertices`` adds ids that may be isolated. Pass ``stored=False`` to skip materializing a graph read only once.
    """
    pairs = add_reverse_edges(edges.filter(has_both_endpoints())).drop("forward")
    pairs = (
        pairs if vertices is None else pairs.unionByName(build_self_loops(vertices))
    ).distinct()
    return Graph(materialize(pairs) if stored else pairs)


def count_edge_occurrences(edges: DataFrame) -> DataFrame:
    """Count how often each ordered pair of neighbours occurs as given (``listed``) and reversed (``listed_reversed``)."""
    return (
        add_reverse_edges(edges.filter("src != dst"))
        .groupBy("src", "dst")
        .agg(
            count_if("forward").alias("listed"),
            count_if(~col("forward")).alias("listed_reversed"),
        )
    )


def build_size_report(edges: DataFrame) -> DataFrame:
    """Return one row counting an edge list's rows, data quality issues, vertices and edges, using a single scan."""
    pairs = (
        add_reverse_edges(edges)
        .groupBy("src", "dst")
        .agg(count_if("forward").alias("listed"))
    )
    is_edge = col("src") != col("dst")
    vertex_stats = pairs.groupBy("src").agg(
        F.sum("listed").alias("listed"),
        F.sum(when(~has_both_endpoints(), col("listed"))).alias("broken"),
        F.sum(when(~is_edge, col("listed"))).alias("loops"),
        count_if(is_edge & (col("listed") > 0)).alias("out_degree"),
        count_if(is_edge).alias("degree"),
        bool_or(has_both_endpoints()).alias("is_vertex"),
    )
    metrics = {
        "listed_rows": F.sum("listed"),
        "broken_rows": F.sum("broken"),
        "loop_rows": F.sum("loops"),
        "vertices": count_if("is_vertex"),
        "lone_vertices": count_if(col("is_vertex") & (col("degree") == 0)),
        "directed_edges": F.sum("out_degree"),
        "undirected_edges": expr("sum(degree) div 2"),
        "max_degree": F.max("degree"),
    }
    return vertex_stats.agg(
        *(coalesce(value, lit(0)).alias(name) for name, value in metrics.items())
    )


def compute_degree_distribution(degrees: DataFrame, *group_columns: str) -> DataFrame:
    """Count the ``vertices`` with each positive ``degree``."""
    return (
        degrees.filter("degree > 0")
        .groupBy(*group_columns, "degree")
        .agg(count("*").alias("vertices"))
    )


def collect_neighbours() -> Column:
    """Return an aggregate expression that collects a vertex's sorted ``neighbours`` from its pairs."""
    return sort_array(collect_list(nullif("dst", "src"))).alias("neighbours")


def build_adjacency_lists(pairs: DataFrame, piece_size: int | None = None) -> DataFrame:
    """Return one row per vertex with its ``id`` and sorted ``neighbours``.

    For hubs too large for one row, set ``piece_size`` to split their lists into chunks of about that many neighbours.
    """
    if piece_size is None:
        return pairs.groupBy(col("src").alias("id")).agg(collect_neighbours())
    hubs = (
        pairs.groupBy("src")
        .agg(ceil(count("*") / piece_size).alias("pieces"))
        .filter("pieces > 1")
    )
    return (
        join_aggregate(pairs, hubs, "src", "left")
        .groupBy(col("src").alias("id"), pmod(xxhash64("dst"), "pieces").alias("piece"))
        .agg(collect_neighbours())
        .drop("piece")
    )


def merge_adjacency_chunks(chunks: DataFrame) -> DataFrame:
    """Merge adjacency list chunks into one row per ``id`` with deduplicated, sorted ``neighbours``."""
    neighbours = sort_array(
        array_distinct(array_compact(flatten(collect_list("neighbours"))))
    )
    return chunks.groupBy("id").agg(neighbours.alias("neighbours"))


def with_endpoint_attributes(
    edges: DataFrame, vertices: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given vertex columns onto both endpoints of every edge, as ``src_NAME`` and ``dst_NAME``."""
    for endpoint in ("src", "dst"):
        attributes = vertices.selectExpr(
            f"id AS {endpoint}", *(f"{name} AS {endpoint}_{name}" for name in columns)
        )
        edges = edges.join(attributes, endpoint, how)
    return edges


def build_induced_subgraph(graph: Graph, vertices: DataFrame) -> Graph:
    """Return the subgraph induced by the ``id`` values in ``vertices``, ignoring ids that are not in the graph."""
    selected_vertices = vertices.select("id").distinct().withColumn("chosen", lit(True))
    annotated_pairs = with_endpoint_attributes(
        graph.pairs, materialize(selected_vertices), "chosen", how="left"
    ).filter("src_chosen")
    return Graph(
        annotated_pairs.selectExpr("src", "if(dst_chosen, dst, src) AS dst").distinct()
    )


def with_edge_flag(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add a ``has_edge`` column to ``candidates`` indicating whether ``src`` and ``dst`` are adjacent."""
    flagged = candidates.join(
        graph.arcs.withColumn("has_edge", lit(True)), ["src", "dst"], "left"
    )
    return flagged.fillna(False, ["has_edge"])


def with_edge_flag_and_degrees(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add ``has_edge``, ``src_degree`` and ``dst_degree`` columns. Ids that are not in the graph get degree 0."""
    with_degrees = with_endpoint_attributes(
        with_edge_flag(graph, candidates),
        materialize(graph.degrees),
        "degree",
        how="left",
    )
    return with_degrees.fillna(0, ["src_degree", "dst_degree"])


def build_group_subgraphs(
    graph: Graph, groups: DataFrame, group_column: str
) -> DataFrame:
    """List in-group ``neighbours`` and count those ``outside`` for each vertex in ``groups`` (``id``, ``group_column``)."""
    annotated_pairs = with_endpoint_attributes(
        graph.pairs, groups, group_column, how="left"
    ).filter(f"src_{group_column} IS NOT NULL")
    is_same_group = col(f"src_{group_column}").eqNullSafe(col(f"dst_{group_column}"))
    return (
        annotated_pairs.withColumn("dst", when(is_same_group, col("dst")))
        .groupBy(col("src").alias("id"), col(f"src_{group_column}").alias(group_column))
        .agg(collect_neighbours(), count_if(~is_same_group).alias("outside"))
    )
