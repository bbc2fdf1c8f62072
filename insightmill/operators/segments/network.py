"""Build the attributed social network and compute statistics for its segments."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    size,
    when,
)

from insightmill.functions.vectors import (
    all_finite,
    divide_vector,
    dot,
    l2_normalize,
    vector_sum,
)
from insightmill.operators.graph.structure import (
    build_simple_graph,
    with_endpoint_attributes,
)
from insightmill.operators.joins import join_aggregate, limit_auto_broadcast
from insightmill.session import run_concurrently
from insightmill.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

TRAIT_COUNT = 48


def validate_members(members: DataFrame, width: int = TRAIT_COUNT) -> DataFrame:
    """Return each member's ``id``, ``district_id``, ``traits`` and L2-normalised trait ``vector``.

    The last two are null unless the traits are valid: ``width`` finite values that are not all zero.
    """
    is_non_zero = (array_max("traits") != 0) | (array_min("traits") != 0)
    valid_traits = when(
        (size("traits") == width) & all_finite("traits") & is_non_zero, col("traits")
    )
    validated = members.select(
        col("member_id").alias("id"), "district_id", valid_traits.alias("traits")
    )
    return validated.withColumn("vector", l2_normalize("traits"))


@dataclass(frozen=True)
class Network:
    """A graph of ``vertices`` (``id``, ``traits``, ``vector``) and symmetric ``arcs`` (``src``, ``dst``, ``weight``)."""

    vertices: DataFrame
    arcs: DataFrame
    width: int
    total_degree: int

    def arcs_and_loops(self) -> DataFrame:
        """Return the arcs plus a zero-weight self-loop per vertex, so its own segment is always a candidate."""
        return self.arcs.unionByName(
            self.vertices.selectExpr("id AS src", "id AS dst", "0L AS weight")
        )

    def with_degrees(self) -> DataFrame:
        """Return the vertices with their weighted ``degree``."""
        degrees = self.arcs.groupBy(col("src").alias("id")).agg(
            F.sum("weight").alias("degree")
        )
        return self.vertices.join(degrees, "id", "left").fillna(0, ["degree"])


def build_member_network(
    members: DataFrame, edges: DataFrame, width: int = TRAIT_COUNT
) -> Network:
    """Build the network of members and their friendships, dropping edges to non-members."""
    arcs = with_endpoint_attributes(
        build_simple_graph(edges, stored=False).arcs,
        members.selectExpr("member_id AS id"),
    )
    with limit_auto_broadcast(members.sparkSession):
        vertices, (arcs, arc_count) = run_concurrently(
            members.sparkSession,
            lambda: materialize(validate_members(members, width)),
            lambda: materialize_with_count(
                arcs.selectExpr("src", "dst", "1L AS weight")
            ),
        )
    return Network(vertices, arcs, width, arc_count)


def contract_network(network: Network, segments: DataFrame) -> Network:
    """Contract each of the ``segments`` (``id``, ``segment``) into a single vertex.

    Each vertex has its segment's ``members`` count and mean traits. Arc weights are summed per pair of segments.
    """
    totals = (
        network.vertices.join(segments, "id")
        .groupBy(col("segment").alias("id"))
        .agg(
            count("*").alias("members"),
            count("traits").alias("usable"),
            vector_sum("traits", network.width).alias("sum"),
        )
    )
    vertices = totals.select(
        "id",
        "members",
        divide_vector("sum", col("usable")).alias("traits"),
        l2_normalize("sum").alias("vector"),
    )
    inter_segment_arcs = with_endpoint_attributes(
        network.arcs, segments, "segment"
    ).filter("src_segment != dst_segment")
    arcs = inter_segment_arcs.groupBy(
        col("src_segment").alias("src"), col("dst_segment").alias("dst")
    ).agg(F.sum("weight").alias("weight"))
    vertices, (arcs, totals) = run_concurrently(
        vertices.sparkSession,
        lambda: materialize(vertices),
        lambda: materialize_with_metrics(arcs, weight=F.sum("weight")),
    )
    return Network(vertices, arcs, network.width, totals["weight"] or 0)


def segment_by_district(network: Network) -> DataFrame:
    """Segment the vertices by home district, returning ``id`` and ``segment``."""
    return network.vertices.filter("district_id IS NOT NULL").selectExpr(
        "id", "district_id AS segment"
    )


def compute_edge_similarity(network: Network) -> DataFrame:
    """Compute trait cosine ``similarity`` per edge (``src`` < ``dst``); null if either endpoint has invalid traits."""
    edges = with_endpoint_attributes(
        network.arcs.filter("src < dst"), network.vertices, "vector"
    )
    return edges.select(
        "src", "dst", "weight", dot("src_vector", "dst_vector").alias("similarity")
    )


def profile_segments(network: Network, segments: DataFrame) -> DataFrame:
    """Compute the size, degree sum, internal edges, modularity contribution and mean traits of each ``segment``."""
    totals = (
        network.with_degrees()
        .join(segments, "id")
        .groupBy("segment")
        .agg(
            count("*").alias("members"),
            F.sum("degree").alias("degree_sum"),
            count("traits").alias("usable"),
            vector_sum("traits", network.width).alias("sum"),
        )
    )
    inner_edges = with_endpoint_attributes(
        network.arcs.filter("src < dst"), segments, "segment"
    ).filter("src_segment = dst_segment")
    inner_edges = inner_edges.groupBy(col("src_segment").alias("segment")).agg(
        F.sum("weight").alias("inner_edges")
    )
    total_degree = nullif(lit(network.total_degree), lit(0))
    return (
        totals.join(inner_edges, "segment", "left")
        .fillna(0, ["inner_edges"])
        .select(
            "segment",
            "members",
            "degree_sum",
            "inner_edges",
            (
                2 * col("inner_edges") / total_degree
                - (col("degree_sum") / total_degree) ** 2
            ).alias("modularity"),
            divide_vector("sum", col("usable")).alias("mean_traits"),
        )
    )


def link_gain(network: Network) -> Column:
    """Return the modularity gain: ``links`` into a segment beyond those expected from ``degree`` and ``degree_sum``."""
    total_degree = max(network.total_degree, 1)
    return expr(
        f"(links - double(degree) * degree_sum / {total_degree}) / {total_degree}"
    )


def compute_move_gains(
    network: Network, segments: DataFrame, alpha: float
) -> DataFrame:
    """Compute the link and trait gains of each vertex ``id`` for its own ``segment`` and those of its neighbours.

    The sum of its cosines with a segment's members equals one dot product with the sum of their unit vectors.
    """
    vertices = materialize(network.with_degrees().select("id", "degree", "vector"))
    totals = (
        vertices.join(segments, "id")
        .groupBy("segment")
        .agg(
            count("*").alias("size"),
            F.sum("degree").alias("degree_sum"),
            vector_sum("vector", network.width).alias("sum"),
        )
    )
    adjacent_segments = network.arcs_and_loops().join(
        segments.withColumnRenamed("id", "dst"), "dst"
    )
    candidates = adjacent_segments.groupBy(col("src").alias("id"), "segment").agg(
        F.sum("weight").alias("links")
    )
    trait_gain = coalesce(dot("vector", "sum"), lit(0.0)) / col("size") ** 2
    gains = (
        join_aggregate(candidates, totals, "segment")
        .join(vertices, "id")
        .select(
            "id",
            "segment",
            "links",
            link_gain(network).alias("link_gain"),
            trait_gain.alias("trait_gain"),
        )
    )
    return gains.withColumn(
        "gain", alpha * col("link_gain") + (1 - alpha) * col("trait_gain")
    )
