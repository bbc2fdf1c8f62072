"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

In each pass, every vertex picks as its leader the vertex with the lowest hash among itself and its neighbours, and the
graph is contracted onto these leaders. This removes a constant fraction of the vertices regardless of topology, so the
number of passes is logarithmic even for a path graph.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    min_by,
    when,
)

from insightmill.functions.numbers import seeded_hash
from insightmill.operators.graph.structure import Graph, with_endpoint_attributes
from insightmill.operators.joins import join_aggregate
from insightmill.storage.scratch import materialize, materialize_with_count, release

# Switch to in-memory union-find once the contracted graph has at most this many arcs.
MAX_IN_MEMORY_ARCS = 400_000


def union_find(edges: pa.Table) -> tuple[dict, list[bool]]:
    """Return each vertex's root and, for each edge, whether it merged two disjoint sets. Edges must fit in memory."""
    parent, merge_flags = {}, []

    def find_root(vertex: object) -> object:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        src, dst = find_root(src), find_root(dst)
        merge_flags.append(src != dst)
        parent[src] = dst
    return {vertex: find_root(vertex) for vertex in parent}, merge_flags


def _label_components_in_memory(edges: pa.Table) -> pa.Table:
    roots, _ = union_find(edges)
    return pa.table(
        [pa.array(list(ids), edges["src"].type) for ids in (roots, roots.values())],
        ["id", "label"],
    )


def label_components(
    graph: Graph, remainder_arcs: int = MAX_IN_MEMORY_ARCS
) -> DataFrame:
    """Return each vertex's ``id``, ``degree`` and a ``label`` that uniquely identifies its connected component."""
    levels = []
    pairs, arc_count = graph.pairs, None
    while arc_count is None or arc_count > remainder_arcs:
        src_hash, dst_hash = (
            seeded_hash(len(levels), endpoint) for endpoint in ("src", "dst")
        )
        leaders = pairs.groupBy(col("src").alias("id")).agg(
            min_by(
                when(dst_hash < src_hash, col("dst")).otherwise(col("src")),
                least(src_hash, dst_hash),
            ).alias("leader"),
            count_if(expr("src != dst")).alias("degree"),
        )
        levels.append(materialize(leaders))
        contracted = with_endpoint_attributes(pairs, levels[-1], "leader").selectExpr(
            "src_leader AS src", "dst_leader AS dst"
        )
        previous_pairs, (pairs, arc_count) = pairs, materialize_with_count(
            contracted.filter("src != dst").distinct()
        )
        if previous_pairs is not graph.pairs:
            release(previous_pairs)

    schema = f"id {graph.id_type}, label {graph.id_type}"
    labels = (
        pairs.filter("src < dst")
        .groupBy()
        .applyInArrow(_label_components_in_memory, schema)
    )
    for leaders in reversed(levels):
        labels = join_aggregate(
            leaders, labels.selectExpr("id AS leader", "label"), "leader", "left"
        )
        labels = labels.select(
            "id", "degree", coalesce("label", "leader").alias("label")
        )
    labels = materialize(labels)
    release(pairs, *levels)
    return labels


def connected_components(
    graph: Graph, remainder_arcs: int = MAX_IN_MEMORY_ARCS
) -> DataFrame:
    """Return ``id``, ``degree``, ``component`` (its lowest id), ``component_size`` and ``component_arcs`` per vertex."""
    labels = label_components(graph, remainder_arcs)
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"),
        count("*").alias("component_size"),
        F.sum("degree").alias("component_arcs"),
    )
    return join_aggregate(labels, components, "label").drop("label")
