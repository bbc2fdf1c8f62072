"""Articulation points: the vertices whose removal disconnects their component.

Components that fit in one task use a linear-time, in-memory depth-first search. Larger ones use the algorithm of Tarjan
and Vishkin (1985), which needs only joins and a logarithmic number of passes, regardless of path length.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from insightmill.operators.graph.biconnected import build_labelled_forest
from insightmill.operators.graph.blocks import (
    ARCS_PER_TASK,
    Adjacency,
    split_components,
)
from insightmill.operators.graph.components import MAX_IN_MEMORY_ARCS
from insightmill.operators.graph.structure import Graph
from insightmill.operators.joins import map_blocks
from insightmill.storage.scratch import materialize


def _find_cut_vertices_in_memory(arcs: pa.Table) -> pa.Table:
    """Find cut vertices by counting each vertex's biconnected components with a depth-first search.

    A vertex has one for its parent edge, plus one per child whose subtree has no back edge above that vertex.
    """
    graph = Adjacency.of(arcs)
    offsets = graph.starts.tolist()
    targets = graph.targets.tolist()
    n = len(graph.ids)
    cursor = offsets[:-1]
    depth = [0] * n
    lowpoint = [0] * n
    component_counts = [1] * n
    for root in range(n):
        if depth[root]:
            continue
        stack, depth[root], component_counts[root] = [root], 1, 0
        while stack:
            vertex = stack[-1]
            if cursor[vertex] < offsets[vertex + 1]:
                neighbour = targets[cursor[vertex]]
                cursor[vertex] += 1
                if not depth[neighbour]:
                    stack.append(neighbour)
                    depth[neighbour] = lowpoint[neighbour] = len(stack)
                lowpoint[vertex] = min(lowpoint[vertex], depth[neighbour])
            elif stack.pop() != root:
                parent = stack[-1]
                lowpoint[parent] = min(lowpoint[parent], lowpoint[vertex])
                component_counts[parent] += lowpoint[vertex] >= depth[parent]
    return pa.table({"id": graph.ids.filter([count > 1 for count in component_counts])})


def _find_cut_vertices_with_joins(
    arcs: DataFrame, roots: DataFrame, max_in_memory_arcs: int
) -> DataFrame:
    """Return the vertices whose tree edges belong to more than one biconnected component."""
    tree_edges = build_labelled_forest(arcs, roots, max_in_memory_arcs).filter(
        "parent IS NOT NULL"
    )
    endpoints = tree_edges.select(explode(array("id", "parent")).alias("id"), "label")
    return (
        endpoints.groupBy("id")
        .agg((F.min("label") != F.max("label")).alias("cut"))
        .filter("cut")
        .select("id")
    )


def articulation_points(graph: Graph, arcs_per_task: int = ARCS_PER_TASK) -> DataFrame:
    """Return every vertex ``id`` with an ``articulation`` flag (1 or 0)."""
    split = split_components(graph, arcs_per_task)
    block_arcs = graph.arcs.join(
        split.small.select(col("id").alias("src"), split.block()), "src"
    )
    cut_vertices = map_blocks(
        block_arcs, split.blocks, _find_cut_vertices_in_memory, f"id {graph.id_type}"
    )
    if split.large is not None:
        arcs = materialize(
            graph.arcs.join(split.large.selectExpr("id AS src"), "src", "left_semi")
        )
        roots = split.large.filter("id = component").select("id")
        cut_vertices = cut_vertices.unionByName(
            _find_cut_vertices_with_joins(
                arcs, roots, min(arcs_per_task, MAX_IN_MEMORY_ARCS)
            )
        )
    flags = graph.degrees.select("id").join(
        cut_vertices.withColumn("articulation", lit(1)), "id", "left"
    )
    return flags.fillna(0, ["articulation"])
