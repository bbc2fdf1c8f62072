"""Exact closeness centrality, searching only the cores of a graph (after Sarıyüce et al., 2017).

A shortest path crosses biconnected blocks in sequence, entering each at a fixed vertex. Within a block, a vertex can
therefore represent all the vertices that reach the block through it; their count is its *weight*. Moving along a
spanning tree edge changes the distance sum by the same amount as it changes the weighted sum within that edge's block.

Pendant trees and chains consist of bridges (single-edge blocks), where that delta follows from the subtree size.
Only the remaining blocks, the *cores*, are searched, each as a separate graph. The deltas are then accumulated as a
prefix sum over the tree's Euler tour, in one pass regardless of tree depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from insightmill.operators.graph import distances
from insightmill.operators.graph.biconnected import build_block_forest
from insightmill.operators.graph.blocks import (
    ARCS_PER_TASK,
    split_by_size,
    split_components,
)
from insightmill.operators.graph.components import MAX_IN_MEMORY_ARCS
from insightmill.operators.graph.structure import Graph, with_endpoint_attributes
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_running_totals
from insightmill.storage.scratch import materialize, release


def _split_arcs_by_block(
    graph: Graph, forest: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Relabel the arcs so that blocks are disjoint, giving each block's root vertex a separate odd id in that block.

    For a child-to-parent (``up``) arc, ``flow`` is the size of the child's subtree; for its reverse, it is negated.
    """
    annotated_arcs = with_endpoint_attributes(
        graph.arcs,
        forest.join(vertices, "id"),
        *forest.columns[1:],
        "component",
        "component_size",
    )
    return annotated_arcs.withColumn(
        "block", expr("if(src_enter > dst_enter, src_block, dst_block)")
    ).selectExpr(
        "block",
        "src_parent <=> dst AS up",
        "CASE WHEN src_parent = dst THEN src_size WHEN dst_parent = src THEN -dst_size ELSE 0 END AS flow",
        *(
            f"src_{name} AS {name}"
            for name in ("enter", "leave", "component", "component_size")
        ),
        "src AS id",
        *(
            f"if({endpoint}_block <=> block, 2 * {endpoint}_enter, 2 * block + 1) AS {endpoint}"
            for endpoint in ("src", "dst")
        ),
    )


def _sum_weighted_distances(arcs: DataFrame, arcs_per_task: int) -> DataFrame:
    """For each core vertex ``id``, compute the weighted ``sum`` of its distances to the vertices of that core."""
    weight = F.sum("flow") + pmod("id", lit(2)) * F.max("component_size")
    vertices = arcs.selectExpr(
        "src AS id", "block AS component", "flow", "component_size"
    ).groupBy("id", "component")
    vertices = vertices.agg(count("*").alias("degree"), weight.alias("weight"))
    block_arc_counts = arcs.groupBy(col("block").alias("component")).agg(
        count("*").alias("component_arcs")
    )
    split = split_by_size(
        join_aggregate(
            vertices, block_arc_counts.filter("component_arcs > 2"), "component"
        ),
        arcs_per_task,
    )

    # The search does not weight its sources, so emit each vertex as a source once per set bit of its weight.
    weight_bits_expr = "filter(transform(sequence(0, int(log2(weight))), bit -> weight & shiftleft(1L, bit)), part -> part > 0)"
    sources = split.vertices.selectExpr(f"explode({weight_bits_expr}) AS tag", "id")
    totals = distances.distance_totals(arcs.select("src", "dst"), sources, split)
    return materialize(
        totals.groupBy("id").agg(F.sum(col("tag") * col("distance_sum")).alias("sum"))
    )


def closeness(graph: Graph, arcs_per_task: int = ARCS_PER_TASK) -> DataFrame:
    """Compute each vertex's exact ``closeness`` = 1 / ``distance_sum`` over the other ``reachable`` vertices.

    The cost per core is vertices * edges / 64. Use ``estimate_closeness`` when that is too expensive.
    """
    split = split_components(graph, arcs_per_task)
    forest = build_block_forest(graph, split, MAX_IN_MEMORY_ARCS)
    arcs = materialize(_split_arcs_by_block(graph, forest, split.vertices))
    weighted_sums = _sum_weighted_distances(arcs, arcs_per_task)
    tree_edges = with_endpoint_attributes(
        arcs.filter("up"), weighted_sums, "sum", how="left"
    ).withColumns(
        {
            "below": expr("coalesce(src_sum, component_size - flow)"),
            "above": expr("coalesce(dst_sum, flow)"),
        }
    )

    # The tree root enters every block at that block's root. Its distance sum applies over its tree's entire tour.
    roots = tree_edges.groupBy(col("component").alias("id")).agg(
        expr("min(enter) * 2 - 1 AS enter"),
        expr("max(leave) * 2 + 1 AS leave"),
        expr("sum(if(enter = block, above, 0)) AS change"),
    )
    deltas = tree_edges.selectExpr(
        "id", "enter * 2 AS enter", "leave * 2 AS leave", "below - above AS change"
    )
    events_expr = (
        "stack(2, id, enter, change, NULL, leave, -change) AS (id, time, change)"
    )
    events = deltas.unionByName(roots).selectExpr(events_expr)
    totals = (
        with_running_totals(events, {"distance_sum": "change"}, ["time"])
        .dropna()
        .select("id", "distance_sum")
    )
    release(forest, arcs, weighted_sums)
    return split.vertices.join(totals, "id", "left").selectExpr(
        "id",
        "component_size - 1 AS reachable",
        "coalesce(distance_sum, 0) AS distance_sum",
        "try_divide(1D, distance_sum) AS closeness",
    )
