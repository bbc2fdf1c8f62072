"""Spanning forests with edges grouped into biconnected components (blocks), which no single vertex removal disconnects.

A tree edge is identified by its child vertex. Components that fit in one task use an in-memory depth-first search.
Larger ones use the algorithm of Tarjan and Vishkin (1985), which needs only joins and a logarithmic number of passes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from insightmill.operators.graph.blocks import Adjacency, ComponentSplit
from insightmill.operators.graph.components import label_components
from insightmill.operators.graph.structure import (
    Graph,
    build_simple_graph,
    with_endpoint_attributes,
)
from insightmill.operators.graph.trees import (
    build_rooted_forest,
    build_spanning_forest,
    compute_subtree_min_max,
)
from insightmill.operators.joins import join_aggregate, map_blocks
from insightmill.storage.scratch import materialize


def build_labelled_forest(
    arcs: DataFrame, roots: DataFrame, remainder_arcs: int
) -> DataFrame:
    """Build a rooted spanning forest using joins. Tree edges share a ``label`` exactly when they share a block."""
    tree = build_rooted_forest(build_spanning_forest(arcs, remainder_arcs), roots)
    annotated_arcs = with_endpoint_attributes(arcs, tree, "parent", "enter", "leave")
    non_tree_arcs = materialize(
        annotated_arcs.filter("NOT (src_parent <=> dst OR dst_parent <=> src)")
    )
    subtree_bounds = compute_subtree_min_max(
        tree, non_tree_arcs.selectExpr("src_enter AS enter", "dst_enter AS value")
    )

    # Two tree edges lie on a common cycle if a non-tree edge connects their disjoint subtrees, or if they are parent
    # and child and a non-tree edge leads from the child's subtree out of the parent's.
    cross_links = non_tree_arcs.filter("src_leave < dst_enter").select("src", "dst")
    parents = tree.filter("parent IS NOT NULL").selectExpr(
        "id AS parent", "enter", "leave"
    )
    parent_links = (
        tree.select("id", "parent")
        .join(subtree_bounds, "id")
        .join(parents, "parent")
        .filter("low < enter OR high > leave")
    )
    links = cross_links.unionByName(
        parent_links.selectExpr("id AS src", "parent AS dst")
    )
    auxiliary_graph = build_simple_graph(links, tree.filter("parent IS NOT NULL"))
    return tree.join(
        label_components(auxiliary_graph).select("id", "label"), "id", "left"
    )


def _build_dfs_forest(arcs: pa.Table) -> pa.Table:
    """Build a DFS forest. A vertex starts a new block unless a back edge from its subtree reaches above its parent."""
    graph = Adjacency.of(arcs)
    starts = graph.starts.tolist()
    targets = graph.targets.tolist()
    n = len(graph.ids)
    cursor, parent, clock = starts[:-1], [-1] * n, 0
    enter, leave, low, block = ([0] * n for _ in range(4))
    for root in (vertex for vertex in range(n) if not enter[vertex]):
        vertex, enter[root] = root, (clock := clock + 1)
        while vertex >= 0:
            if cursor[vertex] < starts[vertex + 1]:
                neighbour = targets[cursor[vertex]]
                cursor[vertex] += 1
                if not enter[neighbour]:
                    enter[neighbour] = low[neighbour] = clock = clock + 1
                    parent[neighbour], vertex = vertex, neighbour
                low[vertex] = min(low[vertex], enter[neighbour])
            else:
                leave[vertex] = clock = clock + 1
                child, vertex = vertex, parent[vertex]
                if vertex >= 0:
                    low[vertex] = min(low[vertex], low[child])
    for vertex in np.argsort(enter).tolist():
        parent_vertex = parent[vertex]
        block[vertex] = (
            None
            if parent_vertex < 0
            else (
                block[parent_vertex]
                if low[vertex] < enter[parent_vertex]
                else enter[vertex]
            )
        )

    # Give each task its own range of traversal times, below the range used by the large components.
    offset = -(arcs["block"][0].as_py() + 1 << 32)
    enter, leave, block = (
        pc.add(pa.array(times, pa.int64()), offset) for times in (enter, leave, block)
    )
    parent_ids = graph.ids.take(pa.array(parent, mask=np.array(parent) < 0))
    subtree_sizes = (leave.to_numpy() - enter.to_numpy() + 1) // 2
    return pa.table(
        {
            "id": graph.ids,
            "parent": parent_ids,
            "enter": enter,
            "leave": leave,
            "size": subtree_sizes,
            "block": block,
        }
    )


def build_block_forest(
    graph: Graph, split: ComponentSplit, remainder_arcs: int
) -> DataFrame:
    """Build a spanning tree for every component that has an edge, rooted at its lowest id.

    Returns one row per vertex: ``id``, ``parent``, the Euler tour times ``enter`` and ``leave`` across all trees, the
    subtree ``size``, and the ``block`` of its parent edge, identified by the block's minimum tree edge ``enter``.
    """
    partitioned_arcs = graph.arcs.join(
        split.small.select(col("id").alias("src"), split.block()), "src"
    )
    schema = f"id {graph.id_type}, parent {graph.id_type}, enter bigint, leave bigint, size bigint, block bigint"
    forest = map_blocks(partitioned_arcs, split.blocks, _build_dfs_forest, schema)
    if split.large is not None:
        arcs = materialize(
            graph.arcs.join(split.large.selectExpr("id AS src"), "src", "left_semi")
        )
        tree = materialize(
            build_labelled_forest(
                arcs, split.large.filter("id = component").select("id"), remainder_arcs
            )
        )
        tree_with_blocks = join_aggregate(
            tree,
            tree.groupBy("label").agg(F.min("enter").alias("block")),
            "label",
            "left",
        )
        forest = forest.unionByName(
            tree_with_blocks.withColumn("size", expr("(leave - enter + 5) div 4")).drop(
                "label"
            )
        )
    return materialize(forest)
