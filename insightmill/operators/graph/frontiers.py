"""Join-based breadth-first search for components that are too large for one task.

A row (``tag``, ``word``, ``id``, ``distance``, ``bits``) records that the sources whose bits are set in that word are
at that distance from the vertex. The search takes one join per hop and converges quickly on social networks. If it does
not, the graph contains long chains, and the search switches to shortcut edges whose length doubles with every pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit

from insightmill.operators.graph.arc_table import ArcTable
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

PLAIN_HOPS = 20

# Only extend shortcuts from vertices that have at most this many. Shortcuts only save passes, so results stay exact.
SHORTCUTS_PER_VERTEX = 8

_STATE_KEY = ["tag", "word", "id"]


def next_frontier(arcs: ArcTable, frontier: DataFrame, known: DataFrame) -> DataFrame:
    """Expand the frontier by one hop, excluding sources already ``known`` at a vertex. Only the frontier is shuffled."""
    messages = arcs.follow(frontier)
    return (
        messages.selectExpr(
            "tag",
            "word",
            "dst AS id",
            "bits AS sent",
            "0L AS seen",
            "distance + 1 AS distance",
        )
        .unionByName(
            known.selectExpr(*_STATE_KEY, "0L AS sent", "bits AS seen", "distance")
        )
        .groupBy(*_STATE_KEY)
        .agg(
            expr("bit_or(sent) & ~bit_or(seen) AS bits"),
            F.max("distance").alias("distance"),
        )
        .filter("bits != 0")
    )


def _build_doubled_shortcuts(edges: DataFrame) -> DataFrame:
    """Combine consecutive equal-length edges into shortcuts twice as long, using only edges from low-degree vertices."""
    low_degree_edges = edges.join(
        edges.groupBy("src").count().filter(col("count") <= SHORTCUTS_PER_VERTEX),
        "src",
        "left_semi",
    )
    two_hop_paths = low_degree_edges.join(
        low_degree_edges.selectExpr("src AS dst", "dst AS onward"), "dst"
    ).filter("src != onward")
    return two_hop_paths.selectExpr(
        "src", "onward AS dst", "2 * length AS length"
    ).distinct()


def _relax_edges(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the ``fresh`` bits along the edges, keeping each bit only at its minimum distance."""
    messages = edges.join(
        state.filter("fresh != 0").withColumnRenamed("id", "src"), "src"
    )
    shorter_distance_window = (
        Window.partitionBy(*_STATE_KEY)
        .orderBy("distance")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        messages.selectExpr(
            "tag",
            "word",
            "dst AS id",
            "distance + length AS distance",
            "fresh AS bits",
            "0L AS old",
        )
        .unionByName(state.selectExpr(*_STATE_KEY, "distance", "bits", "bits AS old"))
        .groupBy(*_STATE_KEY, "distance")
        .agg(bit_or("bits").alias("bits"), bit_or("old").alias("old"))
        .withColumn(
            "closer", coalesce(bit_or("bits").over(shorter_distance_window), lit(0))
        )
        .selectExpr(
            *_STATE_KEY,
            "distance",
            "bits & ~closer AS bits",
            "bits & ~closer & ~old AS fresh",
        )
        .filter("bits != 0")
    )


def _finish_bfs_with_shortcuts(
    arcs: DataFrame, frontiers: list[DataFrame]
) -> DataFrame:
    state = union_scratch_tables(frontiers).withColumn(
        "fresh", expr(f"if(distance = {len(frontiers) - 1}, bits, 0)")
    )
    shortcut_levels = [materialize(arcs.selectExpr("src", "dst", "1L AS length"))]
    updated_count = 1
    while updated_count:
        shortcut_levels.append(
            materialize(
                _build_doubled_shortcuts(shortcut_levels[-1]).filter("length < 1e12")
            )
        )
        relaxed = _relax_edges(state, union_scratch_tables(shortcut_levels))
        previous_state, (state, metrics) = state, materialize_with_metrics(
            relaxed, fresh=expr("count_if(fresh != 0)")
        )
        updated_count = metrics["fresh"]
        release(previous_state)
    release(*shortcut_levels, *frontiers)
    return state


def search(arcs: ArcTable, sources: DataFrame, directed: bool) -> list[DataFrame]:
    """Run BFS from ``sources`` (``tag``, ``word``, ``id``, ``bits``) and return the rows split across scratch tables.

    In an undirected graph a source can only revisit vertices in its last two frontiers, so older ones are not read.
    """
    frontiers = []
    frontier, frontier_size = materialize_with_count(
        sources.selectExpr(*_STATE_KEY, "bits", "0L AS distance")
    )
    while frontier_size:
        frontiers.append(frontier)
        if len(frontiers) > PLAIN_HOPS:
            return [_finish_bfs_with_shortcuts(arcs.arcs, frontiers)]
        visited = union_scratch_tables(frontiers if directed else frontiers[-2:])
        frontier, frontier_size = materialize_with_count(
            next_frontier(arcs, frontier, visited)
        )
    return frontiers
