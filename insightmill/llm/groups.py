"""Connected components of the duplicate graph, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, min_by, when

from insightmill.functions.numbers import seeded_hash
from insightmill.operators.graph.structure import (
    add_reverse_edges,
    with_endpoint_attributes,
)
from insightmill.storage.scratch import materialize, materialize_with_count, release


def connected_components(edges: DataFrame, num_tasks: int) -> DataFrame:
    """Return the ``id`` and component label (``group``) of every vertex in the edge list (``src``, ``dst``).

    Each iteration assigns every vertex a leader, the lowest-ranked of itself and its neighbours, and contracts the
    edges onto those leaders. The first iteration ranks by id, which converges immediately in the common case of stars
    centred on the lowest id. Later iterations use a new random ranking, which shrinks any graph by a constant fraction,
    so even a chain needs few iterations. Each iteration is materialized by at most ``num_tasks`` write tasks.
    """
    levels, edge_count = [], None
    while edge_count != 0:
        src_rank, dst_rank = (
            seeded_hash(len(levels), endpoint) if levels else col(endpoint)
            for endpoint in ("src", "dst")
        )
        leader = min_by(
            when(dst_rank < src_rank, col("dst")).otherwise(col("src")),
            least(src_rank, dst_rank),
        )
        leaders = (
            add_reverse_edges(edges)
            .groupBy(col("src").alias("id"))
            .agg(leader.alias("group"))
        )
        levels.append(materialize(leaders.coalesce(num_tasks)))
        contracted = with_endpoint_attributes(edges, levels[-1], "group").selectExpr(
            "src_group AS src", "dst_group AS dst"
        )
        previous_edges, (edges, edge_count) = edges, materialize_with_count(
            contracted.filter("src != dst").coalesce(num_tasks)
        )
        if len(levels) > 1:
            release(previous_edges)
    components = levels.pop()
    for level in reversed(levels):
        roots = components.selectExpr("id AS group", "group AS top")
        components = level.join(roots, "group", "left").select(
            "id", coalesce("top", "group").alias("group")
        )
    return components
