"""The impact of removing a single vertex on a graph's connected components.

Components are computed once per batch of target vertices, with all targets removed. Only the size of each remaining
component and its set of adjacent targets matter, so the components aggregate to at most one row per subset of the
batch. Restoring all but one of the targets then only takes arithmetic on these few rows.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    count,
    floor,
    lit,
)

from insightmill.operators.graph.components import label_components
from insightmill.operators.graph.structure import Graph
from insightmill.session import create_local_dataframe

TARGETS_PER_SEARCH = 12


def _group_components_by_target_mask(graph: Graph, targets: Sequence) -> list[Row]:
    """Remove the targets and group the remaining components by their bitmask of adjacent targets (``touches``).

    Each row holds the component count (``pieces``), their total ``size`` and the ``largest`` size.
    An edge between two targets is represented as a component of size 0.
    """
    target_ids = lit(list(targets)).cast(f"array<{graph.id_type}>")

    def get_target_bit(endpoint: str) -> Column:
        return floor(2 ** (array_position(target_ids, col(endpoint)) - 1))

    pairs = graph.pairs.withColumns(
        {"src_bit": get_target_bit("src"), "dst_bit": get_target_bit("dst")}
    )
    remaining_pairs = pairs.filter("src_bit = 0")
    labels = label_components(
        Graph(remaining_pairs.selectExpr("src", "if(dst_bit = 0, dst, src) AS dst"))
    )
    adjacent_targets = (
        remaining_pairs.filter("dst_bit > 0")
        .groupBy(col("src").alias("id"))
        .agg(bit_or("dst_bit").alias("touches"))
    )
    components = (
        labels.join(adjacent_targets, "id", "left")
        .groupBy("label")
        .agg(
            coalesce(bit_or("touches"), lit(0)).alias("touches"),
            count("*").alias("size"),
        )
    )
    target_edges = pairs.filter("0 < src_bit AND src_bit < dst_bit").selectExpr(
        "src_bit | dst_bit AS touches", "0L AS size"
    )
    groups = components.drop("label").unionByName(target_edges).groupBy("touches")
    return groups.agg(
        count("*").alias("pieces"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    ).collect()


def _merge_components_with_targets(
    groups: list[Row], target_mask: int
) -> dict[int, int]:
    """Restore the targets in ``target_mask`` and return each merged component's size, keyed by its target bitmask."""
    sizes = {
        1 << index: 1
        for index in range(target_mask.bit_length())
        if target_mask >> index & 1
    }
    for group in groups:
        if adjacent_masks := [mask for mask in sizes if mask & group.touches]:
            size = group.size + sum(sizes.pop(mask) for mask in adjacent_masks)
            sizes[sum(adjacent_masks)] = size
    return sizes


def _iter_removal_impact(graph: Graph, targets: Sequence[Row]) -> Iterator[tuple]:
    groups = _group_components_by_target_mask(graph, [target.id for target in targets])
    full_mask = (1 << len(targets)) - 1
    original_sizes = _merge_components_with_targets(groups, full_mask)
    components_before = len(original_sizes) + sum(
        group.pieces for group in groups if not group.touches
    )
    for index, target in enumerate(targets):
        target_bit = 1 << index
        component_mask = next(mask for mask in original_sizes if mask & target_bit)
        merged_sizes = [
            size
            for mask, size in _merge_components_with_targets(
                groups, full_mask ^ target_bit
            ).items()
            if mask & component_mask
        ]
        detached_groups = [group for group in groups if group.touches == target_bit]
        largest_size = max(
            [*merged_sizes, *(group.largest for group in detached_groups)], default=0
        )
        components_after = (
            components_before
            - 1
            + len(merged_sizes)
            + sum(group.pieces for group in detached_groups)
        )
        yield target.id, target.degree, components_before, components_after, largest_size, original_sizes[
            component_mask
        ] - 1 - largest_size


def compute_removal_impact(graph: Graph, targets: Sequence[Row]) -> DataFrame:
    """Compute the impact of removing each target individually. ``targets`` is a small set of ``graph.degrees`` rows.

    Returns the graph's component count before and after removal, the size of the ``largest_piece`` left of the
    target's component, and how many of that component's other vertices are ``cut_off`` from that piece.
    """
    batches = (
        targets[start : start + TARGETS_PER_SEARCH]
        for start in range(0, len(targets), TARGETS_PER_SEARCH)
    )
    count_columns = (
        "degree",
        "components_before",
        "components_after",
        "largest_piece",
        "cut_off",
    )
    schema = ", ".join(
        [f"id {graph.id_type}", *(f"{name} bigint" for name in count_columns)]
    )
    return create_local_dataframe(
        graph.pairs.sparkSession,
        [row for batch in batches for row in _iter_removal_impact(graph, batch)],
        schema,
    )
