"""Spanning trees and subtree queries, in a number of passes that is independent of tree depth."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
)

from insightmill.functions.numbers import seeded_hash
from insightmill.operators.graph.components import MAX_IN_MEMORY_ARCS, union_find
from insightmill.operators.graph.structure import (
    add_reverse_edges,
    with_endpoint_attributes,
)
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_row_number
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def _find_spanning_edges_in_memory(edges: pa.Table) -> pa.Table:
    return edges.select(["edge"]).filter(union_find(edges)[1])


def build_spanning_forest(
    arcs: DataFrame, max_in_memory_arcs: int = MAX_IN_MEMORY_ARCS
) -> DataFrame:
    """Return the edges (``src``, ``dst``) of one spanning tree per connected component, listing each edge once.

    Uses random-mate contraction: each pass randomly labels vertices heads or tails and merges each tails vertex into
    an adjacent heads vertex along one original edge. Union-find takes over once at most ``max_in_memory_arcs`` remain.
    """
    arcs = arcs.select("src", "dst", struct("src", "dst").alias("edge"))
    merges = []
    arc_count = math.inf
    while arc_count > max_in_memory_arcs:
        src_hash, dst_hash = (
            seeded_hash(len(merges), endpoint) for endpoint in ("src", "dst")
        )
        merge_targets = (
            arcs.filter((src_hash < 0) & (dst_hash >= 0))
            .groupBy("src")
            .agg(min_by(struct("dst", "edge"), dst_hash))
        )
        merges.append(
            materialize(
                merge_targets.toDF("id", "best").selectExpr(
                    "id", "best.dst AS into", "best.edge"
                )
            )
        )
        relabelled = with_endpoint_attributes(
            arcs, merges[-1], "into", how="left"
        ).selectExpr(
            "coalesce(src_into, src) AS src", "coalesce(dst_into, dst) AS dst", "edge"
        )
        contracted = (
            relabelled.filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.min("edge").alias("edge"))
        )
        previous, (arcs, arc_count) = arcs, materialize_with_count(contracted)
        release(previous)
    schema = union_scratch_tables(merges).select("edge").schema
    remaining_edges = (
        arcs.filter("src < dst")
        .groupBy()
        .applyInArrow(_find_spanning_edges_in_memory, schema)
    )
    return materialize(
        union_scratch_tables(merges)
        .select("edge")
        .unionByName(remaining_edges)
        .select("edge.*")
    )


def _rank_linked_lists(links: DataFrame) -> DataFrame:
    """Count the ``steps`` from each ``arc`` to the end of its linked list (null ``next``) by pointer doubling."""
    links = links.selectExpr("arc", "next", "bigint(next IS NOT NULL) AS steps")
    links, metrics = materialize_with_metrics(links, open=count("next"))
    while metrics["open"]:
        successors = links.selectExpr("arc AS next", "next AS after", "steps AS more")
        jumped = links.join(successors, "next").selectExpr(
            "arc", "after AS next", "steps + more AS steps"
        )
        previous = links
        links, metrics = materialize_with_metrics(
            links.filter("next IS NULL").unionByName(jumped), open=count("next")
        )
        release(previous)
    return links.select("arc", "steps")


def build_rooted_forest(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``id``, ``parent`` (null for roots), ``enter`` and ``leave`` per vertex, given one root ``id`` per tree.

    ``enter`` and ``leave`` are Euler tour times: ``v`` is in the subtree of ``u`` if and only if its ``enter`` lies
    between ``u``'s ``enter`` and ``leave``. The time ranges of different trees do not overlap.
    """
    arcs = with_row_number(
        add_reverse_edges(edges).drop("forward"), "arc", ["src", "dst"]
    )
    arc_ranges = arcs.groupBy("src").agg(
        F.min("arc").alias("first"), F.max("arc").alias("last")
    )
    arc_ranges = arc_ranges.join(
        roots.selectExpr("id AS src", "true AS is_root"), "src", "left"
    )

    # An arc's successor is the outgoing arc after its reverse. The tour ends after the reverse of a root's last arc.
    next_arc_expr = (
        "CASE WHEN arc < last THEN arc + 1 WHEN is_root IS NULL THEN first END AS next"
    )
    successors = join_aggregate(arcs, arc_ranges, "src").selectExpr(
        "dst AS src", "src AS dst", "arc AS reverse", next_arc_expr
    )
    tour = materialize(arcs.join(successors, ["src", "dst"]))

    # Chain all tours into one list so that their time ranges do not overlap.
    tour_starts = with_row_number(
        arc_ranges.filter("is_root").selectExpr("src AS dst", "first"), "tree", ["dst"]
    )
    next_tours = tour_starts.select("dst", "tree").join(
        tour_starts.selectExpr("tree - 1 AS tree", "first AS onward"), "tree"
    )
    chained = join_aggregate(tour, next_tours, "dst", "left").selectExpr(
        "arc", "coalesce(next, onward) AS next"
    )
    times = _rank_linked_lists(chained).selectExpr("arc", "2 * steps + 1 AS time")

    timed_arcs = tour.join(times, "arc").join(
        times.selectExpr("arc AS reverse", "time AS leave"), "reverse"
    )
    children = timed_arcs.filter("time < leave").selectExpr(
        "src AS id", "dst AS parent", "time AS enter", "leave"
    )
    root_times = children.join(
        roots.selectExpr("id AS parent"), "parent", "left_semi"
    ).groupBy(col("parent").alias("id"))
    root_times = root_times.agg(
        (F.min("enter") - 1).alias("enter"), F.max("leave").alias("leave")
    )
    return materialize(children.unionByName(root_times, allowMissingColumns=True))


def compute_subtree_min_max(tree: DataFrame, values: DataFrame) -> DataFrame:
    """Return the min (``low``) and max (``high``) ``value`` whose ``enter`` time lies in each ``id``'s subtree.

    As in a segment tree, values are pre-aggregated over aligned time ranges of every power-of-two length. A subtree's
    interval is the union of at most two such ranges per length, so one equi-join resolves all subtrees.
    """
    levels = explode(
        sequence(lit(0), lit((tree.agg(F.max("leave")).first()[0] or 0).bit_length()))
    )
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    segments = (
        values.groupBy("enter")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("level", levels)
        .groupBy("level", expr("shiftright(enter, level)").alias("cell"))
        .agg(*min_max_aggs)
    )
    segment_bounds = tree.withColumn("level", levels).selectExpr(
        "id",
        "level",
        "shiftright(enter - 1, level) + 1 AS first",
        "shiftright(leave + 1, level) - 1 AS last",
    )
    subtree_segments = segment_bounds.filter("first <= last").select(
        "id", "level", explode(array("first", "last")).alias("cell")
    )
    return (
        join_aggregate(subtree_segments, segments, ["level", "cell"])
        .groupBy("id")
        .agg(*min_max_aggs)
    )
