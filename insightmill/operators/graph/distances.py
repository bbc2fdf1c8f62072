"""Multi-source hop distances and approximate closeness centrality.

Uses a bit-parallel breadth-first search (Then et al., 2014): one 64-bit word per vertex records which of 64 sources
have reached it. Components that fit in one task are searched in memory, with their sources sharded across tasks.
Larger ones are searched using joins (see ``frontiers``).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from insightmill.functions.matrices import expand_ranges
from insightmill.functions.numbers import seeded_hash
from insightmill.operators.graph import frontiers
from insightmill.operators.graph.arc_table import ArcTable
from insightmill.operators.graph.blocks import (
    ARCS_PER_TASK,
    Adjacency,
    ComponentSplit,
    split_components,
)
from insightmill.operators.graph.structure import Graph, build_simple_graph
from insightmill.operators.joins import join_aggregate, map_cogrouped_blocks
from insightmill.operators.ordering import with_row_number, top_k_per_group
from insightmill.session import get_core_count
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_with_metrics,
    release,
)

SOURCES_PER_TASK = 1024
WORDS_PER_WAVE = 16
WAVE_ROWS_PER_CORE = 50_000_000
PIVOTS = 960


def _iter_bfs_levels(
    graph: Adjacency, vertices: np.ndarray, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the frontier vertices at each distance from 0, and the number of sources that first reach each one."""
    n = len(graph.ids)
    seen = np.zeros((slots.max() // 64 + 1) * n, np.uint64)
    word_indices = slots // 64 * n + vertices
    bits = np.uint64(1) << (slots % 64).astype(np.uint64)
    while len(word_indices):
        updated_indices = np.sort(word_indices)
        updated_indices = updated_indices[np.diff(updated_indices, prepend=-1) > 0]
        previous_bits = seen[updated_indices]
        np.bitwise_or.at(seen, word_indices, bits)
        new_bits = seen[updated_indices] ^ previous_bits
        frontier = updated_indices % n
        yield frontier, np.bitwise_count(new_bits).astype(np.int64)
        frontier_indices, arc_indices = expand_ranges(
            graph.starts[frontier], graph.starts[frontier + 1]
        )
        word_indices = (updated_indices - frontier)[frontier_indices] + graph.targets[
            arc_indices
        ]
        bits = new_bits[frontier_indices] & ~seen[word_indices]
        word_indices = word_indices[bits > 0]
        bits = bits[bits > 0]


def _run_bfs_on_block(arcs: pa.Table, sources: pa.Table) -> pa.Table:
    self_loops = pa.table({"src": sources["id"], "dst": sources["id"]})
    graph = Adjacency.of(
        pa.concat_tables(
            [arcs.select(["src", "dst"]), self_loops], promote_options="default"
        )
    )
    sources_pdf = (
        sources.select(["tag", "component"])
        .to_pandas()
        .assign(vertex=graph.index(sources["id"]))
    )
    words_per_batch = np.clip(
        ARCS_PER_TASK // max(len(graph.targets), len(graph.ids)), 1, WORDS_PER_WAVE
    )
    results = [np.empty((4, 0), np.int64)]
    for _, tag_sources in sources_pdf.groupby("tag"):
        # Sources in different components never reach the same vertex, so they can reuse bit positions.
        batch_ids, slots = np.divmod(
            tag_sources.groupby("component").cumcount().to_numpy(), 64 * words_per_batch
        )
        source_counts, distance_sums = np.zeros((2, len(graph.ids)), np.int64)
        for batch_id in range(batch_ids.max() + 1):
            levels = _iter_bfs_levels(
                graph,
                tag_sources["vertex"].to_numpy()[batch_ids == batch_id],
                slots[batch_ids == batch_id],
            )
            for distance, (vertex_indices, level_counts) in enumerate(levels):
                np.add.at(source_counts, vertex_indices, level_counts)
                np.add.at(distance_sums, vertex_indices, level_counts * distance)
        vertex_indices = np.flatnonzero(source_counts)
        results.append(
            np.stack(
                [
                    np.full(len(vertex_indices), tag_sources.index[0]),
                    vertex_indices,
                    source_counts[vertex_indices],
                    distance_sums[vertex_indices],
                ]
            )
        )
    tag_indices, vertex_indices, source_counts, distance_sums = np.hstack(results)
    columns = [
        sources["tag"].take(tag_indices),
        graph.ids.take(vertex_indices),
        source_counts,
        distance_sums,
    ]
    return pa.table(columns, ["tag", "id", "sources", "distance_sum"])


def _run_bfs_in_tasks(
    arcs: DataFrame, sources: DataFrame, split: ComponentSplit
) -> DataFrame:
    """Run BFS in memory. A component with many sources is replicated across blocks, one shard of sources each."""
    sources = sources.join(split.small.select("id", "component"), "id")
    shard_counts = sources.groupBy("component").agg(
        least(ceil(count("*") / SOURCES_PER_TASK), lit(split.blocks)).alias("shares")
    )
    component_lookup = materialize(
        join_aggregate(split.small.select("id", "component"), shard_counts, "component")
    )
    sharded_sources = sources.select("tag", "id").join(component_lookup, "id")
    sharded_sources = sharded_sources.select(
        "tag", "id", "component", split.block(pmod(xxhash64("id"), "shares"))
    )
    replicated_arcs = arcs.join(component_lookup.withColumnRenamed("id", "src"), "src")
    replicated_arcs = replicated_arcs.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    dtypes = dict(sources.dtypes)
    schema = (
        f"tag {dtypes['tag']}, id {dtypes['id']}, sources bigint, distance_sum bigint"
    )
    return map_cogrouped_blocks(
        replicated_arcs.select("src", "dst", split.block(col("share"))),
        sharded_sources,
        split.blocks,
        _run_bfs_on_block,
        schema,
    )


def _merge_distance_sums(*partial_totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("sources", "distance_sum"))
    return reduce(DataFrame.unionByName, partial_totals).groupBy("tag", "id").agg(*sums)


def _run_bfs_with_joins(
    arcs: DataFrame, sources: DataFrame, vertices: DataFrame, directed: bool
) -> list[DataFrame]:
    """Run join-based BFS in batches (waves) of sources sized to the cluster, so more cores mean fewer batches."""
    arc_table = ArcTable(
        arcs.join(vertices.selectExpr("id AS src"), "src", "left_semi")
    )
    source_bits = with_row_number(
        sources.join(vertices.select("id", "component"), "id"),
        "slot",
        ["id"],
        ["tag", "component"],
    )
    source_bits = source_bits.selectExpr(
        "tag", "slot div 64 AS word", "id", "shiftleft(1L, int(slot % 64)) AS bits"
    )
    source_bits, metrics = materialize_with_metrics(
        source_bits, words=F.max("word") + 1
    )
    totals = []
    words_per_batch = max(
        WORDS_PER_WAVE,
        get_core_count(arcs.sparkSession)
        * WAVE_ROWS_PER_CORE
        // max(arc_table.size, 1),
    )
    for first_word in range(0, metrics["words"] or 0, words_per_batch):
        batch_tables = frontiers.search(
            arc_table,
            source_bits.where(
                col("word").between(first_word, first_word + words_per_batch - 1)
            ),
            directed,
        )
        batch_distances = union_scratch_tables(batch_tables).withColumn(
            "sources", bit_count("bits").cast("bigint")
        )
        batch_distances = batch_distances.selectExpr(
            "tag", "id", "sources", "sources * distance AS distance_sum"
        )
        previous_totals = totals
        totals = [materialize(_merge_distance_sums(batch_distances, *totals))]
        release(*batch_tables, *previous_totals)
    arc_table.release()
    return totals


def distance_totals(
    arcs: DataFrame, sources: DataFrame, split: ComponentSplit, directed: bool = False
) -> DataFrame:
    """Run BFS from ``sources`` (``tag``, ``id``). ``arcs`` must contain both directions unless ``directed``.

    Returns, per ``tag`` and reached ``id``, the number of that tag's ``sources`` reaching it and their ``distance_sum``.
    """
    large_component_totals = (
        []
        if split.large is None
        else _run_bfs_with_joins(arcs, sources, split.large, directed)
    )
    return _merge_distance_sums(
        _run_bfs_in_tasks(arcs, sources, split), *large_component_totals
    )


def compute_landmark_distances(
    edges: DataFrame, landmarks: DataFrame, arcs_per_task: int = ARCS_PER_TASK
) -> DataFrame:
    """Return ``landmark``, ``id`` and ``distance`` for each vertex with a directed path to an ``id`` in ``landmarks``."""
    split = split_components(build_simple_graph(edges), arcs_per_task)
    reversed_edges = (
        edges.where("src != dst").selectExpr("dst AS src", "src AS dst").distinct()
    )
    totals = distance_totals(
        reversed_edges, landmarks.selectExpr("id AS tag", "id"), split, directed=True
    )
    return totals.selectExpr("tag AS landmark", "id", "int(distance_sum) AS distance")


def estimate_closeness(
    graph: Graph,
    num_pivots: int = PIVOTS,
    seed: int = 0,
    arcs_per_task: int = ARCS_PER_TASK,
) -> DataFrame:
    """Estimate ``closeness`` from a fixed number of random pivots per component, in time linear in the edge count.

    Extrapolating from a vertex's distances to the pivots (Eppstein and Wang, 2001) biases all estimates at once if
    the pivots undersample or oversample a remote region. The pivots' own distance sums are known exactly, so the bias
    is measured on them and subtracted. Results are exact for components with at most ``num_pivots`` vertices.
    """
    split = split_components(graph, arcs_per_task)
    vertices = split.vertices
    pivots = top_k_per_group(
        vertices, num_pivots, [seeded_hash(seed, "id"), "id"], ["component"]
    )
    pivots = materialize(pivots.selectExpr("0 AS tag", "id"))
    totals = distance_totals(graph.arcs, pivots, split).drop("tag").join(vertices, "id")
    totals = totals.withColumn(
        "scaled", col("distance_sum") / col("sources") * col("component_size")
    )
    totals = materialize(totals.join(pivots, "id", "left"))
    exact_mean = F.sum(col("distance_sum") / col("sources"))
    estimated_mean = avg(when(col("tag").isNotNull(), col("scaled")))
    component_bias = totals.groupBy("component").agg(
        (estimated_mean - exact_mean).alias("error")
    )
    lower_bound = 2 * (col("component_size") - 1) - col("degree")
    distance_sum = greatest(F.round(col("scaled") - col("error")), lower_bound)
    return join_aggregate(totals, component_bias, "component").select(
        "id", try_divide(lit(1.0), distance_sum).alias("closeness")
    )
