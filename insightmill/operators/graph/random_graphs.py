"""Seeded random graphs on vertices 0 to n - 1, generated in time proportional to edges rather than vertex pairs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from insightmill.functions.numbers import seeded_hash
from insightmill.operators.graph.structure import add_reverse_edges, build_self_loops
from insightmill.operators.ordering import with_row_number
from insightmill.session import run_concurrently, create_local_dataframe
from insightmill.storage.scratch import materialize_with_count

EDGES_PER_STRIP = 250_000
STRIPS_PER_TASK = 16


def count_possible_edges(n: int) -> int:
    """Return the number of possible edges among ``n`` vertices."""
    return n * (n - 1) // 2


def generate_gnp_edges(
    spark: SparkSession, n: int, p: float, seed: int = 0
) -> DataFrame:
    """Generate G(n, p) edges (``src`` > ``dst``), including each pair with probability ``p``; 1 gives a complete graph.

    The lower triangle of the adjacency matrix is partitioned into strips of rows. Each strip samples its edge count
    and then its edges from a generator seeded with the strip id, so task retries are deterministic.
    """
    if n < 0 or not 0 <= p <= 1:
        raise ValueError("a random graph needs n >= 0 and p between 0 and 1")
    rows_per_strip = max(1, int(EDGES_PER_STRIP / max(n * p, 1)))
    num_strips = math.ceil(n / rows_per_strip)

    def sample_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip_id in (
            value for batch in batches for value in batch["id"].to_pylist()
        ):
            rng = np.random.default_rng([seed % 2**64, strip_id])
            rows = np.arange(
                strip_id * rows_per_strip, min(n, (strip_id + 1) * rows_per_strip)
            )
            row_ends = np.cumsum(rows)
            pair_indices = rng.choice(
                row_ends[-1],
                rng.binomial(row_ends[-1], p),
                replace=False,
                shuffle=False,
            )
            row_indices = np.searchsorted(row_ends, pair_indices, side="right")
            yield pa.record_batch(
                {
                    "src": rows[row_indices],
                    "dst": row_ends[row_indices] - 1 - pair_indices,
                }
            )

    num_partitions = max(1, math.ceil(num_strips / STRIPS_PER_TASK))
    return spark.range(num_strips, numPartitions=num_partitions).mapInArrow(
        sample_edges, "src bigint, dst bigint"
    )


def generate_gnm_edges(spark: SparkSession, n: int, m: int, seed: int = 0) -> DataFrame:
    """Generate G(n, m) edges (``src`` > ``dst``), sampling uniformly from all graphs with exactly ``m`` edges.

    Oversamples slightly with G(n, p), then takes a uniform subset, which is itself uniformly distributed.
    """
    if not 0 <= m <= count_possible_edges(n):
        raise ValueError(f"{n} vertices cannot have {m} edges")
    for attempt in count(1):
        p = min(
            1.0,
            (m + 8 * attempt * (math.sqrt(m) + 4)) / max(count_possible_edges(n), 1),
        )
        sampled_edges, edge_count = materialize_with_count(
            generate_gnp_edges(spark, n, p, seed)
        )
        if edge_count >= m:
            ranked_edges = with_row_number(
                sampled_edges, "place", [seeded_hash(seed, "src", "dst"), "src", "dst"]
            )
            return ranked_edges.filter(f"place < {m}").drop("place")


@dataclass(frozen=True)
class RandomGraph:
    """A named random graph with ``n`` vertices and either an edge probability ``p`` or an edge count ``m``."""

    name: str
    n: int
    p: float | None = None
    m: int | None = None

    def pairs(self, spark: SparkSession, seed: int) -> DataFrame:
        """Return ``graph_name``, ``src`` and ``dst`` for each edge in both directions, plus a self-loop per vertex."""
        if (self.p is None) == (self.m is None):
            raise ValueError("a random graph needs either p or m")
        if self.m is None:
            edges = generate_gnp_edges(spark, self.n, self.p, seed)
        else:
            edges = generate_gnm_edges(spark, self.n, self.m, seed)
        pairs = (
            add_reverse_edges(edges)
            .drop("forward")
            .unionByName(build_self_loops(spark.range(self.n)))
        )
        return pairs.withColumn("graph_name", lit(self.name))


def generate_graphs(
    spark: SparkSession, graphs: Sequence[RandomGraph], seed: int = 0
) -> DataFrame:
    """Generate several graphs independently and union their ``pairs``."""
    jobs = (
        partial(graph.pairs, spark, seed * len(graphs) + index)
        for index, graph in enumerate(graphs)
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))


def compute_degree_histograms(
    distributions: DataFrame, graphs: Sequence[RandomGraph]
) -> DataFrame:
    """Return each graph's ``vertices`` and ``edges`` counts and a ``histogram`` of degrees from 1 to the maximum.

    A random graph's degrees stay close to their mean, so the histogram is short regardless of graph size.
    """
    vertex_counts = [(graph.name, graph.n) for graph in graphs]
    totals = distributions.groupBy("graph_name").agg(
        expr("sum(degree * vertices) div 2").alias("edges"),
        F.max("degree").alias("highest"),
        map_from_entries(collect_list(struct("degree", "vertices"))).alias("counts"),
    )
    histogram = transform(
        sequence(lit(1), "highest"), lambda d: coalesce(col("counts")[d], lit(0))
    )
    return (
        create_local_dataframe(
            distributions.sparkSession,
            vertex_counts,
            "graph_name string, vertices bigint",
        )
        .join(totals, "graph_name", "left")
        .select(
            "graph_name",
            "vertices",
            "edges",
            coalesce(histogram, array()).alias("histogram"),
        )
        .fillna(0, ["edges"])
    )
