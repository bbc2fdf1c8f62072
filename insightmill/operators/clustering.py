"""Cosine k-means that produces exactly k non-empty clusters, even when k grows with the data.

Initialization is the same for any k: a small multiple of k candidates is sampled from all points (``seeding``), each
weighted by the points near it. The candidates are sorted by LSH code to keep similar ones together and partitioned into
cells of bounded size. Each cell then fits a proportional share of the clusters.

Lloyd iterations over all points follow. For small k, the centroids are sent to every task. For large k, they stay in a
table and are regrouped by similarity into regions on every iteration. Each point is compared with all centroids in its
current centroid's region, until an exact search confirms convergence. A warning is logged if the iteration limit is
reached first.
"""

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, max_by, struct, xxhash64

from insightmill.functions.matrices import (
    sum_rows_by,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from insightmill.functions.numbers import seeded_hash
from insightmill.functions.vectors import l2_normalize, vector_sum
from insightmill.operators.joins import realias_columns, join_aggregate, map_blocks
from insightmill.operators.matching import Tiling, find_top_matches
from insightmill.operators.neighbours import with_lsh_codes
from insightmill.operators.ordering import with_row_number
from insightmill.operators.seeding import oversample_candidates
from insightmill.session import compute_task_count
from insightmill.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

MAX_BROADCAST_CENTROIDS = 100
POINTS_PER_CELL = 8192
CENTRES_PER_REGION = 8192
POINTS_PER_TASK = 100_000
POINTS_PER_BATCH = 8192
AUDIT_SAMPLE_SIZE = 2000
MAX_PASSES = 100
CONVERGENCE_TOLERANCE = 0.02

log = logging.getLogger(__name__)


def _warn_not_converged(moving: float) -> None:
    log.warning(
        "k-means stopped at its limit of %d passes with %.1f%% still moving",
        MAX_PASSES,
        100 * moving,
    )


def _to_unit_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_matrix(rows["vector"]).astype(float))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in np.array_split(points, len(points) // 512 + 1)
        ]
    )


def _compute_cluster_stats(
    rows: pa.Table | pa.RecordBatch,
    centroids: np.ndarray,
    previous_centroids: np.ndarray,
) -> np.ndarray:
    """Return each cluster's weighted vector sum, total weight and weight reassigned since ``previous_centroids``."""
    points = _to_unit_matrix(rows)
    nearest = _find_nearest_centroids(points, centroids)
    point_stats = np.column_stack(
        [
            points,
            np.ones(len(points)),
            nearest != _find_nearest_centroids(points, previous_centroids),
        ]
    )
    return sum_rows_by(
        nearest, point_stats * np.asarray(rows["weight"])[:, None], len(centroids)
    )


def _refine_centroids(
    centroids: np.ndarray,
    compute_stats: Callable[[np.ndarray, np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Refine the centroids of non-empty clusters until at most ``tolerance`` of the total weight would be reassigned.

    If an update would leave a cluster empty, it is retried with a smaller step so that no cluster is lost.
    """
    stats = compute_stats(centroids, centroids)
    for _ in range(MAX_PASSES):
        means = normalize_rows(stats[:, :-2])
        for step_size in (1, 0.5, 0.25, 0):
            next_centroids = normalize_rows(centroids + step_size * (means - centroids))
            next_stats = compute_stats(next_centroids, centroids)
            if next_stats[:, -2].all():
                break
        if not step_size or (
            step_size == 1
            and next_stats[:, -1].sum() <= tolerance * next_stats[:, -2].sum()
        ):
            break
        centroids, stats = next_centroids, next_stats
    else:
        _warn_not_converged(stats[:, -1].sum() / stats[:, -2].sum())
    return centroids


def _fit_kmeans_in_memory(rows: pa.Table, k: int, seed: int) -> np.ndarray:
    """Fit centroids to a table of bounded size, using k-means++ initialization."""
    points = _to_unit_matrix(rows)
    rng = np.random.default_rng(seed % 2**64)
    min_distances = np.ones(len(points))
    seed_indices = []
    for _ in range(k):
        cumulative_weights = np.cumsum(min_distances * np.asarray(rows["weight"]))
        seed_indices.append(
            np.searchsorted(
                cumulative_weights, rng.random() * cumulative_weights[-1], side="right"
            )
        )
        min_distances = np.minimum(
            min_distances, np.maximum(1 - points @ points[seed_indices[-1]], 1e-18)
        )
        min_distances[seed_indices[-1]] = 0
    return _refine_centroids(
        points[seed_indices],
        lambda centroids, previous_centroids: _compute_cluster_stats(
            rows, centroids, previous_centroids
        ),
        CONVERGENCE_TOLERANCE / 4,
    )


def _cluster_with_broadcast_centroids(
    directions: DataFrame, seeds: DataFrame, width: int, k: int
) -> DataFrame:
    def compute_stats(
        centroids: np.ndarray, previous_centroids: np.ndarray
    ) -> np.ndarray:
        def compute_batch_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "cluster": np.arange(k),
                        "sums": to_list_array(
                            _compute_cluster_stats(batch, centroids, previous_centroids)
                        ),
                    }
                )

        partial_sums = directions.mapInArrow(
            compute_batch_stats, "cluster bigint, sums array<double>"
        )
        totals = partial_sums.groupBy("cluster").agg(
            vector_sum("sums", width + 2).alias("sums")
        )
        return to_matrix(totals.toArrow().sort_by("cluster")["sums"])

    final_centroids = _refine_centroids(
        _to_unit_matrix(seeds.toArrow().sort_by("cluster")),
        compute_stats,
        CONVERGENCE_TOLERANCE,
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "vector": batch["vector"],
                    "cluster": _find_nearest_centroids(
                        _to_unit_matrix(batch), final_centroids
                    ),
                }
            )

    return directions.mapInArrow(assign_clusters, "vector array<float>, cluster bigint")


def initialize_clusters(
    directions: DataFrame, width: int, k: int, seed: int
) -> DataFrame:
    """Assign an initial ``cluster`` to each direction and flag one per cluster with ``is_seed``.

    Requires more than ``k`` distinct directions, each with a ``weight``.
    """

    def cluster_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("place")
        cluster_ids = np.unique(cell["cluster"])
        points = _to_unit_matrix(cell)
        centroids = _fit_kmeans_in_memory(cell, len(cluster_ids), seed)
        nearest = _find_nearest_centroids(points, centroids)
        similarity_order = np.argsort(
            -(points * centroids[nearest]).sum(axis=1), kind="stable"
        )
        is_seed = np.isin(
            np.arange(len(cell)),
            similarity_order[
                np.unique(nearest[similarity_order], return_index=True)[1]
            ],
        )
        return pa.table(
            {
                "candidate": cell["candidate"],
                "cluster": cluster_ids[nearest],
                "is_seed": is_seed,
            }
        )

    unit_vector = l2_normalize(col("vector").cast("array<double>"))
    indexed = with_row_number(directions, "id", [xxhash64("vector"), "vector"])
    points = oversample_candidates(
        indexed.withColumns({"given": col("vector"), "vector": unit_vector}),
        width,
        k,
        seed,
    )
    candidate_vector = expr("first(if(id = candidate, given, NULL), true) AS vector")
    candidates, num_candidates = materialize_with_count(
        points.groupBy("candidate").agg(
            F.sum("weight").alias("weight"), candidate_vector
        )
    )
    num_cells = min(math.ceil(num_candidates / POINTS_PER_CELL), k)
    partitioned = (
        with_row_number(
            with_lsh_codes(candidates, [0], seed), "place", ["code", "candidate"]
        )
        .withColumn(
            "cluster", expr(f"cast(place AS decimal(19,0)) * {k} div {num_candidates}")
        )
        .withColumn(
            "block", expr(f"int(cast(cluster AS decimal(19,0)) * {num_cells} div {k})")
        )
    )
    num_tasks = compute_task_count(directions.sparkSession, num_cells, 32)
    clusters = materialize(
        map_blocks(
            partitioned,
            num_tasks,
            cluster_cell,
            "candidate long, cluster long, is_seed boolean",
        )
    )
    assigned = points.join(clusters, "candidate")
    return assigned.selectExpr(
        "given AS vector", "weight", "cluster", "is_seed AND id = candidate AS is_seed"
    )


def _score_against_centroids(members: pa.Table, centroids: pa.Table) -> pa.Table:
    """Add each member's ``nearest`` cluster and its cosine similarity to its current centroid (``fit``).

    Ties go to the current cluster.
    """
    centroids = centroids.sort_by("cluster")
    centroid_vectors = _to_unit_matrix(centroids)
    cluster_ids = centroids["cluster"].to_numpy()

    def score_batch(batch: pa.Table) -> pa.Table:
        points = _to_unit_matrix(batch) if len(batch) else centroid_vectors[:0]
        current_clusters = batch["cluster"].to_numpy()
        nearest = _find_nearest_centroids(points, centroid_vectors)
        best_scores, current_scores = (
            (points * centroid_vectors[indices]).sum(axis=1)
            for indices in (nearest, np.searchsorted(cluster_ids, current_clusters))
        )
        scored = batch.select(["vector", "weight", "cluster"]).append_column(
            "fit", pa.array(current_scores)
        )
        return scored.append_column(
            "nearest",
            pa.array(
                np.where(
                    best_scores > current_scores + 1e-12,
                    cluster_ids[nearest],
                    current_clusters,
                )
            ),
        )

    offsets = range(0, max(len(members), 1), POINTS_PER_BATCH)
    return pa.concat_tables(
        score_batch(members.slice(offset, POINTS_PER_BATCH)) for offset in offsets
    )


def _score_by_region(
    members: DataFrame, centroids: DataFrame, k: int, iteration: int, seed: int
) -> DataFrame:
    """Apply ``_score_against_centroids`` within the region of each member's centroid, salting large regions."""
    region_expr = (
        f"cast(place AS decimal(19,0)) * {math.ceil(k / CENTRES_PER_REGION)} div {k}"
    )
    regions = materialize(
        with_row_number(
            with_lsh_codes(centroids, [iteration], seed), "place", ["code", "cluster"]
        )
        .withColumn("region", expr(region_expr))
        .withColumn(
            "slices",
            ceil(F.sum("points").over(Window.partitionBy("region")) / POINTS_PER_TASK),
        )
    )
    members_with_region = members.join(
        regions.select("cluster", "region", "slices"), "cluster"
    )
    salted_inputs = (
        members_with_region.withColumn("slice", expr("pmod(xxhash64(vector), slices)")),
        regions.withColumn("slice", expr("explode(sequence(0L, slices - 1))")),
    )
    left, right = (
        realias_columns(df).groupBy("region", "slice") for df in salted_inputs
    )
    schema = (
        "vector array<float>, weight bigint, cluster bigint, fit double, nearest bigint"
    )
    return left.cogroup(right).applyInArrow(
        lambda region_members, region_centroids: _score_against_centroids(
            region_members, region_centroids
        ),
        schema,
    )


def _estimate_misassignment_rate(
    scored: DataFrame, centroids: DataFrame, width: int, k: int, seed: int
) -> float:
    """Return the weighted fraction of a random sample for which an exact search finds a closer centroid."""
    sample = (
        scored.withColumn("id", seeded_hash(seed, "vector"))
        .orderBy("id")
        .limit(AUDIT_SAMPLE_SIZE)
    )
    sample = materialize(
        sample.selectExpr("0 AS kind", "id", "vector", "1 AS k", "weight", "fit")
    )
    items = centroids.select(
        lit(0).alias("kind"),
        col("cluster").alias("item"),
        l2_normalize("vector").alias("vector"),
    )
    best_matches = find_top_matches(
        sample,
        items.dropna(),
        Tiling.of(scored.sparkSession, AUDIT_SAMPLE_SIZE, k, width),
    )
    return (
        sample.join(best_matches, "id")
        .selectExpr("sum(if(score > fit + 1e-6, weight, 0)) / sum(weight)")
        .first()[0]
    )


def _cluster_with_centroid_table(
    members: DataFrame, width: int, k: int, seed: int
) -> DataFrame:
    """Run Lloyd iterations from an initial assignment. A cluster that would lose all members keeps the closest one."""
    reassignment_rate = expr("sum(if(nearest != cluster, weight, 0)) / sum(weight)")
    for iteration in range(1, MAX_PASSES + 1):
        weighted = members.withColumn(
            "vector", expr("transform(vector, entry -> double(entry) * weight)")
        )
        aggregations = vector_sum("vector", width).alias("vector"), count("*").alias(
            "points"
        )
        centroids = materialize(weighted.groupBy("cluster").agg(*aggregations))
        scored, metrics = materialize_with_metrics(
            _score_by_region(members, centroids, k, iteration, seed),
            moving=reassignment_rate,
        )
        if metrics["moving"] <= CONVERGENCE_TOLERANCE:
            if (
                k <= CENTRES_PER_REGION
                or _estimate_misassignment_rate(
                    scored, centroids, width, k, seed + iteration
                )
                <= CONVERGENCE_TOLERANCE
            ):
                break
        closest_member = max_by("vector", struct("fit", "vector")).alias("stays")
        emptied_clusters = (
            scored.groupBy("cluster")
            .agg(closest_member, expr("bool_and(nearest != cluster) AS gone"))
            .filter("gone")
        )
        reassigned = join_aggregate(
            scored, emptied_clusters, "cluster", "left"
        ).selectExpr(
            "vector", "weight", "if(vector = stays, cluster, nearest) AS cluster"
        )
        previous_members = members
        members = materialize(reassigned)
        release(previous_members, centroids, scored)
    else:
        _warn_not_converged(metrics["moving"])
    return members


def cosine_kmeans(points: DataFrame, width: int, k: int, seed: int = 0) -> DataFrame:
    """Cluster the rows by their unit ``vector``, adding a zero-based bigint ``cluster`` column.

    Identical directions are deduplicated and weighted by count. If fewer than ``k`` remain, each is its own cluster.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Cast to single precision to merge directions that differ only by rounding error from normalization.
    keyed = points.withColumn("direction", col("vector").cast("array<float>"))
    directions, num_directions = materialize_with_count(
        keyed.groupBy(col("direction").alias("vector")).agg(count("*").alias("weight"))
    )
    if num_directions <= k:
        clusters = with_row_number(directions, "cluster", ["vector"])
    elif k <= MAX_BROADCAST_CENTROIDS:
        seeds = initialize_clusters(directions, width, k, seed).filter("is_seed")
        clusters = _cluster_with_broadcast_centroids(directions, seeds, width, k)
    else:
        clusters = _cluster_with_centroid_table(
            materialize(initialize_clusters(directions, width, k, seed)), width, k, seed
        )
    return join_aggregate(
        keyed, clusters.selectExpr("vector AS direction", "cluster"), "direction"
    ).drop("direction")
