"""Approximate nearest neighbour search by cosine similarity, in near-linear time.

Vectors are sorted by a random-hyperplane locality-sensitive hash (LSH), which puts similar ones close together, and are
compared only within short runs of that sort order. Each additional order finds neighbours that earlier ones missed.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from insightmill.functions.matrices import to_list_array, to_matrix
from insightmill.functions.numbers import seeded_hash
from insightmill.operators.joins import map_blocks
from insightmill.operators.matching import (
    Tiling,
    compute_top_k_scores,
    find_top_matches,
)
from insightmill.operators.ordering import with_row_number, top_k_per_group
from insightmill.session import compute_task_count
from insightmill.storage.scratch import materialize, release

RUN_LENGTH = 2048
POINTS_PER_TASK = 250_000
MAX_ORDERS = 1024
ORDERS_PER_PASS = 4
MAX_RUN_LENGTH = 65_536
AUDIT_SAMPLE_SIZE = 500
_CODE_BITS = 62


def with_lsh_codes(vectors: DataFrame, orders: Sequence[int], seed: int) -> DataFrame:
    """Emit each row once per ``order``, with an LSH ``code`` whose leading bits tend to match for similar vectors."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, codes = to_matrix(batch["vector"]), []
            for order in orders:
                planes = np.random.default_rng([seed % 2**64, order]).standard_normal(
                    (points.shape[1], _CODE_BITS)
                )
                # Hyperplanes that contain the all-ones diagonal split non-negative vectors roughly evenly.
                codes.append(
                    (points @ (planes - planes.mean(axis=0)) > 0)
                    @ (1 << np.arange(_CODE_BITS))
                )
            yield batch.append_column("codes", to_list_array(np.column_stack(codes)))

    encoded = vectors.mapInArrow(
        encode, f"{vectors.schema.toDDL()}, codes array<bigint>"
    )
    return encoded.select(*vectors.columns, posexplode("codes").alias("order", "code"))


def _find_neighbours_in_runs(
    points: DataFrame,
    num_points: int,
    k: int,
    orders: range,
    seed: int,
    run_length: int,
) -> DataFrame:
    def search_run(run: pa.Table) -> pa.Table:
        run = run.sort_by("id")
        vectors = to_matrix(run["vector"])
        self_indices = np.arange(len(run))
        row, _, column, score = compute_top_k_scores(
            vectors, vectors, np.full(len(run), k), (self_indices, self_indices), 12
        )
        return pa.table(
            {"id": run["id"].take(row), "item": run["id"].take(column), "score": score}
        )

    num_runs = math.ceil(num_points / run_length)
    numbered = with_row_number(
        with_lsh_codes(points, orders, seed), "place", ["order", "code", "id"]
    )
    block_expr = (
        f"int(cast(place AS decimal(19,0)) * {num_runs} div {num_points}) AS block"
    )
    num_partitions = compute_task_count(
        points.sparkSession, num_points * len(orders), POINTS_PER_TASK
    )
    return map_blocks(
        numbered.selectExpr("id", "vector", block_expr),
        num_partitions,
        search_run,
        "id bigint, item bigint, score double",
    )


def _find_exact_neighbours(
    probes: DataFrame, points: DataFrame, tiling: Tiling, k: int
) -> DataFrame:
    queries = probes.selectExpr("0 AS kind", "id", "vector", f"{k} AS k")
    items = points.selectExpr("0 AS kind", "id AS item", "vector")
    self_pairs = queries.selectExpr("kind", "id", "id AS item")
    return find_top_matches(queries, items, tiling, self_pairs, decimals=12).select(
        "id", "item", "score"
    )


def _find_distinct_neighbours(
    points: DataFrame, width: int, k: int, min_recall: float, seed: int, run_length: int
) -> DataFrame:
    """Return ``id``, ``item`` and ``score`` for ``k`` neighbours per point. The vectors must be distinct."""
    spark = points.sparkSession
    num_points = points.count()
    if num_points <= run_length:
        return _find_neighbours_in_runs(
            points, max(num_points, 1), k, range(1), seed, run_length
        )
    audit_sample = points.orderBy(seeded_hash(seed, "id")).limit(AUDIT_SAMPLE_SIZE)
    ground_truth = _find_exact_neighbours(
        audit_sample, points, Tiling.of(spark, AUDIT_SAMPLE_SIZE, num_points, width), k
    )
    floors = materialize(
        ground_truth.groupBy("id").agg((F.min("score") - 1e-9).alias("floor"))
    )
    top_k = None
    for first_order in range(0, MAX_ORDERS, ORDERS_PER_PASS):
        matches = _find_neighbours_in_runs(
            points,
            num_points,
            k,
            range(first_order, first_order + ORDERS_PER_PASS),
            seed,
            run_length,
        )
        candidates = matches if top_k is None else matches.unionByName(top_k)
        scores = (
            candidates.repartition("id")
            .groupBy("id", "item")
            .agg(F.max("score").alias("score"))
        )
        ranked = top_k_per_group(
            scores, k, [F.round("score", 12).desc(), "item"], ["id"]
        )
        previous = top_k
        top_k = materialize(ranked.drop("place"))
        release(previous)
        recall = (
            top_k.join(floors, "id").selectExpr("avg(int(score >= floor))").first()[0]
        )
        if recall >= min_recall:
            return top_k
        run_length = max(min(2 * run_length, MAX_RUN_LENGTH), run_length)
    raise RuntimeError(
        f"after {MAX_ORDERS} orders the recall is {recall:.3f}, short of the {min_recall} asked for"
    )


def find_nearest_neighbours(
    points: DataFrame,
    width: int,
    k: int,
    min_recall: float = 0.96,
    seed: int = 0,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each point, given its ``id`` and unit ``vector``.

    Returns ``id``, ``place``, ``neighbour`` and the exact ``similarity``. Vectors are deduplicated before the search.
    Sort orders are added, and their runs lengthened, until recall on a random audit sample reaches ``min_recall``.
    """
    if not 0 <= min_recall <= 1:
        raise ValueError("min_recall must lie between 0 and 1")
    representatives = top_k_per_group(
        points.withColumn("hash", xxhash64("vector")), k + 1, ["id"], ["hash", "vector"]
    )
    groups = materialize(
        representatives.groupBy("hash", "vector").agg(
            F.min("id").alias("id"), collect_list("id").alias("ids")
        )
    )
    distinct_points = groups.select("id", "vector")
    neighbours = _find_distinct_neighbours(
        distinct_points, width, k, min_recall, seed, max(run_length, 4 * k + 4)
    )
    candidates = (
        neighbours.unionByName(groups.selectExpr("id", "id AS item", "1D AS score"))
        .join(groups.selectExpr("id AS item", "ids"), "item")
        .selectExpr(
            "id", "-least(round(score, 12), 1) AS distance", "explode(ids) AS neighbour"
        )
        .groupBy("id")
        .agg(
            F.slice(
                sort_array(collect_list(struct("distance", "neighbour"))), 1, k + 1
            ).alias("shortlist")
        )
    )
    top_k_excluding_self = F.slice(
        F.filter("shortlist", lambda candidate: candidate["neighbour"] != col("id")),
        1,
        k,
    )
    return (
        points.join(distinct_points.join(candidates, "id").drop("id"), "vector")
        .select("id", posexplode(top_k_excluding_self))
        .selectExpr(
            "id", "pos + 1 AS place", "col.neighbour", "-col.distance AS similarity"
        )
    )
