"""Approximate nearest-neighbour search that gives a vertex candidate segments beyond those of its friends.

A segment's trait affinity decreases with its squared size, so apart from the segments of a vertex's friends, only the
small segments of its lookalikes can score highest. Lookalikes are computed once, within blocks of a few
locality-sensitive hashing (LSH) orderings.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from insightmill.functions.matrices import to_matrix
from insightmill.operators.joins import map_blocks
from insightmill.operators.neighbours import POINTS_PER_TASK, with_lsh_codes
from insightmill.operators.ordering import with_row_number, top_k_per_group
from insightmill.session import compute_task_count

LOOKALIKES_PER_POINT = 16

_NUM_ORDERS = 4


def _find_nearest_in_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("id")
    vectors = to_matrix(block["vector"]).astype(float)
    indices = np.arange(len(block))
    similarities = vectors @ vectors.T
    k = min(LOOKALIKES_PER_POINT, len(block) - 1)
    np.fill_diagonal(similarities, -np.inf)

    def find_top_k(index: int) -> np.ndarray:
        candidates = np.flatnonzero(
            similarities[index] >= np.partition(similarities[index], -k)[-k]
        )
        return candidates[
            np.lexsort((abs(candidates - index), -similarities[index, candidates]))[:k]
        ]

    src = indices.repeat(k)
    dst = np.concatenate([find_top_k(index) for index in indices])
    columns = [
        block["id"].take(src),
        block["id"].take(dst),
        -similarities[src, dst],
        abs(src - dst),
    ]
    return pa.table(columns, ["id", "lookalike", "distance", "gap"])


def find_lookalikes(
    points: DataFrame, point_count: int, block_size: int, seed: int
) -> DataFrame:
    """Return nearest-neighbour pairs (``id``, ``lookalike``) for ``point_count`` rows of ``id`` and unit ``vector``.

    Ties are broken by proximity in ID order. Any number of vertices with identical traits therefore link to adjacent
    ones and can pair up in parallel, instead of all contending for the few lowest IDs.
    """
    block_count = math.ceil(point_count / block_size)
    ranked_points = with_row_number(
        with_lsh_codes(points, range(_NUM_ORDERS), seed),
        "place",
        ["order", "code", "id"],
    )
    blocked_points = ranked_points.selectExpr(
        "id",
        "vector",
        f"int(cast(place AS decimal(19,0)) * {block_count} div {point_count}) AS block",
    )
    task_count = compute_task_count(
        points.sparkSession, point_count * _NUM_ORDERS, POINTS_PER_TASK
    )
    neighbours = map_blocks(
        blocked_points,
        task_count,
        _find_nearest_in_block,
        "id bigint, lookalike bigint, distance double, gap bigint",
    )
    distinct_pairs = (
        neighbours.repartition("id")
        .groupBy("id", "lookalike")
        .agg(F.min(struct("distance", "gap")).alias("apart"))
    )
    return top_k_per_group(
        distinct_pairs, LOOKALIKES_PER_POINT, ["apart", "lookalike"], ["id"]
    ).select("id", "lookalike")
