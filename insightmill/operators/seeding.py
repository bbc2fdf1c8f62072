"""Oversampling of candidate centroids for k-means initialization (scalable k-means++; Bahmani et al., 2012).

Each round samples points independently, with probability proportional to their weight and their squared distance from
the current candidates. For any k, a few rounds yield a small multiple of k candidates that cover all the points. Both
points and candidates remain distributed DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when

from insightmill.functions.numbers import seeded_uniform
from insightmill.operators.cone_search import ConeIndex
from insightmill.storage.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    release,
)

SAMPLING_ROUNDS = 3
MIN_SAMPLES_PER_ROUND = 64

# Keep the sampling probability nonzero for points very close to a candidate, so sampling can always reach k candidates.
_MIN_DISTANCE = 1e-12


def oversample_candidates(
    points: DataFrame, width: int, k: int, seed: int
) -> DataFrame:
    """Sample at least ``k`` candidates and assign each point the ID of a nearby ``candidate``.

    ``points`` (``id``, ``weight``, unit ``vector``) must have more than ``k`` rows. Each candidate is assigned to
    itself. ``gap`` is half the squared distance from a point to its candidate.
    """
    cost = col("weight") * col("gap")
    initial_points = points.withColumns(
        {"gap": lit(3.0), "candidate": lit(None).cast("long")}
    )
    points, metrics = materialize_with_metrics(initial_points, odds=F.sum(cost))
    round_count = candidate_count = 0
    while metrics["odds"] and (round_count < SAMPLING_ROUNDS or candidate_count < k):
        random_value = seeded_uniform(seed, lit(round_count), "id")
        round_count = round_count + 1
        is_sampled = random_value * metrics["odds"] < cost * max(
            k, MIN_SAMPLES_PER_ROUND
        )
        sampled_points, sample_count = materialize_with_count(
            points.filter(is_sampled).selectExpr("id AS item", "vector")
        )
        nearest, _ = ConeIndex(sampled_points, width).nearest(
            points.filter("gap > 0"), 1, home_only=True
        )
        new_match = struct(
            greatest(1 - col("score"), lit(_MIN_DISTANCE)).alias("gap"),
            expr("item AS candidate"),
        )
        best_match = least(
            struct("gap", "candidate"), when(col("item").isNotNull(), new_match)
        )
        best_match = when(
            is_sampled, expr("struct(0D AS gap, id AS candidate)")
        ).otherwise(best_match)
        updated_points = points.join(nearest, "id", "left").withColumns(
            {name: best_match[name] for name in ("gap", "candidate")}
        )
        previous_points, (points, metrics) = points, materialize_with_metrics(
            updated_points.select(points.columns), odds=F.sum(cost)
        )
        candidate_count += sample_count
        release(previous_points, sampled_points)
    return points
