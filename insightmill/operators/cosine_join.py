"""Cosine similarity self-join on unit vectors, using prefix filtering and norm bounds to avoid a cross join.

A *feature* is a dimension with a sign, and its *mass* in a vector is the squared value. Only shared features increase
the cosine of two vectors, so it is bounded by the product of their norms over those features (Anastasiu and Karypis,
2014). With features ordered by ascending frequency, the threshold limits how much mass a vector can skip before the
first shared feature, before the second, and so on. Each vector is indexed under every *signature* (list of first shared
features) within that limit, and only vectors that share a signature are compared.

Longer signatures give smaller buckets but more replication, so a bucket is refined only while that lowers the cost
(Wang, Li and Feng, 2012). Buckets that remain large are split into tiles. A pair is emitted only under the signature
that lists exactly its first shared features, so the output has no duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from insightmill.functions.matrices import to_list_array, to_matrix
from insightmill.session import compute_task_count
from insightmill.storage.scratch import materialize, materialize_with_metrics

SIMILARITY_DECIMALS = 9
ROWS_PER_PART = 8192
# Estimated cost of indexing one more copy of a vector, measured in comparisons.
COPY_COST = 50

_ROWS_PER_BATCH = 256
_COMPARISONS_PER_TASK = 200_000_000
# A pair needs at least one ``strong`` vector; otherwise too much mass has been skipped to reach the threshold.
_PAIR_COUNT_EXPR = (
    "double(strong) * (size - strong) + double(strong) * (strong - 1) / 2"
)


@dataclass(frozen=True)
class _PruningBounds:
    """The feature order (rarest first) and a lower bound just below any cosine that rounds to the threshold."""

    order: np.ndarray
    least: float

    def masses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mass of each feature, followed by a zero-mass sentinel that terminates a signature."""
        signed = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])[
            :, self.order
        ]
        return np.pad(signed**2, ((0, 0), (0, 1)))

    def extend(
        self, passthrough_cols: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each one-feature ``signature`` extension with its remaining mass (``left``) and ``passthrough_cols``."""
        for batch in batches:
            masses = self.masses(to_matrix(batch["vector"]))
            signatures = to_matrix(batch["signature"])
            signature_mass = np.take_along_axis(masses, signatures, 1).sum(
                axis=1, keepdims=True
            )
            remaining_mass = (
                signature_mass + np.cumsum(masses[:, ::-1], axis=1)[:, ::-1]
            )
            features = np.arange(masses.shape[1])
            in_suffix = features > signatures.max(axis=1, initial=-1, keepdims=True)
            row_indices, next_features = np.nonzero(
                in_suffix
                & (remaining_mass >= self.least**2)
                & ((masses > 0) | (features == features[-1]))
            )
            extended_signatures = to_list_array(
                np.column_stack([signatures[row_indices], next_features]).astype(
                    np.int32
                )
            )
            columns = [batch[name].take(row_indices) for name in passthrough_cols]
            yield pa.record_batch(
                [
                    *columns,
                    extended_signatures,
                    remaining_mass[row_indices, next_features],
                ],
                [*passthrough_cols, "signature", "left"],
            )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return the similar pairs for the tile's signature, across its two parts or within its single part."""
        tile = tile.sort_by([("left", "descending")])
        vectors = to_matrix(tile["vector"])
        signature = tile["signature"][0].as_py()
        ids = tile["id"].to_numpy()
        parts = tile["part"].to_numpy()
        norms = np.sqrt(tile["left"].to_numpy())
        skipped = self.masses(vectors)[:, : max(signature, default=0)] > 0
        skipped[:, signature[:-1]] = False
        low_rows, high_rows = (
            np.flatnonzero(parts == tile[side][0].as_py()) for side in ("low", "high")
        )
        matches = [(ids[:0], ids[:0], norms[:0])]
        high_matrix = vectors[high_rows].T
        for start in range(0, len(low_rows), _ROWS_PER_BATCH):
            batch_rows = low_rows[start : start + _ROWS_PER_BATCH]
            col_offset = start if tile["low"][0] == tile["high"][0] else 0
            cosines = (
                vectors[batch_rows]
                @ high_matrix[
                    :,
                    col_offset : np.count_nonzero(
                        norms[high_rows] * norms[batch_rows[0]] >= self.least
                    ),
                ]
            )
            match_indices = np.nonzero(cosines >= self.least)
            lhs = batch_rows[match_indices[0]]
            rhs = high_rows[col_offset + match_indices[1]]
            is_canonical = ((lhs < rhs) | (parts[lhs] != parts[rhs])) & ~(
                skipped[lhs] & skipped[rhs]
            ).any(axis=1)
            matches.append(
                (
                    ids[lhs[is_canonical]],
                    ids[rhs[is_canonical]],
                    cosines[match_indices][is_canonical],
                )
            )
        lhs, rhs, cosines = map(np.concatenate, zip(*matches))
        return pa.table(
            [np.minimum(lhs, rhs), np.maximum(lhs, rhs), cosines],
            ["id", "other_id", "similarity"],
        )


def _bounds(points: DataFrame, width: int, threshold: float) -> _PruningBounds:
    entries = points.select(posexplode("vector")).filter("col != 0")
    counts = dict(
        entries.groupBy(expr(f"pos + if(col < 0, {width}, 0)")).count().collect()
    )
    return _PruningBounds(
        np.array(sorted(counts, key=lambda feature: (counts[feature], feature)), int),
        threshold - 1e-8,
    )


def _compute_bucket_stats(entries: DataFrame, bounds: _PruningBounds) -> DataFrame:
    """Compute the ``size``, ``strong`` vector count and ``cost`` of each bucket that could contain a similar pair."""
    strong_count = count_if(col("left") >= bounds.least).alias("strong")
    sizes = (
        entries.groupBy("signature")
        .agg(count("*").alias("size"), strong_count)
        .filter("size > 1 AND strong > 0")
    )
    return sizes.withColumn("cost", expr(f"{_PAIR_COUNT_EXPR} + {COPY_COST}D * size"))


def _assign_signature_buckets(
    points: DataFrame, bounds: _PruningBounds
) -> tuple[DataFrame, float]:
    """Return the vectors with their final signatures and bucket sizes, and the number of candidate pairs."""
    entries = points.selectExpr(
        "id", "vector", "CAST(array() AS array<int>) AS signature", "1D AS left"
    )
    buckets = _compute_bucket_stats(entries, bounds)
    finalized = []
    num_pairs = 0.0
    # At a threshold of 0 or below, vectors with no shared feature can match, so signatures cannot prune pairs.
    can_extend = ~array_contains("signature", len(bounds.order)) & lit(bounds.least > 0)
    while True:
        extensions = entries.mapInArrow(
            partial(bounds.extend, []), "signature array<int>, left double"
        )
        child_buckets = materialize(
            _compute_bucket_stats(extensions, bounds).withColumn(
                "parent", F.slice("signature", 1, len(finalized))
            )
        )
        child_costs = child_buckets.groupBy(col("parent").alias("signature")).agg(
            F.sum("cost").alias("finer_cost")
        )
        should_refine = can_extend & expr("coalesce(finer_cost, 0) < cost")
        flagged_buckets, metrics = materialize_with_metrics(
            buckets.join(child_costs, "signature", "left").withColumn(
                "refine", should_refine
            ),
            refined=count_if("refine"),
            pairs=expr(f"sum(if(refine, 0, {_PAIR_COUNT_EXPR}))"),
        )
        finalized.append(
            entries.join(
                flagged_buckets.filter("NOT refine").select(
                    "signature", "size", "strong"
                ),
                "signature",
            )
        )
        num_pairs += metrics["pairs"] or 0
        if not metrics["refined"]:
            return reduce(DataFrame.unionByName, finalized), num_pairs
        signatures_to_refine = flagged_buckets.filter("refine").select("signature")
        buckets = child_buckets.join(
            signatures_to_refine.toDF("parent"), "parent", "left_semi"
        )
        schema = "id bigint, vector array<double>, signature array<int>, left double"
        extended_entries = entries.join(signatures_to_refine, "signature").mapInArrow(
            partial(bounds.extend, ["id", "vector"]), schema
        )
        entries = materialize(extended_entries.join(buckets, "signature", "left_semi"))


def cosine_join(
    points: DataFrame, width: int, threshold: float, rows_per_part: int = ROWS_PER_PART
) -> tuple[DataFrame, int]:
    """Find all pairs whose cosine similarity, rounded to 9 decimals, is at least ``threshold``.

    ``points`` must be a materialized table of distinct ids and unit vectors of ``width`` doubles. Returns the pairs
    (``id`` < ``other_id``, with their ``similarity``) and the number of comparisons remaining after pruning.
    """
    bounds = _bounds(points, width, threshold)
    entries, num_comparisons = _assign_signature_buckets(points, bounds)
    strong_parts, weak_parts = (
        ceil(expr(count_expr) / rows_per_part)
        for count_expr in ("strong", "size - strong")
    )
    is_strong = col("left") >= bounds.least
    id_hash = xxhash64("id")
    part = when(is_strong, pmod(id_hash, strong_parts)).otherwise(
        strong_parts + pmod(id_hash, weak_parts)
    )
    other_parts = sequence(
        lit(0), strong_parts + when(is_strong, weak_parts).otherwise(0) - 1
    )
    replicated = entries.select(
        "id",
        "vector",
        "signature",
        "left",
        part.alias("part"),
        explode(other_parts).alias("other"),
    )
    replicated = replicated.withColumns(
        {"low": F.least("part", "other"), "high": greatest("part", "other")}
    )
    tile_key = ["signature", "low", "high"]
    num_tasks = compute_task_count(
        points.sparkSession, num_comparisons, _COMPARISONS_PER_TASK
    )
    tiles = replicated.repartition(num_tasks, *tile_key).groupBy(*tile_key)
    pairs = tiles.applyInArrow(
        lambda tile: bounds.compare(tile),
        "id bigint, other_id bigint, similarity double",
    )
    return pairs.filter(F.round("similarity", SIMILARITY_DECIMALS) >= threshold), int(
        num_comparisons
    )
