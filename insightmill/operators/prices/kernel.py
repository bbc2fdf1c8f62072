"""Kernel regression on normalized price windows (Shah and Zhang, 2014).

A window's estimate is the mean of the price changes that followed the historical windows of the same span, weighted by
``exp(sharpness * correlation)``. All functions take DataFrames from ``windows.normalize_windows``.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from insightmill.functions.matrices import sum_rows_by, to_list_array, to_matrix
from insightmill.functions.numbers import is_finite, seeded_hash
from insightmill.operators.cone_search import ConeIndex, Effort
from insightmill.operators.matching import (
    VALUES_PER_BLOCK,
    SCORES_PER_BATCH,
    Tiling,
    apply_per_kind,
)
from insightmill.operators.ordering import top_k_per_group
from insightmill.session import get_core_count, setting, run_concurrently
from insightmill.sources.prices import SPANS
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_bucketed,
    materialize_with_count,
    release,
)

SHARPNESS = 2.0
PROTOTYPES = 512
WINDOW_KEY = ["dataset", "sample_id", "span"]

_WINDOW_KEY_SCHEMA = "dataset string, sample_id bigint, span int"
_PARTIAL_SUMS_SCHEMA = (
    f"{_WINDOW_KEY_SCHEMA}, past_windows bigint, weighted double, weights double"
)
_MIN_ROWS_PER_BLOCK = 1000
_HISTORY_BATCH_SIZE = 2048
_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size in bytes. Spark's default of 10,000 rows is too large for long windows."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def _as_probes(windows: DataFrame) -> DataFrame:
    return windows.selectExpr("*", "span AS kind", "sample_id AS id")


def _as_items(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "span AS kind", "sample_id AS item", "vector", "next_change AS change"
    )


def _search_per_span(
    windows: DataFrame,
    history: DataFrame,
    tiling: Tiling | None,
    search_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``search_fn`` to each span's probes and items, sizing the tiles per span unless ``tiling`` is given."""
    tagged_spans = windows.selectExpr("span", "0 AS side").union(
        history.selectExpr("span", "1")
    )
    row_counts = Counter(
        {}
        if tiling
        else {
            row[:2]: row[2]
            for row in tagged_spans.groupBy("span", "side").count().collect()
        }
    )
    span_results = [
        search_fn(
            _as_probes(windows.filter(col("span") == span)),
            _as_items(history.filter(col("span") == span)),
            tiling
            or Tiling.of(
                windows.sparkSession, row_counts[span, 0], row_counts[span, 1], span
            ),
        )
        for span in sorted({span for span, _ in row_counts}) or SPANS
    ]
    return reduce(DataFrame.unionByName, span_results)


def _partial_sums(sharpness: float, probes: pa.Table, items: pa.Table) -> pa.Table:
    probe_vectors = to_matrix(probes["vector"])
    sums = np.zeros((len(probes), 2))
    for batch in filter(len, items.to_batches(_HISTORY_BATCH_SIZE)):
        item_vectors, labels = to_matrix(batch["vector"]).T, np.column_stack(
            [batch["change"], np.ones(len(batch))]
        )
        chunks = np.array_split(
            probe_vectors, len(probes) * len(batch) // SCORES_PER_BATCH + 1
        )
        sums += np.vstack(
            [np.exp(chunk * sharpness @ item_vectors) @ labels for chunk in chunks]
        )
    weighted_sums, total_weights = sums.T
    columns = [
        *probes.select(WINDOW_KEY).columns,
        np.full(len(probes), len(items)),
        weighted_sums,
        total_weights,
    ]
    return pa.table(columns, [*WINDOW_KEY, "past_windows", "weighted", "weights"])


def _aggregate_estimates(windows: DataFrame, partial_sums: DataFrame) -> DataFrame:
    default_rows = windows.selectExpr(*WINDOW_KEY, "next_change", "0L AS past_windows")
    return (
        partial_sums.unionByName(default_rows, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max("next_change").alias("next_change"),
            F.sum("past_windows").alias("past_windows"),
            (F.sum("weighted") / F.sum("weights")).alias("estimate"),
        )
    )


def compute_kernel_estimates(
    windows: DataFrame,
    history: DataFrame,
    sharpness: float = SHARPNESS,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Return each window's exact ``estimate`` and the number of labelled ``past_windows`` it is based on."""

    def compute_partial_sums(
        probes: DataFrame, items: DataFrame, span_tiling: Tiling
    ) -> DataFrame:
        return span_tiling.apply(
            probes, items, partial(_partial_sums, sharpness), _PARTIAL_SUMS_SCHEMA
        )

    with limit_arrow_batch_size(windows.sparkSession):
        partial_sums = materialize(
            _search_per_span(
                windows,
                history.filter(is_finite("next_change")),
                tiling,
                compute_partial_sums,
            )
        )
    return _aggregate_estimates(windows, partial_sums)


class BlockedHistory:
    """Historical windows, partitioned into blocks and bucketed once for reuse across scoring batches."""

    def __init__(
        self, history: DataFrame, rows_per_block: int = VALUES_PER_BLOCK // max(SPANS)
    ) -> None:
        items, item_count = materialize_with_count(
            _as_items(history.filter(is_finite("next_change")))
        )
        parallelism = min(
            get_core_count(history.sparkSession), item_count // _MIN_ROWS_PER_BLOCK
        )
        self._rows_per_block = rows_per_block
        self._blocks = max(math.ceil(item_count / rows_per_block), parallelism, 1)
        block_id = pmod(xxhash64("item"), self._blocks).cast("int")
        self._items = materialize_bucketed(
            items.withColumn("block", block_id), ["block"], 2 * self._blocks
        )
        release(items)

    def partial_sums(
        self, windows: DataFrame, sharpness: float = SHARPNESS
    ) -> DataFrame:
        """Compute partial sums per block. ``windows`` is replicated to every block and must not exceed one in size."""
        probes = _as_probes(windows).withColumn(
            "block", explode(sequence(lit(0), lit(self._blocks - 1)))
        )
        cogrouped = probes.groupBy("block").cogroup(self._items.groupBy("block"))
        return cogrouped.applyInArrow(
            apply_per_kind(partial(_partial_sums, sharpness), _PARTIAL_SUMS_SCHEMA),
            _PARTIAL_SUMS_SCHEMA,
        )

    def estimates(self, windows: DataFrame, sharpness: float = SHARPNESS) -> DataFrame:
        """Return the same result as ``compute_kernel_estimates``, processing large inputs in batches."""
        windows, window_count = materialize_with_count(windows)
        batch_count = max(math.ceil(window_count / self._rows_per_block), 1)
        batches = (
            windows.filter(pmod(xxhash64("sample_id"), batch_count) == batch_id)
            for batch_id in range(batch_count)
        )
        return _aggregate_estimates(
            windows,
            union_scratch_tables(
                [materialize(self.partial_sums(batch, sharpness)) for batch in batches]
            ),
        )


def _group_by_span(rows: pa.Table | pa.RecordBatch) -> dict:
    return {
        span: rows.filter(pc.equal(rows["span"], span))
        for span in rows["span"].unique().to_pylist()
    }


def _summarize_history(
    history: DataFrame, prototype_count: int, seed: int
) -> dict[int, np.ndarray]:
    """Sum (1, vector) and change * (1, vector) over the windows nearest to each prototype, per span."""
    distinct_vectors = history.select(
        "span", seeded_hash(seed, "vector").alias("draw"), "vector"
    ).dropDuplicates(["span", "draw"])
    prototypes = (
        top_k_per_group(distinct_vectors, prototype_count, ["draw"], ["span"])
        .toArrow()
        .sort_by("draw")
    )
    broadcast_prototypes = history.sparkSession.sparkContext.broadcast(
        {
            span: to_matrix(rows["vector"])
            for span, rows in _group_by_span(prototypes).items()
        }
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for span, rows in (
            pair for batch in batches for pair in _group_by_span(batch).items()
        ):
            vectors = to_matrix(rows["vector"])
            cells, assignments = np.unique(
                (vectors @ broadcast_prototypes.value[span].T).argmax(axis=1),
                return_inverse=True,
            )
            design_matrix = np.column_stack([np.ones(len(rows)), vectors])
            sums = sum_rows_by(
                assignments,
                np.hstack(
                    [
                        design_matrix,
                        design_matrix * np.asarray(rows["next_change"])[:, None],
                    ]
                ),
                len(cells),
            )
            yield pa.record_batch(
                {
                    "span": np.full(len(cells), span),
                    "cell": cells,
                    "sums": to_list_array(sums),
                }
            )

    partial_sums = history.mapInArrow(
        compute_partial_sums, "span bigint, cell bigint, sums array<double>"
    )
    totals = (
        partial_sums.select("span", "cell", posexplode("sums"))
        .groupBy("span", "cell", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    totals = totals.toArrow().sort_by([("cell", "ascending"), ("pos", "ascending")])
    return {
        span: rows["sum"].to_numpy().reshape(-1, 2 * span + 2)
        for span, rows in _group_by_span(totals).items()
    }


def compute_approximate_estimates(
    windows: DataFrame,
    history: DataFrame,
    sharpness: float = SHARPNESS,
    prototype_count: int = PROTOTYPES,
    seed: int = 0,
) -> DataFrame:
    """Return an approximate ``estimate`` for each window, in time linear in the size of both inputs.

    Each historical window is assigned to the nearest of a fixed number of prototypes. Within each prototype's cell, the
    weight is approximated by a first-order Taylor expansion around the centroid, so a few sums summarize all its
    windows. The summary, at most ``prototype_count`` rows per span, is broadcast.
    """
    summary = _summarize_history(
        history.filter(is_finite("next_change")), prototype_count, seed
    )
    broadcast_summary = windows.sparkSession.sparkContext.broadcast(summary)

    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span, rows in (
            pair for batch in batches for pair in _group_by_span(batch).items()
        ):
            estimates = pa.nulls(len(rows), pa.float64())
            if span in broadcast_summary.value:
                counts, vector_sums, change_sums, product_sums = np.hsplit(
                    broadcast_summary.value[span], [1, span + 1, span + 2]
                )
                centroids = vector_sums / counts
                probes = to_matrix(rows["vector"]) * sharpness
                weights = np.exp(probes @ centroids.T)
                changes = (
                    change_sums.T + probes @ (product_sums - change_sums * centroids).T
                )
                estimates = pa.array(
                    (weights * changes).sum(axis=1) / (weights @ counts[:, 0])
                )
            yield rows.select(WINDOW_KEY).append_column("estimate", estimates)

    return windows.mapInArrow(
        estimate_batches, f"{_WINDOW_KEY_SCHEMA}, estimate double"
    )


def find_nearest_windows(
    windows: DataFrame, history: DataFrame, k: int, rows_per_block: int | None = None
) -> tuple[DataFrame, Effort]:
    """Find each window's ``k`` most correlated historical windows of the same span, with their next price changes.

    ``windows`` must come from a single dataset.
    """

    def search_span(span: int) -> tuple[DataFrame, Effort]:
        index = ConeIndex(
            _as_items(history.filter(col("span") == span)), span, rows_per_block
        )
        neighbours, effort = index.nearest(
            _as_probes(windows.filter(col("span") == span)), k
        )
        return neighbours.withColumn("kind", lit(span)), effort

    span_results, efforts = zip(
        *run_concurrently(
            windows.sparkSession, *(partial(search_span, span) for span in SPANS)
        )
    )
    matches = reduce(DataFrame.unionByName, span_results).join(
        _as_items(history).drop("vector"), ["kind", "item"]
    )
    result = matches.selectExpr(
        "id AS sample_id",
        "kind AS span",
        "place",
        "item AS match_id",
        "score AS similarity",
        "change AS match_change",
    )
    return result, sum(efforts, Effort())
