"""Exact dot-product search between two tables of vectors, using blocked matrix multiplication.

Probes (query vectors) and items are hashed into blocks of bounded size. Each task multiplies one probe block by one
item block (a tile) and reduces the scores locally, so the cross product is never materialized as rows, and neither
table is broadcast or has to fit in memory. Only a tile's items are held in memory; its probes are streamed in batches.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    xxhash64,
)

from insightmill.functions.matrices import expand_ranges, to_matrix
from insightmill.functions.vectors import dot
from insightmill.operators.ordering import with_row_number, top_k_per_group
from insightmill.session import arrow_schema, get_core_count
from insightmill.storage.scratch import materialize, materialize_with_metrics

ROWS_PER_BLOCK = 200_000
VALUES_PER_BLOCK = 10_000_000
EXCLUSIONS_PER_TILE = 5_000_000
MIN_SCORES_PER_TASK = 5_000_000
SCORES_PER_BATCH = 500_000
PROBE_BYTES_AT_ONCE = 8 << 20
FIRST_TRY = 2048
BAND_GROWTH_FACTOR = 4

_BYTES_PER_MATCH = 48
_MATCH_COLUMNS = ("kind", "id", "place", "item", "score")

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


def apply_per_kind(func: TileFunction, schema: str) -> TileFunction:
    """Wrap ``func`` to run once per ``kind`` present in both the probes and the items of a tile."""
    output_schema = arrow_schema(schema)

    def filter_by_kind(table: pa.Table, kind: int) -> pa.Table:
        mask = pc.equal(table["kind"], kind)
        return table if pc.all(mask, skip_nulls=False).as_py() else table.filter(mask)

    def apply_to_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        kinds = set(left["kind"].unique().to_pylist()) & set(
            right["kind"].unique().to_pylist()
        )
        results = [
            func(filter_by_kind(left, kind), filter_by_kind(right, kind))
            for kind in kinds
        ]
        return pa.concat_tables(
            [
                output_schema.empty_table(),
                *(result.cast(output_schema) for result in results),
            ]
        )

    return apply_to_tile


def _group_batches_by_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def split_by_side(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, starts = np.unique(batch["side"].to_numpy(), return_index=True)
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    return groupby(
        (chunk for batch in batches for chunk in split_by_side(batch)),
        lambda chunk: chunk["side"][0].as_py(),
    )


def _batch_probes_by_id(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine batches sorted by ``id`` into tables of about ``size`` bytes, never splitting an id across tables.

    The size estimate includes each probe's ``k`` requested matches, since they can be far larger than the probe.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= size:
            same_id_count = pc.sum(
                pc.equal(batch["id"], buffer[-1]["id"][-1]), min_count=0
            ).as_py()
            if same_id_count < len(batch):
                yield pa.Table.from_batches(
                    [*buffer, batch[:same_id_count]] if same_id_count else buffer
                )
                buffer = []
                buffered_bytes = 0
                batch = batch[same_id_count:]
        buffer.append(batch)
        match_count = (
            pc.sum(batch["k"], min_count=0).as_py() if "k" in batch.schema.names else 0
        )
        buffered_bytes += batch.nbytes + match_count * _BYTES_PER_MATCH
    yield pa.Table.from_batches(buffer)


def map_tiles(
    probes: DataFrame,
    items: DataFrame,
    num_partitions: int,
    func: TileFunction,
    schema: str,
) -> DataFrame:
    """Call ``func`` with each batch of a ``block``'s probes and all of its items. An ``id`` never spans batches.

    The items stay in their original record batches, since concatenating them would double their memory usage.
    """
    probe_columns = probes.columns
    item_columns = items.columns
    batch_bytes = PROBE_BYTES_AT_ONCE

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_items, probe_side = None, None
        for side, side_batches in _group_batches_by_side(batches):
            if side % 2 == 0:
                block_items = pa.Table.from_batches(side_batches).select(item_columns)
                probe_side = side + 1
            elif side == probe_side:
                for probe_batch in _batch_probes_by_id(side_batches, batch_bytes):
                    yield from func(
                        probe_batch.select(probe_columns), block_items
                    ).to_batches()

    sides = items.withColumn("side", 2 * col("block")), probes.withColumn(
        "side", 2 * col("block") + 1
    )
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return (
        combined.repartitionById(num_partitions, "block")
        .sortWithinPartitions("side", "id")
        .mapInArrow(process_partition, schema)
    )


@dataclass(frozen=True)
class Tiling:
    """The number of blocks that the probes and the items are partitioned into."""

    probe_blocks: int
    item_blocks: int

    @staticmethod
    def of(
        spark: SparkSession, probes: int, items: int, width: int, exclusions: int = 0
    ) -> "Tiling":
        """Choose the fewest tiles that bound per-task memory and keep the cores busy, given the tables' row counts."""
        rows_per_block = min(ROWS_PER_BLOCK, VALUES_PER_BLOCK // width)
        item_blocks = max(1, math.ceil(items / rows_per_block))
        min_tiles = max(
            1,
            min(get_core_count(spark), probes * items / MIN_SCORES_PER_TASK),
            exclusions / EXCLUSIONS_PER_TILE,
        )
        return Tiling(
            math.ceil(max(probes / rows_per_block, min_tiles / item_blocks)),
            item_blocks,
        )

    def tile(self, probe_id: str | None, item_id: str | None) -> Column:
        """Return the tile index of a probe-item pair or, given only one id, an array of all tiles that need the row."""
        row_offset = (
            pmod(xxhash64(probe_id), self.probe_blocks) * self.item_blocks
            if probe_id
            else None
        )
        column = pmod(xxhash64(item_id), self.item_blocks) if item_id else None
        if column is None:
            return sequence(row_offset, row_offset + self.item_blocks - 1).cast(
                "array<int>"
            )
        if row_offset is None:
            last_tile = lit(self.probe_blocks * self.item_blocks - 1)
            return sequence(column, last_tile, lit(self.item_blocks)).cast("array<int>")
        return (row_offset + column).cast("int")

    def apply(
        self,
        probes: DataFrame,
        items: DataFrame,
        func: TileFunction,
        schema: str,
        pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func`` with each tile's probes (``id``) and items (``item``) that have the same ``kind``.

        Rows of ``pairs`` (``kind``, ``id``, ``item``) are added, with an empty ``vector``, to the probes of the tile
        that contains both the probe and the item. The probes of a large tile are split across several calls.
        """
        left = probes.withColumn("block", explode(self.tile("id", None)))
        if pairs is not None:
            tiled_pairs = pairs.withColumns(
                {"block": self.tile("id", "item"), "vector": array()}
            )
            left = left.unionByName(tiled_pairs, allowMissingColumns=True)
        right = items.withColumn("block", explode(self.tile(None, "item")))
        return map_tiles(
            left,
            right,
            self.probe_blocks * self.item_blocks,
            apply_per_kind(func, schema),
            schema,
        )


def _select_top_k_cells(
    scores: np.ndarray, floor: np.ndarray, k: np.ndarray, tie_order: np.ndarray
) -> list[np.ndarray]:
    """Return the row, column and rank of each row's top ``k`` finite scores at or above its ``floor``."""
    row, column = np.divmod(
        np.flatnonzero(scores >= np.nan_to_num(floor)[:, None]), scores.shape[1]
    )
    order = np.lexsort((tie_order[column], -scores[row, column], row))
    rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
    return [values[rank <= k[row]] for values in (row, column[order], rank)]


def compute_top_k_scores(
    probes: np.ndarray,
    items: np.ndarray,
    k_per_probe: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    decimals: int | None = None,
    floors: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the probe index, rank, item index and score of each probe's top ``k_per_probe`` items.

    Scores are compared after rounding to ``decimals``, with ties broken by lowest item index. Items are scanned by
    descending norm in growing prefixes, and a probe stops early once no remaining item could beat its k-th score.
    Pairs in ``excluded`` and scores below a probe's threshold in ``floors`` are dropped.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", items, items))
    norm_order = np.argsort(-norms, kind="stable")
    floors = np.full(len(probes), -np.inf) if floors is None else floors
    excluded_cells = np.sort(
        excluded[0].astype(np.int64) * len(items) + np.argsort(norm_order)[excluded[1]]
    )
    pending, num_candidates, matches = (
        np.argsort(k_per_probe, kind="stable"),
        FIRST_TRY,
        [],
    )
    while len(pending):
        num_candidates, next_pending = min(num_candidates, len(items)), [pending[:0]]
        candidates = items[norm_order[:num_candidates]]
        for rows in np.array_split(
            pending,
            math.ceil(len(pending) / max(1, SCORES_PER_BATCH // num_candidates)),
        ):
            exact_scores = probes[rows] @ candidates.T
            scores = exact_scores if decimals is None else exact_scores.round(decimals)
            row, cell = expand_ranges(
                *(
                    np.searchsorted(excluded_cells, rows * len(items) + bound)
                    for bound in (0, num_candidates)
                )
            )
            scores[row, excluded_cells[cell] % len(items)] = -np.inf
            k = np.minimum(k_per_probe[rows], num_candidates)
            floor = np.sort(np.partition(scores, -k.max())[:, -k.max() :])[
                np.arange(len(rows)), -k
            ]
            floor = np.maximum(floor, floors[rows])
            if num_candidates < len(items):
                upper_bound = (
                    np.linalg.norm(probes[rows], axis=1)
                    * norms[norm_order[num_candidates]]
                    * (1 + 1e-6)
                )
                can_improve = (
                    np.where(k_per_probe[rows] > num_candidates, floors[rows], floor)
                    <= upper_bound
                )
                next_pending.append(rows[can_improve])
                floor[can_improve] = np.inf
            row, column, rank = _select_top_k_cells(scores, floor, k, norm_order)
            matches.append(
                (rows[row], rank, norm_order[column], exact_scores[row, column])
            )
        pending, num_candidates = np.concatenate(next_pending), num_candidates * 6
    return tuple(map(np.concatenate, zip(*matches)))


def _find_top_k_per_tile(
    probes: DataFrame,
    items: DataFrame,
    tiling: Tiling,
    excluded: DataFrame | None,
    decimals: int | None,
) -> DataFrame:
    """Return each probe's top ``k`` items per tile, dropping scores below its optional ``floor`` column."""

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        tile_probes, right = left.filter(
            pc.list_value_length(pc.field("vector")) > 0
        ), right.sort_by("item")
        columns = ["kind", "id", "k", "place", "item", "score"]
        if not len(tile_probes):
            return pa.table([[]] * len(columns), columns)
        excluded_indices = np.empty((2, 0), int)
        if "item" in left.column_names:
            pair_indices = [
                pc.index_in(left[name], side[name])
                for name, side in (("id", tile_probes), ("item", right))
            ]
            excluded_indices = [
                indices.to_numpy()
                for indices in pa.table(pair_indices, ["row", "column"])
                .drop_null()
                .columns
            ]
        matrices = (
            to_matrix(side["vector"]).astype(float, copy=False)
            for side in (tile_probes, right)
        )
        floors = (
            tile_probes["floor"].to_numpy() if "floor" in left.column_names else None
        )
        row, rank, column, score = compute_top_k_scores(
            *matrices, tile_probes["k"].to_numpy(), excluded_indices, decimals, floors
        )
        return pa.table(
            [
                *tile_probes.select(columns[:3]).take(row).columns,
                rank,
                right["item"].take(column),
                score,
            ],
            columns,
        )

    schema = "kind int, id bigint, k bigint, place int, item bigint, score double"
    return tiling.apply(probes, items, search_tile, schema, excluded)


def _merge_top_k(matches: DataFrame, decimals: int | None = None) -> DataFrame:
    """Merge per-tile matches into each probe's overall top ``k``, with their rank in ``place``."""
    matches, metrics = materialize_with_metrics(matches.drop("place"), k=F.max("k"))
    score = col("score") if decimals is None else rint(col("score") * 10**decimals)
    return top_k_per_group(
        matches, metrics["k"] or 1, [score.desc(), "item"], ["kind", "id"]
    ).filter("place <= k")


def find_top_matches(
    probes: DataFrame,
    items: DataFrame,
    tiling: Tiling,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return ``kind``, ``id``, ``place``, ``item`` and ``score`` for each probe's top ``k`` items by dot product.

    ``probes`` has ``kind``, ``id``, ``vector`` and ``k``; ``items`` has ``kind``, ``item`` and ``vector``; ``excluded``
    lists pairs to skip. Ties, after rounding to ``decimals``, are broken by lowest item id.
    """
    matches = _find_top_k_per_tile(probes, items, tiling, excluded, decimals)
    return (
        _merge_top_k(matches, decimals) if tiling.item_blocks > 1 else matches
    ).select(*_MATCH_COLUMNS)


def find_top_matches_by_norm(
    probes: DataFrame,
    items: DataFrame,
    first_band_size: int,
    make_tiling: Callable[[int, int], Tiling],
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``find_top_matches``, pruning by norm for large item sets with heavy-tailed norms.

    Items are scanned by descending norm in bands of increasing size, starting with ``first_band_size`` items. A probe's
    current k-th score is the threshold for its next band, and it stops early once no remaining item could reach that.
    ``make_tiling`` takes the probe and item row counts.
    """
    norm = sqrt(dot("vector", "vector"))
    join_keys = ["kind", "id"]
    items_by_norm = with_row_number(
        items.withColumn("length", norm), "rank", [desc("length"), "kind", "item"]
    )
    pending = probes
    start = 0
    stop = first_band_size
    final_matches = []
    partial_matches = []
    while not final_matches or start < items_by_norm.count() and not pending.isEmpty():
        band = items_by_norm.filter(col("rank").between(start, stop - 1))
        band_size, min_norm = band.agg(count("*"), F.min("length")).first()
        band_matches = _find_top_k_per_tile(
            pending, band, make_tiling(pending.count(), band_size), excluded, None
        )
        top_k = materialize(
            _merge_top_k(reduce(DataFrame.unionByName, partial_matches, band_matches))
        )
        floors = top_k.filter("place = k").selectExpr(*join_keys, "score AS floor")
        probes_with_floor = (
            pending.drop("floor")
            .join(floors, join_keys, "left")
            .fillna(-math.inf, ["floor"])
        )
        pending = materialize(
            probes_with_floor.filter(col("floor") <= norm * min_norm * (1 + 1e-9))
        )
        final_matches.append(top_k.join(pending, join_keys, "left_anti"))
        start = stop
        stop = stop * BAND_GROWTH_FACTOR
        partial_matches = [top_k.join(pending, join_keys, "left_semi")]
    return reduce(DataFrame.unionByName, final_matches + partial_matches).select(
        *_MATCH_COLUMNS
    )
