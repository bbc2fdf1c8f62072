"""Exact Jaccard self-join on word n-grams, as a block product of the document/n-gram matrix with its transpose.

1. Documents with identical n-gram sets are deduplicated into one matrix row.
2. The matrix is partitioned into column blocks. Columns with a single entry contribute to no overlap and are dropped;
   columns with identical entries are merged into one weighted column.
3. Rows whose fraction of shared n-grams is below the threshold are pruned. In the remaining rows, columns are ordered
   from most to least selective for prefix filtering: the first common column of two similar rows lies in the prefix of
   both, and the prefix length follows from their sizes (Bayardo, Ma and Srikant, 2007).
4. Rows are grouped by the anchors of their prefix columns, where a column's anchor is its minimum row key. Each
   anchor's rows are split into bounded-size strips, and each pair of strips (a tile) is multiplied in a task. The task
   returns one link per row, enough to preserve the connected components, so pairs never become Spark rows. Unless links
   are counted, rows of a skewed anchor (a crowd) that are already connected are not multiplied with each other, so a
   very large cluster of near-duplicates takes linear time.

N-grams and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
)

from insightmill.llm.groups import connected_components
from insightmill.llm.overlaps import find_tile_links
from insightmill.llm.rows import document_key, temp_column_name, sanitize_text
from insightmill.llm.spans import run_starts, mix64, chunk_texts, split_on_whitespace
from insightmill.operators.joins import map_cogrouped_blocks, map_blocks
from insightmill.session import compute_task_count
from insightmill.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffles_freed,
)

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
ENTRIES_PER_BLOCK = 2_000_000
ROWS_PER_STRIP = 512
ENTRIES_PER_STRIP = 1_000_000

# An n-gram that occurs in more than this many documents of a chunk is a hot key. Its entries are partitioned by
# document to avoid skew, so that no single block receives every document containing a common phrase.
_CROWD = 8
_CHUNK_BYTES = 8 << 20
_FULL_TILES_PER_TASK = 500
# The lowest bit of an n-gram hash flags it as hot. On a column id, it flags a column representing just that n-gram.
_CROWDED = np.uint64(1)


def _build_shingle_sets(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and size of each text's shingle set, and all sets' shingle hashes concatenated in text order."""
    shingles, sizes = [], []
    for chunk in chunk_texts(texts):
        words = split_on_whitespace(texts[chunk])
        gram_starts, grams = words.grams(n)
        grams &= ~_CROWDED
        bounds = np.searchsorted(gram_starts, words.bounds)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            grams[start:stop].sort()
        distinct_indices = run_starts(
            np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), grams
        )
        shingles.append(grams[distinct_indices])
        sizes.append(np.diff(np.searchsorted(distinct_indices, bounds)))
    shingles = np.concatenate(shingles)
    sizes = np.concatenate(sizes)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])[
        np.append(0, np.cumsum(sizes))
    ]
    return mix64(np.diff(prefix_sums)), sizes, shingles


def _describe_sets(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            keys, sizes, _ = _build_shingle_sets(batch["text"][chunk], n)
            yield pa.record_batch(
                {
                    "document": batch["document"][chunk],
                    "key": keys.view(np.int64),
                    "size": sizes,
                }
            )


def _pack_blocks(
    block_ids: np.ndarray, blocks: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per non-empty ``block``, serializing each column's 64-bit values as binary."""
    order = np.argsort(block_ids.astype(np.min_scalar_type(blocks)), kind="stable")
    starts = run_starts(block_ids[order])
    offsets = pa.py_buffer((np.append(starts, len(order)) * 8).astype(np.int32))
    packed = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"block": block_ids[order[starts]].astype(np.int32), **packed}
    )


def _unpack_block(
    block: pa.Table, *names: str, dtype: type = np.uint64
) -> Iterator[np.ndarray]:
    return (np.frombuffer(b"".join(block[name].to_pylist()), dtype) for name in names)


def _partition_entries(
    batches: Iterator[pa.RecordBatch], n: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack the matrix entries of each chunk of documents into one row per column block."""
    seen_keys = np.empty(0, np.uint64)
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            keys, sizes, grams = _build_shingle_sets(batch["text"][chunk], n)
            is_new = np.zeros(len(keys), bool)
            is_new[np.unique(keys, return_index=True)[1]] = True
            is_new &= ~np.isin(keys, seen_keys)
            seen_keys = np.concatenate([seen_keys, keys[is_new]])
            rows = np.repeat(keys[is_new], sizes[is_new])
            grams = grams[np.repeat(is_new, sizes)]

            sorted_grams = np.sort(grams)
            hot_grams = pa.array(
                sorted_grams[_CROWD:][sorted_grams[_CROWD:] == sorted_grams[:-_CROWD]]
            )
            hot_indices = np.flatnonzero(pc.is_in(pa.array(grams), hot_grams))
            # Keep one flagged entry in the n-gram's own block to signal that other blocks also hold entries for it.
            rerouted_indices = np.delete(
                hot_indices, np.unique(grams[hot_indices], return_index=True)[1]
            )
            partition_keys = grams >> 1
            partition_keys[rerouted_indices] = rows[rerouted_indices]
            grams[hot_indices] |= _CROWDED
            yield _pack_blocks(partition_keys % blocks, blocks, rows=rows, grams=grams)


def _merge_columns(block: pa.Table, blocks: int) -> pa.Table:
    """Return a column block's shared entries as merged ``columns`` with ``weights``, packed by row block."""
    rows, grams = _unpack_block(block, "rows", "grams")
    is_hot = (grams & _CROWDED).astype(bool)
    grams = grams & ~_CROWDED
    sorted_grams = np.sort(grams)
    is_shared = is_hot | np.asarray(
        pc.is_in(
            pa.array(grams),
            pa.array(sorted_grams[1:][sorted_grams[1:] == sorted_grams[:-1]]),
        )
    )
    order = np.flatnonzero(is_shared)[
        np.lexsort((~is_hot[is_shared], rows[is_shared], grams[is_shared]))
    ]
    order = order[run_starts(grams[order], rows[order])]
    rows = rows[order]
    grams = grams[order]
    is_hot = is_hot[order]

    starts = run_starts(grams)
    row_counts = np.diff(starts, append=len(grams))
    is_hot = np.logical_or.reduceat(is_hot, starts)
    columns = np.where(
        is_hot, grams[starts] | _CROWDED, np.add.reduceat(rows, starts) & ~_CROWDED
    )
    keep_mask = np.repeat(is_hot | (row_counts > 1), row_counts)
    entries = pa.table(
        {
            "row": rows[keep_mask].view(np.int64),
            "column": np.repeat(columns, row_counts)[keep_mask],
        }
    )
    merged = entries.group_by(["row", "column"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    rows, columns, weights = (
        merged[name].to_numpy() for name in ("row", "column", "count_all")
    )
    return pa.table(
        _pack_blocks(rows % blocks, blocks, rows=rows, columns=columns, weights=weights)
    )


def _filter_candidate_rows(block: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    """Keep a row block's ``sets`` that share at least ``percent`` of their n-grams, and attach the shared entries."""
    rows, columns, weights = _unpack_block(
        block, "rows", "columns", "weights", dtype=np.int64
    )
    order = np.lexsort((columns, rows))
    starts = run_starts(rows[order], columns[order])
    rows = rows[order[starts]]
    columns = columns[order[starts]]
    weights = np.where(columns & 1, 1, np.add.reduceat(weights[order], starts))

    starts = run_starts(rows)
    sets = sets.take(pc.index_in(rows[starts], sets["key"]))
    offsets = np.append(starts, len(rows)).astype(np.int32)
    for name, values in (("columns", columns), ("weights", weights)):
        sets = sets.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return sets.drop("block").filter(
        100 * np.add.reduceat(weights, starts) >= percent * sets["size"].to_numpy()
    )


def _build_candidate_rows(
    texts: DataFrame, sets: DataFrame, n: int, percent: int, blocks: int
) -> DataFrame:
    """Return ``key``, ``size``, ``copies`` and the shared ``columns`` and ``weights`` of rows that may have links."""
    # Sort so that the chunks, and therefore the hot n-grams, are deterministic across task retries.
    packed_entries = (
        texts.sortWithinPartitions("document")
        .select("text")
        .mapInArrow(
            lambda batches: _partition_entries(batches, n, blocks),
            "block int, rows binary, grams binary",
        )
    )
    shared_entries = map_blocks(
        packed_entries,
        blocks,
        partial(_merge_columns, blocks=blocks),
        "block int, rows binary, columns binary, weights binary",
    )
    sets = sets.withColumn("block", pmod("key", blocks).cast("int"))
    schema = "key bigint, size bigint, copies bigint, columns array<bigint>, weights array<bigint>"
    return materialize(
        map_cogrouped_blocks(
            shared_entries,
            sets,
            blocks,
            partial(_filter_candidate_rows, percent=percent),
            schema,
        )
    )


def _assign_anchors(candidates: DataFrame, percent: int, num_tasks: int) -> DataFrame:
    """Add ``anchors`` to the rows that pass the prefix filter, keeping only columns shared between candidates."""
    entries = candidates.selectExpr(
        "key",
        "size",
        "copies",
        "inline(arrays_zip(columns, weights)) AS (column, weight)",
    )
    column_counts = entries.groupBy("column").agg(F.count("*").alias("holders"))
    column_counts = materialize(column_counts.filter("holders > 1").coalesce(num_tasks))
    suffix_window = Window.partitionBy("key").orderBy(
        desc(col("holders") / col("weight")), "column"
    )
    rows = materialize(
        entries.join(column_counts, "column")
        .withColumn(
            "reach",
            F.sum("weight").over(
                suffix_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("key", "size", "copies")
        .agg(
            collect_list(struct("column", "weight")).alias("entries"),
            collect_list(
                expr(f"if(100 * reach >= {percent} * size, column, null)")
            ).alias("prefix"),
        )
        .filter("size(prefix) > 0")
        .selectExpr(
            "key",
            "size",
            "copies",
            "entries.column AS columns",
            "entries.weight AS weights",
            "prefix",
        )
        .coalesce(num_tasks)
    )
    prefixes = rows.select("key", explode("prefix").alias("column"))
    anchors = prefixes.groupBy("column").agg(
        F.min("key").alias("anchor"), F.count("*").alias("rows")
    )
    anchors = materialize(anchors.filter("rows > 1").drop("rows").coalesce(num_tasks))
    anchors_by_key = (
        prefixes.join(anchors, "column")
        .groupBy("key")
        .agg(collect_set("anchor").alias("anchors"))
    )
    anchored_rows = materialize(
        rows.drop("prefix").join(anchors_by_key, "key").coalesce(num_tasks)
    )
    release(candidates, column_counts, rows, anchors)
    return anchored_rows


@dataclass(frozen=True)
class _Product:
    """Tiled matrix product over the candidate rows.

    ``visits`` holds the rows exploded by ``anchor``. Its ``strips`` column is the strip count for skewed anchors that
    need more than one strip, and null otherwise.
    """

    visits: DataFrame
    crowd_tiles: int
    percent: int
    tasks: int

    @classmethod
    def of(
        cls, rows: DataFrame, percent: int, rows_per_strip: int, num_tasks: int
    ) -> "_Product":
        load = greatest(
            size("columns") + size("anchors"), lit(ENTRIES_PER_STRIP // rows_per_strip)
        )
        exploded = rows.withColumn("load", load).withColumn(
            "anchor", explode("anchors")
        )
        strip_counts = exploded.groupBy("anchor").agg(
            ceil(F.sum("load") / ENTRIES_PER_STRIP).alias("strips")
        )
        num_tiles = expr("sum(strips * (strips + 1) div 2)")
        skewed_anchors, metrics = materialize_with_metrics(
            strip_counts.filter("strips > 1").coalesce(num_tasks), tiles=num_tiles
        )
        return cls(
            exploded.join(skewed_anchors, "anchor", "left"),
            metrics["tiles"] or 0,
            percent,
            num_tasks,
        )

    def _multiplied(
        self,
        strip_rows: DataFrame,
        other_strips_expr: str,
        num_tiles: int = 0,
        count: bool = False,
    ) -> DataFrame:
        """Multiply each row's ``strip`` with the strips in ``other_strips_expr``.

        Returns the links as ``src``, ``dst`` and ``linked``.
        """
        tile_cols = {"low": least("strip", "other"), "high": greatest("strip", "other")}
        tiled = strip_rows.withColumn(
            "other", explode(expr(other_strips_expr))
        ).withColumns(tile_cols)
        repartitioned = tiled.repartition(
            self.tasks + num_tiles // _FULL_TILES_PER_TASK, "anchor", *tile_cols
        )
        percent = self.percent
        links = repartitioned.groupBy("anchor", *tile_cols).applyInArrow(
            lambda tile: find_tile_links(tile, percent, count),
            "src bigint, dst bigint, linked bigint",
        )
        return materialize(links)

    def counted_links(self) -> DataFrame:
        """Multiply every pair of strips within each anchor and return the links with their counts."""
        strip_rows = self.visits.withColumn(
            "strip", expr("pmod(xxhash64(key), coalesce(strips, 1))")
        )
        return self._multiplied(
            strip_rows,
            "sequence(0, coalesce(strips, 1) - 1)",
            self.crowd_tiles,
            count=True,
        )

    def groups(self) -> DataFrame:
        """Return the connected components without counting links.

        The first pass multiplies each strip with itself. Skewed anchors are split into strips by two independent
        hashes, so that components connect across strips. The second pass multiplies only the rows outside a skewed
        anchor's largest (``main``) component, placed in ``side`` strips, with all of that anchor's rows.
        """
        strip_ids_expr = "array(pmod(xxhash64(key, 0), strips), strips + pmod(xxhash64(key, 1), strips))"
        strip_rows = self.visits.withColumn(
            "strip", expr(f"explode(if(strips IS NULL, array(0), {strip_ids_expr}))")
        )
        components = connected_components(
            self._multiplied(strip_rows, "array(strip)"), self.tasks
        )
        if not self.crowd_tiles:
            return components
        skewed_rows = self.visits.filter("strips > 1").join(
            components.withColumnRenamed("id", "key"), "key", "left"
        )
        skewed_rows = materialize(
            skewed_rows.withColumn("group", coalesce("group", "key")).coalesce(
                self.tasks
            )
        )
        largest_components = (
            skewed_rows.groupBy("anchor", "strips", "group")
            .agg(F.sum("load").alias("load"))
            .groupBy("anchor", "strips")
            .agg(
                max_by("group", struct("load", "group")).alias("main"),
                ceil((F.sum("load") - F.max("load")) / ENTRIES_PER_STRIP).alias("side"),
            )
        )
        largest_components, metrics = materialize_with_metrics(
            largest_components.filter("side > 0").coalesce(self.tasks),
            tiles=expr("sum(side * strips)"),
        )
        strip = expr(
            "if(group = main, side + pmod(xxhash64(key), strips), pmod(xxhash64(key), side))"
        )
        strip_rows = skewed_rows.join(
            largest_components, ["anchor", "strips"]
        ).withColumn("strip", strip)
        other_strips_expr = "sequence(0, if(group = main, side, side + strips) - 1)"
        links = self._multiplied(strip_rows, other_strips_expr, metrics["tiles"] or 0)
        return connected_components(
            components.toDF("src", "dst").union(links.drop("linked")), self.tasks
        )


def _cluster_documents(
    docs: DataFrame, n: int, percent: int, count_links: bool, rows_per_strip: int
) -> DataFrame:
    """Return each row's ``document``, ``size``, ``first`` (its component's lowest key) and optionally ``n_links``."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in 1..100")
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    set_stats = texts.mapInArrow(
        lambda batches: _describe_sets(batches, n),
        f"document {texts.schema['document'].dataType.simpleString()}, key bigint, size bigint",
    )
    with shuffles_freed(docs.sparkSession):
        doc_sets, metrics = materialize_with_metrics(set_stats, entries=F.sum("size"))
        sets = (
            doc_sets.filter("size > 0")
            .groupBy("key")
            .agg(
                F.max("size").alias("size"),
                F.count("*").alias("copies"),
                F.min("document").alias("first"),
            )
        )
        # All downstream tables are smaller than the matrix, so use one write task per block to avoid many small files.
        blocks = compute_task_count(
            docs.sparkSession, metrics["entries"] or 0, ENTRIES_PER_BLOCK
        )
        rows = _assign_anchors(
            _build_candidate_rows(texts, sets.drop("first"), n, percent, blocks),
            percent,
            blocks,
        )
        product = _Product.of(rows, percent, rows_per_strip, blocks)
        if count_links:
            links = product.counted_links()
            link_counts = links.groupBy(col("src").alias("key")).agg(
                F.sum("linked").alias("linked")
            )
            components, sets = connected_components(links, blocks), sets.join(
                link_counts, "key", "left"
            )
        else:
            components = product.groups()
        grouped_sets = materialize(
            sets.join(components.withColumnRenamed("id", "key"), "key", "left")
            .filter("copies > 1 OR group IS NOT NULL")
            .withColumn("group", coalesce("group", "key"))
            .coalesce(blocks)
        )
        canonical_docs = materialize(
            grouped_sets.groupBy("group")
            .agg(F.min("first").alias("first"))
            .coalesce(blocks)
        )
    release(rows)
    count_exprs = (
        ["coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links"]
        if count_links
        else []
    )
    return doc_sets.join(
        grouped_sets.drop("first", "size").join(canonical_docs, "group"), "key", "left"
    ).selectExpr("document", "size", "coalesce(first, document) AS first", *count_exprs)


def jaccard_join(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    count_links: bool = False,
    rows_per_strip: int = ROWS_PER_STRIP,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    ``count_links`` adds each row's ``n_links``, which requires comparing all pairs of distinct texts in a component.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A document's shingle set holds its
    distinct word ``n``-grams, or its entire word sequence if it has fewer than ``n`` words. Two rows are linked if
    their intersection is at least ``percent`` of their union, so duplicate rows are linked to each other. A null or
    blank text has an empty set and no links. Rows with a null id are matched like any other, but ``component_id`` is
    null only if every id in the component is null.
    """
    clustered = _cluster_documents(docs, n, percent, count_links, rows_per_strip)
    return clustered.selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        *clustered.columns[3:],
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep the lowest-id row of each ``jaccard_join`` component, breaking ties on id and text arbitrarily."""
    clustered = _cluster_documents(docs, n, percent, False, ROWS_PER_STRIP)
    duplicates = clustered.filter("document != first").select("document")
    key_col = temp_column_name()
    # Match the join key types so that the anti join reuses the shuffle from dropDuplicates.
    deduplicated = docs.withColumn(
        key_col, document_key().cast(duplicates.schema[0].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(duplicates.toDF(key_col), key_col, "left_anti").drop(
        key_col
    )
