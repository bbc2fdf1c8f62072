"""Exact substring deduplication using one suffix array per shard (based on Lee et al., 2022).

A *window* is a substring of ``window`` bytes within one text. It is a repeat if the same string starts earlier in the
corpus.

1. Each window is assigned an *anchor* that depends only on its content (see ``minimizers``). A window whose anchor is
   unique in the corpus cannot have a duplicate, so most of the text is never sorted.
2. Each remaining anchor is assigned a partition key, ``home``, that identifies one of the text segments containing it.
   Adjacent windows with the same key are extracted as one *passage*, and passages are partitioned into shards by key.
   This co-locates all copies of a window in one shard.
3. Each shard's suffix array and LCP array (see ``suffix_arrays``) group identical windows. All but the earliest window
   in a group are repeats.

A skewed partition key, such as one for licence boilerplate, is salted across several shards. Its windows that are the
earliest in their shard remain unresolved and go through all three steps again with longer, more selective anchors. Once
anchors span whole windows, each pass at least halves the number of unresolved windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    length,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from insightmill.functions.matrices import expand_ranges
from insightmill.llm.minimizers import WINDOWS_PER_BATCH, find_minimizer_runs
from insightmill.llm.rows import (
    document_key,
    join_results,
    temp_column_name,
    sanitize_text,
    expand_struct,
)
from insightmill.llm.spans import run_starts, chunk_texts
from insightmill.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from insightmill.operators.joins import map_blocks
from insightmill.session import compute_task_count
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_with_metrics,
    release,
    shuffles_freed,
)

WINDOW_BYTES = 100
SHARD_BYTES = 1 << 20

_SORTED_BYTES_PER_TASK = 8 << 20
_PASSAGE_SCHEMA = "doc_id bigint, digest bigint, start int, data binary"
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _PassConfig:
    """Configuration for one pass over the unresolved texts."""

    window: int
    shard_bytes: int
    number: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor length: a third of a window in the first pass, two thirds in the second, then the full window."""
        return min(math.ceil(self.window * (self.number + 1) / 3), self.window)

    @property
    def home_bytes(self) -> int:
        """The length of the text segment that a partition key identifies.

        It is small enough that half a shard of passages holds twice as many windows as a segment can have anchors.
        """
        return max(self.shard_bytes // (4 * self.window), 1)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        [
            view[start : start + size]
            for start, size in zip(starts.tolist(), lengths.tolist())
        ],
        pa.binary(),
    )


def _emit_anchor_rows(
    step: _PassConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["data"]):
            runs = list(
                find_minimizer_runs(
                    *_get_bytes_and_offsets(batch["data"][chunk]),
                    step.window,
                    step.anchor_bytes,
                    step.number,
                )
            )
            if runs:
                text_idx, starts, sizes, anchors, is_repeated = map(
                    np.concatenate, zip(*runs)
                )
                columns = [
                    anchors.view(np.int64),
                    batch["key"][chunk].take(text_idx),
                    starts << 32 | sizes,
                    is_repeated,
                ]
                yield pa.record_batch(columns, ["anchor", "key", "run", "twice"])


def _find_candidate_runs(texts: DataFrame, step: _PassConfig) -> DataFrame:
    """Return the ``runs`` of windows with a repeated anchor for each text ``key``.

    Each entry holds ``run`` (the start offset and window count packed into one long) and the partition key ``home``.
    """
    schema = "anchor bigint, key bigint, run bigint, twice boolean"
    runs_df = materialize(
        texts.select("key", "data").mapInArrow(partial(_emit_anchor_rows, step), schema)
    )

    # Text keys are widely spaced, so the minimum falls in the same text for all anchors of a duplicated passage.
    partition_key = F.min(
        col("key") + expr(f"shiftright(run, 32) div {step.home_bytes}")
    ).alias("home")
    is_repeated = ((count("*") > 1) | bool_or("twice")).alias("repeated")
    repeated_anchors_df = materialize(
        runs_df.groupBy("anchor")
        .agg(partition_key, is_repeated)
        .filter("repeated")
        .drop("repeated")
    )
    runs_by_text = runs_df.join(repeated_anchors_df, "anchor").groupBy("key")
    candidates_df = materialize(
        runs_by_text.agg(sort_array(collect_set(struct("run", "home"))).alias("runs"))
    )
    release(runs_df, repeated_anchors_df)
    return candidates_df


def _emit_passage_rows(
    step: _PassConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["data"]):
            texts = batch[chunk]
            data, offsets = _get_bytes_and_offsets(texts["data"])
            text_idx = np.repeat(
                np.arange(len(texts)), pc.list_value_length(texts["runs"])
            )
            runs, partition_keys = (
                column.to_numpy() for column in texts["runs"].flatten().flatten()
            )
            starts, sizes = runs >> 32, runs & 0xFFFFFFFF

            # Texts with colliding keys receive each other's runs, which is harmless as long as the runs are in bounds.
            in_bounds = starts + sizes + step.window - 1 <= np.diff(offsets)[text_idx]
            text_idx, starts, sizes, partition_keys = (
                values[in_bounds]
                for values in (text_idx, starts, sizes, partition_keys)
            )
            cumulative_gaps = starts + sizes - np.cumsum(sizes)
            group_starts = run_starts(
                text_idx,
                partition_keys,
                cumulative_gaps,
                starts // min(WINDOWS_PER_BATCH, step.shard_bytes // 4),
            )
            text_idx, starts, lengths = (
                text_idx[group_starts],
                starts[group_starts],
                np.add.reduceat(sizes, group_starts) + step.window - 1,
            )
            columns = texts.select(["doc_id", "digest"]).take(text_idx).columns
            columns += [(texts["start"].to_numpy()[text_idx] + starts).astype(np.int32)]
            columns += [
                _slice_bytes(data, offsets[text_idx] + starts, lengths),
                partition_keys[group_starts],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "start", "data", "home"]
            )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _find_shard_repeats(window: int, passages: pa.Table) -> pa.Table:
    """Return a shard's repeated spans (null ``data``) and the unresolved spans of salted keys (with their ``data``)."""
    passages = passages.sort_by(
        [("doc_id", "ascending"), ("digest", "ascending")]
    ).combine_chunks()
    data, offsets = _get_bytes_and_offsets(passages["data"].chunk(0))
    doc_keys = (
        passages["doc_id"].is_null(),
        passages["doc_id"].fill_null(0),
        passages["digest"],
    )
    doc_ranks = run_starts(*map(np.asarray, doc_keys)).searchsorted(
        np.arange(len(passages)), "right"
    )
    offset_deltas = passages["start"].to_numpy() - offsets[:-1]

    # Positions give each window's order in the corpus. Substrings that cross a passage boundary are not valid windows.
    positions = np.arange(len(data)) + np.repeat(
        (doc_ranks << 32) + offset_deltas, np.diff(offsets)
    )
    is_window = np.ones(len(data), bool)
    is_window[expand_ranges(offsets[1:] - window + 1, offsets[1:])[1]] = False
    positions[~is_window] = np.iinfo(np.int64).max

    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (build_permuted_lcp(data, suffix_array) < window).take(suffix_array)
    )
    positions = positions.take(suffix_array)
    is_repeat = np.empty(len(data), bool)
    is_repeat[suffix_array] = positions > np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(data)),
    )

    def build_spans(mask: np.ndarray, with_data: bool) -> pa.Table:
        buffer_starts, sizes = _find_true_runs(mask & is_window)
        passage_idx = offsets.searchsorted(buffer_starts, "right") - 1
        lengths = sizes + window - 1
        starts = buffer_starts + offset_deltas[passage_idx]
        content = (
            _slice_bytes(data, buffer_starts, lengths)
            if with_data
            else pa.nulls(len(buffer_starts), pa.binary())
        )
        columns = [
            *passages.select(["doc_id", "digest"]).take(passage_idx).columns,
            starts.astype(np.int32),
            content,
        ]
        return pa.table(
            [*columns, (starts + lengths).astype(np.int32)],
            ["doc_id", "digest", "start", "data", "stop"],
        )

    is_unresolved = ~is_repeat & np.repeat(
        np.asarray(passages["split"]), np.diff(offsets)
    )
    return pa.concat_tables(
        [
            build_spans(is_repeat, with_data=False),
            build_spans(is_unresolved, with_data=True),
        ]
    )


def _judge(texts: DataFrame, step: _PassConfig) -> tuple[DataFrame, int]:
    """Run one pass. Return the materialized ``_find_shard_repeats`` rows of all shards and how many are unresolved."""
    keyed_df = texts.withColumn(
        "key", shiftright(xxhash64("doc_id", "digest", "start"), 1)
    )
    candidates_df = _find_candidate_runs(keyed_df, step)
    extracted_df = keyed_df.join(candidates_df, "key").mapInArrow(
        partial(_emit_passage_rows, step), f"{_PASSAGE_SCHEMA}, home bigint"
    )
    passages_df, passage_metrics = materialize_with_metrics(
        extracted_df.distinct().withColumn("size", length("data")),
        size=coalesce(F.sum("size"), lit(0)),
    )
    skewed_keys_df = (
        passages_df.groupBy("home")
        .agg(ceil(F.sum("size") / step.shard_bytes).alias("parts"))
        .filter("parts > 1")
    )
    skewed_keys_df = materialize(skewed_keys_df)
    num_tasks = compute_task_count(
        texts.sparkSession, passage_metrics["size"], _SORTED_BYTES_PER_TASK
    )
    num_shards = num_tasks * math.ceil(
        (passage_metrics["size"] + 1) / step.shard_bytes / num_tasks
    )
    salt = coalesce(pmod(xxhash64("doc_id", "digest", "start"), "parts"), lit(0))
    sharded_df = passages_df.join(skewed_keys_df, "home", "left").select(
        *texts.columns,
        col("parts").isNotNull().alias("split"),
        ((pmod(xxhash64("home"), num_shards) + salt) % num_shards)
        .cast("int")
        .alias("block"),
    )
    spans_df = map_blocks(
        sharded_df,
        num_tasks,
        partial(_find_shard_repeats, step.window),
        f"{_PASSAGE_SCHEMA}, stop int",
    )
    spans_df, span_metrics = materialize_with_metrics(spans_df, open=count("data"))
    release(candidates_df, passages_df, skewed_keys_df)
    return spans_df, span_metrics["open"]


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the spans covered by repeats as ``doc_id``, text ``digest``, and ``start`` and ``stop`` byte offsets.

    Spans within a document may overlap. ``shard_bytes`` controls the amount of text per suffix array and does not
    affect the result.
    """
    if window < 2 or shard_bytes < 4 * window:
        raise ValueError(
            "a window needs two bytes at least, and a shard room for four windows"
        )
    data = sanitize_text().cast("binary").alias("data")
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("digest"),
        lit(0).alias("start"),
        data,
    )
    pass_results, unresolved = [], True
    with shuffles_freed(docs.sparkSession):
        while unresolved:
            spans_df, unresolved = _judge(
                texts, _PassConfig(window, shard_bytes, len(pass_results))
            )
            pass_results.append(spans_df)
            texts = spans_df.filter("data IS NOT NULL").drop("stop")
    return union_scratch_tables(pass_results).filter("data IS NULL").drop("data")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = _get_bytes_and_offsets(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0)
    )
    starts, stops = (
        column.to_numpy() + offsets[text_idx] for column in spans.flatten().flatten()
    )
    group_ids = np.append(0, np.cumsum(starts[1:] > np.maximum.accumulate(stops)[:-1]))[
        : len(starts)
    ]
    group_starts = run_starts(text_idx, group_ids)
    text_idx, starts, stops = (
        text_idx[group_starts],
        starts[group_starts],
        np.maximum.reduceat(stops, group_starts),
    )

    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    lengths = np.diff(offsets) - np.bincount(
        text_idx, stops - starts, len(texts)
    ).astype(np.int64)
    endpoints = [
        (endpoint - offsets[text_idx]).astype(np.int32) for endpoint in (starts, stops)
    ]
    list_offsets = text_idx.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    merged_spans = pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(endpoints, ["start", "stop"])
    )
    return pa.StructArray.from_arrays(
        [_build_binary_array(retained_bytes, lengths), merged_spans],
        ["kept", "removed_spans"],
    )


def drop_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed_spans`` (the maximal byte ranges covered by repeats) and ``kept`` (the remaining UTF-8 bytes).

    A repeat is a substring of ``window`` bytes that also occurs in a document with a lower ID, or starts earlier in the
    same document, even if the occurrences overlap. All repeats are detected on the original input. A span boundary may
    fall inside a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and texts shorter than a window are unchanged. Null IDs sort last, and different
    texts with the same ID are ordered by hash. Rows with the same ID and text count as one document and get the same
    result. All rows and columns are preserved, except that existing ``kept`` and ``removed_spans`` columns are
    replaced. Empty input produces empty output.
    """

    @arrow_udf(f"kept binary, removed_spans {_SPANS_SCHEMA}")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk]) for chunk in chunk_texts(texts)]
        )

    spans_col = temp_column_name()
    spans_by_document = find_repeated_spans(docs, window, shard_bytes).groupBy(
        document_key(col("digest")).alias("document")
    )
    spans_df = materialize(
        spans_by_document.agg(
            sort_array(collect_list(struct("start", "stop"))).alias(spans_col)
        )
    )
    joined_df = join_results(
        docs, document_key().cast(spans_df.schema["document"].dataType), spans_df
    )
    return expand_struct(
        joined_df, remove_spans_udf(sanitize_text().cast("binary"), spans_col)
    ).drop(spans_col)
