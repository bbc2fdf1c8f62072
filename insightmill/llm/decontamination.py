"""Detect benchmark items in training documents, including reworded or edited copies, using seed-and-extend.

Seeds are the items' rare word n-grams and skip-grams, so a copy can be seeded even if no ``n`` consecutive words are
intact. Every document passage that contains a seed is aligned with the seed's item using word-level Smith-Waterman.
Words are lowercased runs of letters and digits, so differences in case, punctuation and whitespace do not affect the
score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    lit,
    octet_length,
    sort_array,
)

from insightmill.functions.matrices import expand_ranges
from insightmill.llm.rows import document_key, join_results, sanitize_text
from insightmill.llm.spans import (
    Words,
    find,
    extract_letter_words,
    run_starts,
    mix64,
    chunk_texts,
)
from insightmill.operators.ordering import with_running_totals
from insightmill.storage.scratch import union_scratch_tables, materialize

SEED_WORDS = 3
# Items are broadcast in shards of about this much text; each shard requires two passes over the corpus.
SHARD_BYTES = 16 << 20

MATCH, MISMATCH, GAP = 2, -1, -1

# An n-gram is common if the product of its words' corpus frequencies exceeds this threshold.
_COMMON_SEED_THRESHOLD = 1e-7
_FILTER_BITS = 24
_MATCH_COLUMNS = {
    "item_id": pa.int64(),
    "score": pa.float64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
}


@dataclass(frozen=True)
class MatchThreshold:
    """Minimum alignment quality in matched words: a ``share`` of the item's length, clamped to [``least``, ``most``]."""

    share: float = 0.5
    least: int = 8
    most: int = 13

    def needed(self, item_length: int) -> float:
        """Return the minimum alignment score for a match. Items shorter than ``least`` words must match in full."""
        return MATCH * min(
            max(self.share * item_length, self.least), self.most, item_length
        )


class _HashSet:
    """Sorted hashes with a bitmap prefilter on their top bits, which rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._shift = 64 - min(max(len(hashes), 1).bit_length() + 6, _FILTER_BITS)
        self._present = np.zeros(1 << 64 - self._shift, bool)
        self._present[hashes >> self._shift] = True

    def likely(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the values that may be in the set. False positives are possible."""
        return np.flatnonzero(self._present[(values >> self._shift).view(np.int64)])


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and the alignment's exclusive end positions in ``item`` and ``passage``."""
    gap_penalties = -GAP * np.arange(len(passage) + 1, dtype=np.int32)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        ).clip(0)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def _shapes(n: int) -> list[tuple[int, ...]]:
    """Return the word offsets of each seed shape: contiguous, with a gap before the last word, or every other word."""
    return sorted(
        {tuple(range(n)), (*range(n - 1), n * (n > 1)), tuple(range(0, 2 * n, 2))}
    )


def _hash_spaced_ngrams(
    words: Words, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of each n-gram of a shape. Hashes depend only on the words, so match across shapes."""
    num_ngrams = max(len(words.hashes) - shape[-1], 0)
    ngram_hashes = words.hashes[:num_ngrams]
    in_bounds = np.ones(len(words.hashes), bool)
    for offset in shape[1:]:
        ngram_hashes = mix64(ngram_hashes) + words.hashes[offset : offset + num_ngrams]
    in_bounds[
        expand_ranges(np.maximum(words.bounds[1:] - shape[-1], 0), words.bounds[1:])[1]
    ] = False
    return np.flatnonzero(in_bounds), ngram_hashes[in_bounds[:num_ngrams]]


class _SeedIndex:
    """An inverted index from seeds to benchmark items, together with the items' word hashes."""

    def __init__(
        self, item_ids: list, words: Words, frequencies: np.ndarray, n: int
    ) -> None:
        """Build the index, dropping up to a quarter of each item's n-grams as common based on word ``frequencies``."""
        self.item_ids = item_ids
        self._words = words.hashes
        self._bounds = words.bounds
        self._shapes = _shapes(n)
        ngrams_by_shape = []
        for shape in self._shapes:
            ngram_starts, ngram_hashes = _hash_spaced_ngrams(words, shape)
            ngrams_by_shape.append(
                (
                    words.owners[ngram_starts],
                    ngram_hashes,
                    frequencies[ngram_starts[:, None] + shape].prod(axis=1),
                )
            )
        item_indices, ngram_hashes, probabilities = map(
            np.concatenate, zip(*ngrams_by_shape)
        )
        order = np.lexsort((-probabilities, item_indices))
        ngram_counts = np.bincount(item_indices)
        ranks = (
            np.argsort(order) - (np.cumsum(ngram_counts) - ngram_counts)[item_indices]
        )
        seed_indices = np.flatnonzero(
            (probabilities <= _COMMON_SEED_THRESHOLD)
            | (ranks >= ngram_counts[item_indices] // 4)
        )
        seed_indices = seed_indices[
            np.lexsort((item_indices[seed_indices], ngram_hashes[seed_indices]))
        ]
        seed_indices = seed_indices[
            run_starts(ngram_hashes[seed_indices], item_indices[seed_indices])
        ]
        self._seeds = _HashSet(ngram_hashes[seed_indices])
        self._seed_items = item_indices[seed_indices]

    def _passages(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word range of each cluster of nearby seed hits for an item."""
        hits_by_shape = []
        for shape in self._shapes:
            ngram_starts, ngram_hashes = _hash_spaced_ngrams(words, shape)
            candidates = self._seeds.likely(ngram_hashes)
            hits, seed_indices = find(self._seeds.hashes, ngram_hashes[candidates])
            hits_by_shape.append(
                self._seed_items[seed_indices] * len(words.hashes)
                + ngram_starts[candidates[hits]]
            )
        item_indices, positions = np.divmod(
            np.sort(np.concatenate(hits_by_shape)), len(words.hashes)
        )
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        # In any longer alignment, the gap penalties would outweigh the maximum match score.
        max_span = (1 - MATCH // GAP) * np.diff(self._bounds)[item_indices]
        first_hits = run_starts(
            item_indices,
            text_indices,
            np.cumsum(np.diff(positions, prepend=0) > max_span),
        )
        last_hits = np.append(first_hits[1:], len(positions))[: len(first_hits)] - 1
        starts = np.maximum(
            positions[first_hits] - max_span[first_hits],
            words.bounds[text_indices[first_hits]],
        )
        stops = np.minimum(
            positions[last_hits] + max_span[last_hits],
            words.bounds[text_indices[first_hits] + 1],
        )
        return zip(
            text_indices[first_hits].tolist(),
            item_indices[first_hits].tolist(),
            starts.tolist(),
            stops.tolist(),
        )

    def matches(
        self, texts: pa.Array, threshold: MatchThreshold
    ) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield (text index, item id, score, first word, last word) for the best match of each text and item."""
        words = extract_letter_words(texts, digits=True)
        best_matches = {}
        for text_index, item_index, start, stop in self._passages(words):
            item = self._words[self._bounds[item_index] : self._bounds[item_index + 1]]
            passage = words.hashes[start:stop]
            min_score = threshold.needed(len(item))
            if MATCH * np.isin(item, passage, kind="sort").sum() < min_score:
                continue
            score, item_end, passage_end = local_alignment(item, passage)
            if (
                score >= min_score
                and score > best_matches.get((text_index, item_index), (0,))[0]
            ):
                length = local_alignment(
                    item[:item_end][::-1], passage[:passage_end][::-1]
                )[2]
                last_word = start + passage_end - 1 - int(words.bounds[text_index])
                best_matches[text_index, item_index] = (
                    score,
                    score / (MATCH * len(item)),
                    last_word - length + 1,
                    last_word,
                )
        return (
            (text_index, self.item_ids[item_index], *match[1:])
            for (text_index, item_index), match in best_matches.items()
        )


def _compute_word_frequencies(texts_df: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each word in ``hashes``."""
    distinct_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    vocab_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _HashSet(distinct_hashes)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocab_broadcast.value.hashes) + 1, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                word_hashes = extract_letter_words(
                    batch["text"][chunk], digits=True
                ).hashes
                candidates, candidate_counts = np.unique(
                    word_hashes[vocab_broadcast.value.likely(word_hashes)],
                    return_counts=True,
                )
                hits, word_indices = find(vocab_broadcast.value.hashes, candidates)
                counts[word_indices] += candidate_counts[hits]
                counts[-1] += len(word_hashes)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.select("text")
        .mapInArrow(count_words, "word bigint, count bigint")
        .groupBy("word")
        .sum("count")
        .toArrow()
    )
    vocab_broadcast.destroy()
    counts = np.zeros(len(distinct_hashes) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (counts[:-1] / max(counts[-1], 1))[inverse_indices]


def _find_shard_matches(
    texts_df: DataFrame, items: pa.Table, n: int, threshold: MatchThreshold
) -> DataFrame:
    words = extract_letter_words(items["text"].combine_chunks(), digits=True)
    seed_index = _SeedIndex(
        items["item_id"].to_pylist(),
        words,
        _compute_word_frequencies(texts_df, words.hashes),
        n,
    )
    index_broadcast = texts_df.sparkSession.sparkContext.broadcast(seed_index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                if matches := list(
                    index_broadcast.value.matches(batch["text"][chunk], threshold)
                ):
                    row_indices, *columns = zip(*matches)
                    arrays = map(pa.array, columns, _MATCH_COLUMNS.values())
                    documents = batch["document"][chunk].take(list(row_indices))
                    yield pa.record_batch(
                        [documents, *arrays], ["document", *_MATCH_COLUMNS]
                    )

    document_type = texts_df.schema["document"].dataType.simpleString()
    return texts_df.mapInArrow(
        search_partition,
        f"document {document_type}, item_id long, score double, first_word long, last_word long",
    )


def find_benchmark_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    n: int = SEED_WORDS,
    threshold: MatchThreshold = MatchThreshold(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row for each row of ``docs_df`` and each distinct benchmark item (``item_id``, ``text``) it contains.

    The columns are ``document`` (a struct wrapping ``doc_id``), ``item_id``, the best alignment's ``score`` as a
    fraction of an exact match's score, and its 0-based ``first_word`` and ``last_word`` in the document. Ties go to
    the earliest alignment. Texts and items that are null or have fewer than ``n`` words never match.
    """
    texts_df = docs_df.select(
        document_key().alias("document"), sanitize_text().alias("text")
    )
    distinct_items_df = items_df.select(
        "item_id", sanitize_text().alias("text")
    ).distinct()
    distinct_items_df = distinct_items_df.withColumn("bytes", octet_length("text"))
    total_bytes = distinct_items_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= shard_bytes:
        shards = [distinct_items_df]
    else:
        offsets_df = materialize(
            with_running_totals(
                distinct_items_df, {"end": "bytes"}, ["item_id", "text"]
            )
        )
        shard_ids = range(math.ceil(total_bytes / shard_bytes))
        shards = [
            offsets_df.filter(f"(end - bytes) div {shard_bytes} = {shard_id}")
            for shard_id in shard_ids
        ]
    return union_scratch_tables(
        [
            materialize(_find_shard_matches(texts_df, shard.toArrow(), n, threshold))
            for shard in shards
        ]
    )


def flag_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and the best ``score`` (0 if none) to every row."""
    match_summary_df = matches_df.groupBy("document").agg(
        lit(True).alias("contaminated"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("score").alias("score"),
    )
    flagged_df = join_results(docs_df, document_key(), match_summary_df).fillna(
        {"contaminated": False, "score": 0.0}
    )
    return flagged_df.withColumn("item_ids", coalesce("item_ids", array()))


def drop_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the documents that have no benchmark match."""
    return join_results(
        docs_df, document_key(), matches_df.select("document"), "left_anti"
    )
