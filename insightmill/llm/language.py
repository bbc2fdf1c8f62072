"""Language identification by word-first backoff (after Jauhiainen, Lindén and Jauhiainen, 2016).

A word seen in any training language is scored by its log frequency in each language. Out-of-vocabulary words back off
to character n-grams, using the largest n for which at least one n-gram is in the model. Each text is assigned the
language with the highest mean word score.

Texts are scored without being shuffled, using a broadcast of the model's frequent features. Only the remaining words
are shuffled: they are deduplicated, scored through a join with the rare features, and joined back to their texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exp,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    pmod,
    size,
    struct,
    xxhash64,
)

from insightmill.functions.matrices import expand_ranges, sum_rows_by, to_list_array
from insightmill.functions.vectors import vector_sum
from insightmill.llm.rows import (
    document_key,
    join_results,
    limit_arrow_batch_size,
    sanitize_text,
)
from insightmill.llm.spans import (
    Words,
    find,
    extract_letter_words,
    chunk_texts,
    hash_spans,
)
from insightmill.session import create_local_dataframe
from insightmill.storage.scratch import materialize, release

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_MODEL_ENTRIES = 2_000_000

# Relative frequency assumed for a word or n-gram that is absent from a language's training data.
_UNSEEN_FREQUENCY = 1e-8
# A feature's kind is its n-gram length in characters, or this value for a whole word.
_WHOLE_WORD_KIND = 0
# Counting needs roughly a dozen times as much memory as the input texts.
_COUNTING_CHUNK_BYTES = 1 << 20
_SCORING_CHUNK_BYTES = 2 << 20
_FIRST_PASS_SCHEMA = "words bigint, gains array<double>, others array<struct<word: string, count: bigint>>"


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct word, sorted by hash, and the inverse indices."""
    encoded = pa.array(words.hashes).dictionary_encode()
    order = np.argsort(encoded.dictionary.to_numpy())
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty_like(order)
    ranks = np.empty_like(order)
    unique_indices[codes], ranks[order] = np.arange(len(codes)), np.arange(len(order))
    return unique_indices[order], ranks[codes]


def _hash_char_ngrams(
    words: Words, selected: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``selected`` and the hash of each character n-gram of the selected words.

    For n >= 2, words are padded with a space on both sides.
    """
    padding = int(n > 1)
    word_ids, positions = expand_ranges(
        words.starts[selected] - padding, words.stops[selected] + padding
    )
    data = words.data[positions]
    data[
        (positions < words.starts[selected][word_ids])
        | (positions >= words.stops[selected][word_ids])
    ] = ord(" ")
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    stops = np.append(char_starts, len(data))[n:]
    starts = char_starts[: len(stops)]
    within_word = word_ids[starts] == word_ids[stops - 1]
    return word_ids[starts[within_word]], hash_spans(
        data, starts[within_word], stops[within_word]
    )


@dataclass(frozen=True)
class _FeatureIndex:
    """Lookup index for one feature kind, sorted by hash, with one entry per feature and language.

    A gain is the feature's log frequency relative to that of an unseen feature.
    """

    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


def _index_features_by_kind(entries: pa.Table, num_kinds: int) -> list[_FeatureIndex]:
    """Build one lookup index per feature kind from rows of ``kind``, ``hash``, ``language`` and ``gain``."""
    features = []
    for kind in range(num_kinds):
        _, hashes, lang_ids, gains = (
            column.to_numpy()
            for column in entries.filter(pc.field("kind") == kind).columns
        )
        order = np.argsort(hashes.view(np.uint64))
        features.append(
            _FeatureIndex(hashes.view(np.uint64)[order], lang_ids[order], gains[order])
        )
    return features


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram statistics for the trained ``languages``, which are sorted alphabetically.

    Frequent features are held in ``features``, indexed by kind. The rest are in the materialized DataFrame ``rare``,
    with columns ``kind``, ``hash`` and ``uses``. A feature's per-language entries are never split between the two.
    """

    languages: list[str]
    features: list[_FeatureIndex]
    rare: DataFrame | None = None

    def _gains(
        self, kind: int, hashes: np.ndarray, rare_features: list[_FeatureIndex] | None
    ) -> np.ndarray:
        gains = np.zeros((len(hashes), len(self.languages)), np.float32)
        for index in (
            source[kind] for source in (self.features, rare_features) if source
        ):
            matches, entries = find(index.hashes, hashes)
            gains[matches, index.languages[entries]] = index.gains[entries]
        return gains

    def _lacks(self, kind: int, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        is_missing = np.ones(len(unique_hashes), bool)
        is_missing[find(self.features[kind].hashes, unique_hashes)[0]] = False
        return is_missing[inverse]

    def missing(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the kind, text indices and hashes of features that scoring may need but are not in ``features``."""
        words = extract_letter_words(texts)
        missing_words = np.flatnonzero(self._lacks(_WHOLE_WORD_KIND, words.hashes))
        text_ids = words.owners[missing_words]
        yield _WHOLE_WORD_KIND, text_ids, words.hashes[missing_words]
        for n in range(1, len(self.features)):
            word_ids, ngrams = _hash_char_ngrams(words, missing_words, n)
            is_missing = self._lacks(n, ngrams)
            yield n, text_ids[word_ids[is_missing]], ngrams[is_missing]

    def first_look(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's word count, the summed gains of its words in ``features``, and counts of the rest."""
        words = extract_letter_words(texts)
        (unique_indices, inverse), text_ids = _deduplicate_words(words), words.owners
        gains = self._gains(_WHOLE_WORD_KIND, words.hashes[unique_indices], None)
        sums = np.column_stack(
            [np.bincount(text_ids, column[inverse], len(texts)) for column in gains.T]
        ).astype(float)
        is_missing = ~gains.any(axis=1)[inverse]
        pairs, counts = np.unique(
            text_ids[is_missing] << 32 | unique_indices[inverse[is_missing]],
            return_counts=True,
        )
        starts = words.starts[pairs & 0xFFFFFFFF]
        stops = words.stops[pairs & 0xFFFFFFFF]
        buffers = (
            np.append(0, np.cumsum(stops - starts)).astype(np.int32),
            words.data[expand_ranges(starts, stops)[1]],
        )
        tokens = pa.Array.from_buffers(
            pa.string(), len(pairs), [None, *map(pa.py_buffer, buffers)]
        )
        offsets = (pairs >> 32).searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        unscored = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([tokens, counts], ["word", "count"])
        )
        return [pa.array(words.counts), to_list_array(sums), unscored]

    def mean_gains(
        self, texts: pa.Array, rare_features: list[_FeatureIndex] | None = None
    ) -> np.ndarray:
        """Return the mean word gain (log frequency relative to an unseen word) for each text and language.

        ``rare_features`` holds the entries of ``rare`` needed to score these texts.
        """
        words = extract_letter_words(texts)
        unique_indices, inverse = _deduplicate_words(words)
        gains = self._gains(
            _WHOLE_WORD_KIND, words.hashes[unique_indices], rare_features
        )
        for n in range(len(self.features) - 1, 0, -1):
            unseen = np.flatnonzero(~gains.any(axis=1))
            word_ids, ngrams = _hash_char_ngrams(words, unique_indices[unseen], n)
            ngrams, ngram_inverse = np.unique(ngrams, return_inverse=True)
            ngram_gains = self._gains(n, ngrams, rare_features)[ngram_inverse]
            match_counts = np.bincount(word_ids, ngram_gains.any(axis=1), len(unseen))
            gains[unseen] = (
                sum_rows_by(word_ids, ngram_gains, len(unseen))
                / np.maximum(match_counts, 1)[:, None]
            )
        text_ids = words.owners
        sums = np.column_stack(
            [np.bincount(text_ids, column[inverse], len(texts)) for column in gains.T]
        )
        return sums / np.maximum(words.counts, 1)[:, None]


def _count_features(
    batches: Iterator[pa.RecordBatch], max_ngram_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_texts(texts, _COUNTING_CHUNK_BYTES):
                words = extract_letter_words(texts[chunk])
                unique_indices, inverse = _deduplicate_words(words)
                word_counts = np.bincount(inverse)
                by_kind = {
                    _WHOLE_WORD_KIND: (words.hashes[unique_indices], word_counts)
                }
                for n in range(1, max_ngram_length + 1):
                    word_ids, ngrams = _hash_char_ngrams(words, unique_indices, n)
                    encoded = pa.array(ngrams).dictionary_encode()
                    by_kind[n] = encoded.dictionary.to_numpy(), np.bincount(
                        encoded.indices, word_counts[word_ids]
                    )
                for kind, (hashes, counts) in by_kind.items():
                    columns = [
                        pa.repeat(lang, len(hashes)),
                        np.full(len(hashes), kind, np.int32),
                    ]
                    columns += [hashes.view(np.int64), counts.astype(np.int64)]
                    yield pa.record_batch(columns, ["lang", "kind", "hash", "count"])


def _split_by_frequency(
    entries: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Return up to ``max_entries`` entries of the most frequent features, and the other features with ``uses``."""
    # Rank features in narrow frequency bands, subdivided by hash so that the cutoff can fall between tied counts.
    band = floor(log2(F.sum("count")) * 8) * 16 + pmod("hash", lit(16))
    uses = collect_list(struct("language", "gain"))
    features = materialize(
        entries.groupBy("kind", "hash").agg(uses.alias("uses"), band.alias("band"))
    )
    by_band = features.groupBy("band").agg(F.sum(size("uses"))).collect()
    bands, sizes = np.array(sorted(by_band, reverse=True), np.int64).reshape(-1, 2).T
    frequent = col("band") > int(bands[np.cumsum(sizes) > max_entries].max(initial=-1))
    return features.filter(frequent).select(
        "kind", "hash", inline("uses")
    ), features.filter(~frequent).drop("band")


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    max_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageModel:
    """Train a model on the word and character n-gram counts of the full ``text`` of rows with a non-null ``lang``.

    No features are pruned. Up to ``max_entries`` entries (16 bytes each) of the most frequent features are held in
    memory and broadcast. The rest are materialized and joined at scoring time, so the limit does not affect scores.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_features(batches, max_ngram_length),
        "lang string, kind int, hash bigint, count bigint",
    )
    with limit_arrow_batch_size(docs.sparkSession):
        counts = materialize(
            partial_counts.groupBy("lang", "kind", "hash").agg(
                F.sum("count").alias("count")
            )
        )
    sums = (
        counts.groupBy("lang", "kind")
        .agg(F.sum("count").alias("total"), count("*").alias("entries"))
        .collect()
    )
    languages = sorted({row.lang for row in sums})
    totals = [
        (row.lang, row.kind, languages.index(row.lang), row.total) for row in sums
    ]
    totals = create_local_dataframe(
        docs.sparkSession, totals, "lang string, kind int, language int, total bigint"
    )
    gain = greatest(
        log(col("count") / col("total")) - math.log(_UNSEEN_FREQUENCY), lit(1.0)
    ).cast("float")
    entries = counts.join(broadcast(totals), ["lang", "kind"]).withColumn("gain", gain)
    entries, rare = _split_by_frequency(entries, max_entries)
    table = entries.select("kind", "hash", "language", "gain").toArrow()
    release(counts)
    return LanguageModel(
        languages, _index_features_by_kind(table, max_ngram_length + 1), rare
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's probability given an average word of the full text.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties, such as for an unknown script, resolve to the alphabetically first language, with the probability
    split evenly. Existing columns with the same names are overwritten.
    """
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0}
    if not model.languages:
        return docs.withColumns({name: lit(value) for name, value in defaults.items()})
    return join_results(docs, document_key(), _predict_languages(docs, model)).fillna(
        defaults
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Keep rows that contain a letter and whose ``identify_languages`` score is at least ``min_score``.

    A model with no languages cannot score texts, so it keeps every row that contains a letter.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    low_confidence = materialize(
        _predict_languages(docs, model)
        .filter(col("score") < min_score)
        .select("document")
    )
    return join_results(docs_with_letters, document_key(), low_confidence, "left_anti")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_word_gains(
    words: DataFrame, rare: DataFrame, broadcast_model: Broadcast
) -> DataFrame:
    """Compute full-model ``gains`` for each distinct ``word``, looking up the word and its n-grams in ``rare``."""

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, word_ids, hashes in broadcast_model.value.missing(batch["word"]):
                columns = [
                    batch["key"].take(word_ids),
                    np.full(len(hashes), kind, np.int32),
                    hashes.view(np.int64),
                ]
                yield pa.record_batch(columns, ["key", "kind", "hash"])

    @arrow_udf("array<double>")
    def gains_udf(tokens: pa.Array, entries: pa.Array) -> pa.Array:
        rare_features = _index_features_by_kind(
            pa.Table.from_struct_array(entries.flatten()),
            len(broadcast_model.value.features),
        )
        return to_list_array(broadcast_model.value.mean_gains(tokens, rare_features))

    # Key collisions are harmless: colliding words share entries, but each word looks up only its own features.
    keyed = materialize(words.distinct()).withColumn("key", xxhash64("word"))
    lookup_keys = keyed.mapInArrow(
        emit_lookup_keys, "key bigint, kind int, hash bigint"
    )
    matches = lookup_keys.join(rare, ["kind", "hash"]).select(
        "key", "kind", "hash", inline("uses")
    )
    entries = matches.groupBy("key").agg(
        collect_set(struct("kind", "hash", "language", "gain")).alias("entries")
    )
    return materialize(
        keyed.join(entries, "key", "left").select(
            "word", gains_udf("word", "entries").alias("gains")
        )
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a materialized DataFrame of ``document``, ``lang_pred`` and ``score`` for texts containing a letter."""
    spark = docs.sparkSession
    num_languages = len(model.languages)
    broadcast_model = spark.sparkContext.broadcast(replace(model, rare=None))

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _SCORING_CHUNK_BYTES):
                columns = [
                    batch["doc_id"][chunk],
                    batch["digest"][chunk],
                    *broadcast_model.value.first_look(batch["text"][chunk]),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "digest", "words", "gains", "others"]
                )

    texts = docs.filter(_has_letter()).select(
        "doc_id", xxhash64("text").alias("digest"), sanitize_text().alias("text")
    )
    schema = (
        f"doc_id {dict(texts.dtypes)['doc_id']}, digest bigint, {_FIRST_PASS_SCHEMA}"
    )
    with limit_arrow_batch_size(spark):
        first_pass = materialize(texts.mapInArrow(score_frequent_words, schema))
        unscored = first_pass.select("doc_id", "digest", inline("others"))
        word_gains = _compute_word_gains(
            unscored.select("word"), model.rare, broadcast_model
        )
    broadcast_model.unpersist()
    rare_gains = unscored.join(word_gains, "word").withColumn(
        "gains", expr("transform(gains, gain -> gain * count)")
    )
    sums = first_pass.drop("others").unionByName(
        rare_gains.drop("word", "count"), allowMissingColumns=True
    )
    aggregates = F.sum("words").alias("words"), vector_sum(
        "gains", num_languages
    ).alias("gains")
    sums = sums.groupBy("doc_id", "digest").agg(*aggregates)
    max_gain = array_max("gains")
    normalizer = aggregate(
        "gains", lit(0.0), lambda acc, gain: acc + exp((gain - max_gain) / col("words"))
    )
    lang_pred = element_at(
        lit(model.languages), array_position("gains", max_gain).cast("int")
    )
    columns = (
        document_key(col("digest")).alias("document"),
        lang_pred.alias("lang_pred"),
        (1 / normalizer).alias("score"),
    )
    predictions = materialize(sums.select(*columns))
    release(first_pass, word_gains)
    return predictions
