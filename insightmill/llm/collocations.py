"""Exact frequent-phrase counting and collocation scoring.

Each task builds count transducers (``count_automata``) from the sorted n-grams of its texts, with the language as the
first token of every n-gram. The transducers are range-partitioned by prefix and unioned within each range. Boundaries
fall between whole n-grams, so a skewed language, word or bigram can span as many ranges as it needs. Each task splits
into at most ``fan_out`` ranges, so a large corpus takes several rounds of merging and repartitioning into finer ranges.

The frequent phrases are then stored in separate transducers, and subphrase counts are looked up by composition.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from insightmill.functions.numbers import seeded_uniform
from insightmill.llm.count_automata import (
    NO_WORD,
    Automaton,
    Grams,
    build_alphabet,
    union,
)
from insightmill.llm.rows import sanitize_text
from insightmill.llm.spans import chunk_texts, concat_text_bytes
from insightmill.operators.joins import (
    realias_columns,
    join_aggregate,
    map_cogrouped_blocks,
    map_blocks,
)
from insightmill.operators.ordering import with_row_number, top_k_per_group
from insightmill.session import compute_task_count
from insightmill.storage.scratch import (
    materialize,
    materialize_with_count,
    release,
    shuffles_freed,
)

MAX_PHRASE_WORDS = 4
MIN_COUNT = 30
SUBSUMPTION_PERCENT = 80
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
UNDETERMINED = "und"

TEXT_BYTES_PER_RANGE = 8 << 20
FAN_OUT = 256
PHRASES_PER_TRANSDUCER = 100_000
REQUESTS_PER_TASK = 400_000

# All of these characters delimit words; all but the first two also delimit phrases.
_DELIMITERS = " \t.,;:!?\n\v\f\r"
_CHUNK_BYTES = 6 << 20
_SAMPLES_PER_RANGE = 32
_SAMPLE_BYTES = 96
# Words are never empty, so this sentinel distinguishes a complete phrase from a prefix of a longer one.
_END_MARKER = ""


def _extract_ngrams(langs: pa.Array, texts: pa.Array, longest: int) -> Grams:
    """Return one n-gram per word: its language, then up to ``longest`` words from there to the next phrase delimiter."""
    data, offsets = concat_text_bytes(pc.ascii_lower(texts))
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(_DELIMITERS.encode())] = [1, 1] + [2] * (len(_DELIMITERS) - 2)
    byte_classes = byte_classes.take(data)
    byte_classes[offsets[1:] - 1] = 2
    edges = np.flatnonzero(np.diff(byte_classes == 0, prepend=False))
    starts = edges[::2]
    word_offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2])).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(starts),
        [None, *map(pa.py_buffer, (word_offsets, data[byte_classes == 0]))],
    )
    words, labels = build_alphabet(pa.concat_arrays([langs.cast(pa.string()), words]))

    continues_phrase = np.ones(len(starts) + 1, bool)
    continues_phrase[starts.searchsorted(np.flatnonzero(byte_classes == 2))] = False
    columns = [
        np.repeat(labels[: len(langs)], np.diff(starts.searchsorted(offsets))),
        labels[len(langs) :],
    ]
    for _ in range(longest - 1):
        columns.append(
            np.where(continues_phrase[1:], np.roll(columns[-1], -1), NO_WORD)
        )
    return Grams(words, np.column_stack(columns), np.ones(len(starts), np.int64))


def _sample_range_boundaries(
    texts_df: DataFrame, text_bytes: int, ranges: int
) -> DataFrame:
    """Return the boundaries that split a uniform sample of the n-grams into equally sized ranges.

    Each row has a ``border`` index from 1 to ``ranges - 1`` and the boundary's ``words``. Boundaries only affect load
    balancing, not the resulting counts.
    """
    stride = max(text_bytes // (ranges * _SAMPLES_PER_RANGE), 1)
    length = F.length("bytes")
    first_pos = floor(seeded_uniform(0, "bytes") * stride) + 1
    positions = when(first_pos <= length, sequence(first_pos, length, lit(stride)))
    excerpts = transform(
        positions,
        lambda pos: substring("bytes", pos.cast("int"), _SAMPLE_BYTES).cast("string"),
    )
    samples_df = texts_df.withColumn("bytes", col("text").cast("binary")).select(
        "lang", explode(excerpts).alias("text")
    )
    words = regexp_extract_all(
        lower(make_valid_utf8("text")), lit(f"[^{_DELIMITERS}]+"), 0
    )
    ngram = concat(array("lang"), F.slice(words, 2, MAX_PHRASE_WORDS))
    samples_df, num_samples = materialize_with_count(
        samples_df.select(ngram.alias("words"))
    )
    low, high = (
        expr(f"(rank + {step}) * {ranges} div {max(num_samples, 1)}") for step in (0, 1)
    )
    boundary_id = explode(when(low < high, sequence(low + 1, high))).alias("border")
    return materialize(
        with_row_number(samples_df, "rank", ["words"])
        .select("words", boundary_id)
        .filter(col("border") < ranges)
    )


def _pieces(
    grams: Grams, borders: pa.Table, first: int, width: int, ranges: int
) -> pa.Table:
    """Split sorted n-grams at ``borders`` into transducers, hashing each to one of its range's ``width`` blocks."""
    borders = borders.sort_by("border")
    range_starts = [first, *borders["border"].to_pylist()]
    block_ids = []
    payloads = []
    for i, range_grams in grams.cut(borders["words"].to_pylist()):
        payloads.append(Automaton.from_sorted(range_grams).to_bytes())
        block_ids.append(
            range_starts[i]
            + zlib.crc32(payloads[-1]) % min(width, ranges - range_starts[i])
        )
    return pa.table(
        {
            "block": pa.array(block_ids, pa.int32()),
            "automaton": pa.array(payloads, pa.binary()),
        }
    )


def _union_automata(pieces: pa.Table, min_count: int = 0) -> Automaton:
    return union(
        [Automaton.from_bytes(payload.as_buffer()) for payload in pieces["automaton"]],
        min_count,
    )


def _split_range(
    width: int, fan_out: int, ranges: int, pieces: pa.Table, borders: pa.Table
) -> pa.Table:
    if not len(pieces):
        return pieces
    first_block = pieces["block"][0].as_py() // width * width
    return _pieces(
        _union_automata(pieces).phrases(whole_only=True).sorted(),
        borders,
        first_block,
        width // fan_out,
        ranges,
    )


def _sum_range_counts(min_count: int, pieces: pa.Table) -> pa.Table:
    phrases = _union_automata(pieces, min_count).phrases()
    return pa.table({"path": phrases.sequences(), "count": phrases.counts})


def count_frequent_phrases(
    docs: DataFrame,
    longest: int = MAX_PHRASE_WORDS,
    min_count: int = MIN_COUNT,
    range_bytes: int = TEXT_BYTES_PER_RANGE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count the phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``words`` and the exact ``count``. ASCII letters are lowercased, spaces and tabs delimit words,
    and line breaks and ``.,;:!?`` delimit phrases. Overlapping occurrences are counted, and the empty phrase holds its
    language's total word count. A null ``lang`` becomes ``und``, a null ``text`` is treated as empty, duplicate rows
    are counted each time, and other columns are ignored. ``range_bytes`` and ``fan_out`` only tune partitioning.
    """
    spark = docs.sparkSession
    lang = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED))
    texts_df = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ranges = compute_task_count(spark, text_bytes, range_bytes)
    width = 1
    num_tasks = compute_task_count(spark, text_bytes, TEXT_BYTES_PER_RANGE)
    while width * fan_out < ranges:
        width *= fan_out
    boundaries_df = _sample_range_boundaries(texts_df, text_bytes, ranges)
    split_top_level = partial(
        _pieces,
        borders=boundaries_df.filter(f"border % {width} = 0").toArrow(),
        first=0,
        width=width,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], min(_CHUNK_BYTES, range_bytes)):
                grams = _extract_ngrams(
                    batch["lang"][chunk], batch["text"][chunk], longest
                ).sorted()
                yield from split_top_level(grams, ranges=ranges).to_batches()

    schema = "block int, automaton binary"
    automata_df = texts_df.mapInArrow(count_ngrams, schema)
    while width > 1:
        inner_boundaries_df = boundaries_df.filter(
            f"border % {width // fan_out} = 0 AND border % {width} != 0"
        )
        blocks_expr = f"sequence(border div {width} * {width}, least((border div {width} + 1) * {width}, {ranges}) - 1)"
        replicated_df = inner_boundaries_df.withColumn(
            "block", explode(expr(blocks_expr).cast("array<int>"))
        )
        automata_df = map_cogrouped_blocks(
            automata_df,
            replicated_df,
            num_tasks,
            partial(_split_range, width, fan_out, ranges),
            schema,
        )
        width //= fan_out
    partial_counts_df = map_blocks(
        automata_df,
        num_tasks,
        partial(_sum_range_counts, min_count),
        "path array<string>, count bigint",
    )
    totals_df = (
        partial_counts_df.groupBy("path")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    with shuffles_freed(spark):
        phrases = materialize(
            totals_df.selectExpr(
                "path[0] AS lang", f"slice(path, 2, {longest}) AS words", "count"
            )
        )
    release(boundaries_df)
    return phrases


def _build_transducer(phrases: pa.Table) -> pa.Table:
    payload = Automaton.from_sorted(
        Grams.of(phrases["path"], phrases["count"].to_numpy()).sorted()
    ).to_bytes()
    return pa.table({"shard": phrases["block"][:1], "automaton": [payload]})


@dataclass(frozen=True)
class PhraseTable:
    """A sharded lookup table of phrase counts, materialized as one serialized ``automaton`` per shard."""

    transducers: DataFrame
    shards: int

    @staticmethod
    def of(
        phrases: DataFrame, phrases_per_transducer: int = PHRASES_PER_TRANSDUCER
    ) -> "PhraseTable":
        """Build and materialize the table from the output of ``count_frequent_phrases``."""
        num_shards = compute_task_count(
            phrases.sparkSession, phrases.count(), phrases_per_transducer
        )
        sharded_df = phrases.select(
            _phrase_path().alias("path"), "count", _shard_id(num_shards).alias("block")
        )
        transducers_df = map_blocks(
            sharded_df, num_shards, _build_transducer, "shard int, automaton binary"
        )
        return PhraseTable(materialize(transducers_df), num_shards)

    def with_counts(
        self, requests_df: DataFrame, requests_per_task: int = REQUESTS_PER_TASK
    ) -> DataFrame:
        """Add the ``count`` for each row's ``lang`` and ``words``, or 0 if the phrase is not found.

        Hot shards are replicated and their requests salted to mitigate skew.
        """
        row = struct(*(name for name in requests_df.columns if name != "count"))
        keyed_df = requests_df.select(
            row.alias("row"),
            _phrase_path().alias("path"),
            _shard_id(self.shards).alias("shard"),
        )
        replica_counts_df = materialize(
            keyed_df.groupBy("shard").agg(
                ceil(count("*") / requests_per_task).alias("copies")
            )
        )
        salted_df = keyed_df.join(replica_counts_df, "shard").withColumn(
            "copy", pmod(xxhash64("row"), "copies")
        )
        replicated_df = self.transducers.join(replica_counts_df, "shard").withColumn(
            "copy", expr("explode(sequence(0, copies - 1))")
        )

        def lookup_counts(rows: pa.Table, automata: pa.Table) -> pa.Table:
            counts = np.zeros(len(rows), np.int64)
            for payload in automata["automaton"]:
                counts += Automaton.from_bytes(payload.as_buffer()).compose(
                    Grams.of(rows["path"])
                )
            return pa.table({"row": rows["row"], "count": counts})

        left_df, right_df = (
            realias_columns(df).repartition(self.shards, "shard", "copy")
            for df in (salted_df, replicated_df)
        )
        cogrouped = left_df.groupBy("shard", "copy").cogroup(
            right_df.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(
            lookup_counts, keyed_df.select("row").schema.add("count", "long")
        ).select("row.*", "count")


def _phrase_path() -> Column:
    return concat(array("lang"), "words", array(lit(_END_MARKER)))


def _shard_id(num_shards: int) -> Column:
    """Shard by language and first three words so common prefixes share arcs. A shorter prefix could cause skew."""
    return pmod(xxhash64("lang", F.slice("words", 1, 3)), num_shards).cast("int")


def score_phrases(
    phrases: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score each multi-word phrase from ``count_frequent_phrases`` by its lowest-scoring split into two parts.

    With ``a`` occurrences of the phrase, ``l`` of its left part and ``r`` of its right part, a split's ``score`` is the
    Dice coefficient ``2a / (l + r)`` in integer millionths; ties go to the earliest split. A phrase is dropped if a
    longer phrase containing it has at least ``subsumption_percent`` percent of its count.
    """
    num_words = size("words")
    split_pos = col("cut")
    sides = {
        "l": F.slice("words", 1, split_pos),
        "r": F.slice("words", split_pos + 1, num_words),
    }
    parts = array(
        *(
            struct(lit(name).alias("side"), part.alias("words"))
            for name, part in sides.items()
        )
    )
    requests_df = (
        phrases.filter(num_words > 1)
        .withColumn("cut", explode(sequence(lit(1), num_words - 1)))
        .select(
            "lang",
            array_join("words", " ").alias("phrase"),
            col("count").alias("a"),
            "cut",
            inline(parts),
        )
    )
    part_counts_df = materialize(PhraseTable.of(phrases).with_counts(requests_df))
    min_scores_df = (
        part_counts_df.groupBy("lang", "phrase", "a", "cut")
        .agg(
            *(
                F.max(when(col("side") == name, col("count"))).alias(name)
                for name in sides
            )
        )
        .withColumn(
            "score",
            expr(f"{2 * SCORE_SCALE} * a::decimal(19) div (l::decimal(19) + r)"),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
    )
    is_subsumed = expr(
        f"100 * a::decimal(19) >= {subsumption_percent} * count::decimal(19)"
    )
    subsumed_df = part_counts_df.filter((num_words > 1) & is_subsumed).select(
        "lang", array_join("words", " ").alias("phrase")
    )
    filtered_df = min_scores_df.join(subsumed_df, ["lang", "phrase"], "left_anti")
    return filtered_df.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def find_collocations(
    docs: DataFrame,
    top: int = TOP_PHRASES,
    longest: int = MAX_PHRASE_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    **partition_options: int,
) -> DataFrame:
    """Return each language's ``top`` rows of ``score_phrases``, with a 1-based ``rank`` and its total word count ``n``.

    Ties in score are broken by descending frequency, then by byte order. Nulls, duplicate rows, other columns and
    ``partition_options`` are handled as in ``count_frequent_phrases``. Empty input and languages without a frequent
    phrase produce no rows.
    """
    phrases = count_frequent_phrases(docs, longest, min_count, **partition_options)
    scored_df = materialize(score_phrases(phrases, subsumption_percent))
    top_df = top_k_per_group(
        scored_df, top, [desc("score"), desc("a"), "phrase"], ["lang"], "rank"
    )
    word_totals_df = phrases.filter(size("words") == 0).selectExpr("lang", "count AS n")
    return join_aggregate(top_df, word_totals_df, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
