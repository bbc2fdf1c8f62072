"""Document fingerprints: bottom-k sketches of word shingles (Broder, 1997), as column expressions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes. It is a uniform sample of the shingle set,
coordinated across documents, so two sketches estimate the overlap of their sets and the largest hash estimates a set's
cardinality. A sketch with fewer than ``k`` hashes holds the full set and gives exact results. All functions must be
called with the same ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from insightmill.llm.expressions import bind
from insightmill.llm.rows import WORD_PATTERN, temp_column_name
from insightmill.operators.ordering import top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def build_sketch(text: Column, k: int = SKETCH_SIZE, n: int = SHINGLE_WORDS) -> Column:
    """Build a sketch from the lowercased ``n``-word shingles of the full text.

    A text with fewer than ``n`` words is a single shingle, and a null or blank text yields an empty sketch. Identical
    texts yield identical sketches.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.slice(
            sequence(lit(0), greatest(size(words) - n, lit(0))), 1, size(words)
        )
        return transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(*(get(words, start + i) for i in range(n))), 1
            ),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    return _bottom_k(bind(words, hash_shingles), k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets.

    Merging the sketches of text chunks that overlap by ``n - 1`` words yields the sketch of the full text.
    """
    return _bottom_k(concat(left, right), k)


def merge_sketches_by_group(
    df: DataFrame, by: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``sketch_col`` per group. Groups can be any size; null sketches are treated as empty."""
    hashes = df.select(*by, explode_outer(sketch_col).alias(sketch_col)).distinct()
    smallest_hashes = top_k_per_group(
        hashes, k, [asc_nulls_last(sketch_col)], by, temp_column_name()
    )
    return smallest_hashes.groupBy(*by).agg(
        sort_array(collect_list(sketch_col)).alias(sketch_col)
    )


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """Return the hash value up to which the sketch contains every element of its set."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def _count_below_threshold(sketch: Column, other: Column, k: int) -> Column:
    return bind(
        _sketch_threshold(other, k),
        lambda threshold: size(F.filter(sketch, lambda value: value <= threshold)),
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity with a standard error of at most ``0.5 / sqrt(k)``. Returns 1 for two empty sets."""
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_below_threshold(left, right, k)
        + _count_below_threshold(right, left, k)
        - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` that is contained in ``reference``.

    Returns 1 for an empty query, and null if the query is so much smaller than the reference that none of its hashes
    fall within the range covered by the reference sketch.
    """
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_below_threshold(query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about ``1 / sqrt(k)``."""
    estimate = (k - 1) / (_sketch_threshold(sketch, k) / _MAX_HASH)
    return when(size(sketch) < k, size(sketch).cast("double")).otherwise(estimate)


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a sketch encoded by ``to_hex``."""
    return transform(
        regexp_extract_all(hex_string, lit(".{16}"), 0),
        lambda x: conv(x, 16, 10).cast("long"),
    )
