"""Test bottom-k sketches against exact shingle sets."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from insightmill.llm import fingerprints
from tests.llm.corpus import make_test_dataframe, edge_case_rows, words
from tests.support import collect_tuples


def compare_sketches(spark, pairs):
    left, right = col("one"), col("other")
    sketches_df = make_test_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, one string, other string",
    )
    sketches_df = sketches_df.withColumns(
        {
            "one": fingerprints.build_sketch(left),
            "other": fingerprints.build_sketch(right),
        }
    )
    estimates = fingerprints.estimate_jaccard(
        left, right
    ), fingerprints.estimate_containment(left, right)
    return [
        row[1:]
        for row in sorted(
            collect_tuples(
                sketches_df.select(
                    "at", *estimates, fingerprints.estimate_distinct_count(left)
                )
            )
        )
    ]


def reference_sketch(text):
    """Return the bottom-k shingle hashes, chaining ``xxhash64`` over each shingle's words as Spark does."""
    tokens = (text or "").lower().encode().split()
    hashes = set()
    for start in range(max(len(tokens) - 4, 1) if tokens else 0):
        hash_value = 42
        for word in tokens[start : start + 5]:
            hash_value = xxhash.xxh64_intdigest(word, hash_value)
        hashes.add(hash_value >> 1)
    return sorted(hashes)[: fingerprints.SKETCH_SIZE]


def test_sketches_match_reference_across_text_lengths(spark):
    rng = random.Random(3)
    rows = [
        (count, " ".join(words(rng, count)))
        for count in (1, 4, 5, 6, 131, 132, 133, 5000)
    ] + edge_case_rows()
    actual = collect_tuples(
        make_test_dataframe(spark, rows).select(
            "text", fingerprints.build_sketch(col("text"))
        )
    )
    assert len(actual) == len(rows) and all(
        sketch == reference_sketch(text) for text, sketch in actual
    )


def test_estimates_are_exact_for_small_sets(spark):
    expected_by_pair = {
        ("a b c d e f g", "A b  c d e\nf x y"): (2 / 5, 2 / 3, 3),
        ("x x x x x x x", "x x x x x"): (1, 1, 1),
        ("two words", "words two"): (0, 0, 1),
        (None, " \n"): (1, 1, 0),
        ("", "word"): (0, 1, 0),
    }
    assert compare_sketches(spark, list(expected_by_pair)) == list(
        expected_by_pair.values()
    )


def test_estimates_for_long_texts_are_within_error_bounds(spark):
    tokens = words(random.Random(0), 30_004)
    offsets = [0, 1000, 5000, 9000, 10_000]
    pairs = [
        (" ".join(tokens[:10_004]), " ".join(tokens[offset : offset + 20_004]))
        for offset in offsets
    ]
    for offset, (jaccard, containment, distinct_count) in zip(
        offsets, compare_sketches(spark, pairs)
    ):
        overlap = 10_000 - offset
        assert jaccard == pytest.approx(overlap / (30_000 - overlap), abs=0.13)
        assert containment == pytest.approx(overlap / 10_000, abs=0.18)
        assert distinct_count == pytest.approx(10_000, rel=0.27)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = words(random.Random(1), 1000)
    rows = [(1, " ".join(tokens[i : i + 104])) for i in range(0, 1000, 100)] + [
        (2, " ".join(tokens)),
        (None, None),
    ]
    sketches_df = make_test_dataframe(spark, rows).withColumn(
        "sketch", fingerprints.build_sketch(col("text"))
    )
    merged = dict(
        collect_tuples(fingerprints.merge_sketches_by_group(sketches_df, ["doc_id"]))
    )
    assert (
        merged[1] == merged[2]
        and len(merged[1]) == fingerprints.SKETCH_SIZE
        and merged[None] == []
    )
    partial_sketches = (
        fingerprints.build_sketch(lit(" ".join(half)))
        for half in (tokens[:504], tokens[500:])
    )
    assert collect_tuples(
        spark.range(1).select(fingerprints.merge_sketches(*partial_sketches))
    ) == [(merged[2],)]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_sketches_round_trip_through_hex(spark, rows):
    sketches_df = make_test_dataframe(spark, rows).withColumn(
        "sketch", fingerprints.build_sketch(col("text"))
    )
    actual = collect_tuples(
        sketches_df.select(
            "text", "sketch", fingerprints.from_hex(fingerprints.to_hex(col("sketch")))
        )
    )
    assert len(actual) == len(rows)
    assert all(
        sketch == decoded and bool(sketch) == bool((text or "").split())
        for text, sketch, decoded in actual
    )
