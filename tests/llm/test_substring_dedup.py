"""Test suffix arrays against naive sorting and substring deduplication against a brute-force reference."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from insightmill.llm import jobs, substring_dedup
from insightmill.llm.minimizers import find_minimizer_runs
from insightmill.llm.substring_dedup import drop_repeated_substrings
from insightmill.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    replace_random_words,
    make_test_dataframe,
    edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, read_input_rows, collect_tuples


@pytest.mark.parametrize("symbols", [1, 2, 3, 256])
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    rng = random.Random(symbols)
    for length in [*range(12), 50, 333, 1500] * 3:
        text = bytes(rng.choices(range(symbols), k=length)) * rng.choice([1, 1, 3])
        data, expected = np.frombuffer(text, np.uint8), sorted(
            range(len(text)), key=lambda i: text[i:]
        )
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == expected
        expected_lcp = [
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i, j in zip(expected, expected[1:])
        ]
        assert (
            build_permuted_lcp(data, suffix_array)[suffix_array[1:]].tolist()
            == expected_lcp
        )


@pytest.mark.parametrize("anchor_bytes", [3, 11, 20])
def test_each_window_has_one_minimizer_shared_by_identical_windows(anchor_bytes):
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"aaaaaaab", k=length))
        for length in (19, 20, 0, 70_000, 21, 500)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    minimizers = {}
    seen = []
    for arrays in find_minimizer_runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, 20, anchor_bytes
    ):
        for text_index, start, run_length, minimizer, _ in zip(
            *(array.tolist() for array in arrays)
        ):
            for i in range(start, start + run_length):
                assert (
                    minimizers.setdefault(texts[text_index][i : i + 20], minimizer)
                    == minimizer
                )
                seen.append((text_index, i))
    assert seen == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - 19)
    ]


def brute_force_substring_dedup(texts, window_size):
    """Yield the retained bytes and removed spans for each text. Texts must be in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                duplicate_mask[i : i + window_size] = [True] * window_size
            seen.add(data[i : i + window_size])
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield retained_bytes, [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def assert_matches_brute_force(spark, rows, window_size, **options):
    docs = make_test_dataframe(spark, rows)
    hashed_rows = set(
        collect_tuples(
            docs.selectExpr("doc_id IS NULL", "doc_id", "xxhash64(text)", "text")
        )
    )
    documents = [
        (doc_id, text)
        for _, doc_id, _, text in sorted(hashed_rows, key=lambda row: row[:3])
    ]
    expected = dict(
        zip(
            documents,
            brute_force_substring_dedup([text for _, text in documents], window_size),
        )
    )
    actual_df = drop_repeated_substrings(docs, window_size, **options)
    assert set(actual_df.columns) == {*docs.columns, "kept", "removed_spans"}
    assert_same_rows(
        actual_df.select("doc_id", "text", "kept", "removed_spans"),
        [(*row, *expected[row]) for row in rows],
    )


def test_removes_duplicate_substrings_and_keeps_first_occurrences(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    multibyte_text = prose(rng, 30, "cc")
    texts = [
        f"{prose(rng, 9)} {passage}",
        f"{passage} {prose(rng, 9)}",
        replace_random_words(rng, passage, 2),
        multibyte_text,
        multibyte_text[3:],
    ]
    texts += [
        passage[:99],
        passage[:100],
        "x" * 100,
        "y" * 101,
        "ab" * 40_000,
        passage[:60],
        passage[60:],
    ]
    texts += [f"{fragment}|{fragment}" for fragment in (prose(rng, 20), prose(rng, 5))]
    assert_matches_brute_force(
        spark, [*zip(range(50, 0, -1), texts), (None, passage), *edge_case_rows()], 100
    )


def test_oversized_shards_are_split_and_deduplicated_in_later_passes(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    passes = []
    original_judge = substring_dedup._judge
    boilerplate = prose(rng, 12)
    texts = [boilerplate] * 150 + [
        replace_random_words(rng, boilerplate, 1) for _ in range(150)
    ]
    texts += [f"{prose(rng, 2)} kakekiko {prose(rng, 2)}" for _ in range(200)]
    monkeypatch.setattr(
        substring_dedup,
        "_judge",
        lambda *args: passes.append(1) or original_judge(*args),
    )
    assert_matches_brute_force(
        spark, list(enumerate(rng.sample(texts, len(texts)))), 18, shard_bytes=1000
    )
    assert 2 <= len(passes) <= 6


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no windows"]
)
def test_handles_input_without_full_windows(spark, rows):
    assert_matches_brute_force(spark, rows, 100)


def test_repeated_bytes_job_matches_brute_force_on_sample(spark, sample):
    doc_ids, texts = zip(
        *sorted(row[:2] for row in read_input_rows(sample, "documents"))
    )
    expected = []
    for doc_id, text, (retained_bytes, spans) in zip(
        doc_ids, texts, brute_force_substring_dedup(texts, 100)
    ):
        size = len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(jobs.corpus_repeated_bytes(spark, sample), expected)
