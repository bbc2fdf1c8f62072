"""Round-trip tests for token files and directly addressable codes, using the tokenizer as the reference."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from insightmill.llm import direct_codes, token_files, tokenizing
from tests.llm.corpus import make_test_dataframe, edge_case_rows, prose
from tests.support import collect_tuples


def read_tokenizer_definition(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def encode_direct_codes(values, widths=None):
    return direct_codes.DirectCodes(
        np.frombuffer(direct_codes.encode(values, widths), "<u8")
    )


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 5000])
@pytest.mark.parametrize("widths", [None, [32], [1, 7, 11, 13]])
def test_direct_codes_round_trip_by_index_and_range(count, widths):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    codes = encode_direct_codes(values, widths)
    indices = rng.permutation(count)
    assert len(codes) == count and np.array_equal(codes.at(indices), values[indices])
    assert np.array_equal(codes.between(count // 3, count), values[count // 3 :])


def test_direct_codes_compress_mostly_small_values():
    values = np.where(np.arange(10_000) % 100, 3, 60_000).astype(np.uint32)
    assert direct_codes.find_optimal_widths(values) == [2, 14]
    assert len(direct_codes.encode(values)) * 8 < 3.5 * len(values)


def test_direct_codes_reject_out_of_range_indices_and_insufficient_widths():
    with pytest.raises(IndexError):
        encode_direct_codes(np.array([1, 2], np.uint32)).at([2])
    with pytest.raises(ValueError):
        encode_direct_codes(np.array([256], np.uint32), [4, 4])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_fills(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 20)
    rng = random.Random(0)
    encoder = tokenizing.TextEncoder(read_tokenizer_definition(name))
    fragments = [
        *" \t\n\x0b\x1c\x85 　aZ7.'́ΣİK\U0001f600\x00",
        "'s",
        "the",
        "<|endoftext|>",
        "가",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(600)]
    expected = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [
        ids
        for start in range(0, 600, 200)
        for ids in encoder.encode(pa.array(texts)[start : start + 200]).to_pylist()
    ]
    assert actual == [encoding.ids for encoding in expected]


def test_encoder_preserves_word_boundaries_when_normalization_changes_lengths():
    rng = random.Random(2)
    encoder = tokenizing.TextEncoder(read_tokenizer_definition())
    fragments = [*"aZ7.'\u0301Σİ\u212a\U0001f600", "'s", "the", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(2000)]
    expected = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_token_files_store_all_documents_in_order_and_support_random_access(
    spark, tmp_path
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    output_dir = f"{tmp_path}/tokens"
    rows = [
        (doc_id, prose(rng, 20)) for doc_id in rng.sample(range(-50, 500), 60)
    ] + edge_case_rows()
    token_files.write_token_files(
        make_test_dataframe(spark, rows),
        output_dir,
        read_tokenizer_definition(),
        2,
        tokens_per_file=500,
    )

    stored_rows = sorted(
        collect_tuples(token_files.read_token_files(spark, output_dir)),
        key=lambda row: row[1],
    )
    documents = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, _, _, ids in stored_rows
    ]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert sorted(documents, key=repr) == sorted(expected, key=repr)
    assert [row[0] for row in stored_rows] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    lengths = [len(ids) for _, ids in documents]
    assert [row[1:3] for row in stored_rows] == list(
        zip(np.cumsum([0, *lengths]), lengths)
    )

    token_stream = [token for _, ids in documents for token in ids]
    mapped_files = [
        token_files.TokenFile(np.memmap(path, mode="r"))
        for path in sorted(Path(output_dir).glob("segments/part-*"))
    ]
    assert (
        len(mapped_files) > 4
        and [
            t for file in mapped_files for t in file.tokens.at(range(len(file.tokens)))
        ]
        == token_stream
    )
    valid_positions = {
        0,
        len(token_stream) - 1,
        *rng.sample(range(len(token_stream)), 300),
    }
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, -1, len(token_stream), None]})
    )
    assert sorted(
        collect_tuples(token_files.lookup_tokens(positions_df, output_dir))
    ) == [(i, token_stream[i]) for i in sorted(valid_positions)]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    token_files.write_token_files(
        make_test_dataframe(spark, []),
        f"{tmp_path}/tokens",
        read_tokenizer_definition(),
        2,
    )
    assert (
        collect_tuples(token_files.read_token_files(spark, f"{tmp_path}/tokens")) == []
    )
