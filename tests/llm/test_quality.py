"""Test the byte network's numerical correctness and the classifier's accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from insightmill.llm import quality
from insightmill.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork, Chunks
from tests.llm.corpus import make_test_dataframe, edge_case_rows, prose, words
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(draw, count):
    """Generate synthetic low-quality text by joining words with a noisy separator."""
    return draw.choice([" | ", "!! ", "### "]).join(words(draw, count))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, layer.shape) for layer in ByteNetwork.untrained(rng))
    )
    texts = rng.integers(256, size=(3, 2, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([0.0, 1.0, 1.0])
    loss, gradient = network.gradient(texts, labels)
    for name, layer, layer_gradient in zip(network._fields, network, gradient):
        direction = rng.normal(size=layer.shape)
        perturbed_loss, _ = network._replace(
            **{name: layer + 1e-7 * direction}
        ).gradient(texts, labels)
        assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
            (layer_gradient * direction).sum(), rel=1e-3, abs=1e-6
        )


@pytest.mark.parametrize("length", [1, 8, 63, 64, 65, 121, 122, 1000])
def test_chunks_cover_all_windows_without_crossing_text_boundaries(length):
    text = "".join(random.Random(length).choices("abcdefgh", k=length))
    chunks = Chunks(pa.array(["XXXX", text, "", "XXXX"]))
    text_chunks = [row.tobytes() for row in chunks.take(chunks.owners == 1)]
    assert all(
        any(text[i : i + FILTER_BYTES].encode() in chunk for chunk in text_chunks)
        for i in range(length)
    )
    assert not any(b"X" in chunk for chunk in text_chunks)


def test_sampling_covers_all_chunks_of_long_training_text():
    chunks = Chunks(pa.array(["XXXX", prose(random.Random(0), 2000), "XXXX"]))
    sampled_chunks = {
        chunk.tobytes() for chunk in chunks.draw(1, 600, np.random.default_rng(0))
    }
    assert sampled_chunks == {
        chunk.tobytes() for chunk in chunks.take(chunks.owners == 1)
    }


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, layer.shape) for layer in ByteNetwork.untrained(rng))
    )

    def compute_logit(chunk):
        windows = [network.embedding[list(chunk[i : i + 8])].ravel() for i in range(57)]
        pooled = np.max([window @ network.filters for window in windows], axis=0)
        return (
            np.tanh(pooled @ network.dense + network.dense_bias) @ network.output
            + network.output_bias
        )

    def score_text(text):
        data = text.encode().ljust(64, b"\xff")
        starts = [*range(0, len(data) - 64, 57), len(data) - 64]
        return 1 / (
            1
            + np.exp(
                -np.mean([compute_logit(data[start : start + 64]) for start in starts])
            )
        )

    texts = [
        "",
        "é",
        "x" * 64,
        *(prose(random.Random(count), count, "bb") for count in (7, 20, 1500)),
    ]
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        list(map(score_text, texts))
    )


def test_classifies_held_out_texts_long_texts_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (i, (prose if i % 2 else junk)(rng, rng.randint(10, 80))) for i in range(300)
    ]
    rows += [
        (300, prose(rng, 1000) + junk(rng, 9000)),
        (301, junk(rng, 1000) + prose(rng, 9000)),
        *edge_case_rows(),
    ]
    labels = [(i, i % 2) for i in range(200)] + [
        (1, 1),
        (None, 0),
        (250, None),
        (9001, 0),
        (9005, 1),
        (777, 0),
    ]
    docs = make_test_dataframe(spark, rows)
    network = quality.train_quality_model(
        docs,
        make_test_dataframe(spark, labels, LABELS_SCHEMA),
        sample_rows=150,
        steps=60,
    )
    actual = collect_tuples(
        quality.score_quality(docs, network).select(
            "doc_id", "score", "predicted", "key"
        )
    )
    assert len(actual) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) and key == "extra"
        for _, score, predicted, key in actual
    )
    by_id = {row[0]: row[1:3] for row in actual}
    assert [by_id[doc_id][1] for doc_id in range(200, 302)] == [0, 1] * 51
    assert by_id[9001] == pytest.approx(by_id[9002])


def test_score_is_one_half_without_training_labels(spark):
    network = quality.train_quality_model(
        make_test_dataframe(spark, []), make_test_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_tuples(
        quality.score_quality(
            make_test_dataframe(spark, [(1, "text")]), network
        ).select("score")
    ) == [(0.5,)]
    assert (
        collect_tuples(quality.score_quality(make_test_dataframe(spark, []), network))
        == []
    )
