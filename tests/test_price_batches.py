"""Test that kernel estimation processes long price windows in small Arrow batches."""

import numpy as np

from insightmill.operators.prices import kernel
from insightmill.session import create_local_dataframe
from tests.support import assert_same_rows


def test_tile_history_is_split_into_small_arrow_batches(spark, monkeypatch):
    original_partial_sums = kernel._partial_sums
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2500, 360)) / 19
    changes = rng.standard_normal(2500)
    rows = [("train1", i, 360, changes[i], vector) for i, vector in enumerate(vectors)]
    history_df = create_local_dataframe(
        spark,
        rows,
        f"{kernel._WINDOW_KEY_SCHEMA}, next_change double, vector array<double>",
    )

    def partial_sums_with_size_check(sharpness, probes, items):
        if max(batch.nbytes for batch in items.to_batches()) > items.nbytes / 2:
            raise MemoryError("the history came in one piece")
        return original_partial_sums(sharpness, probes, items)

    monkeypatch.setattr(kernel, "_partial_sums", partial_sums_with_size_check)
    actual_df = kernel.compute_kernel_estimates(
        history_df.filter("sample_id < 3"), history_df
    )
    weights = np.exp(2 * vectors[:3] @ vectors.T)
    expected = [
        (i, 2500, float(row_weights @ changes / row_weights.sum()))
        for i, row_weights in enumerate(weights)
    ]
    assert_same_rows(
        actual_df.select("sample_id", "past_windows", "estimate"), expected
    )
