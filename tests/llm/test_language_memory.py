"""Test that language feature counting uses bounded memory regardless of batch size."""

import tracemalloc

import pyarrow as pa

from insightmill.llm import language


def test_counts_all_words_with_bounded_memory():
    # 8 MB of synthetic text in total.
    batch = pa.record_batch(
        {"lang": ["xx"] * 800, "text": ["alba brum cor dela " * 525] * 800}
    )
    list(language._count_features(iter([batch[:1]]), 4))
    tracemalloc.start()
    try:
        counts = pa.Table.from_batches(language._count_features(iter([batch]), 4))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sum(row["count"] for row in counts.to_pylist() if row["kind"] == 0)
        == 800 * 525 * 4
    )
    assert peak_bytes < 32 << 20
