"""Test per-task memory usage of k-means."""

import tracemalloc

import numpy as np
import pyarrow as pa

from insightmill.functions.matrices import to_list_array, normalize_rows
from insightmill.operators import clustering


def test_centroid_scoring_uses_bounded_memory():
    points = np.random.default_rng(0).standard_normal((100_000, 48), np.float32)
    members = pa.table(
        {
            "vector": to_list_array(points),
            "weight": [1] * len(points),
            "cluster": [0] * len(points),
        }
    )
    centroids = pa.table({"cluster": np.arange(9), "vector": to_list_array(points[:9])})
    tracemalloc.start()
    try:
        scored = clustering._score_against_centroids(members, centroids)
        assert tracemalloc.get_traced_memory()[1] < points.nbytes
    finally:
        tracemalloc.stop()
    assert (
        scored["nearest"].to_pylist()
        == (points @ normalize_rows(points[:9].astype(float)).T).argmax(axis=1).tolist()
    )
    assert not len(clustering._score_against_centroids(members[:0], centroids))
