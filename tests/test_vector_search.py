"""Tests for cone search, the cosine threshold join (against dense products) and k-means initialization."""

import itertools

import numpy as np
import pytest

from insightmill.functions.matrices import normalize_rows
from insightmill.operators import clustering, cosine_join
from insightmill.plans import prices
from insightmill.session import create_local_dataframe
from insightmill.storage.runs import get_latest_run
from insightmill.storage.scratch import materialize
from tests.support import assert_same_rows, collect_tuples


def table(spark, vectors, id_column="id"):
    rows = list(enumerate(vectors.tolist()))
    return materialize(
        create_local_dataframe(spark, rows, f"{id_column} bigint, vector array<double>")
    )


def generate_clustered_vectors(draw, centroids, count, noise_scale):
    sampled_centroids = centroids[draw.integers(len(centroids), size=count)]
    return normalize_rows(
        sampled_centroids + noise_scale * draw.normal(size=sampled_centroids.shape)
    )


def test_nearest_window_search_reports_pruning_metrics(spark, sample, tmp_path):
    prices.price_nearest_windows(spark, sample, str(tmp_path))
    metrics = get_latest_run(spark, str(tmp_path)).figures
    assert 0 < metrics["share_never_met"] < metrics["share_skipped"] < 1


def flags(draw):
    flag_indices = np.unique(
        np.minimum(draw.geometric(0.3, size=(900, 5)), 8) + 8 * np.arange(5) - 1, axis=0
    )
    return np.eye(40)[flag_indices].sum(axis=1)


def signed_and_sparse(draw):
    vectors = draw.normal(size=(700, 40)) ** 3 * (draw.random((700, 40)) < 0.08)
    return vectors[vectors.any(axis=1)]


def dense(draw):
    return generate_clustered_vectors(
        draw, normalize_rows(draw.normal(size=(3, 40))), 200, 0.08
    )


@pytest.mark.parametrize(
    ("make", "threshold", "share"),
    [
        (flags, 0.8, 0.05),
        (signed_and_sparse, 0.6, 0.05),
        (dense, 0.8, 1),
        (signed_and_sparse, 0, 1),
    ],
    ids=["flags on the threshold", "signed and sparse", "dense", "orthogonal too"],
)
def test_cosine_join_returns_each_matching_pair_exactly_once(
    spark, monkeypatch, make, threshold, share
):
    monkeypatch.setattr(cosine_join, "COPY_COST", 3)
    vectors = normalize_rows(make(np.random.default_rng(1)))
    cosines = vectors @ vectors.T
    pairs = itertools.combinations(range(len(vectors)), 2)
    expected = [
        (*pair, float(cosines[pair]))
        for pair in pairs
        if round(float(cosines[pair]), 9) >= threshold
    ]
    matches_df, comparisons = cosine_join.cosine_join(
        table(spark, vectors), 40, threshold, rows_per_part=16
    )
    assert_same_rows(matches_df, expected)
    assert 500 < len(expected) <= comparisons <= share * len(vectors) ** 2 / 2


@pytest.mark.parametrize("k", [6, 120])
def test_initialization_finds_small_distant_clusters_in_skewed_data(spark, k):
    rng = np.random.default_rng(k)
    centroids = normalize_rows(rng.normal(size=(k, 16)))
    points = normalize_rows(
        np.repeat(centroids, [5000] + [2] * (k - 1), axis=0)
        + 1e-5 * rng.normal(size=(4998 + 2 * k, 16))
    )
    directions_df = table(spark, points).selectExpr(
        "CAST(vector AS array<float>) AS vector", "1L AS weight"
    )
    vectors, _, clusters, is_seed = zip(
        *collect_tuples(clustering.initialize_clusters(directions_df, 16, k, 0))
    )
    label_cluster_pairs = set(
        zip((np.array(vectors) @ centroids.T).argmax(axis=1), clusters)
    )
    assert len(clusters) == len(points) and len(label_cluster_pairs) == k
    assert sorted(itertools.compress(clusters, is_seed)) == list(range(k))


def test_kmeans_logs_when_max_passes_is_reached(spark, monkeypatch, caplog):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    points_df = table(
        spark, normalize_rows(np.random.default_rng(2).normal(size=(1500, 8)))
    )
    assert (
        clustering.cosine_kmeans(points_df, 8, 9).select("cluster").distinct().count()
        == 9
    )
    assert "stopped at its limit of 1 passes" in caplog.messages[-1]
