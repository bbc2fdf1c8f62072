"""Tests that tiles bound the number of matches held at once and skip scores below the minimum."""

import numpy as np
import pyarrow as pa

from insightmill.operators import matching


def test_probes_with_large_k_are_split_into_smaller_batches():
    probes = pa.table({"id": np.arange(1000), "k": np.full(1000, 500)})
    batches = list(matching._batch_probes_by_id(iter(probes.to_batches(10)), 1 << 20))
    assert pa.concat_tables(batches).equals(probes)
    assert max(sum(batch["k"].to_pylist()) for batch in batches) <= 30_000


def test_top_k_excludes_scores_below_minimum(monkeypatch):
    monkeypatch.setattr(matching, "FIRST_TRY", 8)
    rng = np.random.default_rng(0)
    probes = rng.normal(size=(60, 4))
    items = rng.normal(size=(300, 4)) * rng.pareto(1.5, size=(300, 1))
    k_values = rng.integers(1, 400, size=60)
    min_scores = rng.choice([-np.inf, -1, 0.5, 5, 1e9], size=60)
    expected = [
        (probe, rank, item)
        for probe, scores in enumerate(probes @ items.T)
        for rank, item in enumerate(np.argsort(-scores)[: k_values[probe]].tolist(), 1)
        if scores[item] >= min_scores[probe]
    ]
    *actual, _ = matching.compute_top_k_scores(
        probes, items, k_values, np.empty((2, 0), int), floors=min_scores
    )
    assert sorted(zip(*(column.tolist() for column in actual))) == expected
