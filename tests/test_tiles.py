"""Tests that tiles keep their items in memory and stream probes in batches."""

import numpy as np
import pyarrow as pa

from insightmill.operators import matching
from insightmill.operators.matching import Tiling, find_top_matches
from insightmill.session import create_local_dataframe
from tests.support import assert_same_rows, collect_tuples


def test_probes_are_batched_with_all_their_exclusions(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(matching, "PROBE_BYTES_AT_ONCE", 1)
    probe_vectors, item_vectors = np.random.default_rng(0).normal(size=(2, 40, 3))
    probes_df, items_df = (
        create_local_dataframe(
            spark,
            [(0, *row) for row in enumerate(rows)],
            f"kind int, {key} long, vector array<double>",
        )
        for key, rows in (
            ("id", probe_vectors.tolist()),
            ("item", item_vectors.tolist()),
        )
    )
    sizes_df = Tiling(1, 1).apply(
        probes_df,
        items_df,
        lambda *sides: pa.table([[len(side)] for side in sides], ["a", "b"]),
        "a long, b long",
    )
    assert sorted(collect_tuples(sizes_df)) == [(2, 40), (3, 40)] + [(7, 40)] * 5

    rankings = list(enumerate(np.argsort(-probe_vectors @ item_vectors.T).tolist()))
    excluded_rows = [
        (0, probe, item)
        for probe, ranking in rankings
        for item in ranking[: probe % 20]
    ]
    expected = [
        (probe, offset + 1, ranking[probe % 20 + offset])
        for probe, ranking in rankings
        for offset in range(2)
    ]
    excluded_df = create_local_dataframe(
        spark, excluded_rows, "kind int, id long, item long"
    )
    matches_df = find_top_matches(
        probes_df.selectExpr("*", "2 AS k"), items_df, Tiling(2, 2), excluded_df
    )
    assert_same_rows(matches_df.select("id", "place", "item"), expected)
