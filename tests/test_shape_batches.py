"""Test that long price windows are converted to shape vectors in small Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

from insightmill.operators.prices import windows
from insightmill.plans import prices
from insightmill.session import create_local_dataframe
from insightmill.sources.prices import WINDOWS_SCHEMA


def test_shape_udf_receives_long_windows_in_small_batches(spark, monkeypatch):
    @arrow_udf("bigint")
    def batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    monkeypatch.setattr(windows, "_shape", batch_bytes)
    rows = [
        (i, "train1", 360, window_prices, 0.0)
        for i, window_prices in enumerate(np.random.default_rng(0).random((2500, 360)))
    ]
    _, history_df = prices._split_windows_and_history(
        create_local_dataframe(spark, rows, WINDOWS_SCHEMA).coalesce(1)
    )
    row_count, max_batch_bytes = history_df.agg(count("*"), F.max("vector")).first()
    assert row_count == 2500 and max_batch_bytes < 3 << 20
