"""Test that tables that scale with the member count are joined without being broadcast through the driver."""

import pytest
from pyspark.sql import DataFrameWriter

from insightmill.operators import joins

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def broadcasting(monkeypatch):
    """Treat every table as too large to broadcast, and capture the physical plans of writes that still broadcast."""
    monkeypatch.setattr(joins, "SMALL_BROADCAST_BYTES", 0, raising=False)
    broadcast_plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
        if "BroadcastExchange" in plan:
            broadcast_plans.append(plan)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return broadcast_plans


def test_limit_auto_broadcast_keeps_lower_threshold_and_handles_overlapping_contexts(
    spark, configure
):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    with joins.limit_auto_broadcast(spark):
        assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == "-1"
    configure({BROADCAST_THRESHOLD_KEY: "10m"})
    first_context = joins.limit_auto_broadcast(spark)
    second_context = joins.limit_auto_broadcast(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == str(
            joins.SMALL_BROADCAST_BYTES
        )
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == "10m"
