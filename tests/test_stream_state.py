"""Test emitted rows and state store contents for custom keyed state updates and window finalization."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from insightmill.sources.prices import read_windows
from insightmill.streaming.closing import WindowSpec


def make_post(post_id, offset_seconds, body):
    """Build a synthetic post timestamped ``offset_seconds`` after 1960-01-01 UTC."""
    return (
        post_id,
        None if offset_seconds is None else timestamp_at(offset_seconds),
        None,
        None,
        body,
    )


def timestamp_at(offset_seconds):
    return datetime(1960, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)


def read_state_store(spark, checkpoint_dir, **options):
    return spark.read.format("statestore").load(str(checkpoint_dir), **options)


def test_rejects_negative_delay():
    with pytest.raises(ValueError, match="delay"):
        WindowSpec("posted_at", "post_id", 10, -1)
