"""Tests for the shuffle file cleanup used by random walks."""

import gzip
import itertools
from pathlib import Path
from insightmill.storage.scratch import shuffles_freed


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, configure
):
    key, first, second = (
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        *map(shuffles_freed, [spark] * 2),
    )
    configure({key: "false"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == "false"
