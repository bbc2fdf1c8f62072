"""Test streaming jobs: micro-batch ordering, monitored input directories and crash recovery."""

import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from insightmill.sources.text import read_posts
from insightmill.streaming import ads
from insightmill.streaming.tables import AppendTable, UpsertTable
from tests.brute_force import allocate_ads, get_ad_budgets
from tests.support import assert_same_rows, read_input_rows


def crash_and_resume(job, spark, data_dir, output_dir, monkeypatch):
    """Fail the job after the first write of its second micro-batch, before the batch commits, then restart it."""
    original_append = AppendTable.append

    def append_then_crash(table, df, batch_id):
        result = original_append(table, df, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(AppendTable, "append", append_then_crash)
        job(spark, data_dir, str(output_dir))
    return job(spark, data_dir, str(output_dir))


def expected_ad_accounts(data_dir):
    bids = read_input_rows(data_dir, "ad_bids")
    wins = Counter()
    spent = Counter()
    for _, market, _, advertiser, price, _ in allocate_ads(
        bids, sorted(read_input_rows(data_dir, "ad_queries")), "msvv"
    ):
        wins[market, advertiser] += 1
        spent[market, advertiser] += price or 0
    return [
        (*account, wins[account], spent[account], budget - spent[account])
        for account, budget in get_ad_budgets(bids).items()
    ]


def test_ad_budgets(spark, sample):
    assert_same_rows(ads.stream_ad_budgets(spark, sample), expected_ad_accounts(sample))


def test_upsert_table_merges_snapshots_and_deltas(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], snapshot_every=3
    )
    (tmp_path / "batch-000000000001-000001").mkdir()
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(
            spark.createDataFrame([(batch_id, batch_id), (-1, batch_id)], table.schema),
            batch_id,
        )
    assert_same_rows(
        table.read(), [(-1, 4), *((batch_id, batch_id) for batch_id in range(5))]
    )
    assert_same_rows(table.read(before=2), [(-1, 1), (0, 0), (1, 1)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
