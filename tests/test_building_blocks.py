"""Tests for ordering, joins, scratch storage, run publishing and the CLI."""

import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from insightmill.cli import JOBS, build_parser
from insightmill.operators.joins import join_aggregate, join_many_to_many
from insightmill.operators.ordering import (
    with_row_number,
    with_running_totals,
    top_k_per_group,
)
from insightmill.storage.runs import get_latest_run, job_run
from insightmill.storage.scratch import materialize, release
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def lopsided_rows():
    """Return skewed (group, position, amount) rows, with about half in group 3."""
    rng = random.Random(0)
    return [
        (rng.choice([3, rng.randrange(9)]), position, rng.randrange(4))
        for position in rng.sample(range(9999), 600)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_across_partitions(spark, lopsided_rows):
    df = spark.createDataFrame(lopsided_rows, ["group", "position", "amount"])
    groups = [
        list(group)
        for _, group in itertools.groupby(sorted(lopsided_rows), key=lambda row: row[0])
    ]
    ranked_rows = [
        (*row, rank) for group in groups for rank, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        with_row_number(df, "place", ["position"], ["group"], start=1), ranked_rows
    )
    assert_same_rows(
        top_k_per_group(df, 2, ["position"], ["group"]),
        [row for row in ranked_rows if row[3] <= 2],
    )
    assert_same_rows(top_k_per_group(df, 5000, ["position"], ["group"]), ranked_rows)
    expected_totals = [
        (*row, total)
        for group in groups
        for row, total in zip(group, itertools.accumulate(r[2] for r in group))
    ]
    assert_same_rows(
        with_running_totals(df, {"total": "amount"}, ["position"], ["group"]),
        expected_totals,
    )


def test_join_aggregate_splits_skewed_key_when_table_is_too_large_to_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_distributes_skewed_key_across_partitions(spark):
    left, right = (
        spark.range(60).selectExpr(f"id AS {name}", "greatest(id, 49) AS key")
        for name in ("a", "b")
    )
    pairs = collect_tuples(
        join_many_to_many(left, right, "key", "a", pairs_per_task=100).withColumn(
            "task", spark_partition_id()
        )
    )
    expected = [
        (max(a, 49), a, b)
        for a in range(60)
        for b in range(60)
        if max(a, 49) == max(b, 49)
    ]
    assert_same_rows([row[:3] for row in pairs], expected)
    assert len({row[3] for row in pairs if row[0] == 49}) > 1


def test_scratch_tables_use_checkpoint_dir_and_release_preserves_other_tables(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    scratch_df = materialize(spark.range(3))
    part_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert part_file.is_relative_to(checkpoint_dir.removeprefix("file:"))
    release(external_df, scratch_df)
    assert not part_file.exists() and external_df.count() == 3


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    output_dir = f"{tmp_path}/odd [name]"
    for size in (2, 5):
        with job_run(spark, output_dir) as run:
            run.set_aside("rows", spark.range(size))
    with pytest.raises(ZeroDivisionError), job_run(spark, output_dir) as run:
        run.set_aside("rows", spark.range(7))
        raise ZeroDivisionError
    latest_run = get_latest_run(spark, output_dir)
    assert (
        latest_run.figures == {"rows": 5} and latest_run.read_table("rows").count() == 5
    )


def test_cli_parses_streaming_options_and_rejects_unknown_jobs():
    options = build_parser().parse_args(
        ["stream_sentiment_totals", "in", "out", "--source", "feed", "--run-time", "5"]
    )
    assert (options.source, options.run_time) == ("feed", 5.0)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["no_such_job", "in", "out"])
    assert all(job.__doc__ for job in JOBS.values())
