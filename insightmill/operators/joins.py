"""Joins that keep tasks balanced when the join keys are skewed."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from insightmill.session import shared_setting
from insightmill.storage.scratch import materialize, materialize_with_count

PAIRS_PER_TASK = 2_000_000
SMALL_BROADCAST_BYTES = 256 << 10


def limit_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the auto-broadcast join threshold at ``SMALL_BROADCAST_BYTES``.

    Spark estimates a stored table's size from its compressed files. A million ids fit under the default threshold but
    take several times as much driver memory, and a multi-step job would broadcast them repeatedly.
    """
    threshold = min(spark._jconf.autoBroadcastJoinThreshold(), SMALL_BROADCAST_BYTES)
    return shared_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold)


def _will_be_broadcast(table: DataFrame) -> bool:
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregation result for a join with rows that have skewed keys.

    Spark estimates an aggregate's size from its input, and does not split skewed partitions in a join fed directly by
    an aggregate. The result is therefore materialized unless it is known to be small. If it turns out to be small, it
    is broadcast and the other side is not shuffled; otherwise the hot keys are split across several tasks.
    """
    return aggregated if _will_be_broadcast(aggregated) else materialize(aggregated)


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to the result of an aggregation (see ``prepare_for_skew_join``)."""
    return rows.join(
        prepare_for_skew_join(aggregated), on if isinstance(on, str) else list(on), how
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_id: str,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner join on a key that has duplicates on both sides, salting hot keys.

    A key can produce far more output pairs than it has input rows, which Spark's skew handling misses because it only
    considers input size. Each key is therefore salted in proportion to its pair count: left rows are assigned a salt
    by hashing ``left_id``, and right rows are replicated across all salts.
    """
    key_counts = (
        left.groupBy(on)
        .agg(count("*").alias("_left"))
        .join(right.groupBy(on).count(), on)
    )
    required_salts = ceil(col("_left") / pairs_per_task * col("count"))
    hot_keys, hot_key_count = materialize_with_count(
        key_counts.select(on, least(required_salts, "_left").alias("_salts")).filter(
            "_salts > 1"
        )
    )
    if not hot_key_count:
        return left.join(right, on)
    num_salts = coalesce("_salts", lit(1))
    salted_left = left.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(left_id), num_salts)
    )
    replicated_right = right.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = salted_left.drop("_salts").repartition(num_partitions, on, "_salt")
    return salted_left.join(replicated_right.drop("_salts"), [on, "_salt"]).drop(
        "_salt"
    )


def realias_columns(rows: DataFrame) -> DataFrame:
    """Give every column a new expression ID, since a cogroup confuses columns with shared lineage on its two sides."""
    return rows.select(*(col(name).alias(name) for name in rows.columns))


def map_blocks(
    rows: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by the int column ``block`` and apply ``func`` to each group. The caller must bound the block size.

    Block ``b`` goes to partition ``b % num_partitions``; hashing would give some tasks several blocks and others none.
    """
    return (
        rows.repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda block: func(block), schema)
    )


def map_cogrouped_blocks(
    left: DataFrame,
    right: DataFrame,
    num_partitions: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two inputs by ``block`` and apply ``func`` to each block's left and right rows (see ``map_blocks``)."""
    blocks = [
        realias_columns(side).repartitionById(num_partitions, "block").groupBy("block")
        for side in (left, right)
    ]
    return (
        blocks[0]
        .cogroup(blocks[1])
        .applyInArrow(
            lambda left_block, right_block: func(left_block, right_block), schema
        )
    )
