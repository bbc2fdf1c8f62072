"""Row numbers, running totals and top-k that never sort a whole table, or a whole group, in one task.

Rows are range-partitioned, so a large group can span as many partitions as it needs. Each partition computes its values
locally and adds an offset: the total of all preceding partitions. Only the per-partition totals are collected to the
driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from insightmill.operators.joins import join_aggregate
from insightmill.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def _materialize_sorted_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Materialize sorted rows with their partition id (``_slice``) and index (``_row``) to keep later reads stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, values: Sequence[Column]
) -> list[Column]:
    """Return, for each column in ``values``, an expression for its sum over all preceding partitions."""
    totals = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_slice").agg(*map(F.sum, values)).collect()
    }
    partition_totals = [
        totals.get(partition_id, [0] * len(values))
        for partition_id in range(max(totals, default=0) + 1)
    ]
    offset_literals = [
        ", ".join(f"{offset}L" for offset in accumulate(series, initial=0))
        for series in zip(*partition_totals)
    ]
    return [expr(f"array({literals})[_slice]") for literals in offset_literals]


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: SortOrder,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add the bigint row number column ``name``, counting from ``start`` and restarting for each ``within`` group.

    The sort order should have no ties, and the group columns should have no nulls.
    """
    sorted_df = _materialize_sorted_partitions(df, [*within, *order_by])
    (offset,) = _compute_partition_offsets(sorted_df, [lit(1)])
    result = sorted_df.select(*df.columns, (offset + col("_row") + start).alias(name))
    if not within:
        return result
    group_offsets = result.groupBy(*within).agg(F.min(name).alias("_first"))
    return join_aggregate(result, group_offsets, within).select(
        *df.columns, (col(name) - col("_first") + start).alias(name)
    )


def with_running_totals(
    df: DataFrame,
    totals: dict[str, str],
    order_by: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals that include the current row and restart for each ``within`` group.

    ``totals`` maps each output column to its source column, which must be an integer and, if grouped, non-negative.
    """
    sorted_df = _materialize_sorted_partitions(df, [*within, *order_by])
    offsets = _compute_partition_offsets(
        sorted_df, [col(source) for source in totals.values()]
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = [
        (offset + F.sum(source).over(window)).alias(name)
        for offset, (name, source) in zip(offsets, totals.items())
    ]
    result = sorted_df.select(*df.columns, *sums)
    if not within:
        return result
    group_offsets = result.groupBy(*within).agg(
        *(
            F.min(col(name) - col(source)).alias(f"_before_{name}")
            for name, source in totals.items()
        )
    )
    return join_aggregate(result, group_offsets, within).select(
        *df.columns,
        *((col(name) - col(f"_before_{name}")).alias(name) for name in totals),
    )


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: SortOrder,
    start: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Add the inclusive running max of integer ``value`` as ``name``, seeded with ``start``; also return the final max."""
    sorted_df = _materialize_sorted_partitions(df.withColumn(name, value), order_by)
    partition_maxima = dict(sorted_df.groupBy("_slice").agg(F.max(name)).collect())

    def null_safe_max(left: int | None, right: int | None) -> int | None:
        return max({left, right} - {None}, default=None)

    prefix_maxima = list(
        accumulate(
            [
                start,
                *map(partition_maxima.get, range(max(partition_maxima, default=0) + 1)),
            ],
            null_safe_max,
        )
    )
    preceding_max = expr(
        f"array({', '.join('NULL' if maximum is None else f'{maximum}L' for maximum in prefix_maxima)})[_slice]"
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sorted_df.select(
            *df.columns, greatest(preceding_max, F.max(name).over(window)).alias(name)
        ),
        prefix_maxima[-1],
    )


def top_k_per_group(
    df: DataFrame,
    k: int,
    order_by: SortOrder,
    within: Sequence[str],
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in the int column ``name``.

    For small ``k``, Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups are safe.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, name, order_by, within, start=1)
    return ranked.filter(col(name) <= k).withColumn(name, col(name).cast("int"))
