"""Build a clean gradebook from raw exports: parse values, impute column means, deduplicate and append a mean row."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from insightmill.functions.decimals import apply_exact, aggregate_limb_sums
from insightmill.operators.joins import join_aggregate
from insightmill.operators.quiz.values import (
    make_cell,
    parse_exact_number,
    deduplicate_by_header,
    seconds,
    normalize_cells,
)
from insightmill.storage.scratch import materialize

GRADE, TIME = "grade", "time"


def parse_rows(rows: DataFrame) -> DataFrame:
    """Parse rows into ``values``: ``header``, exact ``amount`` (null unless numeric) and ``written`` (not missing)."""

    def parse_cell(cell: Column) -> Column:
        amount = parse_exact_number(cell["mark"])
        is_present = ~trim(cell["mark"]).isin("", "-")
        return struct(
            cell["header"].alias("header"),
            amount.alias("amount"),
            is_present.alias("written"),
        )

    cells = normalize_cells(
        make_cell(lit(GRADE), col("grade")),
        make_cell(lit(TIME), seconds().cast("string")),
    )
    values = transform(deduplicate_by_header("cells"), parse_cell)
    return rows.withColumn("cells", cells).select(
        "file_name", "row_no", "student_id", values.alias("values")
    )


def compute_column_statistics(parsed_rows: DataFrame) -> DataFrame:
    """Compute the ``mean`` and the counts of ``numeric`` and ``corrupt`` values per file and ``header``."""
    group_keys = ["file_name", "header"]
    value_counts = materialize(
        parsed_rows.select("file_name", inline("values"))
        .groupBy(*group_keys, col("amount").alias("value"))
        .agg(
            count("*").alias("count"),
            count_if(col("written") & col("amount").isNull()).alias("corrupt"),
        )
    )
    means = aggregate_limb_sums(value_counts, group_keys).withColumn(
        "mean", apply_exact(lambda total, n: sum(total) / n, "total", "n")
    )
    return (
        value_counts.groupBy(*group_keys)
        .agg(F.sum("corrupt").alias("corrupt"))
        .join(means, group_keys, "left")
        .selectExpr(*group_keys, "mean", "coalesce(n, 0) AS numeric", "corrupt")
    )


def impute_and_deduplicate(
    parsed_rows: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Impute nulls with the column mean, then deduplicate by file, student and ``values``, keeping the first row."""

    def impute_value(column: Column) -> Column:
        position = array_position(col("values")["header"], column["header"]).cast("int")
        amount = get(col("values")["amount"], position - 1)
        return struct(
            column["header"].alias("header"),
            coalesce(amount, column["mean"]).alias("amount"),
        )

    column_means = column_stats.groupBy("file_name").agg(
        sort_array(collect_list(struct("header", "mean"))).alias("columns")
    )
    return (
        join_aggregate(parsed_rows, column_means, "file_name")
        .withColumn("values", transform("columns", impute_value))
        .groupBy("file_name", "student_id", "values")
        .agg(
            F.min("row_no").alias("row_no"),
            F.max("row_no").alias("last_row_no"),
            count("*").alias("copies"),
        )
    )


def build_gradebook(attempts: DataFrame) -> DataFrame:
    """Build a long-format gradebook with one row per attempt and column, and append each file's column means."""
    cells = attempts.select("*", inline("values")).withColumn("is_mean", lit(False))
    means = cells.groupBy("file_name", "header").agg(
        (F.max("last_row_no") + 1).alias("row_no"),
        (F.max("student_id") + 1).alias("student_id"),
        lit(True).alias("is_mean"),
        avg(col("amount").cast("double")).alias("amount"),
    )
    columns = [
        "file_name",
        "row_no",
        "header AS column_name",
        "student_id",
        "is_mean",
        "double(amount) AS amount",
    ]
    return cells.selectExpr(*columns).unionByName(means.selectExpr(*columns))


def cleaning_counts(attempts: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Count the missing values, corrupt values and dropped duplicate rows per file."""
    row_counts = attempts.groupBy("file_name").agg(
        F.sum("copies").alias("row_count"), count("*").alias("kept")
    )
    value_counts = column_stats.groupBy("file_name").agg(
        count("*").alias("columns"),
        F.sum("numeric").alias("numeric"),
        F.sum("corrupt").alias("corrupt_values"),
    )
    return row_counts.join(value_counts, "file_name").selectExpr(
        "file_name",
        "row_count",
        "row_count * columns - numeric - corrupt_values AS missing_values",
        "corrupt_values",
        "row_count - kept AS dropped_duplicates",
    )


def pivot_gradebook(gradebook: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Pivot one file's gradebook to a column per header: grade and time first, then the rest in natural sort order."""

    def natural_sort_key(header: str) -> list:
        return [
            int(part) if index % 2 else part
            for index, part in enumerate(re.split("([0-9]+)", header))
        ]

    columns = [GRADE, TIME, *sorted(set(headers) - {GRADE, TIME}, key=natural_sort_key)]
    pivot_exprs = (
        F.max(when(col("column_name") == name, col("amount"))).alias(name)
        for name in columns
    )
    return gradebook.groupBy("file_name", "row_no", "student_id", "is_mean").agg(
        *pivot_exprs
    )
