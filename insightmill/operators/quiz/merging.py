"""Join the attempts of two quizzes by student."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from insightmill.functions.decimals import add_exact, sort_key
from insightmill.operators.joins import join_many_to_many
from insightmill.operators.quiz.inspection import find_matching_files
from insightmill.operators.quiz.values import parse_exact_number, seconds


def select_quiz_pair(
    rows: DataFrame, first_pattern: str, second_pattern: str
) -> list[DataFrame]:
    """Return the attempts with a student ID from the two matched files, with columns suffixed ``_x`` and ``_y``."""
    return [
        rows.filter(
            (col("file_name") == file_name) & col("student_id").isNotNull()
        ).select(
            "student_id",
            col("row_no").alias(f"row_no_{suffix}"),
            parse_exact_number(col("grade")).alias(f"grade_{suffix}"),
            seconds().alias(f"time_{suffix}"),
        )
        for suffix, file_name in zip(
            "xy", find_matching_files(rows, [first_pattern, second_pattern])
        )
    ]


def _get_best_attempts(attempts: DataFrame, suffix: str) -> DataFrame:
    grade_col = f"grade_{suffix}"
    row_no_col = f"row_no_{suffix}"
    best_attempt = max_by(
        struct(grade_col, row_no_col),
        struct(sort_key(col(grade_col)), bitwise_not(row_no_col)),
    ).alias("best")
    return (
        attempts.filter(f"grade_{suffix} IS NOT NULL")
        .groupBy("student_id")
        .agg(best_attempt)
        .select("student_id", "best.*")
    )


def _sum_of_grades() -> Column:
    """Add the two grades exactly and round once to a double, using Spark's faster native decimals when they fit."""
    fits_decimal = expr("greatest(length(grade_x), length(grade_y)) <= 18")
    decimal_sum = expr(
        "double(cast(grade_x AS decimal(36,18)) + cast(grade_y AS decimal(36,18)))"
    )
    return when(fits_decimal, decimal_sum).otherwise(
        add_exact(col("grade_x"), col("grade_y")).cast("double")
    )


def combine_scores(attempts_x: DataFrame, attempts_y: DataFrame) -> DataFrame:
    """Return every pair of a student's attempts with its ``total_score``; ``is_top`` flags the best pair overall.

    The best pair consists of one student's best attempt at each quiz, so it is found without scanning all pairs.
    """
    best_pairs = _get_best_attempts(attempts_x, "x").join(
        _get_best_attempts(attempts_y, "y"), "student_id"
    )
    first_pairs = best_pairs.groupBy("grade_x", "grade_y").agg(
        F.min(struct("row_no_x", "row_no_y")).alias("first")
    )
    totals = first_pairs.select(
        "first.*", add_exact(col("grade_x"), col("grade_y")).alias("total")
    )
    top_pair = totals.orderBy(
        sort_key(col("total")).desc(), "row_no_x", "row_no_y"
    ).first()
    is_top = (
        lit(False)
        if top_pair is None
        else (col("row_no_x") == top_pair.row_no_x)
        & (col("row_no_y") == top_pair.row_no_y)
    )
    return join_many_to_many(attempts_x, attempts_y, "student_id", "row_no_x").select(
        "row_no_x",
        "row_no_y",
        "student_id",
        col("grade_x").cast("double"),
        col("grade_y").cast("double"),
        "time_x",
        "time_y",
        _sum_of_grades().alias("total_score"),
        is_top.alias("is_top"),
    )


def find_fast_finishers(
    attempts_x: DataFrame, attempts_y: DataFrame, limit_seconds: int
) -> DataFrame:
    """Count each student's attempt pairs totalling under ``limit_seconds`` (``fast_pairs``) and find the minimum total.

    Pairs are counted without a join. Attempts are aggregated by duration (at most 3,600 distinct values), and a running
    total gives the number of second-quiz attempts that fit in the time remaining after each first-quiz attempt.
    """
    remaining_times = attempts_x.selectExpr(
        "student_id", f"{limit_seconds - 1} - time_x AS allowance", "time_x"
    )
    required_times = attempts_y.selectExpr(
        "student_id", "time_y AS allowance", "time_y"
    )
    duration_counts = (
        remaining_times.unionByName(required_times, allowMissingColumns=True)
        .groupBy("student_id", "allowance")
        .agg(
            *(count(f"time_{suffix}").alias(f"count_{suffix}") for suffix in "xy"),
            *(F.min(f"time_{suffix}").alias(f"time_{suffix}") for suffix in "xy"),
        )
    )
    running_count_y = F.sum("count_y").over(
        Window.partitionBy("student_id").orderBy("allowance")
    )
    return (
        duration_counts.withColumn("pairs", col("count_x") * running_count_y)
        .groupBy("student_id")
        .agg(
            F.sum("pairs").alias("fast_pairs"),
            (F.min("time_x") + F.min("time_y")).alias("least_seconds"),
        )
        .filter("fast_pairs > 0")
    )
