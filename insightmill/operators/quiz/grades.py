"""Grade distribution statistics for each quiz.

Exact quartiles are derived from cumulative counts of distinct grades, so no single task holds all of a file's grades.
All statistics are computed from exact, arbitrary-precision decimal values.
"""

import math
from fractions import Fraction
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
)

from insightmill.functions.decimals import apply_exact, aggregate_limb_sums, sort_key
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_running_totals
from insightmill.operators.quiz.cleaning import GRADE
from insightmill.operators.quiz.values import parse_exact_number, number
from insightmill.session import run_concurrently
from insightmill.storage.scratch import materialize

QUARTILES = ("q1", "median", "q3")


def _sort_key(column_name: str) -> Column:
    return sort_key(col(column_name))


def parse_numeric_grades(rows: DataFrame) -> DataFrame:
    """Keep the rows with a numeric grade, adding its exact ``value`` and sort ``key``."""
    numeric_rows = rows.withColumn("value", parse_exact_number(col("grade"))).filter(
        "value IS NOT NULL"
    )
    return numeric_rows.withColumn("key", _sort_key("value"))


def count_grades(rows: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct numeric grade (``value``, ``key``) per file."""
    raw_counts = parse_numeric_grades(rows.groupBy("file_name", "grade").count())
    return raw_counts.groupBy("file_name", "value", "key").agg(
        F.sum("count").alias("count")
    )


def _quartile_bounds(quartile: int) -> Column:
    """Aggregate the two values around zero-based rank ``(n - 1) * quartile / 4`` and its remainder in quarters."""
    lower, upper = (
        f"min_by(value, if(through > ({quartile} * (n - 1) + {offset}) div 4, through, NULL))"
        for offset in (0, 3)
    )
    return F.expr(f"array({lower}, {upper}, string({quartile} * (n - 1) % 4))")


def _interpolate_quartile(around: list[Fraction]) -> Fraction:
    lower, upper, quarters = around
    return lower + (upper - lower) * quarters / 4


def _min_max_aggregates() -> list[Column]:
    return [
        min_by("value", "key").alias("lowest"),
        max_by("value", "key").alias("highest"),
    ]


def _compute_order_statistics(grade_counts: DataFrame) -> DataFrame:
    """Compute ``n``, each quartile's interpolation bounds, and the ``lowest`` and ``highest`` value per file."""
    totals = grade_counts.groupBy("file_name").agg(F.sum("count").alias("n"))
    return (
        join_aggregate(
            with_running_totals(
                grade_counts, {"through": "count"}, ["key"], ["file_name"]
            ),
            totals,
            "file_name",
        )
        .groupBy("file_name", "n")
        .agg(
            *(
                _quartile_bounds(quartile).alias(name)
                for quartile, name in enumerate(QUARTILES, start=1)
            ),
            *_min_max_aggregates(),
        )
    )


def compute_quartiles(grade_counts: DataFrame) -> DataFrame:
    """Return ``n`` per file, with the three quartiles, ``lowest`` and ``highest`` as exact decimal strings."""
    return _compute_order_statistics(grade_counts).withColumns(
        {name: apply_exact(_interpolate_quartile, name) for name in QUARTILES}
    )


def _compute_rounded_stddev(
    n: Fraction, total: list[Fraction], squares: list[Fraction]
) -> Fraction | None:
    """Return the sample standard deviation to two decimals, rounded half to even without an inexact square root."""
    if n == 1:
        return None
    scaled_variance = 200**2 * (sum(squares) - sum(total) ** 2 / n) / (n - 1)
    scaled_stddev = math.isqrt(math.floor(scaled_variance))
    return round(
        (scaled_stddev + Fraction(scaled_stddev**2 < scaled_variance, 2)) / 200, 2
    )


def summarize_grades(grade_counts: DataFrame) -> DataFrame:
    """Compute ``n``, the mean, sample standard deviation, quartiles, minimum and maximum per file.

    Each statistic is rounded only once, to two decimals, half to even.
    """

    def compute_moments() -> DataFrame:
        mean = apply_exact(
            lambda total, n: round(sum(total) / n, 2), "total", "n"
        ).alias("mean_grade")
        stddev = apply_exact(_compute_rounded_stddev, "n", "total", "squares").alias(
            "std_grade"
        )
        return materialize(
            aggregate_limb_sums(grade_counts, ["file_name"]).select(
                "file_name", mean, stddev
            )
        )

    moments, order_stats = run_concurrently(
        grade_counts.sparkSession,
        compute_moments,
        lambda: _compute_order_statistics(grade_counts),
    )
    stat_exprs = {
        **{name: col(name) for name in ("mean_grade", "std_grade")},
        **{
            name: apply_exact(
                lambda around: round(_interpolate_quartile(around), 2), name
            )
            for name in QUARTILES
        },
        "min_grade": apply_exact(lambda value: round(value, 2), "lowest"),
        "max_grade": apply_exact(lambda value: round(value, 2), "highest"),
    }
    file_stats = order_stats.join(moments, "file_name")
    return file_stats.select(
        "file_name",
        "n",
        *(expr.cast("double").alias(name) for name, expr in stat_exprs.items()),
    )


def compute_iqr_fences(grade_counts: DataFrame) -> DataFrame:
    """Return each file's quartiles and sort keys for ``low_fence`` (Q1 - 1.5 IQR) and ``high_fence`` (Q3 + 1.5 IQR)."""
    fence_quartiles = {"low_fence": ("q1", "q3"), "high_fence": ("q3", "q1")}
    fence_exprs = {
        name: apply_exact(lambda near, far: near + (near - far) * 3 / 2, *quartiles)
        for name, quartiles in fence_quartiles.items()
    }
    return (
        compute_quartiles(grade_counts)
        .withColumns(fence_exprs)
        .select(
            "file_name",
            *QUARTILES,
            *(_sort_key(name).alias(name) for name in fence_quartiles),
        )
    )


def compute_box_plot_stats(grade_counts: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts per file, given ``fences`` from ``compute_iqr_fences``."""
    inlier_expr = "if(key BETWEEN low_fence AND high_fence, double(value), NULL)"
    return (
        grade_counts.join(
            fences.withColumns({name: col(name).cast("double") for name in QUARTILES}),
            "file_name",
        )
        .groupBy("file_name", *QUARTILES)
        .agg(
            F.expr(f"least(min({inlier_expr}), q1) AS whisker_low"),
            F.expr(f"greatest(max({inlier_expr}), q3) AS whisker_high"),
            F.expr("sum(if(key < low_fence, count, 0)) AS low_outliers"),
            F.expr("sum(if(key > high_fence, count, 0)) AS high_outliers"),
        )
    )


def find_outliers(rows: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the attempts whose grade is outside the ``fences`` from ``compute_iqr_fences``."""
    outliers = (
        parse_numeric_grades(rows)
        .join(fences, "file_name")
        .filter("key NOT BETWEEN low_fence AND high_fence")
    )
    return outliers.selectExpr(
        "file_name",
        "row_no",
        "student_id",
        "double(value) AS grade",
        "if(key < low_fence, 'low', 'high') AS side",
    )


def compute_approximate_quartiles(rows: DataFrame, rank_error: float) -> DataFrame:
    """Return an ``estimate`` per file and ``quartile`` from a mergeable sketch, accurate to ``rank_error`` in rank."""
    estimates = percentile_approx(
        "value", [0.25, 0.5, 0.75], round(1 / rank_error)
    ).alias("estimates")
    numeric_rows = rows.select("file_name", number(col("grade")).alias("value")).filter(
        "value IS NOT NULL"
    )
    file_stats = numeric_rows.groupBy("file_name").agg(count("*").alias("n"), estimates)
    return file_stats.select("*", posexplode("estimates")).selectExpr(
        "file_name", "pos + 1 AS quartile", "n", "col AS estimate"
    )


def assign_grade_bins(attempts: DataFrame, bin_count: int) -> DataFrame:
    """Assign each cleaned attempt a histogram ``bin``, adding its file's ``lowest`` grade and grade ``range``.

    Bins have equal widths and include their upper edge. If all grades are equal they fall into the middle bin.
    """

    def compute_bin(value: Fraction, lowest: Fraction, highest: Fraction) -> int:
        return (
            max(math.ceil((value - lowest) * bin_count / (highest - lowest)), 1)
            if highest > lowest
            else (bin_count + 1) // 2
        )

    grade = get(F.filter("values", lambda value: value["header"] == GRADE), 0)["amount"]
    grades = attempts.select("file_name", "student_id", grade.alias("value")).filter(
        "value IS NOT NULL"
    )
    distinct_grades = materialize(
        grades.select("file_name", "value")
        .distinct()
        .withColumn("key", _sort_key("value"))
    )
    bin_lookup = join_aggregate(
        distinct_grades,
        distinct_grades.groupBy("file_name").agg(*_min_max_aggregates()),
        "file_name",
    ).select(
        "file_name",
        "value",
        col("lowest").cast("double"),
        apply_exact(sub, "highest", "lowest").cast("double").alias("range"),
        apply_exact(compute_bin, "value", "lowest", "highest").cast("int").alias("bin"),
    )
    return join_aggregate(grades, bin_lookup, ["file_name", "value"]).drop("value")


def count_by_bin(binned_attempts: DataFrame, bin_count: int) -> DataFrame:
    """Return the edges and counts of ``attempts`` and distinct ``students`` per file and bin, including empty bins."""
    counts = binned_attempts.groupBy("file_name", "bin").agg(
        count("*").alias("attempts"), count_distinct("student_id").alias("students")
    )
    all_bins = binned_attempts.select("file_name", "lowest", "range").distinct()
    all_bins = all_bins.withColumn("bin", explode(sequence(lit(1), lit(bin_count))))
    return all_bins.join(counts, ["file_name", "bin"], "left").selectExpr(
        "file_name",
        "bin",
        f"lowest + range * if(bin = 1, -0.001D, (bin - 1) / {bin_count}) AS low_edge",
        f"lowest + range * bin / {bin_count} AS high_edge",
        "coalesce(attempts, 0) AS attempts",
        "coalesce(students, 0) AS students",
    )
