"""Quiz jobs: profile a directory of exports, clean them into a gradebook, summarize grades and merge two quizzes.

``file_pattern`` is the glob used to find the exports when the data directory contains raw files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_replace, substring

from insightmill.operators.quiz import cleaning, grades, inspection, merging
from insightmill.operators.quiz.values import is_fully_parsed, seconds
from insightmill.session import run_concurrently
from insightmill.sources.quiz import read_quiz_rows
from insightmill.storage.runs import job_run
from insightmill.storage.scratch import materialize

EXPORTS = "*.csv"
TOPICS = ("Dictionaries", "Exceptions", "Functions", "Strings", "Taxonomy", "Tuples")


def quiz_file_catalog(
    spark: SparkSession,
    data: str,
    *,
    topics: Sequence[str] = TOPICS,
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """List the exports with their row counts, column counts and headers, and show which file each topic selects."""
    return inspection.build_file_catalog(
        read_quiz_rows(spark, data, file_pattern), topics
    )


def quiz_first_rows(
    spark: SparkSession, data: str, *, rows: int = 10, file_pattern: str = EXPORTS
) -> DataFrame:
    """Preview the first rows of every export, with student, duration, grade and marks."""
    return inspection.preview_rows(read_quiz_rows(spark, data, file_pattern), rows)


def quiz_column_profile(
    spark: SparkSession, data: str, *, file_pattern: str = EXPORTS
) -> DataFrame:
    """Infer each mark column's data type and count its missing, corrupt and out-of-range values."""
    return inspection.profile_columns(read_quiz_rows(spark, data, file_pattern))


def quiz_durations(
    spark: SparkSession, data: str, *, file_pattern: str = EXPORTS
) -> DataFrame:
    """Parse each attempt's duration into seconds, and flag whether the string contains only minutes and seconds."""
    rows = read_quiz_rows(spark, data, file_pattern)
    return rows.select(
        "row_no",
        "file_name",
        seconds().alias("seconds"),
        is_fully_parsed().alias("fully_read"),
    )


def quiz_zero_and_full_marks(
    spark: SparkSession, data: str, *, file_pattern: str = EXPORTS
) -> DataFrame:
    """List the students who scored zero or full marks on each question, with a count per outcome."""
    return inspection.find_zero_and_full_marks(
        read_quiz_rows(spark, data, file_pattern)
    )


def _clean_attempts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(cleaning.parse_rows(rows))
    column_stats = materialize(cleaning.compute_column_statistics(parsed))
    return (
        materialize(cleaning.impute_and_deduplicate(parsed, column_stats)),
        column_stats,
    )


def quiz_clean_gradebook(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """Clean each export: parse numbers, impute missing values with column means, deduplicate and append a mean row.

    Writes ``gradebook``, partitioned by quiz, and ``cleaning_counts`` with the number of corrections per file.
    """
    attempts, column_stats = _clean_attempts(read_quiz_rows(spark, data, file_pattern))
    partition_value = substring(regexp_replace("file_name", r"\W+", "_"), 1, 100)
    with job_run(spark, output) as run:
        gradebook, _ = run_concurrently(
            spark,
            lambda: run.write_table(
                "gradebook",
                cleaning.build_gradebook(attempts).withColumn("quiz", partition_value),
                ("quiz",),
            ),
            lambda: run.write_table(
                "cleaning_counts", cleaning.cleaning_counts(attempts, column_stats)
            ),
        )
        return gradebook.drop("quiz")


def quiz_clean_sheet(
    spark: SparkSession,
    data: str,
    *,
    topic: str = "Functions",
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """Clean the export whose file name matches ``topic`` and pivot it to wide format, with one column per mark."""
    rows = read_quiz_rows(spark, data, file_pattern)
    attempts, column_stats = _clean_attempts(
        rows.filter(
            col("file_name") == inspection.find_matching_files(rows, [topic])[0]
        )
    )
    return cleaning.pivot_gradebook(
        cleaning.build_gradebook(attempts),
        [column.header for column in column_stats.collect()],
    )


def quiz_grade_summary(
    spark: SparkSession, data: str, *, file_pattern: str = EXPORTS
) -> DataFrame:
    """Summarize each quiz's grades: mean, standard deviation, exact quartiles, min and max, to two decimal places."""
    return grades.summarize_grades(
        materialize(grades.count_grades(read_quiz_rows(spark, data, file_pattern)))
    )


def quiz_grade_boxplot(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """Compute box plot statistics per quiz, and write the attempts beyond the whiskers to ``outliers``."""
    rows = read_quiz_rows(spark, data, file_pattern)
    grade_counts = materialize(grades.count_grades(rows))
    iqr_fences = materialize(grades.compute_iqr_fences(grade_counts))
    with job_run(spark, output) as run:
        run.set_aside("outliers", grades.find_outliers(rows, iqr_fences))
        return grades.compute_box_plot_stats(grade_counts, iqr_fences)


def quiz_grade_quartiles_approx(
    spark: SparkSession,
    data: str,
    *,
    rank_error: float = 0.001,
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """Estimate each quiz's grade quartiles in one pass and fixed memory, to within ``rank_error`` of their rank."""
    return grades.compute_approximate_quartiles(
        read_quiz_rows(spark, data, file_pattern), rank_error
    )


def quiz_grade_bins(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    bins: int = 5,
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """Count each quiz's cleaned attempts per equal-width grade bin and write each bin's students to ``bin_students``."""
    attempts, _ = _clean_attempts(read_quiz_rows(spark, data, file_pattern))
    binned = materialize(grades.assign_grade_bins(attempts, bins))
    with job_run(spark, output) as run:
        run.write_table(
            "bin_students",
            binned.select("file_name", "bin", "student_id").dropna().distinct(),
        )
        return grades.count_by_bin(binned, bins)


def quiz_combined_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    first: str = "Tuples",
    second: str = "Taxonomy",
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """Join two quizzes selected by name pattern, sum each student's grades, flag the top score and write ``merged``."""
    first_quiz, second_quiz = merging.select_quiz_pair(
        read_quiz_rows(spark, data, file_pattern), first, second
    )
    with job_run(spark, output) as run:
        return run.write_table(
            "merged", merging.combine_scores(first_quiz, second_quiz), pairs=count("*")
        )


def quiz_fast_finishers(
    spark: SparkSession,
    data: str,
    *,
    first: str = "Tuples",
    second: str = "Taxonomy",
    limit: int = 1200,
    file_pattern: str = EXPORTS,
) -> DataFrame:
    """List the students whose combined duration for the two quizzes is less than ``limit`` seconds."""
    first_quiz, second_quiz = merging.select_quiz_pair(
        read_quiz_rows(spark, data, file_pattern), first, second
    )
    return merging.find_fast_finishers(first_quiz, second_quiz, limit)
