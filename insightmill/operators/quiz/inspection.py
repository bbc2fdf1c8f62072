"""Profiling of quiz exports: file dimensions, row previews and column-level data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    trim,
    when,
)

from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import top_k_per_group
from insightmill.operators.quiz.values import (
    UNNAMED_PREFIX,
    make_cell,
    deduplicate_by_header,
    parse_full_mark,
    is_named_column,
    number,
    normalize_cells,
)
from insightmill.storage.scratch import materialize

# Student, status, start, end, duration and grade.
COMMON_COLUMN_COUNT = 6


def find_matching_files(rows: DataFrame, patterns: Sequence[str]) -> list[str | None]:
    """Return the first file name, in code point order, that contains a match for each regex, or None if none does."""
    if not patterns:
        return []
    first_matches = (
        F.min(when(col("file_name").rlike(pattern), col("file_name")))
        for pattern in patterns
    )
    return list(rows.select("file_name").distinct().agg(*first_matches).first())


def build_file_catalog(rows: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return each file's row and column counts, its headers and the patterns that select it."""
    pattern_matches = (
        when(col("file_name") == name, pattern)
        for pattern, name in zip(patterns, find_matching_files(rows, patterns))
    )
    layout_counts = rows.groupBy(
        "file_name", col("cells.header").alias("layout")
    ).count()
    header = col("header")
    file_stats = (
        layout_counts.select("*", posexplode_outer("layout").alias("place", "header"))
        .groupBy("file_name")
        .agg(
            F.sum(when(coalesce("place", lit(0)) == 0, col("count"))).alias(
                "row_count"
            ),
            size(collect_set(when(header.startswith(UNNAMED_PREFIX), header))).alias(
                "dropped_columns"
            ),
            sort_array(collect_set(when(is_named_column(header), header))).alias(
                "headers"
            ),
        )
    )
    return file_stats.select(
        "file_name",
        "row_count",
        (size("headers") + COMMON_COLUMN_COUNT).alias("column_count"),
        "dropped_columns",
        "headers",
        array_compact(array(*pattern_matches).cast("array<string>")).alias("picked_by"),
    )


def preview_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the student, duration, grade and named columns' marks for the first ``limit`` rows of each file."""
    marks = F.filter(
        coalesce("cells", array()), lambda cell: is_named_column(cell["header"])
    )["mark"]
    first_rows = top_k_per_group(rows, limit, ["row_no"], ["file_name"])
    return first_rows.select(
        "row_no", "file_name", "student_id", "time_taken", "grade", marks.alias("marks")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Infer the type and count the numeric, missing, corrupt and out-of-range values per file and mark column.

    Marks have low cardinality, so identical strings are counted first and each is parsed only once.
    """
    cells = array_prepend(
        coalesce("cells", array()), make_cell(col("grade_header"), col("grade"))
    )
    cell_counts = (
        rows.select("file_name", explode(cells).alias("entry"))
        .groupBy("file_name", "entry")
        .count()
    )
    cell_counts = cell_counts.withColumn("cells", array("entry")).select(
        "file_name", "count", inline(normalize_cells())
    )
    value, mark = col("value"), col("mark")
    is_missing = mark.isNull() | trim(mark).isin("", "-")
    conditions = {
        "numeric_values": value.isNotNull(),
        "missing_values": is_missing,
        "corrupt_values": value.isNull() & ~is_missing,
        "out_of_range": (value < 0) | (value > col("full_mark")),
    }
    data_type = (
        when(bool_and(value.isNotNull() & ~mark.contains(".")), "integer")
        .when(bool_and(value.isNotNull() | mark.isNull()), "decimal")
        .otherwise("text")
    )
    return (
        cell_counts.withColumns(
            {"value": number(mark), "full_mark": parse_full_mark(col("header"))}
        )
        .groupBy("file_name", col("header").alias("column_name"), "full_mark")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            data_type.alias("data_type"),
        )
    )


def find_zero_and_full_marks(rows: DataFrame) -> DataFrame:
    """Return answers with zero or full marks; ``peers`` counts those with the same file, question and outcome."""
    answers = rows.withColumn("cells", normalize_cells()).select(
        "row_no", "file_name", "student_id", inline(deduplicate_by_header("cells"))
    )
    score = coalesce(number(col("mark")), lit(0.0))
    outcome = when(score == 0, "zero").when(
        score == parse_full_mark(col("header")), "full"
    )
    extreme_answers = materialize(
        answers.filter(col("header").startswith("Q."))
        .select(
            "row_no",
            col("header").alias("question"),
            "file_name",
            "student_id",
            outcome.alias("outcome"),
        )
        .filter("outcome IS NOT NULL")
    )
    group_keys = ["file_name", "question", "outcome"]
    return join_aggregate(
        extreme_answers,
        extreme_answers.groupBy(*group_keys).agg(count("*").alias("peers")),
        group_keys,
    ).select(*extreme_answers.columns, "peers")
