"""Readers for quiz exports.

Raw format: a folder with one CSV file per quiz, each with a header and one attempt per line. Schemas vary between
files, so all values are read as strings. Shared columns become top-level fields and the rest go into ``cells``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    get,
    lit,
    regexp_count,
    replace,
    struct,
    substring_index,
    url_decode,
)

from insightmill.sources.lines import attach_file_headers, read_numbered_lines
from insightmill.sources.tables import read_parquet_or_raw
from insightmill.storage import files

QUIZ_ROWS_SCHEMA = (
    "row_no bigint, file_name string, student_id bigint, status string, started_on string, completed string, "
    "time_taken string, grade_header string, grade string, cells array<struct<header: string, mark: string>>"
)

# Headers common to all exports, keyed by output column, and the prefix of the total grade header.
SHARED_HEADERS = {
    "student_id": "id",
    "status": "State",
    "started_on": "Started on",
    "completed": "Completed",
    "time_taken": "Time taken",
}
GRADE_PREFIX = "Grade/"


def _is_grade(cell: Column) -> Column:
    return cell["header"].startswith(GRADE_PREFIX)


def _is_quiz_specific_column(cell: Column) -> Column:
    return (
        cell["header"].isNotNull()
        & ~cell["header"].isin(*SHARED_HEADERS.values())
        & ~_is_grade(cell)
    )


def _get_cell_by_header(header: str) -> Column:
    return get(F.filter("cells", lambda cell: cell["header"] == header), 0)["mark"]


def read_exports(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read all files in ``folder`` that match the glob ``pattern`` in a single scan."""
    paths = files.glob_paths(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"no file in {folder} matches {pattern}")
    lines = attach_file_headers(read_numbered_lines(spark, *paths))
    max_commas = lines.agg(F.max(regexp_count("header", lit(",")))).first()[0] or 0
    columns = [f"c{i}" for i in range(max_commas + 1)]
    schema = ", ".join(f"{name} string" for name in columns)
    parsed = lines.select(
        col("line_no").alias("row_no"),
        url_decode(
            replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
        ).alias("file_name"),
        *(
            from_csv(csv_col, schema, {"escape": '"'}).alias(csv_col)
            for csv_col in ("header", "value")
        ),
    )
    cells = [
        struct(col("header")[name].alias("header"), col("value")[name].alias("mark"))
        for name in columns
    ]
    grade = get(F.filter("cells", _is_grade), 0)
    attempts = parsed.withColumn("cells", array(*cells)).select(
        "row_no",
        "file_name",
        *(
            _get_cell_by_header(header).alias(name)
            for name, header in SHARED_HEADERS.items()
        ),
        grade["header"].alias("grade_header"),
        grade["mark"].alias("grade"),
        F.filter("cells", _is_quiz_specific_column).alias("cells"),
    )
    return attempts.withColumn("student_id", col("student_id").try_cast("bigint"))


def read_quiz_rows(spark: SparkSession, data: str, pattern: str = "*.csv") -> DataFrame:
    """Read the rows of all quizzes. ``pattern`` is the glob used to select raw files."""
    return read_parquet_or_raw(
        spark,
        data,
        "quiz_rows",
        QUIZ_ROWS_SCHEMA,
        lambda: read_exports(spark, data, pattern),
        "row_no",
    )
