"""Helpers for reading text and CSV files where line order matters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    replace,
    try_validate_utf8,
)
from pyspark.sql.types import StructType

from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_row_number
from insightmill.storage.files import literal


def add_file_row_number(df: DataFrame, output_col: str = "line_no") -> DataFrame:
    """Add ``file_path`` and a 1-based row number, ordered by path and position in the file, to a plain file scan.

    Files remain splittable: rows are ordered by their split's byte offset and their position within the split.
    """
    with_position = df.select(
        "*",
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_position"),
    )
    return with_row_number(
        with_position, output_col, ["file_path", "_split", "_position"], start=1
    ).drop("_split", "_position")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into a ``value`` column, one row per line."""
    return (
        spark.read.schema("value string")
        .option("recursiveFileLookup", True)
        .text([*map(literal, paths)])
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Read delimited files with an explicit schema. Fields that cannot be parsed as their type are null."""
    return (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, escape='"', **options)
        .csv(literal(path))
    )


def read_numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into ``value``, ``file_path`` and ``line_no`` columns."""
    return add_file_row_number(read_lines(spark, *paths))


def attach_file_headers(lines: DataFrame) -> DataFrame:
    """Remove each file's first numbered line and attach it to the remaining lines as a ``header`` column."""
    headers = lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"), min_by("value", "line_no").alias("header")
    )
    return join_aggregate(lines, headers, "file_path").filter(
        col("line_no") > col("header_no")
    )


def strip_invalid_utf8(text: Column | str) -> Column:
    """Remove bytes that are not valid UTF-8."""
    return coalesce(try_validate_utf8(text), replace(make_valid_utf8(text), lit("�")))


def cast_fields(fields: Column, schema: str) -> list[Column]:
    """Cast the leading fields of a split line to the columns of ``schema``. Missing or invalid fields are null."""
    columns = enumerate(StructType.fromDDL(schema))
    return [
        get(fields, index).try_cast(column.dataType).alias(column.name)
        for index, column in columns
    ]
