"""Shared helpers for working with document rows."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from insightmill.session import setting

BATCH_BYTES = 6 << 20

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def document_key(digest: Column | None = None) -> Column:
    """Build the key that identifies a document: its ID and text hash. Pass ``digest`` to use a precomputed hash.

    The key is never null and sorts by ID, with null IDs last.
    """
    digest = xxhash64("text") if digest is None else digest
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few MB, regardless of text length."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def temp_column_name() -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``results_df``, matching ``join_key`` against the first column of ``results_df``.

    The remaining result columns replace any columns of the same name in ``df``.
    """
    key_col = temp_column_name()
    keyed_df = df.withColumn(key_col, join_key).drop(*results_df.columns[1:])
    return keyed_df.join(
        results_df.withColumnRenamed(results_df.columns[0], key_col), key_col, how
    ).drop(key_col)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
