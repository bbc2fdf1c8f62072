"""Schemas and readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from insightmill.session import get_core_count
from insightmill.storage import files

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# A single file up to this size usually has one row group, so it cannot be read in parallel.
_ROW_GROUP_BYTES = 128 << 20


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    df = spark.read.parquet(files.literal(f"{data_dir}/{table_name}.parquet"))
    return df.select(
        *(
            df[column].cast(data_type)
            for column, data_type in map(str.split, schema.split(","))
        )
    )


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    df = _read(spark, data_dir, table_name, schema)
    if (
        len(df.inputFiles()) == 1
        and files.total_bytes(spark, f"{data_dir}/{table_name}.parquet")
        < _ROW_GROUP_BYTES
    ):
        return df.repartition(get_core_count(spark), df.columns[0])
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents with their language, source and length."""
    return _read_repartitioned(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return _read_repartitioned(spark, data_dir, "pages", PAGES_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat transcripts, one row per turn."""
    return _read(spark, data_dir, "conversations", CONVERSATIONS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``quality`` is 1 for good and 0 for bad."""
    return _read(spark, data_dir, "labels", LABELS_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return _read(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)
