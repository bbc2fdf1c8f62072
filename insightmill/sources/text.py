"""Readers for posts, word lists and word vectors.

Raw format: one document per line in ``train-pos.txt``, ``train-neg.txt``, ``test-pos.txt`` and ``test-neg.txt``; one
word per line in ``positive.txt``, ``negative.txt`` and ``stop.txt``; one word and its vector components per line in
``vectors.txt``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, regexp_extract, size

from insightmill.functions.strings import has_word, strip, words
from insightmill.sources.lines import read_numbered_lines, read_lines
from insightmill.sources.tables import read_parquet_or_raw

POSTS_SCHEMA = (
    "post_id bigint, posted_at timestamp, dataset string, label string, body string"
)
WORD_LISTS_SCHEMA = "word string, list_name string, vector array<float>"
DATASETS = ("train", "test")
LABELS = ("pos", "neg")

_FILE_NAME_PATTERN = rf".*/({'|'.join(DATASETS)})-({'|'.join(LABELS)})\.txt"


def read_posts(spark: SparkSession, data: str) -> DataFrame:
    """Read posts. For raw files, the dataset and label are parsed from the file name."""

    def read_raw() -> DataFrame:
        paths = [
            f"{data}/{dataset}-{label}.txt" for dataset in DATASETS for label in LABELS
        ]
        return read_numbered_lines(spark, *paths).select(
            col("line_no").alias("post_id"),
            lit(None).alias("posted_at"),
            regexp_extract("file_path", _FILE_NAME_PATTERN, 1).alias("dataset"),
            regexp_extract("file_path", _FILE_NAME_PATTERN, 2).alias("label"),
            col("value").alias("body"),
        )

    return read_parquet_or_raw(spark, data, "posts", POSTS_SCHEMA, read_raw, "post_id")


def read_word_list(spark: SparkSession, data: str, list_name: str) -> DataFrame:
    """Read the distinct, trimmed ``word`` values of the ``positive``, ``negative`` or ``stop`` list."""

    def read_raw() -> DataFrame:
        lines = read_lines(spark, f"{data}/{list_name}.txt")
        return lines.select(
            col("value").alias("word"),
            lit(list_name).alias("list_name"),
            lit(None).alias("vector"),
        )

    word_lists = read_parquet_or_raw(
        spark, data, "word_lists", WORD_LISTS_SCHEMA, read_raw
    )
    return (
        word_lists.filter((col("list_name") == list_name) & has_word("word"))
        .select(strip("word").alias("word"))
        .distinct()
    )


def read_word_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Read pretrained word vectors as ``word`` and ``vector``, without deduplicating."""

    def read_raw() -> DataFrame:
        lines = read_lines(spark, f"{data}/vectors.txt").select(
            words("value").alias("fields")
        )
        return lines.select(
            get("fields", 0).alias("word"),
            lit("vectors").alias("list_name"),
            F.slice("fields", 2, size("fields"))
            .try_cast("array<float>")
            .alias("vector"),
        )

    word_lists = read_parquet_or_raw(
        spark, data, "word_lists", WORD_LISTS_SCHEMA, read_raw
    )
    return word_lists.filter(col("list_name") == "vectors").select("word", "vector")
