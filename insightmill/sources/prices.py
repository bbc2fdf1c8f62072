"""Reader for price windows.

Raw format: nine CSV files with headers, named ``DATASET_SPAN.csv`` (e.g. ``train1_90.csv``). Each row has ``SPAN``
prices, oldest first, followed by the next price change. The 1-based row number within the file is the sample id, which
aligns samples across spans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    regexp_extract,
    size,
    split,
    translate,
)

from insightmill.sources.lines import attach_file_headers, read_numbered_lines
from insightmill.sources.tables import read_parquet_or_raw

WINDOWS_SCHEMA = "sample_id bigint, dataset string, span int, prices array<double>, next_change double"
DATASETS = ("train1", "train2", "test")
SPANS = (90, 180, 360)

_FILE_NAME_PATTERN = rf".*/({'|'.join(DATASETS)})_(\d+)\.csv"


def read_windows(spark: SparkSession, data: str) -> DataFrame:
    """Read the price windows for all datasets and spans."""

    def read_raw() -> DataFrame:
        paths = [
            f"{data}/{dataset}_{span}.csv" for dataset in DATASETS for span in SPANS
        ]
        values = split(translate("value", '"', ""), ",").try_cast("array<double>")
        return (
            attach_file_headers(read_numbered_lines(spark, *paths))
            .withColumn("values", values)
            .select(
                (col("line_no") - col("header_no")).alias("sample_id"),
                regexp_extract("file_path", _FILE_NAME_PATTERN, 1).alias("dataset"),
                regexp_extract("file_path", _FILE_NAME_PATTERN, 2).alias("span"),
                F.slice("values", 1, size("values") - 1).alias("prices"),
                element_at("values", -1).alias("next_change"),
            )
        )

    return read_parquet_or_raw(spark, data, "price_windows", WINDOWS_SCHEMA, read_raw)
