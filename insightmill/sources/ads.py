"""Readers for advertiser bids and the search query log.

Raw format: ``ad_bids.csv`` (a header, then advertiser, keyword, bid, budget) and ``ad_queries.txt`` (one query per
line, in arrival order). Either may be a folder partitioned into ``market_id=N`` subfolders; unpartitioned files default
to market 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract

from insightmill.sources.lines import add_file_row_number, read_numbered_lines, read_csv
from insightmill.sources.tables import read_parquet_or_raw

BID_FIELDS = (
    "advertiser_id bigint, keyword string, bid decimal(12,2), budget decimal(12,2)"
)
BIDS_SCHEMA = f"line_no bigint, market_id bigint, {BID_FIELDS}"
QUERIES_SCHEMA = "query_no bigint, market_id bigint, query_text string"


def _market_id_from_path() -> Column:
    return coalesce(
        regexp_extract("file_path", r"/market_id=(-?\d+)/", 1).try_cast("bigint"),
        lit(1),
    )


def read_bids(spark: SparkSession, data: str) -> DataFrame:
    """Read the bids table. Empty budgets are read as null."""

    def read_raw() -> DataFrame:
        bids = add_file_row_number(
            read_csv(spark, f"{data}/ad_bids.csv", BID_FIELDS, header=True)
        )
        return bids.withColumn("market_id", _market_id_from_path())

    return read_parquet_or_raw(spark, data, "ad_bids", BIDS_SCHEMA, read_raw)


def read_queries(spark: SparkSession, data: str) -> DataFrame:
    """Read the search query log."""

    def read_raw() -> DataFrame:
        lines = read_numbered_lines(spark, f"{data}/ad_queries.txt").withColumn(
            "market_id", _market_id_from_path()
        )
        return lines.withColumnsRenamed({"line_no": "query_no", "value": "query_text"})

    return read_parquet_or_raw(spark, data, "ad_queries", QUERIES_SCHEMA, read_raw)
