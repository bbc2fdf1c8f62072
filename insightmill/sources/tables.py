"""Read a table from Parquet, falling back to its raw export."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from insightmill.session import get_core_count
from insightmill.storage import files

# Parquet is split by row groups, so a file of up to this size is usually read by a single task.
_ROW_GROUP_BYTES = 128 << 20


def read_parquet_or_raw(
    spark: SparkSession,
    data: str,
    name: str,
    schema: str,
    read_raw: Callable[[], DataFrame],
    repartition_by: str | None = None,
) -> DataFrame:
    """Read ``data/name.parquet`` if it exists, otherwise the raw files, using ``schema``.

    For tables that are expensive to process per row, set ``repartition_by`` to a unique column. A Parquet table smaller
    than one row group is repartitioned by it across all cores; larger ones already read in parallel and are not shuffled.
    """
    path = f"{data}/{name}.parquet"
    if not files.exists(spark, path):
        return read_raw().select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(schema)
            )
        )
    table = spark.read.schema(schema).parquet(files.literal(path))
    if repartition_by and files.total_bytes(spark, path) < _ROW_GROUP_BYTES:
        return table.repartition(get_core_count(spark), repartition_by)
    return table
