"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a DataFrame out and reading it back truncates its lineage, protects against executor loss, and gives the
optimiser accurate size statistics, so a later join broadcasts it only if it is actually small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from insightmill.session import shared_setting
from insightmill.storage.files import base_name, literal, resolve_path

_PROCESS_FOLDER_NAME = f"insightmill-{uuid.uuid4().hex}"
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch scope")

# By default Parquet writes at least 100 rows per page regardless of row size, and readers load whole pages into memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_process_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="insightmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_PROCESS_FOLDER_NAME}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this process's checkpoint subfolder."""
    return f"{_get_process_folder(spark)}/{uuid.uuid4().hex}"


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    metric_exprs: dict[str, Column],
    partition_by: tuple[str, ...] = (),
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new Parquet table and return it with the metrics observed during the write."""
    observation = Observation()
    observed = (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
        if metric_exprs
        else rows
    )
    observed.write.partitionBy(*partition_by).parquet(folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))
    return table.select(*rows.columns) if partition_by else table, (
        observation.get if metric_exprs else {}
    )


def _register_table(table: DataFrame, folder: str) -> DataFrame:
    _table_folders[table] = folder
    _scope.get([]).append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, /, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` as a scratch table and compute the named aggregates in the same pass."""
    folder = new_scratch_path(rows.sparkSession)
    table, metrics = write_with_metrics(rows, folder, metric_exprs)
    return _register_table(table, folder), metrics


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` as a scratch table and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, rows=count("*"))
    return table, metrics["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table to avoid recomputation."""
    return materialize_with_metrics(rows)[0]


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int, packed: bool = False
) -> DataFrame:
    """Materialize a scratch table bucketed by ``keys``, so joins and cogroups on those keys do not shuffle it.

    Spark reads bucketing metadata only from the catalog. The DataFrame retains it, so the entry is dropped immediately.
    Set ``packed`` for large rows that are already partitioned by key; they are written without a shuffle.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(rows.sparkSession)
    table_name = f"insightmill_{base_name(folder)}"
    writer = (
        rows.write.options(**_LARGE_ROW_PARQUET_OPTIONS)
        if packed
        else rows.repartition(num_buckets, *keys).write
    )
    writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
        table_name, "parquet", path=folder
    )
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _register_table(table, folder)


def union_scratch_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union scratch tables with the same schema in a single scan, keeping the plan small for any number of tables."""
    folders = (literal(_table_folders[table]) for table in tables)
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*folders)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames that are not scratch tables are ignored."""
    for table in tables:
        if table in _table_folders:
            fs, hadoop_path = resolve_path(
                table.sparkSession, _table_folders.pop(table)
            )
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block or decorated function."""
    token = _scope.set([])
    try:
        yield
    finally:
        release(*_scope.get())
        _scope.reset(token)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable eager shuffle cleanup within the block: a query's shuffle files are deleted once its result is stored.

    Blocks in different threads may overlap; the last one to exit restores the session's setting.
    """
    return shared_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize ``compute(*args)`` and delete its intermediate scratch tables and shuffle files."""
    folder = new_scratch_path(spark)
    with shuffles_freed(spark), scratch_scope():
        table, _ = write_with_metrics(compute(*args), folder, {})
    return _register_table(table, folder)


def release_all(spark: SparkSession) -> None:
    """Delete all scratch data that this process has written to the checkpoint folder."""
    fs, hadoop_path = resolve_path(spark, _get_process_folder(spark))
    fs.delete(hadoop_path, True)
