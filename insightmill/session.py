"""SparkSession setup, and helpers for sizing tasks and running steps concurrently."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Enlarge the codegen cache because iterative jobs repeatedly compile the same few dozen plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.Lock()
_previous_settings: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)


def build_session(
    name: str = "insightmill", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; the launcher sets master, memory and checkpoint directory."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def shared_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Like ``setting``, but safe for concurrent threads that set the same value; the last to exit restores it."""
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(key, previous_values.pop())


def create_isolated_session(
    spark: SparkSession, overrides: dict[str, object]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, without affecting concurrent jobs."""
    session = spark.newSession()
    defaults = spark.sparkContext.getConf()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if defaults.get(key) != value
    }
    for key, value in (inherited_conf | overrides).items():
        if key in overrides or session.conf.isModifiable(key):
            session.conf.set(key, str(value))
    return session


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan so that no tasks need to run."""
    pa_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that targets ``rows_per_task`` rows each, with at least one task per core."""
    return max(get_core_count(spark), math.ceil(row_count / rows_per_task))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
