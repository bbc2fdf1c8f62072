"""Input sources and query lifecycle management for streaming jobs."""

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lpad, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from insightmill.operators.ordering import with_row_number
from insightmill.session import create_isolated_session, compute_task_count
from insightmill.storage import files
from insightmill.storage.scratch import new_scratch_path

REPLAY_BATCHES = 3
REPLAY_BYTES_PER_TASK = 128 << 20

# Keyed state has no TTL, so store it off-heap in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Live:
    """Configuration for a live source: a directory of incoming Parquet files or ``kafka://host:port/topic``.

    The job triggers a micro-batch every ``interval`` seconds and stops after ``run_time`` seconds. If ``run_time`` is
    0, it stops after processing the available data. Each batch reads at most ``batch_bytes`` of files, oldest first, or
    ``batch_messages`` Kafka messages; any remaining backlog is left for later batches.
    """

    source: str
    interval: float = 10
    run_time: float = 100
    batch_bytes: int = 16 << 30
    batch_messages: int = 50_000_000


def json_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Parse each Kafka message value as a JSON object with the given schema."""
    return messages.select(
        from_json(col("value").cast("string"), schema).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class InputSpec:
    """An input's schema, stored table reader, Kafka decoder and optional sort column for replays."""

    schema: str
    read_stored: Callable[[SparkSession, str], DataFrame]
    decode: Callable[[DataFrame, str], DataFrame] = json_messages
    order_by: str | None = None


class Feed:
    """A live or replayed input stream, exposed as ``rows``, for a job that stores its state in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        kind: InputSpec,
        data: str,
        output: str | None,
        live: Live | None,
        num_batches: int = REPLAY_BATCHES,
    ):
        self.spark = spark
        self.live = live
        self.folder = output or new_scratch_path(spark)
        self._session = create_isolated_session(spark, STATE_STORE_CONF)
        self._inbox = f"{self.folder}/replay/inbox"
        if live and live.source.startswith("kafka://"):
            kafka_url = urlsplit(live.source)
            options = {
                "kafka.bootstrap.servers": kafka_url.netloc,
                "subscribe": kafka_url.path.strip("/"),
            }
            options |= {
                "startingOffsets": "earliest",
                "maxOffsetsPerTrigger": live.batch_messages,
            }
            messages = (
                self._session.readStream.format("kafka").options(**options).load()
            )
            self.rows = kind.decode(messages, kind.schema)
            return
        if not live:
            self._staged = self._stage(kind, data, num_batches)
            files.make_folder(spark, self._inbox)
        rate_limit_options = {"maxBytesPerTrigger": live.batch_bytes} if live else {}
        self.rows = self.follow(
            live.source if live else self._inbox, kind.schema, **rate_limit_options
        )

    def follow(self, path: str, schema: str, **options: object) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files under ``path``, including subdirectories."""
        return (
            self._session.readStream.schema(schema)
            .options(recursiveFileLookup=True, **options)
            .parquet(path)
        )

    def _stage(self, kind: InputSpec, data: str, num_batches: int) -> str:
        """Stage the stored table partitioned by replay batch, reusing a previous run's output if it exists."""
        if staged_paths := files.list_completed_folders(
            self.spark, f"{self.folder}/replay", "staged-*"
        ):
            return staged_paths[0]
        source_df = kind.read_stored(self.spark, data)
        if kind.order_by:
            size = max(source_df.count(), num_batches)
            batched_df = with_row_number(
                source_df, "batch", [kind.order_by]
            ).withColumn("batch", expr(f"batch * {num_batches} div {size}"))
        else:
            batched_df = source_df.withColumn(
                "batch", pmod(xxhash64(*source_df.columns), num_batches)
            )
        staging_path = files.next_numbered_path(
            self.spark, f"{self.folder}/replay", "staged"
        )
        batched_df.withColumn("batch", lpad("batch", 6, "0")).write.partitionBy(
            "batch"
        ).parquet(staging_path)
        return staging_path

    @contextmanager
    def _started(
        self, sinks: dict[str, DataStreamWriter], **trigger_options: object
    ) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            for name, sink in sinks.items():
                queries.append(
                    sink.trigger(**trigger_options).start(
                        checkpointLocation=f"{self.folder}/checkpoints/{name}"
                    )
                )
                stack.callback(queries[-1].stop)
            yield queries

    def drain(self, *stages: dict[str, DataStreamWriter]) -> None:
        """Run the stages sequentially, each until its sinks have processed all available data."""
        for sinks in stages:
            with self._started(sinks, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()

    def _run_for_a_time(
        self,
        first: dict[str, DataStreamWriter],
        *downstream: dict[str, DataStreamWriter],
    ) -> None:
        deadline = time.monotonic() + self.live.run_time
        with self._started(
            reduce(or_, downstream, first),
            processingTime=f"{self.live.interval} seconds",
        ) as queries:
            while time.monotonic() < deadline and not any(
                query.awaitTermination(_POLL_SECONDS) for query in queries
            ):
                pass
            for query in queries[: len(first)]:
                previous_progress = query.lastProgress
                while query.status["isTriggerActive"] and str(
                    query.lastProgress
                ) == str(previous_progress):
                    query.awaitTermination(_POLL_SECONDS)
                query.stop()
            for query in queries[len(first) :]:
                query.processAllAvailable()

    def run(self, **sinks: DataStreamWriter) -> None:
        """Run each named sink from its own checkpoint, letting in-flight batches finish before stopping.

        A replay delivers one batch at a time and restarts the queries for each, which preserves batch boundaries and
        order on any file system.
        """
        self.run_in_stages(sinks)

    def run_in_stages(self, *stages: dict[str, DataStreamWriter]) -> None:
        """Like ``run``, but each stage consumes the previous stage's output and drains it before stopping."""
        if self.live:
            (self._run_for_a_time if self.live.run_time else self.drain)(*stages)
            return
        # The number of state partitions is fixed once a query starts, so derive it from the replay's input size.
        num_partitions = compute_task_count(
            self.spark,
            files.total_bytes(self.spark, f"{self.folder}/replay"),
            REPLAY_BYTES_PER_TASK,
        )
        self._session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        if files.glob_paths(self.spark, self._inbox, "*"):
            self.drain(*stages)
        for batch_path in files.glob_paths(self.spark, self._staged, "batch=*"):
            files.move(
                self.spark, batch_path, f"{self._inbox}/{files.base_name(batch_path)}"
            )
            self.drain(*stages)
