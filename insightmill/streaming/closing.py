"""Event-time tumbling windows that are emitted once on close and then evicted from state.

A window closes at the first row whose event time is at least ``delay`` past the window end. Spark's watermark advances
only between micro-batches, so relying on it alone would make results depend on batch boundaries, and it silently drops
late rows. Each row is therefore first checked against the maximum event time of all preceding rows. Late rows go to a
separate table, and partial sums of the on-time rows feed a watermarked aggregation that emits and evicts the windows.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)

from insightmill.operators.ordering import with_running_max
from insightmill.session import run_concurrently, create_local_dataframe
from insightmill.storage.scratch import scratch_scope
from insightmill.streaming.feeds import Feed
from insightmill.streaming.relay import StagingStream
from insightmill.streaming.tables import AppendTable

_MICROS_PER_SECOND = 1_000_000
# Spark's watermark starts at 1970, so the aggregation shifts event times forward by this many seconds (over 3,000 years).
_HEADROOM = 10**11
# Sentinel in microseconds, later than any real event time.
_MAX_EVENT_TIME = 10**18
_END_MARKER = "end"


@dataclass(frozen=True)
class WindowSpec:
    """Epoch-aligned tumbling windows of ``seconds`` over the ``time`` column; the ``order`` column gives arrival order."""

    time: str
    order: str
    seconds: int
    delay: int

    def __post_init__(self) -> None:
        if self.seconds < 1 or self.delay < 0:
            raise ValueError(
                "windows need a positive length and a delay that is not negative"
            )

    def start(self) -> Column:
        """Return the start of a row's window, in epoch microseconds."""
        return unix_micros(self.time) - pmod(
            unix_micros(self.time), self.seconds * _MICROS_PER_SECOND
        )

    def closing_time(self) -> Column:
        """Return the event time at which a row's window closes, in epoch microseconds."""
        return self.start() + (self.seconds + self.delay) * _MICROS_PER_SECOND


def _aggregate_with_watermark(
    partial_sums: DataFrame, window_spec: WindowSpec
) -> DataFrame:
    """Aggregate ``partial_sums`` into watermarked windows, using ``latest`` as the event time."""
    shift_micros = (
        _HEADROOM // window_spec.seconds * window_spec.seconds * _MICROS_PER_SECOND
    )
    sum_cols = [name for name in partial_sums.columns if name != "latest"]
    return (
        partial_sums.withColumn(
            "latest", timestamp_micros(col("latest") + shift_micros)
        )
        .withWatermark("latest", f"{window_spec.delay} seconds")
        .groupBy(window("latest", f"{window_spec.seconds} seconds"))
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            timestamp_micros(unix_micros("window.start") - shift_micros).alias(
                "window_start"
            ),
            *sum_cols,
        )
    )


def count_in_watermarked_windows(
    feed: Feed,
    window_spec: WindowSpec,
    conditions: dict[str, Column],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ends: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run the feed and return the ``windows`` and ``late_rows`` tables, both with a ``window_start`` column.

    For each closed window with on-time rows, counts the rows from ``transform`` that match each of ``conditions``. Rows
    with a null event time are dropped. Set ``ends`` at the end of the stream to permanently close all open windows.
    """
    schema = ", ".join(f"{name} bigint" for name in conditions)
    staging = StagingStream(feed, "sums", f"latest bigint, {schema}")
    max_event_times = AppendTable(feed.spark, f"{feed.folder}/clock", "latest bigint")
    windows = AppendTable(
        feed.spark, f"{feed.folder}/windows", f"window_start timestamp, {schema}"
    )
    late_rows = AppendTable(
        feed.spark, f"{feed.folder}/late_rows", feed.rows.schema.toDDL()
    )

    @scratch_scope()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_max = (
            _MAX_EVENT_TIME
            if staging.has(_END_MARKER)
            else max_event_times.last_batch(before=batch_id)
            .agg(F.max("latest"))
            .first()[0]
        )
        timestamped = batch.filter(col(window_spec.time).isNotNull())
        events, current_max = with_running_max(
            timestamped,
            "_clock",
            unix_micros(window_spec.time),
            [window_spec.order],
            previous_max,
        )
        is_late = col("_clock") >= window_spec.closing_time()
        count_exprs = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        partial_sums = transform(events.filter(~is_late)).groupBy(
            window_spec.start().alias("_start")
        )
        partial_sums = partial_sums.agg(
            F.max(unix_micros(window_spec.time)).alias("latest"), *count_exprs
        ).drop("_start")
        run_concurrently(
            batch.sparkSession,
            lambda: late_rows.append(events.filter(is_late).drop("_clock"), batch_id),
            lambda: max_event_times.append(
                create_local_dataframe(
                    feed.spark, [(current_max,)], max_event_times.schema
                ),
                batch_id,
            ),
            lambda: staging.hand_over(partial_sums, f"batch-{batch_id}"),
        )

    closed_windows = _aggregate_with_watermark(staging.rows, window_spec)
    output_writers = {
        "windows": closed_windows.writeStream.outputMode("append").foreachBatch(
            windows.append
        )
    }
    if staging.has("batch-0"):
        # After a restart, Spark needs new input before it emits windows that closed just before shutdown.
        staging.hand_over(
            create_local_dataframe(feed.spark, [], max_event_times.schema),
            f"restart-{uuid.uuid4().hex}",
        )
    feed.run_in_stages(
        {"judging": feed.rows.writeStream.foreachBatch(process_batch)}, output_writers
    )
    if ends:
        staging.hand_over(
            create_local_dataframe(
                feed.spark, [(_MAX_EVENT_TIME,)], max_event_times.schema
            ),
            _END_MARKER,
        )
        feed.drain(output_writers)
    return windows.read(), late_rows.read().withColumn(
        "window_start", timestamp_micros(window_spec.start())
    )
