"""Per-key streaming state, held in Spark's state store and updated by a caller-supplied rule.

Each batch's values are first grouped into *runs*: the ordered values of one key within a bounded range of positions.
This distributes the sort for a hot key across many tasks and lets a rule pre-aggregate each run in Spark before the
shuffle by key. ``transformWithState`` then passes each key's runs to the rule in order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import StructType

from insightmill.session import create_local_dataframe
from insightmill.storage.scratch import scratch_scope
from insightmill.streaming.feeds import Feed
from insightmill.streaming.relay import StagingStream
from insightmill.streaming.tables import AppendTable, UpsertTable

MAX_RUN_LENGTH = 50_000
MAX_BUFFERED_VALUES = 500_000

_RUN_KEY_SCHEMA = StructType().add("batch", "long").add("run", "long")


@dataclass(frozen=True)
class UpdateRule:
    """A rule for updating a key's state from its values. ``state`` is the state's DDL schema.

    ``update`` takes an ordered iterator over the key's new values (structs are passed as dicts) and the current state
    as a Row, or None for a new key. It returns the new state as a tuple, or None to delete the key.

    ``condense`` optionally pre-aggregates an array of consecutive values into a shorter array for ``update``. If
    ``is_final`` is set, a state is emitted only when it satisfies that predicate, and is then cleared.
    """

    state: str
    update: Callable[[Iterator[Any], Row | None], tuple | None]
    condense: Callable[[Column], Column] | None = None
    is_final: Callable[[Row], bool] | None = None


class _RuleProcessor(StatefulProcessor):
    """Applies an update rule to each key, spilling runs that exceed the in-memory buffer to the state store."""

    def __init__(
        self, rule: UpdateRule, runs: StructType, max_buffered_values: int
    ) -> None:
        self._update = rule.update
        self._is_final = rule.is_final
        self._held_values = max_buffered_values
        self._state_type = StructType.fromDDL(rule.state)
        self._run_type = StructType([runs["values"]])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("state", self._state_type)
        self._waiting = handle.getMapState("waiting", _RUN_KEY_SCHEMA, self._run_type)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        runs = {}
        remaining_capacity = self._held_values
        make_state_row = Row(*self._state_type.names)
        for _, batch_id, run_id, values in rows:
            remaining_capacity -= len(values)
            runs[batch_id, run_id] = values if remaining_capacity >= 0 else None
            if remaining_capacity < 0:
                self._waiting.updateValue((batch_id, run_id), (values,))

        def iter_ordered_values() -> Iterator[Any]:
            for run_key, buffered in sorted(runs.items()):
                yield from (
                    Row(run=self._waiting.getValue(run_key)[0]).asDict(True)["run"]
                    if buffered is None
                    else buffered
                )

        old_state = self._state.get()
        new_state = self._update(
            iter_ordered_values(), old_state and make_state_row(*old_state)
        )
        new_state = new_state and make_state_row(*new_state)
        if remaining_capacity < 0:
            self._waiting.clear()
        is_complete = bool(new_state and self._is_final and self._is_final(new_state))
        if new_state and not is_complete:
            self._state.update(new_state)
        elif old_state:
            self._state.clear()
        if is_complete or not self._is_final:
            yield Row(key=key[0], state=new_state)


def _group_into_runs(
    values_df: DataFrame, rule: UpdateRule, batch_id: int, run_length: int
) -> DataFrame:
    sorted_values = sort_array(collect_list(struct("position", "value")))["value"]
    runs_df = values_df.groupBy(
        "key", expr(f"position div {run_length}").alias("run")
    ).agg(sorted_values.alias("values"))
    run_values = rule.condense(col("values")) if rule.condense else col("values")
    return runs_df.select(
        "key",
        lit(batch_id).cast("long").alias("batch"),
        "run",
        run_values.alias("values"),
    )


def update_by_key(
    feed: Feed,
    extract_keyed_values: Callable[[DataFrame], DataFrame],
    key_value_schema: str,
    rule: UpdateRule,
    table_name: str,
    run_length: int = MAX_RUN_LENGTH,
    max_buffered_values: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Apply a rule to the feed and return ``key`` and the fields of each current state, or of all finalized states.

    ``extract_keyed_values`` maps a batch to ``key``, ``value`` and ``position`` columns; ``key_value_schema`` is the
    DDL for the first two. Positions are zero-based in each batch and must be unique per key. After each batch, updated
    or finalized states are written to the job's ``table_name`` table, with a null ``state`` marking a deleted key.
    """
    runs_schema = _group_into_runs(
        create_local_dataframe(feed.spark, [], f"{key_value_schema}, position bigint"),
        rule,
        0,
        run_length,
    ).schema.toNullable()
    staging_stream = StagingStream(feed, table_name, runs_schema.toDDL())
    output_schema = (
        f"key {runs_schema['key'].dataType.simpleString()}, state struct<{rule.state}>"
    )

    @scratch_scope()
    def stage_runs(batch_df: DataFrame, batch_id: int) -> None:
        staging_stream.hand_over(
            _group_into_runs(
                extract_keyed_values(batch_df), rule, batch_id, run_length
            ).to(runs_schema),
            f"batch-{batch_id}",
        )

    table_args = feed.spark, f"{feed.folder}/{table_name}", output_schema
    state_table = (
        AppendTable(*table_args) if rule.is_final else UpsertTable(*table_args, ["key"])
    )
    processor = _RuleProcessor(rule, runs_schema, max_buffered_values)
    updates_df = staging_stream.rows.groupBy("key").transformWithState(
        processor, output_schema, "Update", "None"
    )
    sink = updates_df.writeStream.outputMode("update").foreachBatch(
        state_table.append if rule.is_final else state_table.upsert
    )
    feed.run_in_stages(
        {"runs": feed.rows.writeStream.foreachBatch(stage_runs)}, {table_name: sink}
    )
    return state_table.read().filter("state IS NOT NULL").select("key", "state.*")
