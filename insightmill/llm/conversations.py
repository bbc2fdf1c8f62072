"""Minimum-cost repair of chat transcripts, so that user and assistant turns alternate after an optional system turn.

A conversation is split into *segments* of a few dozen turns, and each segment is repaired by running an auction
algorithm on its own lattice (``price_lattice``). Most conversations fit in one segment. In longer ones, each segment
needs its exit prices and its entry state. Both come from products of the other segments' small matrices, computed with
a tree-structured prefix scan, so a conversation of any length is distributed over as many tasks as it needs.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from insightmill.llm.expressions import bind
from insightmill.llm.price_lattice import (
    EMPTY,
    STATES,
    USER,
    UNUSABLE_TURN,
    EditCosts,
    Lattice,
    get_closing_edits,
)
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_running_totals
from insightmill.session import arrow_schema
from insightmill.storage.scratch import materialize, materialize_with_metrics

TURNS_PER_SEGMENT = 32
FAN_IN = 256
FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_CACHE_SIZE = 1 << 16
_REPORTS_PER_BATCH = 1000
_PLAN_SCHEMA = "edits: string, cost: bigint, steps: array<struct<edit: string, source: int, new_role: string>>"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_WHITESPACE_CHARS = " \t\n\v\f\r"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, audit string, repaired_sha256 string"
_VALID_ROLE_PAIRS = ("su", "ua", "au")


def _select_turns(df: DataFrame) -> DataFrame:
    """Select the four input columns, wrapping the id in a ``conversation`` struct to make the join key null-safe."""
    role, text = (
        coalesce(make_valid_utf8(name), lit("")).alias(name)
        for name in ("role", "text")
    )
    return df.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), role, text
    )


def _diagnose_turn(
    turn: Column, role: Column, text: Column, is_duplicate: Column
) -> Column:
    last_character = F.right(rtrim(text, lit(_WHITESPACE_CHARS)), lit(1))
    fault = (
        when(~text.rlike(_NON_WHITESPACE_PATTERN), "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_character.isin(*".!?"), "truncated")
    )
    return struct(
        turn.alias("turn"), role.alias("role"), text.alias("text"), fault.alias("fault")
    )


def _segment_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment. The caller must pass only short conversations."""

    def diagnose_rows(rows: Column) -> Column:
        def diagnose_row(row: Column, index: Column) -> Column:
            is_duplicate = exists(
                F.slice(rows, 1, index),
                lambda other: (other.role == row.role) & (other.text == row.text),
            )
            return _diagnose_turn(row.turn, row.role, row.text, is_duplicate)

        return transform(rows, diagnose_row)

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    return turns_df.groupBy("conversation").agg(
        bind(sorted_turns, diagnose_rows).alias("turns")
    )


def _segment_long_conversations(turns_df: DataFrame, piece_turns: int) -> DataFrame:
    """Split long conversations into segments, 0-indexed from the start (``piece``) and from the end (``behind``)."""
    distinct_df = turns_df.groupBy("conversation", "size", "turn", "role", "text").agg(
        count("*").alias("copies")
    )
    offsets_df = with_running_totals(
        distinct_df, {"stop": "copies"}, ["turn", "role", "text"], ["conversation"]
    ).withColumns({"start": col("stop") - col("copies"), "wording": sha2("text", 256)})
    first_seen_df = offsets_df.groupBy("conversation", "role", "wording").agg(
        F.min("start").alias("first")
    )
    segment_index = expr(
        f"explode(sequence(start div {piece_turns}, (stop - 1) div {piece_turns}))"
    )
    positions_sql = f"sequence(greatest(start, piece * {piece_turns}), least(stop, (piece + 1) * {piece_turns}) - 1)"
    exploded_df = join_aggregate(
        offsets_df, first_seen_df, ["conversation", "role", "wording"]
    ).withColumn("piece", segment_index)
    exploded_df = exploded_df.repartition("conversation", "piece").withColumn(
        "place", explode(expr(positions_sql))
    )
    turn = _diagnose_turn(
        col("turn"), col("role"), col("text"), col("place") > col("first")
    )
    return exploded_df.groupBy("conversation", "piece").agg(
        expr(f"(max(size) - 1) div {piece_turns} - piece").alias("behind"),
        sort_array(collect_list(struct("place", turn.alias("row"))))["row"].alias(
            "turns"
        ),
    )


def _encode_turns() -> Column:
    """Encode a segment's turns as the lattice's input string, one letter per turn."""

    def encode_turn(turn: Column) -> Column:
        initial = F.left(turn.role, lit(1))
        initial = when(initial.isin(*"sua"), initial).otherwise("o")
        fault_code = when(turn.fault == "truncated", upper(initial)).otherwise(
            UNUSABLE_TURN
        )
        return when(turn.fault.isNull(), initial).otherwise(fault_code)

    return array_join(transform("turns", encode_turn), "")


def _memoized_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that caches its results by argument values within each task."""
    arrow_type = arrow_schema(f"result {return_type}")[0].type

    @arrow_udf(return_type)
    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_func = lru_cache(_SEGMENT_CACHE_SIZE)(func)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.flatten()))
            results = [
                cached_func(*(tuple(v) if isinstance(v, list) else v for v in row))
                for row in rows
            ]
            yield pa.array(results, arrow_type)

    return lambda *args: evaluate_batches(
        struct(*(arg.alias(f"_{i}") for i, arg in enumerate(args)))
    )


def _cost_transfer_matrix(costs: EditCosts, letters: str) -> list[float]:
    """Return the min-plus matrix that maps a segment's exit prices to its entry prices."""
    return Lattice(letters, costs).crossing_costs()


def _state_transition_matrix(
    costs: EditCosts, letters: str, exit_prices: tuple[float, ...]
) -> list[float]:
    """Return the min-plus matrix that maps a segment's entry state to its exit state (one-hot: 0, else infinity)."""
    lattice = Lattice(letters, costs)
    prices = lattice.auction(exit_prices)
    exit_states = [lattice.trace(prices, entry_state)[2] for entry_state in STATES]
    return [
        0 if exit_states[entry_state] == state else math.inf
        for state in STATES
        for entry_state in STATES
    ]


def _plan_edits(
    costs: EditCosts,
    letters: str,
    entry: int,
    exit_prices: tuple[float, ...],
    last: bool,
) -> dict:
    """Return a segment's edits, their total cost, and the source turn index and new role of each edit."""
    lattice = Lattice(letters, costs)
    edits, cost, state = lattice.trace(lattice.auction(exit_prices, [entry]), entry)
    if last:
        edits = edits + get_closing_edits(state)
        cost = cost + costs.closing[state]
    steps = []
    source_index = 0
    expects_assistant = entry == USER
    for edit in edits:
        new_role = (
            ("assistant" if expects_assistant else "user") if edit in "IR" else None
        )
        steps.append((edit, None if edit == "I" else source_index, new_role))
        expects_assistant ^= (
            edit in "IR" or edit == "K" and letters[source_index] not in "sS"
        )
        source_index += edit != "I"
    return {"edits": edits, "cost": cost, "steps": steps}


def _min_plus_product(left: Column, right: Column, num_columns: int) -> Column:
    """Return the min-plus product of a square matrix over the states and a matrix with ``num_columns`` columns."""
    num_states = len(STATES)
    return transform(
        right,
        lambda _, index: least(
            *(
                left[floor(index / num_columns) * num_states + k]
                + right[k * num_columns + index % num_columns]
                for k in STATES
            )
        ),
    )


def _prefix_scan(
    matrices_df: DataFrame, initial_vector: Column, max_length: int, fan_in: int
) -> DataFrame:
    """For each ``conversation`` and ``place``, apply every earlier ``matrix`` to ``initial_vector`` to get ``vector``."""
    sorted_matrices = sort_array(collect_list(struct("place", "matrix")))[
        "matrix"
    ].alias("matrices")
    groups_df = matrices_df.groupBy(
        "conversation", expr(f"place div {fan_in}").alias("place")
    ).agg(sorted_matrices)
    if max_length > fan_in:
        groups_df = materialize(groups_df)
        remaining = F.slice("matrices", 2, fan_in)
        group_product = aggregate(
            remaining,
            col("matrices")[0],
            lambda acc, matrix: _min_plus_product(matrix, acc, len(STATES)),
        )
        parent_scan_df = _prefix_scan(
            groups_df.withColumn("matrix", group_product),
            initial_vector,
            math.ceil(max_length / fan_in),
            fan_in,
        )
        groups_df = groups_df.join(parent_scan_df, ["conversation", "place"])
    else:
        groups_df = groups_df.withColumn("vector", initial_vector)
    vectors = aggregate(
        F.slice("matrices", 1, size("matrices") - 1),
        array("vector").cast("array<array<double>>"),
        lambda acc, matrix: array_append(
            acc, _min_plus_product(matrix, element_at(acc, -1), 1)
        ),
    )
    exploded_df = groups_df.select(
        "conversation", "place", posexplode(vectors).alias("offset", "vector")
    )
    return exploded_df.selectExpr(
        "conversation", f"place * {fan_in} + offset AS place", "vector"
    )


def _add_boundary_conditions(
    segments_df: DataFrame, costs: EditCosts, max_segments: int, fan_in: int
) -> DataFrame:
    """Add each segment's ``exit_prices`` with a backward scan, then its ``entry`` state with a forward scan."""
    cost_matrix = _memoized_udf(partial(_cost_transfer_matrix, costs), "array<double>")(
        col("letters")
    )
    backward_df = segments_df.select(
        "conversation", col("behind").alias("place"), cost_matrix.alias("matrix")
    )
    prices_df = _prefix_scan(
        backward_df, lit(list(map(float, costs.closing))), max_segments, fan_in
    ).select(
        "conversation",
        col("place").alias("behind"),
        transform("vector", lambda price: price - array_min("vector")).alias(
            "exit_prices"
        ),
    )
    priced_df = materialize(
        segments_df.drop("turns").join(prices_df, ["conversation", "behind"])
    )
    transition_matrix = _memoized_udf(
        partial(_state_transition_matrix, costs), "array<double>"
    )(col("letters"), col("exit_prices"))
    forward_df = priced_df.select(
        "conversation", col("piece").alias("place"), transition_matrix.alias("matrix")
    )
    initial_state = lit([0.0 if state == EMPTY else math.inf for state in STATES])
    entry_states_df = _prefix_scan(forward_df, initial_state, max_segments, fan_in)
    entry_states_df = entry_states_df.selectExpr(
        "conversation", "place AS piece", "int(array_position(vector, 0D) - 1) AS entry"
    )
    join_keys = ["conversation", "piece"]
    return segments_df.join(
        priced_df.select(*join_keys, "exit_prices").join(entry_states_df, join_keys),
        join_keys,
    )


def repair_conversations(
    df: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_turns: int = TURNS_PER_SEGMENT,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Diagnose and repair turns (``conv_id``, ``turn``, ``role``, ``text``), returning one row per segment (``piece``).

    ``turns`` holds the segment's input with each turn's first ``fault``: ``blank``, ``duplicate`` (same role and text
    as an earlier turn) or ``truncated`` (no closing ``.``, ``!`` or ``?``). ``edits`` is the edit script (Delete,
    Insert, Keep, Rerole), ``cost`` is its total cost, and ``repaired`` holds the resulting turns. Blank and duplicate
    turns are always deleted. Roles are identified by their first letter. Ties in cost are broken by choosing the
    lexicographically smallest edit script.

    Turns are ordered by ``turn`` (nulls first), then role, then text; a repeated row counts as a duplicate. Null roles
    and texts are treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    Empty input gives empty output. ``piece_turns`` and ``fan_in`` limit how much of one conversation a task holds and
    never change the repair.
    """
    turns_df = _select_turns(df)
    long_sizes_df = (
        turns_df.groupBy("conversation")
        .agg(count("*").alias("size"))
        .filter(col("size") > piece_turns)
    )
    long_sizes_df, metrics = materialize_with_metrics(
        long_sizes_df, longest=F.max("size")
    )
    short_turns_df = (
        turns_df.join(long_sizes_df, "conversation", "left_anti")
        if metrics["longest"]
        else turns_df
    )
    boundary_columns = {
        "entry": lit(EMPTY),
        "exit_prices": lit(list(map(float, costs.closing))),
    }
    segments_df = _segment_short_conversations(short_turns_df).withColumns(
        {
            "piece": lit(0),
            "behind": lit(0),
            "letters": _encode_turns(),
            **boundary_columns,
        }
    )
    if metrics["longest"]:
        long_segments_df = materialize(
            _segment_long_conversations(
                turns_df.join(long_sizes_df, "conversation"), piece_turns
            ).withColumn("letters", _encode_turns())
        )
        segments_df = segments_df.unionByName(
            _add_boundary_conditions(
                long_segments_df,
                costs,
                math.ceil(metrics["longest"] / piece_turns),
                fan_in,
            )
        )

    def apply_edit(step: Column) -> Column:
        turn = get("turns", step.source)
        role = coalesce(step.new_role, turn.role)
        text = coalesce(turn.text, lit(""))
        return struct(
            step.edit.alias("edit"),
            turn.turn.alias("turn"),
            role.alias("role"),
            text.alias("text"),
        )

    plan_udf = _memoized_udf(partial(_plan_edits, costs), f"struct<{_PLAN_SCHEMA}>")
    planned_df = segments_df.withColumn(
        "plan", plan_udf(*map(expr, ("letters", "entry", "exit_prices", "behind = 0")))
    )
    return planned_df.select(
        "conversation.conv_id",
        col("piece").cast("long"),
        "turns",
        "plan.edits",
        "plan.cost",
        transform(
            F.filter("plan.steps", lambda step: step.edit != "D"), apply_edit
        ).alias("repaired"),
    )


def get_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` to one row per turn; ``piece`` and ``place`` give the order."""
    turns_df = repairs_df.select(
        "conv_id", "piece", posexplode("repaired").alias("place", "row")
    )
    return turns_df.select("conv_id", "piece", "place", "row.*")


def _summarize_conversation(segments: Iterator[dict]) -> dict:
    """Aggregate a conversation's segments in one pass, including gaps and illegal transitions at their boundaries."""
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    edits = bytearray()
    checksum = hashlib.sha256()
    separator = b""
    previous = None
    for segment in segments:
        for name in _COUNT_COLUMNS:
            counts[name] += segment[name]
        if previous:
            counts["illegal"] += (
                previous["last_initial"] + segment["first_initial"]
                not in _VALID_ROLE_PAIRS
            )
            if previous["last_turn"] is not None:
                counts["gaps"] += max(
                    segment["first_turn"] - previous["last_turn"] - 1, 0
                )
        if segment["transcript"]:
            checksum.update(separator + segment["transcript"])
            separator = b"\n"
        edits += segment["edits"].encode()
        previous = segment
    counts["gaps"] = min(int(counts["gaps"]), (1 << 63) - 1)
    return counts | {"audit": edits.decode(), "repaired_sha256": checksum.hexdigest()}


def build_repair_report(repairs_df: DataFrame) -> DataFrame:
    """Summarize the faults and edits from ``repair_conversations``, one row per conversation.

    The report counts missing turn numbers (``gaps``, capped at 2^63 - 1), turns with each fault and ``illegal`` role
    transitions, and includes the ``cost``, the full edit script (``audit``) and the SHA-256 of the repaired
    ``role:text`` lines. The checksum must be computed sequentially, so a conversation's segments are streamed through
    a single task, which keeps only their edits in memory.
    """
    schema = f"conv_id {repairs_df.schema['conv_id'].dataType.simpleString()}, {_REPORT_SCHEMA}"
    batch_schema = arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        reports = (
            {"conv_id": conv_id} | _summarize_conversation(group)
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        while chunk := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, batch_schema)

    def zip_adjacent(
        values: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        num_pairs = size("turns") - 1
        return zip_with(
            F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), combine
        )

    turn_numbers = col("turns.turn").cast("array<decimal(20)>")
    initials = transform("turns.role", lambda role: F.left(role, lit(1)))
    gaps = zip_adjacent(
        turn_numbers,
        lambda current, following: greatest(following - current - 1, lit(0)),
    )
    is_illegal = zip_adjacent(
        initials,
        lambda current, following: ~concat(current, following).isin(*_VALID_ROLE_PAIRS),
    )
    lines = transform("repaired", lambda turn: concat_ws(":", turn.role, turn.text))
    zero = lit(0).cast("decimal(38)")
    segments_df = repairs_df.select(
        "conv_id",
        "piece",
        aggregate(gaps, zero, lambda acc, gap: acc + gap).alias("gaps"),
        *(
            expr(f"size(filter(turns, turn -> turn.fault = '{name}'))").alias(name)
            for name in FAULTS
        ),
        size(array_remove(is_illegal, False)).alias("illegal"),
        "cost",
        "edits",
        array_join(lines, "\n").cast("binary").alias("transcript"),
        *(
            element_at(initials, index).alias(f"{prefix}_initial")
            for prefix, index in (("first", 1), ("last", -1))
        ),
        *(
            element_at("turns.turn", index).alias(f"{prefix}_turn")
            for prefix, index in (("first", 1), ("last", -1))
        ),
    )
    return (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(summarize_partition, schema)
    )
