"""Simulate how fast a message spreads through a network from a few seed vertices.

Each arc gets a bitmask of the steps at which it would transmit the message; any randomness is confined to these masks.
The simulation is then an earliest-arrival search with one join per hop, in which only frontier vertices send.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from insightmill.functions.numbers import seeded_hash, seeded_uniform
from insightmill.session import create_local_dataframe
from insightmill.storage.scratch import materialize, materialize_with_metrics, release

STEPS = 16
INTRA_SEGMENT_PREFERENCE = 0.7
TRANSMISSION_PROBABILITY = 0.75


def _validate_steps(steps: int) -> None:
    if not 1 <= steps <= 62:
        raise ValueError("steps must lie between 1 and 62")


def _random_step_mask(key: Column, probability: float, steps: int) -> Column:
    """Build a bitmask in which the bit for each step after the first is set with the given probability."""
    bits = (
        when(seeded_uniform(step, key) < probability, 1 << step).otherwise(0)
        for step in range(2, steps + 1)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, lit(0).cast("long"))


def _compute_earliest_arrivals(arcs: DataFrame, seed_vertices: DataFrame) -> DataFrame:
    """Find the earliest arrival ``step`` per ``method`` and ``id``; ``mask`` bit ``t`` enables an arc at step ``t``."""
    state = seed_vertices.selectExpr("method", "id", "1 AS step", "true AS fresh")
    frontier_size = 1
    while frontier_size:
        frontier = state.filter("fresh").selectExpr("method", "id AS src", "step")
        frontier_arcs = arcs.join(frontier, ["method", "src"]).selectExpr(
            "*", "shiftright(mask, step + 1) AS later"
        )
        messages = frontier_arcs.filter("later != 0").selectExpr(
            "method", "dst AS id", "step + bit_count(later ^ (later - 1)) AS offer"
        )
        merged = (
            state.unionByName(messages, allowMissingColumns=True)
            .groupBy("method", "id")
            .agg(
                expr("least(min(step), min(offer)) AS step"),
                F.min("step").alias("known"),
            )
            .selectExpr("method", "id", "step", "NOT step <=> known AS fresh")
        )
        previous_state, (state, metrics) = state, materialize_with_metrics(
            merged, fresh=count_if("fresh")
        )
        frontier_size = metrics["fresh"]
        release(previous_state)
    return state


def _count_reached_by_step(
    arrivals: DataFrame, methods: Sequence[str], steps: int
) -> DataFrame:
    """Count ``newly_reached`` and cumulative ``reached`` vertices for every method and step."""
    zero_rows = [(method, 1, 0) for method in methods]
    zero_counts = create_local_dataframe(
        arrivals.sparkSession, zero_rows, "method string, since int, count bigint"
    )
    return (
        arrivals.groupBy("method", col("step").alias("since"))
        .count()
        .unionByName(zero_counts)
        .withColumn("step", explode(sequence("since", lit(steps))))
        .groupBy("method", "step")
        .agg(
            expr("sum(if(since = step, count, 0)) AS newly_reached"),
            F.sum("count").alias("reached"),
        )
    )


def simulate_deterministic_spread(
    arcs: DataFrame, segments: DataFrame, steps: int = STEPS
) -> DataFrame:
    """Count vertices reached per ``step`` when each segment's lowest ``id`` is seeded and all arcs always transmit."""
    _validate_steps(steps)
    seed_vertices = (
        segments.groupBy("segment")
        .agg(F.min("id").alias("id"))
        .withColumn("method", lit("certain"))
    )
    active_arcs = arcs.selectExpr(
        "'certain' AS method", "src", "dst", f"{(2 << steps) - 1}L AS mask"
    )
    return _count_reached_by_step(
        _compute_earliest_arrivals(active_arcs, seed_vertices), ["certain"], steps
    ).drop("method")


def simulate_campaign_spread(
    arcs: DataFrame,
    segments: DataFrame,
    methods: Sequence[str],
    steps: int = STEPS,
    intra_segment_preference: float = INTRA_SEGMENT_PREFERENCE,
    transmission_probability: float = TRANSMISSION_PROBABILITY,
    seed: int = 0,
) -> DataFrame:
    """Simulate coverage per step for several segmentations (``method``, ``id``, ``segment``) at once.

    One random member per segment is seeded. At each later step, every reached member targets friends either inside
    their segment (``intra_segment_preference``) or outside it, and reaches each with ``transmission_probability``.
    """
    _validate_steps(steps)
    intra_segment_mask = _random_step_mask(
        seeded_hash(seed, "method", "id"), intra_segment_preference, steps
    )
    senders = segments.select(
        "method",
        col("id").alias("src"),
        col("segment").alias("home"),
        intra_segment_mask.alias("inward"),
    )
    arcs = arcs.join(senders, "src").join(
        segments.withColumnRenamed("id", "dst"), ["method", "dst"]
    )
    targeting_mask = when(col("home") == col("segment"), col("inward")).otherwise(
        bitwise_not("inward")
    )
    mask = targeting_mask.bitwiseAND(
        _random_step_mask(
            seeded_hash(seed, "method", "src", "dst"), transmission_probability, steps
        )
    )
    seed_vertex_id = min_by("id", seeded_hash(seed, "method", "id")).alias("id")
    seed_vertices = materialize(
        segments.groupBy("method", "segment").agg(
            seed_vertex_id, count("*").alias("size")
        )
    )
    method_totals = seed_vertices.groupBy("method").agg(
        F.sum("size").alias("population"), count("*").alias("group_count")
    )
    arrivals = _compute_earliest_arrivals(
        materialize(arcs.select("method", "src", "dst", mask.alias("mask"))),
        seed_vertices,
    )
    series = (
        _count_reached_by_step(arrivals, methods, steps)
        .join(method_totals, "method", "left")
        .fillna(0, ["population", "group_count"])
    )
    return series.select(
        "method",
        "step",
        "population",
        "group_count",
        "reached",
        try_divide("reached", "population").alias("coverage"),
    )
