"""Test join-based community detection (move proposals, queues and plan) against a pure-Python reference."""

import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from insightmill.operators.segments.lookalikes import (
    LOOKALIKES_PER_POINT,
    find_lookalikes,
)
from insightmill.plans import segments
from insightmill.session import create_local_dataframe
from insightmill.storage.runs import get_latest_run
from tests.brute_force import modularity
from tests.support import collect_tuples, read_output_lines
from tests.test_segments import (
    assert_modularity_near_baseline,
    load_friendship_weights,
    group_by_segment,
)


def spark_xxhash64(*values):
    """Compute Spark's ``xxhash64`` for the given bigint values."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(struct.pack("<q", value), digest)
    return digest - (digest >> 63 << 64)


def reference_two_phase_segments(weights):
    """Assign segments from edge weights alone in 16 two-round sweeps, processing proposed moves sequentially."""
    degrees = {
        vertex: sum(neighbours.values()) for vertex, neighbours in weights.items()
    }
    segment_of = {vertex: vertex for vertex in weights}
    last_move_round = dict.fromkeys(weights, -1)
    total_degree = sum(degrees.values())

    def modularity_gain(vertex, link_weight, degree_sum):
        return (
            link_weight - degrees[vertex] * degree_sum / total_degree
        ) / total_degree

    for round_index in range(32):
        sizes, degree_sums, proposals = Counter(segment_of.values()), Counter(), []
        for vertex, segment in segment_of.items():
            degree_sums[segment] += degrees[vertex]
        for vertex, source in segment_of.items():
            link_weights = Counter({source: 0})
            for neighbour, weight in weights[vertex].items():
                link_weights[segment_of[neighbour]] += weight
            loss, target = min(
                (-modularity_gain(vertex, link_weight, degree_sums[segment]), segment)
                for segment, link_weight in link_weights.items()
            )
            if (
                loss < 0
                and target != source
                and last_move_round[vertex] < round_index - round_index % 2
            ):
                proposals.append(
                    (
                        sizes[source] > 1,
                        last_move_round[vertex],
                        spark_xxhash64(0, vertex, round_index),
                        vertex,
                        target,
                        link_weights,
                    )
                )
        is_target, queued_degree = {}, defaultdict(int)
        for *_, vertex, target, link_weights in sorted(proposals):
            source = segment_of[vertex]
            move_gain = modularity_gain(
                vertex,
                link_weights[target],
                degree_sums[target] + queued_degree[target],
            )
            stay_gain = modularity_gain(
                vertex,
                link_weights[source],
                degree_sums[source] - queued_degree[source],
            )
            compatible_segments = [
                segment
                for segment in (source, target)
                if is_target.setdefault(segment, segment == target)
                == (segment == target)
            ]
            for compatible_segment in compatible_segments:
                queued_degree[compatible_segment] += degrees[vertex]
            if (
                len(compatible_segments) == 2
                and move_gain > 0
                and move_gain >= stay_gain
            ):
                segment_of[vertex], last_move_round[vertex] = target, round_index
    return segment_of


def test_friendship_segments_match_reference_and_approach_sequential_modularity(
    spark, sample, tmp_path
):
    actual = dict(
        collect_tuples(segments.friendship_segments(spark, sample, str(tmp_path)))
    )
    friends = load_friendship_weights(sample)
    groups = group_by_segment(actual)
    run = get_latest_run(spark, str(tmp_path))
    assert list(groups.values()) == list(
        group_by_segment(reference_two_phase_segments(friends)).values()
    )
    assert all(segment == group[0] for segment, group in groups.items())
    assert_modularity_near_baseline(friends, actual, 0.9)
    assert run.figures["segments"] == len(groups)
    assert run.figures["modularity"] == pytest.approx(modularity(friends, actual))
    assert read_output_lines(run.path("communities")) == [
        ",".join(map(str, group)) for group in groups.values()
    ]


def test_lookalikes_are_balanced_across_duplicate_vectors(spark):
    points_df = create_local_dataframe(
        spark,
        [(i, [i % 2, 1.0 - i % 2]) for i in range(400)],
        "id bigint, vector array<float>",
    )
    pairs = collect_tuples(find_lookalikes(points_df, 400, 100, 0))
    assert Counter(point_id for point_id, _ in pairs) == dict.fromkeys(
        range(400), LOOKALIKES_PER_POINT
    )
    assert all(
        point_id != neighbour_id and point_id % 2 == neighbour_id % 2
        for point_id, neighbour_id in pairs
    )
    assert (
        max(Counter(neighbour_id for _, neighbour_id in pairs).values())
        <= 2 * LOOKALIKES_PER_POINT
    )
