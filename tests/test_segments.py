"""Test community detection, clustering, lookalikes and campaigns against brute-force references and invariants."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from insightmill.functions.matrices import to_list_array, normalize_rows
from insightmill.operators import clustering
from insightmill.operators.neighbours import find_nearest_neighbours
from insightmill.operators.segments.network import build_member_network
from insightmill.plans import segments
from insightmill.sources.graphs import read_edges
from insightmill.sources.members import (
    read_communities,
    read_members,
    write_communities,
)
from insightmill.storage.runs import get_latest_run
from tests.brute_force import (
    sequential_blended_segments,
    bfs_distances,
    modularity,
    build_adjacency,
    sequential_modularity_segments,
    normalize_traits,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_tuples,
    write_files,
    read_output_lines,
)


def load_friendship_weights(data_dir):
    graph = build_adjacency(read_input_rows(data_dir, "friend_edges"))
    members = {row[0] for row in read_input_rows(data_dir, "member_traits")}
    return {
        member: dict.fromkeys(graph.get(member, set()) & members, 1)
        for member in members
    }


def group_by_segment(segment_of):
    groups = defaultdict(list)
    for member, segment in sorted(segment_of.items()):
        groups[segment].append(member)
    return groups


def mean_pair_cosine(groups, unit_vectors):
    group_vectors = [
        [unit_vectors[member] for member in group if member in unit_vectors]
        for group in groups
    ]
    total = sum(
        np.square(np.sum(vectors, axis=0)).sum() - len(vectors)
        for vectors in group_vectors
    )
    return total / sum(len(group) * (len(group) - 1) for group in groups)


def assert_modularity_near_baseline(weights, segment_of, min_ratio):
    assert all(
        set(group) <= bfs_distances(weights, segment).keys()
        for segment, group in group_by_segment(segment_of).items()
    )
    baseline = modularity(weights, sequential_modularity_segments(weights))
    assert modularity(weights, segment_of) >= baseline - (1 - min_ratio) * abs(baseline)


def count_merges(segment_of):
    return len(segment_of) - len(set(segment_of.values()))


def generate_one_hot_traits(num_rows):
    """Generate one-hot encodings of six categorical features, each with a skewed distribution over eight values."""
    weights = 1 / np.arange(1, 9)
    return np.eye(8)[
        np.random.default_rng(0).choice(8, (num_rows, 6), p=weights / weights.sum())
    ].reshape(num_rows, 48)


def load_network(spark, data_dir):
    return build_member_network(
        read_members(spark, data_dir), read_edges(spark, data_dir)
    )


def test_market_segments(spark, sample, tmp_path):
    rows = collect_tuples(segments.market_segments(spark, sample, str(tmp_path)))
    friends = load_friendship_weights(sample)
    unit_vectors = normalize_traits(read_input_rows(sample, "member_traits"))
    run = get_latest_run(spark, str(tmp_path))
    assert len(rows) == 3 * len(friends) and run.figures["unusable_traits"] == len(
        friends
    ) - len(unit_vectors)
    for alpha_pct in (0, 50, 100):
        segment_of = {
            member: segment for alpha, member, segment in rows if alpha == alpha_pct
        }
        groups = group_by_segment(segment_of)
        assert segment_of.keys() == friends.keys() and all(
            segment == group[0] for segment, group in groups.items()
        )
        assert read_output_lines(run.path(f"communities_{alpha_pct}")) == [
            ",".join(map(str, g)) for g in groups.values()
        ]
        assert (
            dict(collect_tuples(run.read_table(f"regrouped_{alpha_pct}"))).keys()
            == groups.keys()
        )
        if alpha_pct == 100:
            assert_modularity_near_baseline(friends, segment_of, 0.9)
        else:
            assert mean_pair_cosine(
                groups.values(), unit_vectors
            ) > 1.2 * mean_pair_cosine([list(unit_vectors)], unit_vectors)


def test_merge_counts_approximate_sequential_baseline_at_both_hierarchy_levels(
    spark, sample, tmp_path
):
    rows = collect_tuples(
        segments.market_segment_hierarchy(spark, sample, str(tmp_path))
    )
    friends = load_friendship_weights(sample)
    members = read_input_rows(sample, "member_traits")
    unit_vectors = normalize_traits(members)
    traits = {member: np.array(flags) for member, _, flags in members}
    for alpha_pct in (0, 50, 100):
        segment_of, group_of = (
            {row[1]: row[i] for row in rows if row[0] == alpha_pct} for i in (2, 3)
        )
        fine_segments, weights = group_by_segment(segment_of), {
            segment: Counter() for segment in segment_of.values()
        }
        for member, segment in segment_of.items():
            weights[segment].update(
                segment_of[friend]
                for friend in friends[member]
                if segment_of[friend] != segment
            )
        trait_sums = {
            segment_id: sum(traits[m] for m in group if m in unit_vectors)
            for segment_id, group in fine_segments.items()
        }
        centroids = {
            segment_id: total / np.linalg.norm(total)
            for segment_id, total in trait_sums.items()
            if np.any(total)
        }
        for actual, graph, vectors in (
            (segment_of, friends, unit_vectors),
            ({s: group_of[s] for s in fine_segments}, weights, centroids),
        ):
            expected = sequential_blended_segments(graph, vectors, alpha_pct / 100)
            assert count_merges(actual) == pytest.approx(
                count_merges(expected), rel=0.2, abs=5
            )
        coarse_groups = group_by_segment(group_of)
        assert all(
            group_of[member_id]
            == group_of[segment]
            == coarse_groups[group_of[segment]][0]
            for member_id, segment in segment_of.items()
        )
        lines = read_output_lines(
            get_latest_run(spark, str(tmp_path)).path(f"groups_{alpha_pct}")
        )
        assert lines == [",".join(map(str, group)) for group in coarse_groups.values()]


def make_points_dataframe(spark, points):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "vector": to_list_array(points)})
    )


@pytest.mark.parametrize(
    ("k", "expected"), [(1, 1), (150, 150), (2999, 2999), (5000, 3000)]
)
def test_kmeans_gives_exactly_k_clusters(spark, monkeypatch, k, expected):
    monkeypatch.setattr(clustering, "POINTS_PER_CELL", 500)
    points = normalize_rows(np.random.default_rng(0).standard_normal((3000, 6)))
    clustered_df = clustering.cosine_kmeans(
        make_points_dataframe(spark, np.vstack([points, points[:50]])), 6, k
    )
    labels = dict(collect_tuples(clustered_df.select("id", "cluster")))
    assert set(labels.values()) == set(range(expected))
    assert all(labels[i] == labels[3000 + i] for i in range(50))


@pytest.mark.parametrize("centres_per_region", [clustering.CENTRES_PER_REGION, 80])
def test_kmeans_assigns_points_to_nearest_centroid_across_cells(
    spark, monkeypatch, centres_per_region
):
    monkeypatch.setattr(clustering, "POINTS_PER_CELL", 500)
    monkeypatch.setattr(clustering, "CENTRES_PER_REGION", centres_per_region)
    points = normalize_rows(generate_one_hot_traits(150 * 27))
    clustered_df = clustering.cosine_kmeans(
        make_points_dataframe(spark, points), 48, 150
    )
    labels = np.array(sorted(collect_tuples(clustered_df.select("id", "cluster"))))[
        :, 1
    ]
    assert set(labels) == set(range(150))
    similarities = (
        points
        @ normalize_rows(
            np.array([points[labels == cluster].sum(axis=0) for cluster in range(150)])
        ).T
    )
    assert (
        np.mean(
            similarities[np.arange(len(points)), labels]
            >= similarities.max(axis=1) - 1e-6
        )
        >= 0.95
    )


def recall(rows, unit_vectors, k):
    index_of = {member: index for index, member in enumerate(unit_vectors)}
    points = np.array(list(unit_vectors.values()))
    similarities = points @ points.T - 9 * np.eye(len(points))
    top_k_thresholds = np.sort(similarities, axis=1)[:, -k]
    assert sorted(row[:2] for row in rows) == [
        (member, rank) for member in sorted(unit_vectors) for rank in range(1, k + 1)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], -row[3], row[1]))
    assert [row[3] for row in rows] == pytest.approx(
        [similarities[index_of[row[0]], index_of[row[2]]] for row in rows], abs=1e-12
    )
    return np.mean(
        [row[3] >= top_k_thresholds[index_of[row[0]]] - 1e-9 for row in rows]
    )


def test_neighbour_search_reaches_target_recall_with_many_duplicates(spark):
    points = normalize_rows(np.random.default_rng(1).standard_normal((2000, 8)))
    points = np.vstack([points, np.tile(points[0], (1000, 1))])
    rows = collect_tuples(
        find_nearest_neighbours(
            make_points_dataframe(spark, points), 8, 5, run_length=100
        )
    )
    assert recall(rows, dict(enumerate(points)), 5) >= 0.95


def simulate_campaign(friends, group_of, rng):
    reached = {rng.choice(group) for group in group_by_segment(group_of).values()}
    reach_by_step = [len(reached)]
    for _ in range(15):
        for member in list(reached):
            within_group = rng.random() < 0.7
            candidates = (
                f
                for f in friends[member]
                if f in group_of and (group_of[f] == group_of[member]) == within_group
            )
            reached.update([friend for friend in candidates if rng.random() < 0.75])
        reach_by_step.append(len(reached))
    return reach_by_step


def test_writes_community_of_over_a_million_members_on_one_line(spark, tmp_path):
    write_communities(
        spark.range(1_000_001).selectExpr("id AS member_id", "0 AS community"),
        f"{tmp_path}/files",
    )
    assert read_output_lines(f"{tmp_path}/files") == [
        ",".join(map(str, range(1_000_001)))
    ]


def test_ids_per_line_splits_community_across_lines(spark, tmp_path):
    membership_df = spark.createDataFrame(
        [(n, int(n in (2, 30))) for n in (1, 2, 3, 9, 10, 11, 30)],
        ["member_id", "community"],
    )
    write_communities(membership_df, f"{tmp_path}/files", ids_per_line=2)
    assert read_output_lines(f"{tmp_path}/files") == ["1,3", ",9,10", ",11", "2,30"]
    expected = [
        (n, 1, position, 5) for position, n in enumerate((1, 3, 9, 10, 11), 1)
    ] + [(2, 2, 1, 2), (30, 2, 2, 2)]
    assert_same_rows(read_communities(spark, f"{tmp_path}/files"), expected)


def test_rejects_member_in_two_communities(spark, tmp_path):
    with pytest.raises(ValueError, match="member 2 twice"):
        read_communities(
            spark, write_files(tmp_path, {"communities.txt": "1,2\n2,3\n"})
        )


def test_campaign_trial_publishes_communities_and_coverage(spark, sample, tmp_path):
    rows = collect_tuples(segments.segment_campaign_trial(spark, sample, str(tmp_path)))
    run = get_latest_run(spark, str(tmp_path))
    expected = group_by_segment(
        sequential_modularity_segments(load_friendship_weights(sample))
    )
    assert_same_rows(run.read_table("coverage"), rows)
    assert read_output_lines(run.path("communities")) == [
        ",".join(map(str, group)) for group in expected.values()
    ]
    assert {(row[0], row[3]) for row in rows} == {
        ("community", len(expected)),
        ("kmeans", len(expected)),
    }
