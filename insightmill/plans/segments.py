"""Market segmentation jobs: detect segments in a social network, profile existing ones, and simulate campaigns.

``trait_count`` is the number of traits that a member's trait vector must have to be valid.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from insightmill.functions.vectors import dot, l2_normalize, vector_sum
from insightmill.operators.clustering import cosine_kmeans
from insightmill.operators.cosine_join import cosine_join
from insightmill.operators.graph.structure import with_endpoint_attributes
from insightmill.operators.joins import join_aggregate, limit_auto_broadcast
from insightmill.operators.neighbours import find_nearest_neighbours
from insightmill.operators.segments import spread
from insightmill.operators.segments.network import (
    TRAIT_COUNT,
    Network,
    validate_members,
    contract_network,
    segment_by_district,
    compute_edge_similarity,
    build_member_network,
    compute_move_gains,
    profile_segments,
)
from insightmill.operators.segments.search import (
    MAX_SWEEPS,
    find_segments,
    segments_by_joins,
)
from insightmill.session import run_concurrently
from insightmill.sources.graphs import read_edges
from insightmill.sources.members import (
    read_communities,
    read_members,
    write_communities,
)
from insightmill.storage.runs import Run, job_run
from insightmill.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ALPHAS = (0.0, 0.5, 1.0)


def _load_network(spark: SparkSession, data: str, trait_count: int) -> Network:
    return build_member_network(
        read_members(spark, data), read_edges(spark, data), trait_count
    )


def _select_trait_vectors(vertices: DataFrame) -> DataFrame:
    return vertices.filter("traits IS NOT NULL").select("id", "vector")


def member_edge_similarity(
    spark: SparkSession, data: str, *, trait_count: int = TRAIT_COUNT
) -> DataFrame:
    """Compute the cosine similarity of the two members' traits for each friendship edge."""
    edges = compute_edge_similarity(_load_network(spark, data, trait_count))
    return edges.selectExpr("src AS member_a", "dst AS member_b", "similarity")


def member_lookalikes(
    spark: SparkSession,
    data: str,
    *,
    k: int = 5,
    min_recall: float = 0.96,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Find each member's ``k`` approximate nearest neighbours by traits, avoiding an all-pairs comparison."""
    trait_vectors = materialize(
        _select_trait_vectors(validate_members(read_members(spark, data), trait_count))
    )
    neighbours = find_nearest_neighbours(trait_vectors, trait_count, k, min_recall)
    return neighbours.withColumnsRenamed(
        {"id": "member_id", "neighbour": "lookalike_id"}
    )


def member_trait_clusters(
    spark: SparkSession,
    data: str,
    *,
    k: int = 8,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Cluster members by traits with k-means and compute each member's cosine similarity to their centroid."""
    members = read_members(spark, data)
    trait_vectors = materialize(
        _select_trait_vectors(validate_members(members, trait_count))
    )
    clustered = materialize(cosine_kmeans(trait_vectors, trait_count, k, seed))
    sums = clustered.groupBy("cluster").agg(
        vector_sum("vector", trait_count).alias("sum")
    )
    scored = join_aggregate(
        clustered,
        sums.select("cluster", l2_normalize("sum").alias("centre")),
        "cluster",
    ).select(
        col("id").alias("member_id"),
        col("cluster").cast("int").alias("cluster_no"),
        dot("vector", "centre").alias("similarity"),
    )
    return members.select("member_id").join(scored, "member_id", "left")


def member_similar_pairs(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    threshold: float = 0.8,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Find all member pairs, connected or not, whose traits have a cosine similarity of at least ``threshold``.

    Members with identical traits are deduplicated into one profile, keyed by their lowest member ID, and pairs are
    returned and counted at the profile level. Writes the member-to-profile mapping to ``profiles`` and records the
    number of comparisons.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold must lie between -1 and 1")
    members = (
        validate_members(read_members(spark, data), trait_count)
        .select("id", "traits")
        .dropna()
    )
    profiles = members.groupBy("traits").agg(
        F.min("id").alias("id"), F.count("*").alias("members")
    )
    profiles, count = materialize_with_count(
        profiles.withColumn("vector", l2_normalize("traits"))
    )
    pairs, comparisons = cosine_join(profiles, trait_count, threshold)
    with job_run(spark, output) as run:
        mapping = members.toDF("member_id", "traits").join(
            profiles.selectExpr("traits", "id AS profile"), "traits"
        )
        run.write_table("profiles", mapping.drop("traits"))
        run.note(
            profiles=count,
            profile_pairs=count * (count - 1) // 2,
            comparisons=comparisons,
        )
    self_pairs = profiles.filter("members > 1").selectExpr(
        "id AS src", "id AS dst", "1D AS similarity"
    )
    return with_endpoint_attributes(
        pairs.toDF(*self_pairs.columns).unionByName(self_pairs), profiles, "members"
    ).selectExpr(
        "src AS profile_a",
        "dst AS profile_b",
        "similarity",
        "src_members AS members_a",
        "dst_members AS members_b",
        "if(src = dst, src_members * (src_members - 1) div 2, src_members * dst_members) AS member_pairs",
    )


def segment_profiles(
    spark: SparkSession, data: str, *, trait_count: int = TRAIT_COUNT
) -> DataFrame:
    """Compute each district's size, edge counts, modularity contribution and mean trait vector."""
    network = _load_network(spark, data, trait_count)
    return profile_segments(network, segment_by_district(network)).withColumnRenamed(
        "segment", "district_id"
    )


def segment_contracted_graph(
    spark: SparkSession, data: str, *, trait_count: int = TRAIT_COUNT
) -> DataFrame:
    """Contract the network by district and return the edge weight and trait similarity of each connected pair."""
    network = _load_network(spark, data, trait_count)
    edges = compute_edge_similarity(
        contract_network(network, segment_by_district(network))
    )
    return edges.selectExpr(
        "src AS district_a", "dst AS district_b", "weight", "similarity"
    )


def segment_move_gains(
    spark: SparkSession,
    data: str,
    *,
    alpha: float = 0.5,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Compute each member's move gain for their own district and their friends' districts.

    ``alpha`` weights the modularity gain against the trait similarity gain.
    """
    network = _load_network(spark, data, trait_count)
    gains = compute_move_gains(network, segment_by_district(network), alpha)
    return gains.withColumnsRenamed({"id": "member_id", "segment": "district_id"})


def segment_regrouping(
    spark: SparkSession,
    data: str,
    *,
    alpha: float = 1.0,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Merge districts into larger groups by running community detection on the district graph."""
    network = _load_network(spark, data, trait_count)
    contracted = contract_network(network, segment_by_district(network))
    groups = contracted.vertices.join(find_segments(contracted, alpha, seed=seed), "id")
    return groups.selectExpr("id AS district_id", "members", "segment AS group_id")


def friendship_segments(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    alpha: float = 1.0,
    sweeps: int = MAX_SWEEPS,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Segment members by their friendships, using the distributed algorithm regardless of network size.

    An ``alpha`` below 1 also factors in trait similarity. Writes the community files ``communities`` and the table
    ``profiles``, and records the segment count and modularity.
    """
    network = _load_network(spark, data, trait_count)
    with limit_auto_broadcast(spark), job_run(spark, output) as run:
        segments = materialize(segments_by_joins(network, alpha, sweeps, seed))
        metrics = {"segments": F.count("*"), "modularity": F.sum("modularity")}
        run_concurrently(
            spark,
            lambda: run.write_table(
                "profiles", profile_segments(network, segments), **metrics
            ),
            lambda: write_communities(
                segments.toDF("member_id", "community"), run.path("communities")
            ),
        )
    return segments.toDF("member_id", "segment_id")


def _build_segment_hierarchy(
    run: Run, network: Network, alpha: float, seed: int
) -> DataFrame:
    """Return each member's segment and group for one alpha.

    Writes the segments as community files and the segment-to-group mapping as a table.
    """
    percent = round(alpha * 100)
    detected = find_segments(network, alpha, seed=seed)
    segments, metrics = materialize_with_metrics(
        detected, **{f"segments_{percent}": expr("count_if(id = segment)")}
    )
    run.note(**metrics)
    groups, _ = run_concurrently(
        run.spark,
        lambda: find_segments(contract_network(network, segments), alpha, seed=seed),
        lambda: write_communities(
            segments.toDF("member_id", "community"), run.path(f"communities_{percent}")
        ),
    )
    groups = run.write_table(
        f"regrouped_{percent}", groups.toDF("segment_id", "group_id")
    )
    hierarchy = segments.toDF("member_id", "segment_id").join(
        groups, "segment_id", "left"
    )
    return hierarchy.select(
        lit(percent).alias("alpha_percent"), "member_id", "segment_id", "group_id"
    )


def _validate_alphas(alphas: Sequence[float]) -> list[float]:
    if not alphas or not all(0 <= alpha <= 1 for alpha in alphas):
        raise ValueError("give at least one alpha, each between 0 and 1")
    return sorted(set(alphas))


def market_segments(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Segment members by friendships (alpha 1), by traits (alpha 0) or by a weighted combination of both.

    For each alpha, writes the community files ``communities_N`` and the segment-to-group table ``regrouped_N``, where
    N is alpha as a percentage. Quarantines invalid records in ``edges_to_unknown_members`` and ``unusable_traits``.
    """
    alphas, network = _validate_alphas(alphas), _load_network(spark, data, trait_count)
    known_members = network.vertices.selectExpr("id", "true AS known")
    flagged_edges = with_endpoint_attributes(
        read_edges(spark, data), known_members, "known", how="left"
    )
    unmatched_edges = flagged_edges.filter(
        "src_known IS NULL OR dst_known IS NULL"
    ).select("src", "dst")
    with limit_auto_broadcast(spark), job_run(spark, output) as run:
        *hierarchies, _, _ = run_concurrently(
            spark,
            *(
                partial(_build_segment_hierarchy, run, network, alpha, seed)
                for alpha in alphas
            ),
            lambda: run.set_aside("edges_to_unknown_members", unmatched_edges),
            lambda: run.set_aside(
                "unusable_traits",
                network.vertices.filter("traits IS NULL").select("id"),
            ),
        )
        return reduce(DataFrame.unionByName, hierarchies).drop("group_id")


def market_segment_hierarchy(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Assign each member a segment and a parent group, found by repeating community detection on the segments.

    For each alpha, writes both levels as the community files ``communities_N`` and ``groups_N``, where N is alpha as a
    percentage.
    """
    alphas, network = _validate_alphas(alphas), _load_network(spark, data, trait_count)
    with limit_auto_broadcast(spark), job_run(spark, output) as run:

        def build_hierarchy(alpha: float) -> DataFrame:
            hierarchy = materialize(_build_segment_hierarchy(run, network, alpha, seed))
            groups = hierarchy.selectExpr("member_id", "group_id AS community")
            write_communities(groups, run.path(f"groups_{round(alpha * 100)}"))
            return hierarchy

        return reduce(
            DataFrame.unionByName,
            run_concurrently(
                spark, *(partial(build_hierarchy, alpha) for alpha in alphas)
            ),
        )


def segment_membership_files(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    ids_per_line: int | None = None,
) -> DataFrame:
    """Write the districts as the community files ``communities`` and read them back as a downstream job would.

    Each district is written on one line, unless ``ids_per_line`` splits it across several.
    """
    members = (
        read_members(spark, data)
        .selectExpr("member_id", "district_id AS community")
        .dropna()
    )
    with job_run(spark, output) as run:
        write_communities(members, run.path("communities"), ids_per_line)
        return read_communities(spark, run.path("communities"))


def segment_reach_by_step(
    spark: SparkSession, data: str, *, steps: int = spread.STEPS
) -> DataFrame:
    """Compute best-case campaign coverage per step, with one seed member per district and guaranteed propagation."""
    network = _load_network(spark, data, TRAIT_COUNT)
    series = spread.simulate_deterministic_spread(
        network.arcs, segment_by_district(network), steps
    )
    return series.withColumn(
        "coverage", try_divide("reached", lit(network.vertices.count()))
    )


def _write_community_files(run: Run, segments: DataFrame) -> str:
    write_communities(segments.toDF("member_id", "community"), run.path("communities"))
    return run.path("communities")


def _compare_campaigns(
    run: Run, network: Network, path: str, name: str, steps: int, seed: int
) -> DataFrame:
    """Write campaign ``coverage`` for the segments at ``path``, labelled ``name``, and for as many k-means clusters."""
    memberships = read_communities(run.spark, path).selectExpr(
        "member_id AS id", "community_no AS segment"
    )
    segments = memberships.join(network.vertices, "id", "left_semi").withColumn(
        "method", lit(name)
    )
    if k := segments.select("segment").distinct().count():
        clusters = cosine_kmeans(
            _select_trait_vectors(network.vertices), network.width, k, seed
        )
        segments = segments.unionByName(
            clusters.selectExpr("id", "cluster AS segment", "'kmeans' AS method")
        )
    series = spread.simulate_campaign_spread(
        network.arcs, materialize(segments), [name, "kmeans"], steps, seed=seed
    )
    return run.write_table("coverage", series)


def segment_spread_comparison(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    communities: str | None = None,
    steps: int = spread.STEPS,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Compare campaign spread for existing segments and the same number of trait clusters, with one seed member each.

    Segments are read from the ``communities`` files. If omitted, the districts are first written as community files and
    used instead. Writes both series to ``coverage``.
    """
    network = _load_network(spark, data, trait_count)
    with limit_auto_broadcast(spark), job_run(spark, output) as run:
        path, name = (
            (communities, "community")
            if communities
            else (_write_community_files(run, segment_by_district(network)), "district")
        )
        return _compare_campaigns(run, network, path, name, steps, seed)


def segment_campaign_trial(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    alpha: float = 1.0,
    seed: int = 0,
    trait_count: int = TRAIT_COUNT,
) -> DataFrame:
    """Detect segments for one alpha and compare them with trait clusters in a campaign simulation.

    Writes the ``communities`` files and, like ``segment_spread_comparison``, both series to ``coverage``.
    """
    network = _load_network(spark, data, trait_count)
    with limit_auto_broadcast(spark), job_run(spark, output) as run:
        path = _write_community_files(run, find_segments(network, alpha, seed=seed))
        return _compare_campaigns(run, network, path, "community", spread.STEPS, seed)
