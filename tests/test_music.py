"""Test recommender jobs against dense matrix references and check their invariants."""

import math

import numpy as np
import pytest

from insightmill.operators import matching
from insightmill.plans import music_sql
from tests.support import assert_same_rows, query, collect_tuples


def load_play_counts(data_dir):
    return {
        row[:2]: row[3]
        for row in collect_tuples(query(data_dir, music_sql.CANONICAL_PLAYS))
    }


def load_artist_names(data_dir):
    return {
        row[1]: row[2]
        for row in collect_tuples(query(data_dir, music_sql.CANONICAL_PLAYS))
        if row[2] is not None
    }


def filter_by_folds(play_counts, folds):
    return {
        pair: plays
        for pair, plays in play_counts.items()
        if (pair[0] * pair[1] + 13) % 1000003 % 10 in folds
    }


def split_user_artist_factors(rows):
    return [
        {row[1]: np.array(row[3]) for row in rows if row[0] == side}
        for side in ("user", "artist")
    ]


def rank_top_artists(user_factors, artist_factors, get_limit, excluded_pairs):
    artist_ids = np.array(sorted(artist_factors))
    artist_matrix = np.array(
        [artist_factors[artist] for artist in sorted(artist_factors)]
    )
    for user, user_vector in user_factors.items():
        scores, rank = artist_matrix @ user_vector, 0
        for index in np.argsort(-scores, kind="stable"):
            if rank == get_limit(user):
                break
            if (user, artist_ids[index]) not in excluded_pairs:
                rank += 1
                yield user, rank, int(artist_ids[index]), float(scores[index])


def test_top_k_search_with_early_termination_matches_brute_force():
    rng = np.random.default_rng(1)
    queries = rng.standard_normal((40, 4))
    items = rng.standard_normal((20_000, 4)) * rng.pareto(2, (20_000, 1))
    queries[0], limits = 0, np.array([3, 2500] + [5] * 38)
    excluded = (np.full(20_000 - 2, 7), np.arange(2, 20_000))
    expected = rank_top_artists(
        dict(enumerate(queries)),
        dict(enumerate(items)),
        limits.item,
        set(zip(*excluded)),
    )
    actual = zip(
        *(
            column.tolist()
            for column in matching.compute_top_k_scores(
                queries, items, limits, excluded
            )
        )
    )
    assert_same_rows(list(actual), list(expected))
