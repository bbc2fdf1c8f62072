"""Test ad placement against a brute-force auction."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from insightmill.operators.ads import greedy, placement
from insightmill.operators.ads.auction import RULES
from insightmill.operators.ads.shuffles import generate_shuffled_batches
from insightmill.plans import ads
from insightmill.sources.ads import read_bids, read_queries
from tests.brute_force import allocate_ads
from tests.support import read_input_rows

ALLOCATIONS = {
    "greedy": ads.ad_greedy_allocation,
    "balance": ads.ad_balance_allocation,
    "msvv": ads.ad_msvv_allocation,
}


def expected_allocation(data_dir, rule):
    return allocate_ads(
        read_input_rows(data_dir, "ad_bids"),
        sorted(read_input_rows(data_dir, "ad_queries")),
        rule,
    )


def assert_near_mean_of_shuffles(data_dir, rows):
    bids = read_input_rows(data_dir, "ad_bids")
    queries = read_input_rows(data_dir, "ad_queries")
    rng = random.Random(0)
    assert {row[:2] for row in rows} == {
        (row[1], rule) for row in bids for rule in RULES
    }
    for market, rule, mean_revenue, budget, ratio in rows:
        market_queries = [row for row in queries if row[1] == market]
        permutations = (
            rng.sample(market_queries, len(market_queries)) for _ in range(150)
        )
        revenues = [
            float(sum(row[4] or 0 for row in allocate_ads(bids, permutation, rule)))
            for permutation in permutations
        ]
        assert mean_revenue == pytest.approx(
            statistics.mean(revenues), rel=0.01, abs=statistics.stdev(revenues) / 2
        )
        assert ratio == (
            pytest.approx(mean_revenue / float(budget)) if budget > 0 else None
        )


def test_batched_shuffle_produces_uniform_permutations():
    rng = np.random.default_rng(0)
    shuffles = (
        generate_shuffled_batches(np.array([2, 1, 1]), rng, deal_size=2)
        for _ in range(6000)
    )
    permutation_counts = Counter(
        tuple(keyword for batch in batches for keyword in batch) for batches in shuffles
    )
    assert len(permutation_counts) == 12
    assert all(400 < count < 600 for count in permutation_counts.values())
