"""Simulate revenue under random query arrival orders.

A random order depends only on the search count of each keyword, so the log is aggregated once rather than copied or
sorted per trial. Each task generates its own permutations from the counts, in batches of bounded size. Pools of
keywords that share no advertiser, rules and trials all run in parallel.

A pool with too many offers for one task is simulated in Spark instead. Its queries are sorted into one order per trial,
and each trial is allocated as a separate market: with joins, or in bounded periods with budgets carried in a table.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, when

from insightmill.functions.numbers import seeded_hash
from insightmill.operators.ads.auction import Auction
from insightmill.operators.ads.bids import (
    ADVERTISER_KEY,
    KEYWORD_KEY,
    with_query_keyword,
    compute_market_budgets,
    offers,
    count_searches,
)
from insightmill.operators.ads.placement import (
    ROWS_PER_TASK,
    initialize_accounts,
    replicate_per_rule,
    place_queries,
    revenue_to_budget_ratio,
    get_affordable_offers,
    assign_pools,
)
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_row_number
from insightmill.session import compute_task_count
from insightmill.storage.scratch import materialize, materialize_with_count

QUERIES_PER_BATCH = 50_000
SALES_PER_TASK = 8_000_000
OFFERS_PER_TASK = 1_000_000

# Maximum number of trials vectorized together, and the offers per keyword above which vectorization is disabled.
MAX_VECTORIZED_TRIALS = 100
MAX_VECTORIZED_OFFERS = 64


def generate_shuffled_batches(
    counts: np.ndarray, rng: np.random.Generator, deal_size: int = QUERIES_PER_BATCH
) -> Iterator[np.ndarray]:
    """Yield a uniform random permutation of ``counts[k]`` copies of each ``k``, in batches of about ``deal_size``."""
    for remaining_batches in range(-(-counts.sum() // deal_size), 0, -1):
        batch_counts = rng.binomial(counts, 1 / remaining_batches)
        counts = counts - batch_counts
        yield rng.permutation(np.repeat(np.arange(len(counts)), batch_counts))


def _zip_orders_padded(orders: list[Iterator[np.ndarray]]) -> Iterator[np.ndarray]:
    """Yield one query from each arrival order per step, padding shorter batches with -1."""
    for batches in zip(*orders):
        steps = np.full((max(map(len, batches)), len(batches)), -1)
        for trial, batch in enumerate(batches):
            steps[: len(batch), trial] = batch
        yield from steps


def _simulate_revenue_cents(pool: pa.Table, rule: str, trials: range, seed: int) -> int:
    auction = Auction(pool, rule)
    counts = auction.offers["searches"].to_numpy()[auction.starts[:-1]]
    pool_seed = [seed % 2**64, pc.min(pool["line_no"]).as_py() % 2**64]
    orders = [
        generate_shuffled_batches(counts, np.random.default_rng([*pool_seed, trial]))
        for trial in trials
    ]
    if len(trials) > 1:
        return auction.revenue_in_lockstep(_zip_orders_padded(orders), len(trials))
    return sum(
        price
        for _, _, price, _ in auction.sell(
            chain.from_iterable(batch.tolist() for batch in orders[0])
        )
    )


def _replicate_by_trial_range(
    pooled_offers: DataFrame, accounts: DataFrame, trials: int, rows_per_task: int
) -> DataFrame:
    """Replicate each pool's affordable offers once per range of trials.

    A pool that is large or has too many offers for a keyword gets one task per trial. Replication happens last so that
    no join has to shuffle and sort the copies.
    """
    keyword_stats = pooled_offers.groupBy("pool", "keyword").agg(
        count("*").alias("offers"), F.max("searches").alias("searches")
    )
    can_vectorize = (F.max("offers") <= MAX_VECTORIZED_OFFERS) & (
        expr("sum(offers + searches)") <= rows_per_task // 10
    )
    range_sizes = keyword_stats.groupBy("pool").agg(
        when(can_vectorize, MAX_VECTORIZED_TRIALS).otherwise(1).alias("runs")
    )
    affordable = get_affordable_offers(
        join_aggregate(pooled_offers, range_sizes, "pool"), accounts
    )
    return affordable.withColumn(
        "first", explode(sequence(lit(0), lit(trials - 1), "runs"))
    )


def _simulate_revenue_distributed(
    pooled_offers: DataFrame,
    accounts: DataFrame,
    queries: DataFrame,
    trials: int,
    seed: int,
    rows_per_task: int,
) -> DataFrame:
    """Compute each trial's revenue in ``cents`` per market and rule, without loading a whole pool into one task."""
    markets = pooled_offers.select("market_id").distinct()
    runs = markets.withColumn("trial", explode(sequence(lit(0), lit(trials - 1))))
    runs = with_row_number(runs, "run", ["market_id", "trial"])

    def replicate_per_run(df: DataFrame) -> DataFrame:
        return (
            df.join(runs, "market_id").withColumn("market_id", col("run")).drop("run")
        )

    log = replicate_per_run(
        join_aggregate(
            with_query_keyword(queries),
            pooled_offers.select(*KEYWORD_KEY).distinct(),
            KEYWORD_KEY,
            "left_semi",
        )
    )
    shuffled = with_row_number(
        log, "place", ["market_id", seeded_hash(seed, "query_no", "trial"), "query_no"]
    )
    sales = place_queries(
        shuffled.selectExpr("place AS query_no", "market_id", "keyword AS query_text"),
        replicate_per_run(pooled_offers).drop("trial", "pool", "searches"),
        replicate_per_run(
            accounts.join(pooled_offers, ADVERTISER_KEY, "left_semi")
        ).drop("trial"),
        rows_per_task,
    )
    cents = (F.sum("price") * 100).cast("bigint").alias("cents")
    revenue_by_run = sales.groupBy(col("market_id").alias("run"), "rule").agg(cents)
    return revenue_by_run.join(runs, "run").select("market_id", "rule", "cents")


def compute_mean_revenue(
    bids: DataFrame,
    queries: DataFrame,
    rules: Sequence[str],
    trials: int,
    seed: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``mean_revenue`` over ``trials`` random query orders and its ``ratio`` to budget, per market and rule."""
    if trials < 1:
        raise ValueError("trials must be positive")

    def run_trials(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        market_id, _, rule, first_trial, range_size = (part.as_py() for part in key)
        cents = _simulate_revenue_cents(
            pool, rule, range(first_trial, min(trials, first_trial + range_size)), seed
        )
        return pa.table({"market_id": [market_id], "rule": [rule], "cents": [cents]})

    matched_offers = materialize(
        join_aggregate(assign_pools(offers(bids)), count_searches(queries), KEYWORD_KEY)
    )
    large_pools, large_pool_count = materialize_with_count(
        matched_offers.groupBy("pool").count().filter(col("count") > OFFERS_PER_TASK)
    )
    small_pool_offers = (
        matched_offers.join(large_pools, "pool", "left_anti")
        if large_pool_count
        else matched_offers
    )
    accounts = initialize_accounts(bids, rules)
    group_key = ["market_id", "pool", "rule", "first", "runs"]
    revenue_cents = (
        _replicate_by_trial_range(small_pool_offers, accounts, trials, rows_per_task)
        .repartition(
            compute_task_count(
                bids.sparkSession, queries.count() * len(rules) * trials, SALES_PER_TASK
            ),
            *group_key,
        )
        .groupBy(*group_key)
        .applyInArrow(run_trials, "market_id bigint, rule string, cents bigint")
    )
    if large_pool_count:
        large_pool_offers = materialize(
            matched_offers.join(large_pools, "pool", "left_semi")
        )
        revenue_cents = revenue_cents.unionByName(
            _simulate_revenue_distributed(
                large_pool_offers, accounts, queries, trials, seed, rows_per_task
            )
        )
    mean_revenue = revenue_cents.groupBy("market_id", "rule").agg(
        (F.sum("cents") / 100 / trials).alias("mean_revenue")
    )
    return (
        replicate_per_rule(compute_market_budgets(bids), rules)
        .join(mean_revenue, ["market_id", "rule"], "left")
        .fillna(0.0, ["mean_revenue"])
        .select(
            "market_id",
            "rule",
            "mean_revenue",
            "total_budget",
            revenue_to_budget_ratio("mean_revenue").alias("ratio"),
        )
    )
