"""Ad allocation jobs: validate bids, allocate search queries under three budget rules and compare the rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from insightmill.operators.ads import bids as bidding
from insightmill.operators.ads.auction import RULES, validate_rules
from insightmill.operators.ads.placement import (
    allocate_queries,
    compute_revenue_by_market,
)
from insightmill.operators.ads.shuffles import compute_mean_revenue
from insightmill.operators.joins import join_aggregate
from insightmill.session import run_concurrently
from insightmill.sources.ads import read_bids, read_queries
from insightmill.storage.runs import job_run


def ad_advertiser_budgets(spark: SparkSession, data: str) -> DataFrame:
    """Report each advertiser's budget, valid and invalid bid counts, and the total budget of its market."""
    return bidding.summarize_advertisers(read_bids(spark, data))


def ad_bid_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank the bids on each keyword in descending order, breaking ties by lowest line number."""
    return bidding.rank_offers(read_bids(spark, data))


def ad_keyword_demand(spark: SparkSession, data: str) -> DataFrame:
    """Report demand, competition and revenue without budget limits per search phrase, including those with no bids."""
    return bidding.compute_keyword_demand(
        read_bids(spark, data), read_queries(spark, data)
    )


def ad_greedy_allocation(spark: SparkSession, data: str) -> DataFrame:
    """Allocate each query to the highest bidder with enough remaining budget."""
    return allocate_queries(read_bids(spark, data), read_queries(spark, data), "greedy")


def ad_balance_allocation(spark: SparkSession, data: str) -> DataFrame:
    """Allocate each query to the bidder with the largest remaining budget, which keeps many bidders in the market."""
    return allocate_queries(
        read_bids(spark, data), read_queries(spark, data), "balance"
    )


def ad_msvv_allocation(spark: SparkSession, data: str) -> DataFrame:
    """Allocate each query to the highest bid after a discount that grows with the fraction of budget spent."""
    return allocate_queries(read_bids(spark, data), read_queries(spark, data), "msvv")


def ad_revenue_report(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    rules: Sequence[str] = RULES
) -> DataFrame:
    """Allocate each market's queries under the given rules and report revenue against the total budget.

    Writes ``revenue`` and quarantines ``unusable_bids`` and ``unmatched_queries``.
    """
    validate_rules(rules)
    bids = read_bids(spark, data)
    queries = read_queries(spark, data)
    keywords = bidding.offers(bids).select(*bidding.KEYWORD_KEY).distinct()
    unmatched_queries = join_aggregate(
        bidding.with_query_keyword(queries), keywords, bidding.KEYWORD_KEY, "left_anti"
    )
    with job_run(spark, output) as run:
        report, *_ = run_concurrently(
            spark,
            lambda: run.write_table(
                "revenue",
                compute_revenue_by_market(bids, queries, rules),
                report_rows=count("*"),
            ),
            lambda: run.set_aside(
                "unusable_bids", bids.filter(~bidding.is_valid_bid())
            ),
            lambda: run.set_aside("unmatched_queries", unmatched_queries),
        )
        return report


def ad_competitive_ratio(
    spark: SparkSession,
    data: str,
    *,
    rules: Sequence[str] = RULES,
    trials: int = 100,
    seed: int = 0
) -> DataFrame:
    """Compare the rules by their mean revenue over random arrival orders, as a fraction of the total budget."""
    return compute_mean_revenue(
        read_bids(spark, data), read_queries(spark, data), rules, trials, seed
    )
