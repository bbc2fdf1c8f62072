"""Budgets, offers and demand, derived from the bid table and the search log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from insightmill.functions.strings import strip
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_row_number

MONEY_TYPE = "decimal(18,2)"
ADVERTISER_KEY = ["market_id", "advertiser_id"]
KEYWORD_KEY = ["market_id", "keyword"]


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def is_valid_bid() -> Column:
    """Return a predicate for bid rows that have an advertiser, a keyword and a positive price."""
    return (
        col("advertiser_id").isNotNull()
        & col("keyword").isNotNull()
        & (to_money("bid") > 0)
    )


def offers(bids: DataFrame) -> DataFrame:
    """Return the valid bid rows."""
    return bids.filter(is_valid_bid()).select(
        "line_no", *KEYWORD_KEY, "advertiser_id", to_money("bid").alias("bid")
    )


def _first_non_null_budget() -> Column:
    return to_money(
        min_by("budget", when(col("budget").isNotNull(), col("line_no")))
    ).alias("budget")


def budgets(bids: DataFrame) -> DataFrame:
    """Return each advertiser's first non-null ``budget`` per market, defaulting to 0."""
    return bids.groupBy(*ADVERTISER_KEY).agg(_first_non_null_budget())


def compute_market_budgets(bids: DataFrame) -> DataFrame:
    """Return each market's ``total_budget``, an upper bound on the revenue of any placement."""
    return (
        budgets(bids)
        .groupBy("market_id")
        .agg(to_money(F.sum("budget")).alias("total_budget"))
    )


def summarize_advertisers(bids: DataFrame) -> DataFrame:
    """Return each advertiser's budget, data quality counts and total market budget."""
    advertisers = bids.groupBy(*ADVERTISER_KEY).agg(
        _first_non_null_budget(),
        count("budget").alias("budget_lines"),
        count_if(is_valid_bid()).alias("usable_bids"),
        count_if(~is_valid_bid()).alias("rejected_bids"),
        count_distinct(when(is_valid_bid(), col("keyword"))).alias("keywords"),
    )
    return join_aggregate(
        advertisers,
        compute_market_budgets(bids).withColumnRenamed("total_budget", "market_budget"),
        "market_id",
    )


def rank_offers(bids: DataFrame) -> DataFrame:
    """Return the offers with a ``bid_rank`` per market and keyword: highest bid first, ties broken by file order."""
    return with_row_number(
        offers(bids), "bid_rank", [desc("bid"), "line_no"], within=KEYWORD_KEY, start=1
    )


def with_query_keyword(queries: DataFrame) -> DataFrame:
    """Derive each query's ``keyword`` by stripping leading and trailing whitespace from its text."""
    return queries.select("query_no", "market_id", strip("query_text").alias("keyword"))


def count_searches(queries: DataFrame) -> DataFrame:
    """Count the ``searches`` per market and keyword."""
    return (
        with_query_keyword(queries)
        .groupBy(*KEYWORD_KEY)
        .agg(count("*").alias("searches"))
    )


def compute_keyword_demand(bids: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each searched phrase's search count, bidder count, top offer and revenue given an unlimited budget."""
    top_offer = F.min(
        struct((-col("bid")).alias("order"), "line_no", "bid", "advertiser_id")
    ).alias("top")
    offer_stats = (
        offers(bids)
        .groupBy(*KEYWORD_KEY)
        .agg(count_distinct("advertiser_id").alias("bidders"), top_offer)
    )
    return (
        count_searches(queries)
        .filter("keyword != ''")
        .join(offer_stats, KEYWORD_KEY, "left")
        .select(
            "market_id",
            col("keyword").alias("phrase"),
            "searches",
            coalesce("bidders", lit(0)).alias("bidders"),
            col("top.bid").alias("top_bid"),
            col("top.advertiser_id").alias("top_advertiser_id"),
            to_money(col("searches") * col("top.bid")).alias("unlimited_revenue"),
        )
    )
