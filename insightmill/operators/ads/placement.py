"""Allocate search queries to advertisers in arrival order, subject to budget limits.

Only queries that compete for the same budgets must be allocated sequentially. Markets and rules always run in parallel,
and a join filters out queries with no affordable offer. A market that is still too large for one task is partitioned
at two levels, neither of which changes the result: into pools of keywords that share no advertiser, and each pool into
periods with a bounded number of queries. Remaining budgets are carried between periods in a table. A task processes
one period of one pool and receives only the offers that could win one of its queries. The greedy rule needs no
periods: it is computed with joins (see ``greedy``), which ``allocate_queries`` uses for markets of any size.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    lit,
    struct,
    when,
)

from insightmill.operators.ads.auction import (
    PRIORITY_FUNCTIONS,
    Auction,
    validate_rules,
)
from insightmill.operators.ads.bids import (
    ADVERTISER_KEY,
    KEYWORD_KEY,
    MONEY_TYPE,
    with_query_keyword,
    budgets,
    compute_market_budgets,
    to_money,
    offers,
)
from insightmill.operators.ads.greedy import compute_greedy_sales
from insightmill.operators.graph.components import label_components
from insightmill.operators.graph.structure import build_simple_graph
from insightmill.operators.joins import realias_columns, join_aggregate
from insightmill.operators.ordering import with_row_number, top_k_per_group
from insightmill.session import run_concurrently
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_with_metrics,
    release,
)

ROWS_PER_TASK = 4_000_000
ACCOUNT_KEY = ["rule", *ADVERTISER_KEY]

_ACCOUNT_UPDATES_PER_MERGE = 16
_SALES_SCHEMA = "rule string, market_id bigint, advertiser_id bigint, query_no bigint, price bigint, budget_left bigint"


def replicate_per_rule(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Replicate each row once per distinct ``rule``."""
    validate_rules(rules)
    return df.withColumn("rule", explode(lit(sorted(set(rules)))))


def initialize_accounts(bids: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Create one account per rule and advertiser, with ``budget_left`` set to its full ``budget``."""
    return replicate_per_rule(budgets(bids), rules).withColumn(
        "budget_left", col("budget")
    )


def charge_accounts(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the accounts with ``budget_left`` updated to reflect the sales."""
    charged = accounts.join(
        sales.groupBy(*ACCOUNT_KEY).agg(F.min("budget_left").alias("closing")),
        ACCOUNT_KEY,
        "left",
    )
    return charged.withColumn("budget_left", coalesce("closing", "budget_left")).drop(
        "closing"
    )


def _to_cents(name: str) -> Column:
    return (col(name) * 100).cast("bigint")


def _from_cents(name: str) -> Column:
    return (col(name).cast("decimal(20,0)") / 100).cast(MONEY_TYPE)


def get_affordable_offers(all_offers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the offers within each advertiser's remaining budget, per rule, in the schema ``Auction`` expects."""
    affordable = join_aggregate(all_offers, accounts, ADVERTISER_KEY).filter(
        "bid <= budget_left"
    )
    cents_columns = {
        "bid": _to_cents("bid"),
        "budget": _to_cents("budget"),
        "left": _to_cents("budget_left"),
    }
    return affordable.withColumns(cents_columns).drop("budget_left")


def get_max_market_size(bids: DataFrame, queries: DataFrame) -> int:
    """Return the largest combined count of bids and queries in any market."""
    sizes = (
        bids.select("market_id")
        .unionByName(queries.select("market_id"))
        .groupBy("market_id")
        .count()
    )
    return sizes.agg(F.max("count")).first()[0] or 0


def assign_pools(all_offers: DataFrame) -> DataFrame:
    """Label each offer with its ``pool`` (connected component). Pools share no keywords or advertisers."""
    advertiser = concat_ws(":", lit("by"), *ADVERTISER_KEY)
    keyword = concat_ws(":", lit("on"), *KEYWORD_KEY)
    edges = all_offers.withColumns({"src": advertiser, "dst": keyword})
    pools = label_components(build_simple_graph(edges)).selectExpr(
        "id AS src", "label AS pool"
    )
    return materialize(edges.join(pools, "src").drop("src", "dst"))


def _allocate_pool(
    key: tuple[pa.Scalar, ...], queries: pa.Table, pool_offers: pa.Table
) -> pa.Table:
    auction = Auction(pool_offers, rule=key[0].as_py())
    queries = queries.sort_by("query_no")
    sales = auction.sell(
        pc.index_in(queries["keyword"], auction.keywords).to_numpy().tolist()
    )
    query_indices, offer_indices, prices, balances = np.fromiter(
        sales, np.dtype((np.int64, 4))
    ).T
    columns = [
        *auction.offers.select(ACCOUNT_KEY).take(offer_indices).columns,
        queries["query_no"].take(query_indices),
        prices,
        balances,
    ]
    return pa.table(columns, [*ACCOUNT_KEY, "query_no", "price", "budget_left"])


def _allocate_period(period_queries: DataFrame, period_offers: DataFrame) -> DataFrame:
    matched_queries = join_aggregate(
        period_queries,
        period_offers.select(*KEYWORD_KEY, "rule", "pool").distinct(),
        KEYWORD_KEY,
    )
    grouped = [
        realias_columns(df).groupBy("rule", "pool")
        for df in (matched_queries.drop("market_id"), period_offers)
    ]
    sales = grouped[0].cogroup(grouped[1]).applyInArrow(_allocate_pool, _SALES_SCHEMA)
    return sales.withColumns(
        {name: _from_cents(name) for name in ("price", "budget_left")}
    )


def _contenders(period_offers: DataFrame, period_size: int) -> DataFrame:
    """Return the offers of the top ``period_size`` advertisers for each rule and keyword.

    No other advertiser can win: fewer than ``period_size`` advertisers are charged before a period's last query, so at
    least one of the top advertisers has an unchanged balance and still outranks all the excluded ones.
    """
    rule, bid, budget_left, budget = map(col, ("rule", "bid", "left", "budget"))
    priorities = (
        when(rule == name, priority_fn(bid, budget_left, budget, exp))
        for name, priority_fn in PRIORITY_FUNCTIONS.items()
    )
    sort_key = struct(
        -coalesce(*priorities),
        when(rule == "balance", col("advertiser_id")),
        -bid,
        "line_no",
    )
    bidders = period_offers.groupBy(*ACCOUNT_KEY, "keyword").agg(
        F.min(sort_key).alias("standing")
    )
    top_bidders = top_k_per_group(
        bidders, period_size, ["standing"], ["rule", *KEYWORD_KEY]
    )
    return period_offers.join(top_bidders, [*ACCOUNT_KEY, "keyword"], "left_semi")


def _allocate_by_period(
    log: DataFrame,
    periods: int,
    pooled: DataFrame,
    accounts: DataFrame,
    period_size: int,
    rule: str,
) -> DataFrame:
    """Allocate the log's periods in order under one rule, storing only each period's sales and updated balances."""
    accounts, sales, balance_updates = accounts.filter(col("rule") == rule), [], []
    search_counts = materialize(
        log.groupBy("period", *KEYWORD_KEY).agg(count("*").alias("searches"))
    )
    needs_pruning = (
        not pooled.groupBy(*KEYWORD_KEY)
        .count()
        .filter(col("count") > period_size)
        .isEmpty()
    )

    def get_period_offers(keywords: DataFrame) -> DataFrame:
        matched_offers = pooled.join(keywords, KEYWORD_KEY, "left_semi")
        bidders = accounts.join(matched_offers, ADVERTISER_KEY, "left_semi")
        return get_affordable_offers(
            matched_offers,
            (
                charge_accounts(bidders, union_scratch_tables(balance_updates))
                if balance_updates
                else bidders
            ),
        )

    def record_sales(period_sales: DataFrame) -> None:
        sales.append(materialize(period_sales))
        to_compact = (
            balance_updates[:]
            if len(balance_updates) >= _ACCOUNT_UPDATES_PER_MERGE
            else []
        )
        balances = reduce(
            DataFrame.unionByName,
            to_compact,
            sales[-1].select(*ACCOUNT_KEY, "budget_left"),
        )
        closing_balances = materialize(
            balances.groupBy(*ACCOUNT_KEY).agg(
                F.min("budget_left").alias("budget_left")
            )
        )
        balance_updates[: len(to_compact)] = [closing_balances]
        release(*to_compact)

    for period in range(periods):
        period_offers = get_period_offers(search_counts.filter(col("period") == period))
        period_offers = (
            _contenders(materialize(period_offers), period_size)
            if needs_pruning
            else period_offers
        )
        record_sales(
            _allocate_period(
                log.filter(col("period") == period), materialize(period_offers)
            )
        )
    return union_scratch_tables(sales)


def _allocate_by_pool(
    queries: DataFrame, all_offers: DataFrame, accounts: DataFrame, rows_per_task: int
) -> DataFrame:
    pooled = assign_pools(all_offers)
    log = join_aggregate(
        with_query_keyword(queries),
        pooled.select(*KEYWORD_KEY, "pool").distinct(),
        KEYWORD_KEY,
    )
    log = with_row_number(log, "place", ["query_no"], ["pool"])
    log = log.select(
        "query_no", *KEYWORD_KEY, expr(f"place div {rows_per_task}").alias("period")
    )
    log, metrics = materialize_with_metrics(
        log.sortWithinPartitions("period"), periods=F.max("period") + 1
    )
    allocate = partial(
        _allocate_by_period,
        log,
        metrics["periods"] or 1,
        pooled,
        accounts,
        rows_per_task,
    )
    jobs = (
        partial(allocate, row.rule)
        for row in accounts.select("rule").distinct().collect()
    )
    return reduce(DataFrame.unionByName, run_concurrently(queries.sparkSession, *jobs))


def _allocate_with_joins(
    queries: DataFrame, all_offers: DataFrame, accounts: DataFrame, rows_per_task: int
) -> DataFrame:
    """Compute greedy sales with joins, falling back to per-period allocation for markets that converge slowly."""
    sales, unconverged_markets = compute_greedy_sales(
        with_query_keyword(queries),
        materialize(get_affordable_offers(all_offers, accounts)),
    )
    sales = sales.withColumns(
        {name: _from_cents(name) for name in ("price", "budget_left")}
    )
    if unconverged_markets is None:
        return sales
    fallback_inputs = (
        df.join(unconverged_markets, "market_id", "left_semi")
        for df in (queries, all_offers)
    )
    return sales.unionByName(
        _allocate_by_pool(*fallback_inputs, accounts, rows_per_task)
    )


def place_queries(
    queries: DataFrame,
    all_offers: DataFrame,
    accounts: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the winner, ``price`` and winner's ``budget_left`` for each sold query and each rule in ``accounts``."""
    if get_max_market_size(all_offers, queries) <= rows_per_task or accounts.isEmpty():
        affordable = get_affordable_offers(
            all_offers.withColumn("pool", col("market_id")), accounts
        )
        return _allocate_period(with_query_keyword(queries), materialize(affordable))
    accounts = materialize(accounts)
    accounts_by_strategy = {
        _allocate_with_joins: accounts.filter("rule = 'greedy'"),
        _allocate_by_pool: accounts.filter("rule != 'greedy'"),
    }
    jobs = (
        partial(allocate, queries, all_offers, subset, rows_per_task)
        for allocate, subset in accounts_by_strategy.items()
        if not subset.isEmpty()
    )
    return reduce(DataFrame.unionByName, run_concurrently(queries.sparkSession, *jobs))


def allocate_queries(
    bids: DataFrame, queries: DataFrame, rule: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each query's ``outcome`` under one rule, with the winner, price and remaining budget if assigned."""
    allocate = _allocate_with_joins if rule == "greedy" else place_queries
    sales = allocate(
        queries, offers(bids), initialize_accounts(bids, [rule]), rows_per_task
    )
    offered_keywords = (
        offers(bids).select(*KEYWORD_KEY, lit(True).alias("offered")).distinct()
    )
    outcome = (
        when(col("price").isNotNull(), "assigned")
        .when(col("offered"), "no_budget")
        .otherwise("no_offer")
    )
    return (
        join_aggregate(
            with_query_keyword(queries), offered_keywords, KEYWORD_KEY, "left"
        )
        .join(sales.drop("rule", "market_id"), "query_no", "left")
        .select(
            "query_no",
            "market_id",
            outcome.alias("outcome"),
            "advertiser_id",
            "price",
            "budget_left",
        )
    )


def revenue_to_budget_ratio(revenue_col: str) -> Column:
    """Return revenue divided by ``total_budget``, or null if the budget is not positive."""
    return when(
        col("total_budget") > 0,
        col(revenue_col).cast("double") / col("total_budget").cast("double"),
    )


def compute_revenue_by_market(
    bids: DataFrame, queries: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Compute the ``assigned`` query count, ``revenue`` and revenue-to-budget ``ratio`` per market and rule."""
    sales = place_queries(queries, offers(bids), initialize_accounts(bids, rules))
    revenue = sales.groupBy("market_id", "rule").agg(
        count("*").alias("assigned"), F.sum("price").alias("revenue")
    )
    markets = compute_market_budgets(bids).join(
        queries.select("market_id").distinct(), "market_id", "full"
    )
    return (
        replicate_per_rule(markets, rules)
        .join(revenue, ["market_id", "rule"], "left")
        .fillna(0, ["assigned"])
        .select(
            "market_id",
            "rule",
            "assigned",
            *(to_money(name).alias(name) for name in ("revenue", "total_budget")),
        )
        .withColumn("ratio", revenue_to_budget_ratio("revenue"))
    )
