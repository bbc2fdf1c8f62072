"""Distributed greedy ad placement using joins and running sums, without simulating any market in a single task.

Budgets only decrease, so an offer that becomes unaffordable stays unaffordable. A keyword's queries are therefore
allocated in contiguous ranges: to the best offer until its budget runs out, then to the next, and so on. Given its
range starts, each advertiser can compute its range stops independently, and those determine its competitors' starts.

This is solved by fixed-point iteration over all advertisers in parallel, initially assuming unlimited budgets. Every
pass corrects the earliest incorrect stop, so the only fixed point is the result of placing the queries sequentially.
The number of passes is the length of the longest chain in which one exhausted budget makes another run out sooner,
not the number of exhausted budgets. A pass recomputes only advertisers with a changed start, and converged markets
are pruned.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from insightmill.operators.ads.bids import ADVERTISER_KEY, KEYWORD_KEY
from insightmill.operators.ordering import with_row_number
from insightmill.session import compute_task_count
from insightmill.storage.scratch import (
    union_scratch_tables,
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
    release,
)

MAX_PASSES = 100

_QUERIES_PER_BUCKET = 4_000_000
_QUERY_CHUNK_SIZE = 1 << 16
_PASSES_PER_PRUNE = 8


def _bid_priority_order() -> list:
    return [desc("bid"), "line_no"]


def _cumulative_window(
    *partition_cols: str, last: int = Window.currentRow
) -> WindowSpec:
    """Return a window over an advertiser's queries in arrival order, ending at the current row by default."""
    window = Window.partitionBy(*ADVERTISER_KEY, *partition_cols).orderBy(
        "query_no", *_bid_priority_order()
    )
    return window.rowsBetween(Window.unboundedPreceding, last)


def _join_queries_in_range(
    offers: DataFrame, query_log: DataFrame, end_expr: str
) -> DataFrame:
    """Join each offer to the queries whose ``turn`` is between ``start`` (inclusive) and ``end_expr`` (exclusive)."""
    ranges = offers.withColumn("until", expr(end_expr)).filter("start < until")
    chunks = ranges.withColumn(
        "piece", expr(f"explode(sequence(start, until - 1, {_QUERY_CHUNK_SIZE}))")
    )
    query_positions = expr(
        f"explode(sequence(piece, least(piece + {_QUERY_CHUNK_SIZE}, until) - 1))"
    )
    # Force a sort-merge join: Spark estimates the exploded size from the few offers and would broadcast it at any size.
    return chunks.withColumn("turn", query_positions).join(
        query_log.hint("merge"), "turn"
    )


def _count_affordable_queries(offers: DataFrame, query_log: DataFrame) -> DataFrame:
    """Count, as ``bought``, the queries each offer wins from its ``start`` if its advertiser buys all it can afford.

    Every query is bought while the running spend is within budget. The remainder is then less than one bid, and is
    spent on the first few cheaper queries.
    """
    candidates = _join_queries_in_range(
        offers, query_log, "least(start + `left` div bid + 1, end)"
    )
    within_budget = expr("spent <= `left`")
    within_remainder = expr("spent > `left` AND bid <= rest")
    may_fit_remainder = within_remainder & (
        count_if(within_remainder).over(_cumulative_window("bid")) * col("bid")
        <= col("rest")
    )
    fits_remainder = expr(
        "in_reach AND bid <= aggregate(before, rest, (own, paid) -> if(paid <= own, own - paid, own))"
    )
    return (
        candidates.withColumn("spent", F.sum("bid").over(_cumulative_window()))
        .withColumn(
            "rest",
            col("left")
            - F.max(when(within_budget, col("spent")).otherwise(0)).over(
                _cumulative_window()
            ),
        )
        .withColumn("in_reach", may_fit_remainder)
        .withColumn(
            "before",
            collect_list(expr("if(in_reach, bid, NULL)")).over(
                _cumulative_window(last=-1)
            ),
        )
        .groupBy(*ADVERTISER_KEY, "line_no")
        .agg(count_if(within_budget | fits_remainder).alias("bought"))
    )


def _update_offer_starts(offers: DataFrame) -> DataFrame:
    """Set each ``start`` to where higher-ranked offers stop. Any change marks all the advertiser's offers ``stale``."""
    higher_ranked = (
        Window.partitionBy(*KEYWORD_KEY)
        .orderBy(*_bid_priority_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = coalesce(F.max("stop").over(higher_ranked), "first")
    updated_offers = offers.withColumns(
        {"stale": new_start != col("start"), "start": new_start}
    )
    return updated_offers.withColumn(
        "stale", F.max("stale").over(Window.partitionBy(*ADVERTISER_KEY))
    )


def _update_offer_stops(offers: DataFrame, query_log: DataFrame) -> DataFrame:
    """Recompute ``stop`` for stale offers, and set ``moved`` where it changed."""
    new_stop = expr("if(stale, start + coalesce(bought, 0), stop)")
    offers_with_counts = offers.join(
        _count_affordable_queries(offers.filter("stale"), query_log),
        [*ADVERTISER_KEY, "line_no"],
        "left",
    )
    return offers_with_counts.withColumns(
        {"moved": new_stop != col("stop"), "stop": new_stop}
    ).drop("bought")


def compute_greedy_sales(
    queries: DataFrame, eligible_offers: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Allocate ``queries`` to offers that can pay. Return the sales, in cents, and the unconverged markets or None.

    A market is excluded from the sales if it has not converged after ``MAX_PASSES``, for example when thousands of
    advertisers exhaust their budgets one after another on a single keyword.
    """
    numbered_queries = with_row_number(
        queries.join(eligible_offers, KEYWORD_KEY, "left_semi"),
        "turn",
        [*KEYWORD_KEY, "query_no"],
    )
    keyword_ranges = numbered_queries.groupBy(*KEYWORD_KEY).agg(
        F.min("turn").alias("first"), (F.max("turn") + 1).alias("end")
    )
    keyword_ranges, range_metrics = materialize_with_metrics(
        keyword_ranges, queries=F.max("end")
    )
    num_buckets = compute_task_count(
        queries.sparkSession, range_metrics["queries"] or 0, _QUERIES_PER_BUCKET
    )
    query_log = materialize_bucketed(
        numbered_queries.select("turn", "query_no"), ["turn"], num_buckets
    )

    initial_bounds = {"start": lit(-1).cast("long"), "stop": col("end")}
    offers = materialize(
        eligible_offers.join(keyword_ranges, KEYWORD_KEY).withColumns(initial_bounds)
    )
    converged_offers = []
    unconverged_markets = None
    for pass_number in range(1, MAX_PASSES + 1):
        offers_with_starts = materialize(_update_offer_starts(offers))
        previous_offers, (offers, pass_metrics) = offers, materialize_with_metrics(
            _update_offer_stops(offers_with_starts, query_log), moved=count_if("moved")
        )
        release(previous_offers, offers_with_starts)
        if not pass_metrics["moved"]:
            converged_offers.append(offers)
            break
        if pass_number % _PASSES_PER_PRUNE == 0 or pass_number == MAX_PASSES:
            active_markets = materialize(
                offers.filter("moved").select("market_id").distinct()
            )
            converged_offers.append(
                materialize(offers.join(active_markets, "market_id", "left_anti"))
            )
            previous_offers = offers
            offers = materialize(offers.join(active_markets, "market_id", "left_semi"))
            release(previous_offers)
    else:
        unconverged_markets = materialize(offers.select("market_id").distinct())
    offers = union_scratch_tables(converged_offers)
    budget_left = (col("left") - F.sum("bid").over(_cumulative_window())).alias(
        "budget_left"
    )
    sales = _join_queries_in_range(offers, query_log, "stop").withColumn(
        "price", col("bid")
    )
    return (
        sales.select("rule", *ADVERTISER_KEY, "query_no", "price", budget_left),
        unconverged_markets,
    )
