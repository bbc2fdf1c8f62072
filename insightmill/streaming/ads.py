"""Streaming ad allocation for incoming search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from insightmill.operators.ads.bids import (
    ADVERTISER_KEY,
    KEYWORD_KEY,
    MONEY_TYPE,
    to_money,
    offers,
    count_searches,
)
from insightmill.operators.ads.placement import (
    ACCOUNT_KEY,
    charge_accounts,
    initialize_accounts,
    place_queries,
)
from insightmill.operators.joins import join_aggregate
from insightmill.sources.ads import QUERIES_SCHEMA, read_bids, read_queries
from insightmill.storage.scratch import materialize, scratch_scope
from insightmill.streaming.feeds import Feed, InputSpec, Live
from insightmill.streaming.tables import AppendTable, UpsertTable

QUERIES_INPUT = InputSpec(QUERIES_SCHEMA, read_queries, order_by="query_no")

_BALANCES_SCHEMA = (
    f"rule string, market_id bigint, advertiser_id bigint, budget_left {MONEY_TYPE}"
)


def stream_ad_budgets(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    rule: str = "msvv",
    live: Live | None = None,
) -> DataFrame:
    """Allocate queries to advertisers per micro-batch and return each advertiser's wins, spend and remaining budget.

    Appends allocations to ``assignments`` and upserts remaining budgets into ``balances``. Each batch starts from the
    balances as of the previous batch, so replaying it after a restart is idempotent and never double-charges.
    """
    bids = read_bids(spark, data)
    initial_accounts = materialize(initialize_accounts(bids, [rule]))
    all_offers = offers(bids)
    feed = Feed(spark, QUERIES_INPUT, data, output, live)
    assignments = AppendTable(
        spark,
        f"{feed.folder}/assignments",
        f"{_BALANCES_SCHEMA}, query_no bigint, price {MONEY_TYPE}",
    )
    balances = UpsertTable(
        spark, f"{feed.folder}/balances", _BALANCES_SCHEMA, ACCOUNT_KEY
    )

    @scratch_scope()
    def process_batch(queries: DataFrame, batch_id: int) -> None:
        matching_offers = materialize(
            join_aggregate(
                all_offers, count_searches(queries), KEYWORD_KEY, "left_semi"
            )
        )
        bidders = initial_accounts.join(matching_offers, ADVERTISER_KEY, "left_semi")
        accounts = charge_accounts(
            bidders, balances.read(before=batch_id, only=bidders)
        )
        batch_assignments = assignments.append(
            place_queries(queries, matching_offers, accounts), batch_id
        )
        balances.upsert(
            batch_assignments.groupBy(*ACCOUNT_KEY).agg(
                F.min("budget_left").alias("budget_left")
            ),
            batch_id,
        )

    feed.run(sales=feed.rows.writeStream.foreachBatch(process_batch))
    wins = assignments.read().groupBy(*ADVERTISER_KEY).count()
    return (
        charge_accounts(initial_accounts, balances.read())
        .join(wins, ADVERTISER_KEY, "left")
        .select(
            *ADVERTISER_KEY,
            coalesce("count", lit(0)).alias("wins"),
            to_money(col("budget") - col("budget_left")).alias("spent"),
            "budget_left",
        )
    )
