"""DuckDB reference queries for the ad jobs whose results do not depend on arrival order."""

from insightmill.plans.shared_sql import strip_whitespace_sql

ADVERTISER_BUDGETS = """
WITH advertisers AS (
    SELECT market_id, advertiser_id,
           coalesce(first(budget ORDER BY line_no) FILTER (budget IS NOT NULL), 0)::DECIMAL(18, 2) AS budget,
           count(budget) AS budget_lines,
           count(keyword) FILTER (bid > 0) AS usable_bids,
           count(*) - usable_bids AS rejected_bids,
           count(DISTINCT keyword) FILTER (bid > 0) AS keywords
    FROM ad_bids GROUP BY market_id, advertiser_id)
SELECT *, (sum(budget) OVER (PARTITION BY market_id))::DECIMAL(18, 2) AS market_budget FROM advertisers
"""

BID_RANKING = """
SELECT line_no, market_id, keyword, advertiser_id, bid::DECIMAL(18, 2) AS bid,
       row_number() OVER (PARTITION BY market_id, keyword ORDER BY bid DESC, line_no) AS bid_rank
FROM ad_bids WHERE keyword IS NOT NULL AND bid > 0
"""

KEYWORD_DEMAND = f"""
WITH demand AS (
    SELECT market_id, {strip_whitespace_sql("query_text")} AS phrase, count(*) AS searches
    FROM ad_queries WHERE phrase <> '' GROUP BY ALL),
supply AS (
    SELECT market_id, keyword AS phrase, count(DISTINCT advertiser_id) AS bidders, max(bid) AS top_bid,
           arg_min(advertiser_id, bid_rank) AS top_advertiser_id
    FROM ({BID_RANKING}) GROUP BY ALL)
SELECT market_id, phrase, searches, coalesce(bidders, 0) AS bidders, top_bid, top_advertiser_id,
       coalesce(searches * top_bid, 0)::DECIMAL(18, 2) AS unlimited_revenue
FROM demand LEFT JOIN supply USING (market_id, phrase)
"""
