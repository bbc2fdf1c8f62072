"""DuckDB SQL reference queries for the price jobs, up to and including the kernel estimates."""

WINDOW_CHECKS = """
SELECT dataset, sample_id, span,
       CASE WHEN span NOT IN (90, 180, 360) THEN 'bad_span'
            WHEN len(prices) IS DISTINCT FROM span THEN 'bad_length'
            WHEN len([price FOR price IN prices IF isfinite(price)]) < span THEN 'bad_value'
            WHEN list_min(prices) = list_max(prices) THEN 'flat' ELSE 'ok' END AS verdict,
       list_avg(if(verdict = 'ok', prices, NULL)) AS mean_price,
       list_stddev_pop(if(verdict = 'ok', prices, NULL)) AS std_price,
       if(verdict = 'ok', prices[-1], NULL) AS last_price,
       coalesce(isfinite(next_change), false) AS has_target
FROM price_windows
"""

_CORRELATIONS = f"""
usable AS MATERIALIZED (
    SELECT dataset, sample_id, span, next_change, [(price - mean_price) / std_price FOR price IN prices] AS scores
    FROM price_windows JOIN ({WINDOW_CHECKS}) USING (dataset, sample_id, span) WHERE verdict = 'ok'),
correlations AS (
    SELECT own.dataset, own.sample_id, span, past.sample_id AS match_id, past.next_change AS match_change,
           list_dot_product(own.scores, past.scores) / span AS similarity
    FROM usable own JOIN usable past USING (span)
    WHERE own.dataset IN ('train2', 'test') AND past.dataset = 'train1')"""

KERNEL_ESTIMATES = f"""
WITH {_CORRELATIONS}
SELECT dataset, sample_id, span, count(match_id) AS reference_windows,
       sum(match_change * exp(2 * similarity)) / sum(exp(2 * similarity)) AS estimate
FROM usable LEFT JOIN (SELECT * FROM correlations WHERE isfinite(match_change)) USING (dataset, sample_id, span)
WHERE dataset IN ('train2', 'test') GROUP BY dataset, sample_id, span
"""

NEAREST_WINDOWS = f"""
WITH {_CORRELATIONS}
SELECT sample_id, span,
       (row_number() OVER (PARTITION BY sample_id, span ORDER BY round(similarity, 9) DESC, match_id))::INT AS place,
       match_id, similarity, match_change
FROM correlations WHERE dataset = 'test' QUALIFY place <= 5
"""

COMPLETE_TEST_SAMPLES = f"""
SELECT sample_id, max(estimate) FILTER (span = 90) AS estimate90, max(estimate) FILTER (span = 180) AS estimate180,
       max(estimate) FILTER (span = 360) AS estimate360
FROM ({KERNEL_ESTIMATES}) WHERE dataset = 'test' GROUP BY sample_id HAVING count(estimate) = 3
"""
