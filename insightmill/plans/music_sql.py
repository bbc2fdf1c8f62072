"""DuckDB SQL reference queries for the music jobs that do not require a model."""

LISTENER_TOTALS = """
SELECT user_id, sum(plays)::BIGINT AS total_plays, count(*) AS play_rows, total_plays // play_rows AS mean_plays
FROM artist_plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND plays > 0 GROUP BY user_id
"""

TOP_LISTENERS = f"""
SELECT (row_number() OVER (ORDER BY total_plays DESC, user_id))::INT AS place, *
FROM ({LISTENER_TOTALS}) QUALIFY place <= 3
"""

CANONICAL_PLAYS = """
WITH artists AS (
    SELECT artist_id, arg_max(artist_name, line_no) FILTER (artist_name IS NOT NULL) AS artist_name,
           arg_max(canonical_id, line_no) FILTER (canonical_id IS NOT NULL) AS canonical_id
    FROM artist_lines GROUP BY artist_id),
resolved AS (
    SELECT user_id, artist_id AS submitted_id, coalesce(canonical_id, artist_id) AS artist_id, plays
    FROM artist_plays LEFT JOIN artists USING (artist_id)
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND plays > 0)
SELECT user_id, artist_id, artist_name, sum(plays)::BIGINT AS plays, count(*) AS source_rows,
       count(*) FILTER (submitted_id <> artist_id) AS aliased_rows
FROM resolved LEFT JOIN artists USING (artist_id) GROUP BY user_id, artist_id, artist_name
"""

POPULARITY_OVERLAP = f"""
WITH pairs AS (
    SELECT *, ((user_id::HUGEINT * artist_id + 13) % 1000003 + 1000003) % 1000003 % 10 AS fold
    FROM ({CANONICAL_PLAYS})),
train AS (SELECT * FROM pairs WHERE fold < 4),
validation AS (SELECT * FROM pairs WHERE fold BETWEEN 4 AND 7),
users AS (SELECT user_id, count(*) AS k FROM validation GROUP BY user_id),
candidates AS (SELECT artist_id, count(*) AS listeners FROM train WHERE artist_name IS NOT NULL GROUP BY artist_id),
offers AS (
    SELECT user_id, artist_id FROM (SELECT * FROM users, candidates) ANTI JOIN train USING (user_id, artist_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, artist_id) <= k)
SELECT user_id, k, count(artist_id) AS hits, hits / k AS score, avg(score) OVER () AS mean_score
FROM users LEFT JOIN (SELECT * FROM offers SEMI JOIN validation USING (user_id, artist_id)) USING (user_id)
GROUP BY user_id, k
"""
