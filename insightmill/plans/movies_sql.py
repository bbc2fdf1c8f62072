"""DuckDB SQL reference queries for the movie jobs, up to and including graph construction."""

from insightmill.plans.shared_sql import WHITESPACE_CHARS

_CREDITS = f"""
SELECT *, regexp_extract(entry, '[^{WHITESPACE_CHARS}]+') AS token FROM movie_lines WHERE movie_id IS NOT NULL AND token <> ''
"""

LATEST_RATINGS = """
SELECT viewer_id, movie_id, try_cast(round_even(rating, 0) AS INT) AS stars, line_no, rated_at,
       count(*) OVER pair AS versions
FROM movie_ratings
WHERE dataset = 'train' AND viewer_id IS NOT NULL AND movie_id IS NOT NULL AND stars BETWEEN 1 AND 5
WINDOW pair AS (PARTITION BY viewer_id, movie_id) QUALIFY line_no = max(line_no) OVER pair
"""

CATALOG = f"""
SELECT movie_id, arg_max(token, line_no) FILTER (file_name = 'movies') AS name,
       arg_max(token, line_no) FILTER (file_name = 'directors') AS director,
       coalesce(list(DISTINCT token ORDER BY token) FILTER (file_name = 'actors'), []) AS actors,
       coalesce(list(DISTINCT token ORDER BY token) FILTER (file_name = 'genres'), []) AS genres
FROM ({_CREDITS}) GROUP BY movie_id HAVING name IS NOT NULL
"""

GRAPH_EDGES = f"""
WITH movies AS (SELECT *, 'm' || movie_id AS key FROM ({CATALOG}))
SELECT 'u' || viewer_id AS src, key || '_' || stars AS dst, 'rated' AS edge_type
FROM ({LATEST_RATINGS}) JOIN movies USING (movie_id)
UNION ALL SELECT key, key || '_' || star, 'star' FROM movies, range(1, 6) stars(star)
UNION ALL SELECT key, 'd:' || director, 'director' FROM movies WHERE director IS NOT NULL
UNION ALL SELECT key, 'a:' || unnest(actors), 'actor' FROM movies
UNION ALL SELECT key, 'g:' || unnest(genres), 'genre' FROM movies
"""

TYPED_NODES = f"""
WITH edges AS ({GRAPH_EDGES})
SELECT src AS node_key, if(edge_type = 'rated', 'user', 'movie') AS node_type FROM edges
UNION SELECT dst, 'movie-rating' FROM edges WHERE edge_type = 'star'
UNION SELECT file_name[1] || ':' || token, rtrim(file_name, 's') FROM ({_CREDITS})
      WHERE file_name IN ('directors', 'actors', 'genres')
"""
