"""DuckDB SQL reference queries for the graph jobs, computing each result directly from its definition."""

_GRAPH_CTES = """
listed AS (SELECT * FROM friend_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT src AS id FROM listed UNION SELECT dst FROM listed),
arcs AS (SELECT src, dst FROM listed WHERE src <> dst UNION SELECT dst, src FROM listed WHERE src <> dst),
degrees AS (SELECT id, count(dst) AS degree FROM vertices LEFT JOIN arcs ON id = src GROUP BY id)"""

_REACHABILITY_CTES = f"""{_GRAPH_CTES},
reach(id, other, distance) USING KEY (id, other) AS (
    SELECT id, id, 0 FROM vertices
    UNION ALL
    SELECT DISTINCT r.id, dst, r.distance + 1 FROM reach r JOIN arcs ON r.other = src
    ANTI JOIN recurring.reach known ON known.id = r.id AND known.other = dst)"""

SIZE_REPORT = f"""
WITH {_GRAPH_CTES}
SELECT count(*) AS listed_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS broken_rows,
       count(*) FILTER (src = dst) AS loop_rows,
       (SELECT count(*) FROM vertices) AS vertices,
       (SELECT count(*) FROM degrees WHERE degree = 0) AS lone_vertices,
       (SELECT count(DISTINCT (src, dst)) FROM listed WHERE src <> dst) AS directed_edges,
       (SELECT count(*) FROM arcs WHERE src < dst) AS undirected_edges,
       (SELECT coalesce(max(degree), 0) FROM degrees) AS max_degree
FROM friend_edges
"""

SIMPLE_EDGES = f"""
WITH {_GRAPH_CTES}
SELECT src, dst,
       (SELECT count(*) FROM listed l WHERE l.src = a.src AND l.dst = a.dst) AS listed,
       (SELECT count(*) FROM listed l WHERE l.src = a.dst AND l.dst = a.src) AS listed_reversed
FROM arcs a
"""

ADJACENCY_LISTS = f"""
WITH {_GRAPH_CTES}
SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbours, count(dst) AS degree
FROM vertices LEFT JOIN arcs ON id = src GROUP BY id
"""

DISTRICT_SUBGRAPHS = f"""
WITH {_GRAPH_CTES}
SELECT id, own.district_id,
       coalesce(list(dst ORDER BY dst) FILTER (other.district_id = own.district_id), []) AS neighbours,
       count(dst) FILTER (other.district_id IS DISTINCT FROM own.district_id) AS outside
FROM vertices JOIN member_traits own ON own.member_id = id
LEFT JOIN arcs ON src = id LEFT JOIN member_traits other ON other.member_id = dst
WHERE own.district_id IS NOT NULL GROUP BY id, own.district_id
"""

DEGREE_DISTRIBUTION = f"""
WITH {_GRAPH_CTES} SELECT degree, count(*) AS vertices FROM degrees WHERE degree > 0 GROUP BY degree
"""

POWER_LAW_FIT = f"""
WITH {_GRAPH_CTES},
sample AS (
    SELECT 'degree' AS series, degree AS x FROM degrees WHERE degree > 0
    UNION ALL SELECT 'count', count(*) FROM degrees WHERE degree > 0 GROUP BY degree),
tails AS (
    SELECT series, xmin, x, count(*) OVER tail AS tail_size, max(x) OVER tail AS largest,
           1 + tail_size / sum(ln(x / xmin)) OVER tail AS alpha, rank() OVER (tail ORDER BY x) - 1 AS below
    FROM (SELECT DISTINCT series, x AS xmin FROM sample) JOIN sample USING (series)
    WHERE x >= xmin WINDOW tail AS (PARTITION BY series, xmin))
SELECT series, xmin, tail_size, max(alpha) AS alpha,
       max(abs(below / tail_size - 1 + pow(x / xmin, 1 - alpha))) AS ks_distance
FROM tails WHERE xmin < largest GROUP BY series, xmin, tail_size
QUALIFY row_number() OVER (PARTITION BY series ORDER BY ks_distance, xmin) = 1
"""

COMPONENTS = f"""
WITH RECURSIVE {_REACHABILITY_CTES} SELECT id, min(other) AS component, count(*) AS component_size FROM reach GROUP BY id
"""

CLOSENESS = f"""
WITH RECURSIVE {_REACHABILITY_CTES}
SELECT id, count(*) - 1 AS reachable, sum(distance)::BIGINT AS distance_sum, 1 / nullif(distance_sum, 0) AS closeness
FROM reach GROUP BY id
"""

LANDMARK_DISTANCES = """
WITH RECURSIVE directed AS (SELECT DISTINCT src, dst FROM friend_edges WHERE src <> dst),
landmarks AS (SELECT dst FROM directed GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 10),
paths(landmark, id, distance) USING KEY (landmark, id) AS (
    SELECT dst, dst, 0 FROM landmarks
    UNION ALL
    SELECT DISTINCT p.landmark, src, p.distance + 1 FROM paths p JOIN directed ON dst = p.id
    ANTI JOIN recurring.paths known ON known.landmark = p.landmark AND known.id = src)
SELECT * FROM paths
"""

PAIR_DISTANCES = f"""
WITH RECURSIVE {_REACHABILITY_CTES},
pairs AS (
    SELECT member_id AS id, coalesce(lead(member_id) OVER ring, first(member_id) OVER ring) AS other
    FROM member_traits WINDOW ring AS (PARTITION BY district_id ORDER BY member_id))
SELECT id, other AS other_id, distance FROM pairs LEFT JOIN reach USING (id, other)
"""
