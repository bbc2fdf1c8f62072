"""DuckDB reference queries for the segmentation jobs that do not use heuristic search."""

_NETWORK = """
members AS (
    SELECT member_id AS id, district_id,
           if(len(traits) = 48 AND len([x FOR x IN traits IF isfinite(x)]) = 48
              AND len([x FOR x IN traits IF x <> 0]) > 0, traits, NULL) AS traits
    FROM member_traits),
friends AS (
    SELECT src, dst, a.district_id AS src_district, b.district_id AS dst_district
    FROM (SELECT src, dst FROM friend_edges UNION SELECT dst, src FROM friend_edges)
    JOIN members a ON a.id = src JOIN members b ON b.id = dst WHERE src <> dst),
degrees AS (SELECT id, district_id, count(dst) AS degree FROM members LEFT JOIN friends ON src = id GROUP BY ALL),
means AS (
    SELECT district_id, list(mean ORDER BY place) AS mean_traits
    FROM (SELECT district_id, place, avg(traits[place]) AS mean
          FROM members, range(1, 49) places(place) WHERE traits IS NOT NULL GROUP BY ALL)
    GROUP BY district_id),
districts AS (
    SELECT district_id, count(*) AS members, sum(degree)::BIGINT AS degree_sum,
           (SELECT nullif(count(*), 0) FROM friends) AS arcs
    FROM degrees WHERE district_id IS NOT NULL GROUP BY district_id)"""

EDGE_SIMILARITY = f"""
WITH {_NETWORK}
SELECT src AS member_a, dst AS member_b, list_cosine_similarity(a.traits, b.traits) AS similarity
FROM friends JOIN members a ON a.id = src JOIN members b ON b.id = dst WHERE src < dst
"""

PROFILES = f"""
WITH {_NETWORK}
SELECT district_id, members, degree_sum, coalesce(inside, 0) AS inner_edges,
       2 * inner_edges / arcs - pow(degree_sum / arcs, 2) AS modularity, mean_traits
FROM districts LEFT JOIN means USING (district_id)
LEFT JOIN (
    SELECT src_district AS district_id, count(*) AS inside
    FROM friends WHERE src < dst AND src_district = dst_district GROUP BY 1
) USING (district_id)
"""

CONTRACTED_GRAPH = f"""
WITH {_NETWORK},
directions AS (SELECT * FROM means WHERE len([x FOR x IN mean_traits IF x <> 0]) > 0)
SELECT district_a, district_b, weight, list_cosine_similarity(a.mean_traits, b.mean_traits) AS similarity
FROM (SELECT src_district AS district_a, dst_district AS district_b, count(*) AS weight
      FROM friends WHERE src_district < dst_district GROUP BY ALL)
LEFT JOIN directions a ON a.district_id = district_a LEFT JOIN directions b ON b.district_id = district_b
"""

MOVE_GAINS = f"""
WITH {_NETWORK},
options AS (
    SELECT id, district_id, sum(link)::BIGINT AS links
    FROM (SELECT id, district_id, 0 AS link FROM members UNION ALL SELECT src, dst_district, 1 FROM friends)
    GROUP BY ALL),
cosines AS (
    SELECT o.id, o.district_id, links, coalesce(sum(list_cosine_similarity(own.traits, other.traits)), 0) AS cosine_sum
    FROM options o JOIN members own ON own.id = o.id JOIN members other ON other.district_id = o.district_id
    GROUP BY ALL)
SELECT id AS member_id, c.district_id, links, coalesce((links - degree * degree_sum / arcs) / arcs, 0) AS link_gain,
       cosine_sum / d.members / d.members AS trait_gain, 0.5 * link_gain + 0.5 * trait_gain AS gain
FROM cosines c JOIN districts d USING (district_id) JOIN degrees USING (id)
"""

MEMBERSHIP_FILES = """
SELECT member_id, dense_rank() OVER (ORDER BY first_id) AS community_no,
       row_number() OVER (PARTITION BY first_id ORDER BY member_id) AS place,
       count(*) OVER (PARTITION BY first_id) AS community_size
FROM (SELECT member_id, min(member_id) OVER (PARTITION BY district_id) AS first_id
      FROM member_traits WHERE district_id IS NOT NULL)
"""

REACH_BY_STEP = f"""
WITH RECURSIVE {_NETWORK},
visits(id, step) AS (
    SELECT min(id), 1 FROM members WHERE district_id IS NOT NULL GROUP BY district_id
    UNION SELECT dst, step + 1 FROM visits JOIN friends ON src = id WHERE step < 16),
firsts AS (SELECT id, min(step) AS step FROM visits GROUP BY id)
SELECT step::INT AS step, count(id) AS newly_reached, (sum(count(id)) OVER (ORDER BY step))::BIGINT AS reached,
       reached / (SELECT nullif(count(*), 0) FROM members) AS coverage
FROM range(1, 17) steps(step) LEFT JOIN firsts USING (step) GROUP BY step
"""

SIMILAR_PAIRS = f"""
WITH {_NETWORK},
classes AS (SELECT traits, min(id) AS profile, count(*) AS size FROM members WHERE traits IS NOT NULL GROUP BY traits)
SELECT a.profile AS profile_a, b.profile AS profile_b, list_cosine_similarity(a.traits, b.traits) AS similarity,
       a.size AS members_a, b.size AS members_b,
       if(a.profile = b.profile, a.size * (a.size - 1) // 2, a.size * b.size) AS member_pairs
FROM classes a JOIN classes b ON a.profile <= b.profile WHERE round(similarity, 9) >= 0.8 AND member_pairs > 0
"""
