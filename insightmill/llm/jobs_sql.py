"""DuckDB reference queries for validating the results of corpus jobs."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id <> y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

SECRET_COUNTS = r"""
SELECT doc_id,
    len([v FOR v IN regexp_extract_all(t, assignment, 2) IF length(v) >= 8]) AS n_assign,
    len([v FOR v IN regexp_extract_all(t, 'AKIA[A-Z0-9]+') IF length(v) >= 16]) AS n_access,
    len(regexp_extract_all(t, '[0-9a-f]{32,}')) AS n_hex
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS t,
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)' AS assignment
    FROM documents)
"""

COLLOCATIONS = r"""
WITH tokens AS (
    SELECT coalesce(lang, 'und') AS lang, document, unnest(found) AS token, unnest(range(len(found))) AS place
    FROM (
        SELECT lang, row_number() OVER () AS document, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]|[^.,;:!?\x20\x09-\x0D]+'
        ) AS found
        FROM documents)),
runs AS (
    SELECT lang, [word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward] AS run
    FROM (SELECT *, if(regexp_matches(token, '[.,;:!?\x0A-\x0D]'), NULL, token) AS word FROM tokens)
    WINDOW onward AS (PARTITION BY document ORDER BY place)),
grams AS (SELECT lang, run[1:k] AS w FROM runs, range(1, 5) AS lengths(k) WHERE list_count(run[1:k]) = k),
sizes AS (SELECT lang, count(run[1]) AS n FROM runs GROUP BY lang),
frequent AS (SELECT lang, w, count(*) AS f FROM grams GROUP BY ALL HAVING f >= 30),
parts AS MATERIALIZED (
    SELECT lang, w, f AS a, k, w[1:k] AS head, w[k + 1:] AS rest FROM frequent, range(1, 4) AS cut(k) WHERE k < len(w)),
cuts AS (
    SELECT x.lang, x.w, a, k, one.f AS l, other.f AS r, 2000000 * a // (one.f + other.f) AS score
    FROM parts x
    LEFT JOIN frequent one ON one.lang = x.lang AND one.w = head
    LEFT JOIN frequent other ON other.lang = x.lang AND other.w = rest
    QUALIFY row_number() OVER (PARTITION BY x.lang, x.w ORDER BY score, k) = 1),
inside AS (
    SELECT lang, w[i:j] AS w, f FROM frequent, range(1, 4) AS low(i), range(2, 5) AS high(j)
    WHERE i < j AND j <= len(w) AND j - i + 1 < len(w)),
kept AS (
    SELECT lang, array_to_string(w, ' ') AS phrase, a, l, r, score FROM cuts
    WHERE NOT EXISTS (FROM inside WHERE inside.lang = cuts.lang AND inside.w = cuts.w AND 100 * f >= 80 * a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN sizes USING (lang) QUALIFY rank <= 2000
"""
