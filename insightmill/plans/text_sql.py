"""DuckDB reference queries for the text and sentiment jobs that have closed-form results."""

from insightmill.plans.shared_sql import WHITESPACE_CHARS, strip_whitespace_sql

_DOCUMENTS = f"""
texts AS MATERIALIZED (
    SELECT post_id, dataset, label,
           [lower(piece) FOR piece IN regexp_split_to_array(body, '[{WHITESPACE_CHARS}]') IF length(piece) >= 3] AS tokens
    FROM posts),
documents AS (
    SELECT * FROM texts WHERE dataset IN ('train', 'test') AND label IN ('pos', 'neg') AND len(tokens) > 0),
stop_words AS (SELECT {strip_whitespace_sql("word")} AS word FROM word_lists WHERE list_name = 'stop' AND word IS NOT NULL)"""

_FEATURES = f"""{_DOCUMENTS},
held AS (SELECT post_id, dataset, label, unnest(list_distinct(tokens)) AS word FROM texts),
sizes AS (
    SELECT count(*) FILTER (label = 'pos') AS pos_size, count(*) FILTER (label = 'neg') AS neg_size
    FROM documents WHERE dataset = 'train'),
frequencies AS (
    SELECT word, count(*) FILTER (label = 'pos') AS pos_docs, count(*) FILTER (label = 'neg') AS neg_docs
    FROM held ANTI JOIN stop_words USING (word) WHERE dataset = 'train' GROUP BY word),
features AS (
    SELECT *, (row_number() OVER (ORDER BY word) - 1)::INT AS number,
           (pos_docs + 1) / (pos_size + 2) AS pos_p, (neg_docs + 1) / (neg_size + 2) AS neg_p
    FROM frequencies, sizes
    WHERE (pos_docs > 0 AND 100 * pos_docs >= pos_size OR neg_docs > 0 AND 100 * neg_docs >= neg_size)
      AND (pos_docs >= 2 * neg_docs OR neg_docs >= 2 * pos_docs))"""

_BERNOULLI = f"""{_FEATURES},
scored AS (
    SELECT post_id, dataset, label,
           ln(min(s.pos_size / s.neg_size)) + coalesce(
               sum(ln(if(list_contains(tokens, word), pos_p / neg_p, (1 - pos_p) / (1 - neg_p)))), 0) AS log_odds,
           if(log_odds > 1e-9, 'pos', 'neg') AS predicted
    FROM texts, sizes s LEFT JOIN features ON true
    WHERE len(tokens) > 0 AND s.pos_size > 0 AND s.neg_size > 0 GROUP BY post_id, dataset, label)"""

_EMBEDDED = f"""{_DOCUMENTS},
vectors AS (SELECT DISTINCT word, vector FROM word_lists WHERE list_name = 'vectors' AND len(vector) = 50),
entries AS MATERIALIZED (
    SELECT post_id, dataset, label, place, count(*)::INT AS token_count, count(vector)::INT AS known_tokens,
           sum(if(isfinite(vector[place]), vector[place]::DOUBLE, 0)) / greatest(known_tokens, 1) AS x
    FROM (SELECT post_id, dataset, label, unnest(tokens) AS word FROM documents)
    LEFT JOIN vectors USING (word), range(1, 51) places(place)
    GROUP BY post_id, dataset, label, place)"""

_SENTIMENT_WORDS = f"""
lexicon AS (
    SELECT {strip_whitespace_sql("word")} AS word, max(list_name) AS sentiment
    FROM word_lists WHERE list_name IN ('positive', 'negative') GROUP BY 1),
timed AS (SELECT *, to_timestamp(floor(epoch_us(posted_at) / 1e7) * 10) AS window_start FROM posts),
found AS (
    SELECT * FROM (SELECT post_id, window_start, unnest(string_split(body, ' ')) AS word FROM timed)
    JOIN lexicon USING (word) WHERE word <> '')"""

TOKENS = f"""
WITH {_DOCUMENTS}
SELECT documents.*, [token FOR token IN tokens IF NOT list_contains(stops, token)] AS content_tokens
FROM documents, (SELECT coalesce(list(word), []) AS stops FROM stop_words)
"""

VOCABULARY = f"""
WITH {_DOCUMENTS}
SELECT word, count(*) AS occurrences, count(DISTINCT post_id) AS post_count,
       row_number() OVER (ORDER BY occurrences DESC, word) - 1 AS word_index
FROM (SELECT post_id, unnest(tokens) AS word FROM texts) GROUP BY word
"""

FEATURE_WORDS = f"""
WITH {_FEATURES} SELECT word, pos_docs, neg_docs, if(pos_docs > neg_docs, 'pos', 'neg') AS leaning FROM features
"""

BINARY_VECTORS = f"""
WITH {_FEATURES}
SELECT post_id, dataset, label, (SELECT count(*) FROM features)::INT AS vector_size,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS ones
FROM held SEMI JOIN documents USING (post_id) LEFT JOIN features USING (word) GROUP BY post_id, dataset, label
"""

BERNOULLI_PREDICTIONS = f"""
WITH {_BERNOULLI}
SELECT post_id, label AS actual, predicted, log_odds FROM scored WHERE dataset = 'test' AND label IN ('pos', 'neg')
"""

UNLABELLED_PREDICTIONS = f"""
WITH {_BERNOULLI} SELECT post_id, predicted, log_odds FROM scored WHERE label IS NULL
"""

PRETRAINED_VECTORS = f"""
WITH {_EMBEDDED}
SELECT post_id, token_count, known_tokens, list(x ORDER BY place) AS embedding FROM entries GROUP BY ALL
"""

GAUSSIAN_PREDICTIONS = f"""
WITH {_EMBEDDED},
train AS (SELECT * FROM entries WHERE dataset = 'train'),
smoothing AS (SELECT 1e-9 * max(spread) AS extra FROM (SELECT var_pop(x) AS spread FROM train GROUP BY place)),
classes AS (
    SELECT label AS class, place, count(*) AS size, avg(x) AS mean, var_pop(x) + min(extra) AS spread
    FROM train, smoothing WHERE extra > 0 GROUP BY label, place),
scored AS (
    SELECT post_id, label AS actual,
           sum(if(class = 'pos', 1, -1) * (ln(size) / 50 - ln(spread) / 2 - pow(x - mean, 2) / spread / 2)) AS log_odds
    FROM entries JOIN classes USING (place) WHERE dataset = 'test'
    GROUP BY post_id, label HAVING count(DISTINCT class) = 2)
SELECT post_id, actual, if(log_odds > 0, 'pos', 'neg') AS predicted, log_odds FROM scored
"""

SENTIMENT_TOTALS = f"""
WITH {_SENTIMENT_WORDS}
SELECT sentiment, count(word) AS words
FROM (VALUES ('positive'), ('negative')) sentiments(sentiment) LEFT JOIN found USING (sentiment) GROUP BY sentiment
"""

SENTIMENT_WINDOWS = f"""
WITH {_SENTIMENT_WORDS}
SELECT window_start, sentiment, count(*) AS words, count(DISTINCT post_id) AS post_count
FROM found WHERE window_start IS NOT NULL GROUP BY ALL
"""

SENTIMENT_WORD_COUNTS = f"""
WITH {_SENTIMENT_WORDS}
SELECT word, sentiment, count(*) AS occurrences, min(post_id) AS first_post_id, max(post_id) AS last_post_id
FROM found GROUP BY ALL
"""

RUNNING_SERIES = f"""
WITH {_SENTIMENT_WORDS}
SELECT window_start, row_number() OVER so_far - 1 AS time_step,
       count(*) FILTER (sentiment = 'positive') AS positive_words,
       count(*) FILTER (sentiment = 'negative') AS negative_words,
       (sum(positive_words) OVER so_far)::BIGINT AS positive_total,
       (sum(negative_words) OVER so_far)::BIGINT AS negative_total
FROM (SELECT DISTINCT window_start FROM timed WHERE window_start IS NOT NULL) LEFT JOIN found USING (window_start)
GROUP BY window_start WINDOW so_far AS (ORDER BY window_start)
"""

CLOSED_WINDOWS = f"""
WITH {_SENTIMENT_WORDS},
judged AS (
    SELECT post_id, window_start,
           max(epoch_us(posted_at)) OVER (ORDER BY post_id) >= epoch_us(window_start) + 70000000 AS late
    FROM timed WHERE posted_at IS NOT NULL)
SELECT window_start, count(DISTINCT post_id) FILTER (NOT late) AS post_count,
       count(*) FILTER (NOT late AND sentiment = 'positive') AS positive_words,
       count(*) FILTER (NOT late AND sentiment = 'negative') AS negative_words,
       count(DISTINCT post_id) FILTER (late) AS late_posts
FROM judged LEFT JOIN found USING (post_id, window_start) GROUP BY window_start
"""

TOPIC_MOODS = f"""
WITH {_SENTIMENT_WORDS},
scores AS (SELECT post_id, sum(if(sentiment = 'positive', 1, -1)) AS score FROM found GROUP BY post_id),
listed AS (SELECT {strip_whitespace_sql("word")} AS topic FROM word_lists WHERE list_name IN ('positive', 'negative', 'stop')),
mentions AS (
    SELECT topic, post_id, coalesce(score, 0) AS score, count(*) OVER (PARTITION BY topic) AS posts,
           row_number() OVER (PARTITION BY topic ORDER BY post_id DESC) AS age
    FROM (SELECT DISTINCT post_id, unnest(string_split(body, ' ')) AS topic FROM posts)
    ANTI JOIN listed USING (topic) LEFT JOIN scores USING (post_id) WHERE topic <> '')
SELECT topic, count(*) AS post_count, max(post_id) AS last_post_id,
       sum(score * pow(0.75, age - 1) * if(age = posts, 1, 0.25)) AS mood
FROM mentions GROUP BY topic
"""
