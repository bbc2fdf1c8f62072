"""DuckDB SQL reference queries for the quiz jobs."""

from insightmill.plans.shared_sql import WHITESPACE_CHARS


def _parse_number_sql(text: str, data_type: str = "DECIMAL(18, 6)") -> str:
    return f"if(regexp_full_match({text}, ' *-?[0-9]+([.][0-9]+)? *'), try_cast({text} AS {data_type}), NULL)"


def _round_half_even_sql(value: str) -> str:
    """Build SQL that rounds half to even at two decimal places, using integer billionths to detect ties."""
    billionths = f"round(({value}) * 1e9)::HUGEINT"
    return f"round_even({billionths} / 1e7, 0) / 100"


_SECONDS = """(
    60 * coalesce(try_cast(regexp_extract(time_taken, '([0-5]?[0-9]) mins', 1) AS INT), 0)
    + coalesce(try_cast(regexp_extract(time_taken, '([0-5]?[0-9]) secs', 1) AS INT), 0))"""

_NORMALIZED_HEADER = f"regexp_replace(header, '[{WHITESPACE_CHARS}]', '', 'g')"

_FULL_MARK = _parse_number_sql("regexp_extract(name, '/([^/]*)$', 1)")

_CELLS = f"""
listed_cells AS (
    SELECT file_name, row_no, student_id, generate_subscripts(cells, 1) AS place, unnest(cells, recursive := true)
    FROM quiz_rows),
first_cells AS (
    SELECT *, {_NORMALIZED_HEADER} AS name FROM listed_cells WHERE NOT starts_with(name, 'Unnamed')
    QUALIFY row_number() OVER (PARTITION BY row_no, name ORDER BY place) = 1)"""

_CLEANED = f"""{_CELLS},
given AS (
    SELECT file_name, row_no, name, {_parse_number_sql("mark")} AS value FROM first_cells WHERE name NOT IN ('grade', 'time')
    UNION ALL SELECT file_name, row_no, 'grade', {_parse_number_sql("grade")} FROM quiz_rows
    UNION ALL SELECT file_name, row_no, 'time', {_SECONDS} FROM quiz_rows),
filled AS (
    SELECT file_name, row_no, name, student_id, round(coalesce(value, mean), 11)::DECIMAL(28, 11) AS amount
    FROM quiz_rows JOIN (SELECT file_name, name, avg(value) AS mean FROM given GROUP BY ALL) USING (file_name)
    LEFT JOIN given USING (file_name, row_no, name)),
kept AS (
    SELECT * FROM filled WHERE row_no IN (
        SELECT min(row_no)
        FROM (SELECT file_name, row_no, student_id, list(amount ORDER BY name) AS amounts FROM filled GROUP BY ALL)
        GROUP BY file_name, student_id, amounts))"""

_GRADES = f"""
grades AS (SELECT file_name, {_parse_number_sql("grade")} AS value FROM quiz_rows WHERE value IS NOT NULL),
boxes AS (
    SELECT file_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM grades GROUP BY file_name)"""

_ATTEMPT_PAIRS = f"""
attempts AS (SELECT file_name, row_no, student_id, {_parse_number_sql("grade")} AS value, {_SECONDS} AS time FROM quiz_rows),
pairs AS (
    SELECT x.row_no AS row_no_x, y.row_no AS row_no_y, student_id, x.value::DOUBLE AS grade_x,
           y.value::DOUBLE AS grade_y, x.time AS time_x, y.time AS time_y, (x.value + y.value)::DOUBLE AS total_score
    FROM attempts x JOIN attempts y USING (student_id)
    WHERE x.file_name = (SELECT min(file_name) FROM quiz_rows WHERE contains(file_name, 'Tuples'))
      AND y.file_name = (SELECT min(file_name) FROM quiz_rows WHERE contains(file_name, 'Taxonomy')))"""

FILE_CATALOG = f"""
WITH {_CELLS},
topics AS (SELECT unnest(['Dictionaries', 'Exceptions', 'Functions', 'Strings', 'Taxonomy', 'Tuples']) AS topic),
picks AS (
    SELECT topic, min(file_name) AS file_name FROM topics JOIN quiz_rows ON contains(file_name, topic) GROUP BY 1),
headings AS (
    SELECT file_name, count(DISTINCT header) FILTER (starts_with(header, 'Unnamed')) AS dropped,
           list(DISTINCT header ORDER BY header) FILTER (NOT starts_with(header, 'Unnamed')) AS named
    FROM listed_cells GROUP BY file_name)
SELECT file_name, row_count, (coalesce(len(named), 0) + 6)::INT AS column_count,
       coalesce(dropped, 0)::INT AS dropped_columns, coalesce(named, []) AS headers, coalesce(picked, []) AS picked_by
FROM (SELECT file_name, count(*) AS row_count FROM quiz_rows GROUP BY file_name)
LEFT JOIN headings USING (file_name)
LEFT JOIN (SELECT file_name, list(topic ORDER BY topic) AS picked FROM picks GROUP BY file_name) USING (file_name)
"""

FIRST_ROWS = """
SELECT row_no, file_name, student_id, time_taken, grade,
       coalesce([cell.mark FOR cell IN cells IF NOT starts_with(cell.header, 'Unnamed')], []) AS marks
FROM quiz_rows QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY row_no) <= 10
"""

COLUMN_PROFILE = f"""
WITH {_CELLS},
texts AS (
    SELECT file_name, {_NORMALIZED_HEADER} AS name, mark, {_parse_number_sql("mark")} AS value, {_FULL_MARK} AS top
    FROM (SELECT file_name, header, mark FROM listed_cells
          UNION ALL SELECT file_name, grade_header, grade FROM quiz_rows)
    WHERE NOT starts_with(name, 'Unnamed'))
SELECT file_name, name AS column_name, top::DOUBLE AS full_mark, count(value) AS numeric_values,
       count(*) FILTER (mark IS NULL OR trim(mark, ' ') IN ('', '-')) AS missing_values,
       count(*) - numeric_values - missing_values AS corrupt_values,
       count(*) FILTER (value < 0 OR value > top) AS out_of_range,
       CASE WHEN count(value) FILTER (NOT contains(mark, '.')) = count(*) THEN 'integer'
            WHEN count(value) = count(mark) THEN 'decimal' ELSE 'text' END AS data_type
FROM texts GROUP BY file_name, name, top
"""

DURATIONS = f"""
SELECT row_no, file_name, {_SECONDS} AS seconds,
       coalesce(regexp_full_match(time_taken, '[0-5]?[0-9] (mins|secs|mins [0-5]?[0-9] secs)'), false) AS fully_read
FROM quiz_rows
"""

ZERO_AND_FULL_MARKS = f"""
WITH {_CELLS},
answers AS (
    SELECT row_no, name AS question, file_name, student_id,
           CASE coalesce({_parse_number_sql("mark")}, 0) WHEN 0 THEN 'zero' WHEN {_FULL_MARK} THEN 'full' END AS outcome
    FROM first_cells WHERE starts_with(name, 'Q.'))
SELECT *, count(*) OVER (PARTITION BY file_name, question, outcome) AS peers FROM answers WHERE outcome IS NOT NULL
"""

CLEAN_GRADEBOOK = f"""
WITH {_CLEANED}
SELECT file_name, row_no, name AS column_name, student_id, false AS is_mean, amount::DOUBLE AS amount FROM kept
UNION ALL
SELECT file_name, next_row, name, next_student, true, avg(amount)
FROM kept JOIN (
    SELECT file_name, max(row_no) + 1 AS next_row, max(student_id) + 1 AS next_student FROM quiz_rows GROUP BY 1
) USING (file_name)
GROUP BY file_name, next_row, name, next_student
"""

GRADE_SUMMARY = f"""
WITH {_GRADES}
SELECT file_name, count(*) AS n, {_round_half_even_sql("avg(value)")} AS mean_grade, {_round_half_even_sql("stddev_samp(value)")} AS std_grade,
       {_round_half_even_sql("min(q1)")} AS q1, {_round_half_even_sql("min(median)")} AS median, {_round_half_even_sql("min(q3)")} AS q3,
       {_round_half_even_sql("min(value)")} AS min_grade, {_round_half_even_sql("max(value)")} AS max_grade
FROM grades JOIN boxes USING (file_name) GROUP BY file_name
"""

GRADE_BOXPLOT = f"""
WITH {_GRADES},
placed AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) AS low, value > q3 + 1.5 * (q3 - q1) AS high
    FROM grades JOIN boxes USING (file_name))
SELECT file_name, min(q1)::DOUBLE AS q1, min(median)::DOUBLE AS median, min(q3)::DOUBLE AS q3,
       min(if(low, q1, least(value, q1)))::DOUBLE AS whisker_low,
       max(if(high, q3, greatest(value, q3)))::DOUBLE AS whisker_high,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM placed GROUP BY file_name
"""

GRADE_BINS = f"""
WITH {_CLEANED},
grades AS (SELECT * FROM kept WHERE name = 'grade' AND amount IS NOT NULL),
bins AS (
    SELECT file_name, bin::INT AS bin, spread, lowest + spread * if(bin = 1, -0.001, (bin - 1)::TINYINT * 0.2) AS low,
           lowest + spread * bin::TINYINT * 0.2 AS high
    FROM (SELECT file_name, min(amount) AS lowest, max(amount) - lowest AS spread FROM grades GROUP BY 1),
         range(1, 6) numbers(bin))
SELECT b.file_name, bin, low::DOUBLE AS low_edge, high::DOUBLE AS high_edge, count(amount) AS attempts,
       count(DISTINCT student_id) AS students
FROM bins b LEFT JOIN grades g ON g.file_name = b.file_name AND if(spread = 0, bin = 3, amount > low AND amount <= high)
GROUP BY b.file_name, bin, low, high
"""

COMBINED_SCORES = f"""
WITH {_ATTEMPT_PAIRS}
SELECT *, total_score IS NOT NULL
          AND row_number() OVER (ORDER BY total_score DESC NULLS LAST, row_no_x, row_no_y) = 1 AS is_top
FROM pairs
"""

FAST_FINISHERS = f"""
WITH {_ATTEMPT_PAIRS}
SELECT student_id, count(*) AS fast_pairs, min(time_x + time_y) AS least_seconds
FROM pairs WHERE time_x + time_y < 1200 GROUP BY student_id
"""
