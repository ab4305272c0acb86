"""DuckDB reference queries for the jobs in ``amounts``."""

_AMOUNT_EXPR = (
    "CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INT) END"
)

_SEGMENTS_CTE = f"""
WITH entries AS (
    SELECT log_id, seq, ({_AMOUNT_EXPR})::BIGINT AS amount,
           1 + count(*) FILTER (line = '') OVER (PARTITION BY log_id ORDER BY seq) AS segment,
           1 + count(*) FILTER (line = '') OVER (PARTITION BY log_id) AS last_segment
    FROM (SELECT DISTINCT log_id, seq, line FROM amount_lines)
), segments AS (
    SELECT log_id, segment, sum(amount)::BIGINT AS total, count(*) AS n_amounts,
           min(seq) AS first_seq, max(seq) AS last_seq, segment < max(last_segment) AS is_closed,
           row_number() OVER (PARTITION BY log_id ORDER BY sum(amount) DESC, segment)::INT AS place
    FROM entries WHERE amount IS NOT NULL GROUP BY log_id, segment
)
"""

SEGMENT_BY_DELIMITER_SQL = f"""{_SEGMENTS_CTE}
SELECT log_id, seq, segment, amount FROM entries WHERE amount IS NOT NULL
"""

SEGMENT_TOTALS_SQL = f"""{_SEGMENTS_CTE}
SELECT log_id, segment, total, n_amounts, is_closed FROM segments
"""

TOP_K_SQL = f"""{_SEGMENTS_CTE}
SELECT log_id, place, segment, total, n_amounts FROM segments WHERE place <= 3
"""

TOP_SEGMENTS_SQL = f"""{_SEGMENTS_CTE}
SELECT log_id, count(*) AS n_segments, max(total) AS largest_total,
       (sum(total) FILTER (place <= 3))::BIGINT AS top_three_total
FROM segments GROUP BY log_id
"""

TOP_SEGMENTS_OVERALL_SQL = f"""{_SEGMENTS_CTE}
SELECT row_number() OVER (ORDER BY total DESC, log_id, segment)::INT AS place,
       log_id, segment, total, first_seq, last_seq
FROM segments ORDER BY 1 LIMIT 100
"""

SEGMENT_SUMMARY_SQL = f"""{_SEGMENTS_CTE}
SELECT log_id, count(*) AS n_segments, sum(total)::BIGINT AS grand_total,
       max(total) AS largest_total
FROM segments GROUP BY log_id
"""

WEEKLY_TOP_SEGMENTS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT log_id, seq, line, date_trunc('week', ts)::DATE AS week FROM amount_lines
), entries AS (
    SELECT log_id, week_start, {_AMOUNT_EXPR} AS amount,
           count(*) FILTER (line = '') OVER (PARTITION BY log_id, week_start ORDER BY seq) AS cuts
    FROM (SELECT DISTINCT log_id, week AS week_start FROM lines) JOIN lines USING (log_id)
    WHERE week <= week_start
), segments AS (
    SELECT log_id, week_start, sum(amount)::BIGINT AS total
    FROM entries WHERE amount IS NOT NULL GROUP BY log_id, week_start, cuts
)
SELECT log_id, week_start, max(total) AS largest_total,
       list_sum(max(total, 3))::BIGINT AS top_three_total
FROM segments GROUP BY log_id, week_start
"""

RELEASED_TOP_SEGMENTS_SQL = f"""
WITH lines AS (
    SELECT *, seq >= 0 AND count(*) FILTER (seq >= 0) OVER in_order - 1 = seq AS is_released,
           count(*) FILTER (line = '') OVER in_order AS cuts, {_AMOUNT_EXPR} AS amount
    FROM (SELECT DISTINCT log_id, seq, line FROM amount_lines)
    WINDOW in_order AS (PARTITION BY log_id ORDER BY seq)
), segments AS (
    SELECT log_id, sum(amount)::BIGINT AS total
    FROM lines WHERE is_released AND amount IS NOT NULL GROUP BY log_id, cuts
), counts AS (
    SELECT log_id, count(*) FILTER (is_released) AS n_released,
           count(*) FILTER (NOT is_released) AS n_held
    FROM lines GROUP BY log_id
)
SELECT log_id, n_released, n_held, count(total) AS n_segments, max(total) AS largest_total,
       list_sum(max(total, 3))::BIGINT AS top_three_total
FROM counts LEFT JOIN segments USING (log_id) GROUP BY ALL
"""
