"""DuckDB SQL reference queries for the jobs in ``web``."""

TOP_ACTIVITY_SEGMENTS_SQL = """
WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (event_type = 'signup') OVER earlier AS segment
    FROM events WHERE user_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY event_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), segments AS (
    SELECT user_id, segment,
           sum(CASE WHEN isfinite(value) THEN round(value * 100)::BIGINT ELSE 0 END) AS cents
    FROM numbered WHERE event_type IS DISTINCT FROM 'signup' GROUP BY user_id, segment
)
SELECT row_number() OVER (ORDER BY cents DESC, user_id, segment)::INT AS place,
       user_id, segment, cents::BIGINT AS cents
FROM segments ORDER BY place LIMIT 3
"""

FIRST_DISTINCT_EVENT_RUN_SQL = """
WITH windows AS (
    SELECT user_id, event_id, row_number() OVER in_order AS position,
           list(event_type) OVER (in_order ROWS 4 PRECEDING) AS recent
    FROM (SELECT DISTINCT user_id, event_id, event_type FROM events)
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_id, event_type)
)
SELECT user_id, n, min(position) AS end_pos, arg_min(event_id, position) AS event_id
FROM (SELECT *, unnest([4, 5]) AS n FROM windows)
WHERE position >= n AND list_unique(recent[-n:]) = n GROUP BY user_id, n
"""

ACTIVITY_SPAN_OVERLAP_SQL = """
WITH spans AS (
    SELECT user_id, event_type, min(ts::DATE) AS lo, max(ts::DATE) AS hi
    FROM events WHERE ts IS NOT NULL GROUP BY user_id, event_type
)
SELECT user_id, (a.hi - a.lo + 1)::INT AS view_days, (b.hi - b.lo + 1)::INT AS purchase_days,
       greatest(least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1, 0)::INT AS overlap_days,
       overlap_days = least(view_days, purchase_days) AS is_contained
FROM spans a JOIN spans b USING (user_id) WHERE a.event_type = 'view' AND b.event_type = 'purchase'
"""

URL_HIERARCHY_ROLLUP_SQL = """
WITH split AS (
    SELECT coalesce(length(html), 0) AS size,
           regexp_extract_all(regexp_extract(url, '://([^?#]*)', 1), '[^/]+') AS parts
    FROM pages WHERE regexp_matches(url, '^[Hh][Tt][Tt][Pp][Ss]?://')
), nodes AS (
    SELECT *, unnest(range(len(parts) + 1)) AS depth,
           translate(parts[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM split
)
SELECT concat('/', array_to_string(list_prepend(host, parts[2:])[:depth], '/')) AS node_path,
       depth::INT AS depth, sum(size)::BIGINT AS total, count(*) AS n_pages
FROM nodes GROUP BY ALL
"""
