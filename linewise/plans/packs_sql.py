"""DuckDB reference queries for the jobs in ``packs``."""

_ITEMS_CTE = """
WITH lines AS (
    SELECT DISTINCT log_id, seq, line FROM pack_lines
), items AS (
    SELECT *, CASE WHEN unicode(item) BETWEEN 97 AND 122 THEN unicode(item) - 96
                   WHEN unicode(item) BETWEEN 65 AND 90 THEN unicode(item) - 38 END AS weight
    FROM (
        SELECT log_id, seq, floor(seq / 3)::BIGINT AS group_no, length(line) // 2 AS middle,
               unnest(range(length(line)))::INT AS pos, unnest(string_split(line, '')) AS item
        FROM lines WHERE line <> ''
    )
), in_halves AS (
    SELECT log_id, seq, item, weight FROM items GROUP BY ALL
    HAVING bool_or(pos < middle) AND bool_or(pos >= middle)
), in_groups AS (
    SELECT log_id, group_no, item, weight FROM items GROUP BY ALL HAVING count(DISTINCT seq) = 3
)
"""

COMMON_ITEMS_SQL = f"{_ITEMS_CTE} SELECT * FROM in_halves"

GROUP_INTERSECTION_SQL = f"{_ITEMS_CTE} SELECT * FROM in_groups"

SHARED_ITEM_WEIGHTS_SQL = f"""{_ITEMS_CTE}
SELECT log_id, coalesce(halves, 0)::BIGINT AS halves_weight,
       coalesce(threes, 0)::BIGINT AS groups_weight
FROM (SELECT DISTINCT log_id FROM lines)
LEFT JOIN (SELECT log_id, sum(weight) AS halves FROM in_halves GROUP BY log_id) USING (log_id)
LEFT JOIN (SELECT log_id, sum(weight) AS threes FROM in_groups GROUP BY log_id) USING (log_id)
"""

ITEM_FREQUENCIES_SQL = f"""{_ITEMS_CTE}
SELECT item, count(*) AS n_occurrences, count(DISTINCT (log_id, seq)) AS n_lines,
       count(DISTINCT log_id) AS n_logs
FROM items GROUP BY item
"""

LINE_HALVES_SQL = f"""{_ITEMS_CTE}
SELECT log_id, seq, left(line, length(line) // 2) AS first_half,
       substr(line, length(line) // 2 + 1) AS second_half
FROM lines
"""

ASSORTMENTS_SQL = f"""{_ITEMS_CTE}
SELECT log_id, seq, coalesce(string_agg(DISTINCT item, '' ORDER BY item), '') AS assortment
FROM lines LEFT JOIN items USING (log_id, seq) GROUP BY log_id, seq
"""

DISTINCT_ITEMS_SQL = f"{_ITEMS_CTE} SELECT DISTINCT log_id, seq, item FROM items"

ITEM_POSITIONS_SQL = f"{_ITEMS_CTE} SELECT log_id, seq, pos, item FROM items"

LINE_SLOTS_SQL = """
SELECT DISTINCT log_id, seq, floor(seq / 3)::BIGINT AS group_no, (seq - 3 * group_no)::INT AS slot
FROM pack_lines
"""
