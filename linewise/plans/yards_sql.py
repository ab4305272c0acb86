"""DuckDB SQL reference queries for the jobs in ``yards`` that do not replay transfers."""

_LINES_CTE = r"""
WITH parsed AS (
    SELECT DISTINCT log_id, seq, line, TRY_CAST(string_split(line, ' ') AS INT[]) AS n,
           CASE WHEN regexp_full_match(line, '(\[[A-Z]\]|   )( (\[[A-Z]\]|   ))* ?') THEN 'drawing'
                WHEN regexp_full_match(line, 'move [0-9]+ from [0-9]+ to [0-9]+')
                     AND n[2] >= 0 AND n[4] > 0 AND n[6] > 0 THEN 'transfer'
                WHEN line = '' THEN 'empty' ELSE 'other' END AS line_type
    FROM yard_lines
), cells AS (
    SELECT log_id, seq, (start // 4 + 1)::INT AS location, line[start + 2] AS item
    FROM (
        SELECT *, unnest(range(0, length(line), 4)) AS start FROM parsed WHERE line_type = 'drawing'
    )
    WHERE item <> ' '
), loads AS (
    SELECT log_id, min(seq) AS loaded_at FROM parsed WHERE line = '' GROUP BY log_id
), stacks AS (
    SELECT log_id, location, count(*)::INT AS height,
           string_agg(item, '' ORDER BY seq DESC) AS bottom_up,
           string_agg(item, '' ORDER BY seq) AS top_down
    FROM cells JOIN loads USING (log_id) WHERE seq < loaded_at GROUP BY log_id, location
)
"""

CLASSIFY_LINES_SQL = f"""{_LINES_CTE}
SELECT log_id, seq, line_type, fields[2] AS quantity, fields[4] AS from_location,
       fields[6] AS to_location
FROM (SELECT *, CASE WHEN line_type = 'transfer' THEN n END AS fields FROM parsed)
"""

DRAWING_CELLS_SQL = f"{_LINES_CTE} SELECT * FROM cells"

STARTING_STACKS_SQL = f"{_LINES_CTE} SELECT * FROM stacks"

STARTING_TOPS_SQL = f"""{_LINES_CTE}
SELECT log_id, coalesce(string_agg(top_down[1], '' ORDER BY location), '') AS tops
FROM loads LEFT JOIN stacks USING (log_id) GROUP BY log_id
"""
