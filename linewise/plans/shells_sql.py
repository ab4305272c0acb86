"""DuckDB reference queries for the jobs in ``shells``."""

_FILES_CTE = """
WITH RECURSIVE fields AS (
    SELECT DISTINCT log_id, seq, line, string_split(line, ' ') AS f FROM shell_lines
), events AS MATERIALIZED (
    SELECT log_id, seq, line,
           CASE WHEN f[1] = '$' AND f[2] = 'cd' AND f[3] <> '' THEN f[3] END AS name,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT)
           END AS file_size,
           count(name) OVER (PARTITION BY log_id ORDER BY seq) AS n_moves
    FROM fields
), moves AS MATERIALIZED (
    SELECT log_id, n_moves, name FROM events WHERE name IS NOT NULL
), stacks AS (
    SELECT DISTINCT log_id, 0::BIGINT AS n_moves, []::VARCHAR[] AS stack FROM moves
    UNION ALL
    SELECT moves.log_id, moves.n_moves,
           CASE WHEN name = '..' THEN array_pop_back(stack) ELSE list_append(stack, name) END
    FROM stacks JOIN moves ON moves.log_id = stacks.log_id AND moves.n_moves = stacks.n_moves + 1
), files AS (
    SELECT log_id, seq, line, stack, file_size FROM events JOIN stacks USING (log_id, n_moves)
    WHERE file_size IS NOT NULL AND len(stack) > 0
), counted AS (
    SELECT *, regexp_replace(array_to_string(stack[:level], '/'), '^//', '/') AS dir_path
    FROM (SELECT *, unnest(range(1, len(stack) + 1)) AS level FROM files)
), totals AS (
    SELECT log_id, dir_path, sum(file_size)::BIGINT AS total, count(*) AS n_files
    FROM counted GROUP BY log_id, dir_path
), chosen AS (
    SELECT log_id, need, dir_path, total
    FROM totals
    JOIN (SELECT log_id, total - 40000000 AS need FROM totals WHERE dir_path = '/') USING (log_id)
    WHERE total > need
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY total, dir_path) = 1
)
"""

RESOLVE_PATHS_SQL = f"""{_FILES_CTE}
SELECT log_id, seq, dir_path, level::INT AS depth, file_size FROM counted WHERE level = len(stack)
"""

ENTERED_PATHS_SQL = f"""{_FILES_CTE}
SELECT log_id, regexp_replace(array_to_string(stack, '/'), '^//', '/') AS dir_path,
       count(*) AS n_entries
FROM moves JOIN stacks USING (log_id, n_moves) WHERE name <> '..' GROUP BY ALL
"""

HIERARCHY_ROLLUP_SQL = f"{_FILES_CTE} SELECT * FROM totals"

SMALLEST_ABOVE_SQL = f"{_FILES_CTE} SELECT * FROM chosen"

HIERARCHY_USAGE_SQL = f"""{_FILES_CTE}, small AS (
    SELECT log_id, sum(total) AS small_total FROM totals WHERE total < 100000 GROUP BY log_id
)
SELECT log_id, coalesce(small_total, 0)::BIGINT AS small_total, total AS delete_total
FROM (SELECT DISTINCT log_id FROM shell_lines)
LEFT JOIN small USING (log_id) LEFT JOIN chosen USING (log_id)
"""

LARGEST_PATHS_SQL = f"""{_FILES_CTE}
SELECT row_number() OVER (ORDER BY sum(total) DESC, dir_path)::INT AS place, dir_path,
       sum(total)::BIGINT AS total, count(*) AS n_logs
FROM totals GROUP BY dir_path ORDER BY place LIMIT 100
"""

DUPLICATE_DIRECTORIES_SQL = f"""{_FILES_CTE}, contents AS (
    SELECT log_id, dir_path,
           list_sort(list(DISTINCT list_append(stack[level + 1:], line))) AS content
    FROM counted GROUP BY log_id, dir_path
)
SELECT log_id, dir_path, count(*) OVER (PARTITION BY content) AS n_copies,
       first(log_id) OVER copies AS first_log_id, first(dir_path) OVER copies AS first_path
FROM contents WINDOW copies AS (PARTITION BY content ORDER BY log_id, dir_path)
QUALIFY n_copies > 1
"""

RELEASED_LINES_SQL = """
SELECT log_id, seq, line, max(ts) OVER in_order AS released_ts
FROM (SELECT DISTINCT * FROM shell_lines WHERE seq >= 0)
WINDOW in_order AS (PARTITION BY log_id ORDER BY seq)
QUALIFY row_number() OVER in_order - 1 = seq
"""
