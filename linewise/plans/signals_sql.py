"""DuckDB reference queries for the jobs in ``signals``."""

_SYMBOLS_CTE = """
WITH sequences AS (
    SELECT log_id, string_agg(line, '' ORDER BY seq) AS text
    FROM (SELECT DISTINCT log_id, seq, line FROM signal_lines WHERE line <> '') GROUP BY log_id
), symbols AS (
    SELECT log_id, unnest(range(length(text))) AS pos, unnest(string_split(text, '')) AS symbol
    FROM sequences
), windows AS (
    SELECT log_id, pos + 1 AS end_pos,
           list(symbol) OVER (PARTITION BY log_id ORDER BY pos ROWS 13 PRECEDING) AS recent
    FROM symbols
), runs AS (
    SELECT log_id, n, end_pos, array_to_string(recent[-n:], '') AS symbols
    FROM (SELECT *, unnest([4, 14]) AS n FROM windows)
    WHERE end_pos >= n AND list_unique(recent[-n:]) = n
)
"""

SYMBOL_EVENTS_SQL = f"""{_SYMBOLS_CTE}
SELECT log_id, pos, symbol, make_timestamp(pos * 1000000) AS event_time FROM symbols
"""

DISTINCT_RUNS_SQL = f"{_SYMBOLS_CTE} SELECT * FROM runs"

FIRST_DISTINCT_RUN_SQL = f"""{_SYMBOLS_CTE}
SELECT log_id, n, min(end_pos) AS end_pos FROM runs GROUP BY log_id, n
"""

LONGEST_DISTINCT_RUN_SQL = f"""{_SYMBOLS_CTE}, repeats AS (
    SELECT *, lag(pos, 1, -1) OVER (PARTITION BY log_id, symbol ORDER BY pos) AS seen_at
    FROM symbols
), lengths AS (
    SELECT log_id, (pos - max(seen_at) OVER (PARTITION BY log_id ORDER BY pos))::INT AS run_length,
           pos + 1 AS end_pos
    FROM repeats
), longest AS (
    SELECT * FROM lengths
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY run_length DESC, end_pos) = 1
)
SELECT log_id, run_length, end_pos, substr(text, end_pos - run_length + 1, run_length) AS symbols
FROM longest JOIN sequences USING (log_id)
"""
