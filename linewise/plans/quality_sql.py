"""DuckDB reference queries for the jobs in ``quality``."""

from linewise.sources.tables import LINE_KINDS

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, * FROM {kind}_lines" for kind in LINE_KINDS
)

AUDIT_LOG_ORDER_SQL = f"""
WITH lines AS (
    SELECT kind, log_id, seq, ts, count(*) AS n_rows FROM ({_ALL_LINES}) GROUP BY ALL
), judged AS (
    SELECT *, ts > min(ts) OVER (PARTITION BY kind, log_id ORDER BY seq DESC) AS is_late FROM lines
)
SELECT kind, log_id, count(*) AS n_lines, sum(n_rows - 1)::BIGINT AS n_repeats,
       max(seq) AS last_seq, greatest(last_seq + 1, 0) - count(*) FILTER (seq >= 0) AS n_missing,
       count(*) FILTER (is_late) AS n_late
FROM judged GROUP BY kind, log_id
"""

QUARANTINE_SQL = f"""
WITH formats (kind, pattern) AS (
    VALUES ('amount', '([+-]?[0-9]+)?'),
           ('round', '[^ ]+ [XYZABC]'),
           ('range', '[0-9]+-[0-9]+,[0-9]+-[0-9]+')
)
SELECT DISTINCT kind, log_id, seq, line,
       CASE WHEN line IS NULL THEN 'null'
            WHEN NOT regexp_full_match(line, pattern) THEN 'format'
            WHEN kind = 'amount' AND line <> '' AND TRY_CAST(line AS INT) IS NULL THEN 'overflow'
            WHEN kind = 'range'
                 AND list_count(TRY_CAST(regexp_split_to_array(line, '[-,]') AS INT[])) < 4
                 THEN 'overflow' END AS reason
FROM ({_ALL_LINES}) JOIN formats USING (kind) WHERE reason IS NOT NULL
"""

LINE_METRICS_SQL = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, count(*) AS n_rows, count(*) FILTER (line IS NULL) AS n_null,
           count(*) FILTER (line = '') AS n_empty,
           coalesce(sum(length(line)), 0)::BIGINT AS n_chars,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM {kind}_lines
    """ for kind in LINE_KINDS)
