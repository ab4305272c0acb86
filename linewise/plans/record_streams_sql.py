"""DuckDB reference queries for the final output of ``record_streams`` jobs with no batch equivalent."""

from linewise.plans.records_sql import RECORD_CTES

_STREAM_TIME_EXPR = """
max(ts) OVER (
    PARTITION BY topic, rec_key ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

DECODED_AMOUNTS_SQL = """
SELECT record_id,
       TRY_CAST(regexp_extract(rec_key, '^[+-]?[0-9]+$') AS BIGINT) AS key_number,
       TRY_CAST(regexp_extract(rec_value, '^[+-]?[0-9]+$') AS INT) AS amount, ts
FROM topic_records
WHERE topic = 'amounts'
  AND (rec_key IS NULL OR key_number IS NOT NULL) AND (rec_value IS NULL OR amount IS NOT NULL)
"""

DELIVERED_RECORDS_SQL = """
SELECT record_id, topic, rec_key, rec_value, ts, len(headers)::INT AS n_headers FROM topic_records
"""

MERGED_ITEMS_SQL = f"{RECORD_CTES} SELECT rec_key, rec_value, ts FROM items"

LATEST_RECORDS_SQL = f"""{RECORD_CTES}
SELECT topic, rec_key, record_id, rec_value, ts FROM complete
QUALIFY record_id = max(record_id) OVER (PARTITION BY topic, rec_key)
"""

LARGEST_AMOUNTS_SQL = f"""{RECORD_CTES}, ranked AS (
    SELECT rec_key, row_number() OVER (PARTITION BY rec_key ORDER BY amount DESC)::INT AS place,
           amount
    FROM amounts
)
SELECT *, (sum(amount) OVER (PARTITION BY rec_key))::BIGINT AS top_sum FROM ranked WHERE place <= 3
"""

FIRST_DELIVERIES_SQL = """
SELECT record_id, topic, rec_key, rec_value
FROM (
    SELECT *, [one.value FOR one IN headers IF one.key = 'MESSAGE_ID'][1] AS id FROM topic_records
)
QUALIFY id IS NULL OR record_id = min(record_id) OVER (PARTITION BY topic, id)
"""

LATE_COUNTS_SQL = f"""
SELECT topic, rec_key, count(*) FILTER (is_late IS NOT TRUE) AS n_kept,
       count(*) FILTER (is_late) AS n_dropped, max(ts) AS clock_ts
FROM (SELECT *, {_STREAM_TIME_EXPR} > ts + INTERVAL 10 SECOND AS is_late FROM topic_records)
WHERE rec_key IS NOT NULL GROUP BY topic, rec_key
"""

RECENT_VALUES_SQL = f"""{RECORD_CTES}, accepted AS (
    SELECT * FROM complete WHERE topic = 'items_a' QUALIFY ts >= coalesce({_STREAM_TIME_EXPR}, ts)
)
SELECT own.record_id, rec_key, count(*) AS n_values,
       string_agg(other.rec_value, '' ORDER BY other.record_id) AS joined
FROM accepted own JOIN accepted other USING (rec_key)
WHERE other.record_id <= own.record_id AND other.ts >= own.ts - INTERVAL 4 SECOND
GROUP BY own.record_id, rec_key
"""
