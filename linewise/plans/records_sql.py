"""DuckDB reference queries for the jobs in ``records``."""

RECORD_CTES = """
WITH complete AS (
    SELECT * FROM topic_records WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL
), items AS (
    SELECT * FROM topic_records WHERE topic IN ('items_a', 'items_b', 'items_c')
), amounts AS (
    SELECT record_id, rec_key, TRY_CAST(rec_value AS INT)::BIGINT AS amount FROM complete
    WHERE topic = 'amounts' AND regexp_full_match(rec_value, '[+-]?[0-9]+') AND amount IS NOT NULL
), totals AS (
    SELECT rec_key, sum(amount)::BIGINT AS total, count(*) AS n_amounts
    FROM amounts GROUP BY rec_key
)
"""

_LISTS_CTE = r"""
WITH compact AS (
    SELECT record_id,
           regexp_replace(coalesce(rec_value, '[]'), '[ \t\r\n]*([][,])[ \t\r\n]*', '\1', 'g') AS t
    FROM topic_records WHERE topic = 'lists'
), decoded AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(t, '\[(-?(0|[1-9][0-9]*)(,-?(0|[1-9][0-9]*))*)?\]')
                THEN TRY_CAST(regexp_extract_all(t, '-?[0-9]+') AS INT[]) END AS numbers
    FROM compact
), lists AS (
    SELECT record_id,
           CASE WHEN len(numbers) = coalesce(list_count(numbers), 0) THEN numbers END AS items
    FROM decoded
)
"""

DEBITS_SQL = f"{RECORD_CTES} SELECT * FROM amounts WHERE amount < 0"

REKEYED_ITEMS_SQL = f"""{RECORD_CTES}
SELECT record_id, topic, rec_key || '_' || rec_value AS new_key, rec_value
FROM items WHERE new_key IS NOT NULL
"""

LETTER_WEIGHT_SQL = f"""{RECORD_CTES}
SELECT record_id, rec_value,
       CASE WHEN regexp_full_match(rec_value, '[a-z]') THEN ascii(rec_value) - 96
            WHEN regexp_full_match(rec_value, '[A-Z]') THEN ascii(rec_value) - 38 END AS weight
FROM items
"""

ROUTE_SQL = f"""{RECORD_CTES}
SELECT record_id,
       CASE WHEN rec_key IS NULL THEN 'keyless'
            WHEN regexp_matches(rec_value, '^[a-z]') THEN 'lowercase'
            WHEN regexp_matches(rec_value, '^[A-Z]') THEN 'uppercase' END AS branch,
       rec_key, rec_value
FROM items WHERE branch IS NOT NULL
"""

RECORD_HEADERS_SQL = """
SELECT record_id,
       CASE WHEN len(named) > 0 THEN TRY(decode(named[1].value)) ELSE rec_key END AS new_key,
       (coalesce(len(headers), 0) + 1)::INT AS n_headers
FROM (SELECT *, [one FOR one IN headers IF one.key = 'index'] AS named FROM topic_records)
"""

JSON_LIST_COLUMNS_SQL = f"""{_LISTS_CTE}
SELECT record_id, items IS NOT NULL AS is_valid, len(items)::INT AS n_items,
       to_json(items)::VARCHAR AS list_json,
       to_json(list_reverse_sort(items)[:3])::VARCHAR AS top_three_json
FROM lists
"""

LIST_ENDS_SQL = f"""{_LISTS_CTE}
SELECT record_id, to_json(list_sort(items))::VARCHAR AS sorted_json,
       to_json(list_reverse(items))::VARCHAR AS reversed_json,
       to_json(items[:greatest(len(items) - 3, 0)])::VARCHAR AS rest_json,
       to_json(items[greatest(len(items) - 2, 1):])::VARCHAR AS last_three_json
FROM lists WHERE items IS NOT NULL
"""

KEY_TOTALS_SQL = f"{RECORD_CTES} SELECT * FROM totals"

KEY_COUNTS_SQL = """
SELECT topic, rec_key, count(*) AS n_records
FROM topic_records WHERE rec_key IS NOT NULL GROUP BY topic, rec_key
"""

GLOBAL_TOTAL_SQL = f"""{RECORD_CTES}
SELECT coalesce(sum(amount), 0)::BIGINT AS total, count(*) AS n_amounts FROM amounts
"""

SMALL_TOTAL_SQL = f"""{RECORD_CTES}
SELECT count(*) AS n_keys, count(*) FILTER (total < 100000) AS n_passing,
       coalesce(sum(total) FILTER (total < 100000), 0)::BIGINT AS passing_total
FROM totals
"""

LATEST_PER_KEY_SQL = f"""{RECORD_CTES}
SELECT topic, rec_key, arg_min(rec_value, record_id) AS earliest_value,
       arg_max(rec_value, record_id) AS latest_value, max(record_id) AS latest_id,
       count(*) AS n_records
FROM complete GROUP BY topic, rec_key
"""

DISTINCT_KEY_COUNT_SQL = f"""
WITH busiest AS (
    SELECT topic, rec_key AS busiest_key, n_records AS busiest_count FROM ({KEY_COUNTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, rec_key) = 1
), counts AS (
    SELECT topic, count(*) AS n_records, count(DISTINCT rec_key) AS n_keys
    FROM topic_records GROUP BY topic
)
SELECT * FROM counts LEFT JOIN busiest USING (topic)
"""

RUNNING_MIN_SQL = f"""{RECORD_CTES}
SELECT * FROM amounts QUALIFY amount = min(amount) OVER (PARTITION BY rec_key ORDER BY record_id)
"""

FLOORED_BALANCE_SQL = f"""{RECORD_CTES}, sums AS (
    SELECT *, sum(amount) OVER (PARTITION BY rec_key ORDER BY record_id) AS net FROM amounts
), lows AS (
    SELECT *, least(0, min(net) OVER earlier) AS low FROM sums
    WINDOW earlier AS (
        PARTITION BY rec_key ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT rec_key, (sum(amount) - least(0, min(net)))::BIGINT AS balance, count(*) AS n_amounts,
       count(*) FILTER (net < low) AS n_floored
FROM lows GROUP BY rec_key
"""

CONTAINMENT_JOIN_SQL = f"""{RECORD_CTES}, sets AS (
    SELECT topic, rec_key, list(DISTINCT rec_value) AS members FROM complete GROUP BY ALL
)
SELECT rec_key, len(a.members) AS a_size, len(b.members) AS b_size,
       CASE WHEN list_sort(a.members) = list_sort(b.members) THEN 'equal'
            WHEN list_has_all(b.members, a.members) THEN 'a_in_b'
            WHEN list_has_all(a.members, b.members) THEN 'b_in_a' END AS relation
FROM sets a JOIN sets b USING (rec_key)
WHERE a.topic = 'items_a' AND b.topic = 'items_b' AND relation IS NOT NULL
"""

TIME_BAND_JOIN_SQL = f"""{RECORD_CTES}
SELECT a.record_id AS left_id, b.record_id AS right_id, rec_key, b.rec_value,
       greatest(a.ts, b.ts) AS ts
FROM complete a JOIN complete b USING (rec_key)
WHERE a.topic = 'items_a' AND b.topic = 'items_b'
  AND b.ts BETWEEN a.ts - INTERVAL 10 SECOND AND a.ts + INTERVAL 10 SECOND
"""

MULTIWAY_BAND_JOIN_SQL = f"""{RECORD_CTES}, pairs AS MATERIALIZED (
    SELECT a.record_id AS a_id, b.record_id AS b_id, rec_key, greatest(a.ts, b.ts) AS later
    FROM complete a JOIN complete b USING (rec_key)
    WHERE a.topic = 'items_a' AND b.topic = 'items_b'
      AND b.ts BETWEEN a.ts - INTERVAL 1 SECOND AND a.ts + INTERVAL 1 SECOND
)
SELECT a_id, b_id, record_id AS c_id, rec_key, rec_value, greatest(later, ts) AS ts
FROM pairs JOIN complete USING (rec_key)
WHERE topic = 'items_c' AND ts BETWEEN later - INTERVAL 1 SECOND AND later + INTERVAL 1 SECOND
"""

SLIDING_TIME_REDUCE_SQL = f"""{RECORD_CTES}
SELECT own.record_id, rec_key, count(*) AS n_values,
       string_agg(other.rec_value, '' ORDER BY other.ts, other.record_id) AS joined
FROM complete own JOIN complete other USING (topic, rec_key)
WHERE topic = 'items_a' AND other.ts BETWEEN own.ts - INTERVAL 4 SECOND AND own.ts
GROUP BY own.record_id, rec_key
"""
