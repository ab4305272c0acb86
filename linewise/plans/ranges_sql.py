"""DuckDB reference queries for the jobs in ``ranges``."""

_PAIRS_CTE = """
WITH numbers AS (
    SELECT DISTINCT log_id, seq, TRY_CAST(regexp_split_to_array(line, '[-,]') AS INT[]) AS n
    FROM range_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+,[0-9]+-[0-9]+')
), pairs AS (
    SELECT log_id, seq, n[1]::BIGINT AS a_lo, n[2]::BIGINT AS a_hi,
           n[3]::BIGINT AS b_lo, n[4]::BIGINT AS b_hi
    FROM numbers WHERE list_count(n) = 4
), compared AS (
    SELECT log_id, seq,
           greatest(least(a_hi, b_hi) - greatest(a_lo, b_lo) + 1, 0) AS overlap_length,
           overlap_length > 0 AS is_overlapping,
           is_overlapping AND overlap_length = least(a_hi - a_lo, b_hi - b_lo) + 1 AS is_contained
    FROM pairs
), counts AS (
    SELECT log_id, count(seq) AS n_pairs, count(*) FILTER (is_contained) AS n_contained,
           count(*) FILTER (is_overlapping) AS n_overlapping
    FROM (SELECT DISTINCT log_id FROM range_lines) LEFT JOIN compared USING (log_id) GROUP BY log_id
), ranges AS (
    SELECT log_id, a_lo AS lo, a_hi AS hi FROM pairs WHERE a_lo <= a_hi
    UNION ALL
    SELECT log_id, b_lo, b_hi FROM pairs WHERE b_lo <= b_hi
), points AS (
    SELECT log_id, point_no, count(*) AS n_ranges, count(*) FILTER (point_no = lo) AS n_starts
    FROM (SELECT log_id, lo, unnest(range(lo, hi + 1)) AS point_no FROM ranges) GROUP BY ALL
)
"""

RANGE_PAIRS_SQL = f"{_PAIRS_CTE} SELECT * FROM pairs"

INTERVAL_JOIN_SQL = f"{_PAIRS_CTE} SELECT * FROM compared"

INTERVAL_PAIR_COUNTS_SQL = f"{_PAIRS_CTE} SELECT * FROM counts"

LABELLED_PAIR_COUNTS_SQL = f"""{_PAIRS_CTE}
SELECT log_id, 'day4part1' AS label, n_contained::VARCHAR AS answer FROM counts
UNION ALL
SELECT log_id, 'day4part2', n_overlapping::VARCHAR FROM counts
"""

INTERVAL_CONFLICTS_SQL = f"""{_PAIRS_CTE}
SELECT own.log_id, own.seq, count(other.seq) AS n_conflicts
FROM pairs own LEFT JOIN pairs other
  ON own.log_id = other.log_id AND own.seq <> other.seq
 AND greatest(own.a_lo, other.b_lo) <= least(own.a_hi, other.b_hi)
GROUP BY own.log_id, own.seq
"""

POINT_COVERAGE_SQL = f"{_PAIRS_CTE} SELECT log_id, point_no, n_ranges FROM points"

MERGE_INTERVALS_SQL = f"""{_PAIRS_CTE}
SELECT log_id, min(point_no) AS lo, max(point_no) AS hi, sum(n_starts)::BIGINT AS n_ranges
FROM (
    SELECT *, point_no - row_number() OVER (PARTITION BY log_id ORDER BY point_no) AS island
    FROM points
)
GROUP BY log_id, island
"""
