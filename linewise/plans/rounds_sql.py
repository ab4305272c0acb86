"""DuckDB reference queries for the jobs in ``rounds``."""

_ROUNDS_CTE = """
WITH rounds AS (
    SELECT DISTINCT log_id, seq, split_part(line, ' ', 1) AS context,
           split_part(line, ' ', 2) AS code,
           CASE code WHEN 'X' THEN 'lose' WHEN 'Z' THEN 'win' ELSE 'draw' END AS target_outcome
    FROM round_lines WHERE regexp_full_match(line, '[^ ]+ [^ ]+')
), by_action AS (
    SELECT log_id, seq, rounds.context, code, coalesce(outcome, 'draw') AS outcome,
           coalesce(score, 3 + greatest(instr('XYZ', code), instr('ABC', code)))::INT AS score,
           action_code IS NOT NULL AS has_rule
    FROM rounds LEFT JOIN score_rules ON rounds.context = score_rules.context AND code = action_code
    WHERE code IN ('X', 'Y', 'Z', 'A', 'B', 'C')
), inverse AS (
    SELECT context, outcome AS target_outcome, min(action_code) AS action_code,
           arg_min(score, action_code) AS score
    FROM score_rules GROUP BY context, outcome
), defaults (target_outcome, action_code, score) AS (
    VALUES ('lose', 'Y', 5), ('win', 'X', 4), ('draw', 'Z', 6)
), by_target AS (
    SELECT log_id, seq, context, target_outcome,
           coalesce(inverse.action_code, defaults.action_code) AS action_code,
           coalesce(inverse.score, defaults.score) AS score
    FROM rounds JOIN defaults USING (target_outcome)
    LEFT JOIN inverse USING (context, target_outcome)
)
"""

RULE_LOOKUP_SQL = f"{_ROUNDS_CTE} SELECT * FROM by_action"

INVERSE_RULE_LOOKUP_SQL = f"{_ROUNDS_CTE} SELECT * FROM by_target"

RULE_SCORES_SQL = f"""{_ROUNDS_CTE}
SELECT log_id, count(code) AS n_rounds, coalesce(sum(by_action.score), 0)::BIGINT AS action_total,
       coalesce(sum(by_target.score), 0)::BIGINT AS target_total
FROM (SELECT DISTINCT log_id FROM round_lines)
LEFT JOIN by_action USING (log_id) LEFT JOIN by_target USING (log_id, seq)
GROUP BY log_id
"""
