"""Round logs: each line, such as ``B Z``, is a context and a code, scored using a rule table.

The rule table has one row per ``context`` and ``action_code``, with an ``outcome`` and a ``score``.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    try_element_at,
    when,
)

from linewise.functions.numbers import sum_or_zero
from linewise.functions.text import get_field, matches
from linewise.logs.kind import (
    LINE_ORDERING,
    LINE_KEY,
    LOG_KEY,
    LogKind,
    columns,
    rejection_reason,
)
from linewise.operators.blocks import distinct_in_blocks
from linewise.operators.prediction import NextCategoryModel, hold_out_tails
from linewise.operators.rules import invert_rules, rule_lookup
from linewise.session import checkpoint

CONTEXTS = ("A", "B", "C")

# Fallback draw score for each known code, used when no rule matches.
DRAW_SCORES = {"A": 4, "B": 5, "C": 6, "X": 4, "Y": 5, "Z": 6}
# Outcome for each code when it is interpreted as a target. All other codes map to a draw.
TARGET_OUTCOMES = {"X": "lose", "Z": "win"}
# Fallback action and score for each target outcome, used when no rule matches.
DEFAULT_ACTIONS = {"lose": "Y", "draw": "Z", "win": "X"}
DEFAULT_SCORES = {
    outcome: DRAW_SCORES[action] for outcome, action in DEFAULT_ACTIONS.items()
}

_ANY_ROUND_PATTERN = "[^ ]+ [^ ]+"
_KNOWN_ROUND_PATTERN = f"[^ ]+ [{''.join(DRAW_SCORES)}]"
_STANDARD_ROUND_PATTERN = "[ABC] [XYZ]"
_HOLDOUT_ONE_IN = 5


def _rejection_reason(line: Column) -> Column:
    return rejection_reason(line, matches(line, _KNOWN_ROUND_PATTERN), overflows=False)


ROUND = LogKind("round", 2, columns("action_total", "target_total"), _rejection_reason)


def _map_values(col_name: str, mapping: dict) -> Column:
    lookup_map = create_map(
        *[lit(item) for item in chain.from_iterable(mapping.items())]
    )
    return try_element_at(lookup_map, col(col_name))


def _split_round(lines: DataFrame, pattern: str) -> DataFrame:
    """Split each line into ``context`` and ``code``, both null unless it matches ``pattern``."""
    valid_line = when(matches(col("line"), pattern), col("line"))
    return lines.select(
        *LINE_KEY,
        get_field(valid_line, " ", 0).alias("context"),
        get_field(valid_line, " ", 1).alias("code"),
    )


def parse_rounds(lines: DataFrame, any_code: bool = False) -> DataFrame:
    """Parse deduplicated ``context`` and ``code`` rows. Set ``any_code`` to keep unknown codes."""
    rounds = _split_round(
        lines, _ANY_ROUND_PATTERN if any_code else _KNOWN_ROUND_PATTERN
    )
    return rounds.filter(col("code").isNotNull()).distinct()


def rules_by_outcome(rules: DataFrame) -> DataFrame:
    """Select one rule per context and outcome, with the number of candidates in ``n_rules``."""
    return invert_rules(rules, ["context", "outcome"], prefer_lowest="action_code")


def score_by_action(rounds: DataFrame, rules: DataFrame) -> DataFrame:
    """Interpret ``code`` as the action taken and add ``outcome``, ``score`` and ``has_rule``."""
    defaults = {"outcome": lit("draw"), "score": _map_values("code", DRAW_SCORES)}
    rules_by_code = rules.withColumnRenamed("action_code", "code")
    return rule_lookup(rounds, rules_by_code, ["context", "code"], defaults)


def score_by_target(rounds: DataFrame, rules: DataFrame) -> DataFrame:
    """Interpret ``code`` as the ``target_outcome`` and add its ``action_code`` and ``score``."""
    target = coalesce(_map_values("code", TARGET_OUTCOMES), lit("draw"))
    defaults = {
        "action_code": _map_values("target_outcome", DEFAULT_ACTIONS),
        "score": _map_values("target_outcome", DEFAULT_SCORES),
    }
    return rule_lookup(
        rounds.withColumn("target_outcome", target),
        rules_by_outcome(rules).withColumnRenamed("outcome", "target_outcome"),
        ["context", "target_outcome"],
        defaults,
    )


def parse_codes(lines: DataFrame) -> DataFrame:
    """Parse each line into ``context`` and ``code``, both null for rejected lines."""
    return _split_round(lines, _KNOWN_ROUND_PATTERN)


def total_scores(codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate distinct ``parse_codes`` rows, batch or streaming, into ``summarize``'s result."""
    scored = score_by_action(codes, rules).withColumnRenamed("score", "action_score")
    is_round = col("code").isNotNull()
    return (
        score_by_target(scored, rules)
        .groupBy(*LOG_KEY)
        .agg(
            count_if(is_round).alias("n_rounds"),
            sum_or_zero("action_score").alias("action_total"),
            sum_or_zero(when(is_round, col("score"))).alias("target_total"),
        )
    )


def summarize(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute ``n_rounds``, ``action_total`` and ``target_total`` for each log."""
    return total_scores(parse_codes(lines).distinct(), rules)


def predict_contexts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Train on the first 80% of each log and predict the contexts of the last 20%.

    Returns the held-out rounds with the actual ``context``, the ``predicted`` context, a
    ``baseline`` prediction that uses only the previous round, and the ``action_code`` that wins
    against the predicted context.
    """
    standard_lines = lines.filter(matches(col("line"), _STANDARD_ROUND_PATTERN)).select(
        *LINE_KEY, "line"
    )
    rounds = checkpoint(
        hold_out_tails(
            distinct_in_blocks(standard_lines, LINE_ORDERING),
            LINE_ORDERING,
            "line",
            _HOLDOUT_ONE_IN,
        )
    ).withColumn("context", get_field(col("line"), " ", 0))
    model = NextCategoryModel.fit(
        rounds.filter(~col("is_test")), LINE_ORDERING, "context", CONTEXTS
    )
    winning_rules = rules_by_outcome(rules).filter(col("outcome") == "win")
    return rule_lookup(
        model.predict(rounds.filter("is_test")),
        winning_rules.withColumnRenamed("context", "predicted"),
        ["predicted"],
        defaults={"action_code": lit(None)},
    ).select(*LINE_KEY, "context", "predicted", "action_code", "baseline")
