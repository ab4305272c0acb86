"""Forward and reverse lookups against a rule table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from linewise.operators.joins import broadcast_if_small


def rule_lookup(
    df: DataFrame, rules: DataFrame, on: Sequence[str], defaults: Mapping[str, Column]
) -> DataFrame:
    """Enrich each row with the values of its matching rule and a ``has_rule`` flag.

    Args:
        df: A table or a stream; no rows are dropped or duplicated.
        rules: A table with at most one row for each value of ``on``.
        on: The join key columns.
        defaults: The rule columns to fetch, each mapped to its default for unmatched rows.
    """
    lookup_df = broadcast_if_small(rules.select(*on, struct(*defaults).alias("_rule")))
    has_rule = col("_rule").isNotNull()
    rule_values = {
        name: when(has_rule, col("_rule")[name]).otherwise(default)
        for name, default in defaults.items()
    }
    joined_df = df.join(lookup_df, list(on), "left")
    return joined_df.withColumns({**rule_values, "has_rule": has_rule}).drop("_rule")


def invert_rules(rules: DataFrame, on: Sequence[str], prefer_lowest: str) -> DataFrame:
    """Re-key a rule table by ``on``, such as a context and an outcome.

    When several rules share a key, the one with the lowest ``prefer_lowest`` is kept; ``n_rules``
    is the number of rules with that key.
    """
    value_cols = [name for name in rules.columns if name not in on]
    deduplicated_df = rules.groupBy(*on).agg(
        min_by(struct(*value_cols), prefer_lowest).alias("_rule"),
        count("*").alias("n_rules"),
    )
    return deduplicated_df.select(*on, "_rule.*", "n_rules")
