"""Predict the next category in a sequence from the previous row and per-key category biases."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    struct,
    zeroifnull,
)

from linewise.functions.lists import list_sum
from linewise.functions.numbers import floor_div
from linewise.operators.blocks import (
    BLOCK,
    PrefixAggregate,
    Ordering,
    with_block,
    with_prefix_aggregates,
)
from linewise.operators.joins import broadcast_if_small, salted_join
from linewise.session import checkpoint

# Smoothing pseudocount: a key's data outweighs the global prior at about this many rows
# of a category.
PRIOR_STRENGTH = 10.0


def hold_out_tails(
    df: DataFrame, ordering: Ordering, state_col: str, test_divisor: int
) -> DataFrame:
    """Add ``previous`` (the preceding row's ``state_col`` string, or "") and ``is_test``.

    The last ``n // test_divisor`` of a sequence's ``n`` rows form the test set.
    """
    indexed_df = with_prefix_aggregates(
        df,
        ordering,
        _index=PrefixAggregate.count(),
        previous=PrefixAggregate.max(struct(ordering.order, state_col)),
    ).withColumn("previous", coalesce(col("previous")[state_col], lit("")))
    lengths = df.groupBy(*ordering.keys).agg(count("*").alias("_length"))
    n_training = col("_length") - floor_div(col("_length"), test_divisor)
    return (
        salted_join(indexed_df, lengths, ordering.keys, col(BLOCK))
        .withColumn("is_test", col("_index") >= n_training)
        .drop("_index", "_length")
    )


def _per_category(
    categories: Sequence[str], value_fn: Callable[[int], Column]
) -> Column:
    return array(*[value_fn(index) for index in range(len(categories))])


@dataclass(frozen=True)
class NextCategoryModel:
    """A first-order Markov chain over all keys, reweighted by per-key category biases.

    Attributes:
        by: The ordering of the sequences.
        categories: The possible values; ties go to the first.
        transitions: For each ``previous`` state, ``counts`` of the categories that followed.
        biases: For each key, the ``lifts``: each category's observed count divided by the count
            expected under the chain, smoothed toward 1.
    """

    by: Ordering
    categories: Sequence[str]
    transitions: DataFrame
    biases: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        ordering: Ordering,
        target_col: str,
        categories: Sequence[str],
        prior_strength: float = PRIOR_STRENGTH,
    ) -> Self:
        """Fit from transition counts in rows with the keys, ``previous`` and ``target_col``."""
        observed_counts = _per_category(
            categories, lambda i: count_if(col(target_col) == categories[i])
        )
        key_transitions = train_df.groupBy(*ordering.keys, "previous").agg(
            observed_counts.alias("seen")
        )
        total_counts = _per_category(categories, lambda i: F.sum(col("seen")[i]))
        transitions = broadcast_if_small(
            checkpoint(
                key_transitions.groupBy("previous").agg(total_counts.alias("counts"))
            )
        )

        def compute_lift(index: int) -> Column:
            probability = col("counts")[index] / list_sum(col("counts"))
            # Decimal sums are order-independent, which keeps tie-breaking deterministic.
            expected = F.sum(
                (list_sum(col("seen")) * probability).cast("decimal(28,9)")
            )
            return (F.sum(col("seen")[index]) + prior_strength) / (
                expected + prior_strength
            )

        biases = (
            key_transitions.join(transitions, "previous")
            .groupBy(*ordering.keys)
            .agg(_per_category(categories, compute_lift).alias("lifts"))
        )
        return cls(ordering, categories, transitions, biases)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` category and a ``baseline`` prediction from the chain alone."""

        def transition_count(index: int) -> Column:
            return zeroifnull(col("counts")[index])

        def weighted_score(index: int) -> Column:
            return (transition_count(index) + 1) * coalesce(
                col("lifts")[index], lit(1.0)
            )

        def argmax_category(score_fn: Callable[[int], Column]) -> Column:
            scores = _per_category(self.categories, score_fn)
            best_position = array_position(scores, array_max(scores)).cast("int")
            return element_at(lit(list(self.categories)), best_position)

        blocks = with_block(df, self.by)
        return (
            salted_join(blocks, self.biases, self.by.keys, col(BLOCK), "left")
            .join(self.transitions, "previous", "left")
            .select(
                *df.columns,
                argmax_category(weighted_score).alias("predicted"),
                argmax_category(transition_count).alias("baseline")
            )
        )
