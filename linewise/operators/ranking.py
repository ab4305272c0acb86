"""Top-k selection, running minimums and percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)

from linewise.operators.blocks import PrefixAggregate, Ordering, with_prefix_aggregates


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return each key's first ``k`` rows by ``order_by``, ranked in a ``place`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per
    key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the global top ``k`` rows by ``order_by``; only those are ranked in one partition."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def running_min_filter(df: DataFrame, ordering: Ordering, value_col: str) -> DataFrame:
    """Keep the rows whose value equals the running minimum of their sequence."""
    running_min_df = with_prefix_aggregates(
        df, ordering, _lowest=PrefixAggregate.min(col(value_col))
    )
    return running_min_df.filter(col(value_col) == least(value_col, "_lowest")).select(
        *df.columns
    )


def approx_percentiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles with a mergeable sketch: ``pct``, ``n_values`` and ``estimate``.

    Each estimate is one of the input values, with a rank error of at most ``n_values / accuracy``.
    Returns no rows if there are no values.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = df.agg(
        count(value_col).alias("n_values"),
        percentile_approx(value_col, fractions, accuracy).alias("estimates"),
    )
    estimates = summary_df.select(
        "n_values", posexplode("estimates").alias("index", "estimate")
    )
    return estimates.select(
        get(lit(list(percentiles)), "index").alias("pct"), "n_values", "estimate"
    )
