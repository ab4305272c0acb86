"""Operators for keyed records: latest values, distinct key counts, routing and labelling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from linewise.functions.text import first_matching_name


def first_and_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return each key's ``earliest_value``, ``latest_value``, ``latest_id`` and ``n_records``."""
    return df.groupBy(*keys).agg(
        min_by(value_col, order_col).alias("earliest_value"),
        max_by(value_col, order_col).alias("latest_value"),
        F.max(order_col).alias("latest_id"),
        count("*").alias("n_records"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's latest row by ``order_col``, for a table or an update-mode stream."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def distinct_key_count(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Count each group's rows and distinct non-null keys, and find its most frequent key.

    Returns ``n_records``, ``n_keys``, ``busiest_key`` and ``busiest_count``. Ties go to the
    lowest key.
    """
    counts = df.groupBy(*group_cols, key).agg(count("*").alias("n"))
    sort_key = when(col(key).isNotNull(), struct((-col("n")).alias("rank"), key))
    return counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_records"),
        count(key).alias("n_keys"),
        F.min(sort_key)[key].alias("busiest_key"),
        (-F.min(sort_key)["rank"]).alias("busiest_count"),
    )


def approx_key_count(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    key: str,
    precision: int = 14,
) -> DataFrame:
    """Estimate each group's distinct keys per period, plus an overall row with a null period.

    Returns ``n_records`` and ``approx_keys``. One HyperLogLog sketch is built per period, and the
    overall estimate merges them. The standard error is about ``1 / sqrt(2 ** precision)``.
    """
    # Hash the keys first, because the sketch ignores empty strings.
    sketches = df.groupBy(*group_cols, period_col).agg(
        count("*").alias("n"), hll_sketch_agg(xxhash64(key), precision).alias("sketch")
    )
    return sketches.groupingSets(
        [[*group_cols, period_col], list(group_cols)], *group_cols, period_col
    ).agg(
        F.sum("n").alias("n_records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
    )


def route(df: DataFrame, branches: Mapping[str, Column]) -> DataFrame:
    """Set ``branch`` to the name of each row's first matching condition; drop unmatched rows."""
    return df.withColumn("branch", first_matching_name(branches)).filter(
        col("branch").isNotNull()
    )


def label_results(
    df: DataFrame, keys: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Unpivot result columns into rows of ``label`` and ``answer`` strings."""
    pairs = [
        struct(lit(label).alias("label"), result.cast("string").alias("answer"))
        for label, result in results.items()
    ]
    return df.select(*keys, inline(array(*pairs)))
