"""Data quality checks for duplicate, missing and late-arriving rows in numbered sequences."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from linewise.operators.blocks import (
    ROWS,
    PrefixAggregate,
    Ordering,
    with_block,
    with_prefix_aggregates,
)


def audit_order(df: DataFrame, ordering: Ordering, time_col: str) -> DataFrame:
    """Measure how each sequence deviates from being numbered 0, 1, 2, ... in arrival order.

    Returns ``n_distinct`` (distinct order values), ``n_repeats`` (duplicate rows), ``last`` (the
    maximum order value), ``n_missing`` (integers absent from 0 to ``last``) and ``n_late`` (rows
    that arrived strictly after a row with a greater order value).
    """
    # The bitwise complement reverses the order of integers and, unlike negation, never overflows.
    descending = replace(ordering, order="_reversed")
    arrivals = df.select(
        *ordering.keys, bitwise_not(ordering.order).alias("_reversed"), time_col
    )
    entries = sort_array(collect_set(struct("_reversed", time_col)))
    blocks = with_block(arrivals, descending).groupBy(*ordering.block_keys)
    deduplicated = blocks.agg(entries.alias(ROWS), count("*").alias("_n_rows")).select(
        *ordering.block_keys, "_n_rows", posexplode(ROWS).alias("_place", "_entry")
    )
    # Put each block's row count on its first entry, so one scan both counts rows and compares times.
    row_count = when(col("_place") == 0, col("_n_rows")).otherwise(0)
    with_prefixes = with_prefix_aggregates(
        deduplicated.select(
            *ordering.block_keys, "_entry.*", row_count.alias("_counted")
        ),
        descending,
        _overtaken=PrefixAggregate.min(col(time_col)),
        _n_before=PrefixAggregate.sum(col("_counted")),
    )
    position = bitwise_not("_reversed")
    max_position = F.max(position)
    return with_prefixes.groupBy(*ordering.keys).agg(
        count("*").alias("n_distinct"),
        max_position.alias("last"),
        greatest(max_position - count_if(position >= 0) + 1, lit(0)).alias("n_missing"),
        count_if(col(time_col) > col("_overtaken")).alias("n_late"),
        (F.max(col("_n_before") + col("_counted")) - count("*")).alias("n_repeats"),
    )
