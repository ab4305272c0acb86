"""Trailing sliding windows, bounded by row count or by time."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from linewise.functions.times import epoch_micros, micros
from linewise.operators.blocks import (
    BLOCK,
    IS_OVERLAP,
    PrefixAggregate,
    Ordering,
    overlap_blocks,
    with_prefix_aggregates,
)

# A time block spans this many windows, so about one row in this many is copied to the next block.
_WINDOWS_PER_BLOCK = 16


def distinct_runs(
    df: DataFrame,
    ordering: Ordering,
    value: str,
    lengths: Sequence[int],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return the rows where the last ``n`` values are distinct, once per matching length.

    Adds ``n`` and ``end_pos``, the row's 1-based position in its sequence.
    """
    numbered_df = with_prefix_aggregates(
        df, ordering, ties=ties, end_pos=PrefixAggregate.count()
    )
    numbered_df = numbered_df.withColumn("end_pos", col("end_pos") + 1).drop(BLOCK)
    position_ordering = Ordering(ordering.keys, "end_pos")

    def length_if_distinct(n: int) -> Column:
        trailing_window = position_ordering.within_block.rowsBetween(1 - n, 0)
        return when(size(collect_set(value).over(trailing_window)) == n, n)

    return (
        overlap_blocks(numbered_df, position_ordering, reach=max(lengths) - 1)
        .withColumn("_lengths", array(*[length_if_distinct(n) for n in lengths]))
        .filter(~col(IS_OVERLAP))
        .select(*numbered_df.columns, explode("_lengths").alias("n"))
        .filter(col("n").isNotNull())
    )


def sliding_time_reduce(
    df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    span: timedelta,
    value: str,
    ties: Sequence[str] = (),
    **reducers: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate each key's values over a trailing time window of ``span`` ending at each row.

    Both bounds are inclusive, so rows with equal timestamps get the same window.

    Args:
        df: The input; every row is preserved.
        keys: Columns to partition the windows by.
        time: A TIMESTAMP_NTZ column without nulls.
        span: The lookback duration.
        value: The column to aggregate.
        ties: Tie-breaker columns for rows with equal timestamps.
        reducers: Output column names mapped to functions of the window's time-ordered values.
    """
    lookback_micros = micros(span)
    ordering = Ordering(
        keys, "_micros", width=max(lookback_micros, 1) * _WINDOWS_PER_BLOCK
    )
    entry = struct("_micros", *ties, col(value).alias("_value"))
    window_entries = collect_list(entry).over(
        ordering.within_block.rangeBetween(-lookback_micros, 0)
    )
    return (
        overlap_blocks(
            df.withColumn("_micros", epoch_micros(col(time))), ordering, lookback_micros
        )
        .withColumn("_values", sort_array(window_entries)["_value"])
        .filter(~col(IS_OVERLAP))
        .select(
            *df.columns,
            *[
                reducer(col("_values")).alias(name)
                for name, reducer in reducers.items()
            ],
        )
    )
