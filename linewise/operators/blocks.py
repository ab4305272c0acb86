"""Order-dependent operations that scale to large or skewed keys.

A window over ``partitionBy(key)`` sends all rows of a key to one task. This module instead splits
each key into *blocks* of adjacent order values. Rows are processed within their own block, and
state from preceding blocks is computed from one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from statistics import median
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from linewise.functions.lists import collect_in_order
from linewise.functions.numbers import floor_div
from linewise.session import is_local

BLOCK_SIZE_SETTING = "spark.linewise.blockSize"
DEFAULT_BLOCK_SIZE = 16_384

BLOCK = "_block"
ROWS = "_rows"
IS_OVERLAP = "_is_borrowed"

_RANK_BUCKETS = 16


def block_size(df: DataFrame) -> int:
    """Return the target number of rows per block from the session config of ``df``."""
    return int(df.sparkSession.conf.get(BLOCK_SIZE_SETTING, str(DEFAULT_BLOCK_SIZE)))


@dataclass(frozen=True)
class Ordering:
    """Defines how rows are partitioned into sequences and ordered within them.

    Attributes:
        keys: Columns that identify a sequence. Rows with a null key or order are excluded.
        order: An integer column that is unique within a sequence.
        width: The range of order values per block. Defaults to the session's block size, which
            suits line numbers; for sparse or skewed ids use ``fitted_to``.
        rank: A SQL expression, monotonic in ``order``, that is used instead of it to assign blocks.
    """

    keys: Sequence[str]
    order: str
    width: int | None = None
    rank: str | None = None

    def fitted_to(self, df: DataFrame) -> Self:
        """Return an ordering that assigns blocks by approximate rank in ``df``, fitted in one pass.

        The rank is interpolated between quantiles. An unusually wide interval between quantiles
        likely indicates a gap or an outlier, so the median density is assumed there.
        """
        fractions = [index / _RANK_BUCKETS for index in range(_RANK_BUCKETS + 1)]
        quantiles, count = df.agg(
            percentile_approx(self.order, fractions, 1000), F.count(self.order)
        ).first()
        intervals = [(lo, hi) for lo, hi in pairwise(quantiles or []) if lo < hi]
        if not intervals:
            return self
        median_width = median(hi - lo for lo, hi in intervals)
        terms = [
            f"(double(least(greatest(`{self.order}`, {lo}L), {hi}L)) - {lo}D)"
            f" * {count / _RANK_BUCKETS / min(hi - lo, median_width)}D"
            for lo, hi in intervals
        ]
        return replace(self, rank=" + ".join(terms))

    def block_width(self, df: DataFrame) -> int:
        """Return the range of order values, or ranks, per block of ``df``."""
        return self.width or block_size(df)

    def block(self, df: DataFrame) -> Column:
        """Return the block number expression for ``df``, which is non-decreasing in ``order``."""
        if self.rank:
            return floor(expr(self.rank) / self.block_width(df))
        return floor_div(col(self.order), self.block_width(df))

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK]

    @property
    def within_block(self) -> WindowSpec:
        """An ordered window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """An ordered window over the block summaries of one sequence."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to the entire partition, which avoids a second sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def repartition_fixed(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to a fixed partition count before a step that is expensive for its input size.

    Adaptive query execution (AQE) sizes partitions by input bytes and would coalesce these into too
    few. A cluster uses all shuffle partitions; local mode gains nothing from more tasks than cores.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, *columns)


def with_block(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add the ``BLOCK`` column if it is not already present."""
    if BLOCK in df.columns:
        return df
    df = df.withColumn(BLOCK, ordering.block(df))
    # Filter nulls explicitly. A join would infer these filters for only one consumer of the blocks,
    # which would prevent Spark from reusing the shuffle exchange across consumers.
    return df.filter(
        " AND ".join(
            f"`{name}` IS NOT NULL" for name in (*ordering.block_keys, ordering.order)
        )
    )


def pack_blocks(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Return one row per block, with its distinct rows in the sorted struct array ``ROWS``.

    Rows are deduplicated map-side, before the shuffle. Because order values are unique, the array
    length never exceeds the block width.
    """
    payload_cols = [
        name
        for name in df.columns
        if name not in (*ordering.block_keys, ordering.order)
    ]
    entries = sort_array(collect_set(struct(ordering.order, *payload_cols)))
    return (
        with_block(df, ordering).groupBy(*ordering.block_keys).agg(entries.alias(ROWS))
    )


def distinct_in_blocks(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate rows in the same shuffle that partitions them by block for the next step."""
    return pack_blocks(df, ordering).select(*ordering.block_keys, inline(ROWS))


def ordered_collect(
    df: DataFrame, ordering: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Collect each sequence's values, in order, into one array, which must fit in a single row.

    Blocks are sorted in parallel, and their sorted arrays are then concatenated.
    """
    return (
        with_block(df, ordering)
        .groupBy(*ordering.block_keys)
        .agg(collect_in_order(value, ordering.order).alias(output_col))
        .groupBy(*ordering.keys)
        .agg(flatten(collect_in_order(output_col, BLOCK)).alias(output_col))
    )


def overlap_blocks(df: DataFrame, ordering: Ordering, reach: int) -> DataFrame:
    """Split into overlapping blocks that include the rows up to ``reach`` order values before them.

    A window frame with a lookback of at most ``reach`` can then be evaluated within one block. The
    replicated rows are flagged ``IS_OVERLAP`` and should be dropped afterwards.
    """
    order = col(ordering.order)
    width = ordering.block_width(df)
    source_block = floor_div(order, width)
    replicated = df.withColumn(
        BLOCK, explode(sequence(source_block, floor_div(order + reach, width)))
    )
    return replicated.withColumn(IS_OVERLAP, col(BLOCK) != source_block)


@dataclass(frozen=True, eq=False)
class PrefixAggregate:
    """An aggregate over a sequence's preceding rows that can be merged from partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> Self:
        """Sum of the preceding values, or 0 if there are none."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def count(cls) -> Self:
        """Number of preceding rows."""
        return cls.sum(lit(1))

    @classmethod
    def min(cls, value: Column) -> Self:
        """Minimum of the preceding values, or null if there are none."""
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> Self:
        """Maximum of the preceding values, or null if there are none."""
        return cls(value, F.max, greatest)


def with_prefix_aggregates(
    df: DataFrame,
    ordering: Ordering,
    *,
    ties: Sequence[str] = (),
    **aggregates: PrefixAggregate,
) -> DataFrame:
    """Add columns that aggregate the preceding rows of each row's sequence.

    The result keeps the ``BLOCK`` column and its partitioning, so a downstream step with the same
    ordering needs no additional shuffle.

    Args:
        df: The input rows.
        ordering: The sequence keys and order column.
        ties: Tiebreaker columns for rows with the same order value.
        aggregates: The aggregates to add, keyed by output column name.
    """
    df = with_block(df, ordering)
    summaries = df.groupBy(*ordering.block_keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    prefix_cols = [
        spec.aggregate(col(name))
        .over(preceding_frame(ordering.across_blocks))
        .alias(name)
        for name, spec in aggregates.items()
    ]
    # The first block has no prefix, so single-block sequences add no rows to this side of the join.
    block_prefixes = (
        summaries.withColumn("_past", struct(*prefix_cols))
        .withColumn("_rank", row_number().over(ordering.across_blocks))
        .filter(col("_rank") > 1)
        .select(*ordering.block_keys, "_past")
    )
    block_window = preceding_frame(ordering.within_block.orderBy(ordering.order, *ties))
    combined_cols = {
        name: spec.combine(
            col("_past")[name], spec.aggregate(spec.value).over(block_window)
        )
        for name, spec in aggregates.items()
    }
    return (
        df.join(block_prefixes, ordering.block_keys, "left")
        .withColumns(combined_cols)
        .drop("_past")
    )
