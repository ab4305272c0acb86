"""Join, count and merge closed integer intervals without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from linewise.functions.intervals import Interval
from linewise.functions.numbers import floor_div
from linewise.operators.blocks import (
    BLOCK,
    PrefixAggregate,
    Ordering,
    cumulative_frame,
    repartition_fixed,
    with_block,
    with_prefix_aggregates,
)
from linewise.operators.joins import salted_join


def compare_intervals(df: DataFrame, a: Interval, b: Interval) -> DataFrame:
    """Add ``overlap_length``, ``is_overlapping`` and ``is_contained`` for two intervals."""
    return df.withColumns(
        {
            "overlap_length": a.overlap_length(b),
            "is_overlapping": a.overlaps(b),
            "is_contained": a.nests_with(b),
        }
    )


def interval_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], a: Interval, b: Interval
) -> DataFrame:
    """Join on a unique key and compare interval ``a`` of ``left`` with ``b`` of ``right``."""
    return compare_intervals(left.join(right, list(on)), a, b)


def _explode_boundaries(**points: Column) -> Column:
    """Generate one row of ``mark`` and ``point`` for each named point."""
    boundaries = [
        struct(lit(name).alias("mark"), point.cast("long").alias("point"))
        for name, point in points.items()
    ]
    return inline(array(*boundaries))


def count_overlaps(
    df: DataFrame, ordering: Ordering, probe: Interval, target: Interval
) -> DataFrame:
    """Count, as ``n_overlaps``, the other rows of a key whose target overlaps a row's probe.

    Uses a sweep line: the overlapping targets are those that start at or before the probe's end,
    minus those that end before its start. Both are running counts over the key's distinct
    endpoints, so the cost is that of a sort regardless of how many pairs overlap.
    """
    boundary_type = col("mark")
    endpoints = _explode_boundaries(
        begin=when(target.is_filled, target.lo),
        end=when(target.is_filled, target.hi),
        enter=probe.lo,
        leave=probe.hi.cast("long") + 1,
    )
    self_overlap = probe.overlaps(target).cast("long").alias("n_own")
    boundaries = (
        with_block(df, ordering)
        .select(
            *ordering.block_keys,
            ordering.order,
            self_overlap,
            probe.is_filled.alias("is_filled"),
            endpoints
        )
        .filter(col("point").isNotNull())
    )
    point_counts = boundaries.groupBy(*ordering.keys, "point").agg(
        count_if(boundary_type == "begin").alias("n_begin"),
        count_if(boundary_type == "end").alias("n_end"),
    )
    running_counts = with_prefix_aggregates(
        point_counts,
        Ordering(ordering.keys, "point"),
        n_begun=PrefixAggregate.sum(col("n_begin")),
        n_ended=PrefixAggregate.sum(col("n_end")),
    ).select(*ordering.keys, "point", "n_begun", "n_ended")
    probes = salted_join(
        boundaries.filter(boundary_type.isin("enter", "leave")),
        running_counts,
        [*ordering.keys, "point"],
        col(BLOCK),
    )
    contribution = when(
        boundary_type == "leave", col("n_begun") - col("n_own")
    ).otherwise(-col("n_ended"))
    n_overlaps = F.sum(when(col("is_filled"), contribution).otherwise(0))
    return probes.groupBy(*ordering.keys, ordering.order).agg(
        n_overlaps.alias("n_overlaps")
    )


def point_coverage(df: DataFrame, keys: Sequence[str], interval: Interval) -> DataFrame:
    """Return each key's covered ``point`` values with ``n_intervals``, the number covering each.

    Intervals are clipped to fixed-width blocks and reduced to coverage deltas at their
    endpoints. Points are generated last, once each, and are never shuffled.
    """
    ordering = Ordering(keys, "point")
    width = ordering.block_width(df)
    block_ids = sequence(floor_div(interval.lo, width), floor_div(interval.hi, width))
    block_start = col(BLOCK) * width
    endpoints = _explode_boundaries(
        rise=greatest(interval.lo, block_start),
        fall=least(interval.hi.cast("long") + 1, block_start + width),
    )
    deltas = (
        df.filter(interval.is_filled)
        .withColumn(BLOCK, explode(block_ids))
        .select(*ordering.block_keys, endpoints)
        .groupBy(*ordering.block_keys, "point")
        .agg(F.sum(when(col("mark") == "rise", 1).otherwise(-1)).alias("change"))
    )
    segments = repartition_fixed(deltas, *ordering.block_keys).withColumns(
        {
            "n_intervals": F.sum("change").over(
                cumulative_frame(ordering.within_block)
            ),
            "last_point": lead("point").over(ordering.within_block) - 1,
        }
    )
    points = explode(sequence("point", "last_point")).alias("point")
    return segments.filter(col("n_intervals") > 0).select(*keys, points, "n_intervals")


def merge_intervals(
    df: DataFrame, keys: Sequence[str], interval: Interval
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals: ``lo``, ``hi`` and ``n_intervals``."""
    ordering = Ordering(keys, "start")
    starts = (
        df.filter(interval.is_filled)
        .groupBy(*keys, interval.lo.cast("long").alias("start"))
        .agg(
            F.max(interval.hi).cast("long").alias("hi"), count("*").alias("n_intervals")
        )
    )
    running_max_df = with_prefix_aggregates(
        starts, ordering, reach=PrefixAggregate.max(col("hi"))
    )
    follows_gap = col("reach").isNull() | (col("reach") < col("start") - 1)
    island_starts = running_max_df.withColumn(
        "opening", when(follows_gap, col("start"))
    )
    return (
        with_prefix_aggregates(
            island_starts, ordering, opened=PrefixAggregate.max(col("opening"))
        )
        .groupBy(*keys, coalesce("opening", "opened").alias("lo"))
        .agg(F.max("hi").alias("hi"), F.sum("n_intervals").alias("n_intervals"))
    )
