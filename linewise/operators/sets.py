"""Intersection and containment of item sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    reduce,
    struct,
    when,
)

from linewise.functions.numbers import floor_div


def common_items(
    df: DataFrame, keys: Sequence[str], left: Column, right: Column
) -> DataFrame:
    """Return one row per key and ``item`` in the row-wise intersection of two array columns."""
    return df.select(
        *keys, explode(array_intersect(left, right)).alias("item")
    ).distinct()


def chunk_rows(df: DataFrame, order_col: str, size: int) -> DataFrame:
    """Add ``group_no`` and ``slot`` columns that bucket the order values into groups of ``size``.

    Both depend only on the order value, so a missing row never shifts later groups.
    """
    position = col(order_col)
    return df.withColumns(
        {
            "group_no": floor_div(position, size),
            "slot": pmod(position, lit(size)).cast("int"),
        }
    )


def group_intersection(
    df: DataFrame, keys: Sequence[str], order_col: str, items: Column, size: int
) -> DataFrame:
    """Return one row per key, ``group_no`` and ``item`` found in all ``size`` rows of a group.

    Groups are assigned by ``chunk_rows``; incomplete groups produce no output. Rows with the same
    key and order value are assumed to be duplicates.
    """
    members = collect_set(struct("slot", array_distinct(items).alias("items")))
    groups_df = (
        chunk_rows(df, order_col, size)
        .groupBy(*keys, "group_no")
        .agg(members.alias("members"))
    )
    item_sets = col("members.items")
    intersection = reduce(
        item_sets, item_sets[0], lambda acc, x: array_intersect(acc, x)
    )
    complete_df = groups_df.filter(F.size("members") == size)
    return complete_df.select(*keys, "group_no", explode(intersection).alias("item"))


def tag_sides(
    a_df: DataFrame, b_df: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Union two tables or streams of items, flagging each row as ``in_a`` or ``in_b``."""
    tagged_a_df = a_df.select(
        *keys, item_col, lit(True).alias("in_a"), lit(False).alias("in_b")
    )
    return tagged_a_df.union(b_df.select(*keys, item_col, lit(False), lit(True)))


def merge_sides(tagged_df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    """Aggregate the output of ``tag_sides`` to one row per key and item."""
    flags = [bool_or(flag).alias(flag) for flag in ("in_a", "in_b")]
    return tagged_df.groupBy(*keys, item_col).agg(*flags)


def set_sizes(merged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``a_size``, ``b_size`` and ``union_size`` from the output of ``merge_sides``."""
    return merged_df.groupBy(*keys).agg(
        count_if("in_a").alias("a_size"),
        count_if("in_b").alias("b_size"),
        count("*").alias("union_size"),
    )


def relate_sizes(sizes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the containment ``relation`` from the output of ``set_sizes``.

    The relation is null unless both sets are non-empty and one contains the other.
    """
    a_size, b_size = col("a_size"), col("b_size")
    relation = (
        when(a_size < b_size, "a_in_b")
        .when(b_size < a_size, "b_in_a")
        .otherwise("equal")
    )
    is_subset = (least(a_size, b_size) > 0) & (
        greatest(a_size, b_size) == col("union_size")
    )
    return sizes_df.select(
        *keys, a_size, b_size, when(is_subset, relation).alias("relation")
    )


def containment_join(
    a_df: DataFrame, b_df: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Find the keys whose item set on one side is a subset of their item set on the other.

    Returns ``a_size``, ``b_size`` and a ``relation`` of ``equal``, ``a_in_b`` or ``b_in_a``. The
    sets are only counted, never collected, so they may be of any size.
    """
    sizes_df = set_sizes(
        merge_sides(tag_sides(a_df, b_df, keys, item_col), keys, item_col), keys
    )
    return relate_sizes(sizes_df, keys).dropna(subset="relation")
