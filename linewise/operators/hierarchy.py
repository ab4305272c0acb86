"""Reconstruct a hierarchy from a navigation log and roll up leaf sizes.

The log's *events* have the columns of an ``Ordering``, a ``step`` and a ``name``. Step ``PUSH``
enters the child called ``name``, ``POP`` returns to the parent unless the path is empty, and
``LEAF`` records a leaf at the current path; any additional columns describe that leaf.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from linewise.functions.lists import collect_in_order, drop_last, scan_left, take_last
from linewise.functions.numbers import WIDE_DECIMAL
from linewise.functions.paths import ROOT, format_path, path_prefixes
from linewise.operators.blocks import (
    BLOCK,
    ROWS,
    Ordering,
    distinct_in_blocks,
    pack_blocks,
    cumulative_frame,
)
from linewise.operators.joins import hash_salt, salted_join

PUSH, POP, LEAF = 1, -1, 0

# Blocks are scanned in chunks of this many events to keep the arrays of cumulative deltas small.
_PATH_CHUNK_LENGTH = 48


def _empty_path() -> Column:
    return array().cast("array<string>")


def _path_delta(pops: Column, pushed: Column) -> Column:
    """Build the net path change of some events: a count of ``pops``, then the names ``pushed``."""
    return struct(pops.alias("pops"), pushed.alias("pushed"))


def _empty_delta() -> Column:
    return _path_delta(lit(0), _empty_path())


def _apply_event(move: Column, event: Column) -> Column:
    """Return the path delta ``move`` updated with one more event."""
    pops, pushed = move["pops"], move["pushed"]
    return (
        when(event["step"] == LEAF, move)
        .when(
            event["step"] == PUSH,
            _path_delta(pops, concat(pushed, array(event["name"]))),
        )
        .when(F.size(pushed) > 0, _path_delta(pops, drop_last(pushed, 1)))
        .otherwise(_path_delta(pops + 1, pushed))
    )


def _block_end_paths(
    blocks: DataFrame, ordering: Ordering, wanted: Column
) -> DataFrame:
    """Return the ending ``path`` and ``next_block`` of each leading block matching ``wanted``.

    A running sum of the blocks' path deltas gives the range of levels in the path after each
    block. Each level's name is forward-filled from the last push at that level.
    """
    level = col("level")
    base_level = col("top") - F.size("pushed")
    level_window = cumulative_frame(
        Window.partitionBy(*ordering.keys, "level").orderBy(BLOCK)
    )
    pushed_name = get("pushed", (level - base_level - 1).cast("int"))
    names = collect_in_order("name", "level")
    return (
        blocks.select(
            *ordering.block_keys,
            inline(array(aggregate(ROWS, _empty_delta(), _apply_event))),
        )
        .withColumns(
            {
                "next_block": lead(BLOCK).over(ordering.across_blocks),
                "top": F.sum(F.size("pushed") - col("pops")).over(
                    cumulative_frame(ordering.across_blocks)
                ),
            }
        )
        .withColumn(
            "floor",
            least(
                F.min(base_level).over(cumulative_frame(ordering.across_blocks)), lit(0)
            ),
        )
        .filter(wanted)
        # The floor level has no name, but its row prevents dropping blocks with an empty path.
        .withColumn("level", explode(sequence("floor", "top")))
        .select(*ordering.block_keys, "next_block", level, pushed_name.alias("name"))
        .withColumn("name", last("name", ignorenulls=True).over(level_window))
        .groupBy(*ordering.keys, "next_block")
        .agg(F.slice(names, 2, F.size(names)).alias("path"))
    )


def final_paths(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the ``path`` at which each sequence ends."""
    end_paths = _block_end_paths(
        pack_blocks(events, ordering), ordering, wanted=lit(True)
    )
    return end_paths.groupBy(*ordering.keys).agg(
        max_by("path", isnull("next_block")).alias("path")
    )


def with_current_path(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate events and add the ``path`` after each one, as an array of names.

    The result keeps the ``BLOCK`` column and its partitioning.
    """
    blocks = pack_blocks(events, ordering)
    end_paths = _block_end_paths(blocks, ordering, wanted=col("next_block").isNotNull())
    chunk_starts = sequence(lit(1), F.size(ROWS), lit(_PATH_CHUNK_LENGTH))
    chunks = transform(
        chunk_starts, lambda start: F.slice(ROWS, start, _PATH_CHUNK_LENGTH)
    )
    chunk_deltas = scan_left(
        col("leg"),
        _empty_delta(),
        lambda acc, chunk: aggregate(chunk, acc, _apply_event),
    )
    event_deltas = take_last(
        scan_left(col("leg"), _empty_delta(), _apply_event), F.size("leg")
    )
    retained_prefix = drop_last(coalesce("path", _empty_path()), col("move.pops"))
    updated_path = concat(retained_prefix, "move.pushed").alias("path")

    def explode_with_deltas(deltas: Column) -> Column:
        return inline(arrays_zip("leg", deltas.alias("move")))

    return (
        blocks.join(
            end_paths.withColumnRenamed("next_block", BLOCK),
            ordering.block_keys,
            "left",
        )
        .withColumn("leg", chunks)
        .select(*ordering.block_keys, "path", explode_with_deltas(chunk_deltas))
        .select(*ordering.block_keys, updated_path, explode_with_deltas(event_deltas))
        .select(*ordering.block_keys, "leg.*", updated_path)
    )


def resolve_paths(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the leaves with their ``path``, excluding those with an empty path."""
    leaves = with_current_path(events, ordering).filter(
        (col("step") == LEAF) & (F.size("path") > 0)
    )
    return leaves.drop(BLOCK, "step", "name")


def rollup_events(events: DataFrame, ordering: Ordering, size_col: str) -> DataFrame:
    """Return the ``total`` size (``WIDE_DECIMAL``) and ``n_leaves`` of each ``node`` with leaves.

    A node's total is the running total on exit minus the running total on entry. This takes two
    rows per node visit, whereas adding each leaf to all its ancestors takes one row per level.
    All open nodes are exited at the end of a block, so running totals can reset in the next.

    Running totals are computed before paths are resolved. Paths are therefore never sorted, and
    a leaf needs one only if it is the last before a node exit.
    """
    step = col("step")
    next_step = col("next_step")
    path = col("path")
    running_totals = distinct_in_blocks(events, ordering).select(
        *ordering.block_keys,
        ordering.order,
        step,
        "name",
        zeroifnull(
            F.sum(col(size_col).cast(WIDE_DECIMAL)).over(
                cumulative_frame(ordering.within_block)
            )
        ).alias("total"),
        count_if(step == LEAF)
        .over(cumulative_frame(ordering.within_block))
        .alias("n_leaves"),
        lead(step).over(ordering.within_block).alias("next_step"),
    )
    resolved_df = with_current_path(
        running_totals.filter((step != LEAF) | (next_step == POP) | next_step.isNull()),
        ordering,
    )

    def mark_boundary(node: Column, sign: int) -> Column:
        return struct(format_path(node).alias("node"), lit(sign).alias("sign"))

    def apply_sign(value: Column) -> Column:
        return when(col("sign") < 0, -value).otherwise(value)

    entries = when(step == PUSH, array(mark_boundary(path, -1))).otherwise(array())
    exits = (
        when(
            next_step.isNull(),
            transform(path_prefixes(path), lambda p: mark_boundary(p, 1)),
        )
        .when((next_step == POP) & (F.size(path) > 0), array(mark_boundary(path, 1)))
        .otherwise(array())
    )
    return (
        resolved_df.select(
            *ordering.keys, "total", "n_leaves", inline(concat(entries, exits))
        )
        .groupBy(*ordering.keys, "node")
        .agg(
            *[
                F.sum(apply_sign(col(name))).alias(name)
                for name in ("total", "n_leaves")
            ]
        )
        .filter(col("n_leaves") > 0)
    )


def rollup_paths(
    leaves: DataFrame, keys: Sequence[str], path: Column, size: Column
) -> DataFrame:
    """Aggregate leaves with known paths by every prefix ``path``, including the empty one.

    Returns ``total`` and ``n_leaves``. Partial aggregation limits skew from nodes near the root.
    """
    ancestors = array_prepend(path_prefixes(col("path")), _empty_path())
    return (
        leaves.select(*keys, path.alias("path"), size.alias("size"))
        .select(*keys, explode(ancestors).alias("path"), "size")
        .groupBy(*keys, "path")
        .agg(F.sum("size").alias("total"), count("*").alias("n_leaves"))
    )


def smallest_above(totals: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Find each key's smallest node whose removal would bring the root's total below ``limit``.

    Returns ``need`` (the root's total minus the limit) and the ``node`` and ``total`` strictly
    above it. Ties go to the first node in code point order. ``totals`` is read more than once.
    """
    thresholds = totals.filter(col("node") == ROOT).select(
        *keys, (col("total") - limit).alias("need")
    )
    return (
        salted_join(totals, thresholds, keys, hash_salt("node"))
        .filter(col("total") > col("need"))
        .groupBy(*keys, "need")
        .agg(F.min(struct("total", "node")).alias("smallest"))
        .select(*keys, "need", "smallest.node", "smallest.total")
    )
