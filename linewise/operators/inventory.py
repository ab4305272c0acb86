"""Replay transfer logs over LIFO stacks, for many sites in parallel.

The *stock* is a snapshot with one row per site: the keys of an ``Ordering``, the snapshot's log
position ``as_of``, and ``stacks``, an array of (``move_mode``, ``location``, ``items`` from bottom
to top), sorted by mode and location, with equal heights in both modes. Items may be of any type.

First, ``heights`` computes each transfer's effective quantity. All blocks are then simulated in
parallel on placeholder items, so a site's task only applies one precomputed *rearrangement* per
block.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
)

from linewise.operators.blocks import BLOCK, Ordering
from linewise.operators.folds import scan_in_order
from linewise.operators.heights import track_heights, unpack_moves

# Block mode preserves item order; single mode moves items one at a time, reversing them.
BLOCK_MODE, SINGLE_MODE = MOVE_MODES = ("block", "single")

# Each stack affected by a block has its top ``taken`` items replaced by those in ``origins``. An
# origin encodes the source location in the high 32 bits and the depth from the top in the low 32.
_REARRANGEMENT = (
    "array<struct<move_mode:string,location:int,taken:int,origins:array<bigint>>>"
)


def stacks_for_both_modes(stacks: Column) -> Column:
    """Build stock ``stacks`` from an array of (``location``, ``items``) sorted by location."""

    def tag_with_mode(mode: Column) -> Column:
        return transform(
            stacks,
            lambda stack: struct(
                mode.alias("move_mode"),
                stack["location"].alias("location"),
                stack["items"].alias("items"),
            ),
        )

    return flatten(transform(lit(list(MOVE_MODES)), tag_with_mode))


def filter_by_mode(stacks: Column, mode: str) -> Column:
    """Return the stacks with the given move mode."""
    return F.filter(stacks, lambda stack: stack["move_mode"] == mode)


def ordered_tops(stacks: Column) -> Column:
    """Concatenate the top item of each stack, skipping empty stacks."""
    top_items = transform(stacks, lambda stack: try_element_at(stack["items"], lit(-1)))
    return concat_ws("", top_items)


def explode_stock_items(stock: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``item`` with its ``move_mode``, ``location`` and 1-based ``level``."""
    return (
        stock.select(*keys, inline("stacks"))
        .select(
            *keys, "move_mode", "location", posexplode("items").alias("level", "item")
        )
        .withColumn("level", col("level") + 1)
    )


def with_heights(stock: DataFrame) -> DataFrame:
    """Add the ``heights`` of each site's stacks."""

    def to_height_entry(stack: Column) -> Column:
        return struct(
            stack["location"].alias("location"), size(stack["items"]).alias("height")
        )

    return stock.withColumn(
        "heights", transform(filter_by_mode(col("stacks"), BLOCK_MODE), to_height_entry)
    )


def _simulate_moves(moves: list[list[int]], mode: str) -> Iterator[tuple]:
    """Simulate moves on placeholder items, created lazily to the depth needed in each stack."""
    taken, placeholders = Counter(), defaultdict(list)
    for quantity, source, target in moves:
        source_stack = placeholders[source]
        if (n_missing := quantity - len(source_stack)) > 0:
            deepest_origin = source << 32 | taken[source] + n_missing
            source_stack[:0] = range(deepest_origin, deepest_origin - n_missing, -1)
            taken[source] += n_missing
        split_index = len(source_stack) - quantity
        placeholders[target] += (
            source_stack[split_index:]
            if mode == BLOCK_MODE
            else reversed(source_stack[split_index:])
        )
        del source_stack[split_index:]
    return (
        (mode, location, taken[location], origins)
        for location, origins in placeholders.items()
    )


def _simulate_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    for (packed_moves,) in blocks:
        moves = unpack_moves(packed_moves)
        yield (
            [change for mode in MOVE_MODES for change in _simulate_moves(moves, mode)],
        )


def compute_rearrangements(
    stock: DataFrame, transfers: DataFrame, ordering: Ordering
) -> DataFrame:
    """Return each block's ``rearrangement``, distributing a site's blocks across tasks."""
    moves = track_heights(with_heights(stock), transfers, ordering).moves
    schema = f"rearrangement {_REARRANGEMENT}"
    return scan_in_order(
        moves, ordering.block_keys, BLOCK, ["moves"], _simulate_blocks, schema
    )


def _apply_rearrangements(records: Iterator[tuple]) -> Iterator[tuple]:
    initial_stacks, _ = next(records)
    stacks = defaultdict(
        list,
        {(mode, location): items for mode, location, items in initial_stacks or []},
    )
    for _, rearrangement in records:
        incoming_items = [
            [stacks[mode, origin >> 32][-(origin & 0xFFFFFFFF)] for origin in origins]
            for mode, _, _, origins in rearrangement
        ]
        for (mode, location, taken, _), items in zip(
            rearrangement, incoming_items, strict=True
        ):
            stack = stacks[mode, location]
            stack[len(stack) - taken :] = items
    yield (
        [(*stack_key, items) for stack_key, items in sorted(stacks.items()) if items],
    )


def replay_transfers(
    stock: DataFrame, transfers: DataFrame, ordering: Ordering
) -> DataFrame:
    """Return each site's non-empty ``stacks`` after applying its transfers."""
    # The stock row has a null block number, so it sorts first.
    replay_df = stock.select(*ordering.keys, "stacks").unionByName(
        compute_rearrangements(stock, transfers, ordering), allowMissingColumns=True
    )
    schema = f"stacks {stock.schema['stacks'].dataType.simpleString()}"
    return scan_in_order(
        replay_df,
        ordering.keys,
        BLOCK,
        ["stacks", "rearrangement"],
        _apply_rearrangements,
        schema,
    )
