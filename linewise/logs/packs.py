"""Pack logs: each line lists items, one per character, in two halves; three lines form a group."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    posexplode,
    size,
    when,
    zeroifnull,
)

from linewise.functions.letters import letter_set, letter_set_weight
from linewise.functions.numbers import sum_or_zero
from linewise.functions.text import split_halves, split_chars
from linewise.logs.kind import LINE_KEY, LOG_KEY, LogKind, columns
from linewise.operators.sets import chunk_rows

PACK = LogKind("pack", 3, columns("halves_weight", "groups_weight"))

GROUP_SIZE = 3
GROUP_KEY = [*LOG_KEY, "group_no"]

# Each slot stores two bitmasks for its line: the union and the intersection of its halves' letters.
_LETTER_COLUMNS = [f"letters_{slot}" for slot in range(GROUP_SIZE)]
_SHARED_COLUMNS = [f"shared_{slot}" for slot in range(GROUP_SIZE)]
SLOT_COLUMNS = [*_LETTER_COLUMNS, *_SHARED_COLUMNS]


def assign_slots(lines: DataFrame) -> DataFrame:
    """Map each line to a partial group row with only that line's slot columns populated."""
    first_half, second_half = split_halves(col("line"))
    halves = lines.select(
        *LINE_KEY, first_half.alias("first"), second_half.alias("second")
    ).select(
        *LINE_KEY,
        letter_set("first").alias("left"),
        letter_set("second").alias("right"),
    )
    left, right = col("left"), col("right")

    def pivot_by_slot(names: list[str], letters: Column) -> list[Column]:
        return [
            when(col("slot") == i, letters).alias(name) for i, name in enumerate(names)
        ]

    return chunk_rows(halves, "seq", GROUP_SIZE).select(
        *GROUP_KEY,
        *pivot_by_slot(_LETTER_COLUMNS, left.bitwiseOR(right)),
        *pivot_by_slot(_SHARED_COLUMNS, left.bitwiseAND(right)),
    )


def merge_slots(groups: DataFrame) -> DataFrame:
    """Merge partial group rows. Duplicate lines map to the same slot, so they have no effect."""
    return groups.groupBy(*GROUP_KEY).agg(
        *[F.max(name).alias(name) for name in SLOT_COLUMNS]
    )


def sum_group_weights(groups: DataFrame) -> DataFrame:
    """Aggregate merged groups into the ``summarize`` result; incomplete groups have no group weight."""
    halves_weight = sum(
        zeroifnull(letter_set_weight(col(name))) for name in _SHARED_COLUMNS
    )
    common_letters = reduce(
        lambda a, b: a.bitwiseAND(b), [col(name) for name in _LETTER_COLUMNS]
    )
    return groups.groupBy(*LOG_KEY).agg(
        sum_or_zero(halves_weight).alias("halves_weight"),
        sum_or_zero(letter_set_weight(common_letters)).alias("groups_weight"),
    )


def summarize(lines: DataFrame) -> DataFrame:
    """Return ``halves_weight`` and ``groups_weight`` for each log."""
    return sum_group_weights(merge_slots(assign_slots(lines)))


def item_frequencies(lines: DataFrame) -> DataFrame:
    """Return each ``item``'s ``n_occurrences``, and the ``n_lines`` and ``n_logs`` containing it."""
    # Prepend each line's distinct items to its full item list so one explode yields both counts.
    distinct_items = array_distinct("items")
    exploded_items = posexplode(concat("assortment", "items")).alias("index", "item")
    in_distinct_prefix = col("index") < col("n_distinct")
    return (
        lines.select(*LINE_KEY, "line")
        .distinct()
        .select(*LOG_KEY, split_chars(col("line")).alias("items"))
        .withColumns({"assortment": distinct_items, "n_distinct": size(distinct_items)})
        .select(*LOG_KEY, "n_distinct", exploded_items)
        .groupBy(*LOG_KEY, "item")
        .agg(
            count_if(~in_distinct_prefix).alias("n_occurrences"),
            count_if(in_distinct_prefix).alias("n_lines"),
        )
        .groupBy("item")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_logs"),
        )
    )
