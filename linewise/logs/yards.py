"""Yard logs: a drawing of a site's initial stacks, terminated by an empty line, then transfers.

::

        [Q]
    [R] [S] [T]
     1   2   3

    move 2 from 2 to 1
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from linewise.functions.lists import collect_in_order
from linewise.functions.text import (
    get_field,
    first_matching_name,
    fixed_width_cells,
    matches,
)
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY, LogKind, columns
from linewise.operators import inventory
from linewise.operators.blocks import BLOCK, ROWS, unbounded_frame, with_block
from linewise.operators.heights import track_heights

YARD = LogKind("yard", 5, columns("tops_single", "tops_block"))

# Line formats. A drawing cell is four characters wide, including its trailing space.
_CELL_PATTERN = r"(?:\[[A-Z]\]| {3})"
_CELL_WIDTH = 4
_DRAWING_PATTERN = rf"{_CELL_PATTERN}(?: {_CELL_PATTERN})*+ ?"
_TRANSFER_PATTERN = "move [0-9]+ from [0-9]+ to [0-9]+"


def _transfer_fields(line: Column) -> tuple[Column, dict[str, Column]]:
    """Return a predicate for valid transfer lines and the parsed fields, keyed by name."""
    quantity, source, target = (
        get_field(line, " ", index).try_cast("int") for index in (1, 3, 5)
    )
    is_transfer = (
        matches(line, _TRANSFER_PATTERN)
        & quantity.isNotNull()
        & (source > 0)
        & (target > 0)
    )
    return is_transfer, {"quantity": quantity, "source": source, "target": target}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify lines by ``line_type`` and extract the quantity, source and target of transfers."""
    line = col("line")
    is_transfer, fields = _transfer_fields(line)
    line_type = first_matching_name(
        {
            "drawing": matches(line, _DRAWING_PATTERN),
            "transfer": is_transfer,
            "empty": line == "",
            "other": lit(True),
        }
    )
    transfer_cols = [
        when(is_transfer, value).alias(name) for name, value in fields.items()
    ]
    return lines.select(
        *LINE_KEY, line_type.alias("line_type"), *transfer_cols
    ).distinct()


def parse_transfers(lines: DataFrame) -> DataFrame:
    """Filter to transfer lines and parse their ``quantity``, ``source`` and ``target``."""
    is_transfer, fields = _transfer_fields(col("line"))
    return lines.filter(is_transfer).withColumns(fields).select(*LINE_KEY, *fields)


def _items(row: Column) -> Column:
    """Parse a drawing row into an array of letters by location, with a space for blank cells."""
    return transform(
        fixed_width_cells(row, _CELL_WIDTH), lambda cell: substring(cell, 2, 1)
    )


def unpivot_cells(lines: DataFrame) -> DataFrame:
    """Return the ``location`` and ``item`` of each non-blank cell, even outside the preamble."""
    drawing_rows = (
        lines.filter(matches(col("line"), _DRAWING_PATTERN))
        .select(*LINE_KEY, "line")
        .distinct()
    )
    return (
        drawing_rows.select(
            *LINE_KEY, posexplode(_items(col("line"))).alias("location", "item")
        )
        .withColumn("location", col("location") + 1)
        .filter(col("item") != " ")
    )


def _build_stacks(rows: Column) -> Column:
    """Transpose ``_items`` arrays, bottom row first, into (``location``, ``items``) structs."""

    def build_stack(_: Column, index: Column) -> Column:
        cells = transform(rows, lambda row: get(row, index))
        items = F.filter(cells, lambda cell: cell != " ")
        return struct((index + 1).alias("location"), items.alias("items"))

    width = zeroifnull(array_max(transform(rows, lambda row: size(row))))
    stacks = transform(array_repeat(lit(0), width), build_stack)
    return F.filter(stacks, lambda stack: size(stack["items"]) > 0)


def read_preambles(lines: DataFrame, unfinished: bool = False) -> DataFrame:
    """Collect each log's ``preamble``: its drawing rows up to and including the first empty line.

    Once the empty line has arrived, ``as_of`` is its ``seq`` and ``stacks`` is the parsed drawing.
    Until then, the rows are collected only if ``unfinished`` is true.
    """
    line = col("line")
    candidate_row = when(
        (line == "") | matches(line, _DRAWING_PATTERN), struct("seq", "line")
    )
    blocks = with_block(lines, LINE_ORDERING).groupBy(*LINE_ORDERING.block_keys)
    blocks = blocks.agg(sort_array(collect_set(candidate_row)).alias(ROWS))
    first_empty_seq = get(F.filter(ROWS, lambda row: row["line"] == ""), 0)["seq"]
    end_seq = (
        F.min(first_empty_seq)
        .over(unbounded_frame(LINE_ORDERING.across_blocks))
        .alias("end")
    )
    preamble_rows = F.filter(
        ROWS, lambda row: coalesce(row["seq"] <= col("end"), lit(unfinished))
    )
    preambles = (
        blocks.join(
            blocks.select(*LINE_ORDERING.block_keys, end_seq).hint("merge"),
            LINE_ORDERING.block_keys,
        )
        .groupBy(*LOG_KEY)
        .agg(flatten(collect_in_order(preamble_rows, BLOCK)).alias("preamble"))
    )
    last_row = try_element_at("preamble", lit(-1))
    is_complete = last_row["line"] == ""
    return preambles.withColumn(
        "rows", transform(reverse("preamble.line"), _items)
    ).select(
        *LOG_KEY,
        "preamble",
        when(is_complete, last_row["seq"]).alias("as_of"),
        when(
            is_complete, inventory.stacks_for_both_modes(_build_stacks(col("rows")))
        ).alias("stacks"),
    )


def load_stock(lines: DataFrame) -> DataFrame:
    """Return the initial stock, in the ``inventory`` schema, of logs with a complete preamble."""
    return read_preambles(lines).filter(col("as_of").isNotNull()).drop("preamble")


def list_stacks(stock: DataFrame) -> DataFrame:
    """Return one row per ``location`` with its ``height`` and ``items`` in block move mode."""
    stacks = inline(inventory.filter_by_mode(col("stacks"), inventory.BLOCK_MODE))
    return (
        stock.select(*LOG_KEY, stacks)
        .withColumn("height", size("items"))
        .drop("move_mode")
    )


def shortfalls(lines: DataFrame) -> DataFrame:
    """Return transfers that exceed the source stack's height, for logs with a complete preamble."""
    sites = inventory.with_heights(read_preambles(lines))
    return track_heights(sites, parse_transfers(lines), LINE_ORDERING).shortfalls


def trace_items(lines: DataFrame) -> DataFrame:
    """Return the start and end location and level of each stock item, per ``move_mode``."""

    def tag_items(stack: Column) -> Column:
        def add_start_position(item: Column, index: Column) -> Column:
            start_cols = stack["location"].alias("start_location"), (index + 1).alias(
                "start_level"
            )
            return struct(*start_cols, item.alias("item"))

        return stack.withField("items", transform(stack["items"], add_start_position))

    tagged_stock = load_stock(lines).withColumn(
        "stacks", transform("stacks", tag_items)
    )
    final_stock = inventory.replay_transfers(
        tagged_stock, parse_transfers(lines), LINE_ORDERING
    )
    end_cols = col("location").alias("end_location"), col("level").alias("end_level")
    return inventory.explode_stock_items(final_stock, LOG_KEY).select(
        *LOG_KEY, "move_mode", "item.*", *end_cols
    )


def summarize_stock(stock: DataFrame) -> DataFrame:
    """Compute ``summarize``'s result from each log's ``stacks``, which may be null."""
    top_item_cols = [
        inventory.ordered_tops(inventory.filter_by_mode(col("stacks"), mode)).alias(
            f"tops_{mode}"
        )
        for mode in (inventory.SINGLE_MODE, inventory.BLOCK_MODE)
    ]
    return stock.select(*LOG_KEY, *top_item_cols)


def summarize(lines: DataFrame) -> DataFrame:
    """Return each log's final top items for the single and block move modes."""
    stock = inventory.replay_transfers(
        read_preambles(lines), parse_transfers(lines), LINE_ORDERING
    )
    return summarize_stock(stock)
