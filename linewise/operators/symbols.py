"""Search long symbol sequences that arrive as lines of text.

A key's sequence is its lines concatenated in order, and each code point is a symbol. ``tile_text``
splits it into fixed-length *tiles*, regardless of line boundaries. The searches process one tile
at a time, so text is shuffled in bulk rather than as one row per symbol.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substr,
)

from linewise.functions.lists import collect_in_order
from linewise.functions.numbers import floor_div
from linewise.functions.text import fixed_width_cells, split_chars
from linewise.operators.blocks import (
    PrefixAggregate,
    Ordering,
    block_size,
    distinct_in_blocks,
    repartition_fixed,
    with_prefix_aggregates,
)
from linewise.operators.folds import scan_in_order

# A line of symbols is about as large as this many ordinary rows, so its blocks hold fewer rows.
_ROWS_PER_LINE = 64
# Tile size scales with the overlap, so only a fraction of the text is searched twice.
_OVERLAPS_PER_TILE = 2


def _pieces(lines_df: DataFrame, ordering: Ordering, text_col: str) -> DataFrame:
    """Split lines into ``text`` chunks of at most the block size, with 0-based ``start`` offsets."""
    chunk_size = block_size(lines_df)
    ordering = replace(
        ordering, width=max(ordering.block_width(lines_df) // _ROWS_PER_LINE, 2)
    )
    non_empty_df = lines_df.filter(col(text_col) != "").select(
        *ordering.keys, ordering.order, col(text_col).alias("line")
    )
    offsets_df = with_prefix_aggregates(
        distinct_in_blocks(non_empty_df, ordering),
        ordering,
        start=PrefixAggregate.sum(length("line")),
    )
    chunks = posexplode(fixed_width_cells(col("line"), chunk_size)).alias(
        "index", "text"
    )
    start = col("start") + col("index").cast("long") * chunk_size
    return offsets_df.select(*ordering.keys, "start", chunks).select(
        *ordering.keys, start.alias("start"), "text"
    )


def explode_positions(
    lines_df: DataFrame, ordering: Ordering, text_col: str
) -> DataFrame:
    """Return one row per ``symbol`` with ``pos``, its 0-based position in its key's sequence."""
    chunks_df = repartition_fixed(
        _pieces(lines_df, ordering, text_col), *ordering.keys, "start"
    )
    exploded_df = chunks_df.select(
        "*", posexplode(split_chars(col("text"))).alias("index", "symbol")
    )
    return exploded_df.select(
        *ordering.keys, (col("start") + col("index")).alias("pos"), "symbol"
    )


def tile_text(
    lines_df: DataFrame, ordering: Ordering, text_col: str, overlap: int
) -> DataFrame:
    """Split each sequence into tiles that also include the preceding ``overlap`` symbols.

    A tile has ``text``, the 0-based position ``start`` of that text, and ``own_start``, the
    position at which the overlap ends. Lines are deduplicated first.
    """
    tile_size = max(block_size(lines_df), overlap * _OVERLAPS_PER_TILE)
    start = col("start")
    end = start + length("text")
    tile_ids = sequence(
        floor_div(start, tile_size), floor_div(end - 1 + overlap, tile_size)
    )
    own_start = col("own_start")
    clip_start = greatest(start, own_start - overlap)
    clip_end = least(end, own_start + tile_size)
    clipped_text = substr("text", clip_start - start + 1, clip_end - clip_start)
    fragments_df = (
        _pieces(lines_df, ordering, text_col)
        .withColumn("tile", explode(tile_ids))
        .withColumn("own_start", col("tile") * tile_size)
        .select(
            *ordering.keys,
            own_start,
            clip_start.alias("start"),
            clipped_text.alias("text"),
        )
    )
    return (
        repartition_fixed(fragments_df, *ordering.keys, "own_start")
        .groupBy(*ordering.keys, "own_start")
        .agg(
            F.min("start").alias("start"),
            array_join(collect_in_order("text", "start"), "").alias("text"),
        )
        .filter(end > own_start)
    )


def _distinct_symbols_pattern(n: int, first_group: int = 1) -> str:
    """Build a regex that matches ``n`` consecutive distinct symbols."""
    backrefs = [rf"\{first_group + index}" for index in range(n)]
    return "(.)" + "".join(
        f"(?!{'|'.join(backrefs[:index])})(.)" for index in range(1, n)
    )


def _explode_by_length(results: dict[int, Column], result_col: str) -> Column:
    """Generate one row per run length, containing ``n`` and its result."""
    structs = [
        struct(lit(n).alias("n"), result.alias(result_col))
        for n, result in results.items()
    ]
    return inline(array(*structs))


def first_run_end(n: int) -> Column:
    """Aggregate a key's tiles to the 1-based end of its first run of ``n`` distinct symbols.

    The tiles must overlap by at least ``n - 1``. The result is null if there is no such run.
    """
    prefix_matches = regexp_extract_all(
        "text", lit(rf"(?s)\A.*?{_distinct_symbols_pattern(n)}"), 0
    )
    return F.min(col("start") + length(get(prefix_matches, 0)))


def first_distinct_runs(
    lines_df: DataFrame, ordering: Ordering, text_col: str, lengths: Sequence[int]
) -> DataFrame:
    """Return the ``end_pos`` of the first distinct run, if any, for each key and length ``n``."""
    run_ends_df = (
        tile_text(lines_df, ordering, text_col, overlap=max(lengths) - 1)
        .groupBy(*ordering.keys)
        .agg(*[first_run_end(n).alias(f"end_{n}") for n in lengths])
    )
    ends_by_length = _explode_by_length(
        {n: col(f"end_{n}") for n in lengths}, "end_pos"
    )
    return run_ends_df.select(*ordering.keys, ends_by_length).filter(
        col("end_pos").isNotNull()
    )


def all_distinct_runs(
    lines_df: DataFrame, ordering: Ordering, text_col: str, lengths: Sequence[int]
) -> DataFrame:
    """Return every run of ``n`` distinct ``symbols`` with its 1-based ``end_pos``."""

    def extract_runs(n: int) -> Column:
        pattern = rf"(?s)(?=({_distinct_symbols_pattern(n, first_group=2)})?)."
        return regexp_extract_all("text", lit(pattern), 1)

    tile_cols = [*ordering.keys, "start", "own_start"]
    return (
        tile_text(lines_df, ordering, text_col, overlap=max(lengths) - 1)
        .select(
            *tile_cols,
            _explode_by_length({n: extract_runs(n) for n in lengths}, "runs"),
        )
        .select(*tile_cols, "n", posexplode("runs").alias("index", "symbols"))
        .withColumn("end_pos", col("start") + col("index") + col("n"))
        .filter((col("symbols") != "") & (col("end_pos") > col("own_start")))
        .select(*ordering.keys, "n", "end_pos", "symbols")
    )


def _summarize_tiles(tiles: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each tile's prefix run, earliest longest run, that run's end position, and suffix run.

    The run ending at a position starts just after the latest symbol that has since been repeated.
    """
    for start, text in tiles:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sort_idx = np.argsort(code_points, kind="stable")
        is_repeat = code_points[sort_idx[1:]] == code_points[sort_idx[:-1]]
        run_starts = np.zeros(len(code_points), np.int64)
        run_starts[sort_idx[1:][is_repeat]] = sort_idx[:-1][is_repeat] + 1
        run_starts = np.maximum.accumulate(run_starts)
        best_end_idx = int(np.argmax(np.arange(len(code_points)) - run_starts))
        head = text[: np.count_nonzero(run_starts == 0)]
        tail = text[run_starts[-1] :] if run_starts[-1] else None
        yield head, text[
            run_starts[best_end_idx] : best_end_idx + 1
        ], start + best_end_idx + 1, tail


def _merge_tile_summaries(outlines: Iterable[tuple]) -> Iterator[tuple]:
    """Merge ordered tile summaries and yield the longest run, including runs that span tiles."""
    best_run, best_end, open_run = "", 0, ""
    for start, head, inner, inner_end, tail in outlines:
        text = open_run + head
        run_start = 0
        best_span = (0, 0)
        positions = {symbol: pos for pos, symbol in enumerate(open_run)}
        for end, symbol in enumerate(head, start=len(open_run) + 1):
            run_start = max(run_start, positions.get(symbol, -1) + 1)
            if end - run_start > best_span[1] - best_span[0]:
                best_span = run_start, end
        boundary_run = (
            text[best_span[0] : best_span[1]],
            start - len(open_run) + best_span[1],
        )
        best_run, best_end = max(
            (best_run, best_end),
            boundary_run,
            (inner, inner_end),
            key=lambda run: len(run[0]),
        )
        open_run = tail or text[run_start:]
    yield len(best_run), best_end, best_run


def longest_distinct_run(
    lines_df: DataFrame, ordering: Ordering, text_col: str
) -> DataFrame:
    """Return each key's earliest longest run: ``run_length``, ``end_pos`` and ``symbols``.

    Tiles are searched in parallel in linear time; the per-key merge sees only three runs per tile.
    """
    summary_fields = {
        "head": "string",
        "inner": "string",
        "inner_end": "bigint",
        "tail": "string",
    }
    summaries_df = scan_in_order(
        tile_text(lines_df, ordering, text_col, overlap=0),
        [*ordering.keys, "own_start"],
        order="start",
        values=["start", "text"],
        scan=_summarize_tiles,
        schema=", ".join(
            f"`{name}` {data_type}" for name, data_type in summary_fields.items()
        ),
    )
    schema = "run_length int, end_pos bigint, symbols string"
    value_cols = ["own_start", *summary_fields]
    return scan_in_order(
        summaries_df,
        ordering.keys,
        "own_start",
        value_cols,
        _merge_tile_summaries,
        schema,
    )
