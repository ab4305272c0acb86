"""Reordering of out-of-order lines: a line is emitted once all preceding lines have arrived.

Buffering has two levels, so that no state value grows with the length of a log. A line is first
buffered until the earlier lines of its block arrive, then until all earlier blocks are complete.
Emitted lines are evicted from the state, leaving only one marker per block.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linewise.functions.numbers import floor_div
from linewise.functions.times import epoch_micros, ticks_to_timestamp
from linewise.logs.kind import LINE_KEY, LOG_KEY
from linewise.operators.blocks import block_size
from linewise.sinks.tables import AppendTable
from linewise.streaming.job import StreamJob
from linewise.streaming.processor import keyed_processor

_BLOCK = [*LOG_KEY, "block"]
_RELEASED = "seq bigint, line string, micros bigint"

# The next expected ``seq``, the maximum timestamp emitted, and the buffered rows keyed by ``seq``.
_ReorderState = tuple[int, int | None, dict[int, tuple[str | None, int]]]


def _release_in_order(
    queue: _ReorderState, row: tuple
) -> tuple[_ReorderState, list[tuple]]:
    next_seq, max_micros, buffer = queue
    if row.seq >= next_seq:
        buffer[row.seq] = (row.line, row.micros)
    released = []
    while next_seq in buffer:
        line, micros = buffer.pop(next_seq)
        max_micros = micros if max_micros is None else max(max_micros, micros)
        released.append((next_seq, line, max_micros))
        next_seq += 1
    return (next_seq, max_micros, buffer), released


# The time at which all earlier blocks were complete (None until then), and the buffered lines.
_BarrierState = tuple[int | None, list[tuple]]


def _buffer_until_ready(
    gate: _BarrierState, row: tuple
) -> tuple[_BarrierState, list[tuple]]:
    ready_at, buffer = gate
    if row.seq is None:
        ready_at = row.micros
    else:
        buffer.append((row.seq, row.line, row.micros))
    if ready_at is None:
        return gate, []
    return (ready_at, []), [
        (seq, line, max(micros, ready_at)) for seq, line, micros in buffer
    ]


def release_in_order(job: StreamJob, lines: DataFrame) -> AppendTable:
    """Append each line once its log is contiguous from ``seq`` 0 up to it, dropping duplicates.

    ``released_ts`` is the maximum ``ts`` of the log's lines up to that one. Lines after an unfilled
    gap are buffered indefinitely. A log's lines reach the table in ``seq`` order across commits,
    so its stream can feed the jobs that require ordered input.
    """
    lines_per_block = block_size(lines)
    block, seq = col("block"), col("seq")

    incoming = lines.filter(seq >= 0).select(
        *LINE_KEY,
        "line",
        epoch_micros(col("ts")).alias("micros"),
        floor_div(seq, lines_per_block).alias("block"),
    )
    in_block_order = keyed_processor(
        incoming,
        _BLOCK,
        "micros",
        lambda key: (int(key[1]) * lines_per_block, None, {}),
        _release_in_order,
        _RELEASED,
    )
    # Parquet can skip pages by a stored flag, but not by an expression over ``seq``.
    flagged = in_block_order.withColumn(
        "ends_block", seq % lines_per_block == lines_per_block - 1
    )
    ordered_table = job.append("block_ordered_lines", flagged)

    completed_blocks = ordered_table.stream().filter("ends_block")
    completed_blocks = completed_blocks.select(
        *LOG_KEY, block.alias("seq"), "line", "micros"
    )
    in_log_order = keyed_processor(
        completed_blocks,
        LOG_KEY,
        "seq",
        lambda _: (0, None, {}),
        _release_in_order,
        _RELEASED,
    )
    next_blocks = in_log_order.select(*LOG_KEY, (seq + 1).alias("block"), "micros")
    ready_blocks_table = job.append("opened_blocks", next_blocks)

    ordered_lines = ordered_table.stream().drop("ends_block")
    barrier_input = ready_blocks_table.stream().unionByName(
        ordered_lines.filter(block > 0), allowMissingColumns=True
    )
    barrier_output = keyed_processor(
        barrier_input,
        _BLOCK,
        "micros",
        lambda _: (None, []),
        _buffer_until_ready,
        _RELEASED,
    )
    released = barrier_output.unionByName(ordered_lines.filter(block == 0))
    released_ts = ticks_to_timestamp(col("micros")).alias("released_ts")
    return job.append("released_lines", released.select(*LINE_KEY, "line", released_ts))
