"""Streaming marker detection in signal logs. Lines must arrive in ``seq`` order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    max_by,
    right,
    struct,
    zeroifnull,
    zip_with,
)

from linewise.logs.kind import LINE_ORDERING, LOG_KEY
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.logs.signals import signal_kind
from linewise.operators.symbols import first_run_end, tile_text
from linewise.sinks.tables import AppendTable
from linewise.streaming.job import StreamJob
from linewise.streaming.lines import process_logs_with_state

_MARKERS = "array<struct<n:int,end_pos:bigint>>"


def _search_markers(
    lengths: list[int], lines: DataFrame, carried: DataFrame, _: int
) -> DataFrame:
    """Search each log's new lines, prefixed with the saved ``tail`` at offset ``tail_start``."""
    tail_length = max(lengths) - 1
    tails = carried.select(
        *LOG_KEY, col("last_seen").alias("seq"), col("tail").alias("line")
    )
    search_results = (
        tile_text(lines.unionByName(tails), LINE_ORDERING, "line", overlap=tail_length)
        .groupBy(*LOG_KEY)
        .agg(
            F.max(col("start") + length("text")).alias("length"),
            max_by(right("text", lit(tail_length)), "own_start").alias("tail"),
            array(*[first_run_end(n) for n in lengths]).alias("ends"),
        )
        .join(
            carried.select(*LOG_KEY, struct("tail_start", "found").alias("earlier")),
            LOG_KEY,
            "left",
        )
    )
    offset = zeroifnull("earlier.tail_start")
    found_lengths = coalesce("earlier.found", array().cast("array<int>"))
    markers = zip_with(
        lit(lengths),
        "ends",
        lambda n, end: struct(n.alias("n"), (offset + end).alias("end_pos")),
    )
    new_markers = F.filter(
        markers,
        lambda marker: marker["end_pos"].isNotNull()
        & ~array_contains(found_lengths, marker["n"]),
    )
    return search_results.select(
        *LOG_KEY,
        "tail",
        (offset + col("length") - length("tail")).alias("tail_start"),
        concat(found_lengths, new_markers["n"]).alias("found"),
        new_markers.alias("news"),
    )


def report_markers(
    job: StreamJob, lines: DataFrame, parameters: Parameters = DEFAULTS
) -> AppendTable:
    """Append each row of ``signals.summarize`` once, in the batch that completes its run."""
    markers_table = job.outputs.table(
        "signal_markers", "log_id string, n int, end_pos bigint"
    )

    def write_batch(state_df: DataFrame, batch_id: int) -> None:
        new_markers = state_df.select(*LOG_KEY, inline("news"))
        markers_table.append_batch(new_markers, batch_id)
        job.answers.upsert(signal_kind(parameters).label(new_markers).dropna())

    state_schema = f"tail string, tail_start bigint, found array<int>, news {_MARKERS}"
    update_state = partial(_search_markers, sorted(set(parameters.run_lengths)))
    process_logs_with_state(
        job, "signal_markers", lines, state_schema, update_state, write_batch
    )
    return markers_table
