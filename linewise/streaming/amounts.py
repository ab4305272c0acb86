"""Incremental segment totals for amount logs. Each log's lines must arrive in ``seq`` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from linewise.functions.numbers import sum_or_zero
from linewise.logs import amounts
from linewise.logs.amounts import AMOUNT
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators.blocks import BLOCK, distinct_in_blocks
from linewise.operators.keyed import latest_per_key
from linewise.operators.segments import segment_by_delimiter
from linewise.session import checkpoint
from linewise.sinks.tables import AppendTable, KeyedTable
from linewise.streaming.job import BatchAction, StreamJob
from linewise.streaming.lines import (
    SummaryTable,
    process_logs_with_state,
    quarantine_rejected,
)

_SEGMENT_STATE_SCHEMA = (
    "segment bigint, total bigint, n_amounts bigint, is_closed boolean"
)
SEGMENT_SCHEMA = f"log_id string, {_SEGMENT_STATE_SCHEMA}"
TOPS_QUERY = "top_segments"


def _continue_segments(lines: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Compute segment totals for new lines, resuming from each log's last segment in state."""
    closes, is_new = col("closes"), col("is_new")
    new_entries = amounts.parse_entries(lines).select(
        *LINE_KEY,
        col("opens").cast("long"),
        col("amount").cast("long"),
        col("amount").isNotNull().cast("long").alias("n_amounts"),
        col("opens").alias("closes"),
        lit(True).alias("is_new"),
    )
    # One synthetic entry summarizes each log's history: its delimiter count and last segment.
    state_entries = previous_state.select(
        *LOG_KEY,
        col("last_seen").alias("seq"),
        (col("segment") - 1 + col("is_closed").cast("long")).alias("opens"),
        col("total").alias("amount"),
        "n_amounts",
        col("is_closed").alias("closes"),
        lit(False).alias("is_new"),
    )
    segmented = segment_by_delimiter(
        distinct_in_blocks(new_entries.unionByName(state_entries), LINE_ORDERING),
        LINE_ORDERING,
    )
    return segmented.groupBy(
        *LOG_KEY, (col("segment") - closes.cast("long")).alias("segment")
    ).agg(
        F.sum("amount").alias("total"),
        F.sum("n_amounts").alias("n_amounts"),
        bool_or(closes).alias("is_closed"),
        bool_or(is_new).alias("is_changed"),
    )


def _track_segments(
    job: StreamJob, name: str, lines: DataFrame, write_changes: BatchAction
) -> None:
    def update_state(
        new_lines: DataFrame, previous_state: DataFrame, batch_id: int
    ) -> DataFrame:
        segments = checkpoint(_continue_segments(new_lines, previous_state))
        write_changes(
            segments.filter(col("is_changed") & (col("n_amounts") > 0)), batch_id
        )
        return latest_per_key(segments, LOG_KEY, "segment")

    process_logs_with_state(job, name, lines, _SEGMENT_STATE_SCHEMA, update_state)


def keep_segments(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Upsert every segment that grows or closes, including each log's open segment."""
    table = job.outputs.keyed_table("segments", SEGMENT_SCHEMA, [*LOG_KEY, "segment"])
    _track_segments(job, "segments", lines, lambda changed, _: table.upsert(changed))
    return table


def stage_segments(job: StreamJob, lines: DataFrame) -> AppendTable:
    """Append a segment to a staging table when it grows or closes; its close is written once."""
    staging_table = job.outputs.table("segment_updates", SEGMENT_SCHEMA)
    _track_segments(job, "segment_updates", lines, staging_table.append_batch)
    return staging_table


def summarize_stage(job: StreamJob, updates: DataFrame) -> KeyedTable:
    """Maintain ``n_segments``, ``grand_total`` and ``largest_total`` per log from staged updates.

    Closed segments are final and are summed directly. For an open segment only the log's latest
    update counts, so a later total replaces an earlier one with just one state row per log.
    """
    closed_total = when(col("is_closed"), col("total"))
    latest_update = F.max(struct("segment", "n_amounts", "is_closed", "total"))
    open_total = when(~latest_update["is_closed"], latest_update["total"])
    summaries = updates.groupBy(*LOG_KEY).agg(
        (count(closed_total) + open_total.isNotNull().cast("long")).alias("n_segments"),
        (sum_or_zero(closed_total) + zeroifnull(open_total)).alias("grand_total"),
        greatest(F.max(closed_total), open_total).alias("largest_total"),
    )
    return job.upsert("stage_summaries", summaries, LOG_KEY)


def keep_top_segments(
    job: StreamJob, lines: DataFrame, parameters: Parameters = DEFAULTS
) -> KeyedTable:
    """Maintain ``amounts.summarize`` incrementally, with a small digest as each log's state."""
    summaries = SummaryTable(
        job,
        AMOUNT,
        "log_id string, n_segments bigint, largest_total bigint, top_three_total bigint",
    )

    def explode_digests(states: DataFrame) -> DataFrame:
        return states.select(*LOG_KEY, inline("digest"))

    def update_state(
        new_lines: DataFrame, previous_state: DataFrame, _: int
    ) -> DataFrame:
        quarantine_rejected(job, AMOUNT, new_lines)
        digests = amounts.build_block_digests(
            amounts.deduplicate_entries(new_lines), parameters
        ).drop(BLOCK)
        merged = amounts.merge_digests(
            digests.unionByName(explode_digests(previous_state)), parameters
        )
        return amounts.pack_digests(merged, LOG_KEY)

    def publish(states: DataFrame, _: int) -> None:
        summaries.upsert(amounts.summarize_digest(explode_digests(states), parameters))

    process_logs_with_state(
        job, TOPS_QUERY, lines, f"digest {amounts.DIGEST_TYPE}", update_state, publish
    )
    return summaries.table
