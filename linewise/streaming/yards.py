"""Incrementally maintained stacks for yard logs. Each log's lines must arrive in ``seq`` order.

A site's state is its partial stack drawing until the empty line that ends the preamble arrives.
After that it is the site's stacks, or only their heights when the items are not needed.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, inline, lit

from linewise.logs import yards
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY
from linewise.operators import inventory
from linewise.operators.heights import HEIGHTS_TYPE, track_heights
from linewise.session import checkpoint
from linewise.sinks.tables import AppendTable, KeyedTable
from linewise.streaming.job import BatchAction, StreamJob
from linewise.streaming.lines import SummaryTable, process_logs_with_state

SNAPSHOT_INTERVAL = timedelta(seconds=3)

_STATE_TYPES = {
    "stacks": "array<struct<move_mode:string,location:int,items:array<string>>>",
    "heights": HEIGHTS_TYPE,
}


def _maintain_site_state(
    job: StreamJob,
    lines: DataFrame,
    state_col: str,
    apply_transfers: Callable[[DataFrame, DataFrame], DataFrame],
    write_batch: BatchAction,
) -> None:
    """Keep each site's ``state_col`` in state, updating it per batch with ``apply_transfers``."""

    def update_state(batch_df: DataFrame, state_df: DataFrame, _: int) -> DataFrame:
        initialized = state_df.filter(col(state_col).isNotNull())
        # Replay one empty line for each initialized site, so that later drawing rows are ignored.
        replayed_lines = state_df.select(*LOG_KEY, inline("preamble")).union(
            initialized.select(*LOG_KEY, "last_seen", lit(""))
        )
        preambles = yards.read_preambles(
            batch_df.select(*LINE_KEY, "line").union(replayed_lines), unfinished=True
        )
        sites = checkpoint(
            inventory.with_heights(preambles)
            .join(
                initialized.select(*LOG_KEY, col(state_col).alias("carried")),
                LOG_KEY,
                "left",
            )
            .select(
                *LOG_KEY,
                "preamble",
                "as_of",
                coalesce("carried", state_col).alias(state_col),
            )
        )
        is_initialized = col("as_of").isNotNull()
        pending_sites = sites.filter(~is_initialized).select(*LOG_KEY, "preamble")
        updated_sites = apply_transfers(
            sites.filter(is_initialized), yards.parse_transfers(batch_df)
        )
        return updated_sites.unionByName(pending_sites, allowMissingColumns=True)

    state_schema = f"preamble array<struct<seq:bigint,line:string>>, {state_col} {_STATE_TYPES[state_col]}"
    process_logs_with_state(
        job, f"yard_{state_col}", lines, state_schema, update_state, write_batch
    )


def keep_tops(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Incrementally maintain the result of ``yards.summarize``."""
    summaries = SummaryTable(
        job, yards.YARD, "log_id string, tops_single string, tops_block string"
    )
    _maintain_site_state(
        job,
        lines,
        "stacks",
        lambda sites, transfers: inventory.replay_transfers(
            sites, transfers, LINE_ORDERING
        ),
        lambda changed_df, _: summaries.upsert(yards.summarize_stock(changed_df)),
    )
    return summaries.table


def snapshot_heights(
    job: StreamJob, lines: DataFrame, interval: timedelta = SNAPSHOT_INTERVAL
) -> AppendTable:
    """Append the ``height`` of every stack of every site once per ``interval``, even when idle.

    Each commit of the returned table is one complete snapshot, timestamped with ``taken_at``.
    """
    heights_table = job.outputs.keyed_table(
        "yard_heights", f"log_id string, heights {HEIGHTS_TYPE}", LOG_KEY
    )
    snapshots_table = job.outputs.table(
        "yard_snapshots", "taken_at timestamp, log_id string, location int, height int"
    )

    def take_snapshot() -> None:
        taken_at = current_timestamp().alias("taken_at")
        snapshots_table.append(
            heights_table.read().select(taken_at, *LOG_KEY, inline("heights"))
        )

    _maintain_site_state(
        job,
        lines,
        "heights",
        lambda sites, transfers: track_heights(sites, transfers, LINE_ORDERING).heights,
        lambda changed_df, _: heights_table.upsert(changed_df),
    )
    job.every("yard_snapshots", interval, take_snapshot)
    return snapshots_table
