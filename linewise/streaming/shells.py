"""Incremental directory sizes for shell logs. Each log's lines must arrive in ``seq`` order.

One query keeps each log's current path in state and stages every batch's per-directory deltas. A
second query sums those deltas, with one state row per directory.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, size

from linewise.functions.numbers import WIDE_DECIMAL
from linewise.logs import shells
from linewise.logs.kind import LINE_ORDERING, LOG_KEY
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators import hierarchy
from linewise.session import cached, checkpoint, run_concurrently
from linewise.sinks.groups import GroupStore
from linewise.sinks.tables import KeyedTable
from linewise.streaming.gains import AdditiveMetrics
from linewise.streaming.job import StreamJob
from linewise.streaming.lines import SummaryTable, process_logs_with_state

_DIRECTORY = [*LOG_KEY, "node"]
_TOTALS_SCHEMA = f"log_id string, node string, total {WIDE_DECIMAL}, n_leaves bigint"


def _stream_changed_totals(job: StreamJob, name: str, lines: DataFrame) -> DataFrame:
    """Return the stream of changed totals. A null ``node`` only signals that a log has new lines."""
    metrics = AdditiveMetrics(job, f"{name}_gains", _TOTALS_SCHEMA, _DIRECTORY)

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        # Restore the saved path by replaying it as push events whose ``seq`` ends at ``last_seen``.
        path_events = state_df.select(
            "*", posexplode("path").alias("index", "name")
        ).select(
            *LOG_KEY,
            (col("last_seen") - size("path") + col("index") + 1).alias("seq"),
            lit(hierarchy.PUSH).alias("step"),
            "name",
        )
        events = shells.parse_events(batch_df).unionByName(
            path_events, allowMissingColumns=True
        )
        deltas = hierarchy.rollup_events(events, LINE_ORDERING, "file_size")
        active_logs = batch_df.select(*LOG_KEY).distinct()
        metrics.add(deltas.unionByName(active_logs, allowMissingColumns=True), batch_id)
        return hierarchy.final_paths(events, LINE_ORDERING)

    process_logs_with_state(
        job, f"{name}_paths", lines, "path array<string>", update_state
    )
    return metrics.totals()


def keep_totals(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Incrementally maintain the result of ``shells.directory_totals``."""
    changed_df = _stream_changed_totals(job, "directory", lines).filter(
        col("node").isNotNull()
    )
    return job.upsert("directory_totals", changed_df, _DIRECTORY)


def keep_usage(
    job: StreamJob, lines: DataFrame, parameters: Parameters = DEFAULTS
) -> KeyedTable:
    """Incrementally maintain the result of ``shells.summarize``.

    A new file changes the threshold that all directories of its log are compared with, so the
    summaries of changed logs are recomputed. Only those logs' stored totals are read.
    """
    totals_store = GroupStore(job.outputs, "usage_totals", _TOTALS_SCHEMA, LOG_KEY)
    summaries = SummaryTable(
        job, shells.SHELL, "log_id string, small_total bigint, delete_total bigint"
    )

    def write_batch(changed_df: DataFrame, _: int) -> None:
        with cached(changed_df):
            changed_logs = changed_df.select(*LOG_KEY).distinct()
            unchanged_df = totals_store.read(only=changed_logs).join(
                changed_df, _DIRECTORY, "anti"
            )
            totals = checkpoint(
                changed_df.filter(col("node").isNotNull()).unionByName(unchanged_df)
            )
            summary = shells.summarize_totals(changed_logs, totals, parameters)
            writes = [
                partial(totals_store.replace, totals),
                partial(summaries.upsert, summary),
            ]
            run_concurrently(job.spark, writes)

    job.for_each_batch(
        "shell_summaries",
        _stream_changed_totals(job, "usage", lines),
        write_batch,
        "update",
    )
    return summaries.table
