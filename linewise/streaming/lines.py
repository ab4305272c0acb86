"""Shared helpers for streaming log analyses: per-log state, summary tables and quarantine."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linewise.logs.kind import LINE_KEY, LOG_KEY, LogKind
from linewise.session import cached, run_concurrently
from linewise.sinks.tables import KeyedTable
from linewise.streaming.carry import StateUpdateFn, StateSpec, start_stateful_query
from linewise.streaming.job import BatchAction, StreamJob


def process_logs_with_state(
    job: StreamJob,
    name: str,
    lines: DataFrame,
    schema: str,
    update_state: StateUpdateFn,
    publish: BatchAction | None = None,
) -> None:
    """Apply ``start_stateful_query`` to lines that arrive in ``seq`` order within each log.

    A line that arrives in a later batch than its successor goes to the discarded table, so an
    out-of-order stream must first pass through ``reorder.release_in_order``.
    """
    spec = StateSpec(LOG_KEY, schema, order="seq")
    start_stateful_query(
        job, name, lines.select(*LINE_KEY, "line"), spec, update_state, publish
    )


def read_last_seen_seq(job: StreamJob, name: str) -> DataFrame:
    """Return an update-mode stream of each log's highest ``seq`` so far, as ``last_seen``.

    Reads the state table of the ``process_logs_with_state`` query called ``name``, not its input.
    """
    state_table = job.outputs.table(
        f"carries/{name}", "log_id string, last_seen bigint"
    )
    return (
        state_table.stream()
        .groupBy(*LOG_KEY)
        .agg(F.max("last_seen").alias("last_seen"))
    )


class SummaryTable:
    """A typed summary ``table`` for one log kind, kept in sync with the shared labelled answers."""

    def __init__(self, job: StreamJob, kind: LogKind, schema: str | StructType) -> None:
        self._kind = kind
        self._answers = job.answers
        self.table = job.outputs.keyed_table(f"{kind.name}_summaries", schema, LOG_KEY)

    def upsert(self, summary: DataFrame) -> None:
        """Upsert the summaries and labelled answers for the given logs."""
        spark = summary.sparkSession
        # Spark never coalesces cached partitions, and each adds a task and a file to both writes.
        with cached(summary.coalesce(spark.sparkContext.defaultParallelism)) as rows:
            writes = [
                partial(self.table.upsert, rows),
                partial(self._answers.upsert, self._kind.label(rows)),
            ]
            run_concurrently(spark, writes)


def maintain_summaries(
    job: StreamJob, kind: LogKind, summaries: DataFrame
) -> KeyedTable:
    """Upsert the changed rows of a per-log streaming aggregate into a ``SummaryTable``."""
    summary_table = SummaryTable(job, kind, summaries.schema)
    job.for_each_batch(
        f"{kind.name}_summaries",
        summaries,
        lambda rows, _: summary_table.upsert(rows),
        "update",
    )
    return summary_table.table


def quarantine_rejected(job: StreamJob, kind: LogKind, lines: DataFrame) -> None:
    """Upsert a batch's rejected lines into the quarantine table."""
    job.outputs.quarantine.upsert(kind.rejected(lines).distinct())
