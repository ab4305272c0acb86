"""Throttled publishing of answers at fixed intervals, independent of query throughput."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from linewise.logs import LOG_KINDS, SHELL, YARD
from linewise.operators.keyed import latest_per_key
from linewise.sinks.outputs import ANSWER_KEY, ANSWER_SCHEMA
from linewise.sinks.tables import KeyedTable
from linewise.streaming.job import StreamJob

TOPS_INTERVAL = timedelta(seconds=3)
DELETE_SIZE_INTERVAL = timedelta(seconds=5)
OTHER_INTERVAL = timedelta(seconds=1)


def build_answer_intervals(
    tops_interval: timedelta = TOPS_INTERVAL,
    delete_size_interval: timedelta = DELETE_SIZE_INTERVAL,
    default_interval: timedelta = OTHER_INTERVAL,
) -> dict[str, timedelta]:
    """Map each label to its publish interval, with overrides for yard tops and the delete size."""
    intervals = {label: default_interval for kind in LOG_KINDS for label in kind.labels}
    return (
        intervals
        | dict.fromkeys(YARD.labels, tops_interval)
        | {SHELL.labels[1]: delete_size_interval}
    )


def make_change_forwarder(
    table: KeyedTable,
    send: Callable[[DataFrame], None],
    key_filter: Column | None = None,
) -> Callable[[], None]:
    """Return a callback that sends the latest row for each key written since its previous call.

    If ``key_filter`` is given, only matching keys are sent, and ``send`` is skipped if none match.
    After a restart every key is sent again, so the receiver should upsert.
    """
    last_sent_version = -1

    def forward_changes() -> None:
        nonlocal last_sent_version
        if (latest_version := max(table.versions(), default=-1)) > last_sent_version:
            changes = table.history(after=last_sent_version)
            pending = changes if key_filter is None else changes.filter(key_filter)
            # Check before aggregating, so isEmpty stops at the first row and avoids a shuffle.
            if key_filter is None or not pending.isEmpty():
                send(latest_per_key(pending, table.key, "version"))
            last_sent_version = latest_version

    return forward_changes


def throttle_answers(job: StreamJob, intervals: Mapping[str, timedelta]) -> None:
    """Buffer the job's answers and publish each label at its configured interval.

    Call this before starting the queries, and include every label they write in ``intervals``.
    """
    job.answers = job.outputs.keyed_table("pending_answers", ANSWER_SCHEMA, ANSWER_KEY)
    labels_by_interval = defaultdict(list)
    for label, interval in intervals.items():
        labels_by_interval[interval].append(label)

    for interval, labels in labels_by_interval.items():
        publish = make_change_forwarder(
            job.answers, job.outputs.answers.upsert, col("label").isin(labels)
        )
        job.every(f"publish_{labels[0]}", interval, publish)
