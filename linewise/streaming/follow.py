"""All seven analyses on live streams, tolerating gaps and out-of-order or arbitrarily late lines."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from linewise.logs import AMOUNT, PACK, RANGE, ROUND
from linewise.logs.analysis import Summarizer, analyse_all, build_analyses
from linewise.logs.kind import LINE_KEY, LogKind
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.logs.refresh import LineStore, SegmentStore
from linewise.session import cached
from linewise.sinks.tables import KeyedTable
from linewise.sources.topics import (
    ALL_LINE_TOPICS,
    Topics,
    answers_to_records,
    records_to_lines,
)
from linewise.streaming import tallies
from linewise.streaming.job import StreamJob
from linewise.streaming.lines import quarantine_rejected
from linewise.streaming.pacing import (
    build_answer_intervals,
    make_change_forwarder,
    throttle_answers,
)


def _start_segment_updates(
    job: StreamJob, lines: DataFrame, parameters: Parameters
) -> None:
    store = SegmentStore(job.outputs, parameters)

    def update_answers(batch: DataFrame, _: int) -> None:
        with cached(batch):
            quarantine_rejected(job, AMOUNT, batch)
            job.answers.upsert(AMOUNT.label(store.merge(batch)))

    job.for_each_batch(
        "revised_amounts", lines.select(*LINE_KEY, "line"), update_answers
    )


def _start_log_updates(
    job: StreamJob, lines: DataFrame, kind: LogKind, summarize: Summarizer
) -> None:
    store = LineStore(job.outputs, f"received_{kind.table}")

    def update_answers(batch: DataFrame, _: int) -> None:
        with cached(batch):
            # Leave the full logs uncached, or Spark would repeat shuffles the analysis steps share.
            job.answers.upsert(kind.revise(batch, summarize(store.whole_logs(batch))))

    job.for_each_batch(
        f"revised_{kind.name}s", lines.select(*LINE_KEY, "line"), update_answers
    )


def follow_lines(
    job: StreamJob,
    streams: Mapping[str, DataFrame],
    rules: DataFrame,
    parameters: Parameters = DEFAULTS,
    intervals: Mapping[str, timedelta] | None = None,
) -> KeyedTable:
    """Keep the shared answers consistent with the batch analyses over all lines received so far.

    Round, pack and range logs are aggregated incrementally, and amount logs recompute only the
    affected blocks. In a yard, signal or shell log, a late line can change everything after it, so
    each affected log is recomputed in full. Answers that are no longer valid are retracted.

    Args:
        job: The job to start the queries in.
        streams: The stream for each line table, keyed by table name.
        rules: The scoring rules.
        parameters: The analysis parameters.
        intervals: Publish intervals by label, overriding those from ``build_answer_intervals``.
    """
    throttle_answers(job, build_answer_intervals() | dict(intervals or {}))
    incremental_handlers = {
        AMOUNT: partial(_start_segment_updates, parameters=parameters),
        ROUND: partial(tallies.keep_rule_scores, rules=rules),
        PACK: tallies.keep_item_weights,
        RANGE: tallies.keep_pair_counts,
    }
    for kind, summarize in build_analyses(rules, parameters).items():
        start_queries = incremental_handlers.get(
            kind, partial(_start_log_updates, kind=kind, summarize=summarize)
        )
        start_queries(job, streams[kind.table])
    return job.outputs.answers


def run_topic_analysis(
    job: StreamJob, topics: Topics, rules: DataFrame, parameters: Parameters = DEFAULTS
) -> None:
    """Analyse all line topics from the earliest offset and publish to the answer topic.

    Delivery is at-least-once for both input and output: duplicate lines are counted once, and the
    answer with the highest version is the current one for each log and label.
    """
    store = LineStore(job.outputs, "consumed_lines", "kind string, line string")
    publish = make_change_forwarder(
        job.outputs.answers, lambda rows: topics.publish(answers_to_records(rows))
    )

    def analyse_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            if not batch.isEmpty():
                analyse_all(store.whole_logs(batch), rules, job.outputs, parameters)
                publish()

    job.for_each_batch(
        "answered_topics",
        records_to_lines(topics.consume(ALL_LINE_TOPICS)),
        analyse_batch,
    )
