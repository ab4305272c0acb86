"""Streaming jobs that cover all log kinds."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linewise.logs import AMOUNT, LOG_KINDS, PACK, RANGE, ROUND, SHELL, SIGNAL, YARD
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators.keyed import latest_per_key
from linewise.sinks.outputs import ANSWER_KEY
from linewise.sources.tables import read_table, stream_table
from linewise.sources.text_files import split_lines
from linewise.sources.topics import (
    ANSWER_TOPIC,
    FolderTopics,
    KafkaTopics,
    lines_to_records,
    records_to_answers,
)
from linewise.streaming import amounts, shells, signals, tallies, yards
from linewise.streaming.backfill import Backfill
from linewise.streaming.follow import run_topic_analysis, follow_lines
from linewise.streaming.job import StreamJob


def follow_line_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
    intervals: Mapping[str, timedelta] | None = None,
    live: bool = False,
) -> DataFrame:
    """Stream the seven line tables, updating each log's answers as new and late lines arrive.

    A ``live`` run processes new files until stopped; otherwise the job ends once it has caught up.
    Arrival order does not matter, so the tables are streamed directly from their source paths.
    """
    tables = [kind.table for kind in LOG_KINDS]
    unordered_sources = dict.fromkeys(tables)
    job = (
        StreamJob(spark, output)
        if live
        else Backfill(spark, data_dir, unordered_sources, output)
    )
    with job:
        streams = {table: stream_table(spark, data_dir, table) for table in tables}
        rules_df = read_table(spark, data_dir, "score_rules")
        answers_table = follow_lines(job, streams, rules_df, parameters, intervals)
        if live:
            job.await_termination()
        else:
            job.catch_up()
    return answers_table.read()


def stream_result_changelog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Run the seven streaming analyses together and return the changelog of published answers.

    ``version`` increases with each publish, so the latest row per log and label is current.
    """
    rules_df = read_table(spark, data_dir, "score_rules")
    analyses = {
        AMOUNT: partial(amounts.keep_top_segments, parameters=parameters),
        ROUND: partial(tallies.keep_rule_scores, rules=rules_df),
        PACK: tallies.keep_item_weights,
        RANGE: tallies.keep_pair_counts,
        YARD: yards.keep_tops,
        SIGNAL: partial(signals.report_markers, parameters=parameters),
        SHELL: partial(shells.keep_usage, parameters=parameters),
    }
    with Backfill(
        spark, data_dir, {kind.table: "seq" for kind in analyses}, output
    ) as job:
        for kind, start_query in analyses.items():
            start_query(job, job.streams[kind.table])
        job.run()
    return job.answers.history().dropna(subset="answer")


def relay_broker_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
    servers: str | None = None,
) -> DataFrame:
    """Publish the input files' lines to topics, analyse them, and consume the published answers.

    Uses the Kafka cluster at ``servers`` if given, or file-based topics in the output directory.
    """
    files_df = read_table(spark, data_dir, "input_files")
    with Backfill(spark, data_dir, {"input_files": None}, output) as job:
        if servers:
            topics = KafkaTopics(spark, servers)
        else:
            topics = FolderTopics(spark, job.outputs.path("topics"))
        topics.publish(lines_to_records(split_lines(files_df, "body")))
        run_topic_analysis(
            job, topics, read_table(spark, data_dir, "score_rules"), parameters
        )
        received_df = records_to_answers(topics.consume(ANSWER_TOPIC))
        latest_df = latest_per_key(received_df, ANSWER_KEY, "published")
        answers_table = job.upsert(
            "received_answers", latest_df, ANSWER_KEY, needs="answer"
        )
        job.run()
    return answers_table.read().drop("published")
