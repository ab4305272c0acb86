"""Jobs on signal logs: runs of distinct symbols."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linewise.functions.times import ticks_to_timestamp
from linewise.logs import signals
from linewise.logs.analysis import analyse
from linewise.logs.kind import LINE_ORDERING
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.logs.signals import SIGNAL, signal_kind
from linewise.operators import symbols
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table
from linewise.streaming.backfill import backfill
from linewise.streaming.signals import report_markers

TIME_PER_SYMBOL = timedelta(seconds=1)


def first_distinct_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Find where each log's first run of n distinct symbols ends (n = 4 and 14 by default)."""
    lines = read_table(spark, data_dir, SIGNAL.table)
    summarize = partial(signals.summarize, parameters=parameters)
    return analyse(signal_kind(parameters), summarize, lines, Outputs(spark, output))


def distinct_runs(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Find every position where the last n symbols are distinct (n = 4 and 14 by default)."""
    lines = read_table(spark, data_dir, SIGNAL.table)
    return symbols.all_distinct_runs(
        lines, LINE_ORDERING, "line", sorted(set(parameters.run_lengths))
    )


def longest_distinct_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each log's longest substring without repeated symbols."""
    return symbols.longest_distinct_run(
        read_table(spark, data_dir, SIGNAL.table), LINE_ORDERING, "line"
    )


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each log into one event per symbol, deriving the event time from its position."""
    events = symbols.explode_positions(
        read_table(spark, data_dir, SIGNAL.table), LINE_ORDERING, "line"
    )
    return events.withColumn(
        "event_time", ticks_to_timestamp(col("pos"), TIME_PER_SYMBOL)
    )


def stream_first_distinct_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Stream sequences in chunks and emit each log's first distinct run once per run length."""
    start_query = partial(report_markers, parameters=parameters)
    return backfill(
        spark, data_dir, SIGNAL.table, start_query, output, order="seq"
    ).read()
