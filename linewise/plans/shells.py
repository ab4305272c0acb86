"""Jobs on shell logs: directory sizes, duplicate detection and cleanup."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, size

from linewise.functions import paths
from linewise.logs import shells
from linewise.logs.analysis import analyse
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.logs.shells import SHELL, as_directories
from linewise.operators import cleanup, hierarchy, subtrees
from linewise.operators.ranking import top_k_overall
from linewise.session import checkpoint
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import KeyedTable
from linewise.sources.tables import read_table
from linewise.streaming import shells as live
from linewise.streaming.backfill import backfill
from linewise.streaming.job import StreamJob
from linewise.streaming.pacing import (
    DELETE_SIZE_INTERVAL,
    OTHER_INTERVAL,
    throttle_answers,
)
from linewise.streaming.reorder import release_in_order

TOP_PATHS_LIMIT = 100


def hierarchy_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Compute two disk usage metrics per log.

    These are the total size of small directories and the size of the smallest directory whose
    deletion frees enough space.
    """
    lines = read_table(spark, data_dir, SHELL.table)
    summarize = partial(shells.summarize, parameters=parameters)
    return analyse(SHELL, summarize, lines, Outputs(spark, output))


def resolve_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file's directory path from the preceding ``cd`` commands."""
    return shells.resolve_files(read_table(spark, data_dir, SHELL.table)).select(
        *LINE_KEY,
        paths.format_path(col("path")).alias("dir_path"),
        size("path").alias("depth"),
        "file_size",
    )


def format_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each directory path is entered, including directories with no files."""
    events = shells.parse_events(read_table(spark, data_dir, SHELL.table))
    return (
        hierarchy.with_current_path(events, LINE_ORDERING)
        .filter(col("step") == hierarchy.PUSH)
        .groupBy(*LOG_KEY, paths.format_path(col("path")).alias("dir_path"))
        .agg(count("*").alias("n_entries"))
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file sizes to every ancestor directory, per log."""
    return as_directories(
        shells.directory_totals(read_table(spark, data_dir, SHELL.table))
    )


def smallest_above(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Find each log's smallest directory whose deletion frees enough space."""
    totals = checkpoint(
        shells.directory_totals(read_table(spark, data_dir, SHELL.table))
    )
    return as_directories(
        hierarchy.smallest_above(totals, LOG_KEY, parameters.used_space_limit)
    )


def largest_paths_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 directory paths by total size across all logs."""
    totals = (
        shells.directory_totals(read_table(spark, data_dir, SHELL.table))
        .groupBy("node")
        .agg(F.sum("total").alias("total"), count("*").alias("n_logs"))
    )
    return as_directories(
        top_k_overall(totals, [desc("total"), asc("node")], TOP_PATHS_LIMIT)
    )


def duplicate_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directories with identical file trees, within or across logs."""
    files = shells.resolve_files(
        read_table(spark, data_dir, SHELL.table), keep_text=True
    )
    return as_directories(subtrees.duplicate_subtrees(files, LOG_KEY, "line")).select(
        *LOG_KEY,
        "dir_path",
        "n_copies",
        col("original.log_id").alias("first_log_id"),
        col("original.node").alias("first_path"),
    )


def cleanup_plan(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Iteratively select non-root directories to delete until each disk has enough free space."""
    files = shells.resolve_files(read_table(spark, data_dir, SHELL.table))
    steps = cleanup.cleanup_plan(
        files, LOG_KEY, "file_size", parameters.used_space_limit
    )
    return as_directories(steps)


def stream_hierarchy_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each directory's total size as lines arrive."""
    totals = backfill(
        spark, data_dir, SHELL.table, live.keep_totals, output, order="seq"
    )
    return as_directories(totals.read())


def stream_hierarchy_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Parameters = DEFAULTS,
    interval: timedelta = DELETE_SIZE_INTERVAL,
) -> DataFrame:
    """Maintain each log's small-directory total, throttling delete-size updates to ``interval``."""

    def start_query(job: StreamJob, lines: DataFrame) -> KeyedTable:
        throttle_answers(
            job, dict(zip(SHELL.labels, (OTHER_INTERVAL, interval), strict=True))
        )
        return live.keep_usage(job, lines, parameters)

    return backfill(
        spark, data_dir, SHELL.table, start_query, output, order="seq"
    ).read()


def keyed_processor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay lines in arrival order, buffering each until all preceding lines have arrived."""
    return backfill(
        spark, data_dir, SHELL.table, release_in_order, output, order="ts"
    ).read()
