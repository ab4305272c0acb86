"""Jobs for yard logs, where stacks are initialized from a drawing and updated by transfers."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, reverse

from linewise.logs import yards
from linewise.logs.analysis import analyse
from linewise.logs.kind import LOG_KEY
from linewise.logs.yards import YARD
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import KeyedTable
from linewise.sources.tables import read_table
from linewise.streaming import yards as live
from linewise.streaming.backfill import backfill
from linewise.streaming.job import StreamJob
from linewise.streaming.pacing import TOPS_INTERVAL, throttle_answers

_LOCATION_NAMES = {"source": "from_location", "target": "to_location"}


def replay_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each site's top items after its transfers, for both single-item and block moves."""
    lines_df = read_table(spark, data_dir, YARD.table)
    return analyse(YARD, yards.summarize, lines_df, Outputs(spark, output))


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line by the pattern it fully matches, and extract transfer fields."""
    classified_df = yards.classify_lines(read_table(spark, data_dir, YARD.table))
    return classified_df.withColumnsRenamed(_LOCATION_NAMES)


def unpivot_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the fixed-width drawing rows into one row per non-empty cell."""
    return yards.unpivot_cells(read_table(spark, data_dir, YARD.table))


def ordered_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's initial stacks as bottom-up and top-down strings."""
    stacks_df = yards.list_stacks(
        yards.load_stock(read_table(spark, data_dir, YARD.table))
    )
    stack_string = array_join("items", "")
    return stacks_df.withColumns(
        {"bottom_up": stack_string, "top_down": reverse(stack_string)}
    ).drop("items")


def ordered_tops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded site's top items before any transfer, ordered by location."""
    stock_df = yards.load_stock(read_table(spark, data_dir, YARD.table))
    return yards.summarize_stock(stock_df).select(
        *LOG_KEY, col("tops_block").alias("tops")
    )


def final_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's initial position in the drawing and its position after all transfers."""
    return yards.trace_items(read_table(spark, data_dir, YARD.table))


def transfer_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that requested more items than their source stack held at the time."""
    shortfalls_df = yards.shortfalls(read_table(spark, data_dir, YARD.table))
    return shortfalls_df.withColumnsRenamed(_LOCATION_NAMES)


def stream_replay_transfers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: timedelta = TOPS_INTERVAL,
) -> DataFrame:
    """Update each site's stacks as lines arrive, and publish the top items every ``interval``."""

    def start_queries(job: StreamJob, lines_df: DataFrame) -> KeyedTable:
        throttle_answers(job, dict.fromkeys(YARD.labels, interval))
        return live.keep_tops(job, lines_df)

    return backfill(
        spark, data_dir, YARD.table, start_queries, output, order="seq"
    ).read()


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: timedelta = live.SNAPSHOT_INTERVAL,
) -> DataFrame:
    """Publish all sites' stack heights every ``interval``, and return the latest snapshot."""
    start_queries = partial(live.snapshot_heights, interval=interval)
    snapshot_table = backfill(
        spark, data_dir, YARD.table, start_queries, output, order="seq"
    )
    return snapshot_table.read_last().drop("taken_at")
